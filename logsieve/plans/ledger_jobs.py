"""Jobs over the stored ledger, the queue exports, dead letters and batch metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators import event_trace as tracing, framing, gaps, rebuild, reports
from logsieve.plans import log_jobs
from logsieve.sources import fs, ledger as ledger_io, queues, schemas, tables


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger exactly as stored (the folder's audit_ledger table)."""
    return ledger_io.load_ledger(spark, None, [tables.table_path(folder, "audit_ledger")])


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger in the current layout: id-only rows get status ''."""
    return ledger_io.upgrade_layout(_ledger(spark, folder))


def route_queues(spark: SparkSession, folder: str) -> DataFrame:
    """Export queue of every stored event."""
    return reports.route_queues(_ledger(spark, folder))


def with_payload(spark: SparkSession, folder: str) -> DataFrame:
    """JSON payload line of every ledger row, nulls kept."""
    return queues.with_payload(_ledger(spark, folder)).select("event_id", "payload")


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events per export status and in total."""
    return reports.status_counts(_ledger(spark, folder))


def ledger_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Id-only rows, unknown statuses and contradicting reasons."""
    return reports.ledger_anomalies(_ledger(spark, folder))


def ledger_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events per routing reason."""
    return reports.ledger_reason_counts(_ledger(spark, folder))


def daily_audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events per calendar audit date and status."""
    return reports.daily_audit_counts(_ledger(spark, folder))


def payload_size_by_tracker(spark: SparkSession, folder: str) -> DataFrame:
    """Payload volume per tracker network."""
    return reports.payload_size_by_tracker(_ledger(spark, folder))


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate payload size quantiles per tracker."""
    return reports.approx_size_quantiles(_ledger(spark, folder))


def export_queues(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the three queues from the whole ledger and return the written lines.

    Result: queue, event_id and line for every exported line, read back from
    the published files.
    """
    out_dir = out_dir or fs.new_run_dir(spark, "export")
    path, _counts = queues.export_queues(spark, _ledger(spark, folder), out_dir)
    return read_export(spark, path)


def compact_ledger(
    spark: SparkSession, folder: str, ledger_dir: str | None = None, rows_per_file: int = 2_000_000
) -> DataFrame:
    """Replace the files of the folder's ledger by few, each a range of ids sorted by id.

    The new files are put in force in ``ledger_dir`` (by default a new ledger
    of this run), which from then on holds all rows by itself. Result: the
    rows as its readers find them, the same as before (copies included), plus
    ``file`` naming the file each row now lives in.
    """
    ledger_dir = ledger_dir or fs.new_run_dir(spark, "compact")
    base = [tables.table_path(folder, "audit_ledger")]
    ledger_io.compact(spark, ledger_dir, base, rows_per_file)
    return ledger_io.load_ledger(spark, ledger_dir, base).withColumn(
        "file", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)
    )


def ledger_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of ids that the ledger lacks, and whether their records are at hand, lost or dead-lettered."""
    with fs.RunTables(spark, "gaps") as run:
        outcomes = framing.frame_outcomes(tables.read_table(spark, folder, "log_lines"), f"{run.folder}/pieces")
        records = tables.read_table(spark, folder, "log_records").where("raw_text is not null")
        seen = outcomes.select("event_id", (F.col("outcome") == framing.RECORD).alias("available")).union(
            records.select("event_id", F.lit(True))
        )
        dead_letters = tables.read_table(spark, folder, "dead_letters")
        return fs.checkpointed(gaps.ledger_gaps(_ledger(spark, folder), run.write(seen.distinct()), dead_letters))


def event_trace(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every event id: delivered, lost, dead-lettered, stored, exported."""
    with fs.RunTables(spark, "trace") as run:
        outcomes = framing.frame_outcomes(tables.read_table(spark, folder, "log_lines"), f"{run.folder}/pieces")
        sightings = tracing.sightings(
            outcomes, tables.read_table(spark, folder, "log_records"), _ledger(spark, folder),
            queues.read_queues(_queue_lines(spark, folder)),
        )
        traced = run.write(tracing.per_event(sightings))
        return fs.checkpointed(tracing.with_dead_letters(traced, tables.read_table(spark, folder, "dead_letters")))


def rebuild_ledger(spark: SparkSession, folder: str, ledger_dir: str | None = None) -> DataFrame:
    """Audit every stored event again whose raw record is still kept, and put the result in force.

    The ledger in ``ledger_dir`` (by default a new one of this run) and the
    folder's stored table are replaced together, in one step, when all rows
    are written. The three queues are then exported from it, to
    ``<ledger_dir>/queues``. Result: all rows of the rebuilt ledger with their
    ``outcome`` (see ``rebuild.rebuild_rows``).
    """
    ledger_dir = ledger_dir or fs.new_run_dir(spark, "rebuild")
    base = [tables.table_path(folder, "audit_ledger")]
    parts = ledger_io.live_parts(spark, ledger_dir, base)
    with fs.RunTables(spark, "records") as run:
        framed = framing.records_of(framing.frame_outcomes(tables.read_table(spark, folder, "log_lines"), f"{run.folder}/pieces"))
        audited = rebuild.audited_first(framed, tables.read_table(spark, folder, "log_records"))
        rows = run.write(rebuild.rebuild_rows(ledger_io.read_parts(spark, parts, ledger_dir), audited))
        path = ledger_io.rewrite(spark, rows, ledger_dir, parts)
    queues.export_queues(spark, ledger_io.load_ledger(spark, ledger_dir, base), f"{ledger_dir}/queues")
    return spark.read.schema(rows.schema).parquet(path)


def export_diff(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """What this run's append changes in the exported queues.

    Exports the folder's stored ledger, appends the folder's new records as
    a batch audit does, exports again and compares the two exports line by
    line per queue (see ``reports.export_diff``). The same comparison serves
    any two exports, such as those taken before and after a restart.
    """
    run_dir = out_dir or fs.new_run_dir(spark, "export-diff")
    before, _ = queues.export_queues(spark, _ledger(spark, folder), f"{run_dir}/before")
    after, _ = queues.export_queues(spark, log_jobs.append_ledger(spark, folder), f"{run_dir}/after")
    return reports.export_diff(read_export(spark, before), read_export(spark, after))


def read_export(spark: SparkSession, export_path: str) -> DataFrame:
    """Lines of a published export with their queue (folder name) and event_id."""
    lines = spark.read.text(export_path + "/*/").select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )
    queue = F.element_at(F.split("path", "/"), -2)
    return lines.select(
        queue.alias("queue"),
        F.get_json_object("line", "$.event_id").cast("bigint").alias("event_id"),
        "line",
    )


# ------------------------------------------------------------- exports -----

def _queue_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "queue_exports")


def read_queues(spark: SparkSession, folder: str) -> DataFrame:
    """Readable queue lines parsed back into audit events."""
    return queues.read_queues(_queue_lines(spark, folder))


def duplicate_export_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids exported on more than one readable line."""
    return reports.duplicate_export_ids(read_queues(spark, folder))


def reconcile_ledger_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Ids in the ledger but not exported, or exported but not in the ledger."""
    return reports.reconcile(_ledger(spark, folder), read_queues(spark, folder))


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Six ledger/export agreement checks."""
    return reports.integrity_report(_ledger(spark, folder), queues.parse_queue_lines(_queue_lines(spark, folder)))


# -------------------------------------------------------- dead letters -----

def dead_letter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failed groups, skipped events and first/last time per error."""
    return reports.dead_letter_summary(tables.read_table(spark, folder, "dead_letters"))


def dead_letter_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger ids now inside each dead-letter range."""
    return reports.dead_letter_recovery(tables.read_table(spark, folder, "dead_letters"), _ledger(spark, folder))


# ---------------------------------------------------------- run metrics ----

def progress_report(spark: SparkSession, folder: str) -> DataFrame:
    """Running progress per run and batch."""
    return reports.progress_report(tables.read_table(spark, folder, "batch_metrics"))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per audit run."""
    return reports.run_summary(tables.read_table(spark, folder, "batch_metrics"))


# ------------------------------------------------------ reference SQL ------
# Plain SQL statements of what some of the jobs above return, over the
# tables registered as views under their names. Tests run them on an
# embedded SQL engine and compare the rows with the Spark jobs.

READ_LEDGER_SQL = """
SELECT event_id, tracker, timestamp, payload_size, COALESCE(status, '') AS status, routing_reasons
FROM audit_ledger
"""

ROUTE_QUEUES_SQL = """
SELECT event_id, status,
       CASE WHEN status = 'SANITIZED' THEN 'sanitized'
            WHEN status = 'SANITIZED_2' THEN 'sanitized_corrected'
            ELSE 'review_queue' END AS queue
FROM audit_ledger
"""

STATUS_COUNTS_SQL = """
WITH counted AS (
  SELECT CASE WHEN status IN ('SANITIZED', 'SANITIZED_2') THEN status ELSE 'REVIEW' END AS status
  FROM audit_ledger
), names(status) AS (VALUES ('SANITIZED'), ('SANITIZED_2'), ('REVIEW'))
SELECT n.status, (SELECT count(*) FROM counted c WHERE c.status = n.status) AS event_count FROM names n
UNION ALL
SELECT 'TOTAL', count(*) FROM audit_ledger
"""

LEDGER_ANOMALIES_SQL = """
SELECT event_id, status, anomaly FROM (
  SELECT event_id, status,
    CASE
      WHEN tracker IS NULL AND timestamp IS NULL AND payload_size IS NULL AND status IS NULL
           AND routing_reasons IS NULL THEN 'id_only'
      WHEN status IS NULL OR status NOT IN ('SANITIZED', 'SANITIZED_2', 'REVIEW') THEN 'unknown_status'
      WHEN status = 'SANITIZED' AND coalesce(len(routing_reasons), 0) > 0 THEN 'reasons_mismatch'
      WHEN status = 'SANITIZED_2'
           AND coalesce(routing_reasons <> ['Year auto-corrected (2-digit)'], true) THEN 'reasons_mismatch'
      WHEN status = 'REVIEW' AND coalesce(len(routing_reasons), 0) = 0 THEN 'reasons_mismatch'
    END AS anomaly
  FROM audit_ledger
) WHERE anomaly IS NOT NULL
"""

LEDGER_REASON_COUNTS_SQL = """
SELECT reason, count(DISTINCT event_id) AS n_events
FROM (SELECT event_id, unnest(routing_reasons) AS reason FROM audit_ledger)
WHERE reason IS NOT NULL
GROUP BY reason
"""

DAILY_AUDIT_COUNTS_SQL = """
SELECT CASE WHEN regexp_full_match(timestamp, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(timestamp, '%d/%m/%Y') AS DATE) END AS audit_date,
       status, count(*) AS event_count
FROM audit_ledger
GROUP BY ALL
"""

PAYLOAD_SIZE_BY_TRACKER_SQL = """
WITH sized AS (
  SELECT tracker, CAST(replace(payload_size, ',', '') AS BIGINT) AS size
  FROM audit_ledger
  WHERE regexp_full_match(replace(payload_size, ',', ''), '[0-9]{1,18}')
)
SELECT tracker, count(*) AS n_events, sum(size) AS total_bytes, avg(size) AS avg_bytes, max(size) AS max_bytes
FROM sized
GROUP BY tracker
"""

DEAD_LETTER_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM dead_letters),
t AS (
  SELECT error, event_count,
         try_cast(regexp_replace(ts_utc, '(Z|[+]00:?00)$', '') AS TIMESTAMP) AS ts
  FROM d
)
SELECT error, count(*) AS n_groups, sum(event_count) AS n_events, min(ts) AS first_ts, max(ts) AS last_ts
FROM t
GROUP BY error
"""

DEAD_LETTER_RECOVERY_SQL = """
WITH d AS (SELECT DISTINCT event_id_first, event_id_last, event_count, error, ts_utc FROM dead_letters)
SELECT d.event_id_first, d.event_id_last, d.event_count, d.error, d.ts_utc,
       (SELECT count(*) FROM audit_ledger a
        WHERE a.event_id BETWEEN least(d.event_id_first, d.event_id_last)
                             AND greatest(d.event_id_first, d.event_id_last)) AS n_ledger_ids
FROM d
"""

_KEPT_BATCHES_SQL = """
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_id, batch_id
      ORDER BY written_at DESC, events_audited DESC, skipped_events DESC) AS rn
    FROM batch_metrics
  ) WHERE rn = 1
)"""

PROGRESS_REPORT_SQL = (
    "WITH"
    + _KEPT_BATCHES_SQL
    + """
SELECT run_id, batch_id,
       sum(events_audited) OVER w AS cum_events,
       sum(skipped_events) OVER w AS cum_skipped,
       max(last_audited_event_id) OVER w AS mark,
       sum(coalesce(sanitized_count, 0)) OVER w AS cum_sanitized,
       sum(coalesce(sanitized_2_count, 0)) OVER w AS cum_sanitized_2,
       sum(coalesce(review_count, 0)) OVER w AS cum_review
FROM kept
WINDOW w AS (PARTITION BY run_id ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
)

RUN_SUMMARY_SQL = (
    "WITH"
    + _KEPT_BATCHES_SQL
    + """,
runs AS (
  SELECT run_id, count(*) AS n_batches, sum(events_audited) AS events, sum(skipped_events) AS skipped,
         max(last_audited_event_id) AS mark, min(written_at) AS started, max(written_at) AS finished,
         (epoch_us(max(written_at)) - epoch_us(min(written_at))) / 1000000.0 AS seconds
  FROM kept
  GROUP BY run_id
)
SELECT run_id, n_batches, events, skipped, mark, started, finished, seconds,
       CASE WHEN seconds = 0 THEN NULL ELSE events / seconds END AS rate
FROM runs
"""
)
