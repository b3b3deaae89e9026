"""Jobs over raw log lines and pre-framed records: framing, dedupe, audits and reports.

Functions taking ``(spark, folder)`` read the folder's tables; jobs that
write (ledger batches, exports, rejects, dead letters, metrics) put their
output in a fresh folder under the session's work root and return what they
read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions import text
from logsieve.operators import address_index, dedupe, framing, reject_rates, reports, sanitize as sz, sharing
from logsieve.plans import audit_runs
from logsieve.sources import fs, ledger as ledger_io, sinks, tables

# ------------------------------------------------------------ framing ------


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "log_lines")


def frame_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Records framed from the log lines, exactly as a sequential reader frames them."""
    return framing.frame_lines(_lines(spark, folder))


def framing_rejects(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write and return what framing throws away (truncated, too many lines, bad headers)."""
    out_dir = out_dir or fs.new_run_dir(spark, "rejects")
    path = sinks.write_rejects(framing.framing_rejects(_lines(spark, folder)), out_dir)
    return spark.read.parquet(path)


def rejects_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Framing rejects counted per file and reason."""
    return reports.rejects_by_source(framing.framing_rejects(_lines(spark, folder)))


def reject_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects per day of arrival and reason, with their share of that day's records."""
    checked = framing.validate_records(_records(spark, folder))
    checked = checked.select("source", "block", "seq", "received_at", "reject_reason").distinct()
    with fs.RunTables(spark, "reject-rates") as run:
        outcomes = framing.frame_outcomes(_lines(spark, folder), f"{run.folder}/pieces")
        return fs.checkpointed(reject_rates.reject_rate_by_day(outcomes, tables.read_table(spark, folder, "log_files"), checked))


def email_index(spark: SparkSession, folder: str, salt: str = "", index_dir: str | None = None) -> DataFrame:
    """Write and return an index of where logs and spool records hold email addresses.

    Only salted hashes of the addresses are written, to ``index_dir`` (a new
    folder of the work root if not given); see ``address_index.find_address``.
    """
    index = address_index.mentions(_lines(spark, folder), "line", "log_lines", salt).union(
        address_index.mentions(_records(spark, folder), "raw_text", "log_records", salt)
    )
    return spark.read.parquet(address_index.write_index(index, index_dir or fs.new_run_dir(spark, "email-index")))


def redaction_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Framed and spool records whose redacted text still shows addresses or tracker URLs."""
    with fs.RunTables(spark, "redaction-gaps") as run:
        framed = framing.records_of(framing.frame_outcomes(_lines(spark, folder), f"{run.folder}/pieces"))
        feeds = {"log_lines": framed, "log_records": _records(spark, folder).where("raw_text is not null")}
        a, b = (
            df.select(F.lit(feed).alias("feed"), "source", "block", "seq", "event_id", "raw_text") for feed, df in feeds.items()
        )
        return fs.checkpointed(sharing.redaction_gaps(a.union(b)))


def purge_raw_logs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the log lines that a later audit still needs; all others may go.

    A line is needed if it belongs to a framed record whose id the ledger lacks,
    or holds without its audit. ``out_dir`` (a new folder of the work root if
    not given) gets ``rejects``, what framing throws away, without raw text, and
    then ``lines``, which appears only once it is complete. It replaces the logs
    it was made from: a log file without rows in it has nothing left to keep.
    The given logs are not touched. Whoever owns them removes them afterwards.
    """
    out_dir = out_dir or fs.new_run_dir(spark, "purged-logs")
    with fs.RunTables(spark, "purge") as run:
        lines = _lines(spark, folder)
        pieces = framing.frame_pieces(lines, f"{run.folder}/pieces")
        outcomes = framing.assemble(pieces)
        sinks.write_rejects(framing.rejects_of(outcomes), f"{out_dir}/rejects")
        audited = _base_ledger(spark, folder).where(~reports.id_only())
        needed = dedupe.new_events(framing.records_of(outcomes).drop("raw_text").where("event_id is not null"), audited)
        sinks.publish_once(framing.lines_of_records(lines, pieces, run.write(needed)), f"{out_dir}/lines")
    return spark.read.schema(lines.schema).parquet(f"{out_dir}/lines")


def encoding_damage_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: CR line ends, replacement characters, non-ASCII lines, widest line."""
    return reports.encoding_damage_by_source(_lines(spark, folder))


def _line_records(spark: SparkSession, folder: str) -> DataFrame:
    return framing.frame_lines(_lines(spark, folder))


def dry_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit every framed record with an id, without touching the ledger."""
    rec = _line_records(spark, folder).where(F.col("event_id").isNotNull())
    return sz.with_queue(sz.sanitize(rec)).select(
        "source", "block", "seq", "event_id", "tracker", "timestamp", "payload_size", "status",
        "routing_reasons", "queue",
    )


def tracker_queue_counts_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events per tracker and status, straight from the raw log lines."""
    return reports.tracker_status_counts(dedupe.first_audited(_line_records(spark, folder)))


def completeness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Label every header id in the logs stored, missing or rejected."""
    # Every valid header has one framing outcome, so one pass finds all ids.
    outcomes = framing.frame_outcomes(_lines(spark, folder)).where("event_id is not null")
    ids = outcomes.groupBy("event_id").agg(F.max(F.col("outcome") == framing.RECORD).alias("framed"))
    stored = _base_ledger(spark, folder).select("event_id").distinct().withColumn("stored", F.lit(True))
    state = F.when(F.col("stored"), "stored").when(F.col("framed"), "missing").otherwise("rejected")
    return ids.join(stored, "event_id", "left").select("event_id", state.alias("state"))


def cross_feed_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered both in raw logs and as spool records, and whether the bodies agree."""
    feeds = {"line_source": _line_records(spark, folder), "record_source": _records(spark, folder)}
    a, b = (
        dedupe.first_per_id(_with_body_digest(dedupe.processable(rec)), carry=("body",)).select(
            "event_id", F.col("source").alias(name), F.col("body").alias(f"{name}_body")
        )
        for name, rec in feeds.items()
    )
    same = F.col("line_source_body") == F.col("record_source_body")
    return a.join(b, "event_id").select("event_id", *feeds, same.alias("same_body"))


def _with_body_digest(records: DataFrame) -> DataFrame:
    """Bodies as SHA-256 digests, so that comparing them shuffles no text."""
    return records.select("event_id", "source", "block", "seq", F.sha2(text.strip_markers("raw_text"), 256).alias("body"))


# ------------------------------------------------------------ records ------


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "log_records")


def _base_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_io.load_ledger(spark, None, [tables.table_path(folder, "audit_ledger")])


def first_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """One record per event id: the lowest (source, block, seq)."""
    return dedupe.first_per_id(dedupe.processable(_records(spark, folder)))


def pseudonymize_records(spark: SparkSession, folder: str, salt: str = "", out_dir: str | None = None) -> DataFrame:
    """Write and return the events as a table for analysts, with keyed hashes for clients and sessions.

    The table has no raw text. It goes to ``out_dir``, a new folder of the work
    root if not given. Keep the salt secret: who knows it can try out addresses.
    """
    out_dir = out_dir or fs.new_run_dir(spark, "pseudonymized")
    sinks.publish_once(sharing.pseudonymized(_records(spark, folder), salt), out_dir)
    return spark.read.parquet(out_dir)


def new_events(spark: SparkSession, folder: str) -> DataFrame:
    """Winning records whose id the ledger does not hold yet."""
    winners = dedupe.first_per_id(dedupe.processable(_records(spark, folder)), carry=())
    return dedupe.new_events(winners, _base_ledger(spark, folder)).select("event_id", "source", "block", "seq")


def ingest_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per spool file: records, new events and duplicates against the ledger."""
    rec = dedupe.processable(_records(spark, folder)).select("event_id", "source", "block", "seq").distinct()
    new = dedupe.new_events(dedupe.first_per_id(rec, carry=()), _base_ledger(spark, folder))
    return reports.ingest_stats(rec, new)


def duplicate_record_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered in more than one record."""
    return reports.duplicate_record_ids(_records(spark, folder))


def replay_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered with different bodies."""
    return reports.replay_conflicts(_with_body_digest(dedupe.processable(_records(spark, folder))).distinct())


def mark_resume_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Records that arrived after a larger id: lost by a resume that skips ids below the mark."""
    return reports.mark_resume_loss(_records(spark, folder))


def approx_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and approximate distinct ids per spool file."""
    return reports.approx_distinct_ids(_records(spark, folder).where(F.col("event_id").isNotNull()))


def _audited_winners(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe.first_audited(_records(spark, folder))


def reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Events per tracker and routing reason."""
    return reports.reason_breakdown(_audited_winners(spark, folder))


def tracker_queue_counts_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events per tracker and status over the framed records."""
    return reports.tracker_status_counts(_audited_winners(spark, folder))


def source_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome mix per spool file."""
    from logsieve.plans.record_checks import sanitize_records

    return reports.source_quality_report(sanitize_records(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str, id_width: int = 10_000) -> DataFrame:
    """Spool files that arrived later than the files holding neighbouring ids."""
    return reports.late_arrival_report(_records(spark, folder), id_width)


def dead_letter_ranges(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write and return dead-letter ranges of unprocessable records per file."""
    rec = _records(spark, folder).select("source", "block", "seq", "event_id", "raw_text").distinct()
    ranges = reports.dead_letter_ranges(rec)
    out_dir = out_dir or fs.new_run_dir(spark, "dead-letters")
    _n, path = sinks.write_dead_letters(ranges, out_dir)
    if path is None:
        return spark.createDataFrame([], ranges.schema)
    return spark.read.schema(ranges.schema).json(path)


def high_water_mark(spark: SparkSession, folder: str, previous: int = -1, out_dir: str | None = None) -> DataFrame:
    """Mark after appending the new records: greatest of 0, previous and the largest new id.

    The mark is published as a metrics record at ``out_dir`` (a new folder of
    the work root if not given) and read back from there.
    """
    mark = reports.high_water_mark(new_events(spark, folder), previous)
    path = sinks.write_metrics(mark, out_dir or fs.new_run_dir(spark, "mark"))
    return spark.read.schema(mark.schema).json(path)


def reaudit_dead_letters(spark: SparkSession, folder: str, ledger_dir: str | None = None) -> DataFrame:
    """Audit and store winners whose ids fall in dead-lettered ranges and are not stored yet."""
    run_dir = fs.new_run_dir(spark, "reaudit")
    ledger_dir = ledger_dir or f"{run_dir}/ledger"
    base = [tables.table_path(folder, "audit_ledger")]
    winners = dedupe.first_audited(_records(spark, folder))
    dl = tables.read_table(spark, folder, "dead_letters").distinct()
    ranges = dl.select(
        F.least("event_id_first", "event_id_last").alias("lo"),
        F.greatest("event_id_first", "event_id_last").alias("hi"),
    )
    covered = reports.points_covered(winners, ranges)
    stored = audit_runs.audit_winners(spark, covered, ledger_dir, fs.new_token(), base)
    return sz.with_queue(stored)


# -------------------------------------------------------------- audits -----


def _run(spark: SparkSession, folder: str, kind: str, previous: int = -1) -> audit_runs.AuditResult:
    run_dir = fs.new_run_dir(spark, kind)
    base = [tables.table_path(folder, "audit_ledger")]
    if kind == "batch-audit":
        return audit_runs.audit_lines(spark, _lines(spark, folder), f"{run_dir}/ledger", run_dir, base, previous)
    return audit_runs.audit_records(spark, _records(spark, folder), f"{run_dir}/ledger", run_dir, base, previous)


def batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Frame, audit and store new ids from the log lines; export queues; write metrics."""
    return _run(spark, folder, "batch-audit").stored


def run_metrics(spark: SparkSession, folder: str, previous: int = -1) -> DataFrame:
    """The metrics record of a batch audit of the log lines."""
    return _run(spark, folder, "batch-audit", previous).metrics


def audit_records(spark: SparkSession, folder: str) -> DataFrame:
    """Audit pre-framed records and store each unseen id once."""
    return _run(spark, folder, "records-audit").stored


def append_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after an insert-if-absent append of the audited new records."""
    run_dir = fs.new_run_dir(spark, "append")
    base = [tables.table_path(folder, "audit_ledger")]
    winners = dedupe.first_audited(_records(spark, folder))
    audit_runs.audit_winners(spark, winners, f"{run_dir}/ledger", "append", base)
    return ledger_io.load_ledger(spark, f"{run_dir}/ledger", base)



def count_by_tracker_and_status(records: DataFrame) -> DataFrame:
    """Audit records (event_id, raw_text) and count them per tracker and status."""
    return reports.tracker_status_counts(sz.sanitize(records))


# ------------------------------------------------------ reference SQL ------
# Plain SQL statements of what some of the record jobs above return, over the
# tables registered as views under their names. Tests run them on an
# embedded SQL engine and compare the rows with the Spark jobs.

_WINNERS_SQL = """
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY source, block, seq) AS rn
    FROM log_records
    WHERE event_id IS NOT NULL AND raw_text IS NOT NULL
  ) WHERE rn = 1
)"""

FIRST_PER_ID_SQL = "WITH" + _WINNERS_SQL + """
SELECT event_id, source, block, seq, raw_text FROM winners
"""

NEW_EVENTS_SQL = "WITH" + _WINNERS_SQL + """
SELECT w.event_id, w.source, w.block, w.seq FROM winners w
WHERE NOT EXISTS (SELECT 1 FROM audit_ledger a WHERE a.event_id = w.event_id)
"""

INGEST_STATS_SQL = "WITH" + _WINNERS_SQL + """,
usable AS (
  SELECT DISTINCT event_id, source, block, seq FROM log_records
  WHERE event_id IS NOT NULL AND raw_text IS NOT NULL
),
fresh AS (
  SELECT w.source, w.block, w.seq FROM winners w
  WHERE NOT EXISTS (SELECT 1 FROM audit_ledger a WHERE a.event_id = w.event_id)
)
SELECT u.source, count(*) AS n_records, count(f.seq) AS n_new, count(*) - count(f.seq) AS n_duplicate
FROM usable u LEFT JOIN fresh f ON u.source = f.source AND u.block = f.block AND u.seq = f.seq
GROUP BY u.source
"""

DUPLICATE_RECORD_IDS_SQL = """
WITH r AS (SELECT DISTINCT event_id, source, block, seq FROM log_records WHERE event_id IS NOT NULL)
SELECT event_id, count(*) AS n_records, count(DISTINCT source) AS n_sources
FROM r
GROUP BY event_id
HAVING count(*) >= 2
"""

MARK_RESUME_LOSS_SQL = """
WITH r AS (
  SELECT DISTINCT source, block, seq, event_id, received_at FROM log_records WHERE event_id IS NOT NULL
),
per_time AS (SELECT received_at, max(event_id) AS top FROM r GROUP BY received_at),
earlier AS (
  SELECT received_at,
         max(top) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_id
  FROM per_time
)
SELECT r.source, r.block, r.seq, r.event_id, r.received_at, e.max_earlier_id
FROM r JOIN earlier e ON r.received_at = e.received_at
WHERE e.max_earlier_id > r.event_id
"""

HIGH_WATER_MARK_SQL = "WITH" + _WINNERS_SQL + """,
fresh AS (
  SELECT w.event_id FROM winners w
  WHERE NOT EXISTS (SELECT 1 FROM audit_ledger a WHERE a.event_id = w.event_id)
)
SELECT greatest(0, -1, coalesce(max(event_id), 0)) AS mark, count(*) AS new_count FROM fresh
"""

ENCODING_DAMAGE_BY_SOURCE_SQL = """
SELECT source,
       count(*) AS n_lines,
       count(*) FILTER (WHERE ends_with(line, chr(13))) AS n_crlf,
       count(*) FILTER (WHERE contains(line, chr(65533))) AS n_replacement,
       count(*) FILTER (WHERE strlen(line) <> length(line)) AS n_non_ascii,
       max(strlen(line)) AS max_line_bytes
FROM log_lines
GROUP BY source
"""
