"""Continuous audits with Structured Streaming.

Each job reads a folder of arriving files (line tables or record tables,
Parquet, fixed schema) with ``readStream``, keeps its progress in a
checkpoint location, and handles every micro-batch in ``foreachBatch`` with
the same code as the batch audit. Exactly-once results come from naming
every output after the micro-batch: the stream's name (from its checkpoint
location, since batch ids restart with a new checkpoint) plus the batch id.
Ledger batches, rejects, dead letters and metrics are published once per
name, so a micro-batch replayed after a crash or restart rewrites nothing
and stores no id twice. A micro-batch is committed to the ledger before its
queues are exported and before its metrics row is written. The queues gain the
rows of the micro-batch; the rest of the ledger isn't exported again.

Records never span files, and every file should hold whole sources, so that
framing inside one micro-batch sees each source whole.

The ledger of all earlier micro-batches is the stream's state: an id is
accepted however late it arrives and never accepted twice, which is why no
watermark or ``dropDuplicatesWithinWatermark`` is used.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsieve.functions import patterns as P
from logsieve.operators import framing, reports, sanitize as sz
from logsieve.plans import audit_runs
from logsieve.sources import fs, ledger as ledger_io, queue_segments, schemas, sinks


def stream_name(checkpoint: str) -> str:
    """Stable name of a stream: derived from its checkpoint location."""
    return "s" + hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:12]


def batch_name(checkpoint: str, batch_id: int) -> str:
    return f"{stream_name(checkpoint)}-{batch_id:012d}"


def _batch_metrics_row(run_id: str, batch_id: int):
    """Builder of one batch_metrics row for a committed micro-batch."""

    def build(spark, stored, skipped, started, previous, dead_path, stats=None):
        row = stats if stats is not None else stored.agg(*audit_runs.stored_stats(stored)).first().asDict()
        elapsed = max(time.monotonic() - started, 1e-6)
        total = int(row["n"])
        import datetime as _dt

        data = [
            (
                run_id,
                int(batch_id),
                None if row["mx"] is None else int(row["mx"]),
                total,
                round(total / elapsed, 2),
                int(row[P.SANITIZED]),
                int(row[P.SANITIZED_2]),
                int(row[P.REVIEW]),
                int(skipped),
                dead_path if skipped else None,
                _dt.datetime.now(_dt.timezone.utc),
            )
        ]
        return spark.createDataFrame(data, schemas.BATCH_METRICS)

    return build


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    """Run ``handle`` on every micro-batch, until the input is used up or for as long as the session lives."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_line_audit(
    spark: SparkSession,
    lines_dir: str,
    ledger_dir: str,
    out_dir: str,
    checkpoint: str,
    base: Sequence[str] = (),
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    after_commit: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Audit log-line files (``source, block, seq, line``) as they arrive.

    ``after_commit(batch_id)`` is called once a micro-batch is stored,
    exported and reported (a hook for progress reporting).
    """
    run_id = stream_name(checkpoint)
    stream = (
        spark.readStream.schema(schemas.LOG_LINES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(lines_dir)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        audit_runs.audit_lines(
            spark, batch, ledger_dir, out_dir, base,
            batch_name=batch_name(checkpoint, batch_id),
            metrics_row=_batch_metrics_row(run_id, batch_id),
            only_new=True,
        )
        if after_commit is not None:
            after_commit(batch_id)

    return start_batches(stream, handle, checkpoint, available_now)


def start_record_audit(
    spark: SparkSession,
    records_dir: str,
    ledger_dir: str,
    out_dir: str,
    checkpoint: str,
    base: Sequence[str] = (),
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    after_commit: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Audit pre-framed record files (the ``log_records`` layout) as they arrive.

    Within a micro-batch an id's winner is its lowest (source, block, seq);
    across micro-batches the earlier one wins, since the ledger already holds it.
    """
    run_id = stream_name(checkpoint)
    stream = (
        spark.readStream.schema(schemas.LOG_RECORDS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(records_dir)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        audit_runs.audit_records(
            spark, batch, ledger_dir, out_dir, base,
            batch_name=batch_name(checkpoint, batch_id),
            metrics_row=_batch_metrics_row(run_id, batch_id),
            only_new=True,
        )
        if after_commit is not None:
            after_commit(batch_id)

    return start_batches(stream, handle, checkpoint, available_now)


def start_reject_quarantine(
    spark: SparkSession,
    lines_dir: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Publish the framing rejects of each micro-batch of log-line files."""
    stream = (
        spark.readStream.schema(schemas.LOG_LINES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(lines_dir)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(checkpoint, batch_id)
        target = f"{out_dir.rstrip('/')}/rejects/{name}"
        if fs.exists(spark, target):
            return
        with fs.RunTables(spark, "rejects") as run:
            sinks.write_rejects(framing.rejects_of(framing.frame_outcomes(batch, f"{run.folder}/pieces")), target)

    return start_batches(stream, handle, checkpoint, available_now)


def start_dead_letters(
    spark: SparkSession,
    records_dir: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Publish dead-letter ranges (null text or id) of each micro-batch of record files."""
    stream = (
        spark.readStream.schema(schemas.LOG_RECORDS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(records_dir)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("source", "block", "seq", "event_id", "raw_text").distinct()
        sinks.write_dead_letters(
            reports.dead_letter_ranges(rows), f"{out_dir.rstrip('/')}/dead_letters/{batch_name(checkpoint, batch_id)}"
        )

    return start_batches(stream, handle, checkpoint, available_now)


# ------------------------------------------------------------- results -----

def stored_rows(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Rows stored by the stream's micro-batches (not the base tables), with their queue."""
    return sz.with_queue(ledger_io.load_ledger(spark, ledger_dir, ()))


def exported_queues(spark: SparkSession, out_dir: str) -> DataFrame:
    """The three queues as they stand, each row with its place in its queue."""
    return queue_segments.read_segments(spark, f"{out_dir.rstrip('/')}/queues")


def published_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_published(spark, f"{out_dir.rstrip('/')}/rejects", schemas.REJECTS)


def published_dead_letters(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_published(spark, f"{out_dir.rstrip('/')}/dead_letters", schemas.DEAD_LETTER_RANGES, "json")


def published_batch_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_published(spark, f"{out_dir.rstrip('/')}/metrics", schemas.BATCH_METRICS, "json")


def running_status_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """New rows per status over all committed micro-batches (three rows, zeros kept).

    Summed from the per-batch metrics rows, each published once, so a restart
    never counts a micro-batch twice.
    """
    m = reports.latest_batch_rows(published_batch_metrics(spark, out_dir))
    z = F.lit(0).cast("bigint")
    row = m.agg(
        F.coalesce(F.sum("sanitized_count"), z).alias(P.SANITIZED),
        F.coalesce(F.sum("sanitized_2_count"), z).alias(P.SANITIZED_2),
        F.coalesce(F.sum("review_count"), z).alias(P.REVIEW),
    )
    return row.unpivot([], list(P.STATUSES), "status", "event_count")
