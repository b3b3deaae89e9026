"""Audit logs while they are still being written.

Files arrive in pieces that may cut a record anywhere, also across
micro-batches. The record that each source has open at the end of a
micro-batch is the stream's state: its lines, at most 51 a source, are stored
in a table named after the micro-batch and framed again together with the
source's next lines. A source never counts as ended.

Each micro-batch publishes its events once, and then the open records that it
leaves. A micro-batch that runs again after a crash finds the state that its
predecessor left, so it neither loses nor repeats a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from logsieve.functions import patterns as P
from logsieve.operators import framing, sanitize as sz
from logsieve.sources import fs, schemas, sinks
from logsieve.streaming.audit_stream import start_batches

_AUDITED = sz.AUDIT_COLUMNS[1:]
EVENTS = StructType([*schemas.REJECTS.fields[:4], StructField("reject_reason", StringType()), *schemas.AUDIT.fields[1:]])


def open_records(outcomes: DataFrame) -> DataFrame:
    """Where the record that each source has open starts: (source, head), head being its block and seq.

    Every valid header has one framing outcome. A record is open if it is its
    source's last and was given up only because the lines ended.
    """
    last = F.max(F.struct(F.struct("block", "seq").alias("head"), "outcome")).alias("last")
    heads = outcomes.where(F.col("outcome") != P.REJECT_BAD_HEADER).groupBy("source").agg(last)
    return heads.where(F.col("last.outcome") == P.REJECT_TRUNCATED).select("source", "last.head")


def lines_to_keep(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """Lines of the open records, without malformed headers, which were reported already."""
    at = F.struct("block", "seq")
    body = (at > F.col("head")) & ~F.col("line").startswith(P.START_PREFIX)
    return lines.join(heads, "source").where((at == F.col("head")) | body).select(*schemas.LOG_LINES.names)


def start_open_log_audit(
    spark: SparkSession, lines_dir: str, out_dir: str, checkpoint: str, max_files_per_trigger: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Audit pieces of log files (``source, block, seq, line``) as they arrive.

    The lines of a source have to arrive in (block, seq) order. Framed records
    and rejects are published in ``<out_dir>/events``, see ``audited_events``.
    """
    stream = spark.readStream.schema(schemas.LOG_LINES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(lines_dir)
    states, events = f"{out_dir.rstrip('/')}/open", f"{out_dir.rstrip('/')}/events"
    own: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:012d}"
        if fs.exists(spark, f"{states}/{name}"):
            return
        earlier = [s for s in fs.list_dirs(spark, states) if s[0] != "_" and s < name]
        if earlier:
            batch = batch.unionByName(spark.read.schema(schemas.LOG_LINES).parquet(f"{states}/{earlier[-1]}"))
        with fs.RunTables(spark, "open-logs") as run:
            outcomes = run.write(sz.sanitize(framing.frame_outcomes(batch, f"{run.folder}/pieces")))
            heads = run.write(open_records(outcomes))
            still_open = heads.select("source", "head.block", "head.seq")
            closed = outcomes.join(still_open, ["source", "block", "seq"], "left_anti")
            framed = F.col("outcome") == framing.RECORD
            closed = closed.select(
                "source", "block", "seq", "event_id", F.when(~framed, F.col("outcome")).alias("reject_reason"),
                *(F.when(framed, F.col(c)).alias(c) for c in _AUDITED),
            )
            sinks.publish_once(closed, f"{events}/{name}")
            # The pieces hold the lines of open records, so the batch isn't read again.
            last_lines = framing.last_lines(spark.read.schema(framing.LAST_LINES).parquet(f"{run.folder}/pieces"))
            sinks.publish_once(lines_to_keep(last_lines, heads), f"{states}/{name}")
        # Only the newest micro-batch can run again, and it needs the state before its own.
        own.append(f"{states}/{name}")
        if len(own) > 2:
            fs.remove_own(spark, own.pop(0))

    return start_batches(stream, handle, checkpoint, available_now)


def audited_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """All framed records with their audit, and all rejects with their reason, without raw text."""
    return sinks.read_published(spark, f"{out_dir.rstrip('/')}/events", EVENTS)
