"""Trace event ids through the service: delivery, losses, dead letters, ledger and queues."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.operators import framing, gaps
from logsieve.sources import queues

_COUNTS = ("n_log_records", "n_spool_records", "n_lost")


def sightings(outcomes: DataFrame, records: DataFrame, ledger: DataFrame, exported: DataFrame) -> DataFrame:
    """One narrow row per place where an id turns up: a framing outcome, a spool record, the ledger or a queue line.

    Spool records that were delivered twice, with equal (source, block, seq),
    count once. Null ids are left out.
    """

    def seen(df: DataFrame, count: Column | None = None, stored: bool = False, queue: Column | None = None) -> DataFrame:
        none = F.lit(None).cast("string")
        return df.select("event_id", (none if count is None else count).alias("count"), F.lit(stored).alias("stored"), (none if queue is None else queue).alias("queue"))

    spool = records.select("source", "block", "seq", "event_id", F.col("raw_text").isNotNull().alias("has_text")).distinct()
    parts = (
        seen(outcomes, F.when(F.col("outcome") == framing.RECORD, "n_log_records").otherwise("n_lost")),
        seen(spool, F.when(F.col("has_text"), "n_spool_records").otherwise("n_lost")),
        seen(ledger, stored=True),
        seen(exported, queue=queues.queue_of_file(F.col("file"))),
    )
    return reduce(DataFrame.union, parts).where("event_id is not null")


def per_event(rows: DataFrame) -> DataFrame:
    """Sightings summed up per id in one grouping; ``queues`` holds the different queue folders in order."""
    return rows.groupBy("event_id").agg(
        *(F.count_if(F.coalesce(F.col("count") == name, F.lit(False))).alias(name) for name in _COUNTS),
        F.max("stored").alias("stored"),
        F.sort_array(F.collect_set("queue")).alias("queues"),
    )


def with_dead_letters(events: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Add how many different dead-letter rows have each id in their range, whose ends may come in either order."""
    ends = F.col("event_id_first"), F.col("event_id_last")
    ranges = dead_letters.distinct().select(F.least(*ends).alias("lo"), F.greatest(*ends).alias("hi"))
    counted = gaps.count_overlaps(events, ranges, "event_id", "event_id", "n_dead_letters")
    return counted.select("event_id", *_COUNTS, "n_dead_letters", "stored", "queues")
