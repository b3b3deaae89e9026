"""Ranges of event ids that a ledger lacks, and what is known about them.

Ids are merged in id order inside buckets cut at quantiles, and a small table
with one row per bucket carries the last stored id and the running counts into
the next ones. So a gap may span any number of buckets, no task sees the whole
ledger, and no id is joined with a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.operators.reports import quantile_bucketer


def _bucket_order(*order: str) -> Window:
    return Window.partitionBy("b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _earlier_buckets() -> Window:
    """All buckets before a row's own, in a table with one row per bucket."""
    return Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)


def missing_runs(ids: DataFrame, counted: dict[str, Column]) -> DataFrame:
    """Unbroken runs of integers between the stored ids: first_id, last_id and counts.

    ``ids`` has one row per event_id with a boolean ``stored``; rows that are
    not stored add to the counts of the run that they lie in, each to those of
    ``counted`` whose condition it meets.
    """
    bucket = quantile_bucketer(ids, "event_id")
    rows = ids.withColumns({"b": bucket(F.col("event_id")), "at": F.when(F.col("stored"), F.col("event_id"))})
    carried = rows.groupBy("b").agg(F.max("at").alias("top")).select("b", F.max("top").over(_earlier_buckets()).alias("carried"))
    before = Window.partitionBy("b").orderBy("event_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.max("at").over(before)).join(F.broadcast(carried), "b")
    rows = rows.withColumn("first_id", F.coalesce("inside", "carried") + 1).where("first_id is not null and first_id <= event_id")
    # The stored id after a run ends it. Runs beyond the last stored id have no end.
    ended = F.max(F.when(F.col("stored"), F.col("event_id") - 1)).alias("last_id")
    runs = rows.groupBy("first_id").agg(ended, *(F.count_if(~F.col("stored") & c).alias(n) for n, c in counted.items()))
    return runs.where("last_id >= first_id").select("first_id", "last_id", *counted)


def count_overlaps(ranges: DataFrame, others: DataFrame, first: str, last: str, out: str) -> DataFrame:
    """Add to each row of ``ranges`` how many ranges of ``others`` (lo, hi) share an id with it.

    That is the number of others that begin up to the range's end, less those
    that end before its start: two running counts, whatever the ranges' lengths.
    ``first`` has to identify a row of ``ranges``.
    """

    def points(df: DataFrame, x: Column, place: int, begun: int, ended: int, row: Column) -> DataFrame:
        return df.select(x.alias("x"), F.lit(place).alias("place"), F.lit(begun).alias("begun"), F.lit(ended).alias("ended"), row.alias("row"))

    none = F.lit(None).cast("long")
    # At one id: starts of ranges, then begins of others, ends of ranges, ends of others.
    rows = (
        points(ranges, F.col(first), 0, 0, 0, F.col(first))
        .union(points(others, F.col("lo"), 1, 1, 0, none))
        .union(points(ranges, F.col(last), 2, 0, 0, F.col(first)))
        .union(points(others, F.col("hi"), 3, 0, 1, none))
    )
    bucket = quantile_bucketer(ranges, first)
    rows = rows.withColumn("b", bucket(F.col("x")))
    totals = rows.groupBy("b").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    carried = totals.select("b", *(F.coalesce(F.sum(c).over(_earlier_buckets()), F.lit(0)).alias(f"{c}_earlier") for c in ("begun", "ended")))
    order = _bucket_order("x", "place")
    rows = rows.withColumns({c: F.sum(c).over(order) for c in ("begun", "ended")}).where("row is not null").join(F.broadcast(carried), "b")
    signed = F.when(F.col("place") == 2, F.col("begun") + F.col("begun_earlier")).otherwise(-F.col("ended") - F.col("ended_earlier"))
    counts = rows.groupBy(F.col("row").alias(first)).agg(F.sum(signed).alias(out))
    return ranges.join(counts, first)


def ledger_gaps(ledger: DataFrame, seen: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Every run of ids missing between the ledger's smallest and largest.

    ``seen`` has event_id and a boolean ``available``: whether a record with
    that id is at hand, or only known to be lost. Returns first_id and last_id
    (both included), n_ids, n_available and n_rejected (ids seen there, each
    once, and available if any of its records is), and n_dead_letters, the
    distinct dead-letter rows whose range of ids touches the gap. Null ids are
    left out. An empty ledger has no gaps.
    """
    ids = seen.select("event_id", F.lit(False).alias("stored"), "available").union(
        ledger.select("event_id", F.lit(True), F.lit(False))
    )
    ids = ids.where("event_id is not null").groupBy("event_id").agg(F.max("stored").alias("stored"), F.max("available").alias("available"))
    runs = missing_runs(ids, {"n_available": F.col("available"), "n_rejected": ~F.col("available")})
    ends = F.col("event_id_first"), F.col("event_id_last")
    others = dead_letters.distinct().select(F.least(*ends).alias("lo"), F.greatest(*ends).alias("hi"))
    return count_overlaps(runs, others, "first_id", "last_id", "n_dead_letters").select(
        "first_id", "last_id", (F.col("last_id") - F.col("first_id") + 1).alias("n_ids"), "n_available", "n_rejected", "n_dead_letters"
    )
