"""Share of records that are rejected, by the day that they arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions import patterns as P
from logsieve.operators import framing

_DAY_MICROS = 86_400_000_000


def utc_date(time: Column) -> Column:
    """Date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / _DAY_MICROS).cast("int"))


def reject_rate_by_day(outcomes: DataFrame, deliveries: DataFrame, checked: DataFrame) -> DataFrame:
    """Rejects per day and reason, with their share of all records of that day.

    ``outcomes`` are framing outcomes of log files, ``deliveries`` says when
    files (source) arrived (received_at), the earliest time counting, and
    ``checked`` has one row per spool record with received_at and
    reject_reason. Framed records without an id count as rejected too. A
    null date stands for files that nobody saw arriving.
    """
    lost = F.when(F.col("outcome") != framing.RECORD, F.col("outcome")).when(F.col("event_id").isNull(), P.REJECT_NULL_ID)
    # Counted per file first, so that the join with the deliveries is small.
    by_file = outcomes.groupBy("source", lost.alias("reason")).agg(F.count("*").alias("n"))
    arrived = deliveries.groupBy("source").agg(F.min("received_at").alias("received_at"))
    framed = by_file.join(arrived, "source", "left").select(utc_date(F.col("received_at")).alias("arrival_date"), "reason", "n")
    spooled = checked.select(utc_date(F.col("received_at")), "reject_reason", F.lit(1).cast("long"))
    rows = framed.union(spooled)

    by_day, by_reason = ["arrival_date"], ["arrival_date", "reason"]
    sums = rows.groupingSets([by_day, by_reason], *by_reason).agg(F.sum("n").alias("n_rejects"), F.grouping("reason").alias("whole_day"))
    total = F.max(F.when(F.col("whole_day") == 1, F.col("n_rejects"))).over(Window.partitionBy("arrival_date"))
    return (
        sums.withColumn("n_records", total).where("whole_day = 0 and reason is not null")
        .select("arrival_date", "reason", "n_rejects", "n_records", (F.col("n_rejects") / F.col("n_records")).alias("reject_rate"))
    )
