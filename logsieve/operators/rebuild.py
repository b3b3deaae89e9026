"""Audit stored events again from the records that are still kept."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.operators import reports, sanitize as sz

_AUDITED = sz.AUDIT_COLUMNS[1:]


def audited_first(*feeds: DataFrame) -> DataFrame:
    """The audit of each id's first record, by source, block and seq, then by feed: (event_id, audited).

    Records are audited before they are compared, so that no raw text is
    shuffled. Records without an id or text are left out.
    """
    parts = []
    for place, records in enumerate(feeds):
        kept = records.where("event_id is not null and raw_text is not null").select("source", "block", "seq", "event_id", "raw_text")
        order = F.struct("source", "block", "seq", F.lit(place).alias("feed"), F.struct(*_AUDITED).alias("audited"))
        parts.append(sz.sanitize(kept).select("event_id", order.alias("record")))
    every = reduce(DataFrame.union, parts)
    return every.groupBy("event_id").agg(F.min("record").alias("record")).select("event_id", "record.audited")


def rebuild_rows(ledger: DataFrame, audited: DataFrame) -> DataFrame:
    """Every ledger row with its new values, and ``outcome``: what became of it.

    ``kept`` rows have no record left and stay as stored. The others are
    ``completed`` if only their id was stored, ``unchanged`` or ``changed``.
    Ids that the ledger lacks are not added.
    """
    rows = ledger.join(audited, "event_id", "left")
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"audited.{c}")) for c in _AUDITED))
    found = F.col("audited").isNotNull()
    outcome = F.when(~found, "kept").when(reports.id_only(), "completed").when(same, "unchanged").otherwise("changed")
    return rows.select(
        "event_id", *(F.when(found, F.col(f"audited.{c}")).otherwise(F.col(c)).alias(c) for c in _AUDITED), outcome.alias("outcome")
    )
