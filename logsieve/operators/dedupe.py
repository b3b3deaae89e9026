"""Keep one record per event id, the way the ledger's first write wins.

The winner of an id is its record with the lowest (source, block, seq), with
strings compared as binary. It is found with ``min`` over a struct, which Spark
aggregates partially on the map side: an id replayed millions of times is
reduced to one row per task before the shuffle, so a hot id never lands whole
on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.operators import sanitize as sz
from logsieve.sources import ledger as ledger_io

POSITION = ("source", "block", "seq")


def processable(records: DataFrame) -> DataFrame:
    """Records that can be audited: both id and text present."""
    return records.where(F.col("event_id").isNotNull() & F.col("raw_text").isNotNull())


def first_per_id(records: DataFrame, carry: tuple[str, ...] = ("raw_text",)) -> DataFrame:
    """One row per event_id: the lowest (source, block, seq), with ``carry`` columns.

    Rows equal in (source, block, seq) must be equal, so the choice is unique.
    """
    packed = F.struct(*[F.col(c) for c in POSITION], *[F.col(c) for c in carry])
    won = records.groupBy("event_id").agg(F.min(packed).alias("w"))
    return won.select("event_id", *[F.col(f"w.{c}").alias(c) for c in (*POSITION, *carry)])


def first_audited(records: DataFrame) -> DataFrame:
    """The audit of each id's first record: event_id, its position and the audit columns.

    Records are audited before they are compared, so no raw text is shuffled.
    """
    return first_per_id(sz.sanitize(processable(records)), carry=sz.AUDIT_COLUMNS[1:])


def new_events(winners: DataFrame, ledger: DataFrame) -> DataFrame:
    """Winners whose id no ledger row holds (id-only rows block too)."""
    return ledger_io.unseen(winners, ledger)
