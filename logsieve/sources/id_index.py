"""Stored ids as bitmaps, so that an append can tell new ids without reading stored rows.

Each row of an index holds the ids of one range of ``RANGE_IDS`` consecutive
numbers, a bit for each. The rows of a ledger part lie in a folder inside it
whose name readers of the part skip, so part and index are published together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDER = "_ids"
RANGE_IDS = 1 << 15  # the size of Spark's bitmaps
SCHEMA = "id_range long, bits binary"


def _range(event_id):
    return F.shiftright(event_id, 15)


def _place(event_id):
    return event_id.bitwiseAND(RANGE_IDS - 1)


def write(rows: DataFrame, path: str) -> None:
    """Write the index of the rows' ``event_id`` values, sorted by id range."""
    event_id = F.col("event_id")
    ids = rows.where(event_id.isNotNull()).groupBy(_range(event_id).alias("id_range"))
    bits = ids.agg(F.bitmap_construct_agg(_place(event_id)).alias("bits"))
    bits.repartitionByRange("id_range").sortWithinPartitions("id_range").write.parquet(path)


def read(spark: SparkSession, paths: list[str], id_range: tuple[int, int] | None = None) -> DataFrame:
    """Rows of several indexes; with ``id_range``, those that can hold an id between its two ends."""
    found = spark.read.schema(SCHEMA).parquet(*paths)
    return found.where(F.col("id_range").between(id_range[0] >> 15, id_range[1] >> 15)) if id_range else found


def without_ids(events: DataFrame, index: DataFrame) -> DataFrame:
    """Events whose id is in no bitmap; a null id is in none."""
    event_id = events["event_id"]
    place = _place(event_id)
    byte = F.conv(F.hex(F.substring(index["bits"], F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10)
    held = F.getbit(byte.cast("int"), place.bitwiseAND(7).cast("int")) == 1
    return events.join(index, (_range(event_id) == index["id_range"]) & held, "left_anti")
