"""Find documents with equal texts by a Bloom filter over their hashes.

The first pass counts the filter positions of all texts and keeps those that
were hit more than once, as bitmaps. The second pass tests every text against
them. A text with a position of its own is unique and passes straight through;
only the rest are shuffled and compared by their SHA-256 digests. The filter
can therefore send unique texts into the comparison, but never lose a copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.llm.common import checkpointed, join_groups, keep_by_key

#: Filter positions per text, before the total is rounded up to a power of two.
_BITS_PER_TEXT = 16
#: Positions in one bitmap, as ``bitmap_construct_agg`` has them.
_BITMAP_BITS = 32_768
#: White space that counts as one space where it stands together.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalized(text: str = "text") -> Column:
    """The text that is compared: runs of white space as one space, null as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " ")


def _positions(bitmaps: int) -> tuple[Column, list[Column]]:
    """The bitmap that a digest belongs to, and its two positions there."""
    h = F.xxhash64("digest")
    return (
        F.pmod(h, F.lit(bitmaps)).cast("int"),
        [F.shiftrightunsigned(h, n).bitwiseAND(_BITMAP_BITS - 1).cast("int") for n in (34, 49)],
    )


def repeated_positions(prints: DataFrame, bitmaps: int) -> DataFrame:
    """Bitmaps (bitmap, bits) of the filter positions that several rows of ``digest`` hit."""
    bitmap, places = _positions(bitmaps)
    hit = prints.select(F.explode(F.array_distinct(F.array(*[bitmap * F.lit(_BITMAP_BITS).cast("long") + p for p in places]))).alias("place"))
    often = hit.groupBy("place").count().where("count > 1")
    number = F.floor(F.col("place") / _BITMAP_BITS).cast("int")
    return often.groupBy(number.alias("bitmap")).agg(F.bitmap_construct_agg(F.col("place") % _BITMAP_BITS).alias("bits"))


def _is_set(place: Column) -> Column:
    byte = F.conv(F.hex(F.substring(F.col("bits"), F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) != 0


def exact_copies(docs: DataFrame, filter_mb: int = 64) -> DataFrame:
    """Group of equal texts of every row, and whether the row stays.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: doc_id, keep_id (smallest doc_id of the equal texts),
    group_size, kept and text_sha256, the digest of the compared text. Texts
    are equal when they are identical after each run of white space became one
    space. Null and empty texts are equal. Of rows that repeat with the same
    doc_id and text one stays. A null doc_id stays only if its group has no
    other. An empty table gives an empty result.

    The filter takes 2 bytes a document and at most ``filter_mb`` (a power of
    two); it is broadcast. Beyond that size more unique texts take part in the
    comparison, and the result is the same.
    """
    text = docs.select("doc_id", F.unhex(F.sha2(F.encode(normalized(), "UTF-8"), 256)).alias("digest"))
    prints = checkpointed(text.withColumn("row", F.monotonically_increasing_id()))
    rows = prints.count()
    wanted = max(1, rows * _BITS_PER_TEXT // _BITMAP_BITS)
    bitmaps = min(1 << (wanted - 1).bit_length(), filter_mb * 2**20 * 8 // _BITMAP_BITS)

    bitmap, places = _positions(bitmaps)
    tested = prints.withColumn("bitmap", bitmap).join(F.broadcast(repeated_positions(prints, bitmaps)), "bitmap", "left")
    maybe = F.coalesce(_is_set(places[0]) & _is_set(places[1]), F.lit(False))
    tested = checkpointed(tested.select("doc_id", "digest", "row", maybe.alias("maybe")))

    found = tested.where("maybe").drop("maybe")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first")
    groups = found.groupBy("digest").agg(first, F.count("*").alias("group_size"))
    found = join_groups(found, groups, "digest", rows).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("first.row") == F.col("row")).alias("kept"), "digest"
    )
    alone = tested.where("not maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    return alone.union(found).withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without those whose text a row with a smaller doc_id has.

    Rows that share a doc_id stay together if one of them stays.
    """
    stays = exact_copies(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    return keep_by_key(docs, checkpointed(stays.where("not kept").select("doc_id")), "left_anti")
