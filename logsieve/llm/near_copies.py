"""Near-duplicate join of documents by the Jaccard similarity of their five-word runs.

Each document gets a MinHash signature that is read as the keys of a forest of
prefix tries. Documents meet where a trie holds them under a common prefix; the
prefix starts at full depth and is shortened until a pair at the wanted
similarity meets in some trie with the target probability. Documents that meet,
directly or through others, form a neighbourhood, and all pairs within one are
compared exactly, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.common import (
    SIMILARITY,
    WordHashes,
    checkpointed,
    components,
    group_edges,
    keep_by_key,
    local_groups,
    shingles,
    sorted_runs,
    text_key,
)

TREES = 20
MAX_DEPTH = 12
RECALL = 0.99
_BLOCK_ROWS = 512
_CHUNK = 2048


def prefix_depth(similarity: float, trees: int = TREES, depth: int = MAX_DEPTH, recall: float = RECALL) -> int:
    """Longest prefix at which a pair of this similarity shares one in some trie with the target probability."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


class Forest:
    """Keys of a document in every trie: hashes of its signature's prefixes."""

    def __init__(self, trees: int, depth: int):
        rng = np.random.default_rng(7)
        self.trees, self.depth = trees, depth
        self.turn = rng.integers(0, 2**32, trees * depth, np.uint32)
        self.scale = rng.integers(0, 2**31, trees * depth, np.uint32) * np.uint32(2) + np.uint32(1)

    def keys(self, grams: np.ndarray) -> np.ndarray:
        low = (grams >> np.uint64(32)).astype(np.uint32)
        least = np.full(self.trees * self.depth, 2**32 - 1, np.uint32)
        for i in range(0, len(low), _CHUNK):
            np.minimum(least, ((low[i : i + _CHUNK, None] ^ self.turn) * self.scale).min(axis=0), out=least)
        total = np.arange(self.trees, dtype=np.uint64)
        for level in least.reshape(self.trees, self.depth).T:
            total = (total ^ level) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
        return total.view(np.int64)


def _trie_keys(texts: DataFrame, trees: int, depth: int) -> DataFrame:
    """(text_key, keys): the prefix of each distinct text with words in every trie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, forest = WordHashes(), Forest(trees, depth)
        for batch in batches:
            grams = [shingles(w) for w in words.each(t.as_py() for t in batch.column("text"))]
            some = [i for i, g in enumerate(grams) if len(g)]
            if some:
                keys = pa.array(np.concatenate([forest.keys(grams[i]) for i in some]))
                ends = pa.array(np.arange(len(some) + 1, dtype=np.int32) * trees)
                columns = [batch.column("text_key").take(pa.array(some)), pa.ListArray.from_arrays(ends, keys)]
                yield pa.record_batch(columns, names=["text_key", "keys"])

    return texts.mapInArrow(run, "text_key long, keys array<long>")


def _neighbourhoods(keys: DataFrame) -> DataFrame:
    """(node, component): texts that meet in a trie, directly or through others."""
    met = keys.select("text_key", F.explode("keys").alias("prefix"))
    first = met.groupBy("prefix").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"))
    first = checkpointed(first.where("low < high").select("prefix", "low"))
    edges = met.join(first, "prefix").select(F.col("text_key").alias("a"), F.col("low").alias("b"))
    return components(edges)


def shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each pair of sorted sets shares."""
    n = len(sets)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    place = np.cumsum(common) - 1
    keep = common[column]
    row, column = row[keep], place[column[keep]]
    total = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for at in range(0, int(common.sum()), columns):
        lo, hi = np.searchsorted(column, [at, at + columns])
        marks = np.zeros((n, min(columns, int(common.sum()) - at)), np.float32)
        marks[row[lo:hi], column[lo:hi] - at] = 1
        total += marks @ marks.T
    np.fill_diagonal(total, [len(s) for s in sets])
    return total


def _links(texts: DataFrame, similarity: float) -> DataFrame:
    """Compare the texts of each neighbourhood in pairs of blocks: (text_key, n_links, linked_to)."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            sets = [np.unique(shingles(w)).tobytes() for w in words.each(t.as_py() for t in batch.column("text"))]
            columns = [batch.column(c) for c in ("text_key", "copies", "component", "block", "blocks")]
            yield pa.record_batch([*columns, pa.array(sets, pa.binary())], names=names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[list[np.ndarray]] = [[], [], []]
        for group in sorted_runs(batches, ["component", "left", "right"]):
            key, copies, block = (group.column(c).to_numpy() for c in ("text_key", "copies", "block"))
            _, one = np.unique(key, return_index=True)
            key, copies, block = key[one], copies[one], block[one]
            values = group.column("grams")
            sets = [np.frombuffer(values[int(i)].as_py(), np.uint64) for i in one]
            size = np.array([len(s) for s in sets])
            shared = shared_counts(sets)
            linked = shared >= similarity * (size[:, None] + size - shared) - 1e-4
            np.fill_diagonal(linked, False)
            if block.min() != block.max():  # pairs within a block are counted where it meets itself
                linked &= block[:, None] != block
            child, parent = group_edges(local_groups(linked))
            out[0] += [key, key[child]]
            out[1] += [linked @ copies, np.zeros(len(child), np.int64)]
            out[2] += [key, key[parent]]
            if len(out[0]) > 2000:
                yield _record(out)
                out = [[], [], []]
        if out[0]:
            yield _record(out)

    names = ["text_key", "copies", "component", "block", "blocks", "grams"]
    sets = texts.mapInArrow(grams, "text_key long, copies long, component long, block int, blocks int, grams binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = sets.select("*", other).select(
        "*", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")
    ).drop("other", "blocks")
    pairs = pairs.repartition("component", "left", "right").sortWithinPartitions("component", "left", "right")
    return pairs.mapInArrow(compare, "text_key long, n_links long, linked_to long")


def _record(out: list[list[np.ndarray]]) -> pa.RecordBatch:
    columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in out]
    return pa.record_batch(columns, names=["text_key", "n_links", "linked_to"])


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Link documents that share at least ``similarity`` of their five-word runs.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per document: doc_id, text_key (equal texts share one), n_links (other
    documents linked to it, copies included), group_id (smallest doc_id
    reachable by links) and kept (true for the text that stands for its group).
    Words are runs of letters and digits in lower case. Texts of fewer than
    five words are one run; null texts and texts without a word link with
    nothing and stand for themselves.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    keys = checkpointed(_trie_keys(texts, TREES, prefix_depth(similarity)).groupBy("text_key").agg(F.first("keys").alias("keys")))
    near = _neighbourhoods(keys)
    sizes = near.groupBy("component").agg(F.ceil(F.count("*") / _BLOCK_ROWS).cast("int").alias("blocks"))
    copies = checkpointed(
        texts.groupBy("text_key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    )
    block = F.pmod(F.xxhash64("text_key", F.lit(1)), "blocks").cast("int").alias("block")
    asked = checkpointed(
        near.withColumnRenamed("node", "text_key").join(sizes, "component").join(copies, "text_key")
        .select("text_key", "copies", "first_id", "component", "blocks", block)
    )
    one = keep_by_key(texts, asked.select("text_key")).join(asked, "text_key")
    one = one.where(F.col("doc_id").eqNullSafe(F.col("first_id")))
    links = checkpointed(_links(one, similarity))
    groups = components(links.select(F.col("text_key").alias("a"), F.col("linked_to").alias("b")))
    found = copies.join(groups.withColumnRenamed("node", "text_key"), "text_key", "left").join(
        links.groupBy("text_key").agg(F.sum("n_links").alias("others")), "text_key", "left"
    )
    found = found.select("text_key", "copies", "first_id", "others", F.coalesce("component", "text_key").alias("component"))
    least = F.min(F.struct(F.col("first_id").isNull(), "first_id", "text_key"))
    heads = checkpointed(found.groupBy("component").agg(least.alias("head")))
    found = checkpointed(found.join(heads, "component").join(keys.select("text_key", F.lit(True).alias("worded")), "text_key", "left"))
    own = F.when(F.col("worded"), F.col("copies") - 1 + F.coalesce("others", F.lit(0))).otherwise(0)
    return texts.select("doc_id", "text_key").join(found, "text_key").select(
        "doc_id",
        "text_key",
        own.cast("long").alias("n_links"),
        F.when(F.col("worded"), F.col("head.first_id")).otherwise(F.col("doc_id")).alias("group_id"),
        (F.col("worded").isNull() | ((F.col("head.text_key") == F.col("text_key")) & F.col("doc_id").eqNullSafe(F.col("head.first_id")))).alias("kept"),
    )


def one_per_group(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without those that repeat an earlier one exactly or nearly; all columns stay.

    Of each group the text of the smallest doc_id stays, once. Texts without a word always stay.
    """
    found = near_copies(docs, similarity).select(F.xxhash64("doc_id", "text_key").alias("row_key"), "n_links", "kept")
    found = checkpointed(found.groupBy("row_key").agg(F.count("*").alias("n"), F.max("n_links").alias("links"), F.max("kept").alias("kept")))
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    rows = docs.select(F.xxhash64(F.col("doc_id").cast("long"), text_key()).alias("row_key"), own)
    left = keep_by_key(rows, found.where("not kept").select("row_key"), "left_anti")
    again = found.where("kept and n > 1 and links > 0").select("row_key")
    once = keep_by_key(left, again).dropDuplicates(["row_key"])
    return keep_by_key(left, again, "left_anti").union(once).select("doc.*")
