"""What the operators of this package share: checkpoints, row keys, word hashes, sorted runs and components."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.sources import fs

SHINGLE_WORDS = 5
SIMILARITY = 0.8
_CHARACTERS = 1 << 18  # hashed at once
_LETTER, _SPACE = 1, 2
_WHITE = re.compile(r"\s")
_STEP = np.uint64(0xD1342543DE82EF95)
_EDGE_FANOUT = 16
_BROADCAST_KEYS = 1_000_000
_LARGE_GROUPS = 250_000


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there, so a lost executor costs no rerun."""
    fs.ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def text_key(text: str = "text") -> Column:
    """64-bit key of a text; null and empty texts share one key."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


class WordHashes:
    """64-bit hashes of the words between white space, by their lower-case letters and digits.

    Words without any of these are left out. The letters of many texts are
    hashed at once. That needs no table of known words, whose memory would grow
    with the vocabulary.
    """

    def __init__(self):
        self.kinds = _kinds()
        self.powers = np.cumprod(np.full(64, _STEP))

    def of(self, text: str | None) -> np.ndarray:
        """The hashes of a text's words, in order."""
        return next(self.each([text]))

    def each(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The hashes of each text's words, in order."""
        held: list[str] = []
        size = 0
        for text in texts:
            text = text.lower() if text else ""
            if size + len(text) > _CHARACTERS:
                yield from self._hashes(held)
                held, size = [], 0
            if len(text) > _CHARACTERS:
                yield np.concatenate([found for part in _parts(text) for found in self._hashes([part])])
            else:
                held.append(text)
                size += len(text)
        yield from self._hashes(held)

    def _hashes(self, texts: list[str]) -> list[np.ndarray]:
        codes = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        kind = self.kinds[codes]
        at = np.flatnonzero(kind == _LETTER)
        if not len(at):
            return [np.empty(0, np.uint64)] * len(texts)
        token = np.cumsum(kind == _SPACE, dtype=np.int32)[at]
        first = np.flatnonzero(np.diff(token, prepend=-1))
        size = np.diff(np.append(first, len(at)))
        if size.max() > len(self.powers):
            self.powers = np.cumprod(np.full(size.max(), _STEP))
        place = np.arange(len(at)) - np.repeat(first, size)
        found = mix(np.add.reduceat(codes[at] * self.powers[place], first))
        ends = np.cumsum([len(text) + 1 for text in texts])
        cuts = [0, *np.searchsorted(at[first], ends).tolist()]
        return [found[lo:hi] for lo, hi in pairwise(cuts)]


@cache
def _kinds() -> np.ndarray:
    """Whether each code point is a letter or digit, white space or something else."""
    kinds = np.zeros(sys.maxunicode + 1, np.uint8)
    for at in range(0, len(kinds), 1 << 12):
        some = list(map(chr, range(at, at + (1 << 12))))
        kinds[at : at + len(some)][list(map(str.isalnum, some))] = _LETTER
        kinds[at : at + len(some)][list(map(str.isspace, some))] = _SPACE
    return kinds


def _parts(text: str) -> Iterator[str]:
    """Cut a long text at white space."""
    at = 0
    while at < len(text):
        cut = _WHITE.search(text, at + _CHARACTERS)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run of all its words."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for j in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[j : j + len(total)]
    return mix(total)


def sorted_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut batches that arrive sorted by ``keys`` into one table per key, also across batch borders."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.asarray(batch.column(k)) for k in keys]
        change = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        starts = np.concatenate([[0], np.flatnonzero(change) + 1, [batch.num_rows]])
        for lo, hi in zip(starts[:-1], starts[1:], strict=True):
            key = tuple(c[lo] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def local_groups(linked: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each row of a symmetric boolean link matrix."""
    n = len(linked)
    whole, some = np.arange(n), np.flatnonzero(linked.any(axis=1))
    label = np.arange(len(some), dtype=np.int32)
    reach = linked[np.ix_(some, some)] | np.eye(len(some), dtype=bool)
    while len(some):
        low = np.where(reach, label[None, :], np.int32(n)).min(axis=1)
        low = low[low]
        if (low == label).all():
            break
        label = low
    whole[some] = some[label]
    return whole


def group_edges(label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect each local group as a flat tree, so that no node gets many of them."""
    order = np.argsort(label, kind="stable")
    starts = np.flatnonzero(np.diff(label[order], prepend=-1))
    first = np.repeat(starts, np.diff(np.append(starts, len(order))))
    place = np.arange(len(order)) - first
    child = place > 0
    parent = first + (place - 1) // _EDGE_FANOUT
    return order[child], order[parent[child]]


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected edges (a, b): (node, component), the smallest node of each.

    Every round joins each node to the first of its neighbours in an order
    drawn anew, and contracts the graph. That shrinks chains and stars alike by
    a constant share. Edges, nodes and links stay in Spark; only whether edges
    remain reaches the driver.
    """
    with fs.RunTables(edges.sparkSession, "components") as tables:
        a, b = edges.columns[:2]
        edges = tables.write(_between_groups(edges.select(F.col(a).alias("a"), F.col(b).alias("b"))))
        found = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
        turn = 0
        while not edges.isEmpty():
            turn += 1
            rank = F.struct(F.xxhash64("b", F.lit(turn)), "b")
            own = F.struct(F.xxhash64("a", F.lit(turn)), F.col("a").alias("b"))
            up = edges.union(edges.select("b", "a")).groupBy("a").agg(F.min(rank).alias("best"))
            up = tables.write(up.select(F.col("a").alias("node"), F.least("best", own)["b"].alias("up")))
            for end in ("a", "b"):
                edges = edges.join(up.withColumnsRenamed({"node": end, "up": "next"}), end).drop(end).withColumnRenamed("next", end)
            edges = tables.write(_between_groups(edges))
            found = found.join(up.withColumnRenamed("node", "root"), "root", "left").select("node", F.coalesce("up", "root").alias("root"))
        found = tables.write(found)
        least = tables.write(found.groupBy("root").agg(F.min("node").alias("component")))
        return checkpointed(found.join(least, "root").select("node", "component"))


def _between_groups(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()


def keep_by_key(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Semi or anti join by the one column of ``keys``, without a shuffle of ``df`` while the keys are few.

    Up to a million distinct keys are broadcast; beyond that, both sides are shuffled.
    """
    few = keys.limit(_BROADCAST_KEYS + 1).count() <= _BROADCAST_KEYS
    return df.join(F.broadcast(keys) if few else keys, keys.columns[0], how)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, n_rows: int, size: str = "group_size") -> DataFrame:
    """Add to each row the columns of its group, whatever share of the rows one group holds.

    ``groups`` has one row per non-null ``key`` and its number of rows in
    ``size``. Groups with more than a 250,000th of all ``n_rows`` are
    broadcast; there are at most 250,000 of them. The others are joined by a
    shuffle, in which no group can overload a task.
    """
    bound = max(100, n_rows // _LARGE_GROUPS)
    groups = checkpointed(groups)
    large = groups.where(F.col(size) > bound)
    rest = rows.join(F.broadcast(large.select(key)), key, "left_anti")
    return rows.join(F.broadcast(large), key).unionByName(rest.join(groups.where(F.col(size) <= bound), key))
