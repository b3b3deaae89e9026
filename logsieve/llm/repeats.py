"""Find and remove long byte strings that occur more than once in a collection of texts.

Every 400-byte window holds an anchor: the position whose 64-byte string has
the smallest hash in the window. Equal windows have equal anchors, so only
windows around repeated anchors can repeat. Those are narrowed down in rounds:
a range of window starts is settled when the bytes that all its windows share
are unique (none repeats) or when the bytes that they span repeat (all do), and
split otherwise. Spark counts the strings by their hashes; texts of any length
and passages in any number of documents spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.common import checkpointed, keep_by_key, mix, text_key
from logsieve.sources.fs import RunTables

WINDOW_BYTES = 400
_ANCHOR_BYTES = 64
_WIDTHS = (48, 6, 1)

_NODES = "text_key long, anchor int, low int, high int, shared long, whole long"


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours."""
    blocks = np.concatenate([x, np.repeat(x[-1:], -len(x) % width)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


class ByteHashes:
    """64-bit hashes of any part of a text, from running sums."""

    _step = np.uint64(0x9E3779B97F4A7C15)
    _letters = np.random.default_rng(20).integers(0, 2**64, 256, np.uint64)
    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        n = len(data)
        if len(self._powers) < n + 1:
            size = 1 << (n + 1).bit_length()
            back = np.uint64(pow(int(self._step), -1, 2**64))
            ones = np.ones(size, np.uint64)
            ones[1:] = self._step
            type(self)._powers = np.multiply.accumulate(ones)
            ones[1:] = back
            type(self)._inverse = np.multiply.accumulate(ones)
        self.n = n
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self._letters[np.frombuffer(data, np.uint8)] * self._powers[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))

    def anchors(self, window: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start of every window's smallest ``size``-byte string, and the distances from it to its windows' starts."""
        if self.n < window:
            return (np.empty(0, np.int64),) * 3
        at = np.arange(self.n - size + 1)
        value = self.of(at, at + size) & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
        chosen = (_sliding_minimum(value, window - size + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], len(chosen)) - 1
        anchor = chosen[first]
        return anchor, anchor - last, anchor - first + 1


def _split(hashes: ByteHashes, nodes: tuple[np.ndarray, ...], width: int, window: int, span: int) -> tuple[np.ndarray, ...]:
    """Ranges of ``width`` distances between anchor and window start, with the hashes of what their windows share and span.

    ``whole`` is 0 where the range reaches over a text's edge.
    """
    anchor, low, high = nodes
    cell = low // width
    parts = (high - 1) // width - cell + 1
    first = np.repeat(np.cumsum(parts) - parts, parts)
    anchor, cell = np.repeat(anchor, parts), np.repeat(cell, parts) + np.arange(parts.sum()) - first
    low, high = cell * width, np.minimum(cell * width + width, span)
    some = np.maximum(low, anchor + window - hashes.n) <= np.minimum(high - 1, anchor)
    anchor, low, high = anchor[some], low[some], high[some]
    shared = hashes.of(anchor - low, anchor - high + 1 + window) ^ _salt(low, high)
    return anchor, low, high, shared, _whole(hashes, anchor, low, high, window)


def _salt(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return mix(low.astype(np.uint64) * np.uint64(1024) + high.astype(np.uint64))


def _whole(hashes: ByteHashes, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, window: int) -> np.ndarray:
    """Hashes of all that the windows of each range span."""
    start, end = anchor - high + 1, anchor - low + window
    found = hashes.of(np.maximum(start, 0), np.minimum(end, hashes.n)) ^ _salt(low, high) | np.uint64(1)
    return np.where((start >= 0) & (end <= hashes.n), found, np.uint64(0))


def _nodes(texts: DataFrame, width: int, window: int, size: int) -> DataFrame:
    """Ranges to count: around every anchor of a text, or the parts of the ranges given in ``nodes``."""
    given = "nodes" in texts.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column("text")):
                hashes = ByteHashes((text.as_py() or "").encode())
                if given:
                    nodes = batch.column("nodes")[row].values
                    nodes = tuple(np.asarray(nodes.field(k)).astype(np.int64) for k in ("anchor", "low", "high"))
                    parts = _split(hashes, nodes, width, window, window - size + 1)
                else:
                    nodes = hashes.anchors(window, size)
                    # Equal anchors meet whatever windows chose them.
                    parts = *nodes, hashes.of(nodes[0], nodes[0] + size), _whole(hashes, *nodes, window)
                if len(parts[0]):
                    found.append((np.full(len(parts[0]), row), *parts))
            if found:
                row, anchor, low, high, shared, whole = map(np.concatenate, zip(*found, strict=True))
                places = [pa.array(c.astype(np.int32)) for c in (anchor, low, high)]
                strings = [pa.array(c.view(np.int64)) for c in (shared, whole)]
                yield pa.record_batch([batch.column("text_key").take(pa.array(row)), *places, *strings], names=names)

    names = ["text_key", "anchor", "low", "high", "shared", "whole"]
    return texts.mapInArrow(run, _NODES)


def _repeated(nodes: DataFrame, string: str) -> DataFrame:
    """Hashes found at two places or more; copies of one text count as one place."""
    place = F.xxhash64("text_key", "anchor")
    ends = nodes.where(F.col(string) != 0).groupBy(string).agg(F.min(place).alias("a"), F.max(place).alias("b"))
    return ends.where("a != b").select(string)


def repeated_ranges(texts: DataFrame, tables: RunTables, window: int = WINDOW_BYTES, size: int = _ANCHOR_BYTES) -> DataFrame:
    """Where repeated windows start: (text_key, first, last) for texts given as (text_key, text)."""
    widths = (window - size + 1, *(w for w in _WIDTHS if w < window - size + 1))
    place = ["text_key", "anchor", "low", "high"]
    found = None
    asked = texts
    for width in widths:
        nodes = tables.write(_nodes(asked, width, window, size))
        nodes = tables.write(nodes.join(tables.write(_repeated(nodes, "shared")), "shared", "left_semi"))
        whole = tables.write(_repeated(nodes, "whole"))
        settled = nodes.join(whole, "whole", "left_semi")
        ranges = settled.select(
            "text_key", (F.col("anchor") - F.col("high") + 1).alias("first"), (F.col("anchor") - F.col("low")).alias("last")
        )
        found = ranges if found is None else found.union(ranges)
        if width > 1:
            rest = tables.write(nodes.join(whole, "whole", "left_anti").select(*place, "shared").distinct())
            # A settled range can still hold the second copy of an open window: one of each kind stays in play.
            kinds = settled.groupBy("whole").agg(F.min(F.struct(*place, "shared")).alias("n")).select("n.*")
            kinds = kinds.join(rest.select("shared").distinct(), "shared", "left_semi")
            rest = rest.select(place).union(kinds.select(place))
            rest = tables.write(rest.groupBy("text_key").agg(F.collect_list(F.struct(*place[1:])).alias("nodes")))
            asked = keep_by_key(texts, rest.select("text_key")).join(rest, "text_key").select("text_key", "text", "nodes")
    return found.distinct()


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove each byte covered by a ``window``-byte string that also starts anywhere else.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns per row
    doc_id, n_bytes, the kept text as bytes (``kept``), n_removed and n_spans,
    the number of removed runs. Null texts count as empty. Texts that occur in
    several rows repeat as a whole; texts shorter than the window stay.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    size = F.octet_length("text")
    copies = texts.where(size >= window).groupBy("text_key").agg(F.count("*").alias("n"), F.max(size).alias("bytes")).where("n > 1")
    whole = copies.select("text_key", F.lit(0).alias("first"), (F.col("bytes") - window).alias("last"))
    with RunTables(docs.sparkSession, "repeats") as tables:
        ranges = repeated_ranges(texts.where(size >= window).select("text_key", "text"), tables, window).union(whole)
        spans = checkpointed(ranges.groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, np.asarray(spans.values.field("first")), 1)
                np.add.at(edges, np.asarray(spans.values.field("last")) + window, -1)
                gone = np.cumsum(edges)[:-1] > 0
                starts = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                rows.append((len(data), int(gone.sum()), starts, data[~gone].tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (*[pa.int64()] * 3, pa.binary()), strict=True)]
            yield pa.record_batch([batch.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    keys = spans.select("text_key")
    clean = keep_by_key(texts, keys, "left_anti").select(
        "doc_id", F.coalesce(size, F.lit(0)).cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"),
        F.encode(F.coalesce("text", F.lit("")), "UTF-8"),
    )
    touched = keep_by_key(texts, keys).join(spans, "text_key").select("doc_id", "text", "spans")
    return touched.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").union(clean)
