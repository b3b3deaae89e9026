"""Pack documents into training sequences of a fixed number of tokens.

The packing problem is solved once for the histogram of piece lengths, which
has at most one entry per length however many documents there are. Spark then
numbers the pieces of each length and looks up every piece's place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.llm.common import checkpointed
from logsieve.llm.subwords import SubwordEncoder, read_tokenizer

SEQUENCE_TOKENS = 2048
END_ID = 0
_SIZES = 48
_SMALL_SHARE = 16
_BUCKETS = 256

_PIECE = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


@dataclass
class Run:
    """``count`` equal sequences from ``first`` on, with ``used`` tokens filled in each."""

    first: int
    count: int
    used: int


class Plan:
    """Which rank of which length goes where, for a histogram of piece lengths."""

    def __init__(self, counts: np.ndarray, capacity: int = SEQUENCE_TOKENS, sizes: int = _SIZES):
        self.capacity = capacity
        self.left = counts.astype(np.int64).copy()
        self.taken = np.zeros_like(self.left)
        self.slots: list[tuple[int, int, int, int, int]] = []  # length, first rank, sequences, first sequence, offset
        self.runs: list[Run] = []
        self.sequences = 0
        small = capacity // _SMALL_SHARE
        groups = self._groups(small, sizes)
        for config, times in configurations([g[0] for g in groups], [g[1] for g in groups], capacity):
            self._substitute(config, times, groups, small)
        for length in range(capacity, 0, -1):
            self._best_fit(length)
        self.table = np.array(self.slots, np.int64).reshape(-1, 5)
        self.table = self.table[np.lexsort((self.table[:, 1], self.table[:, 0]))]

    def _groups(self, small: int, sizes: int) -> list[tuple[int, int]]:
        """Large lengths in groups of about equal numbers: (longest length, number), longest first."""
        large = [(n, int(self.left[n])) for n in range(self.capacity, small, -1) if self.left[n]]
        if not sizes:
            return []
        share = max(1, -(-sum(c for _, c in large) // sizes))
        out: list[list[int]] = []
        for length, count in large:
            if not out or out[-1][1] >= share:
                out.append([length, 0])
            out[-1][1] += count
        return [(top, count) for top, count in out]

    def _put(self, length: int, run: Run, count: int) -> Run:
        """Place ``count`` pieces, one each, at the start of ``run``; the rest of it becomes a run of its own."""
        if count < run.count:
            self.runs.append(Run(run.first + count, run.count - count, run.used))
            run = Run(run.first, count, run.used)
        self.slots.append((length, int(self.taken[length]), count, run.first, run.used))
        self.taken[length] += count
        self.left[length] -= count
        return Run(run.first, count, run.used + length)

    def _substitute(self, config: list[int], times: int, groups: list[tuple[int, int]], small: int) -> None:
        """Fill ``times`` copies of a configuration of rounded sizes with actual lengths of the same groups."""
        open_runs = [Run(self.sequences, times, 0)]
        self.sequences += times
        for g in config:
            low = groups[g + 1][0] if g + 1 < len(groups) else small
            filled: list[Run] = []
            for run in open_runs:
                for length in range(groups[g][0], low, -1):
                    if not run.count:
                        break
                    if count := min(int(self.left[length]), run.count):
                        rest = Run(run.first + count, run.count - count, run.used)
                        filled.append(self._put(length, Run(run.first, count, run.used), count))
                        run = rest
                if run.count:
                    filled.append(run)
            open_runs = filled
        self.runs += open_runs

    def _best_fit(self, length: int) -> None:
        """Put the remaining pieces of one length into the fullest sequences that still hold them."""
        if not self.left[length]:
            return
        self.runs.sort(key=lambda r: r.used)
        waiting: list[Run] = []
        while self.left[length]:
            while self.runs and self.runs[-1].used + length > self.capacity:
                waiting.append(self.runs.pop())
            if self.runs:
                run = self.runs.pop()
            else:
                fit = self.capacity // length
                run = Run(self.sequences, -(-int(self.left[length]) // fit), 0)
                self.sequences += run.count
            while self.left[length] and run.used + length <= self.capacity:
                run = self._put(length, run, min(int(self.left[length]), run.count))
            waiting.append(run)
        self.runs += [r for r in waiting if r.used < self.capacity]

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        most = int(self.taken.max(initial=0)) + 1
        at = np.searchsorted(self.table[:, 0] * most + self.table[:, 1], length * most + rank, side="right") - 1
        slot = self.table[at]
        return slot[:, 3] + rank - slot[:, 1], slot[:, 4]


def best_plan(counts: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> Plan:
    """The plan with fewer sequences: grouped sizes and then best fit, or best fit for all lengths.

    Rounding up pays where a few sizes combine well; many small pieces favour
    best fit alone.
    """
    return min((Plan(counts, capacity, sizes) for sizes in (_SIZES, 0)), key=lambda p: p.sequences)


def configurations(sizes: list[int], counts: list[int], capacity: int) -> Iterator[tuple[list[int], int]]:
    """Few-size packing: combinations of sizes and how often to use each, by column generation.

    The linear relaxation is solved with a simplex over combinations; a
    knapsack finds the combination that improves it most. Rounding down leaves
    less than one sequence per size, which the caller's best fit takes up.
    """
    n = len(sizes)
    if not n:
        return
    basis = np.diag([float(capacity // s) for s in sizes])
    need = np.array(counts, float)
    for _ in range(60 * n):
        inverse = np.linalg.inv(basis)
        value = inverse.sum(axis=0)
        best, column = _knapsack(sizes, value, capacity)
        if best <= 1 + 1e-7:
            break
        amount, change = inverse @ need, inverse @ column
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(np.argmin(ratio))] = column
    for column, times in zip(basis.T, np.linalg.solve(basis, need), strict=True):
        if times >= 1:
            yield [g for g in range(n) for _ in range(int(column[g]))], int(times + 1e-6)


def _knapsack(sizes: list[int], value: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits."""
    room = np.arange(capacity + 1)
    before = room - np.array(sizes)[:, None]
    gain = np.where(before >= 0, value[:, None], -np.inf)
    before = np.maximum(before, 0)
    best, chosen = np.zeros(capacity + 1), []
    while True:  # one more item each time, until none adds value
        tried = best[before] + gain
        pick = tried.argmax(axis=0)
        top = tried[pick, room]
        better = top > best + 1e-12
        if not better.any():
            break
        chosen.append(np.where(better, pick, -1))
        best = np.where(better, top, best)
    column, left = np.zeros(len(sizes)), capacity
    for pick in reversed(chosen):
        if pick[left] >= 0:
            column[pick[left]] += 1
            left -= sizes[pick[left]]
    return float(best[capacity]), column


def cut_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document's ids and end id; of a cut document, the first piece may be shorter."""
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder(content.value)
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column("text")):
                ids = np.append(encoder.encode(text.as_py()), np.uint32(END_ID)).astype("<u4")
                head = len(ids) % capacity or capacity
                for piece, end in enumerate(range(head, len(ids) + 1, capacity)):
                    start = max(0, end - capacity)
                    rows.append((at, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            at, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch.column("doc_id").take(pa.array(at)), pa.array(piece.astype(np.int32)), start, length, crc]
            yield pa.record_batch([pa.array(c) for c in columns], names=_PIECE)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document in as few sequences of ``capacity`` tokens as the method finds.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null or empty
    text is one end id. Rows that repeat an id are packed as documents of their
    own. An empty table gives an empty result.
    """
    pieces = checkpointed(cut_documents(docs, tokenizer, capacity).withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(_BUCKETS)).cast("int")
    ))
    counts = checkpointed(pieces.groupBy("length", "bucket").count())
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts.groupBy("length").agg(F.sum("count")).collect():  # a row per length at most
        histogram[length] = count
    plan = docs.sparkSession.sparkContext.broadcast(best_plan(histogram, capacity))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(within) - 1).join(first, ["length", "bucket"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.value.place(np.asarray(batch.column("length")), np.asarray(batch.column("rank")))
            columns = [*batch.columns[:-1], pa.array(sequence), pa.array(offset)]
            yield pa.record_batch(columns, names=[*_PIECE, "sequence_id", "offset"])

    return ranked.select(*_PIECE, (F.col("first") + F.col("rank")).alias("rank")).mapInArrow(place, _PLACED)
