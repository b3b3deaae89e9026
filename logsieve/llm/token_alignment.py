"""Align the tokens that two tokenizers cut the same texts into.

Both token sequences cover the same bytes. Where tokens of both end at the same
byte, the text can be cut. The alignment divides and conquers: it finds such a
cut near the middle of a stretch, and goes on with the stretches on both sides.
A stretch without a cut inside is a group of tokens that belong together. All
stretches of many texts are searched at once, level by level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.common import checkpointed
from logsieve.llm.subwords import SubwordEncoder

#: Texts are aligned together until they have this many bytes.
_TOGETHER = 1 << 20
_PAIRS = "pairs array<struct<pair: long, links: int>>"


class BytePieces:
    """A byte-level vocabulary: token ids, and the bytes that each stands for."""

    def __init__(self, content: str):
        self.encoder = SubwordEncoder(content)
        full = self.encoder.full
        self.pieces = [b"" if i in full._special_tokens.values() else full.decode_single_token_bytes(i) for i in range(self.encoder.size)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoder.full.encode_ordinary(t) for t in texts]


class SentencePieces:
    """A vocabulary of sentence pieces, which puts a space before the text itself."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.pieces = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def vocabulary_size(piece_model: bytes) -> int:
    """Number of ids of a sentence-piece model."""
    return sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()


def _cut_near_middle(a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each stretch of a-tokens, one before its last that ends where a b-token does; -1 if there is none.

    Looks at the middle first and then at tokens farther and farther away,
    each by bisection in the other sequence.
    """
    cut_a = np.full(len(low), -1)
    cut_b = np.full(len(low), -1)
    middle = (low + high - 2) // 2
    left = np.arange(len(low))
    near, far = 0, 1
    while len(left):
        away = np.arange(near, far)
        asked = middle[left, None] + np.stack([-away, away], 1).ravel()
        inside = (asked >= low[left, None]) & (asked < high[left, None] - 1)
        end = a_ends[np.where(inside, asked, 0)]
        at = np.searchsorted(b_ends, end)
        shared = inside & (b_ends[at] == end)
        row, column = np.arange(len(left)), shared.argmax(axis=1)
        found = shared[row, column]
        cut_a[left[found]] = asked[row, column][found]
        cut_b[left[found]] = at[row, column][found]
        more = ~found & ((middle[left] - far >= low[left]) | (middle[left] + far < high[left] - 1))
        left, near, far = left[more], far, 2 * far
    return cut_a, cut_b


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the a-tokens and of the b-tokens that end at a shared cut.

    Takes the ascending ends of all tokens, and the indexes of tokens known to
    end at a cut, the last ones included.
    """
    a_marks, b_marks = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    a_marks[a_cuts], b_marks[b_cuts] = True, True
    a_high, b_high = a_cuts + 1, b_cuts + 1
    a_low, b_low = np.append(0, a_high[:-1]), np.append(0, b_high[:-1])
    while len(a_low):
        wide = (a_high - a_low > 1) & (b_high - b_low > 1)
        a_low, a_high, b_low, b_high = a_low[wide], a_high[wide], b_low[wide], b_high[wide]
        a, b = _cut_near_middle(a_ends, b_ends, a_low, a_high)
        cut = a >= 0
        a, b = a[cut] + 1, b[cut] + 1
        a_marks[a - 1], b_marks[b - 1] = True, True
        a_low, a_high = np.stack([a_low[cut], a], 1).ravel(), np.stack([a, a_high[cut]], 1).ravel()
        b_low, b_high = np.stack([b_low[cut], b], 1).ravel(), np.stack([b, b_high[cut]], 1).ravel()
    return a_marks, b_marks


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, a_marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an a-token and a b-token, by index, that share bytes."""
    last = np.searchsorted(b_ends, a_ends)
    first = np.append(0, last[:-1] + a_marks[:-1])
    n = last - first + 1
    a = np.repeat(np.arange(len(a_ends)), n)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(n) - n - first, n)


class Aligner:
    """Aligns lists of texts; see ``align_tokens`` for what each gets."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        self.a, self.b = BytePieces(byte_vocabulary), SentencePieces(piece_model)
        self.a_lengths, self.b_lengths = (np.array([len(p) for p in v.pieces]) for v in (self.a, self.b))
        # How a token is written: the first of a group, and the others.
        marks = (b";", self.a), (b",", self.a), (b"|", self.b), (b",", self.b)
        self.written = [mark + b"%d" % i for mark, v in marks for i in range(len(v.pieces))]

    def align(self, texts: list[str]) -> list[tuple]:
        """(n_a, n_b, n_groups, groups, pairs, links of each pair) of each text."""
        found: list[tuple] = [(0, 0, 0, b"", np.empty(0, np.int64), np.empty(0, np.int32))] * len(texts)
        a_ids, b_ids = self.a.encode([f" {t}" for t in texts]), self.b.encode(texts)
        whole = [
            i for i, t in enumerate(texts)
            if t and (data := f" {t}".encode()) == b"".join(map(self.b.pieces.__getitem__, b_ids[i]))
            and data == b"".join(map(self.a.pieces.__getitem__, a_ids[i]))
        ]
        if whole:
            for i, row in zip(whole, self._aligned([a_ids[i] for i in whole], [b_ids[i] for i in whole]), strict=True):
                found[i] = row
        return found

    def _aligned(self, a_ids: list[list[int]], b_ids: list[list[int]]) -> Iterator[tuple]:
        a_ends_of, b_ends_of = np.cumsum([len(x) for x in a_ids]), np.cumsum([len(x) for x in b_ids])
        a_all, b_all = (np.fromiter((i for x in ids for i in x), np.int64, n) for ids, n in ((a_ids, a_ends_of[-1]), (b_ids, b_ends_of[-1])))
        a_ends, b_ends = np.cumsum(self.a_lengths[a_all]), np.cumsum(self.b_lengths[b_all])
        a_marks, b_marks = shared_cuts(a_ends, b_ends, a_ends_of - 1, b_ends_of - 1)

        # Tokens in the order of groups, those of the first tokenizer before the others.
        a_first, b_first = np.append(True, a_marks[:-1]), np.append(True, b_marks[:-1])
        a_group, b_group = np.cumsum(a_first) - 1, np.cumsum(b_first) - 1
        a_place = np.arange(len(a_all)) + np.flatnonzero(b_first)[a_group]
        b_place = np.arange(len(b_all)) + np.append(np.flatnonzero(a_first)[1:], len(a_all))[b_group]
        n_a, n_b = len(self.a.pieces), len(self.b.pieces)
        written = np.empty(len(a_all) + len(b_all), np.int64)
        written[a_place] = a_all + np.where(a_first, 0, n_a)
        written[b_place] = b_all + np.where(b_first, 2 * n_a, 2 * n_a + n_b)

        a, b = overlaps(a_ends, b_ends, a_marks)
        text = np.repeat(np.arange(len(a_ids)), np.diff(a_ends_of, prepend=0))
        size = n_a * n_b
        pairs, links = np.unique(text[a] * size + a_all[a] * n_b + b_all[b], return_counts=True)
        edges = np.searchsorted(pairs, np.arange(len(a_ids) + 1) * size)
        groups = np.bincount(text, a_marks, len(a_ids)).astype(int)
        start = 0
        for i, (a_end, b_end) in enumerate(zip(a_ends_of, b_ends_of, strict=True)):
            names = b"".join(map(self.written.__getitem__, written[start : a_end + b_end].tolist()))
            part = slice(edges[i], edges[i + 1])
            yield len(a_ids[i]), len(b_ids[i]), int(groups[i]), names[1:], pairs[part] - i * size, links[part].astype(np.int32)
            start = a_end + b_end


def _together(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts with about ``_TOGETHER`` bytes; a longer text is alone."""
    start, total = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if i > start and total + n > _TOGETHER:
            yield start, i
            start, total = i, 0
        total += n
    if len(lengths):
        yield start, len(lengths)


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: bytes) -> DataFrame:
    """Tokens of both vocabularies in each text, in the smallest groups that cover the same bytes.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and the contents
    of a byte-level ``tokenizer.json`` and of a sentence-piece model. The first
    encodes the text with a space before it, as the second does by itself;
    special tokens in a text are plain text. Returns one row per input row:
    doc_id, n_a and n_b (tokens), n_groups, groups and pairs. groups is text,
    ``a1,a2|b1;a3|b2,b3`` for two groups of token ids. pairs has each pair of
    ids whose tokens share bytes, as a * (size of the second vocabulary) + b,
    with its number of links. Null and empty texts have no tokens, and neither
    have texts that a vocabulary can't give back byte by byte.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_vocabulary, piece_model)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for low, high in _together(pc.binary_length(texts).to_numpy()):
                n_a, n_b, n_groups, groups, pairs, links = zip(*aligner.align(texts[low:high].to_pylist()), strict=True)
                inner = pa.StructArray.from_arrays([pa.array(np.concatenate(pairs)), pa.array(np.concatenate(links))], ["pair", "links"])
                ends = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
                yield pa.record_batch(
                    [
                        batch.column("doc_id")[low:high], *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)),
                        pa.array(groups, pa.binary()).cast(pa.string()), pa.ListArray.from_arrays(pa.array(ends), inner),
                    ],
                    names=["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs"],
                )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, {_PAIRS}")


def pair_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """How many rows hold each pair: (pair, n, best), best marking the highest counts of the first id."""
    counts = checkpointed(aligned.select(F.explode("pairs.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")))
    first = F.floor(F.col("pair") / second_size).cast("int").alias("first")
    # One row per id of the first vocabulary.
    highest = counts.groupBy(first).agg(F.max("n").alias("highest"))
    found = counts.withColumn("first", first).join(F.broadcast(highest), "first")
    return found.select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def link_counts(aligned: DataFrame, second_size: int, most: int = 1_000_000) -> DataFrame:
    """Add to aligned rows how common their links are in the whole table.

    Returns all columns but pairs, with n_links, n_best (links whose pair no
    other pair of the same first id exceeds in rows) and count_sum (rows that
    hold the pair, summed over links). The ``most`` commonest pairs at most
    are sent to every task; links of the others are counted by a join.
    """
    rows = checkpointed(aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = checkpointed(pair_counts(rows, second_size))
    doublings = F.floor(F.log2("n")).cast("int").alias("doublings")
    held, least = 0, 1
    for step in sorted(counts.groupBy(doublings).count().collect(), reverse=True):
        held += step["count"]
        if held > most:
            least = 2 ** (step["doublings"] + 1)
            break
    common = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    # A last key above all others, so that every search ends at one.
    last = {"pair": np.iinfo(np.int64).max, "n": 0, "best": False}
    keys, n, best = (np.append(common.column(c).to_numpy(), last[c]) for c in last)
    columns = [c for c in aligned.columns if c != "pairs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = batch.column("pairs")
            ends = np.cumsum(np.append(0, pairs.value_lengths().to_numpy(zero_copy_only=False)))
            flat = pairs.flatten()
            pair, links = (flat.field(c).to_numpy() for c in ("pair", "links"))
            at = np.searchsorted(keys, pair)
            known = keys[at] == pair

            def running(x: np.ndarray, ends: np.ndarray = ends) -> np.ndarray:
                return np.append(0, np.cumsum(x, dtype=np.int64))[ends]

            sums = [pa.array(np.diff(running(links * x))) for x in (1, known & best[at], known * n[at])]
            rare = pa.ListArray.from_arrays(pa.array(running(~known).astype(np.int32)), flat.filter(pa.array(~known)))
            yield pa.record_batch([*(batch.column(c) for c in columns), batch.column("row"), *sums, rare], names=names)

    names = [*columns, "row", "n_links", "n_best", "count_sum", "pairs"]
    kinds = dict(aligned.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in columns)
    found = rows.mapInArrow(run, f"{schema}, row long, n_links long, n_best long, count_sum long, {_PAIRS}")
    if least == 1:
        return found.drop("row", "pairs")
    found = checkpointed(found)
    rare = found.select("row", F.inline("pairs")).join(counts.where(F.col("n") < least), "pair")
    rare = rare.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("b"), F.sum(F.col("links") * F.col("n")).alias("s"))
    found = found.drop("pairs").join(rare, "row", "left")
    return found.withColumns({"n_best": F.col("n_best") + F.coalesce("b", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("s", F.lit(0))}).drop("row", "b", "s")

