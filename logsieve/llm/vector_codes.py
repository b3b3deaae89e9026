"""Compress vectors to one byte per part, by codebooks of integer entries.

Vectors become integers and are cut into equal parts; each part is stored as
the index of its codebook's nearest entry. Components take few different
values. For each dimension the squared differences of those values to all
entries are tabulated once a batch, so that the distances of a part are sums of
table rows, with no multiplication per vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.llm.common import checkpointed, join_groups

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Integers end here, so that all sums fit in 64 bits.
_LARGEST = 2**24


def usable(vector: Column) -> Column:
    """Whether a vector has components, and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _integers(vectors: pa.ListArray, parts: int) -> np.ndarray:
    """Components as integers, one row per vector, with zeros up to a whole number of parts."""
    flat = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    found = np.clip(np.floor(flat * SCALE), -_LARGEST, _LARGEST).astype(np.int64)
    return np.pad(found, ((0, 0), (0, -found.shape[1] % parts)))


def nearest_entries(numbers: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the lowest among equals, and its squared distance.

    ``books`` has the entries by part, entry and position within the part.
    """
    parts, entries, width = books.shape
    codes = np.empty((len(numbers), parts), np.uint8)
    errors = np.empty((len(numbers), parts), np.int64)
    for part in range(parts):
        distance = np.zeros((len(numbers), entries), np.int64)
        for place in range(width):
            values, at = np.unique(numbers[:, part * width + place], return_inverse=True)
            distance += ((values[:, None] - books[part, :, place]) ** 2)[at]
        codes[:, part] = distance.argmin(axis=1)
        errors[:, part] = distance.min(axis=1)
    return codes, errors


def _part_sums(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Sum and number of the parts at each entry: (place, entry, total, n), place being the dimension."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * width, entries), np.int64)
        n = np.zeros((parts * width, entries), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers = _integers(batch.column("vector"), parts)
            codes, _ = nearest_entries(numbers, books)
            for place in range(parts * width):
                code = codes[:, place // width]
                total[place] += np.bincount(code, numbers[:, place], entries).astype(np.int64)
                n[place] += np.bincount(code, minlength=entries)
        place, entry = np.nonzero(n)
        columns = [place, entry, total[place, entry], n[place, entry]]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["place", "entry", "total", "n"])

    return vectors.select("vector").mapInArrow(run, "place long, entry long, total long, n long")


def _of_one_length(vectors: DataFrame, vec_id: str, vector: str) -> tuple[DataFrame, list]:
    """The usable vectors as (vec_id, vector, label), and the first of them by vec_id."""
    label = F.col("label") if "label" in vectors.columns else F.lit(None).cast("string")
    kept = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), label.alias("label"))
    kept = kept.where(usable(F.col("vector")))
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(1).collect()
    return kept.where(F.size("vector") == (len(first[0][0]) if first else 0)), first


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) for equally long vectors, given as (vec_id, vector).

    They start as the parts of the vectors with the smallest vec_ids. Each
    round moves every entry to the mean, rounded down, of the parts nearest to
    it. Entries without any stay. With fewer vectors than ``entries``, each
    codebook has one entry per vector.
    """
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).toArrow()
    start = _integers(first.column("vector").combine_chunks(), parts)
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        sums = _part_sums(vectors, books).groupBy("place", "entry").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        place, entry, total, n = (np.asarray(c) for c in sums.toArrow().columns)
        part, at = np.divmod(place, books.shape[2])
        books[part, entry, at] = total // n
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Codes of (vec_id, vector, label) as (vec_id, label, code, error), code with one byte per part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, errors = nearest_entries(_integers(batch.column("vector"), len(books)), books)
            code = pa.array([c.tobytes() for c in codes], pa.binary())
            yield pa.record_batch(
                [batch.column("vec_id"), batch.column("label"), code, pa.array(errors.sum(axis=1))],
                names=["vec_id", "label", "code", "error"],
            )

    kinds = dict(vectors.dtypes)
    return vectors.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long")


def decode_codes(codes: np.ndarray, books: np.ndarray) -> np.ndarray:
    """Approximate vectors, as the integers of the entries that each row of codes names."""
    return np.concatenate([book[codes[:, part]] for part, book in enumerate(books)], axis=1)


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in order, as comma-joined decimal numbers."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray | None]:
    """Codes of all usable vectors, and the codebooks to read them with.

    The codes have one row per vector: vec_id, label, code (one byte per
    part), error (squared distance to the coded vector) and label_error, the
    error of all vectors with the same label; vectors without a label, or a
    table without that column, count as one label. Left out are vectors that
    are null or empty, that hold nulls or non-finite numbers, and those of
    another length than the first by vec_id. If the length is no multiple of
    the number of parts, zeros are added. Repeated rows are coded one by one.
    Components beyond 2**24 / 256 count as that. Without any usable vector the
    result is empty and there are no codebooks.
    """
    kept, first = _of_one_length(vectors, vec_id, vector)
    if not first:
        return kept.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error")), None
    books = fit_codebooks(kept)
    # Labels of any type become texts that never are null, so that null joins null.
    label = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    codes = checkpointed(encode_vectors(kept, books).withColumn("label_key", label))
    labels = codes.groupBy("label_key").agg(F.sum("error").alias("label_error"), F.count("*").alias("group_size"))
    return join_groups(codes, labels, "label_key", codes.count()).drop("label_key", "group_size"), books
