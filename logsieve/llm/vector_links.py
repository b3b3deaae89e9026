"""Link embeddings whose cosine reaches a threshold, comparing all vectors with all in tiles.

A tile product first runs on vectors rounded to 8-bit integers. The rounding
error of each vector is known, so the product bounds the cosine from above;
only vectors with a pair that may reach the threshold are multiplied again in
double precision. No pair at or above the threshold can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.common import checkpointed, components, group_edges, local_groups, sorted_runs

MIN_COSINE = 0.9
_TILE_ROWS = 4096
_STRIP_ROWS = 512
_TILE_GROUPS, _GROUP_TILES = 64, 32  # tiles are compared by pairs of groups: up to 64 groups, then more of 32 tiles
_EXACT_DIMENSIONS = 1024  # sums of this many 8-bit products are exact in 32-bit floats
_ROUNDING = 1e-6  # more than 32-bit floats lose in a few steps on numbers up to 1


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers (held as floats for the matrix product), their scale, and the length of the rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None])
    error = np.linalg.norm(unit - whole * scale[:, None], axis=1)
    return whole.astype(np.float32), scale, error


def linked_pairs(left: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Which rows of two sets of unit vectors have a dot product of at least ``least``."""
    linked = np.zeros((len(left), len(right)), bool)
    b, b_scale, b_error = quantised(right)
    scale, error, most_error = b_scale.astype(np.float32), b_error.astype(np.float32), b_error.max(initial=0)
    for at in range(0, len(left), _STRIP_ROWS):
        rows = left[at : at + _STRIP_ROWS]
        a, a_scale, a_error = quantised(rows)
        total = a[:, :_EXACT_DIMENSIONS] @ b[:, :_EXACT_DIMENSIONS].T
        for d in range(_EXACT_DIMENSIONS, a.shape[1], _EXACT_DIMENSIONS):
            total += a[:, d : d + _EXACT_DIMENSIONS] @ b[:, d : d + _EXACT_DIMENSIONS].T
        # The bound of each pair is made in place and in 32 bits, as there are many.
        total *= scale
        total *= a_scale.astype(np.float32)[:, None]
        total += error
        slack = a_error * (1 + most_error) + _ROUNDING * (1 + a.shape[1] / _EXACT_DIMENSIONS)
        maybe = total >= (least - slack).astype(np.float32)[:, None]
        i = np.flatnonzero(maybe.any(axis=1))
        if len(i):
            j = np.flatnonzero(maybe[i].any(axis=0))
            linked[np.ix_(at + i, j)] = rows[i] @ right[j].T >= least
    return linked


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links of pairs of tiles: a count per vector and edges that connect its groups."""
    for batch in batches:
        for row in range(batch.num_rows):
            tile, other, *packed = (batch.column(c)[row].as_py() for c in ("tile", "other", "ids", "values", "other_ids", "other_values"))
            ids, values = packed[::2], packed[1::2]
            a_ids, b_ids = (np.frombuffer(i, np.int64) for i in ids)
            a, b = (np.frombuffer(v, np.float64).reshape(len(i) // 8, -1) for i, v in zip(ids, values, strict=True))
            yield _links(a_ids, a, b_ids, b, tile == other, least)


def _links(a_ids: np.ndarray, a: np.ndarray, b_ids: np.ndarray, b: np.ndarray, same: bool, least: float) -> pa.RecordBatch:
    linked = linked_pairs(a, b, least)
    if same:
        np.fill_diagonal(linked, False)
        ids, count = a_ids, linked.sum(axis=1)
    else:
        i, j = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        part = linked[np.ix_(i, j)]
        ids, count = np.concatenate([a_ids[i], b_ids[j]]), np.concatenate([part.sum(axis=1), part.sum(axis=0)])
        linked = np.zeros((len(ids), len(ids)), bool)
        linked[: len(i), len(i) :], linked[len(i) :, : len(i)] = part, part.T
    child, parent = group_edges(local_groups(linked))
    some = count > 0
    columns = (
        np.concatenate([ids[some], ids[child]]),
        np.concatenate([count[some], np.zeros(len(child), np.int64)]),
        np.concatenate([ids[some], ids[parent]]),
    )
    return pa.record_batch([pa.array(c.astype(np.int64)) for c in columns], names=["vec_id", "n_links", "linked_to"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per tile, with its ids and unit vectors."""
    for group in sorted_runs(batches, ["size", "tile"]):
        size, tile, tiles = (group.column(c)[0].as_py() for c in ("size", "tile", "tiles"))
        values = group.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        values = values.reshape(-1, size)
        values = values / np.abs(values).max(axis=1, keepdims=True)
        unit = values / np.linalg.norm(values, axis=1, keepdims=True)
        ids = group.column("vec_id").to_numpy().astype(np.int64)
        names = ["size", "tile", "tiles", "ids", "values"]
        ints = [pa.array([v], pa.int32()) for v in (size, tile, tiles)]
        yield pa.record_batch([*ints, pa.array([ids.tobytes()]), pa.array([unit.tobytes()])], names=names)


def _pairs(packed: DataFrame) -> DataFrame:
    """Every two tiles of vectors of one length, and each tile with itself.

    Tasks read their tiles from where ``packed`` is stored. A shuffle would
    write every tile once for each other one.
    """
    count = packed.count()
    packed = packed.coalesce(max(min(count, _TILE_GROUPS), count // _GROUP_TILES, 1)).drop("tiles")
    others = packed.withColumnsRenamed({"size": "other_size", "tile": "other", "ids": "other_ids", "values": "other_values"})
    ordered = (F.col("size") == F.col("other_size")) & (F.col("tile") <= F.col("other"))
    return packed.join(others.hint("shuffle_replicate_nl"), ordered)


def link_vectors(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """Link vectors with a cosine of at least ``least`` and follow the links to groups.

    Takes ``vec_id`` and ``embedding`` (an array of numbers); other columns are
    ignored. Returns one row per vec_id: n_links (other vectors linked
    directly), component_id (smallest vec_id reachable by links) and kept (true
    for that one). Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, nor do vectors of different
    lengths or without an id. Where an id repeats, the first of its vectors in
    array order that can link counts.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    one = vectors.select(F.col("vec_id").cast("long"), F.when(usable, F.col("embedding")).alias("embedding"))
    one = checkpointed(one.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    good = one.where("embedding is not null").withColumn("size", F.size("embedding"))
    tiles = good.groupBy("size").agg(F.ceil(F.count("*") / _TILE_ROWS).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("vec_id"), "tiles").cast("int").alias("tile")
    dealt = good.join(F.broadcast(tiles), "size").select("size", tile, "tiles", "vec_id", "embedding")  # a row per vector length
    dealt = dealt.repartition("size", "tile").sortWithinPartitions("size", "tile")
    packed = checkpointed(dealt.mapInArrow(_pack, "size int, tile int, tiles int, ids binary, values binary"))
    found = checkpointed(_pairs(packed).mapInArrow(lambda b: _compare(b, least), "vec_id long, n_links long, linked_to long"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("linked_to").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    out = one.select("vec_id").join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
