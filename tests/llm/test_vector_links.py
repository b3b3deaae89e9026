import os
import tracemalloc

import numpy as np

from logsieve.llm import vector_links
from logsieve.llm.common import checkpointed

COLUMNS = "vec_id long, embedding array<float>, left string"


def _expected(rows):
    good = {}
    for i, v, *_ in rows:
        if i is not None and v and None not in v and np.isfinite(v).all() and any(v):
            good[i] = np.array(v, np.float32).astype(float)
    links = {i: {j for j in good if j != i and len(good[i]) == len(good[j]) and good[i] @ good[j] >= 0.9 * np.linalg.norm(good[i]) * np.linalg.norm(good[j])} for i in good}
    group = {i: i for i, *_ in rows}
    changed = True
    while changed:
        new = {i: min([group[j] for j in links.get(i, ())] + [g]) if g is not None else g for i, g in group.items()}
        changed, group = new != group, new
    return {i: (len(links.get(i, ())), g, g == i) for i, g in group.items()}


def _got(df):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links.link_vectors(df).collect()}


def test_table(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "embeddings.parquet"))
    assert _got(df) == _expected([(r.vec_id, r.embedding) for r in df.collect()])


def test_odd_vectors_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "_TILE_ROWS", 20)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(size=8) * 0.35], "x") for i in range(120)]
    odd = [None, [], [0.0] * 8, [1.0, None], [float("nan")] * 8, [float("inf"), 1.0], [1.0, 0.0], [2.0, 0.0], [1e-30] * 8]
    rows += [(500 + i, v, None) for i, v in enumerate(odd)] + [(None, [1.0, 0.0], "x"), rows[3]]
    assert _got(spark.createDataFrame(rows, COLUMNS)) == _expected(rows)


def test_pairs_of_tiles_are_not_shuffled(spark):
    rows = [(size, tile, 3, bytes([tile]), b"") for size in (2, 4) for tile in range(3)]
    packed = checkpointed(spark.createDataFrame(rows, "size int, tile int, tiles int, ids binary, values binary"))
    pairs = vector_links._pairs(packed)
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()
    want = [(size, a, b) for size in (2, 4) for a in range(3) for b in range(a, 3)]
    assert sorted((r["size"], r.ids[0], r.other_ids[0]) for r in pairs.collect()) == want


def test_bound_never_misses(monkeypatch):
    rng = np.random.default_rng(2)
    unit = rng.normal(size=(300, 3))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert (vector_links.linked_pairs(unit, unit, 0.9) == (unit @ unit.T >= 0.9)).all()


def test_empty_table(spark):
    assert vector_links.link_vectors(spark.createDataFrame([], COLUMNS)).count() == 0


def test_pairs_of_two_tiles_equal_plain_products_and_stay_in_32_bits():
    rng = np.random.default_rng(5)
    for size in (1, 3, 64, 2500):
        centres = rng.normal(size=(300, size))
        some = centres[rng.integers(0, 300, 3000)] + 0.3 * rng.normal(size=(3000, size))
        some[:5] = np.eye(1, size)  # rounded to 8 bits, these differ most from the others
        some /= np.linalg.norm(some, axis=1, keepdims=True)
        left, right = some[:1000], some[1000:]
        for least in (0.5, 0.9):
            assert (vector_links.linked_pairs(left, right, least) == (left @ right.T >= least)).all()
    tile = rng.normal(size=(4096, 16))
    tile /= np.linalg.norm(tile, axis=1, keepdims=True)
    tracemalloc.start()
    linked = vector_links.linked_pairs(tile, tile, 1.1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    strip = 512 * 4096 * 4
    assert peak < linked.nbytes + 3 * strip
