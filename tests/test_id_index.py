"""New ids found by bitmaps equal those found by comparing ids, and stored rows aren't read for it."""

import random

from logsieve.sources import fs, id_index, ledger as ledger_io, schemas

EDGES = [-(2**63), -(2**15) - 1, -(2**15), -1, 0, 1, 7, 8, 2**15 - 1, 2**15, 2**15 + 1, 2**40, 2**63 - 1]


def _events(spark, ids):
    return spark.createDataFrame([(i, "t", None, 1, "clean", []) for i in ids], schemas.AUDIT)


def _ids(df):
    return sorted((r.event_id for r in df.collect()), key=lambda i: (i is None, i))


def test_bitmaps_equal_comparing_ids(spark, scratch):
    rng = random.Random(5)
    stored = EDGES[::2] + rng.sample(range(-100_000, 100_000), 3_000)
    asked = sorted({*EDGES, *rng.sample(range(-100_000, 100_000), 3_000)}) + [None]
    id_index.write(_events(spark, [*stored, stored[0], None]), f"{scratch}/ids")
    index = id_index.read(spark, [f"{scratch}/ids"])
    assert _ids(id_index.without_ids(_events(spark, asked), index)) == [i for i in asked if i not in set(stored) and i is not None] + [None]
    assert index.count() == len({i >> 15 for i in stored})


def test_appends_read_bitmaps_near_their_ids(spark, scratch):
    ledger, base = f"{scratch}/ledger", f"{scratch}/base"
    _events(spark, [3, 70_000]).write.parquet(base)
    _events(spark, range(100)).write.parquet(ledger_io.batch_path(ledger, "earlier-writer"))
    for name, ids in {"a": range(60_000, 61_000), "b": range(900_000, 900_050), "none": []}.items():
        ledger_io.append_batch(spark, _events(spark, ids), ledger, name, [base])
    asked = _events(spark, [3, 50, 100, 60_999, 61_000, 70_000, 900_049, 900_050])
    want = [100, 61_000, 900_050]
    for _ in range(2):
        stored = ledger_io.load_ledger(spark, ledger, [base])
        assert _ids(ledger_io.unseen(asked, stored)) == want
        assert _ids(ledger_io.unstored(spark, asked, ledger, [base])) == want
        assert _ids(ledger_io.unstored(spark, asked, ledger, [base], (3, 900_050))) == want
        ledger_io.compact(spark, ledger, [base])
    new = ledger_io.unstored(spark, asked.where("event_id > 60000"), ledger, [base], (60_000, 900_050))
    assert all(f"/{id_index.FOLDER}/" in f or "rewrites" not in f and "batches" not in f for f in new.inputFiles())
    near = id_index.read(spark, [f"{ledger_io.live_parts(spark, ledger, [base]).rewrite}/{id_index.FOLDER}"], (60_000, 61_000))
    assert [r.id_range for r in near.collect()] == [1] and "PushedFilters: [IsNotNull(id_range)" in near._jdf.queryExecution().toString()


def test_folders_that_hold_a_name(spark, scratch):
    assert fs.holding(spark, f"{scratch}/missing", "x") == []
    for name in ("b/x", "a/x", "c/y"):
        fs.mkdirs(spark, f"{scratch}/{name}")
    assert fs.holding(spark, scratch, "x") == ["a", "b"]
