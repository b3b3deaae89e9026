"""Ledger compaction: an exact round trip of the stored rows into id-range files."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from logsieve.plans import ledger_jobs
from logsieve.sources import ledger as ledger_io, schemas

COLUMNS = [f.name for f in schemas.AUDIT.fields]


def _key(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in (row[c] for c in COLUMNS))


def _file_ranges(rows):
    """Per file: the smallest and largest id it holds (nulls left out)."""
    by_file = defaultdict(list)
    for r in rows:
        if r["event_id"] is not None:
            by_file[r["file"]].append(r["event_id"])
    return {f: (min(ids), max(ids)) for f, ids in by_file.items()}


def _check_layout(ranges):
    spans = sorted(ranges.values())
    for (lo1, hi1), (lo2, _hi2) in zip(spans, spans[1:]):
        # Files cover consecutive id ranges; only an id stored many times may
        # straddle the boundary between two files.
        assert hi1 <= lo2


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_compaction_keeps_every_row(spark, data_root, folder_name, scratch):
    folder = os.path.join(data_root, folder_name)
    stored = pq.read_table(os.path.join(folder, "audit_ledger.parquet")).to_pylist()
    out = ledger_jobs.compact_ledger(spark, folder, ledger_dir=scratch, rows_per_file=max(1, len(stored) // 5))
    rows = [r.asDict(recursive=True) for r in out.collect()]
    assert Counter(_key(r) for r in rows) == Counter(_key(r) for r in stored)
    ranges = _file_ranges(rows)
    if len(stored) >= 5:
        assert len({r["file"] for r in rows}) > 1
    _check_layout(ranges)


def test_files_sorted_by_id(spark, sf_mid, scratch):
    path = ledger_io.compact(
        spark, scratch, base=[os.path.join(sf_mid, "audit_ledger.parquet")], rows_per_file=200
    )
    names = [n for n in os.listdir(path) if n.endswith(".parquet")]
    assert len(names) > 1
    for name in names:
        ids = pq.read_table(os.path.join(path, name), columns=["event_id"]).column(0).to_pylist()
        ids = [i for i in ids if i is not None]
        assert ids == sorted(ids)


def test_hot_id_and_batches(spark, scratch):
    # Made-up ledger rows for the test: one id stored 300 times with
    # different statuses, a null id, and rows spread over two published
    # batches plus a base table in the old id-only layout.
    hot = [(7, "t", f"2024-01-01T00:00:{i % 60:02d}", str(i), "SANITIZED", ["r"]) for i in range(300)]
    others = [(i, "x", None, None, "QUARANTINE", None) for i in range(1, 40)]
    nulls = [(None, None, None, None, None, None)]
    base_rows = [(1000 + i, None, None, None, None, None) for i in range(10)]
    base_path = os.path.join(scratch, "base")
    spark.createDataFrame(base_rows, schemas.AUDIT).write.parquet(base_path)
    ledger_dir = os.path.join(scratch, "ledger")
    ledger_io.append_batch(spark, spark.createDataFrame(others, schemas.AUDIT), ledger_dir, "b1")
    # The hot rows share one id, so they go in as a base-like batch written directly.
    spark.createDataFrame(hot + nulls, schemas.AUDIT).write.parquet(ledger_io.batch_path(ledger_dir, "b2"))
    ledger_io.compact(spark, ledger_dir, [base_path], rows_per_file=50)
    out = ledger_io.load_ledger(spark, ledger_dir, [base_path])
    rows = [r.asDict(recursive=True) for r in out.collect()]
    expected = hot + others + nulls + base_rows
    assert Counter(_key(r) for r in rows) == Counter(tuple(tuple(v) if isinstance(v, list) else v for v in e) for e in expected)
    hot_files = {
        r[1]
        for r in out.where("event_id = 7").select("event_id", "_metadata.file_path").collect()
    }
    # 300 copies of one id at 50 rows per file spread over several files.
    assert len(hot_files) > 1


def test_readers_and_appends_follow_the_compacted_ledger(spark, scratch):
    def stored():
        return sorted(r.event_id for r in ledger_io.load_ledger(spark, scratch, [base]).collect())

    def events(*ids):
        return spark.createDataFrame([(i, "x", None, None, "REVIEW", []) for i in ids], schemas.AUDIT)

    base = os.path.join(scratch, "old")
    events(1, 2).write.parquet(base)
    for name, ids in (("a", (2, 3)), ("b", (4,))):
        ledger_io.append_batch(spark, events(*ids), scratch, name, [base])
    before = ledger_io.live_parts(spark, scratch, [base])
    ledger_io.append_batch(spark, events(5), scratch, "during", [base])
    # A rewrite of what was live earlier leaves later batches in force.
    ledger_io.rewrite(spark, ledger_io.read_parts(spark, before, scratch), scratch, before)
    assert stored() == [1, 2, 3, 4, 5]
    assert ledger_io.live_parts(spark, scratch, [base]).batches == ("during",)
    ledger_io.compact(spark, scratch, [base])
    ledger_io.append_batch(spark, events(3, 6), scratch, "later", [base])
    assert stored() == [1, 2, 3, 4, 5, 6]
    assert ledger_io.live_parts(spark, scratch, [base]).base == ()


def test_a_failed_rewrite_changes_nothing(spark, scratch):
    rows = spark.createDataFrame([(1, "x", None, None, "REVIEW", [])], schemas.AUDIT)
    ledger_io.append_batch(spark, rows, scratch, "a")
    parts = ledger_io.live_parts(spark, scratch)
    with pytest.raises(Exception, match="stopped"):
        ledger_io.rewrite(spark, rows.selectExpr("event_id", "raise_error('stopped') AS tracker", "timestamp", "payload_size", "status"), scratch, parts)
    assert ledger_io.live_parts(spark, scratch) == parts
    ledger_io.compact(spark, scratch)
    with pytest.raises(RuntimeError, match="another writer"):
        ledger_io.rewrite(spark, rows, scratch, parts)
