"""Gaps and rebuilds of the ledger against plain Python statements of them."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from framing_reference import frame
from logsieve.operators import gaps
from logsieve.plans import ledger_jobs
from logsieve.sources import ledger as ledger_io, schemas, tables
from test_audit_rules import audit

FOLDERS = ["sf0.01", "odd"]


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _framed(folder):
    return frame((r["source"], r["block"], r["seq"], r["line"]) for r in _table(folder, "log_lines"))


def _gaps(stored, available, rejected, dead):
    """Gaps by walking the sorted ids, with ranges compared one by one."""
    found = []
    stored = sorted(stored)
    for a, b in zip(stored, stored[1:]):
        if b > a + 1:
            lo, hi = a + 1, b - 1
            n = sum(lo <= i <= hi for i in available)
            lost = sum(lo <= i <= hi for i in rejected - available)
            found.append((lo, hi, hi - lo + 1, n, lost, sum(x <= hi and y >= lo for x, y in dead)))
    return found


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_gaps_of_whole_tables(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    records, rejects = _framed(folder)
    available = {r[3] for r in records} | {r["event_id"] for r in _table(folder, "log_records") if r["raw_text"] is not None}
    dead = {tuple(r.values()) for r in _table(folder, "dead_letters")}
    want = _gaps(
        {r["event_id"] for r in _table(folder, "audit_ledger")}, available - {None}, {r[3] for r in rejects} - {None},
        [(min(d[:2]), max(d[:2])) for d in dead],
    )
    assert sorted(map(tuple, ledger_jobs.ledger_gaps(spark, folder).collect())) == want


@pytest.mark.parametrize("spread", [3, 10_000_000])
def test_gaps_join_across_buckets(spark, spread):
    # Dense ids and ids with gaps wider than whole buckets, negative ones too.
    rng = random.Random(spread)
    stored = set(rng.sample(range(-50 * spread, 50 * spread), 90)) | {2**63 - 1}
    available = set(rng.sample(range(-60 * spread, 60 * spread), 200))
    rejected = set(rng.sample(range(-60 * spread, 60 * spread), 200))
    dead = [tuple(rng.choices(range(-60 * spread, 60 * spread), k=2)) for _ in range(60)]
    seen = [(i, True) for i in available] + [(i, False) for i in rejected] + [(None, True)]
    ledger = spark.createDataFrame([(i,) for i in stored], "event_id long")
    letters = spark.createDataFrame([(a, b, 1, "", "") for a, b in dead], schemas.DEAD_LETTERS)
    found = gaps.ledger_gaps(ledger, spark.createDataFrame(seen, "event_id long, available boolean"), letters.union(letters))
    want = _gaps(stored, available - stored, rejected - stored, [(min(d), max(d)) for d in set(dead)])
    assert sorted(map(tuple, found.collect())) == want
    assert gaps.ledger_gaps(ledger.limit(0), found.select(F.col("first_id").alias("event_id"), F.lit(True).alias("available")), letters).count() == 0


def _rows(df):
    return {r.event_id: (r.tracker, r.timestamp, r.payload_size, r.status, r.routing_reasons) for r in df.collect()}


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_rebuild_of_whole_tables(spark, data_root, folder_name, scratch):
    folder = os.path.join(data_root, folder_name)
    first = {}
    lines = [(r[3], r[0], r[1], r[2], 0, r[4]) for r in _framed(folder)[0]]
    spool = [(r["event_id"], r["source"], r["block"], r["seq"], 1, r["raw_text"]) for r in _table(folder, "log_records")]
    for event_id, source, block, seq, feed, text in lines + spool:
        key = (source.encode(), block, seq, feed)
        if event_id is not None and text is not None and (event_id not in first or key < first[event_id][0]):
            first[event_id] = (key, text)
    want = {}
    for r in _table(folder, "audit_ledger"):
        event_id, *old = r.values()
        new = audit(first[event_id][1]) if event_id in first else old
        outcome = "kept" if event_id not in first else "completed" if old == [None] * 5 else "unchanged" if list(new) == old else "changed"
        want[event_id] = (*new, outcome)

    base = [tables.table_path(folder, "audit_ledger")]
    got = ledger_jobs.rebuild_ledger(spark, folder, scratch)
    assert {r.event_id: tuple(r)[1:] for r in got.collect()} == want
    live = _rows(ledger_io.load_ledger(spark, scratch, base))
    assert live == {i: v[:5] for i, v in want.items()}
    exported = ledger_jobs.read_export(spark, f"{scratch}/queues/*")
    assert sorted(r.event_id for r in exported.collect()) == sorted(want)

    again = ledger_jobs.rebuild_ledger(spark, folder, scratch)
    assert {r.outcome for r in again.select("outcome").distinct().collect()} <= {"kept", "unchanged"}
    assert _rows(ledger_io.load_ledger(spark, scratch, base)) == live
