"""Export comparison against a plain Python statement of it."""

import glob
import json
import os
from collections import Counter

import pytest

from logsieve.operators import reports
from logsieve.plans import ledger_jobs

SCHEMA = "queue string, event_id bigint, line string"


def _expected(before, after):
    """Per id: change kind, sorted queues and line counts on each side."""
    b = Counter(before)
    a = Counter(after)
    out = {}
    for eid in {r[1] for r in before} | {r[1] for r in after}:
        lines = {k for k in set(b) | set(a) if k[1] == eid}
        if all(b[k] == a[k] for k in lines):
            continue
        nb = sum(b[k] for k in lines)
        na = sum(a[k] for k in lines)
        qb = sorted({k[0] for k in lines if b[k]})
        qa = sorted({k[0] for k in lines if a[k]})
        kind = "added" if nb == 0 else "dropped" if na == 0 else "moved" if qb != qa else "changed"
        out[eid] = (kind, qb, qa, nb, na)
    return out


def _got(df):
    return {
        r["event_id"]: (r["change"], r["queues_before"], r["queues_after"], r["lines_before"], r["lines_after"])
        for r in df.collect()
    }


def test_diff_of_made_up_exports(spark):
    # Made-up queue lines for the test: an id added, one dropped, one moved,
    # one whose text changed, one repeated a different number of times, an
    # unreadable line (null id) and ids that stay the same.
    before = [
        ("sanitized", 1, '{"event_id":1}'),
        ("sanitized", 2, '{"event_id":2}'),
        ("review_queue", 3, '{"event_id":3,"a":1}'),
        ("sanitized", 4, '{"event_id":4,"v":1}'),
        ("sanitized", 5, '{"event_id":5}'),
        ("sanitized", 5, '{"event_id":5}'),
        ("review_queue", None, "not json"),
        ("sanitized", 9, '{"event_id":9}'),
    ]
    after = [
        ("sanitized", 1, '{"event_id":1}'),
        ("sanitized_corrected", 3, '{"event_id":3,"a":1}'),
        ("sanitized", 4, '{"event_id":4,"v":2}'),
        ("sanitized", 5, '{"event_id":5}'),
        ("review_queue", None, "not json"),
        ("review_queue", None, "still not json"),
        ("sanitized", 9, '{"event_id":9}'),
        ("sanitized", 10, '{"event_id":10}'),
    ]
    got = _got(reports.export_diff(spark.createDataFrame(before, SCHEMA), spark.createDataFrame(after, SCHEMA)))
    assert got == _expected(before, after)
    assert {k: v[0] for k, v in got.items()} == {
        2: "dropped", 3: "moved", 4: "changed", 5: "changed", None: "changed", 10: "added"
    }


def _read_export_files(path):
    rows = []
    for f in sorted(glob.glob(os.path.join(path, "*", "*"))):
        queue = os.path.basename(os.path.dirname(f))
        if os.path.basename(f).startswith(("_", ".")):
            continue
        with open(f, encoding="utf-8") as fh:
            for line in fh.read().splitlines():
                try:
                    eid = json.loads(line).get("event_id")
                except ValueError:
                    eid = None
                rows.append((queue, int(eid) if isinstance(eid, int) else None, line))
    return rows


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_diff_of_append(spark, data_root, folder_name, scratch):
    got = _got(ledger_jobs.export_diff(spark, os.path.join(data_root, folder_name), out_dir=scratch))
    [before] = [p for p in glob.glob(os.path.join(scratch, "before", "*")) if not os.path.basename(p).startswith("_")]
    [after] = [p for p in glob.glob(os.path.join(scratch, "after", "*")) if not os.path.basename(p).startswith("_")]
    assert got == _expected(_read_export_files(before), _read_export_files(after))
    # An append only inserts ids the ledger lacks, so every stored line stays.
    assert {v[0] for v in got.values()} <= {"added"}
