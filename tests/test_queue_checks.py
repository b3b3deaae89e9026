"""Queue read-back and the ledger/export checks against plain Python, over whole tables."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from logsieve.plans import ledger_jobs

FOLDERS = ["sf0.01", "odd"]
FIELDS = ("event_id", "tracker", "timestamp", "payload_size", "status", "routing_reasons")
QUEUE = {"SANITIZED": "sanitized", "SANITIZED_2": "sanitized_corrected"}


def _no_constants(name):
    raise ValueError(name)


def parse(line):
    """The audit event on a queue line, or None when the line is not readable."""
    try:
        v = json.loads(line, parse_constant=_no_constants)
    except ValueError:
        return None
    if not isinstance(v, dict):
        return None
    eid = v.get("event_id")
    if not isinstance(eid, int) or isinstance(eid, bool) or not -(2**63) <= eid < 2**63:
        return None

    def text(k):
        return v.get(k) if isinstance(v.get(k), str) else None

    reasons = v.get("routing_reasons")
    if not (isinstance(reasons, list) and all(isinstance(x, str) for x in reasons)):
        reasons = None
    return (eid, text("tracker"), text("timestamp"), text("payload_size"), text("status"), reasons)


def _tables(folder):
    lines = pq.read_table(os.path.join(folder, "queue_exports.parquet")).to_pylist()
    ledger = pq.read_table(os.path.join(folder, "audit_ledger.parquet")).to_pylist()
    readable = {}
    for r in lines:
        p = parse(r["line"])
        if p is not None:
            readable[(r["file"], r["line_no"])] = p
    return lines, ledger, readable


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_read_queues(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    _lines, _ledger, readable = _tables(folder)
    got = {}
    for r in ledger_jobs.read_queues(spark, folder).collect():
        reasons = None if r.routing_reasons is None else list(r.routing_reasons)
        got[(r.file, r.line_no)] = (r.event_id, r.tracker, r.timestamp, r.payload_size, r.status, reasons)
    assert got == readable


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_export_checks(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    lines, ledger, readable = _tables(folder)
    per_id = Counter(p[0] for p in readable.values())
    files = {}
    for (file, _no), p in readable.items():
        files.setdefault(p[0], set()).add(file)
    want = {eid: (n, len(files[eid])) for eid, n in per_id.items() if n >= 2}
    got = {r.event_id: (r.n_lines, r.n_files) for r in ledger_jobs.duplicate_export_ids(spark, folder).collect()}
    assert got == want

    ledger_ids = Counter(r["event_id"] for r in ledger)
    export_ids = set(per_id)
    want_sides = {e: "ledger_only" for e in ledger_ids if e not in export_ids}
    want_sides.update({e: "export_only" for e in export_ids if e not in ledger_ids})
    got_sides = {r.event_id: r.side for r in ledger_jobs.reconcile_ledger_exports(spark, folder).collect()}
    assert got_sides == want_sides

    misrouted = sum(
        1 for (file, _no), p in readable.items() if file.split("/", 1)[0] != QUEUE.get(p[4], "review_queue")
    )
    want_report = {
        "ledger_duplicate_ids": sum(1 for n in ledger_ids.values() if n > 1),
        "export_duplicate_ids": len(want),
        "ledger_only_ids": sum(1 for s in want_sides.values() if s == "ledger_only"),
        "export_only_ids": sum(1 for s in want_sides.values() if s == "export_only"),
        "unreadable_lines": len(lines) - len(readable),
        "misrouted_lines": misrouted,
    }
    assert {r.check: r.n for r in ledger_jobs.integrity_report(spark, folder).collect()} == want_report


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_payload_lines(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    ledger = {r["event_id"]: r for r in pq.read_table(os.path.join(folder, "audit_ledger.parquet")).to_pylist()}
    rows = ledger_jobs.with_payload(spark, folder).collect()
    assert len(rows) == len(ledger)
    for r in rows:
        parsed = json.loads(r.payload)
        assert list(parsed) == list(FIELDS)
        assert parsed == {k: ledger[r.event_id][k] for k in FIELDS}
