"""The end-to-end batch audit against a sequential run of the same rules.

The reference run frames the lines with the sequential framer, keeps the
first record per id (lowest source as bytes, then block, then seq), skips ids
the ledger holds, and audits each record with the plain rule statements.
"""

import json
import os

import pyarrow.parquet as pq
import pytest

from framing_reference import frame
from logsieve.plans import audit_runs
from logsieve.sources import ledger as ledger_io, tables
from test_audit_rules import audit

QUEUE = {"SANITIZED": "sanitized", "SANITIZED_2": "sanitized_corrected"}


def _sequential_run(folder):
    lines = pq.read_table(os.path.join(folder, "log_lines.parquet")).to_pylist()
    records, _rejects = frame((r["source"], r["block"], r["seq"], r["line"]) for r in lines)
    skipped = sum(1 for r in records if r[3] is None)
    winners = {}
    for src, block, seq, eid, text in records:
        if eid is None:
            continue
        key = (src.encode("utf-8"), block, seq)
        if eid not in winners or key < winners[eid][0]:
            winners[eid] = (key, text)
    stored = {r["event_id"] for r in pq.read_table(os.path.join(folder, "audit_ledger.parquet")).to_pylist()}
    out = {}
    for eid, (_key, text) in winners.items():
        if eid in stored:
            continue
        tracker, ts, size, status, reasons = audit(text)
        out[eid] = (tracker, ts, size, status, reasons, QUEUE.get(status, "review_queue"))
    return out, skipped, len(stored)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_batch_audit_matches_sequential_run(spark, data_root, scratch, folder_name):
    folder = os.path.join(data_root, folder_name)
    want, skipped, n_base = _sequential_run(folder)
    ledger, out = os.path.join(scratch, "ledger"), os.path.join(scratch, "out")
    base = [tables.table_path(folder, "audit_ledger")]
    lines = tables.read_table(spark, folder, "log_lines")
    result = audit_runs.audit_lines(spark, lines, ledger, out, base)

    got = {
        r.event_id: (r.tracker, r.timestamp, r.payload_size, r.status, list(r.routing_reasons), r.queue)
        for r in result.stored.collect()
    }
    assert got == want

    m = result.metrics.collect()[0]
    assert m.events_audited_total == len(want)
    assert m.last_audited_event_id == max([0, *want])
    assert m.skipped_events == skipped
    assert sum(m.audit_counts.values()) == len(want)

    # The export holds the whole ledger, every queue in ascending id order.
    n_lines = 0
    for queue in ("sanitized", "sanitized_corrected", "review_queue"):
        qdir = os.path.join(result.export_path.replace("file:", ""), queue)
        ids = []
        for name in sorted(os.listdir(qdir)):
            if name.startswith("part-"):
                with open(os.path.join(qdir, name), encoding="utf-8") as fh:
                    ids += [json.loads(line)["event_id"] for line in fh if line.strip()]
        assert ids == sorted(ids)
        n_lines += len(ids)
    assert n_lines == n_base + len(want)

    # Running again over the updated ledger stores nothing.
    again = audit_runs.audit_lines(spark, lines, ledger, os.path.join(scratch, "out2"), base)
    assert again.stored.count() == 0
    assert ledger_io.load_ledger(spark, ledger, base).count() == n_base + len(want)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_record_audit_matches_sequential_run(spark, data_root, scratch, folder_name):
    folder = os.path.join(data_root, folder_name)
    stored = {r["event_id"] for r in pq.read_table(os.path.join(folder, "audit_ledger.parquet")).to_pylist()}
    winners = {}
    for r in pq.read_table(os.path.join(folder, "log_records.parquet")).to_pylist():
        if r["event_id"] is None or r["raw_text"] is None:
            continue
        key = (r["source"].encode("utf-8"), r["block"], r["seq"])
        if r["event_id"] not in winners or key < winners[r["event_id"]][0]:
            winners[r["event_id"]] = (key, r["raw_text"])
    want = {}
    for eid, (_key, text) in winners.items():
        if eid not in stored:
            tracker, ts, size, status, reasons = audit(text)
            want[eid] = (tracker, ts, size, status, reasons, QUEUE.get(status, "review_queue"))

    base = [tables.table_path(folder, "audit_ledger")]
    records = tables.read_table(spark, folder, "log_records")
    ledger = os.path.join(scratch, "ledger")
    result = audit_runs.audit_records(spark, records, ledger, os.path.join(scratch, "out"), base)
    got = {
        r.event_id: (r.tracker, r.timestamp, r.payload_size, r.status, list(r.routing_reasons), r.queue)
        for r in result.stored.collect()
    }
    assert got == want
    again = audit_runs.audit_records(spark, records, ledger, os.path.join(scratch, "out2"), base)
    assert again.stored.count() == 0
