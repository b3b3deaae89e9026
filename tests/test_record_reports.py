"""Record reports against plain Python statements of them, over whole tables."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from framing_reference import HEADER, MAX_ID, frame
from logsieve.plans import log_jobs, record_checks
from test_audit_rules import DATE, SIZE, audit, body, date, folded, pre_fold, size

FOLDERS = ["sf0.01", "odd"]
QUEUE = {"SANITIZED": "sanitized", "SANITIZED_2": "sanitized_corrected"}


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _distinct_records(folder):
    rows = {}
    for r in _table(folder, "log_records"):
        rows[(r["source"], r["block"], r["seq"])] = r
    return rows


def _first_per_id(items):
    """items: (event_id, source, block, seq, value) -> {event_id: (source, value)} by lowest position."""
    best = {}
    for eid, src, block, seq, value in items:
        key = (src.encode("utf-8"), block, seq)
        if eid not in best or key < best[eid][0]:
            best[eid] = (key, src, value)
    return {eid: (src, value) for eid, (_k, src, value) in best.items()}


def _framed(folder):
    lines = _table(folder, "log_lines")
    return lines, frame((r["source"], r["block"], r["seq"], r["line"]) for r in lines)[0]


def _reject_reason(raw, eid):
    if raw is None:
        return "null_text"
    if eid is None:
        return "null_id"
    pieces = raw.split("\n")
    lines = [p[:-1] if p.endswith("\r") else p for p in pieces]
    if not HEADER.match(lines[0]):
        return "bad_header"
    ends = [i for i, ln in enumerate(lines) if ln.startswith("--- END EVENT")]
    if not ends:
        return "truncated"
    if ends[0] >= 51:
        return "too_many_lines"
    return None


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_validate_records(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    want = {k: (r["event_id"], _reject_reason(r["raw_text"], r["event_id"])) for k, r in _distinct_records(folder).items()}
    got = {(r.source, r.block, r.seq): (r.event_id, r.reject_reason) for r in record_checks.validate_records(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_completeness_and_cross_feed(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    lines, records = _framed(folder)
    ids = set()
    for r in lines:
        t = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        m = HEADER.match(t)
        if m and int(m.group(1)) <= MAX_ID:
            ids.add(int(m.group(1)))
    stored = {r["event_id"] for r in _table(folder, "audit_ledger")}
    framed = {r[3] for r in records if r[3] is not None}
    want = {i: "stored" if i in stored else "missing" if i in framed else "rejected" for i in ids}
    got = {r.event_id: r.state for r in log_jobs.completeness_audit(spark, folder).collect()}
    assert got == want

    line_side = _first_per_id((r[3], r[0], r[1], r[2], r[4]) for r in records if r[3] is not None)
    rec_side = _first_per_id(
        (r["event_id"], r["source"], r["block"], r["seq"], r["raw_text"])
        for r in _table(folder, "log_records")
        if r["event_id"] is not None and r["raw_text"] is not None
    )
    want = {
        eid: (src, rec_side[eid][0], body(text) == body(rec_side[eid][1]))
        for eid, (src, text) in line_side.items()
        if eid in rec_side
    }
    got = {r.event_id: (r.line_source, r.record_source, r.same_body) for r in log_jobs.cross_feed_duplicates(spark, folder).collect()}
    assert got == want


def _field(pre, fold, start):
    line = pre.split("\n")[fold[:start].count("\n")]
    return line.split(":", 1)[0].strip() if ":" in line else None


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_suspect_matches(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    want_dates, want_sizes = {}, {}
    for k, r in _distinct_records(folder).items():
        raw = r["raw_text"]
        if raw is None:
            continue
        pre = pre_fold(body(raw))
        fold = folded(pre)
        m = DATE.search(fold)
        if m is not None:
            field = _field(pre, fold, m.start())
            if field is None or field.lower() != "timestamp":
                ts, _level, reason = date(fold)
                want_dates[k] = (r["event_id"], field, ts, reason)
        payload = size(raw, pre, fold)[0]
        if payload is not None:
            field = _field(pre, fold, SIZE.search(fold).start())
            if field != "SIZE":
                want_sizes[k] = (r["event_id"], field, payload)
    got = {
        (r.source, r.block, r.seq): (r.event_id, r.field, r.timestamp, r.date_reason)
        for r in record_checks.suspect_date_matches(spark, folder).collect()
    }
    assert got == want_dates
    got = {
        (r.source, r.block, r.seq): (r.event_id, r.field, r.payload_size)
        for r in record_checks.suspect_size_matches(spark, folder).collect()
    }
    assert got == want_sizes


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_reaudit_dead_letters(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    winners = _first_per_id(
        (r["event_id"], r["source"], r["block"], r["seq"], r["raw_text"])
        for r in _table(folder, "log_records")
        if r["event_id"] is not None and r["raw_text"] is not None
    )
    ranges = [
        (min(d["event_id_first"], d["event_id_last"]), max(d["event_id_first"], d["event_id_last"]))
        for d in _table(folder, "dead_letters")
        if d["event_id_first"] is not None and d["event_id_last"] is not None
    ]
    stored = {r["event_id"] for r in _table(folder, "audit_ledger")}
    want = {}
    for eid, (_src, text) in winners.items():
        if eid not in stored and any(lo <= eid <= hi for lo, hi in ranges):
            tracker, ts, payload, status, reasons = audit(text)
            want[eid] = (tracker, ts, payload, status, reasons, QUEUE.get(status, "review_queue"))
    got = Counter()
    rows = {}
    for r in log_jobs.reaudit_dead_letters(spark, folder).collect():
        got[r.event_id] += 1
        rows[r.event_id] = (r.tracker, r.timestamp, r.payload_size, r.status, list(r.routing_reasons), r.queue)
    assert all(n == 1 for n in got.values())
    assert rows == want
