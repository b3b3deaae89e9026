"""Event traces, purged logs, pseudonyms and redaction gaps against plain Python statements of them."""

import hashlib
import json
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from framing_reference import HEADER, frame
from logsieve.operators import framing, sharing
from logsieve.plans import ledger_jobs, log_jobs
from test_audit_rules import EMAIL, URL, audit, body, pre_fold

FOLDERS = ["sf0.01", "odd"]


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _lines(folder):
    return [(r["source"], r["block"], r["seq"], r["line"]) for r in _table(folder, "log_lines")]


def _spool(folder):
    return {(r["source"], r["block"], r["seq"]): (r["event_id"], r["raw_text"]) for r in _table(folder, "log_records")}


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_event_trace(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    records, rejects = frame(_lines(folder))
    spool = _spool(folder).values()
    logged, spooled = Counter(r[3] for r in records), Counter(i for i, text in spool if text is not None)
    lost = Counter(r[3] for r in rejects) + Counter(i for i, text in spool if text is None)
    stored = {r["event_id"] for r in _table(folder, "audit_ledger")}
    queues = defaultdict(set)
    for r in _table(folder, "queue_exports"):
        try:
            queues[json.loads(r["line"])["event_id"]].add(r["file"].split("/")[0])
        except (ValueError, TypeError, KeyError):
            pass
    dead = {tuple(r.values()) for r in _table(folder, "dead_letters")}
    want = {
        (i, logged[i], spooled[i], lost[i], sum(min(d[:2]) <= i <= max(d[:2]) for d in dead), i in stored, tuple(sorted(queues.get(i, ()))))
        for i in {*logged, *spooled, *lost, *stored, *queues} - {None}
    }
    got = ledger_jobs.event_trace(spark, folder).collect()
    assert len(got) == len(want)
    assert {(*r[:6], tuple(r.queues)) for r in got} == want


def _record_lines(lines, wanted):
    """Lines of the records whose START is in ``wanted``, by walking each file."""
    kept, is_open = set(), False
    for row in sorted(lines, key=lambda r: r[:3]):
        text = row[3].removesuffix("\r")
        is_open = is_open or row[:3] in wanted
        if is_open and (HEADER.match(text) or not text.startswith("--- START EVENT")):
            kept.add(row)
        is_open = is_open and not text.startswith("--- END EVENT")
    return kept


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_purged_logs(spark, data_root, folder_name, scratch):
    folder = os.path.join(data_root, folder_name)
    lines = _lines(folder)
    records, rejects = frame(lines)
    audited = {r["event_id"] for r in _table(folder, "audit_ledger") if any(v is not None for k, v in r.items() if k != "event_id")}
    wanted = {r[:3] for r in records if r[3] is not None and r[3] not in audited}
    got = log_jobs.purge_raw_logs(spark, folder, f"{scratch}/purged")
    rows = list(map(tuple, got.collect()))
    assert len(rows) == len(set(rows)) and set(rows) == _record_lines(lines, wanted)
    written = spark.read.parquet(f"{scratch}/purged/rejects")
    assert "raw_text" not in written.columns and written.count() == len(rejects)
    # The records can still be framed from what is left, and nothing else can.
    assert sorted(frame(rows)[0]) == sorted(r for r in records if r[:3] in wanted) and not frame(rows)[1]


def test_lines_of_a_record_over_several_splits(spark):
    # A made-up log with splits of two lines, so that records run over up to four splits.
    text = ["x", "--- START EVENT 1 ---", "a", "--- START EVENT ? ---", "b", "c\r", "d", "--- END EVENT 1 ---", "y",
            "--- START EVENT 2 ---", "e", "--- END EVENT 2 ---", "--- END EVENT 2 ---", "--- START EVENT 3 ---", "f"]
    lines = [("log", 100 * (i // 2), i % 2, line) for i, line in enumerate(text)]
    df = spark.createDataFrame(lines, "source string, block long, seq long, line string")
    pieces = framing.frame_pieces(df)
    records = framing.records_of(framing.assemble(pieces))
    for event_id, want in ((1, [1, 2, 4, 5, 6, 7]), (2, [9, 10, 11]), (3, [])):
        got = framing.lines_of_records(df, pieces, records.where(F.col("event_id") == event_id))
        assert sorted(map(tuple, got.collect())) == [lines[i] for i in want]


def _fields(raw, salt):
    text = URL.sub("[REDACTED-TRACKER-URL]", EMAIL.sub("[REDACTED-EMAIL]", unicodedata.normalize("NFKC", body(raw))))
    fields = {}
    for line in text.split("\n"):
        if ":" in line:
            name, value = line.split(":", 1)
            fields.setdefault(re.sub("[A-Z]", lambda m: m[0].lower(), name.strip()), value.strip())
    keys = [fields.pop(name, None) for name in ("client_ip", "session_id")]
    return (*(None if k is None else hashlib.sha256((salt + k).encode()).hexdigest() for k in keys), fields)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_pseudonymized_records(spark, data_root, folder_name, scratch):
    folder = os.path.join(data_root, folder_name)
    first = {}
    for place, (event_id, text) in sorted(_spool(folder).items(), key=lambda r: (r[0][0].encode(), *r[0][1:])):
        if event_id is not None and text is not None:
            first.setdefault(event_id, text)
    got = log_jobs.pseudonymize_records(spark, folder, "pepper", f"{scratch}/shared").collect()
    assert len(got) == len(first)
    for r in got:
        assert tuple(r)[1:] == (*_fields(first[r.event_id], "pepper"), *audit(first[r.event_id])[:4]), r.event_id
        shown = json.dumps(r.asDict(), ensure_ascii=False)
        assert not EMAIL.search(shown) and not URL.search(shown)


def test_fields_of_odd_records(spark):
    # Made-up records: repeated names, no fields at all, an empty text, and rows that can't be used.
    texts = {1: "Client_IP: 10.0.0.1\nclient_ip: 10.0.0.2\nB: 2\nb:1\n:x", 2: "nothing", 3: "", 4: None, None: "a: b"}
    rows = [(i, "s", 0, n, t) for n, (i, t) in enumerate(texts.items())]
    records = spark.createDataFrame(rows, "event_id long, source string, block long, seq long, raw_text string")
    got = {r.event_id: (r.client_key, r.session_key, r.fields) for r in sharing.pseudonymized(records.union(records)).collect()}
    assert got == {1: (hashlib.sha256(b"10.0.0.1").hexdigest(), None, {"b": "2", "": "x"}), 2: (None, None, {}), 3: (None, None, {})}
    assert sharing.pseudonymized(records.limit(0)).count() == 0


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_redaction_gaps(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    feeds = [("log_lines", r[:3], r[3], r[4]) for r in frame(_lines(folder))[0]]
    feeds += [("log_records", place, *record) for place, record in _spool(folder).items() if record[1] is not None]
    want = set()
    for feed, place, event_id, raw in feeds:
        shown = unicodedata.normalize("NFKC", pre_fold(body(raw)))
        found = len(EMAIL.findall(shown)) if "@" in shown else 0, len(URL.findall(shown))
        if any(found):
            want.add((feed, *place, event_id, *found, audit(raw)[3]))
    got = list(map(tuple, log_jobs.redaction_gaps(spark, folder).collect()))
    assert want and len(got) == len(want) and set(got) == want
