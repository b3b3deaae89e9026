"""The per-record audit against a plain Python statement of its rules, over whole tables.

Every distinct record of log_records (null text left out) is audited here with
``re``, ``unicodedata`` and ``str.translate`` one record at a time, and the
result must equal the Spark job's row for row.
"""

import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from logsieve.plans import record_checks

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", re.I)
URL = re.compile(r"https?://[^\s\"']+/(?:collect|track)\?[^\s\"']*", re.I)
FOLD = str.maketrans("OolISZB—–Ð", "0011528--0")
TRACKERS = [
    ("analytics-beacon", re.compile(r"\btr[4a]ck\.ana[l1]yt[i1]cs-beac[o0]n\.[i1][o0]\b", re.I)),
    ("ad-metrics", re.compile(r"\bpx\.ad-m[3e]tr[i1]cs\.net\b", re.I)),
    ("telemetry-hub", re.compile(r"\bc[o0][l1][l1]ect\.te[l1]emetry-hub\.c[o0]m\b", re.I)),
]
DATE = re.compile(r"([0-9]{1,2}|\?{1,2})[./-]([0-9]{1,2}|\?{1,2})[./-]([0-9]{2,4}|\?{2,4})")
SIZE = re.compile(r"512E[:\s]*(?:(?:8[:\s]|52[:\s]|[$])\s*)?([0-9]{1,3}(?:,[0-9]{3})*)", re.I)
MASKED = re.compile(r"(?:SIZE|512E)[:\s]*.{0,10}\*", re.I | re.S)
RANK = {"SANITIZED": 0, "SANITIZED_2": 1, "REVIEW": 2}


def body(raw):
    kept = [ln for ln in raw.splitlines() if not ln.startswith(("--- START EVENT", "--- END EVENT"))]
    return "\n".join(kept)


def pre_fold(text):
    if "@" in text:  # a long text without any takes the pattern minutes
        text = EMAIL.sub("[REDACTED-EMAIL]", text)
    if "http" in text:
        text = URL.sub("[REDACTED-TRACKER-URL]", text)
    return text


def folded(pre):
    return unicodedata.normalize("NFKC", pre).translate(FOLD)


def tracker(fold):
    for name, rule in TRACKERS:
        if rule.search(fold):
            return name
    return "UNKNOWN"


def date(fold):
    m = DATE.search(fold)
    if m is None:
        return None, "REVIEW", "Timestamp missing"
    d, mo, y = m.groups()
    if "?" in m.group(0):
        return None, "REVIEW", "Timestamp hallucinated"
    if int(mo) > 12:
        return None, "REVIEW", "Invalid month: " + mo
    if len(y) == 2:
        return f"{d.zfill(2)}/{mo.zfill(2)}/20{y}", "SANITIZED_2", "Year auto-corrected (2-digit)"
    return f"{d.zfill(2)}/{mo.zfill(2)}/{y.zfill(4)}", "SANITIZED", None


def size(raw, pre, fold):
    if MASKED.search(raw):
        return None, "REVIEW", "Size field corrupted (asterisk)"
    if "[REDACTED-EMAIL]" in pre:
        return None, "REVIEW", "PII detected and redacted (email)"
    m = SIZE.search(fold)
    if m is None:
        return None, "REVIEW", "Size field missing"
    if len(m.group(1).replace(",", "")) > 4300:
        return None, "REVIEW", "Size parse error"
    return m.group(1), "SANITIZED", None


def audit(raw):
    if len(raw.encode("utf-8")) > 65536:
        return "UNKNOWN", None, None, "REVIEW", ["Event too large (>65536 bytes)"]
    pre = pre_fold(body(raw))
    fold = folded(pre)
    ts, date_level, date_reason = date(fold)
    payload, size_level, size_reason = size(raw, pre, fold)
    status = max(date_level, size_level, key=RANK.get)
    reasons = [r for r in (date_reason, size_reason) if r is not None]
    return tracker(fold), ts, payload, status, reasons


@pytest.mark.parametrize("folder_name", ["sf0.01", "sf0.1", "odd"])
def test_sanitize_records_matches_rules(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    want = {}
    for r in pq.read_table(os.path.join(folder, "log_records.parquet")).to_pylist():
        if r["raw_text"] is not None:
            want[(r["source"], r["block"], r["seq"])] = (r["event_id"], *audit(r["raw_text"]))
    got = {}
    for r in record_checks.sanitize_records(spark, folder).collect():
        got[(r.source, r.block, r.seq)] = (
            r.event_id, r.tracker, r.timestamp, r.payload_size, r.status, list(r.routing_reasons)
        )
    assert len(got) == len(want)
    diffs = [k for k in want if got.get(k) != want[k]]
    assert not diffs, [(k, got.get(k), want[k]) for k in diffs[:5]]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_each_step_matches_rules(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    steps = {}
    for r in pq.read_table(os.path.join(folder, "log_records.parquet")).to_pylist():
        raw = r["raw_text"]
        if raw is None:
            continue
        pre = pre_fold(body(raw))
        fold = folded(pre)
        steps[(r["source"], r["block"], r["seq"])] = {
            "fold_homoglyphs": (pre, fold),
            "classify_trackers": (tracker(fold),),
            "validate_dates": date(fold),
            "extract_sizes": size(raw, pre, fold),
            "flag_masked_sizes": (bool(MASKED.search(raw)),),
            "flag_pii": ("[REDACTED-EMAIL]" in pre,),
            "guard_oversize": (len(raw.encode("utf-8")), len(raw.encode("utf-8")) > 65536),
        }
    for name in steps[next(iter(steps))]:
        df = getattr(record_checks, name)(spark, folder)
        values = [c for c in df.columns if c not in ("source", "block", "seq", "event_id")]
        got = {(r.source, r.block, r.seq): tuple(r[c] for c in values) for r in df.collect()}
        assert got == {k: v[name] for k, v in steps.items()}, name


def test_pii_counts_documents(spark, data_root):
    from collections import defaultdict

    from logsieve.plans import text_jobs

    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", re.I)
    folder = os.path.join(data_root, "sf0.01")
    want = defaultdict(lambda: [0, 0, 0])
    for d in pq.read_table(os.path.join(folder, "documents.parquet"), columns=["lang", "text"]).to_pylist():
        n = len(email.findall(d["text"])) if d["text"] is not None else 0
        row = want[d["lang"]]
        row[0] += 1
        row[1] += n > 0
        row[2] += n
    got = {r.lang: [r.n_docs, r.n_docs_with_email, r.n_emails] for r in text_jobs.pii_counts_documents(spark, folder).collect()}
    assert got == dict(want)
