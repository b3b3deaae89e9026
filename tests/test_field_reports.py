"""Reports on hosts, layouts, addresses and reject rates against plain Python, over whole tables."""

import datetime as dt
import hashlib
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from framing_reference import HEADER, frame
from logsieve.operators import address_index, record_fields
from logsieve.plans import log_jobs, record_checks
from test_audit_rules import EMAIL, audit, body, folded, pre_fold, tracker

FOLDERS = ["sf0.01", "odd"]
GENUINE = {"track.analytics-beacon.io", "px.ad-metrics.net", "collect.telemetry-hub.com"}


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _records(folder):
    rows = {(r["source"], r["block"], r["seq"]): r for r in _table(folder, "log_records")}
    return [r for r in rows.values() if r["raw_text"] is not None]


def _naive(row):
    """A row with its times as naive UTC, as the test session returns them."""
    return tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v for v in row)


def _kind(host):
    lower = "".join(c.lower() if c.isascii() else c for c in host)
    if lower in GENUINE:
        return "genuine"
    return "lookalike" if {tracker(folded(host)), tracker(folded(lower))} != {"UNKNOWN"} else "unknown"


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_hosts_and_layouts_of_whole_tables(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    hosts, layouts = defaultdict(list), defaultdict(list)
    for r in _records(folder):
        lines = pre_fold(body(r["raw_text"])).split("\n")
        named = [ln for ln in lines if ":" in ln and ln.split(":")[0].strip().lower() == "tracker"]
        for host in set(named[0].split(":", 1)[1].split()) if named else ():
            if host not in ("[REDACTED-TRACKER-URL]", "[REDACTED-EMAIL]"):
                hosts[host].append(r["received_at"])
        layouts[",".join(ln.split(":")[0].strip() if ":" in ln else "-" for ln in lines)].append(
            (r["source"], r["received_at"], audit(r["raw_text"])[3] == "REVIEW")
        )
    want = {_naive((h, tracker(folded(h)), _kind(h), len(t), min(t), max(t))) for h, t in hosts.items()}
    assert {_naive(r) for r in record_checks.tracker_host_spellings(spark, folder).collect()} == want
    want = {
        _naive((name, len(v), len({s for s, _, _ in v}), sum(x for *_, x in v), min(t for _, t, _ in v), max(t for _, t, _ in v)))
        for name, v in layouts.items()
    }
    assert {_naive(r) for r in record_checks.record_layouts(spark, folder).collect()} == want


def test_kinds_of_hosts(spark):
    hosts = {
        "PX.AD-METRICS.NET": ("UNKNOWN", "genuine"), "px.ad-metrics.net": ("ad-metrics", "genuine"),
        "px.ad-m3trics.net": ("ad-metrics", "lookalike"), "ｐｘ.ad-metrics.net": ("ad-metrics", "lookalike"),
        "PX.AD-M3TRICS.NET": ("UNKNOWN", "lookalike"), "example.org": ("UNKNOWN", "unknown"),
    }
    rows = [("f", 0, i, f"session: a\n Tracker : {h} [REDACTED-EMAIL] {h}\ntracker: other.example") for i, h in enumerate(hosts)]
    records = spark.createDataFrame(rows + rows, "source string, block long, seq long, pre_fold string")
    found = record_fields.host_spellings(records.withColumn("received_at", F.lit("2024-03-01").cast("timestamp"))).collect()
    assert {r.host: (r.tracker, r.kind) for r in found} == hosts
    assert {r.n_records for r in found} == {1}


def _hash(address, salt):
    return hashlib.sha256((salt + "".join(c.lower() if c.isascii() else c for c in address)).encode()).hexdigest()


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_address_index_of_whole_tables(spark, data_root, folder_name, scratch):
    folder = os.path.join(data_root, folder_name)
    want, addresses = Counter(), set()
    texts = [("log_lines", r, r["line"]) for r in _table(folder, "log_lines")] + [("log_records", r, r["raw_text"]) for r in _records(folder)]
    for feed, r, text in texts:
        for address in EMAIL.findall(text) if text and "@" in text else ():
            addresses.add(address)
            want[_hash(address, "pepper"), feed, r["source"], r["block"], r["seq"]] += 1
    path = os.path.join(scratch, "index")
    assert {tuple(r)[:5]: r.n_mentions for r in log_jobs.email_index(spark, folder, "pepper", path).collect()} == want

    address = sorted(addresses)[0]
    found = address_index.find_address(spark, path, address.upper(), "pepper").collect()
    assert {tuple(r)[:5] for r in found} == {k for k in want if k[0] == _hash(address, "pepper")}
    written = b"".join(open(os.path.join(d, f), "rb").read() for d, _, files in os.walk(scratch) for f in files)
    assert not any(a.encode() in written for a in addresses)


def test_a_request_reads_few_files(spark, scratch):
    rows = [(f"user{i}@example.com ceo@example.com", "f", 0, i) for i in range(2_000)]  # made-up addresses
    index = address_index.mentions(spark.createDataFrame(rows, "t string, source string, block long, seq long"), "t", "f")
    path = address_index.write_index(index, os.path.join(scratch, "index"), 16)
    groups = [pq.ParquetFile(os.path.join(path, n)).metadata.row_group(0).column(0).statistics for n in os.listdir(path) if n.endswith(".parquet")]
    wanted, frequent = (_hash(f"{n}@example.com", "") for n in ("user7", "ceo"))
    assert len(groups) > 8
    assert sum(s.min <= wanted <= s.max for s in groups) <= 2
    assert sum(s.min <= frequent <= s.max for s in groups) > 4


def _reason(r):
    if r["raw_text"] is None:
        return "null_text"
    if r["event_id"] is None:
        return "null_id"
    lines = [ln.removesuffix("\r") for ln in r["raw_text"].split("\n")]
    end = next((i for i, ln in enumerate(lines) if ln.startswith("--- END EVENT")), None)
    if not re.match(HEADER, lines[0]):
        return "bad_header"
    return "truncated" if end is None else "too_many_lines" if end >= 51 else None


@pytest.mark.parametrize(("folder_name", "zone"), [("sf0.01", "UTC"), ("odd", "America/Los_Angeles")])
def test_reject_rates_of_whole_tables(spark, data_root, folder_name, zone):
    folder = os.path.join(data_root, folder_name)
    arrived = {}
    for r in _table(folder, "log_files"):
        arrived[r["source"]] = min(r["received_at"], arrived.get(r["source"], r["received_at"]))
    records, rejects = frame((r["source"], r["block"], r["seq"], r["line"]) for r in _table(folder, "log_lines"))
    rows = [(arrived.get(r[0]), "null_id" if r[3] is None else None) for r in records] + [(arrived.get(r[0]), r[4]) for r in rejects]
    spool = {(r["source"], r["block"], r["seq"]): r for r in _table(folder, "log_records")}.values()
    rows += [(r["received_at"], _reason(r)) for r in spool]
    days = [(t and t.astimezone(dt.timezone.utc).date(), reason) for t, reason in rows]
    total, each = Counter(d for d, _ in days), Counter(days)
    want = {(d, reason): (n, total[d], n / total[d]) for (d, reason), n in each.items() if reason}
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = log_jobs.reject_rate_by_day(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {(r.arrival_date, r.reason): tuple(r)[2:] for r in found} == want
