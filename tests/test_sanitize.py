"""Record-level audit rules, one case per row of a single DataFrame."""

import pytest

from logsieve.functions import patterns as P
from logsieve.operators import sanitize as sz

BASE_LINES = [
    "  tracker:    track.analytics-beacon.io",
    "  timestamp:  01/01/2024",
    "  client_ip:  10.1.2.3",
    "  session_id: abcdef1234567890abcdef1234567890",
    "  SIZE: B: 1,024",
]


def record(eid=1, tracker=None, date=None, ip=None, session=None, size=None, extra=(), drop=(), body=None):
    if body is None:
        lines = list(BASE_LINES)
        repl = {0: tracker, 1: date, 2: ip, 3: session, 4: size}
        for i, v in repl.items():
            if v is not None:
                lines[i] = {0: "  tracker:    ", 1: "  timestamp:  ", 2: "  client_ip:  ",
                            3: "  session_id: ", 4: "  SIZE: "}[i] + v
        lines = [ln for i, ln in enumerate(lines) if i not in drop] + list(extra)
    else:
        lines = body
    return f"--- START EVENT {eid} ---\n" + "".join(ln + "\n" for ln in lines) + f"--- END EVENT {eid} ---\n"


OK = ("analytics-beacon", "01/01/2024", "1,024", "SANITIZED", [])
Y2 = "Year auto-corrected (2-digit)"

CASES = [
    ("base", record(), OK),
    ("two_digit_slash", record(date="15/03/25"), ("analytics-beacon", "15/03/2025", "1,024", "SANITIZED_2", [Y2])),
    ("two_digit_dot", record(date="15.03.25"), ("analytics-beacon", "15/03/2025", "1,024", "SANITIZED_2", [Y2])),
    ("two_digit_dash", record(date="15-03-25"), ("analytics-beacon", "15/03/2025", "1,024", "SANITIZED_2", [Y2])),
    ("full_year", record(date="15/03/2024"), ("analytics-beacon", "15/03/2024", "1,024", "SANITIZED", [])),
    ("year_fix_no_size", record(date="15/03/25", drop=(4,)),
     ("analytics-beacon", "15/03/2025", None, "REVIEW", [Y2, "Size field missing"])),
    ("size_sz", record(size="SZ: 2,048"), ("analytics-beacon", "01/01/2024", "2,048", "SANITIZED", [])),
    ("size_dollar", record(size="$ 512"), ("analytics-beacon", "01/01/2024", "512", "SANITIZED", [])),
    ("size_max", record(size="B: 65,535"), ("analytics-beacon", "01/01/2024", "65,535", "SANITIZED", [])),
    ("masked_all", record(size="B: ***"), ("analytics-beacon", "01/01/2024", None, "REVIEW", ["Size field corrupted (asterisk)"])),
    ("masked_mid", record(size="B: 1*0"), ("analytics-beacon", "01/01/2024", None, "REVIEW", ["Size field corrupted (asterisk)"])),
    ("no_size", record(drop=(4,)), ("analytics-beacon", "01/01/2024", None, "REVIEW", ["Size field missing"])),
    ("no_date", record(drop=(1,)), ("analytics-beacon", None, "1,024", "REVIEW", ["Timestamp missing"])),
    ("placeholder_all", record(date="??/??/????"), ("analytics-beacon", None, "1,024", "REVIEW", ["Timestamp hallucinated"])),
    ("placeholder_day", record(date="??/03/2024"), ("analytics-beacon", None, "1,024", "REVIEW", ["Timestamp hallucinated"])),
    ("month_13", record(date="01/13/2024"), ("analytics-beacon", None, "1,024", "REVIEW", ["Invalid month: 13"])),
    ("month_14", record(date="15/14/2024"), ("analytics-beacon", None, "1,024", "REVIEW", ["Invalid month: 14"])),
    ("empty_body", record(body=[]), ("UNKNOWN", None, None, "REVIEW", ["Timestamp missing", "Size field missing"])),
    ("many_params", record(extra=[f"PARAM_{i}: value-{i:03d}" for i in range(1, 30)]), OK),
    ("tr4ck", record(tracker="tr4ck.analytics-beacon.io"), OK),
    ("ad_metrics", record(tracker="px.ad-metrics.net"), ("ad-metrics",) + OK[1:]),
    ("ad_m3trics", record(tracker="px.ad-m3trics.net"), ("ad-metrics",) + OK[1:]),
    ("telemetry", record(tracker="collect.telemetry-hub.com"), ("telemetry-hub",) + OK[1:]),
    ("c0llect", record(tracker="c0llect.telemetry-hub.com"), ("telemetry-hub",) + OK[1:]),
    ("unknown_host", record(tracker="unknown.tracker.xyz"), ("UNKNOWN",) + OK[1:]),
    # Made-up addresses for the test.
    ("email_in_size", record(size="ref=user@example.com B: 512"),
     ("analytics-beacon", "01/01/2024", None, "REVIEW", ["PII detected and redacted (email)"])),
    ("email_line", record(extra=["to: alice@mail.test"]),
     ("analytics-beacon", "01/01/2024", None, "REVIEW", ["PII detected and redacted (email)"])),
    ("tracker_url", record(tracker="https://track.analytics-beacon.io/collect?cid=abc&ev=5"), ("UNKNOWN",) + OK[1:]),
    ("oversize", record(body=["X" * 70_000]), ("UNKNOWN", None, None, "REVIEW", ["Event too large (>65536 bytes)"])),
    # Behaviors derived by reading the rules.
    ("day_unchecked", record(date="99/00/2024"), ("analytics-beacon", "99/00/2024", "1,024", "SANITIZED", [])),
    ("three_digit_year", record(date="1.2-202"), ("analytics-beacon", "01/02/0202", "1,024", "SANITIZED", [])),
    ("iso_date", record(date="2024-03-15"), ("analytics-beacon", "24/03/2015", "1,024", "SANITIZED_2", [Y2])),
    ("ip_date", record(drop=(1,), ip="10.1.22.3"), ("analytics-beacon", "10/01/2022", "1,024", "SANITIZED_2", [Y2])),
    ("no_commas", record(size="B: 1024"), ("analytics-beacon", "01/01/2024", "102", "SANITIZED", [])),
    ("size_abc", record(size="B: abc"), ("analytics-beacon", "01/01/2024", "8", "SANITIZED", [])),
    ("session_size", record(session="ab512e77cd"), ("analytics-beacon", "01/01/2024", "77", "SANITIZED", [])),
    ("lower_size", record(size=None, drop=(4,), extra=["  size: 512"]),
     ("analytics-beacon", "01/01/2024", None, "REVIEW", ["Size field missing"])),
    ("upper_host", record(tracker="PX.AD-METRICS.NET"), ("UNKNOWN",) + OK[1:]),
    ("mask_beats_pii", record(size="B: 1*0", extra=["to: user@example.com"]),
     ("analytics-beacon", "01/01/2024", None, "REVIEW", ["Size field corrupted (asterisk)"])),
    ("literal_token", record(extra=["note: [REDACTED-EMAIL]"]),
     ("analytics-beacon", "01/01/2024", None, "REVIEW", ["PII detected and redacted (email)"])),
    ("email_in_url", record(extra=["https://x.example/collect?u=user@example.com"]), OK),
    ("upper_scheme_only", record(tracker="HTTPS://track.analytics-beacon.io/collect?x=1"), OK),
    ("fullwidth_at", record(extra=["to: user＠example.com"]), OK),
    ("parse_error", record(size="1" + ",000" * 1500),
     ("analytics-beacon", "01/01/2024", None, "REVIEW", ["Size parse error"])),
    ("lookalike_date", record(date="l5/O3/Z0Z4"), ("analytics-beacon", "15/03/2024", "1,024", "SANITIZED", [])),
    ("rule_order", record(tracker="px.ad-metrics.net track.analytics-beacon.io"), OK),
    ("crlf", record().replace("\n", "\r\n"), OK),
    ("fullwidth_digits", record(date="０１/０１/2024"), OK),
]


def _pad_case(total):
    base = record(extra=["PAD"])
    pad = total - len(base.encode("utf-8")) + len("PAD")
    return record(extra=[" " * pad])


@pytest.fixture(scope="module")
def audited(spark):
    rows = [(i, name, raw) for i, (name, raw, _) in enumerate(CASES)]
    rows.append((len(rows), "pad_exact", _pad_case(65_536)))
    rows.append((len(rows), "pad_over", _pad_case(65_537)))
    df = spark.createDataFrame(rows, "event_id long, name string, raw_text string")
    out = sz.sanitize(df).collect()
    return {r["name"]: r for r in out}


@pytest.mark.parametrize("name,raw,expected", CASES, ids=[c[0] for c in CASES])
def test_case(audited, name, raw, expected):
    r = audited[name]
    got = (r["tracker"], r["timestamp"], r["payload_size"], r["status"], list(r["routing_reasons"]))
    assert got == tuple(expected[:4]) + (list(expected[4]),)


def test_byte_guard_boundary(audited):
    assert audited["pad_exact"]["status"] == "SANITIZED"
    assert audited["pad_over"]["routing_reasons"] == [P.REASON_TOO_LARGE]


def test_sanitize_has_no_shuffle(spark):
    df = spark.createDataFrame([(1, record())], "event_id long, raw_text string")
    plan = sz.sanitize(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
