"""The late-arrival report against a plain Python statement of it."""

import datetime as dt
import os
import statistics

import pyarrow.parquet as pq
import pytest

from logsieve.operators import reports
from logsieve.plans import log_jobs

DAY_US = 86_400_000_000


def expected(rows, width, late_days=1.0):
    """rows: dicts with source, block, seq, event_id, received_at -> {source: report row}."""
    positions = {}
    for r in rows:
        if r["event_id"] is None or r["received_at"] is None:
            continue
        positions[(r["source"], r["block"], r["seq"], r["event_id"], r["received_at"])] = r
    cells = {}
    for src, _b, _s, eid, at in positions:
        key = (eid // width, src)
        n, first = cells.get(key, (0, at))
        cells[key] = (n + 1, min(first, at))
    by_range = {}
    for (rng, src), (_n, at) in cells.items():
        by_range.setdefault(rng, {})[src] = at
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

    def micros(t):
        return (t - epoch) // dt.timedelta(microseconds=1)

    out = {}
    for (rng, src), (n, at) in cells.items():
        others = [micros(t) for s, t in by_range[rng].items() if s != src]
        lag = (micros(at) - statistics.median(others)) / DAY_US if others else None
        o = out.setdefault(src, {"received_at": at, "records": 0, "id_ranges": 0, "shared_ranges": 0,
                                 "lag_sum": 0.0, "shared_n": 0, "max": None, "late_records": 0})
        o["received_at"] = min(o["received_at"], at)
        o["records"] += n
        o["id_ranges"] += 1
        if lag is not None:
            o["shared_ranges"] += 1
            o["lag_sum"] += n * lag
            o["shared_n"] += n
            o["max"] = lag if o["max"] is None else max(o["max"], lag)
            if lag >= late_days:
                o["late_records"] += n
    return {
        src: (o["received_at"], o["records"], o["id_ranges"], o["shared_ranges"],
              round(o["lag_sum"] / o["shared_n"], 3) if o["shared_n"] else None,
              None if o["max"] is None else round(o["max"], 3), o["late_records"])
        for src, o in out.items()
    }


def actual(df):
    return {
        r["source"]: (r["received_at"], r["records"], r["id_ranges"], r["shared_ranges"], r["days_late"],
                      r["max_days_late"], r["late_records"])
        for r in df.collect()
    }


def assert_same(got, want):
    assert set(got) == set(want)
    for src, w in want.items():
        g = got[src]
        assert g[0].replace(tzinfo=None) == w[0].astimezone(dt.timezone.utc).replace(tzinfo=None), src
        assert g[1:4] == w[1:4], src
        for a, b in zip(g[4:6], w[4:6]):
            assert (a is None and b is None) or abs(a - b) <= 0.0011, src
        assert g[6] == w[6], src


@pytest.mark.parametrize("folder_name,width", [("sf0.01", 10_000), ("sf0.01", 500), ("odd", 10_000), ("odd", 37)])
def test_report_matches_python(spark, data_root, folder_name, width):
    folder = os.path.join(data_root, folder_name)
    rows = pq.read_table(os.path.join(folder, "log_records.parquet")).to_pylist()
    got = actual(log_jobs.late_arrival_report(spark, folder, width))
    assert_same(got, expected(rows, width))


def test_small_table_with_odd_rows(spark):
    day = dt.timedelta(days=1)
    t0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    long_max = 2**63 - 1
    rows = [
        # Three files share range 0; "c" arrives three days after the others.
        ("a", 0, 1, 5, t0), ("b", 0, 1, 7, t0 + day / 2), ("c", 0, 1, 9, t0 + 3 * day),
        # The same position delivered twice counts once.
        ("c", 0, 1, 9, t0 + 3 * day),
        # Ids on both sides of a range edge, negative ids and the extreme longs.
        ("a", 0, 2, 99, t0), ("b", 0, 2, 100, t0 + day / 2), ("d", 0, 1, -1, t0 + 2 * day),
        ("a", 0, 3, -100, t0), ("d", 0, 2, long_max, t0 + 2 * day), ("e", 0, 1, -long_max - 1, t0),
        # Four files in range 1: an even count of others for each file.
        ("a", 0, 4, 150, t0), ("b", 0, 3, 160, t0 + day / 2), ("c", 0, 2, 170, t0 + 3 * day),
        ("d", 0, 3, 180, t0 + 2 * day),
        # Rows that cannot be placed: no id, no arrival time.
        ("e", 0, 2, None, t0), ("e", 0, 3, 5, None),
        # Equal arrival times (ties).
        ("f", 0, 1, 250, t0), ("g", 0, 1, 260, t0),
    ]
    df = spark.createDataFrame(
        rows, "source string, block bigint, seq bigint, event_id bigint, received_at timestamp"
    )
    dicts = [{"source": s, "block": b, "seq": q, "event_id": e, "received_at": t} for s, b, q, e, t in rows]
    want = expected(dicts, 100)
    got = actual(reports.late_arrival_report(df, 100))
    assert_same(got, want)
    assert got["c"][4] > 2 and got["c"][6] == 2
    assert got["e"][3] == 0 and got["e"][4] is None
