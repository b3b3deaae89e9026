"""Framing of log lines checked against a sequential brute-force framer."""

import os

import pytest

from framing_reference import frame as brute_frame
from logsieve.operators import framing
from logsieve.sources import schemas, tables


def lines_df(spark, rows):
    return spark.createDataFrame(rows, schemas.LOG_LINES)


def run(spark, rows, reject_bad_inside=False):
    df = lines_df(spark, rows)
    out = framing.assemble(framing.frame_pieces(df), reject_bad_inside).collect()
    recs = sorted(
        ((r.source, r.block, r.seq, r.event_id, r.raw_text) for r in out if r.outcome == framing.RECORD),
        key=str,
    )
    rej = sorted(
        ((r.source, r.block, r.seq, r.event_id, r.outcome) for r in out if r.outcome != framing.RECORD),
        key=str,
    )
    return recs, rej


def check_against_brute(spark, rows, reject_bad_inside=False):
    recs, rej = run(spark, rows, reject_bad_inside)
    b_recs, b_rej = brute_frame(rows, reject_bad_inside)
    assert recs == sorted(b_recs, key=str)
    assert rej == sorted(b_rej, key=str)
    return recs, rej


def as_rows(src, lines, block=0):
    return [(src, block, i, ln) for i, ln in enumerate(lines)]


BODY = ["  tracker: x", "  timestamp: 01/01/2024"]


def test_open_record_discarded_by_next_header(spark):
    rows = as_rows("a", ["--- START EVENT 1 ---", *BODY, "--- START EVENT 2 ---", *BODY, "--- END EVENT 2 ---"])
    recs, rej = check_against_brute(spark, rows)
    assert [r[3] for r in recs] == [2]
    assert [(r[3], r[4]) for r in rej] == [(1, "truncated")]


def test_end_id_not_checked(spark):
    recs, _ = check_against_brute(spark, as_rows("a", ["--- START EVENT 1 ---", *BODY, "--- END EVENT 9 ---"]))
    assert recs[0][3] == 1
    assert recs[0][4] == "--- START EVENT 1 ---\n  tracker: x\n  timestamp: 01/01/2024\n--- END EVENT 9 ---\n"


def test_bad_header_inside_record_is_skipped(spark):
    rows = as_rows("a", ["--- START EVENT 1 ---", "a", "--- START EVENT x ---", "b", "--- END EVENT 1 ---"])
    recs, rej = check_against_brute(spark, rows)
    assert "a\nb\n" in recs[0][4]
    assert [r[4] for r in rej] == ["bad_header"]


def test_padded_id_and_tail(spark):
    recs, _ = check_against_brute(spark, as_rows("a", ["--- START EVENT 007 --- tail", "x", "--- END EVENT 7 ---"]))
    assert recs[0][3] == 7


def test_overflowing_id_is_null(spark):
    recs, _ = check_against_brute(
        spark, as_rows("a", ["--- START EVENT 99999999999999999999 ---", "x", "--- END EVENT 1 ---"])
    )
    assert recs[0][3] is None


@pytest.mark.parametrize("n_body,kept", [(49, True), (50, False)])
def test_line_limit(spark, n_body, kept):
    rows = as_rows("a", ["--- START EVENT 1 ---", *[f"l{i}" for i in range(n_body)], "--- END EVENT 1 ---"])
    recs, rej = check_against_brute(spark, rows)
    assert bool(recs) == kept
    if not kept:
        assert rej[0][4] == "too_many_lines"


def test_stray_end_text_between_and_open_at_eof(spark):
    rows = as_rows(
        "a", ["--- END EVENT 3 ---", "noise", "--- START EVENT 1 ---", "x", "--- END EVENT 1 ---", "between",
              "--- START EVENT 2 ---", "y"]
    )
    recs, rej = check_against_brute(spark, rows)
    assert [r[3] for r in recs] == [1]
    assert [(r[3], r[4]) for r in rej] == [(2, "truncated")]


def test_crlf_same_as_lf(spark):
    lf = as_rows("a", ["--- START EVENT 1 ---", "x", "--- END EVENT 1 ---"])
    crlf = [(s, b, q, ln + "\r") for s, b, q, ln in lf]
    assert run(spark, lf)[0][0][4] == run(spark, crlf)[0][0][4]


def test_records_across_split_boundaries(spark):
    # One file cut into splits of three lines: records, rejects and long
    # records cross block boundaries.
    lines = []
    for i in range(1, 30):
        lines += [f"--- START EVENT {i} ---"] + [f"b{j}" for j in range(i % 5)]
        if i % 7 == 0:
            lines += [f"c{j}" for j in range(55)]
        if i % 4 == 0:
            lines.append("--- START EVENT bad ---")
        if i % 6 != 0:
            lines.append(f"--- END EVENT {i} ---")
        lines.append("between")
    rows = [("f", (i // 3) * 1000, i % 3, ln) for i, ln in enumerate(lines)]
    recs, rej = check_against_brute(spark, rows)
    assert len(recs) > 10 and any(r[4] == "too_many_lines" for r in rej)
    check_against_brute(spark, rows, reject_bad_inside=True)


def _table_rows(spark, folder):
    df = tables.read_table(spark, folder, "log_lines")
    return [(r.source, r.block, r.seq, r.line) for r in df.collect()]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("reject_bad_inside", [False, True])
def test_whole_tables_match_brute_force(spark, data_root, name, reject_bad_inside):
    rows = _table_rows(spark, os.path.join(data_root, name))
    check_against_brute(spark, rows, reject_bad_inside)


def test_bad_line_inside_record_rejects_it_when_asked(spark):
    rows = [("f", i // 2, i % 2, ln) for i, ln in enumerate(
        ["--- START EVENT 1 ---", "a", "--- START EVENT x ---", "b", "--- END EVENT 1 ---",
         "--- START EVENT 2 ---", *[f"l{j}" for j in range(49)], "--- START EVENT y ---", "--- END EVENT 2 ---"]
    )]
    recs, rej = check_against_brute(spark, rows, reject_bad_inside=True)
    assert [r[3] for r in recs] == [] and sorted(r[4] for r in rej).count("bad_header") == 4


def test_many_bad_headers_in_one_record_stay_out_of_its_row(spark):
    bad = spark.range(200_000).selectExpr(
        "'f' AS source", "(id + 1) DIV 5000 AS block", "(id + 1) % 5000 AS seq", "'--- START EVENT x ---' AS line"
    )
    ends = lines_df(spark, [("f", 0, 0, "--- START EVENT 1 ---"), ("f", 41, 0, "a"), ("f", 41, 1, "--- END EVENT 1 ---")])
    pieces = framing.frame_pieces(bad.unionByName(ends))
    assert pieces.selectExpr("max(size(lines))").first()[0] <= framing.MAX_LINES
    for reject, outcome, body in ((False, "record", "--- START EVENT 1 ---\na\n--- END EVENT 1 ---\n"), (True, "bad_header", None)):
        out = framing.assemble(pieces, reject)
        assert [(r.outcome, r.raw_text) for r in out.where("event_id = 1").collect()] == [(outcome, body)]
        assert out.count() == 200_001


def test_pieces_are_scanned_for_whole_and_cut_records_and_for_the_carry_only(spark):
    pieces = framing.frame_pieces(lines_df(spark, as_rows("a", ["--- START EVENT 1 ---", *BODY, "--- END EVENT 1 ---"])))
    plan = framing.assemble(pieces)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 3


def test_rows_without_source_or_text_and_repeated_rows(spark):
    record = ["--- START EVENT 1 ---", "a", None, "--- START EVENT x ---", "--- END EVENT 1 ---"]
    whole = as_rows(None, record)
    cut = [(None, 7, 0, "--- START EVENT 2 ---"), (None, 8, 0, "--- END EVENT 2 ---")]
    twice = as_rows("b", ["--- START EVENT 3 ---", "c"]) + [("b", 1, 0, "--- END EVENT 3 ---")]
    recs, rej = run(spark, whole + cut + twice + twice)
    assert recs == [
        ("b", 0, 0, 3, "--- START EVENT 3 ---\n--- START EVENT 3 ---\nc\nc\n--- END EVENT 3 ---\n"),
        (None, 0, 0, 1, "--- START EVENT 1 ---\na\n--- END EVENT 1 ---\n"),
    ]
    assert rej == [(None, 0, 3, None, "bad_header"), (None, 7, 0, 2, "truncated")]


def test_result_does_not_depend_on_splits(spark, data_root):
    rows = _table_rows(spark, os.path.join(data_root, "sf0.001"))
    rows.sort(key=lambda r: (r[0], r[1], r[2]))
    resplit, pos = [], {}
    for src, _b, _s, line in rows:
        i = pos.get(src, 0)
        pos[src] = i + 1
        resplit.append((src, (i // 4) * 4, i % 4, line))
    recs_a, _ = run(spark, rows)
    recs_b, _ = check_against_brute(spark, resplit)
    assert sorted(((r[0], r[3], r[4]) for r in recs_a), key=str) == sorted(((r[0], r[3], r[4]) for r in recs_b), key=str)


def test_validate_records(spark):
    rows = [
        (1, "--- START EVENT 1 ---\nx\n--- END EVENT 1 ---\n"),
        (2, None),
        (None, "--- START EVENT 99999999999999999999 ---\nx\n--- END EVENT 1 ---\n"),
        (4, "junk\n--- START EVENT 4 ---\n--- END EVENT 4 ---\n"),
        (5, "--- START EVENT 5 ---\nx\n"),
        (6, "--- START EVENT 6 ---\n" + "x\n" * 50 + "--- END EVENT 6 ---\n"),
        (7, "--- START EVENT 7 ---\r\n" + "x\r\n" * 49 + "--- END EVENT 8 ---\r\n"),
    ]
    df = spark.createDataFrame(rows, "event_id long, raw_text string")
    got = {r.event_id: r.reject_reason for r in framing.validate_records(df).collect()}
    assert got == {1: None, 2: "null_text", None: "null_id", 4: "bad_header", 5: "truncated",
                   6: "too_many_lines", 7: None}


@pytest.mark.parametrize("reject_bad_inside", [False, True])
def test_long_splits_are_framed_in_ranges(spark, sf_small, monkeypatch, reject_bad_inside):
    # A compressed log is one split; here each file of the table becomes one.
    monkeypatch.setattr(framing, "RANGE_LINES", 7)
    files = {}
    for r in sorted(tables.read_table(spark, sf_small, "log_lines").collect(), key=lambda r: (r.source, r.block, r.seq)):
        files.setdefault(r.source, []).append(r.line)
    long = ["--- START EVENT 1 ---", *["x"] * 49, "--- END EVENT 1 ---", "--- START EVENT 2 ---", *["x"] * 50, "--- END EVENT 2 ---"]
    rows = [row for source, lines in {**files, "long": long}.items() for row in as_rows(source, lines)]
    check_against_brute(spark, rows, reject_bad_inside)
    pieces = framing.frame_pieces(lines_df(spark, rows))
    assert pieces.agg({"blk_lines": "max"}).first()[0] == 7
    counts = {r.source: (r.blk_first, r.blk_lines, r.offset) for r in framing.split_line_counts(pieces).collect()}
    assert counts == {source: (0, len(lines), 0) for source, lines in {**files, "long": long}.items()}
