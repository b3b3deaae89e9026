"""Outputs that record checks publish, and the lines that their matches start on."""

import pytest

from logsieve.plans import log_jobs, record_checks


@pytest.fixture()
def records_folder(spark, tmp_path):
    """A log_records table of made-up records; emoji lie before the first match of two of them."""
    head, tail = "--- START EVENT {0} ---\n", "--- END EVENT {0} ---\n"
    bodies = {
        1: "😀" * 30 + "\nclient_ip: 03/04/24\ntimestamp: none\nnote: B: 1,024 SIZE: B: 7\n",
        2: "😀" * 30 + "\ntimestamp: 03/04/24\nSIZE: B: 1,024\n",
    }
    rows = [("a.log", 0, i, i, head.format(i) + body + tail.format(i)) for i, body in bodies.items()]
    rows.append(("a.log", 0, 3, 3, head.format(3) + "x\n" * 60 + tail.format(3)))
    schema = "source string, block long, seq long, event_id long, raw_text string"
    spark.createDataFrame(rows, schema).selectExpr("*", "timestamp'2024-03-01' AS received_at").write.parquet(f"{tmp_path}/log_records.parquet")
    return str(tmp_path)


def test_match_lines_after_emoji(spark, records_folder):
    dates = {r.event_id: r.field for r in record_checks.suspect_date_matches(spark, records_folder).collect()}
    assert dates == {1: "client_ip"}
    sizes = {r.event_id: r.field for r in record_checks.suspect_size_matches(spark, records_folder).collect()}
    assert sizes == {1: "note"}


def test_rejected_records_are_published(spark, records_folder, tmp_path):
    path = str(tmp_path / "quarantine")
    checked = record_checks.validate_records(spark, records_folder, path)
    want = checked.where("reject_reason is not null").collect()
    stored = spark.read.parquet(path)
    assert len(want) == 1 and stored.collect() == want and "raw_text" not in stored.columns


def test_mark_is_published(spark, sf_small, tmp_path):
    path = str(tmp_path / "mark")
    mark = log_jobs.high_water_mark(spark, sf_small, out_dir=path).collect()
    assert mark[0]["mark"] > 0 and spark.read.json(path).select("mark", "new_count").collect() == mark
