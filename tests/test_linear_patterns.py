"""Redaction time and results on texts made to slow a search down, and strict reading of queue lines."""

import re
import time

from pyspark.sql import functions as F

from logsieve.functions import text
from logsieve.operators import reports
from logsieve.sources import queues

PLAIN = re.compile(r"https?://[^\s\"']+/(?:collect|track)\?[^\s\"']*", re.IGNORECASE)


def test_url_redaction_is_linear_and_unchanged(spark):
    token = "[REDACTED-TRACKER-URL]"
    short = ["see (http://a.b/x/collect?q=1 end", 'u="HTTPS://t.co/track?"x', "http://http://a/track?b http://a/", "xhttp://a/collect?"]
    rows = [(t,) for t in [*short, "http://" * 90_000]]
    df = spark.createDataFrame(rows, "t string").select("t", text.redact_tracker_urls("t").alias("r"))
    df.limit(1).collect()
    start = time.monotonic()
    got = df.collect()
    assert time.monotonic() - start < 10
    assert [r.r for r in got] == [PLAIN.sub(token, t) if len(t) < 1000 else t for (t,) in rows]


def test_only_whole_json_lines_are_read(spark):
    good = ['{"event_id": 1}', ' {"event_id": 2, "routing_reasons": ["x"]} ', '{"event_id": 3, "routing_reasons": ["x", null]}']
    bad = ['{"event_id": 4} garbage', '{"event_id": 5} {"event_id": 6}', '{"event_id": 7},{"event_id": 8}', '{"event_id": 9}]', '{"event_id": 9}}', '{"event_id": 9}],[{}']
    rows = [("sanitized/part-0", i, line) for i, line in enumerate([*good, *bad])]
    got = queues.read_queues(spark.createDataFrame(rows, "file string, line_no long, line string")).collect()
    assert sorted((r.event_id, r.routing_reasons) for r in got) == [(1, None), (2, ["x"]), (3, None)]


def test_dead_letters_are_stamped_in_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("s", 0, 1, None, None)], "source string, block long, seq long, event_id long, raw_text string")
        stamp = reports.dead_letter_ranges(rows).select(F.unix_timestamp(F.col("ts_utc").cast("timestamp")).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert abs(stamp - time.time()) < 120
