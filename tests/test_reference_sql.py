"""Jobs with a plain SQL statement of their result agree with it, row for row.

The statements run on DuckDB over the same Parquet tables (registered as views
under their names); both results are compared as multisets of rows.
"""

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
import pytest

from logsieve.plans import ledger_jobs, log_jobs

CASES = {
    "read_ledger": (ledger_jobs.read_ledger, ledger_jobs.READ_LEDGER_SQL),
    "route_queues": (ledger_jobs.route_queues, ledger_jobs.ROUTE_QUEUES_SQL),
    "status_counts": (ledger_jobs.status_counts, ledger_jobs.STATUS_COUNTS_SQL),
    "ledger_anomalies": (ledger_jobs.ledger_anomalies, ledger_jobs.LEDGER_ANOMALIES_SQL),
    "ledger_reason_counts": (ledger_jobs.ledger_reason_counts, ledger_jobs.LEDGER_REASON_COUNTS_SQL),
    "daily_audit_counts": (ledger_jobs.daily_audit_counts, ledger_jobs.DAILY_AUDIT_COUNTS_SQL),
    "payload_size_by_tracker": (ledger_jobs.payload_size_by_tracker, ledger_jobs.PAYLOAD_SIZE_BY_TRACKER_SQL),
    "dead_letter_summary": (ledger_jobs.dead_letter_summary, ledger_jobs.DEAD_LETTER_SUMMARY_SQL),
    "dead_letter_recovery": (ledger_jobs.dead_letter_recovery, ledger_jobs.DEAD_LETTER_RECOVERY_SQL),
    "progress_report": (ledger_jobs.progress_report, ledger_jobs.PROGRESS_REPORT_SQL),
    "run_summary": (ledger_jobs.run_summary, ledger_jobs.RUN_SUMMARY_SQL),
    "first_per_id": (log_jobs.first_per_id, log_jobs.FIRST_PER_ID_SQL),
    "new_events": (log_jobs.new_events, log_jobs.NEW_EVENTS_SQL),
    "ingest_stats": (log_jobs.ingest_stats, log_jobs.INGEST_STATS_SQL),
    "duplicate_record_ids": (log_jobs.duplicate_record_ids, log_jobs.DUPLICATE_RECORD_IDS_SQL),
    "mark_resume_loss": (log_jobs.mark_resume_loss, log_jobs.MARK_RESUME_LOSS_SQL),
    "high_water_mark": (log_jobs.high_water_mark, log_jobs.HIGH_WATER_MARK_SQL),
    "encoding_damage_by_source": (log_jobs.encoding_damage_by_source, log_jobs.ENCODING_DAMAGE_BY_SOURCE_SQL),
}

TABLES = ["log_lines", "log_records", "audit_ledger", "queue_exports", "dead_letters", "batch_metrics"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    job, sql = CASES[name]
    got = Counter(tuple(_norm(x) for x in row) for row in job(spark, folder).collect())
    want = Counter(tuple(_norm(x) for x in row) for row in _duck(folder, sql))
    assert sum(want.values()) == sum(got.values())
    assert got == want
