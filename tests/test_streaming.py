"""Streamed audits: same rows as a batch audit, and no id stored twice across restarts or replays."""

import os
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from logsieve.plans import audit_runs
from logsieve.sources import ledger as ledger_io
from logsieve.streaming import audit_stream


def _record(eid, date="01/01/2024", size="1,024", end=True):
    lines = [
        f"--- START EVENT {eid} ---",
        "  tracker:    track.analytics-beacon.io",
        f"  timestamp:  {date}",
        f"  SIZE: B: {size}",
    ]
    if end:
        lines.append(f"--- END EVENT {eid} ---")
    return lines


# Three log files, consumed in this order. Ids 1 and 2 come back in later
# files with other contents (the earlier copy must win), 5 is left open, and
# one header id does not fit 64 bits (dead-lettered).
FILES = {
    "a.log": _record(1) + _record(2, date="03/04/24") + _record(3, size="***"),
    "b.log": ["stray text"] + _record(4) + _record(2, date="09/09/2099") + _record(5, end=False),
    "c.log": _record(6) + _record(1, size="2,048") + _record(99999999999999999999) + _record(7, date="1/13/2024"),
}


def _write_files(folder, names, start):
    os.makedirs(folder, exist_ok=True)
    for i, name in enumerate(names):
        lines = FILES[name]
        table = pa.table(
            {
                "source": pa.array([name] * len(lines), pa.string()),
                "block": pa.array([0] * len(lines), pa.int64()),
                "seq": pa.array(range(len(lines)), pa.int64()),
                "line": pa.array(lines, pa.string()),
            }
        )
        path = os.path.join(folder, f"part-{name}.parquet")
        pq.write_table(table, path)
        # A file stream consumes files by modification time.
        os.utime(path, (start + i, start + i))


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in df.collect())


def _batch_rows(spark, scratch):
    folder = os.path.join(scratch, "all")
    _write_files(folder, list(FILES), time.time() - 100)
    lines = spark.read.parquet(folder)
    result = audit_runs.audit_lines(spark, lines, os.path.join(scratch, "batch-ledger"), os.path.join(scratch, "batch-out"))
    return _rows(result.stored)


def _run(spark, incoming, ledger, out, ckpt):
    audit_stream.start_line_audit(spark, incoming, ledger, out, ckpt).awaitTermination()


def test_stream_equals_batch(spark, scratch):
    incoming, ledger, out, ckpt = (os.path.join(scratch, d) for d in ("in", "ledger", "out", "ckpt"))
    _write_files(incoming, list(FILES), time.time() - 100)
    _run(spark, incoming, ledger, out, ckpt)
    got = _rows(audit_stream.stored_rows(spark, ledger))
    assert got == _batch_rows(spark, scratch)
    ids = [r[0] for r in got]
    assert sorted(ids) == [1, 2, 3, 4, 6, 7]
    first_two = {r[0]: r for r in got}
    assert first_two[2][2] == "03/04/2024"  # the copy in the earlier file won
    metrics = audit_stream.published_batch_metrics(spark, out).collect()
    assert sorted(m.batch_id for m in metrics) == [0, 1, 2]
    assert sum(m.skipped_events for m in metrics) == 1


def test_restart_resumes_without_loss_or_duplicates(spark, scratch):
    incoming, ledger, out, ckpt = (os.path.join(scratch, d) for d in ("in", "ledger", "out", "ckpt"))
    start = time.time() - 100
    _write_files(incoming, ["a.log", "b.log"], start)
    _run(spark, incoming, ledger, out, ckpt)
    # The job stops; a new file arrives; the job restarts from its checkpoint.
    _write_files(incoming, ["c.log"], start + 10)
    _run(spark, incoming, ledger, out, ckpt)
    stored = ledger_io.load_ledger(spark, ledger)
    ids = [r.event_id for r in stored.select("event_id").collect()]
    assert len(ids) == len(set(ids))
    assert _rows(audit_stream.stored_rows(spark, ledger)) == _batch_rows(spark, scratch)


def test_replayed_micro_batch_writes_nothing_twice(spark, scratch):
    incoming, ledger, out, ckpt = (os.path.join(scratch, d) for d in ("in", "ledger", "out", "ckpt"))
    _write_files(incoming, list(FILES), time.time() - 100)
    _run(spark, incoming, ledger, out, ckpt)
    before = _rows(audit_stream.stored_rows(spark, ledger))
    # Forget that the last micro-batch was committed, as after a crash right
    # before the commit: the restarted job runs that batch again.
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    _run(spark, incoming, ledger, out, ckpt)
    assert _rows(audit_stream.stored_rows(spark, ledger)) == before
    assert len(ledger_io.load_ledger(spark, ledger).collect()) == sum(before.values())
    metrics = audit_stream.published_batch_metrics(spark, out).collect()
    assert sorted(m.batch_id for m in metrics) == [0, 1, 2]


def test_queues_follow_the_stream(spark, scratch):
    incoming, ledger, out, ckpt = (os.path.join(scratch, d) for d in ("in", "ledger", "out", "ckpt"))
    _write_files(incoming, list(FILES), time.time() - 100)
    _run(spark, incoming, ledger, out, ckpt)
    queues = audit_stream.exported_queues(spark, out).orderBy("queue", "line_no").collect()
    assert [(r.queue, r.line_no, r.event_id) for r in queues] == [
        ("review_queue", 1, 3), ("review_queue", 2, 7), ("sanitized", 1, 1), ("sanitized", 2, 4), ("sanitized", 3, 6),
        ("sanitized_corrected", 1, 2),
    ]
