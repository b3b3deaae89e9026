"""Logs that arrive in pieces give the records of a reader that sees them whole."""

import os
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from framing_reference import HEADER, frame
from logsieve.streaming import open_logs


def _log(rng, n=60):
    """A made-up log with whole, cut, malformed, over-long and unended records."""
    lines, event_id = [], 0
    for _ in range(n):
        event_id += 1
        kind = rng.choice(["whole", "whole", "whole", "no end", "bad inside", "long", "stray"])
        if kind == "stray":
            lines += ["text between records", "--- END EVENT 0 ---"]
            continue
        lines.append(f"--- START EVENT {event_id} ---")
        lines += [f"timestamp: 01/0{i + 1}/2024" for i in range(rng.randint(0, 3))] + ["SIZE: B: 1,024"]
        if kind == "bad inside":
            lines += ["--- START EVENT x ---", "more text"]
        if kind == "long":
            lines += ["text"] * rng.choice([46, 49, 60])
        if kind != "no end":
            lines.append(f"--- END EVENT {event_id} ---")
    return lines


def _write(folder, number, rows):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{number:03d}.parquet")
    columns = list(zip(*rows, strict=True))
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
    pq.write_table(pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["source", "block", "seq", "line"]), path)
    os.utime(path, (time.time() - 1_000 + number,) * 2)


def _want(rows):
    """Records and rejects of the whole log, without those lost only because their source ended."""
    records, rejects = frame(rows)
    last = {}
    for source, block, seq, line in sorted(rows):
        if HEADER.match(line):
            last[source] = (block, seq)
    lost = [r for r in rejects if r[4] != "truncated" or (r[1], r[2]) != last[r[0]]]
    return sorted([(*r[:4], None) for r in records] + lost, key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_pieces_and_a_restart_equal_the_whole(spark, scratch, seed):
    rng = random.Random(seed)
    sources = {f"{s}.log": [(f"{s}.log", i // 70, i, line) for i, line in enumerate(_log(rng))] for s in "abc"}
    sources["d.log"] = [("d.log", 0, 0, "--- START EVENT 9 ---")]
    pieces = [[] for _ in range(6)]
    for rows in sources.values():
        cuts = sorted(rng.choices(range(len(rows) + 1), k=5))
        for piece, low, high in zip(pieces, [0, *cuts], [*cuts, len(rows)], strict=True):
            piece += rows[low:high]
    pieces = [p for p in pieces if p]
    incoming, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    for part in (pieces[:3], pieces[3:]):
        # The second run starts from the checkpoint and gets further lines of known sources.
        for piece in part:
            _write(incoming, len(os.listdir(incoming)) if os.path.exists(incoming) else 0, piece)
        open_logs.start_open_log_audit(spark, incoming, out, ckpt).awaitTermination()
    got = open_logs.audited_events(spark, out).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == _want([r for rows in sources.values() for r in rows])
    assert all((r.status is None) == (r.reject_reason is not None) for r in got)


def test_a_batch_that_runs_again_changes_nothing(spark, scratch):
    incoming, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    _write(incoming, 0, [("a", 0, 0, "--- START EVENT 1 ---"), ("a", 0, 1, "SIZE: B: 1")])
    _write(incoming, 1, [("a", 0, 2, "--- END EVENT 1 ---"), ("a", 0, 3, "--- START EVENT 2 ---")])
    open_logs.start_open_log_audit(spark, incoming, out, ckpt).awaitTermination()
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(ckpt, "commits", name))
    _write(incoming, 2, [("a", 1, 0, "--- END EVENT 2 ---")])
    open_logs.start_open_log_audit(spark, incoming, out, ckpt).awaitTermination()
    assert sorted(r.event_id for r in open_logs.audited_events(spark, out).collect()) == [1, 2]


def test_each_line_is_read_once(spark, scratch):
    incoming, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    _write(incoming, 0, [("a", 0, 0, "--- START EVENT 1 ---"), ("a", 0, 1, "--- END EVENT 1 ---"), ("a", 0, 2, "--- START EVENT 2 ---")])
    query = open_logs.start_open_log_audit(spark, incoming, out, ckpt)
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == 3


def test_odd_lines_of_an_open_record(spark, scratch):
    """Line ends, missing texts and repeated rows are kept or left out as in a record that arrives whole."""
    incoming, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    start = [("a", 0, 0, "--- START EVENT 1 ---\r"), ("a", 0, 1, "SIZE: B: 1\r\r"), ("a", 0, 2, None), ("a", 0, 3, "--- START EVENT x ---")]
    _write(incoming, 0, [*start, ("a", 1, 0, ""), (None, 0, 0, "--- START EVENT 2 ---")] + [("b", 0, 5, "--- START EVENT 3 ---")] * 2)
    open_logs.start_open_log_audit(spark, incoming, out, ckpt).awaitTermination()
    _write(incoming, 1, [("a", 1, 1, "--- END EVENT 1 ---"), ("b", 0, 6, "--- END EVENT 3 ---")])
    open_logs.start_open_log_audit(spark, incoming, out, ckpt).awaitTermination()
    got = sorted((tuple(r)[:5] for r in open_logs.audited_events(spark, out).collect()), key=str)
    assert got == [("a", 0, 0, 1, None), ("a", 0, 3, None, "bad_header"), ("b", 0, 5, 3, None), (None, 0, 0, 2, "truncated")]
