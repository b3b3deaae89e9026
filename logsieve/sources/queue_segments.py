"""Queues that grow with the ledger: each export writes only what is new.

A queue is a set of segments, JSON Lines files in id order, and a manifest that
names the segments in force and the parts of the ledger that they cover::

    <out>/<queue>/segments/<token>/part-*.txt
    <out>/<queue>/manifests/<number>.json

An export looks up which live parts of the ledger a queue lacks and writes
their rows as one more segment. When the ledger was rewritten (compacted or
rebuilt), the queue is written anew as one segment, which also merges the
small ones. A queue that can't be published keeps its segments, and the next
export covers what it missed.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.functions import patterns as P
from logsieve.operators.reports import quantile_bucketer
from logsieve.sources import fs, ledger as ledger_io, manifests, queues, schemas

_log = logging.getLogger(__name__)


def _names(parts: ledger_io.LiveParts) -> dict[str, set[str]]:
    """Names of a ledger's live parts, by kind."""
    rewrite = {parts.replaced["rewrite"]} if parts.rewrite else set()
    return {"rewrite": rewrite, "batches": set(parts.batches), "base": set(parts.base)}


def _lacking(live: dict[str, set[str]], content: dict) -> tuple[bool, dict[str, set[str]]]:
    """Whether a queue has to be written anew, and the parts that it lacks."""
    covered = {kind: set(content.get("covers", {}).get(kind, ())) for kind in live}
    anew = any(covered[kind] - live[kind] for kind in live)
    return anew, live if anew else {kind: live[kind] - covered[kind] for kind in live}


def export_new(spark: SparkSession, ledger_dir: str, out_dir: str, base: Sequence[str] = ()) -> dict[str, int]:
    """Bring the three queues up to date with the ledger; returns how many rows each gained.

    Queues without rows exist too. A queue that can't be published counts -1
    and doesn't stop the others.
    """
    out_dir = out_dir.rstrip("/")
    parts = ledger_io.live_parts(spark, ledger_dir, base)
    live = _names(parts)
    # Queues usually lack the same parts, and then one job writes them all.
    jobs = defaultdict(list)
    for queue in P.QUEUES:
        number, content = manifests.latest(spark, f"{out_dir}/{queue}/manifests")
        anew, lacking = _lacking(live, content)
        if any(lacking.values()) or not number:
            jobs[tuple(tuple(sorted(lacking[kind])) for kind in live)].append((queue, number, [] if anew else content.get("segments", [])))
    counts = dict.fromkeys(P.QUEUES, 0)
    for (rewrite, batches, base_paths), asked in jobs.items():
        wanted = replace(parts, rewrite=parts.rewrite if rewrite else None, batches=batches, base=base_paths)
        token = fs.new_token()
        staging = f"{out_dir}/_staging/{token}"
        written = _write(ledger_io.read_parts(spark, wanted, ledger_dir), [queue for queue, *_ in asked], staging)
        for queue, number, segments in asked:
            try:
                if written[queue]:
                    target = f"{out_dir}/{queue}/segments/{token}"
                    if not fs.rename(spark, f"{staging}/queue={queue}", target):
                        raise RuntimeError(f"could not publish {target}")
                    segments = [*segments, token]
                covers = {kind: sorted(names) for kind, names in live.items()}
                manifests.publish(spark, f"{out_dir}/{queue}/manifests", number, {"segments": segments, "covers": covers})
                counts[queue] = written[queue]
            except Exception:
                _log.exception("queue %s keeps its last export", queue)
                counts[queue] = -1
    return counts


def _write(ledger: DataFrame, wanted: list[str], path: str) -> dict[str, int]:
    """Write the rows of some queues in id order, a folder each; returns their numbers."""
    seen = Observation()
    rows = queues.export_rows(ledger.repartitionByRange("event_id")).where(F.col("queue").isin(wanted))
    rows = rows.observe(seen, *(F.count_if(F.col("queue") == q).alias(q) for q in wanted))
    rows.sortWithinPartitions("queue", "event_id").select("queue", "line").write.partitionBy("queue").text(path)
    return {q: int(seen.get[q]) for q in wanted}


def read_segments(spark: SparkSession, out_dir: str) -> DataFrame:
    """All exported rows with their queue and ``line_no``, the place in it by event_id, from 1.

    Segments are merged by id: rows that came late stand among their
    neighbours. Places are counted inside ranges of ids, to which a small table
    adds the rows of earlier ranges, so no task sorts a whole queue.
    """
    parts = []
    for queue in P.QUEUES:
        folder = f"{out_dir.rstrip('/')}/{queue}"
        _, content = manifests.latest(spark, f"{folder}/manifests")
        if paths := [f"{folder}/segments/{s}" for s in content.get("segments", ())]:
            parts.append(spark.read.text(paths).select(F.lit(queue).alias("queue"), F.from_json("value", schemas.AUDIT).alias("event")))
    if not parts:
        return spark.createDataFrame([], schemas.AUDIT).select(F.lit("").alias("queue"), F.lit(0).cast("long").alias("line_no"), "*")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)
    rows = rows.select("queue", "event.*")
    rows = rows.withColumn("b", quantile_bucketer(rows, "event_id")(F.col("event_id")))
    earlier = F.sum("n").over(Window.partitionBy("queue").orderBy("b").rowsBetween(Window.unboundedPreceding, -1))
    before = rows.groupBy("queue", "b").agg(F.count("*").alias("n")).select("queue", "b", F.coalesce(earlier, F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("queue", "b").orderBy("event_id"))
    return rows.withColumn("place", place).join(F.broadcast(before), ["queue", "b"]).select(
        "queue", (F.col("before") + F.col("place")).alias("line_no"), *schemas.AUDIT.names
    )
