"""End-to-end audit runs: frame, sanitize, store once per id, export, report.

A run (or one micro-batch of a stream) named ``<batch>`` writes under its
output folder::

    <out>/rejects/<batch>/               framing rejects, without raw text
    <out>/dead_letters/<batch>/          ranges of records that could not be processed
    <out>/queues/<token>/                the three exported queues (streams add to
                                         <out>/queues/<queue>/ instead)
    <out>/metrics/<batch>/               one metrics record (JSON)

and appends the ledger batch ``<batch>``. Rejects, dead letters, metrics and
the ledger batch are published once per batch name, so a replayed batch
writes nothing twice. Records are audited as soon as they are framed, and the
result is written once, without raw text, and read back: the logs are scanned
and framed a single time even though rejects, dead letters and the ledger all
read it, a lost executor never sends the job back to the raw logs, and every
later shuffle carries positions and audit columns only. These tables lie in a
work folder that the run removes at its end.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logsieve.functions import patterns as P
from logsieve.operators import dedupe, framing, reports, sanitize as sz
from logsieve.sources import fs, ledger as ledger_io, queue_segments, queues, schemas
from logsieve.sources.sinks import write_dead_letters, write_metrics, write_rejects


@dataclass
class AuditResult:
    stored: DataFrame  # newly stored rows with their queue
    metrics: DataFrame  # one run-metrics row
    export_path: str
    rejects_path: str | None
    dead_letter_path: str | None


def stored_stats(stored: DataFrame) -> list[F.Column]:
    """Largest id, row count and rows per status of stored rows, as aggregate columns."""
    st = F.col("status")
    return [
        F.max("event_id").alias("mx"),
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(st == s).alias(s) for s in P.STATUSES],
    ]


def _metrics_row(
    spark: SparkSession,
    stored: DataFrame,
    skipped: int,
    started: float,
    previous: int,
    dead_letter_file: str | None,
    stats: dict | None = None,
) -> DataFrame:
    row = stats if stats is not None else stored.agg(*stored_stats(stored)).first().asDict()
    elapsed = max(time.monotonic() - started, 1e-6)
    total = int(row["n"])
    mark = max(0, previous, int(row["mx"]) if row["mx"] is not None else 0)
    data = [
        (
            mark,
            total,
            round(total / elapsed, 2),
            {s: int(row[s]) for s in P.STATUSES},
            int(skipped),
            dead_letter_file if skipped else None,
        )
    ]
    return spark.createDataFrame(data, schemas.RUN_METRICS)


def audit_winners(
    spark: SparkSession,
    winners: DataFrame,
    ledger_dir: str,
    batch_name: str,
    base: Sequence[str] = (),
    id_range: tuple[int, int] | None = None,
) -> DataFrame:
    """Append audited winners whose id is not stored yet as one ledger batch.

    ``id_range`` (smallest and largest candidate id), when given, limits the
    reads of stored ids to that range, so Parquet statistics skip what
    cannot hold a candidate. Returns the stored rows (read back from the
    published batch).
    """
    return _store(spark, winners, ledger_dir, batch_name, base, id_range)[0]


def _store(
    spark: SparkSession,
    winners: DataFrame,
    ledger_dir: str,
    batch_name: str,
    base: Sequence[str],
    id_range: tuple[int, int] | None,
) -> tuple[DataFrame, dict | None]:
    """``audit_winners``, plus the stored rows' statistics gathered while writing them.

    The statistics (see ``stored_stats``) are None for a replayed batch,
    which writes nothing.
    """
    published = ledger_io.read_batch(spark, ledger_dir, batch_name)
    if published is not None:
        # A replayed batch: return what was published, write nothing.
        return published, None
    new = ledger_io.unstored(spark, winners, ledger_dir, base, id_range)
    new = ledger_io.lay_out(new.select(*sz.AUDIT_COLUMNS))
    audited = new.sortWithinPartitions("event_id")
    obs = Observation("stored")
    audited = audited.observe(obs, *stored_stats(audited))
    stored = ledger_io.append_batch(spark, audited, ledger_dir, batch_name, base, prepared=True)
    return stored, obs.get


def finish_run(
    spark: SparkSession,
    stored: DataFrame,
    out_dir: str,
    ledger_dir: str,
    base: Sequence[str],
    batch_name: str,
    skipped: int,
    dead_path: str | None,
    rejects_path: str | None,
    started: float,
    previous: int,
    metrics_row=None,
    stats: dict | None = None,
    only_new: bool = False,
) -> AuditResult:
    """Export the ledger to the queues, then publish the run's metrics record.

    With ``only_new``, the queues are kept up to date by adding what they lack
    (see ``queue_segments``) instead of being written as a whole.
    """
    export_path = f"{out_dir}/queues"
    if only_new:
        queue_segments.export_new(spark, ledger_dir, export_path, base)
    else:
        export_path, _counts = queues.export_queues(spark, ledger_io.load_ledger(spark, ledger_dir, base), export_path)
    build = metrics_row or _metrics_row
    metrics = build(spark, stored, skipped, started, previous, dead_path, stats)
    write_metrics(metrics, f"{out_dir}/metrics/{batch_name}")
    return AuditResult(sz.with_queue(stored), metrics, export_path, rejects_path, dead_path)


def audit_lines(
    spark: SparkSession,
    lines: DataFrame,
    ledger_dir: str,
    out_dir: str,
    base: Sequence[str] = (),
    previous: int = -1,
    batch_name: str | None = None,
    metrics_row=None,
    only_new: bool = False,
) -> AuditResult:
    """Batch audit of log lines (``source, block, seq, line``) into the ledger."""
    started = time.monotonic()
    out_dir = out_dir.rstrip("/")
    batch_name = batch_name or fs.new_token()
    with fs.RunTables(spark, "audit") as run:
        outcomes = framing.frame_outcomes(lines, f"{run.folder}/pieces")
        # Records without an id and the id range of the others are counted while
        # the audited outcomes are written, instead of in passes of their own.
        framed_obs = Observation("framed")
        is_record = F.col("outcome") == framing.RECORD
        record_id = F.when(is_record, F.col("event_id"))
        framed = run.write(
            sz.sanitize(outcomes).observe(
                framed_obs,
                F.count_if(is_record & F.col("event_id").isNull()).alias("no_id"),
                F.min(record_id).alias("lo"),
                F.max(record_id).alias("hi"),
            )
        )
        counts = framed_obs.get

        rejects_path = write_rejects(framing.rejects_of(framed), f"{out_dir}/rejects/{batch_name}")
        records = framed.where(is_record)
        skipped, dead_path = 0, None
        if counts["no_id"]:
            lost = records.where(F.col("event_id").isNull()).withColumn("raw_text", F.lit(""))
            path = f"{out_dir}/dead_letters/{batch_name}"
            skipped, dead_path = write_dead_letters(reports.dead_letter_ranges(lost), path, counts["no_id"])

        winners = dedupe.first_per_id(records.where(F.col("event_id").isNotNull()), carry=sz.AUDIT_COLUMNS[1:])
        id_range = None if counts["lo"] is None else (int(counts["lo"]), int(counts["hi"]))
        stored, stats = _store(spark, winners, ledger_dir, batch_name, base, id_range)
    return finish_run(
        spark, stored, out_dir, ledger_dir, base, batch_name, skipped, dead_path, rejects_path, started, previous,
        metrics_row, stats, only_new,
    )


def audit_records(
    spark: SparkSession,
    records: DataFrame,
    ledger_dir: str,
    out_dir: str,
    base: Sequence[str] = (),
    previous: int = -1,
    batch_name: str | None = None,
    metrics_row=None,
    only_new: bool = False,
) -> AuditResult:
    """Batch audit of pre-framed records (the ``log_records`` layout) into the ledger.

    Rows with null text or id are dead-lettered; every other record is
    validated (rejects are quarantined with their reason) and audited, one
    winner per id.
    """
    started = time.monotonic()
    out_dir = out_dir.rstrip("/")
    batch_name = batch_name or fs.new_token()
    # One pass counts unprocessable rows and finds the id range of the others.
    usable_id = F.when(F.col("event_id").isNotNull() & F.col("raw_text").isNotNull(), F.col("event_id"))
    counts = records.agg(
        F.count_if(F.col("event_id").isNull() | F.col("raw_text").isNull()).alias("unusable"),
        F.min(usable_id).alias("lo"),
        F.max(usable_id).alias("hi"),
    ).first()
    validated = framing.validate_records(records)
    quarantine = validated.where(
        F.col("reject_reason").isNotNull() & F.col("raw_text").isNotNull() & F.col("event_id").isNotNull()
    ).select("source", "block", "seq", "event_id", "reject_reason").distinct()
    rejects_path = write_rejects(quarantine, f"{out_dir}/rejects/{batch_name}")
    skipped, dead_path = 0, None
    if counts["unusable"]:
        # Repeated rows count once, so the total is taken from the ranges.
        dead = reports.dead_letter_ranges(records.select("source", "block", "seq", "event_id", "raw_text").distinct())
        skipped, dead_path = write_dead_letters(dead, f"{out_dir}/dead_letters/{batch_name}")

    winners = dedupe.first_audited(records)
    id_range = None if counts["lo"] is None else (int(counts["lo"]), int(counts["hi"]))
    stored, stats = _store(spark, winners, ledger_dir, batch_name, base, id_range)
    return finish_run(
        spark, stored, out_dir, ledger_dir, base, batch_name, skipped, dead_path, rejects_path, started, previous,
        metrics_row, stats, only_new,
    )
