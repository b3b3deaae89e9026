"""The audit ledger: every audited event stored once per id.

Layout of a ledger folder::

    <ledger>/batches/<batch_name>/part-*.parquet   published batches
    <ledger>/batches/<batch_name>/_ids/             the batch's ids as bitmaps; see ``id_index``
    <ledger>/_staging/<batch_name>-<token>/         batches being written
    <ledger>/rewrites/<token>/part-*.parquet        whole ledgers, written anew
    <ledger>/manifests/<number>.json                which rewrite is in force

A new batch is live as soon as it is published. A rewrite (a compaction, or a
rebuild after a rule change) is live once a manifest names it, together with
the batches and base tables that it replaces; see ``rewrite``. Replaced files
stay where they are, for readers that still use them, until retention rules
remove them.

A ledger may also have read-only *base* tables: stores left by earlier
writers (for example the old id-only layout). They are read together with
the published batches and block duplicates the same way.

Appends are insert-if-absent: a batch holds only ids the ledger lacks, is
written to staging and published by one directory rename. A replayed append
with the same batch name finds the batch already published and returns it
instead of writing a second copy. One writer per ledger is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.sources import fs, id_index, manifests, schemas

AUDIT_COLUMNS = tuple(f.name for f in schemas.AUDIT.fields)


def batches_dir(ledger_dir: str) -> str:
    return f"{ledger_dir.rstrip('/')}/batches"


def _manifests_dir(ledger_dir: str) -> str:
    return f"{ledger_dir.rstrip('/')}/manifests"


def batch_path(ledger_dir: str, batch_name: str) -> str:
    return f"{batches_dir(ledger_dir)}/{batch_name}"


@dataclass(frozen=True)
class LiveParts:
    """The parts of a ledger that are in force at one moment."""

    manifest: int
    rewrite: str | None  # folder of the rewrite in force
    batches: tuple[str, ...]  # names of batches published since
    base: tuple[str, ...]  # base tables that no rewrite has replaced
    replaced: dict  # content of the manifest


def live_parts(spark: SparkSession, ledger_dir: str | None = None, base: Sequence[str] = ()) -> LiveParts:
    """Find the rewrite, batches and base tables that make up the ledger now."""
    number, content = manifests.latest(spark, _manifests_dir(ledger_dir)) if ledger_dir else (0, {})
    gone = set(content.get("batches", ()))
    batches = [b for b in fs.list_dirs(spark, batches_dir(ledger_dir)) if b not in gone] if ledger_dir else []
    gone = set(content.get("base", ()))
    base = [p for p in base if p.rstrip("/") not in gone and fs.exists(spark, p)]
    rewrite_path = f"{ledger_dir.rstrip('/')}/rewrites/{content['rewrite']}" if content else None
    return LiveParts(number, rewrite_path, tuple(batches), tuple(base), content)


def read_parts(spark: SparkSession, parts: LiveParts, ledger_dir: str | None = None) -> DataFrame:
    """All stored rows of the given parts."""
    reader = spark.read.schema(schemas.AUDIT)
    found = [reader.parquet(p) for p in (*parts.base, *filter(None, [parts.rewrite]))]
    if parts.batches:
        # By name, so that batches published later don't slip in.
        found.append(reader.parquet(*(batch_path(ledger_dir, b) for b in parts.batches)))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schemas.AUDIT)


def load_ledger(spark: SparkSession, ledger_dir: str | None = None, base: Sequence[str] = ()) -> DataFrame:
    """All stored rows exactly as stored; a missing ledger reads as empty."""
    return read_parts(spark, live_parts(spark, ledger_dir, base), ledger_dir)


def upgrade_layout(ledger: DataFrame) -> DataFrame:
    """Current layout: a null status (old id-only rows) reads as ''."""
    return ledger.withColumn("status", F.coalesce(F.col("status"), F.lit("")))


def read_ledger(spark: SparkSession, ledger_dir: str | None = None, base: Sequence[str] = ()) -> DataFrame:
    """The ledger in its current layout (id-only rows get status '')."""
    return upgrade_layout(load_ledger(spark, ledger_dir, base))


def stored_ids(ledger: DataFrame) -> DataFrame:
    """Ids that block new appends: every ledger row counts, id-only rows too."""
    return ledger.select("event_id")


def unseen(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Events whose id the ledger does not hold yet (content is not compared)."""
    return events.join(stored_ids(ledger), "event_id", "left_anti")


def unstored(
    spark: SparkSession,
    events: DataFrame,
    ledger_dir: str,
    base: Sequence[str] = (),
    id_range: tuple[int, int] | None = None,
) -> DataFrame:
    """Events whose id no live part of the stored ledger holds; the same rows as ``unseen``.

    Batches and rewrites answer from their bitmaps of ids, so an append reads a
    bit per stored id near its own ids. Parts without bitmaps (base tables, and
    batches of earlier writers) answer from their id column. ``id_range``
    (smallest and largest id of ``events``) limits both reads.
    """
    parts = live_parts(spark, ledger_dir, base)
    indexed = set(fs.holding(spark, batches_dir(ledger_dir), id_index.FOLDER))
    known = [f"{batch_path(ledger_dir, b)}/{id_index.FOLDER}" for b in parts.batches if b in indexed]
    rest = replace(parts, batches=tuple(b for b in parts.batches if b not in indexed))
    if parts.rewrite and fs.exists(spark, f"{parts.rewrite}/{id_index.FOLDER}"):
        known.append(f"{parts.rewrite}/{id_index.FOLDER}")
        rest = replace(rest, rewrite=None)
    if rest.base or rest.rewrite or rest.batches:
        plain = read_parts(spark, rest, ledger_dir)
        events = unseen(events, plain.where(F.col("event_id").between(*id_range)) if id_range else plain)
    return id_index.without_ids(events, id_index.read(spark, known, id_range)) if known else events


def append_batch(
    spark: SparkSession,
    events: DataFrame,
    ledger_dir: str,
    batch_name: str,
    base: Sequence[str] = (),
    prepared: bool = False,
) -> DataFrame:
    """Insert-if-absent append of one batch; returns exactly the rows it stored.

    ``events`` must hold at most one row per event_id (pick winners first).
    Rows whose id is already stored are skipped. The rows are written to a
    staging folder and published by renaming it into ``batches/``. If a batch
    of this name is already published (a replay), nothing is written and the
    published rows are returned, so replays never store a second copy.
    The result is read back from the published folder, so later appends to
    the ledger do not change it.

    With ``prepared``, the caller has already limited ``events`` to unseen
    ids and laid them out by id range (see ``lay_out``), and they are written
    as they are.
    """
    target = batch_path(ledger_dir, batch_name)
    if not fs.exists(spark, target):
        rows = events.select(*AUDIT_COLUMNS)
        if not prepared:
            rows = lay_out(unstored(spark, rows, ledger_dir, base)).sortWithinPartitions("event_id")
        staging = f"{ledger_dir.rstrip('/')}/_staging/{batch_name}-{fs.new_token()}"
        rows.write.mode("errorifexists").parquet(staging)
        id_index.write(spark.read.schema(schemas.AUDIT).parquet(staging), f"{staging}/{id_index.FOLDER}")
        if not fs.rename(spark, staging, target) and not fs.exists(spark, target):
            raise RuntimeError(f"could not publish ledger batch {batch_name}")
    return spark.read.schema(schemas.AUDIT).parquet(target)


def read_batch(spark: SparkSession, ledger_dir: str, batch_name: str) -> DataFrame | None:
    """Rows of a published batch, or None when no batch of that name is published."""
    target = batch_path(ledger_dir, batch_name)
    if not fs.exists(spark, target):
        return None
    return spark.read.schema(schemas.AUDIT).parquet(target)


def lay_out(rows: DataFrame) -> DataFrame:
    """Range-partition rows by event_id for a ledger batch.

    Files then hold disjoint id ranges (sorted when followed by
    ``sortWithinPartitions("event_id")``), so later range-limited reads of the
    ledger skip most files by their statistics.
    """
    return rows.repartitionByRange("event_id")


def rewrite(spark: SparkSession, rows: DataFrame, ledger_dir: str, parts: LiveParts, rows_per_file: int = 2_000_000) -> str:
    """Put ``rows`` in force in place of ``parts``, in one step; returns their folder.

    ``rows`` must hold every row that the ledger made of ``parts`` is to have.
    Further columns are stored with them and don't show in the ledger. The
    ledger stays as it was until all files are written, and then the next
    manifest names them. Batches published in the meantime stay live.

    Files hold about ``rows_per_file`` rows each, a range of ids sorted by id,
    so range-limited reads skip files by their statistics. Ranges are cut on
    the id and then on the row's other scalar columns: an id stored many times
    (a damaged base table) is split over several files instead of landing in
    one task.
    """
    files = max(1, -(-rows.count() // max(1, rows_per_file)))
    order = ["event_id", "tracker", "timestamp", "payload_size", "status"]
    token = fs.new_token()
    path = f"{ledger_dir.rstrip('/')}/rewrites/{token}"
    rows.repartitionByRange(files, *order).sortWithinPartitions(*order).write.parquet(path)
    id_index.write(spark.read.schema(schemas.AUDIT).parquet(path), f"{path}/{id_index.FOLDER}")
    content = {
        "rewrite": token,
        "batches": sorted({*parts.replaced.get("batches", ()), *parts.batches}),
        "base": sorted({*parts.replaced.get("base", ()), *(p.rstrip("/") for p in parts.base)}),
    }
    manifests.publish(spark, _manifests_dir(ledger_dir), parts.manifest, content)
    return path


def compact(spark: SparkSession, ledger_dir: str, base: Sequence[str] = (), rows_per_file: int = 2_000_000) -> str:
    """Replace the many small files of a ledger by few, sorted by id; returns their folder.

    Months of appends leave one small batch per run or micro-batch. Every
    stored row is kept exactly once, copies included, and from then on
    ``load_ledger`` reads the new files.
    """
    parts = live_parts(spark, ledger_dir, base)
    return rewrite(spark, read_parts(spark, parts, ledger_dir), ledger_dir, parts, rows_per_file)
