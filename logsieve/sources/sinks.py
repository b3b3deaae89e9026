"""Side outputs of an audit run: rejects, dead letters and metrics, each published once.

Every output of a batch goes to a folder named after the batch. It is written
to a staging folder first and renamed into place, and skipped when that
folder already exists, so replaying a batch (a retried job or a restarted
stream) never writes a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.sources import fs


def publish_once(df: DataFrame, final_path: str, fmt: str = "parquet", **options: str) -> bool:
    """Write ``df`` to ``final_path`` unless it is already published; True when written."""
    spark = df.sparkSession
    if fs.exists(spark, final_path):
        return False
    parent, name = final_path.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_staging/{name}-{fs.new_token()}"
    df.write.format(fmt).options(**options).save(staging)
    if not fs.rename(spark, staging, final_path) and not fs.exists(spark, final_path):
        raise RuntimeError(f"could not publish {final_path}")
    return True


def write_rejects(rejects: DataFrame, path: str) -> str:
    """Publish framing or validation rejects (no raw text) as Parquet."""
    publish_once(rejects, path)
    return path


def write_dead_letters(ranges: DataFrame, path: str, total: int | None = None) -> tuple[int, str | None]:
    """Publish dead-letter ranges as JSON; nothing is written when there are none.

    Returns (events dead-lettered, path or None). The ranges are few (one
    per failed group); only their total is brought to the driver, unless the
    caller already knows it (``total``).
    """
    rows = ranges.withColumn("event_count", F.col("event_count").cast("bigint"))
    if total is None:
        total = rows.agg(F.sum("event_count").alias("n")).first()["n"]
    if not total:
        return 0, None
    publish_once(rows, path, "json")
    return int(total), path


def write_metrics(metrics: DataFrame, path: str) -> str:
    """Publish one metrics record as JSON (nulls written out)."""
    publish_once(metrics.coalesce(1), path, "json", ignoreNullFields="false")
    return path


def read_published(spark: SparkSession, folder: str, schema, fmt: str = "parquet") -> DataFrame:
    """All batches published under ``folder`` (one sub-folder each); empty when none."""
    if not [d for d in fs.list_dirs(spark, folder) if not d.startswith("_")]:
        return spark.createDataFrame([], schema)
    return (
        spark.read.format(fmt).schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "part-*")
        .load(folder)
    )
