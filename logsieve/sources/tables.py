"""Read the audit's input tables from a folder of Parquet tables, with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsieve.sources import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop repeated deliveries: rows equal in every column count once."""
    return df.distinct()
