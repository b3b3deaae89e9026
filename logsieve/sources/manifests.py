"""Numbered manifests: small files that say which parts of a stored table are in force.

A change of the table writes its new parts first, where no reader looks, and
then publishes the next manifest by one rename. Readers follow the manifest
with the highest number, so they see the table before the change or after it,
never a mix. One writer per table is assumed.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from logsieve.sources import fs


def latest(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """Number and content of the manifest in force; (0, {}) before the first."""
    names = [n for n in fs.list_files(spark, folder) if n.endswith(".json") and n[0] not in "._"]
    if not names:
        return 0, {}
    return int(names[-1].removesuffix(".json")), json.loads(fs.read_text_file(spark, f"{folder}/{names[-1]}") or "{}")


def publish(spark: SparkSession, folder: str, after: int, content: dict) -> None:
    """Put ``content`` in force as the successor of manifest number ``after``."""
    target = f"{folder}/{after + 1:012d}.json"
    if fs.exists(spark, target):
        raise RuntimeError(f"another writer published {target}")
    written = f"{folder}/_writing-{fs.new_token()}"
    fs.write_text_file(spark, written, json.dumps(content))
    if not fs.rename(spark, written, target):
        raise RuntimeError(f"could not publish {target}")
