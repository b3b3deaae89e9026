"""Export the ledger as three JSON Lines queues, and read queue lines back.

An export is written as one job into a staging folder, partitioned by queue,
with the ledger range-partitioned and sorted by event_id so that the part
files of each queue, read in name order, are in ascending id order. Each
queue folder is then published by rename into ``<out>/<token>/<queue>``; a
queue with no rows is still published, as an empty folder. Every export gets
its own token, so an export never overwrites the files a reader may be using;
``latest_export`` names the newest complete one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from logsieve.functions import extract
from logsieve.functions import patterns as P
from logsieve.sources import fs, schemas

AUDIT_COLUMNS = tuple(f.name for f in schemas.AUDIT.fields)
COMPLETE_MARKER = "_EXPORT_COMPLETE"

_log = logging.getLogger(__name__)


def payload_json(df: DataFrame) -> F.Column:
    """The six audit fields as one JSON object, in order, nulls written out."""
    return F.to_json(F.struct(*[F.col(c) for c in AUDIT_COLUMNS]), {"ignoreNullFields": "false"})


def with_payload(ledger: DataFrame, out: str = "payload") -> DataFrame:
    """Add the JSON payload line of each ledger row."""
    return ledger.withColumn(out, payload_json(ledger))


def export_rows(ledger: DataFrame) -> DataFrame:
    """queue, event_id and JSON line for every ledger row."""
    return ledger.select(
        extract.queue_for_status("status").alias("queue"),
        "event_id",
        payload_json(ledger).alias("line"),
    )


def export_queues(spark: SparkSession, ledger: DataFrame, out_dir: str) -> tuple[str, dict[str, int]]:
    """Write all three queues from the whole ledger; returns (export path, count per queue).

    A queue that can't be published counts -1 and doesn't stop the others; the
    export is then not marked as complete.
    """
    token = fs.new_token()
    out_dir = out_dir.rstrip("/")
    staging = f"{out_dir}/_staging/{token}"
    final = f"{out_dir}/{token}"
    # Range-partition the stored rows first, so the partitioner's sampling
    # pass reads the ledger and not the rendered JSON lines.
    rows = export_rows(ledger.repartitionByRange("event_id"))
    obs = Observation("queue_counts")
    rows = rows.observe(obs, *[F.count_if(F.col("queue") == q).alias(q) for q in P.QUEUES])
    (
        rows.sortWithinPartitions("queue", "event_id")
        .select("queue", "line")
        .write.partitionBy("queue")
        .text(staging)
    )
    counts = {q: int(obs.get.get(q, 0) or 0) for q in P.QUEUES}
    for q in P.QUEUES:
        src = f"{staging}/queue={q}"
        dst = f"{final}/{q}"
        if fs.exists(spark, src):
            if not fs.rename(spark, src, dst):
                _log.error("could not publish queue %s in %s", q, final)
                counts[q] = -1
        else:
            fs.mkdirs(spark, dst)
    if min(counts.values()) >= 0:
        fs.write_text_file(spark, f"{final}/{COMPLETE_MARKER}", token + "\n")
    return final, counts


def latest_export(spark: SparkSession, out_dir: str) -> str | None:
    """Path of the newest export whose queues were all published."""
    out_dir = out_dir.rstrip("/")
    for name in reversed(fs.list_dirs(spark, out_dir)):
        if name.startswith("_"):
            continue
        if fs.exists(spark, f"{out_dir}/{name}/{COMPLETE_MARKER}"):
            return f"{out_dir}/{name}"
    return None


def read_export_lines(spark: SparkSession, export_path: str) -> DataFrame:
    """Lines of a written export as (file, line_no, line), file relative to the export.

    Part files hold whole queues' slices and are not split here; line numbers
    come from the position inside each file.
    """
    from logsieve.sources import text_logs

    return text_logs.read_lines(spark, export_path).select(
        F.col("source").alias("file"), "line_no", "line"
    )


_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _field(v: F.Column, name: str) -> F.Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _type_of(v: F.Column, name: str) -> F.Column:
    return F.schema_of_variant(_field(v, name))


def parse_queue_lines(queue_lines: DataFrame) -> DataFrame:
    """Parse every queue line; ``readable`` tells whether it yields an audit event.

    A line is readable when the whole line, white space around it allowed, is
    one JSON object whose event_id is an integer. A key that is missing, null
    or of another type gives null; routing_reasons must be an array of strings.
    Repeated lines are kept, one row each.
    """
    # The parser ignores what follows a value. Only a single whole value also parses as
    # the one element of an array and as the one field of an object.
    line = F.col("line")
    whole = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"v":'), line, F.lit("}"))
    ).isNotNull()
    v = F.when(whole, F.try_parse_json(line))
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    eid_type = _type_of(v, "event_id")
    event_id = F.when(is_object & eid_type.isin(*_INTEGER_TYPES), F.variant_get(v, "$.event_id", "bigint"))

    def string_field(name: str) -> F.Column:
        return F.when(_type_of(v, name) == "STRING", F.variant_get(v, f"$.{name}", "string"))

    reasons_type = _type_of(v, "routing_reasons")
    reasons = F.when(
        reasons_type.isin("ARRAY<STRING>", "ARRAY<VOID>"),
        F.variant_get(v, "$.routing_reasons", "array<string>"),
    )
    reasons = F.when(~F.exists(reasons, lambda r: r.isNull()), reasons)
    parsed = queue_lines.select(
        "file",
        "line_no",
        event_id.alias("event_id"),
        string_field("tracker").alias("tracker"),
        string_field("timestamp").alias("timestamp"),
        string_field("payload_size").alias("payload_size"),
        string_field("status").alias("status"),
        reasons.alias("routing_reasons"),
    )
    return parsed.withColumn("readable", F.col("event_id").isNotNull())


def read_queues(queue_lines: DataFrame) -> DataFrame:
    """Parse queue lines back into audit events, skipping unreadable lines.

    A line is readable when the whole line, white space around it allowed, is
    one JSON object whose event_id is an integer. Blank, truncated and other
    lines are skipped; repeated lines are kept, one row each.
    """
    return parse_queue_lines(queue_lines).where("readable").drop("readable")


def queue_of_file(file_col: F.Column) -> F.Column:
    """Queue folder of a part file path: the text before the first '/'."""
    return F.substring_index(file_col, "/", 1)


QUEUE_LINE_SCHEMA = StructType(
    [StructField("file", StringType()), StructField("line_no", LongType()), StructField("line", StringType())]
)
