"""Per-record checks over pre-framed records (the ``log_records`` table).

Each job returns one row per distinct record position ``(source, block, seq)``
whose text is present. Repeated deliveries are equal rows, so every job first
computes its per-row result (a narrow projection, no shuffle) and then drops
duplicates of that result, which shuffles only the output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions import extract, text
from logsieve.functions import patterns as P
from logsieve.operators import framing, record_fields, sanitize as sz
from logsieve.sources import fs, sinks, tables

KEY = ("source", "block", "seq", "event_id")


def records_with_text(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of log_records whose raw_text is present (copies still included)."""
    return tables.read_table(spark, folder, "log_records").where(F.col("raw_text").isNotNull())


def _per_row(spark: SparkSession, folder: str, **cols: F.Column) -> DataFrame:
    rec = records_with_text(spark, folder)
    return rec.select(*KEY, *[c.alias(n) for n, c in cols.items()]).distinct()


def strip_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Record bodies: marker lines dropped, lines joined with LF."""
    return _per_row(spark, folder, body=text.strip_markers("raw_text"))


def guard_oversize(spark: SparkSession, folder: str, max_bytes: int = P.MAX_EVENT_BYTES) -> DataFrame:
    """UTF-8 size of each record and whether it exceeds the inspection limit."""
    n = F.octet_length("raw_text").cast("bigint")
    return _per_row(spark, folder, n_bytes=n, oversize=n > max_bytes)


def redact_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies with email addresses replaced by the token, and the number replaced."""
    body = text.strip_markers("raw_text")
    return _per_row(spark, folder, redacted=text.redact_emails(body), n_emails=text.count_emails(body).cast("bigint"))


def redact_tracker_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies with tracker collection URLs (any case) replaced, and the number replaced."""
    body = text.strip_markers("raw_text")
    return _per_row(
        spark, folder, redacted=text.redact_tracker_urls(body), n_urls=text.count_tracker_urls(body).cast("bigint")
    )


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return sz.with_fold_stages(records_with_text(spark, folder))


def fold_homoglyphs(spark: SparkSession, folder: str) -> DataFrame:
    """pre_fold (redacted body) and folded (NFKC plus look-alike folding) text."""
    return _staged(spark, folder).select(*KEY, "pre_fold", "folded").distinct()


def classify_trackers(spark: SparkSession, folder: str) -> DataFrame:
    """Tracker network named by the folded text, by ordered host rules."""
    st = _staged(spark, folder)
    return st.select(*KEY, extract.classify_tracker("folded").alias("tracker")).distinct()


def validate_dates(spark: SparkSession, folder: str) -> DataFrame:
    """First date of the folded text, validated and repaired."""
    st = sz.with_date_fields(_staged(spark, folder))
    return st.select(*KEY, "timestamp", "date_level", "date_reason").distinct()


def extract_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Payload size with its level and reason."""
    st = sz.with_size_fields(_staged(spark, folder))
    return st.select(*KEY, "payload_size", "size_level", "size_reason").distinct()


def flag_masked_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the raw text masks its size field with an asterisk."""
    return _per_row(spark, folder, masked=extract.masked_size("raw_text"))


def flag_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the redacted body holds the email token."""
    pre = text.pre_fold(text.strip_markers("raw_text"))
    return _per_row(spark, folder, pii=extract.has_email_token(pre))


def sanitize_records(spark: SparkSession, folder: str) -> DataFrame:
    """One audit event per distinct record: tracker, date, size, status, reasons."""
    audited = sz.sanitize(records_with_text(spark, folder))
    return audited.select(*KEY, "tracker", "timestamp", "payload_size", "status", "routing_reasons").distinct()


def validate_records(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """First reject reason of each distinct record position, or null when valid.

    Rejected positions are also published, without raw text, as a table of
    their own at ``quarantine`` (a new folder of the work root if not given).
    """
    rec = tables.read_table(spark, folder, "log_records")
    checked = framing.validate_records(rec).select(*KEY, "reject_reason").distinct()
    sinks.write_rejects(checked.where("reject_reason is not null"), quarantine or fs.new_run_dir(spark, "rejects"))
    return checked


def _field_of_match(pattern: str) -> F.Column:
    """Text before the first ':' on the pre_fold line where the first match of ``pattern`` in folded starts."""
    pre_fold, folded = F.col("pre_fold"), F.col("folded")
    # Text before the match, not its position: positions count UTF-16 units, but substrings count characters.
    line_idx = F.regexp_count(F.split(folded, pattern, 2)[0], F.lit("\n"))
    line = F.get(F.split(pre_fold, "\n"), line_idx)
    field = F.when(line.contains(":"), F.substring_index(line, ":", 1))
    return F.regexp_replace(field, r"(?U)^\s+|\s+$", "")


def suspect_date_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose date came from a line other than the timestamp line."""
    st = sz.with_date_fields(_staged(spark, folder))
    st = st.where(F.regexp_instr("folded", F.lit(P.DATE)) > 0).withColumn("field", _field_of_match(P.DATE))
    suspect = F.col("field").isNull() | (F.lower("field") != "timestamp")
    return st.where(suspect).select(*KEY, "field", "timestamp", "date_reason").distinct()


def suspect_size_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose accepted size came from a line other than the SIZE line."""
    st = sz.with_size_fields(_staged(spark, folder)).where(F.col("payload_size").isNotNull())
    st = st.withColumn("field", _field_of_match(P.SIZE))
    suspect = F.col("field").isNull() | (F.col("field") != "SIZE")
    return st.where(suspect).select(*KEY, "field", "payload_size").distinct()


def tracker_url_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts of tracker collection URLs in record bodies, before any redaction."""
    rec = records_with_text(spark, folder).select(
        "source", "block", "seq", text.strip_markers("raw_text").alias("body")
    ).distinct()
    urls = rec.select(
        "source", "block", "seq", F.explode(F.regexp_extract_all("body", F.lit(P.TRACKER_URL), 0)).alias("url")
    )
    host = F.regexp_extract("url", r"(?i)https?://([^/]*)", 1)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (
        urls.withColumn("host", host)
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("n_urls"),
            F.count_distinct("source", "block", "seq").alias("n_records"),
        )
    )


def tracker_host_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every host that records name as their tracker: genuine, a look-alike spelling, or unknown."""
    pre_fold = text.pre_fold(text.strip_markers("raw_text")).alias("pre_fold")
    return record_fields.host_spellings(records_with_text(spark, folder).select("source", "block", "seq", "received_at", pre_fold))


def record_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Field layouts of the records, when each was seen and how often it ends in review."""
    pre_fold = text.pre_fold(text.strip_markers("raw_text"))
    return record_fields.record_layouts(sz.sanitize(records_with_text(spark, folder).withColumn("pre_fold", pre_fold)))
