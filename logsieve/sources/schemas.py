"""Fixed schemas of every table the audit reads or writes. Nothing is inferred."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


LOG_LINES = _s(("source", StringType()), ("block", LongType()), ("seq", LongType()), ("line", StringType()))

LOG_FILES = _s(("source", StringType()), ("received_at", TimestampType()))

LOG_RECORDS = _s(
    ("event_id", LongType()),
    ("raw_text", StringType()),
    ("source", StringType()),
    ("block", LongType()),
    ("seq", LongType()),
    ("received_at", TimestampType()),
)

AUDIT = _s(
    ("event_id", LongType()),
    ("tracker", StringType()),
    ("timestamp", StringType()),
    ("payload_size", StringType()),
    ("status", StringType()),
    ("routing_reasons", ArrayType(StringType())),
)

QUEUE_LINES = _s(("file", StringType()), ("line_no", LongType()), ("line", StringType()))

DEAD_LETTERS = _s(
    ("event_id_first", LongType()),
    ("event_id_last", LongType()),
    ("event_count", LongType()),
    ("error", StringType()),
    ("ts_utc", StringType()),
)

BATCH_METRICS = _s(
    ("run_id", StringType()),
    ("batch_id", LongType()),
    ("last_audited_event_id", LongType()),
    ("events_audited", LongType()),
    ("events_per_second", DoubleType()),
    ("sanitized_count", LongType()),
    ("sanitized_2_count", LongType()),
    ("review_count", LongType()),
    ("skipped_events", LongType()),
    ("dead_letter_file", StringType()),
    ("written_at", TimestampType()),
)

RUN_METRICS = _s(
    ("last_audited_event_id", LongType()),
    ("events_audited_total", LongType()),
    ("events_per_second", DoubleType()),
    ("audit_counts", MapType(StringType(), LongType())),
    ("skipped_events", LongType()),
    ("dead_letter_file", StringType()),
)

DEAD_LETTER_RANGES = _s(
    ("source", StringType()),
    ("error", StringType()),
    ("event_id_first", LongType()),
    ("event_id_last", LongType()),
    ("event_count", LongType()),
    ("ts_utc", StringType()),
)

REJECTS = _s(("source", StringType()), ("block", LongType()), ("seq", LongType()),
             ("event_id", LongType()), ("reject_reason", StringType()))

EVENTS = _s(
    ("event_id", LongType()),
    ("ts", TimestampNTZType()),
    ("user_id", LongType()),
    ("event_type", StringType()),
    ("value", DoubleType()),
    ("props", StringType()),
)

DOCUMENTS = _s(
    ("doc_id", LongType()),
    ("text", StringType()),
    ("lang", StringType()),
    ("source", StringType()),
    ("n_chars", LongType()),
)

PAGES = _s(("page_id", LongType()), ("url", StringType()), ("html", StringType()))

CONVERSATIONS = _s(("conv_id", LongType()), ("turn", LongType()), ("role", StringType()), ("text", StringType()))

TABLES = {
    "log_lines": LOG_LINES,
    "log_files": LOG_FILES,
    "log_records": LOG_RECORDS,
    "audit_ledger": AUDIT,
    "queue_exports": QUEUE_LINES,
    "dead_letters": DEAD_LETTERS,
    "batch_metrics": BATCH_METRICS,
    "events": EVENTS,
    "documents": DOCUMENTS,
    "pages": PAGES,
    "conversations": CONVERSATIONS,
}
