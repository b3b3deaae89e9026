"""Sanitize and triage tracker records: one audit event per record.

The whole audit is a chain of projections over the record table, with no
shuffle, so it runs the same way on a batch DataFrame and on a streaming
micro-batch, and its result does not depend on partitioning.

Order of work on a record:

1. byte guard on the raw text (markers included); oversized records skip every
   pattern and go to REVIEW;
2. body: marker lines dropped (``strip_markers``);
3. ``pre_fold``: emails redacted, tracker URLs redacted when lowercase 'http' occurs;
4. ``folded``: NFKC, then look-alike folding;
5. tracker from ``folded``; date from ``folded``; size from the raw text,
   ``pre_fold`` and ``folded``; status is the worse of the date and size levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions import extract, text
from logsieve.functions import patterns as P

AUDIT_COLUMNS = ("event_id", "tracker", "timestamp", "payload_size", "status", "routing_reasons")

_T = "__sieve_"


def with_body(df: DataFrame, text_col: str = "raw_text", out: str = "body") -> DataFrame:
    """Add the record body: marker lines dropped, lines joined with LF."""
    return df.withColumn(out, text.strip_markers(text_col))


def with_fold_stages(
    df: DataFrame,
    text_col: str = "raw_text",
    pre_fold_col: str = "pre_fold",
    folded_col: str = "folded",
) -> DataFrame:
    """Add ``pre_fold`` (redacted body) and ``folded`` (NFKC plus look-alike folding)."""
    df = df.withColumn(pre_fold_col, text.pre_fold(text.strip_markers(text_col)))
    return df.withColumn(folded_col, text.normalize(pre_fold_col))


def with_date_fields(df: DataFrame, folded_col: str = "folded") -> DataFrame:
    """Add ``timestamp``, ``date_level`` and ``date_reason`` from the folded text."""
    d = extract.date_fields(folded_col)
    return df.withColumns(
        {"timestamp": d["timestamp"], "date_level": d["date_level"], "date_reason": d["date_reason"]}
    )


def with_size_fields(
    df: DataFrame,
    raw_col: str = "raw_text",
    pre_fold_col: str = "pre_fold",
    folded_col: str = "folded",
) -> DataFrame:
    """Add ``payload_size``, ``size_level`` and ``size_reason``."""
    s = extract.size_fields(raw_col, pre_fold_col, folded_col)
    return df.withColumns(
        {"payload_size": s["payload_size"], "size_level": s["size_level"], "size_reason": s["size_reason"]}
    )


def sanitize(
    df: DataFrame,
    text_col: str = "raw_text",
    max_bytes: int = P.MAX_EVENT_BYTES,
    drop_text: bool = True,
) -> DataFrame:
    """Add the audit columns tracker, timestamp, payload_size, status, routing_reasons.

    Rows keep all their other columns; the text column is dropped unless
    ``drop_text`` is False. Rows with null text should be filtered out first
    (they cannot be audited and belong in the dead letters).
    """
    over = _T + "over"
    raw = _T + "raw"
    pre = _T + "pre"
    fold = _T + "fold"
    staged = (
        df.withColumn(over, F.coalesce(F.octet_length(text_col) > max_bytes, F.lit(False)))
        .withColumn(raw, F.when(~F.col(over), F.col(text_col)))
        .withColumn(pre, text.pre_fold(text.strip_markers(raw)))
        .withColumn(fold, text.normalize(pre))
    )
    # The date search, its split and the size search feed several outputs
    # each; as columns of their own they run once per record.
    staged = staged.withColumns(
        {_T + "dm": extract.date_match(fold), _T + "sd": extract.size_digits(fold)}
    ).withColumn(_T + "dp", extract.date_parts(_T + "dm"))
    dates = extract.date_fields(fold, match=_T + "dm", parts=_T + "dp")
    sizes = extract.size_fields(raw, pre, fold, digits=_T + "sd")
    staged = staged.withColumns(
        {
            _T + "tracker": extract.classify_tracker(fold),
            _T + "ts": dates["timestamp"],
            _T + "dl": dates["date_level"],
            _T + "dr": dates["date_reason"],
            _T + "ps": sizes["payload_size"],
            _T + "sl": sizes["size_level"],
            _T + "sr": sizes["size_reason"],
        }
    )
    is_over = F.col(over)
    out = staged.withColumns(
        {
            "tracker": F.when(is_over, F.lit(P.UNKNOWN_TRACKER)).otherwise(F.col(_T + "tracker")),
            "timestamp": F.when(~is_over, F.col(_T + "ts")),
            "payload_size": F.when(~is_over, F.col(_T + "ps")),
            "status": F.when(is_over, F.lit(P.REVIEW)).otherwise(
                extract.worse_status(F.col(_T + "dl"), F.col(_T + "sl"))
            ),
            "routing_reasons": F.when(is_over, F.array(F.lit(P.REASON_TOO_LARGE))).otherwise(
                F.array_compact(F.array(F.col(_T + "dr"), F.col(_T + "sr")))
            ),
        }
    )
    tmp = [c for c in out.columns if c.startswith(_T)]
    out = out.drop(*tmp)
    return out.drop(text_col) if drop_text else out


def audit_events(records: DataFrame, text_col: str = "raw_text") -> DataFrame:
    """Sanitize records and keep exactly the six audit columns."""
    return sanitize(records, text_col).select(*AUDIT_COLUMNS)


def with_queue(events: DataFrame, status_col: str = "status", out: str = "queue") -> DataFrame:
    """Add the export queue of each event's status (unexpected statuses go to review)."""
    return events.withColumn(out, extract.queue_for_status(status_col))
