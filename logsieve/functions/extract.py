"""Column expressions that read tracker, date and size out of record text.

Each ``*_fields`` function returns a dict of named Columns so that callers can
pick the parts they need; all of them are built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logsieve.functions import patterns as P


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_tracker(folded: Column | str) -> Column:
    """First tracker rule, in rule order, that matches anywhere; else UNKNOWN."""
    folded = _col(folded)
    expr = None
    for name, pattern in P.TRACKER_RULES:
        cond = folded.rlike(pattern)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(P.UNKNOWN_TRACKER))


def date_match(folded: Column | str) -> Column:
    """The first day-month-year match of the folded text, or null."""
    return F.regexp_substr(_col(folded), F.lit(P.DATE))


def date_parts(match: Column | str) -> Column:
    """Day, month and year of a date match, as an array of three strings."""
    return F.split(_col(match), P.DATE_SEPARATORS)


def date_fields(
    folded: Column | str, match: Column | str | None = None, parts: Column | str | None = None
) -> dict[str, Column]:
    """Validate the first day-month-year match of the folded text.

    Returns ``timestamp`` (DD/MM/YYYY, two-digit years read as 20YY, parts
    zero-padded), ``date_level`` and ``date_reason`` (null when clean). The day
    is never checked and month 00 passes. ``match`` and ``parts`` may name
    columns already holding ``date_match`` and ``date_parts``, so that a
    projection computes the search once instead of once per use.
    """
    match = date_match(folded) if match is None else _col(match)
    parts = date_parts(match) if parts is None else _col(parts)
    day, month, year = parts.getItem(0), parts.getItem(1), parts.getItem(2)
    missing = match.isNull()
    placeholder = match.contains("?")
    bad_month = month.try_cast("int") > 12
    short_year = F.length(year) == 2
    timestamp = F.when(
        ~missing & ~placeholder & ~bad_month,
        F.concat_ws(
            "/",
            F.lpad(day, 2, "0"),
            F.lpad(month, 2, "0"),
            F.when(short_year, F.concat(F.lit("20"), year)).otherwise(F.lpad(year, 4, "0")),
        ),
    )
    level = (
        F.when(missing | placeholder | bad_month, F.lit(P.REVIEW))
        .when(short_year, F.lit(P.SANITIZED_2))
        .otherwise(F.lit(P.SANITIZED))
    )
    reason = (
        F.when(missing, F.lit(P.REASON_DATE_MISSING))
        .when(placeholder, F.lit(P.REASON_DATE_PLACEHOLDER))
        .when(bad_month, F.concat(F.lit(P.REASON_MONTH_PREFIX), month))
        .when(short_year, F.lit(P.REASON_YEAR_FIXED))
    )
    return {"timestamp": timestamp, "date_level": level, "date_reason": reason, "date_match": match}


def masked_size(raw: Column | str) -> Column:
    """True when a size label is followed by an asterisk in the raw text."""
    return _col(raw).rlike(P.MASKED_SIZE)


def has_email_token(pre_fold: Column | str) -> Column:
    """True when the redacted text holds the email token (also a literal one)."""
    return _col(pre_fold).contains(P.EMAIL_TOKEN)


def size_digits(folded: Column | str) -> Column:
    """Digits (with commas) of the first size field of the folded text; '' when none."""
    return F.regexp_extract(_col(folded), P.SIZE, 1)


def size_fields(
    raw: Column | str, pre_fold: Column | str, folded: Column | str, digits: Column | str | None = None
) -> dict[str, Column]:
    """Payload size and its level and reason; first rule that applies wins.

    Masked size in the raw text, then the email token, then no size match in
    the folded text, then more digits than an integer parse accepts.
    ``digits`` may name a column already holding ``size_digits``.
    """
    masked = masked_size(raw)
    pii = has_email_token(pre_fold)
    digits = size_digits(folded) if digits is None else _col(digits)
    missing = digits == ""
    too_long = F.length(F.regexp_replace(digits, ",", "")) > P.MAX_SIZE_DIGITS
    payload_size = F.when(~masked & ~pii & ~missing & ~too_long, digits)
    level = F.when(masked | pii | missing | too_long, F.lit(P.REVIEW)).otherwise(F.lit(P.SANITIZED))
    reason = (
        F.when(masked, F.lit(P.REASON_SIZE_MASKED))
        .when(pii, F.lit(P.REASON_PII))
        .when(missing, F.lit(P.REASON_SIZE_MISSING))
        .when(too_long, F.lit(P.REASON_SIZE_PARSE))
    )
    return {
        "payload_size": payload_size,
        "size_level": level,
        "size_reason": reason,
        "masked": masked,
        "pii": pii,
        "size_match": F.when(~missing, digits),
    }


def worse_status(*levels: Column) -> Column:
    """REVIEW over SANITIZED_2 over SANITIZED."""
    any_review = None
    any_fixed = None
    for lv in levels:
        r = lv == P.REVIEW
        s = lv == P.SANITIZED_2
        any_review = r if any_review is None else (any_review | r)
        any_fixed = s if any_fixed is None else (any_fixed | s)
    return (
        F.when(any_review, F.lit(P.REVIEW))
        .when(any_fixed, F.lit(P.SANITIZED_2))
        .otherwise(F.lit(P.SANITIZED))
    )


def queue_for_status(status: Column | str) -> Column:
    """Export queue of a status; anything unexpected (null too) goes to review."""
    status = _col(status)
    expr = None
    for st, queue in P.QUEUE_BY_STATUS.items():
        cond = status == st
        expr = F.when(cond, F.lit(queue)) if expr is None else expr.when(cond, F.lit(queue))
    return expr.otherwise(F.lit(P.REVIEW_QUEUE))
