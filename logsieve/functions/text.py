"""Column expressions that clean record text.

Every function takes and returns a Column and stays JVM-side, except
``nfkc``: Spark has no Unicode compatibility normalization, so it runs as an
Arrow-batched pandas UDF and is only handed the rows that contain non-ASCII
characters (ASCII text is already in NFKC form).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from logsieve.functions import patterns as P


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the end of a line."""
    return F.regexp_replace(_col(c), F.lit(r"\r\z"), F.lit(""))


def strip_markers(c: Column | str) -> Column:
    """Record body: split at every line break, drop START/END marker lines, join with LF.

    A final line break adds no empty line and the body has no trailing LF;
    a record with no other lines gives ''.
    """
    c = _col(c)
    # Rewriting breaks copies the text; most records only use LF, so skip it there.
    unified = F.when(~c.rlike(P.OTHER_LINE_BREAKS), c).otherwise(
        F.regexp_replace(c, F.lit(P.LINE_BREAKS), F.lit("\n"))
    )
    no_markers = F.regexp_replace(
        unified, F.lit(r"(?md)^--- (?:START|END) EVENT.*(?:\n|\z)"), F.lit("")
    )
    return F.regexp_replace(no_markers, F.lit(r"\n\z"), F.lit(""))


def redact_emails(c: Column | str) -> Column:
    """Replace every email address with the email token.

    Text without an '@' cannot hold an address and skips the search.
    """
    c = _col(c)
    return F.when(~c.contains("@"), c).otherwise(F.regexp_replace(c, F.lit(P.EMAIL), F.lit(P.EMAIL_TOKEN)))


def count_emails(c: Column | str) -> Column:
    """Number of email addresses found by a left-to-right search."""
    c = _col(c)
    return F.when(~c.contains("@"), F.lit(0)).otherwise(F.regexp_count(c, F.lit(P.EMAIL)))


def redact_tracker_urls(c: Column | str) -> Column:
    """Replace every tracker collection URL (any letter case) with the URL token."""
    return F.regexp_replace(_col(c), F.lit(P.TRACKER_URL), F.lit("$1" + P.TRACKER_URL_TOKEN))


def count_tracker_urls(c: Column | str) -> Column:
    """Number of tracker collection URLs found by a left-to-right search."""
    return F.regexp_count(_col(c), F.lit(P.TRACKER_URL))


def pre_fold(body: Column | str) -> Column:
    """Emails redacted, then tracker URLs only when lowercase 'http' occurs.

    The lowercase test decides whether URL redaction runs at all, so an
    all-uppercase ``HTTPS://`` link survives in record bodies.
    """
    redacted = redact_emails(body)
    return F.when(redacted.contains("http"), redact_tracker_urls(redacted)).otherwise(redacted)


def _make_nfkc_udf():
    # Built inside a function so the UDF is pickled by value and executors do
    # not need this package installed.
    @F.pandas_udf("string")
    def nfkc_normalize(s: pd.Series) -> pd.Series:
        return s.str.normalize("NFKC")

    return nfkc_normalize


_NFKC_UDF = None


def nfkc(c: Column | str) -> Column:
    """Unicode NFKC normal form; only non-ASCII values cross into Python."""
    global _NFKC_UDF
    if _NFKC_UDF is None:
        _NFKC_UDF = _make_nfkc_udf()
    c = _col(c)
    non_ascii = F.octet_length(c) != F.length(c)
    return F.coalesce(_NFKC_UDF(F.when(non_ascii, c)), c)


def fold_homoglyphs(c: Column | str) -> Column:
    """Case-sensitive look-alike folding to digits and dashes (no NFKC)."""
    return F.translate(_col(c), P.HOMOGLYPHS_FROM, P.HOMOGLYPHS_TO)


def normalize(c: Column | str) -> Column:
    """NFKC, then look-alike folding: the text that classification reads."""
    return fold_homoglyphs(nfkc(c))


def is_ascii(c: Column | str) -> Column:
    c = _col(c)
    return F.octet_length(c) == F.length(c)
