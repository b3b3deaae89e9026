"""Reports on the fields that records are written with, to notice disguises and new formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.functions import extract, text
from logsieve.functions import patterns as P

_SEEN = (F.min, "first_seen"), (F.max, "last_seen")


def trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def ascii_lower(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _is_tracker_line(line: Column) -> Column:
    return line.contains(":") & (F.lower(trimmed(F.substring_index(line, ":", 1))) == "tracker")


def tracker_hosts(pre_fold: Column) -> Column:
    """The different words that a redacted body's tracker line names, without redaction tokens."""
    line = F.get(F.filter(F.split(pre_fold, "\n"), _is_tracker_line), F.lit(0))
    words = F.split(F.substring(line, F.locate(":", line) + 1, F.length(line)), r"(?U)\s+")
    return F.array_except(words, F.array(F.lit(""), F.lit(P.TRACKER_URL_TOKEN), F.lit(P.EMAIL_TOKEN)))


def host_spellings(records: DataFrame) -> DataFrame:
    """Hosts that records name as their tracker, and whether each is what it looks like.

    Takes source, block, seq, received_at and ``pre_fold``, the redacted body;
    rows that repeat count once. ``tracker`` is the network that the audit
    finds for the host. ``kind`` is genuine for the networks' own hosts in any
    letter case, lookalike for other spellings that the audit takes for one,
    and unknown for the rest.
    """
    named = records.select("source", "block", "seq", "received_at", F.explode(tracker_hosts(F.col("pre_fold"))).alias("host"))
    hosts = named.distinct().groupBy("host").agg(F.count("*").alias("n_records"), *(f("received_at").alias(n) for f, n in _SEEN))
    lower = ascii_lower(F.col("host"))
    hosts = hosts.withColumns({"folded": text.normalize("host"), "lower_folded": text.normalize(lower)})
    found = [extract.classify_tracker(c) for c in ("folded", "lower_folded")]
    lookalike = (found[0] != P.UNKNOWN_TRACKER) | (found[1] != P.UNKNOWN_TRACKER)
    kind = F.when(lower.isin(*P.TRACKER_HOSTS), "genuine").when(lookalike, "lookalike").otherwise("unknown")
    return hosts.select("host", found[0].alias("tracker"), kind.alias("kind"), "n_records", "first_seen", "last_seen")


def layout(pre_fold: Column) -> Column:
    """Field names of a redacted body in order, comma-joined; '-' for a line without a name."""
    names = F.transform(
        F.split(pre_fold, "\n"), lambda line: F.when(line.contains(":"), trimmed(F.substring_index(line, ":", 1))).otherwise("-")
    )
    return F.array_join(names, ",")


def record_layouts(records: DataFrame) -> DataFrame:
    """Field layouts that records arrive in, where and when, and how many end in review.

    Takes source, block, seq, received_at, ``pre_fold`` and ``status``; rows
    that repeat count once. Only the layout is shuffled, not the text.
    """
    rows = records.select("source", "block", "seq", "received_at", "status", layout(F.col("pre_fold")).alias("layout")).distinct()
    return rows.groupBy("layout").agg(
        F.count("*").alias("n_records"), F.count_distinct("source").alias("n_sources"),
        F.count_if(F.col("status") == P.REVIEW).alias("n_review"), *(f("received_at").alias(n) for f, n in _SEEN),
    )
