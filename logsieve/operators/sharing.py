"""Event tables that may leave the audit: pseudonyms for people, and a check that redaction left nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.functions import text
from logsieve.operators import dedupe, sanitize as sz
from logsieve.operators.record_fields import ascii_lower, trimmed

# Fields that identify a person, and the columns that hold their keyed hashes.
KEYED_FIELDS = {"client_ip": "client_key", "session_id": "session_key"}


def _entries(redacted: Column, salt: str) -> Column:
    """Named fields of a redacted body as (name, position, value), with the identifying values hashed."""

    def entry(line: Column, position: Column) -> Column:
        name = ascii_lower(trimmed(F.substring_index(line, ":", 1)))
        value = trimmed(F.substring(line, F.locate(":", line) + 1, F.length(line)))
        hashed = F.sha2(F.concat(F.lit(salt), value), 256)
        return F.struct(
            name.alias("name"), position.alias("position"), F.when(name.isin(*KEYED_FIELDS), hashed).otherwise(value).alias("value")
        )

    named = F.filter(F.split(redacted, "\n"), lambda line: line.contains(":"))
    return F.array_sort(F.transform(named, entry))


def pseudonymized(records: DataFrame, salt: str = "") -> DataFrame:
    """The first record of each event id as named fields, without its raw text.

    ``records`` has event_id, source, block, seq and raw_text; rows without an
    id or text are left out. Addresses and tracker URLs are redacted in the
    NFKC form of the text, so full-width spellings go too. ``client_key`` and
    ``session_key`` are SHA-256 hashes of the salt and the value, null where
    the record lacks the field; the other fields are in the map ``fields``.
    Of fields with equal names, the first counts. Values are hashed before
    anything is shuffled.
    """
    body = text.nfkc(text.strip_markers("raw_text"))
    rows = dedupe.processable(records).withColumn("redacted", text.redact_tracker_urls(text.redact_emails(body)))
    rows = sz.sanitize(rows.withColumn("entries", _entries(F.col("redacted"), salt)).drop("redacted"))
    audit = ("tracker", "timestamp", "payload_size", "status")
    first = dedupe.first_per_id(rows, carry=("entries", *audit))
    # Entries are sorted by name and position, so the first of a name follows another name.
    firsts = F.filter("entries", lambda e, i: (i == 0) | (F.get("entries", i - 1)["name"] != e["name"]))
    unique = F.transform(firsts, lambda e: F.struct(e["name"], e["value"]))
    named = first.withColumn("named", F.map_from_entries(unique))
    return named.select(
        "event_id", *(F.col("named")[name].alias(key) for name, key in KEYED_FIELDS.items()),
        F.map_filter("named", lambda name, _value: ~name.isin(*KEYED_FIELDS)).alias("fields"), *audit,
    )


def redaction_gaps(records: DataFrame) -> DataFrame:
    """Records whose redacted text still shows addresses or tracker URLs in NFKC form.

    ``records`` has feed, source, block, seq, event_id and raw_text. Redaction
    works on the text as written, so full-width spellings and links in capitals
    outlast it. Returns the place, id and audit status of each such record with
    the numbers found, never the text. Rows that repeat count once; null texts
    have no gaps.
    """
    place = ("feed", "source", "block", "seq", "event_id")
    shown = records.withColumn("shown", text.nfkc(text.pre_fold(text.strip_markers("raw_text"))))
    counts = {"n_emails": text.count_emails("shown"), "n_urls": text.count_tracker_urls("shown")}
    found = shown.withColumns({n: c.cast("bigint") for n, c in counts.items()}).where("n_emails > 0 or n_urls > 0")
    return sz.sanitize(found.drop("shown")).select(*place, *counts, "status").distinct()
