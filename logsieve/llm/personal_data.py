"""Find personal data in texts: fixed forms, and identifiers that stand in the same contexts.

E-mail and IP addresses, card and phone numbers have forms of their own. They
are the seeds from which other identifiers are found: what stands before known
values makes patterns, patterns that introduce mostly known values add the
others they introduce, and these make new patterns, until no value is added.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.llm.common import checkpointed, keep_by_key

#: Each kind in the order of its spans, with a pattern that never looks back over what it has read.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])(?=(?:[0-9][ -]?){11}[0-9])[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
OTHER = "id"
_VALUE = r"(?<![A-Za-z0-9@._+-])(?=[A-Za-z@._+-]*+[0-9])[A-Za-z0-9@._+-]{6,}+"
_CUE_LETTERS = 48
#: Matches whose lengths are summed up together.
_TOGETHER = 128
_TRUST = 0.8  # share of known values among the different ones that a pattern introduces
#: Contexts before a value: two words, one word, and the marks that set a value apart.
_CUES = (r"((?:[^\s=:\"']++[\s=:\"']++)?[^\s=:\"']++[\s=:\"']*+)$", r"([^\s=:\"']++[\s=:\"']*+)$", r"([=:\"'][\s=:\"']*+)$")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    places = F.sequence(F.lit(0), F.length(digits) - 1)
    digit = F.transform(places, lambda i: F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2))
    return F.aggregate(digit, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """What a match must satisfy besides its pattern."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: (F.length(F.regexp_replace(p, "^0+", "")) <= 3) & (p.cast("decimal(38,0)") <= 255))
    digits = _digits(value)
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def _matches(text: Column, pattern: str) -> Column:
    """All matches as (start, end, value), in characters, from the texts between them.

    A match starts after all earlier matches and gaps. Their lengths are summed
    up for groups of matches first, so that long lists stay cheap.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("value"), F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"))

    def placed(pairs: Column, lengths: Column, before: Column) -> Column:
        def span(pair: Column, i: Column) -> Column:
            group = F.floor(i / _TOGETHER).cast("int")
            start = before[group] + _sum(F.slice(lengths, group * _TOGETHER + 1, i % _TOGETHER)) + F.char_length(pair["gap"])
            return F.struct(start.alias("start"), (start + F.char_length(pair["value"])).alias("end"), pair["value"].alias("value"))

        return F.transform(pairs, span)

    def summed(pairs: Column, lengths: Column) -> Column:
        groups = F.sequence(F.lit(0), F.floor(F.size(lengths) / _TOGETHER).cast("int"))
        sums = F.transform(groups, lambda g: _sum(F.slice(lengths, g * _TOGETHER + 1, F.lit(_TOGETHER))))
        before = _named(sums, lambda sums: F.transform(sums, lambda _, g: _sum(F.slice(sums, F.lit(1), g))))
        return _named(before, lambda before: placed(pairs, lengths, before))

    def measured(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda p: F.char_length(p["gap"]) + F.char_length(p["value"]))
        return _named(lengths, lambda lengths: summed(pairs, lengths))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(F.regexp_like(text, F.lit(pattern)), _named(pairs, measured)).otherwise(none)


def base_spans(text: Column) -> Column:
    """Spans of the fixed forms, by start and then kind: (start, rank, end, kind, value)."""

    def spans(rank: int, kind: str) -> Column:
        good = F.filter(_matches(text, PATTERNS[kind]), lambda m: _holds(kind, m["value"]))
        return F.transform(good, lambda m: _span(m, rank, kind))

    return F.array_sort(F.concat(*(spans(rank, kind) for rank, kind in enumerate(PATTERNS))))


def _span(m: Column, rank: int, kind: str) -> Column:
    return F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value"))


def _mentions(texts: DataFrame) -> DataFrame:
    """Every value with a digit in it, and every seed, with its contexts."""

    def overlaps(spans: Column, m: Column) -> Column:
        return F.exists(spans, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))

    # Seeds are looked through group by group, and only groups around a value in full.
    groups = F.sequence(F.lit(0), F.floor(F.size("base") / _TOGETHER).cast("int"))
    groups = F.filter(F.transform(groups, lambda g: F.slice("base", g * _TOGETHER + 1, F.lit(_TOGETHER))), lambda part: F.size(part) > 0)
    groups = F.transform(
        groups, lambda part: F.struct(part[0]["start"].alias("start"), F.array_max(part["end"]).alias("end"), part.alias("spans"))
    )

    def apart(groups: Column) -> Column:
        def free(m: Column) -> Column:
            return ~F.exists(groups, lambda g: (g["start"] < m["end"]) & (m["start"] < g["end"]) & overlaps(g["spans"], m))

        return F.filter(_matches(F.col("text"), _VALUE), free)

    free = _named(groups, apart)
    both = F.concat(F.transform(free, lambda m: _span(m, len(PATTERNS), OTHER)), F.col("base"))

    def with_context(m: Column) -> Column:
        from_ = F.greatest(m["start"] - _CUE_LETTERS, F.lit(0))
        return F.struct(m.alias("m"), F.substr(F.col("text"), from_ + 1, m["start"] - from_).alias("before"))

    # Contexts are cut out first, so that no row carries the text.
    rows = texts.select("row_key", F.inline(F.transform(both, with_context)))
    cues = F.array_distinct(F.array(*(F.trim(F.lower(F.regexp_extract("before", cue, 1))) for cue in _CUES)))
    return rows.select("row_key", "m.start", "m.end", "m.value", (F.col("m.kind") != OTHER).alias("seed"), cues.alias("cues"))


def discovered(mentions: DataFrame) -> DataFrame:
    """Values outside the fixed forms that trusted patterns introduce.

    Each round judges all patterns anew by the share of known values among the
    different ones that they introduce. Seeds are known from the start, and
    what a trusted pattern introduces is known from the next round on. Copies
    of a text count once.
    """
    graph = mentions.select(F.explode("cues").alias("cue"), "value", "seed").where("cue <> ''")
    graph = checkpointed(graph.groupBy("cue", "value").agg(F.max("seed").alias("known")))
    found = graph.select("value").limit(0)
    while True:
        trusted = graph.groupBy("cue").agg(F.count_if("known").alias("known"), F.count("*").alias("n"))
        trusted = checkpointed(trusted.where(f"known < n and known >= {_TRUST} * n").select("cue"))
        new = checkpointed(keep_by_key(graph.where("not known"), trusted).select("value").distinct())
        if new.isEmpty():
            return found
        found = checkpointed(found.union(new))
        graph = graph.join(new.withColumn("new", F.lit(True)), "value", "left")
        graph = checkpointed(graph.select("cue", "value", (F.col("known") | F.col("new").isNotNull()).alias("known")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text: (doc_id, base, spans), both lists of (start, rank, end, kind, value).

    Takes ``doc_id`` and ``text``; other columns are ignored. ``base`` holds
    the fixed forms, ``spans`` also the identifiers found by context, of kind
    ``id``. Positions count characters; null and empty texts have no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long"), text.alias("text"))
    texts = texts.withColumn("base", base_spans(F.col("text")))
    mentions = checkpointed(_mentions(texts))
    new = mentions.where("not seed").join(discovered(mentions), "value", "left_semi").distinct()
    new = new.groupBy("row_key").agg(F.collect_list(_span(F.struct("start", "end", "value"), len(PATTERNS), OTHER)).alias("new"))
    spans = F.when(F.col("new").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "new")))
    return texts.drop("text").join(checkpointed(new), "row_key", "left").select("doc_id", "base", spans.alias("spans"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
