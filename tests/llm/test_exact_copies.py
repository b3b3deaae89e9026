import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from logsieve.llm import exact_copies

SCHEMA = "doc_id long, text string"


def plain(rows):
    """The same result by grouping the whole texts in Python."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    )


def found(docs, **options):
    return sorted(tuple(r) for r in exact_copies.exact_copies(docs, **options).collect())


def test_odd_texts_equal_plain_grouping(spark):
    texts = ["a b", "a \t\n b", "a b", "a b ", "", None, " ", "\n\n", "x" * 300_000, "x" * 300_000, "é", "é", "a b", "A b"]
    rows = [(len(texts) - i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("clash") for c in ("digest", "row", "bits", "kept", "maybe", "first")})
    assert found(docs) == plain(rows)


def test_one_large_group_and_a_full_filter(spark):
    # 3,000 copies of one text take the broadcast join; a filter of one bitmap lets many unique texts through.
    rows = [(i, "same text" if i % 2 else f"text {i // 6}") for i in range(6_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert found(docs) == plain(rows)
    prints = docs.select(F.unhex(F.sha2("text", 256)).alias("digest"))
    hit = exact_copies.repeated_positions(prints, 1).select(F.bitmap_count("bits")).first()[0]
    assert hit > 1_000


def test_whole_table(documents):
    rows = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    assert found(documents) == plain(rows)


def test_repeated_rows_leave_one(spark):
    rows = exact_copies.exact_copies(spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in rows) == [
        ("1", "1", 3, False), ("1", "1", 3, True), ("None", "1", 3, False), ("None", "None", 1, True)
    ]


def test_empty_table(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == []


def test_drop_keeps_columns_and_first_copies(spark):
    docs = spark.createDataFrame([(3, "a  b", 1), (2, "a b", 2), (5, None, 3), (4, "", 4), (9, "c", 5)], f"{SCHEMA}, kept int")
    assert sorted(map(tuple, exact_copies.drop_exact_copies(docs).collect())) == [(2, "a b", 2), (4, "", 4), (9, "c", 5)]
