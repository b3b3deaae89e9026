import re
import time

from pyspark.sql import functions as F

from logsieve.llm import personal_data

COLUMNS = "doc_id long, text string, value string"
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _good(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(d * 2, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def _expected(text):
    found = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(FORMS.items()) for m in re.finditer(p, text or "") if _good(kind, m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def _base(df):
    found = personal_data.find_personal_data(df)
    return sorted(((r.doc_id or 0), r.b) for r in found.select("doc_id", personal_data.as_text(F.col("base")).alias("b")).collect())


def test_fixed_forms_in_documents(spark, documents):
    assert _base(documents) == sorted((r.doc_id, _expected(r.text)) for r in documents.collect())


def test_odd_texts(spark):
    texts = [
        None, "", "a@b.c@d.e.f%x@y.z", "😀 +49 (30) 1234-5678 9", "1.2.3.4.5.6.7.8 999.1.1.1 0000001.2.3.4", "4111 1111 1111 1111 2",
        "4111-1111-1111-1111, 5500005555555559", "+1 23", "x" * 60000 + "@", "1" * 60000, "7 " * 30000, "a." * 30000, "+1" * 20000,
    ]  # invented values
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    assert _base(spark.createDataFrame(rows, COLUMNS)) == [(i, _expected(t)) for i, t, _ in rows]
    assert _base(spark.createDataFrame([], COLUMNS)) == []


def test_contexts_reveal_identifiers(spark):
    # Invented addresses and member numbers.
    rows = [(i, f"Write to the member id: m{i}.x@mail.example.com today, on 2024-01-{i % 28 + 1:02}", "x") for i in range(30)]
    rows += [(100, "the member id: ZX-99812-B is new", None), (101, "the street number 99812-B is old", None), (100, "the member id: ZX-99812-B is new", None)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, COLUMNS)).where("doc_id >= 100").collect()
    assert sorted((r.doc_id, [(s.kind, s.value) for s in r.spans]) for r in found) == [(100, [("id", "ZX-99812-B")])] * 2 + [(101, [])]


def test_found_identifiers_reveal_others(spark):
    # Invented addresses, member numbers and tokens.
    rows = [(i, f"Write to the member id: m{i}.x@mail.example.com today", "x") for i in range(40)]
    rows += [(100 + i, f"the member id: ZX-9981{i} is new", "x") for i in range(8)]
    rows += [(200 + i, f'set token = "ZX-9981{i}" here', "x") for i in range(8)]
    rows += [(300, 'set token = "QQ77-1234" here', "x"), (301, "the street number 99812-B is old", "x")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, COLUMNS)).where("doc_id >= 300").collect()
    assert {r.doc_id: [s.value for s in r.spans] for r in found} == {300: ["QQ77-1234"], 301: []}


def test_few_seeds_are_enough_for_a_context(spark):
    # Invented addresses and a member number.
    rows = [(i, f"the member id: m{i}.x@mail.example.com", "x") for i in range(4)] + [(9, "the member id: ZX-99812", "x")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, COLUMNS)).where("doc_id = 9").collect()
    assert [s.value for r in found for s in r.spans] == ["ZX-99812"]


def test_long_tables_of_numbers_end_soon(spark):
    # Made-up figures and addresses, 600 KB of each.
    figures = " ".join(str(i % 9973) + ";" * (i % 2) for i in range(120_000))
    addresses = " ".join(f"u{i}@example.com" for i in range(33_000))
    start = time.monotonic()
    assert _base(spark.createDataFrame([(1, figures, "x"), (2, addresses, "x")], COLUMNS)) == [(1, _expected(figures)), (2, _expected(addresses))]
    # About a minute on a slow machine; comparing all pairs of matches would take most of an hour.
    assert time.monotonic() - start < 180
