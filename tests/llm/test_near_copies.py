import numpy as np

from logsieve.llm import near_copies
from logsieve.llm.common import components

COLUMNS = "doc_id long, text string, copies string"


def _runs(text):
    words = [w for w in ("".join(c for c in t.lower() if c.isalnum()) for t in (text or "").split()) if w]
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def _expected(rows):
    """Compare all pairs; follow links to the smallest id."""
    sets = [_runs(t) for _, t, *_ in rows]
    n = len(rows)
    links = {i: {j for j in range(n) if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in range(n)}
    group = list(range(n))
    for _ in range(n):
        new = [min(group[j] for j in {i, *links[i]}) for i in range(n)]
        if new == group:
            break
        group = new
    return {rows[i][0]: (len(links[i]), rows[group[i]][0]) for i in range(n)}


def _got(df):
    return {r.doc_id: (r.n_links, r.group_id) for r in near_copies.near_copies(df).collect()}


def test_equals_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "_BLOCK_ROWS", 16)
    rng = np.random.default_rng(3)
    rows, base = [], [[f"w{rng.integers(10**6)}" for _ in range(n)] for n in (60, 200, 400)]
    for words in base:
        for _ in range(40):
            new = list(words)
            for at in rng.integers(0, len(new), rng.integers(0, 2 + len(new) // 150)):
                new[at] = f"x{rng.integers(10**6)}"
            rows.append((len(rows), " ".join(new), "c"))
    rows += [(len(rows) + i, t, None) for i, t in enumerate([None, "", "!! ?", "one two", "One, two!", "one two", rows[0][1]])]
    want = _expected(rows)
    got = _got(spark.createDataFrame(rows, COLUMNS))
    assert got == want


def test_documents(spark, documents):
    rows = [(r.doc_id, r.text) for r in documents.orderBy("doc_id").collect()]
    assert _got(documents) == _expected(rows)


def test_one_document_of_each_group_is_kept(spark, documents):
    rows = near_copies.near_copies(documents).collect()
    groups = {r.group_id for r in rows if _runs("a" if r.n_links else "b")}
    assert sorted(r.doc_id for r in rows if r.kept) == sorted(groups)


def test_null_ids_and_empty_tables(spark):
    text = " ".join(map(str, range(40)))
    rows = near_copies.near_copies(spark.createDataFrame([(None, text, ""), (4, text, ""), (None, None, "")], COLUMNS)).collect()
    assert sorted((r.n_links, r.group_id or 0) for r in rows) == [(0, 0), (1, 4), (1, 4)]
    assert near_copies.near_copies(spark.createDataFrame([], COLUMNS)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 500)] + [(1, 1)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {got[i] for i in range(100, 161)} == {100} and {got[i] for i in range(200, 500)} == {7} and 1 not in got


def test_prefix_is_shortened_to_the_target():
    depth = near_copies.prefix_depth(0.8)
    reached = [1 - (1 - 0.8**d) ** near_copies.TREES for d in (depth, depth + 1)]
    assert reached[0] >= near_copies.RECALL > reached[1]
