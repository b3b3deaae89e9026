import os

import numpy as np

from logsieve.llm import benchmark_leaks
from logsieve.llm.common import WordHashes

COLUMNS = "doc_id long, text string, item_id string"


def _words(text):
    return [w for w in ("".join(c for c in t.lower() if c.isalnum()) for t in (text or "").split()) if w]


def test_documents_that_hold_whole_items(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, items = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "benchmark"))
    texts = {r.doc_id: f" {' '.join(_words(r.text))} " for r in docs.collect()}
    want = {(d, r.item_id) for r in items.collect() for d, t in texts.items() if f" {' '.join(_words(r.text))} " in t}
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, items).collect()}
    assert want and got == want


def test_search_equals_scoring_every_item():
    rng = np.random.default_rng(0)
    names = [f"w{i}" for i in range(300)]
    share = 1 / np.arange(1, 301)
    items = [(i, " ".join(rng.choice(names, 20, p=share / share.sum())), "the end") for i in range(400)]
    index = benchmark_leaks.ItemIndex(items)
    words = WordHashes()
    for _ in range(40):
        query = np.unique(words.of(" ".join(rng.choice(names, 60))))
        terms = np.flatnonzero(np.isin(index.terms, query))
        every = np.zeros(len(items))
        for t in terms:
            part = slice(*index.run[index.term_runs[[t, t + 1]]])
            every[index.owner[part]] += index.weight[part]
        # Among other passages, one of them without any term.
        passage, item, score = index.search(np.repeat([0, 2], len(terms)), np.tile(terms, 2), 0.3)
        assert set(passage) <= {0, 2}
        got = dict(zip(item[passage == 2].tolist(), score[passage == 2], strict=True))
        assert set(got) == set(np.flatnonzero(every >= 0.3)) and all(abs(every[i] - s) < 1e-9 for i, s in got.items())


def test_odd_rows(spark):
    question = "which river runs through the old town of the northern valley. the long green river"
    docs = [(1, None, "x"), (2, "", "x"), (None, "so " * 5000 + question.upper(), None), (4, question[:50], "x"), (5, question, ""), (5, question, "")]
    items = [(7, question), (7, question), (8, None), (9, "too short"), (10, "")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_leaks.find_leaks(spark.createDataFrame(docs, COLUMNS), bench).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in got) == [(0, 7), (5, 7), (5, 7)]
    assert benchmark_leaks.find_leaks(spark.createDataFrame(docs, COLUMNS), bench.limit(0)).count() == 0
