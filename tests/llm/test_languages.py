import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from logsieve.llm import languages

COLUMNS = "doc_id long, text string, score string"


def test_held_out_documents_and_odd_texts(spark, documents):
    labelled = documents.where("lang is not null")
    field = languages.fit_languages(labelled.where("doc_id % 3 > 0"), texts=60)
    held = languages.identify_languages(labelled.where("doc_id % 3 = 0"), field)
    rows = held.select("lang", "lang_pred", "score", "text", "n_chars").collect()
    worded = [r for r in rows if len(r.text or "") > 40]
    assert np.mean([r.lang == r.lang_pred for r in worded]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)
    odd = [(1, None, "x"), (2, "", "x"), (3, "12 ?! ² 44", "x"), (None, "the and of " * 9000, None), (5, "漢字", "x"), (5, "漢字", "x")]
    got = languages.identify_languages(spark.createDataFrame(odd, COLUMNS), field).orderBy("text").collect()
    assert {(r.text or "")[:4]: r.lang_pred == "und" for r in got} == {"": True, "12 ?": True, "the ": False, "漢字": False}
    assert len(got) == 6


def test_words_of_a_text_that_switches(documents):
    rows = documents.where(F.col("lang").isin("en", "de") & (F.length("text") > 400)).collect()
    field = languages.LanguageField([(r.text[:1500], r.lang) for r in rows[::2]])
    en, de = (next(r.text[:400] for r in rows[1::2] if r.lang == lang) for lang in ("en", "de"))
    share = languages.Tagger(field).shares([en + " " + de, en, de])
    assert (share[0] > 0.3).all() and share[1, field.languages.index("en")] > 0.8 and share[2, field.languages.index("de")] > 0.8


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    want, total = np.zeros((4, 3)), 0.0
    for path in np.ndindex(3, 3, 3, 3):
        p = np.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:], strict=False)))
        total += p
        want[np.arange(4), path] += p
    assert np.allclose(languages.marginals(scores, moves)[0][0], want / total)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    field = languages.fit_languages(empty)
    assert languages.identify_languages(empty, field).count() == 0
    one = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert languages.identify_languages(one, field).first().lang_pred == "und"


def test_memory_does_not_follow_the_length_of_texts():
    field = languages.LanguageField([(name, name) for name in "abcdefghijklmnopqrst"])
    tagger = languages.Tagger(field)
    tracemalloc.start()
    share = tagger.shares(["a b c " * 70_000])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert abs(share.sum() - 1) < 1e-4 and peak < 150e6
