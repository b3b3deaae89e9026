import math
import re
from collections import Counter

import numpy as np

from logsieve.llm import attention_lm
from logsieve.llm.subwords import SubwordEncoder, read_tokenizer

COLUMNS = "doc_id long, text string, held_out boolean, score string"


def _tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_scores(spark, documents, monkeypatch):
    monkeypatch.setattr(attention_lm, "_FREQUENT", 200)
    rows = [(r.doc_id, r.text, r.doc_id % 5 == 0, "x") for r in documents.collect()]
    rows += [(None, None, True, "x"), (7001, "", False, None), (7002, "NEW word <|endoftext|> \x1c b\u00a0 \u3000c", True, "x"), rows[1], rows[1]]
    counts = Counter(t for _, text, held, _ in rows if not held for t in _tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in attention_lm.score_texts(spark.createDataFrame(rows, COLUMNS)).collect()}
    for doc_id, text, held, _ in rows:
        tokens, r = _tokens(text), got[doc_id]
        want = sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held, len(tokens), total)
        assert r.n_known == sum(counts[t] > 0 for t in tokens) and abs(r.base_score - want) < 1e-6 * max(1, -want)
        assert r.score <= 0
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_words_are_spelled_as_in_their_text(monkeypatch):
    monkeypatch.setattr(attention_lm, "_CACHE_ENTRIES", 5)
    monkeypatch.setattr(attention_lm, "_CHUNK", 20)
    encoder = SubwordEncoder(read_tokenizer())
    texts = ["It's a made-up text, it's", "", None, "a\tTEXT with made-up_words 12345 and 漢字 more", "with it's end"] * 3
    scorer, spelled = attention_lm.Scorer(read_tokenizer()), []
    for words, before, after, doc, asked in scorer.chunks(texts):
        assert asked.sum() == sum(map(len, words)) and (before[1:] == after[:-1]).all()
        spelled += [after[doc == i].tolist() for i in range(len(words))]
    want = [" ".join(["", *(text or "").lower().split()]) for text in texts]
    assert spelled == [[*encoder.plain.encode_ordinary(text), encoder.size - 1] for text in want]


def test_training_improves_held_out_prediction():
    rng = np.random.default_rng(4)
    model = attention_lm.AttentionModel(20)
    ids = np.cumsum(rng.integers(1, 3, 8000)) % 20  # the next number is one of two
    doc = np.arange(8000) // 400
    before, after = ids[:-1], ids[1:]
    for _ in range(40):
        model.train(before[:6000], doc[:6000], after[:6000], every=1)
    assert model.next_class(before[6000:], doc[6000:-1], after[6000:]).mean() > math.log10(0.35)


def test_training_reads_every_subword():
    model = attention_lm.AttentionModel(300)
    ids, doc = np.arange(300), np.arange(300) // 20
    before = model.w["e"].copy()
    model.train(ids, doc, ids % 7)
    assert (model.w["e"] != before).any(axis=1).all()


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    model = attention_lm.AttentionModel(9)
    model.w = {k: w.astype(np.float64) for k, w in model.w.items()}
    ids, doc, target = rng.integers(0, 9, 70), np.repeat([0, 1], 35), rng.integers(0, 128, 70)
    blocks = model.blocks(ids, doc)
    found = model.gradients(ids, target, *blocks)
    for name, w in model.w.items():
        at = tuple(int(rng.integers(n)) for n in w.shape)
        ends = []
        for step in (1e-5, -2e-5):
            w[at] += step
            ends.append(-model.next_class(ids, doc, target).mean() * math.log(10))
        w[at] += 1e-5
        assert abs((ends[0] - ends[1]) / 2e-5 - found[name][at]) < 1e-4
