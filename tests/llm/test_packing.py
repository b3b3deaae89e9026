import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from logsieve.llm import packing
from logsieve.llm.subwords import default_tokenizer

COLUMNS = "doc_id long, text string, sequence_id string"


def _check(rows, docs, tokenizer, capacity):
    """Every document is whole and cut right; sequences are gapless and within capacity."""
    ids_of = defaultdict(list)
    for doc_id, text in docs:
        ids_of[doc_id].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
    for doc_id, texts in ids_of.items():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: (r.start, r.piece))
        assert sum(r.length for r in pieces) == sum(map(len, texts))
        if len(texts) == 1:
            start = 0
            for k, r in enumerate(pieces):
                ids = np.array(texts[0][r.start : r.start + r.length], "<u4")
                assert (r.piece, r.start, r.ids_crc32) == (k, start, zlib.crc32(ids.tobytes()))
                assert r.length == capacity or k == 0
                start += r.length
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_documents_are_packed_whole(spark, documents):
    docs = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    rows = packing.pack_documents(documents).collect()
    used = _check(rows, docs, tokenizer, 2048)
    total = sum(r.length for r in rows)
    assert used <= -(-total // 2048) * 1.1 + 1


def test_odd_rows(spark):
    big = 2**60 + 1
    docs = [(1, None, "x"), (None, "", "x"), (big, "one two  three\n\n four", "x"), (2, "word " * 40, "x"), (2, "word " * 40, "x"), (3, "<|endoftext|> a", None)]
    rows = packing.pack_documents(spark.createDataFrame(docs, COLUMNS), capacity=8).collect()
    _check(rows, [d[:2] for d in docs], Tokenizer.from_file(default_tokenizer()), 8)
    assert {r.doc_id for r in rows} == {1, None, big, 2, 3}


def test_empty_table(spark):
    out = packing.pack_documents(spark.createDataFrame([], COLUMNS))
    assert out.count() == 0 and "sequence_id" in out.columns


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_each_piece_once(seed):
    rng = np.random.default_rng(seed)
    counts = np.bincount(rng.integers(1, 101, 3000), minlength=101)
    plan = packing.best_plan(counts, 100)
    length = np.repeat(np.arange(101), counts)
    rank = np.concatenate([np.arange(c) for c in counts])
    sequence, offset = plan.place(length, rank)
    filled = np.zeros((plan.sequences, 100), int)
    for n, s, o in zip(length, sequence, offset, strict=True):
        filled[s, o : o + n] += 1
    assert filled.max() == 1 and filled.sum() == length.sum()
    assert plan.sequences <= 1.03 * length.sum() / 100


def test_grouped_sizes_find_configurations():
    counts = np.zeros(101, int)
    counts[[51, 27, 26, 23]] = 60, 60, 60, 120
    assert packing.Plan(counts, 100).sequences <= 103
