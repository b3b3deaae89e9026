"""Find training documents that contain benchmark items.

The items form an inverted index with BM25 weights. Every passage of every
document is a query; block-max WAND skips items whose best possible score stays
under the threshold. What it retrieves counts as a leak only if the document
also holds the item's question and its answer nearly word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.common import SHINGLE_WORDS, SIMILARITY, WordHashes, shingles, text_key

MIN_SCORE = 0.6
_ITEMS_AT_ONCE = 100_000
_PASSAGE_WORDS = 128
_BLOCK = 64
#: Words of documents, and passages, that are searched together.
_WORDS = 200_000
_PASSAGES = 1_000
_K1, _B = 1.2, 0.75


class ItemIndex:
    """BM25 postings of benchmark items, each item's weights divided by the score of its own text."""

    def __init__(self, items: list[tuple[int, str, str]]):
        words = WordHashes()
        self.items = []
        for item, question, answer in items:
            parts = [words.of(question), words.of(answer)]
            if sum(map(len, parts)) >= SHINGLE_WORDS:
                self.items.append((item, *parts))
        texts = [np.concatenate(parts) for _, *parts in self.items]
        self.passage = max([_PASSAGE_WORDS, *(2 * len(t) for t in texts)])
        mean = np.mean([len(t) for t in texts]) if texts else 1
        counted = [np.unique(t, return_counts=True) for t in texts]
        flat = np.concatenate([t for t, _ in counted]) if texts else np.empty(0, np.uint64)
        self.terms, at, frequency = np.unique(flat, return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(texts)), [len(t) for t, _ in counted])
        count = np.concatenate([c for _, c in counted]) if texts else np.empty(0)
        size = np.array([len(t) for t in texts])[owner] if texts else np.empty(0)
        idf = np.log1p((len(texts) - frequency + 0.5) / (frequency + 0.5))[at]
        weight = idf * count * (_K1 + 1) / (count + _K1 * (1 - _B + _B * size / mean))
        weight = weight / np.bincount(owner, weight, len(texts))[owner]
        order = np.lexsort((owner, at))
        self.owner, self.weight, term = owner[order], weight[order], at[order]
        most = np.zeros(len(self.terms) + 1)
        np.maximum.at(most, term, self.weight)
        self.most = most  # the last one is of no term
        # Postings of one term and one block of items, with their largest weight.
        block = self.owner // _BLOCK
        first = np.append(True, (np.diff(term) != 0) | (np.diff(block) != 0))[: len(term)]
        self.run = np.append(np.flatnonzero(first), len(term))
        self.run_block = block[self.run[:-1]]
        self.run_most = np.maximum.reduceat(self.weight, self.run[:-1]) if len(term) else np.empty(0)
        self.term_runs = np.searchsorted(term[self.run[:-1]], np.arange(len(self.terms) + 1))

    def search(self, passage: np.ndarray, term: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passages and the items that score at least ``least`` in them, by block-max WAND.

        Takes the distinct terms of each passage, as pairs. The largest weights
        of a passage's terms in a block bound the score of all its items, and
        only blocks whose bound reaches ``least`` are opened.
        """
        at, run = _ranges(self.term_runs[term], self.term_runs[term + 1])
        blocks = -(-len(self.items) // _BLOCK)
        pair = passage[at] * blocks + self.run_block[run]
        reached = np.bincount(pair, self.run_most[run]) >= least - 1e-9
        run, pair = run[reached[pair]], pair[reached[pair]]
        at, posting = _ranges(self.run[run], self.run[run + 1])
        opened = np.flatnonzero(reached)
        place = (np.cumsum(reached) - 1)[pair][at] * _BLOCK + self.owner[posting] % _BLOCK
        score = np.bincount(place, self.weight[posting], len(opened) * _BLOCK)
        found = np.flatnonzero(score >= least)
        pair = opened[found // _BLOCK]
        return pair // blocks, pair % blocks * _BLOCK + found % _BLOCK, score[found]

    def leaks(self, texts: list[np.ndarray], least: float) -> Iterator[tuple[int, int, float, float, float]]:
        """Items found in documents: document, item, best score of a passage, and the shares of question and answer found."""
        size = np.array([len(t) for t in texts], np.int64)
        words = np.concatenate([*texts, np.empty(0, np.uint64)])
        term = np.searchsorted(self.terms, words)
        term[np.append(self.terms, 0)[term] != words] = len(self.terms)
        bound = np.append(0.0, np.cumsum(self.most[term]))
        # Passages overlap by half; each document has one at least.
        half = self.passage // 2
        doc, step = _ranges(np.zeros(len(size), np.int64), np.maximum(1, -(-(size - half) // half)))
        start = (np.cumsum(size) - size)[doc] + step * half
        end = np.minimum(start + self.passage, np.cumsum(size)[doc])
        best: dict[tuple[int, int], float] = {}
        some = np.flatnonzero(bound[end] - bound[start] >= least - 1e-9)
        for low in range(0, len(some), _PASSAGES):
            asked = some[low : low + _PASSAGES]
            at, word = _ranges(start[asked], end[asked])
            pairs = np.unique(at * (len(self.terms) + 1) + term[word])
            passage, known = np.divmod(pairs, len(self.terms) + 1)
            passage, known = passage[known < len(self.terms)], known[known < len(self.terms)]
            possible = np.bincount(passage, self.most[known], len(asked)) >= least - 1e-9
            passage, known = passage[possible[passage]], known[possible[passage]]
            for p, item, score in zip(*self.search(passage, known, least), strict=True):
                key = int(doc[asked[p]]), int(item)
                best[key] = max(float(score), best.get(key, 0))
        for (i, item), score in sorted(best.items()):
            name, question, answer = self.items[item]
            shares = [found_share(part, texts[i]) for part in (question, answer)]
            if min(shares) >= SIMILARITY:
                yield i, name, score, *shares


def _ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start up to its end, after the index of their range."""
    n = end - start
    at = np.repeat(np.arange(len(n)), n)
    return at, np.arange(len(at)) - np.repeat(np.cumsum(n) - n - start, n)


def found_share(part: np.ndarray, words: np.ndarray) -> float:
    """Share of a text's five-word runs that a document holds; a shorter text is one run."""
    size = min(SHINGLE_WORDS, len(part))
    if not size:
        return 1.0
    return float(np.isin(shingles(part, size), shingles(words, size)).mean()) if len(words) >= size else 0.0


def _items(benchmark: DataFrame) -> DataFrame:
    """Question and answer of each item; an item given as one text has its last sentence as the answer."""
    text = F.coalesce(F.col("text"), F.lit(""))
    answer = F.regexp_extract(text, r"([^.!?\n]*[.!?\s]*)$", 1)
    whole = F.expr("substring(coalesce(text, ''), 1, char_length(coalesce(text, '')) - char_length(answer))")
    return benchmark.select("item_id", "text").withColumn("answer", answer).select("item_id", whole.alias("question"), "answer")


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = MIN_SCORE) -> DataFrame:
    """Benchmark items found in documents, one row per document and item.

    Takes ``doc_id`` and ``text``, and the benchmark's ``item_id`` and
    ``text``; other columns are ignored. Returns doc_id, text_key, item_id, the
    best passage's score as a share of the item's own, and the shares of
    question and answer found. Null and empty texts hold no item. Items of
    fewer than five words are too common to look for. The index is sent to the
    executors in parts of 100,000 items, each of which reads all documents.
    """
    items = _items(benchmark).distinct()
    parts = max(1, -(-items.count() // _ITEMS_AT_ONCE))
    texts = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)) == part).collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows]))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            words = WordHashes()
            for batch in batches:
                rows = []
                held: list[np.ndarray] = []
                for i, found in enumerate(words.each(t.as_py() for t in batch.column("text"))):
                    held.append(found)
                    if i + 1 == batch.num_rows or sum(map(len, held)) >= _WORDS:
                        first = i + 1 - len(held)
                        rows += [(first + at, *leak) for at, *leak in index.value.leaks(held, least)]
                        held = []
                if rows:
                    at, item, *shares = zip(*rows, strict=True)
                    columns = [batch.column(c).take(pa.array(at)) for c in ("doc_id", "text_key")]
                    columns += [pa.array(item, pa.int64()), *(pa.array(s, pa.float64()) for s in shares)]
                    yield pa.record_batch(columns, names=["doc_id", "text_key", "item_id", "score", "question_share", "answer_share"])

        schema = "doc_id long, text_key long, item_id long, score double, question_share double, answer_share double"
        one = texts.mapInArrow(search, schema)
        found = one if found is None else found.union(one)
    return found
