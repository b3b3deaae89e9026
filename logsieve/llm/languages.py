"""Label the words of a text with their language by a linear-chain conditional random field.

Words are scored by their beginnings and endings, letter n-grams and the word
itself; transitions between languages are learned with them. Forward-backward
gives every word's probability of each language in its context, also in texts
that switch languages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
SAMPLE_TEXTS = 500  # labelled texts per language that the field is fitted on
_WORD = re.compile(r"[^\W\d_]{1,22}")  # a longer run of letters, as in scripts without spaces, is read as several words
_FEATURES = 1 << 17
_LETTERS = 24  # of a word with a mark on either side
_CORE, _CONTEXT = 128, 16
_CHAINS = 256  # read at once
_CACHE_ENTRIES = 200_000


def word_features(words: list[str]) -> np.ndarray:
    """Feature numbers of each word: n-grams of 1 to 3 letters, affixes of 2 and 3, and the word; 0 is none."""
    marked = np.array([f"<{w}>" for w in words], f"<U{_LETTERS}")
    letters = marked.view(np.uint32).reshape(len(words), _LETTERS).astype(np.uint64)
    size = (letters > 0).sum(axis=1)
    step = np.uint64(0x100000001B3)
    ends = np.array([f"{w[-3:]:>3}" for w in words], "<U3").view(np.uint32).reshape(-1, 3).astype(np.uint64)
    out = []
    gram = np.zeros_like(letters)
    for n in range(1, 4):
        gram = gram[:, : _LETTERS - n + 1] * step + letters[:, n - 1 :]
        out.append(np.where(np.arange(gram.shape[1]) + n <= size[:, None], gram * np.uint64(2 * n + 1), 0))
    whole = np.zeros(len(words), np.uint64)
    for column in letters.T:
        whole = (whole ^ column) * step
    pairs = [letters[:, 1] * step + letters[:, 2], (letters[:, 1] * step + letters[:, 2]) * step + letters[:, 3]]
    pairs += [ends[:, 1] * step + ends[:, 2], (ends[:, 0] * step + ends[:, 1]) * step + ends[:, 2], whole]
    out += [(p * np.uint64(2 * i + 101))[:, None] for i, p in enumerate(pairs)]
    ids = np.concatenate(out, axis=1)
    mixed = (ids * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
    return np.where(ids > 0, mixed % np.uint64(_FEATURES - 1) + np.uint64(1), 0).astype(np.int32)


def _passes(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, ...]:
    """Forward and backward pass over equally long chains, with the words' own weights and those of the moves."""
    length = scores.shape[1]
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    go = np.exp(moves - moves.max())
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        step = (ahead[:, t - 1] @ go) * local[:, t]
        ahead[:, t] = step / step.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        step = (back[:, t + 1] * local[:, t + 1]) @ go.T
        back[:, t] = step / step.sum(axis=1, keepdims=True)
    return ahead, back, local, go


def word_shares(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability of each language for every word of equally long chains: (chains, words, languages)."""
    ahead, back, *_ = _passes(scores, moves)
    ahead *= back
    return ahead / ahead.sum(axis=2, keepdims=True)


def marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities as in ``word_shares``, and the expected moves."""
    ahead, back, local, go = _passes(scores, moves)
    found = ahead * back
    pair = np.einsum("cti,ctj->ctij", ahead[:, :-1], back[:, 1:] * local[:, 1:]) * go
    pair /= pair.sum(axis=(2, 3), keepdims=True)
    return found / found.sum(axis=2, keepdims=True), pair.sum(axis=(0, 1))


class LanguageField:
    """Feature weights and transitions, fitted on labelled texts."""

    def __init__(self, texts: list[tuple[str, str]], rounds: int = 6, length: int = 40, seed: int = 0):
        self.languages = sorted({lang for _, lang in texts})
        n = len(self.languages)
        self.weights = np.zeros((_FEATURES, n), np.float32)
        self.moves = np.zeros((n, n), np.float32)
        words = [(_WORD.findall(text.lower()), self.languages.index(lang)) for text, lang in texts]
        flat = [w for found, _ in words for w in found]
        if not flat:
            return
        label = np.repeat([lang for _, lang in words], [len(found) for found, _ in words])
        flat += flat[: -len(flat) % 10]
        label = np.concatenate([label, label[: len(flat) - len(label)]])
        names, index = np.unique(flat, return_inverse=True)
        features = np.concatenate([word_features(list(names[i : i + 4096])) for i in range(0, len(names), 4096)])
        rng = np.random.default_rng(seed)
        pieces = np.arange(len(flat)).reshape(-1, 10)
        speed, pace = np.full(self.weights.shape, 1e-3, np.float32), np.full(self.moves.shape, 1.0, np.float32)
        for _ in range(rounds):
            # Chains of neighbouring words; in a third of them the language may switch within the chain.
            order = np.arange(len(pieces))
            mixed = rng.random(len(order)) < 1 / 3
            order[mixed] = rng.permutation(order[mixed])
            usable = len(order) // (length // 10) * (length // 10)
            chains = pieces[order[:usable]].reshape(-1, length)
            for part in np.array_split(rng.permutation(chains), max(1, len(chains) // 64)):
                if not len(part):
                    continue
                at, gold = index[part], label[part]
                rows = features[at]
                found, pair = marginals(self.weights[rows].sum(axis=2), self.moves)
                miss = np.eye(n, dtype=np.float32)[gold] - found
                for k in range(n):
                    slope = np.bincount(rows.ravel(), np.repeat(miss[..., k].ravel(), rows.shape[2]), _FEATURES).astype(np.float32)
                    slope[0] = 0
                    speed[:, k] += slope**2
                    self.weights[:, k] += 0.1 * slope / np.sqrt(speed[:, k])
                real = np.bincount((gold[:, :-1] * n + gold[:, 1:]).ravel(), minlength=n * n).reshape(n, n)
                slope = (real - pair).astype(np.float32)
                pace += slope**2
                self.moves += 0.1 * slope / np.sqrt(pace)


class Tagger:
    """Languages of whole texts under a fitted field; scores of known words are kept in a bounded table."""

    def __init__(self, field: LanguageField):
        self.field = field
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(field.languages)), np.float32)

    def _score(self, words: list[str]) -> np.ndarray:
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            if len(self.known) > _CACHE_ENTRIES:
                self.known, self.scores, new = {}, self.scores[:0], list(dict.fromkeys(words))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            parts = [self.field.weights[word_features(new[i : i + 4096])].sum(axis=1) for i in range(0, len(new), 4096)]
            self.scores = np.concatenate([self.scores, *parts])
        return self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """Mean probability of each language over the words of each text; zeros for a text without letters.

        All chains have the same length: 128 words, read with 16 words of context on either side.
        """
        n = len(self.field.languages)
        out = np.zeros((len(texts), n))
        words = [[w for w in _WORD.findall(t.lower()) if w.isalpha() or any(map(str.isalpha, w))] if t else [] for t in texts]
        owner = np.repeat(np.arange(len(texts)), [-(-len(w) // _CORE) for w in words])
        if not len(owner) or not n:
            return out
        sizes = np.array([len(w) for w in words])
        flat = self._score([w for found in words for w in found])
        first = np.repeat(np.cumsum(sizes) - sizes, -(-sizes // _CORE))
        chain = np.arange(len(owner)) - np.searchsorted(owner, owner)
        place = (chain * _CORE)[:, None] + np.arange(-_CONTEXT, _CORE + _CONTEXT)
        inside = (place >= 0) & (place < sizes[owner][:, None])
        for at in range(0, len(owner), _CHAINS):  # whatever the length of the texts
            part = slice(at, at + _CHAINS)
            some = inside[part]
            scores = np.where(some[..., None], flat[np.where(some, first[part, None] + place[part], 0)], 0)
            core = some[:, _CONTEXT:-_CONTEXT, None]
            found = word_shares(scores, self.field.moves)[:, _CONTEXT:-_CONTEXT]
            np.add.at(out, owner[part], (found * core).sum(axis=1))
        return out / np.maximum(sizes, 1)[:, None]


def fit_languages(labelled: DataFrame, texts: int = SAMPLE_TEXTS) -> LanguageField:
    """Fit a field on the whole of at most ``texts`` different labelled texts of each language.

    The number of texts is fixed, so it is fitted on the driver. Texts are drawn
    by their hash. Equal ones count once, so that a text with very many copies
    doesn't fill the sample. Rows without a text or language are left out.
    """
    rows = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("key"))
    # Ample texts pass the limit of their language; few enough to be ranked in one task. The field
    # holds weights for every language, so a table with a row for each is small.
    share = (4.0 * texts + 100) / F.approx_count_distinct("key")
    limits = rows.groupBy("lang").agg((F.least(F.lit(1.0), share) * 2.0**64 - 2.0**63).alias("limit"))
    drawn = rows.join(F.broadcast(limits), "lang").where(F.col("key").cast("double") <= F.col("limit"))
    different = drawn.groupBy("lang", "key").agg(F.min("text").alias("text"))
    order = Window.partitionBy("lang").orderBy("key")
    sample = different.withColumn("at", F.row_number().over(order)).where(F.col("at") <= texts)
    return LanguageField([(r.text, r.lang) for r in sample.orderBy("lang", "at").collect()])


def identify_languages(docs: DataFrame, field: LanguageField) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents, from the whole ``text`` alone.

    ``score`` is the mean probability of the language over the text's words.
    Texts that are null or have no letter get ``und`` and 0. Columns of the
    input stay, except that earlier ones of these two names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(field)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(kept).withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(model.value)
        names = np.array([*model.value.languages, UNKNOWN], object)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                share = tagger.shares(part.column("text").to_pylist())
                share = np.concatenate([share, np.full((len(share), 1), 1e-12)], axis=1)
                best = share.argmax(axis=1)
                score = np.where(best < len(names) - 1, np.clip(share.max(axis=1), 0, 1), 0.0)
                columns = [*part.columns, pa.array(names[best], pa.string()), pa.array(score)]
                yield pa.record_batch(columns, names=[*kept, "lang_pred", "score"])

    return docs.select(kept).mapInArrow(run, schema)
