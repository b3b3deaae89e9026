"""Score texts with a small causal self-attention model over subword ids.

Each word is predicted in two steps: its class by attention over the subwords
before it, and the word within its class by corpus counts. Words share a class
if their first subwords do. A model without any training gives exactly the word
frequencies of the corpus. All tasks train copies of one model on the documents
that they read, and the copies are averaged. Counts and training cover every
training document.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.common import checkpointed
from logsieve.llm.subwords import SubwordEncoder, read_tokenizer
from logsieve.sources.fs import RunTables

_SIZE, _CLASSES, _SPAN = 16, 256, 32
_FREQUENT = 500_000
_CACHE_ENTRIES = 200_000
_CHUNK = 1 << 12
_END = -1  # key of the end token among word keys
_NONE = np.empty(0, np.int64)
_BACK = np.arange(_SPAN)[:, None] + _SPAN - np.arange(2 * _SPAN)  # from each place of a block to what it sees
_OTHER_SPACE = re.compile(r"[^\S ]")


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


class AttentionModel:
    """One attention layer over subword embeddings that predicts the class of the next token."""

    def __init__(self, vocabulary: int, share: np.ndarray | None = None, seed: int = 1):
        rng = np.random.default_rng(seed)
        small = {"e": (vocabulary, _SIZE), "q": (_SIZE, _SIZE), "k": (_SIZE, _SIZE), "v": (_SIZE, _SIZE), "p": (_SIZE, _SIZE), "o": (_SIZE, _CLASSES)}
        self.w = {name: rng.normal(0, 0.3, shape).astype(np.float32) for name, shape in small.items()}
        self.w |= {"r": np.zeros(2 * _SPAN, np.float32), "b": np.zeros(_CLASSES, np.float32)}
        if share is not None:  # start from the classes' shares of the corpus
            self.w["o"] *= 0
            self.w["b"] += np.log(share)
        self.pace = {name: np.full(w.shape, 1e-2, np.float32) for name, w in self.w.items()}

    @staticmethod
    def blocks(ids: np.ndarray, doc: np.ndarray, asked: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """Places ``asked`` (all if not given) by block, each block seeing itself and the one before it.

        Returns the places, which of them are real, their turns within the block, and, for blocks that see
        several documents, the block and what each place may see.
        """
        at = np.arange(len(ids)) if asked is None else np.flatnonzero(asked)
        size = np.bincount(at // _SPAN, minlength=-(-len(ids) // _SPAN))
        valid = np.arange(max(size.max(), 1)) < size[:, None]
        ask = np.repeat(np.arange(len(size))[:, None] * _SPAN, valid.shape[1], axis=1)
        ask[valid] = at
        seen = _windows(doc[:, None], -1)[:, 0]
        mixed = np.flatnonzero((seen != seen[:, :1]).any(axis=1))
        return ask, valid, ask % _SPAN, mixed, doc[ask[mixed]][:, :, None] == seen[mixed][:, None, :]

    def _attend(self, ids: np.ndarray, ask: np.ndarray, turn: np.ndarray, mixed: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.w
        x = w["e"][ids]
        q = (x @ (w["q"] / np.float32(_SIZE**0.5)))[ask]
        # A column of ones beside the values sums up the weights.
        k, v = _windows(x @ w["k"]), _windows(np.append(x @ w["v"], np.ones((len(x), 1), x.dtype), axis=1))
        weight = q @ k
        weight += np.where(_BACK >= 0, w["r"][_BACK], np.float32(-1e9))[turn]
        weight[mixed] = np.where(mask, weight[mixed], np.float32(-1e9))
        weight -= weight.max(axis=2, keepdims=True)
        np.exp(weight, out=weight)
        read = weight @ v.transpose(0, 2, 1)
        total = read[:, :, -1:]
        read = read[:, :, :-1] / total
        return x, q, k, v, weight, total, read, read + (x @ w["p"])[ask]

    def _classes(self, h: np.ndarray) -> np.ndarray:
        out = h @ self.w["o"]
        out += self.w["b"]
        out -= out.max(axis=1, keepdims=True)
        return out

    def next_class(self, ids: np.ndarray, doc: np.ndarray, target: np.ndarray, asked: np.ndarray | None = None) -> np.ndarray:
        """log10 probability of the class that follows each position ``asked`` (all if not given), each scored once."""
        found = [np.empty(0)]
        for part, new in _parts(len(ids), asked, 128):
            ask, valid, *seen = self.blocks(ids[part], doc[part], new)
            out = self._classes(self._attend(ids[part], ask, *seen)[-1][valid])
            chosen = out[np.arange(len(out)), target[part][ask[valid]]]
            found.append((chosen - np.log(np.exp(out, out=out) @ np.ones(_CLASSES, out.dtype))) / np.log(10))
        return np.concatenate(found)

    def train(self, ids: np.ndarray, doc: np.ndarray, target: np.ndarray, every: int = 1, speed: float = 0.2, asked: np.ndarray | None = None) -> None:
        """One adaptive gradient step per group of blocks, learning from the positions ``asked`` (all if not given) of one block in ``every``."""
        if every > 1:
            chosen = np.arange(len(ids)) // _SPAN % every == 0
            asked = chosen if asked is None else asked & chosen
        for part, new in _parts(len(ids), asked):
            if new.any():
                self._step(*self._slopes(ids[part], target[part], *self.blocks(ids[part], doc[part], new)), speed)

    def gradients(self, ids: np.ndarray, target: np.ndarray, *blocks: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of all weights."""
        g, rows = self._slopes(ids, target, *blocks)
        some, g["e"] = g["e"], np.zeros_like(self.w["e"])
        g["e"][rows] = some
        return g

    def _slopes(self, ids: np.ndarray, target: np.ndarray, ask: np.ndarray, valid: np.ndarray, *seen: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Slopes of the weights, of the embeddings only for the subwords that occur, which are returned too."""
        w, turn = self.w, seen[0]
        x, q, k, v, weight, total, read, h = self._attend(ids, ask, *seen)
        learned, at = h[valid], ask[valid]
        out = self._classes(learned)
        np.exp(out, out=out)
        share = np.float32(1 / max(len(out), 1))
        out *= (share / (out @ np.ones(_CLASSES, out.dtype)))[:, None]
        out[np.arange(len(out)), target[at]] -= share
        dh = np.zeros_like(h)
        dh[valid] = out @ w["o"].T
        # The weights are not divided by their totals, so the slopes are.
        dread = np.append(dh, -(dh * read).sum(axis=2, keepdims=True), axis=2) / total
        ds = dread @ v
        ds *= weight
        dq = np.zeros_like(x)
        dq[at] = (ds @ k.transpose(0, 2, 1))[valid] / np.float32(_SIZE**0.5)
        dp = np.zeros_like(x)
        dp[at] = dh[valid]
        dk = _unwindowed(ds.transpose(0, 2, 1) @ q, len(x))
        dv = _unwindowed(weight.transpose(0, 2, 1) @ dread[:, :, :-1], len(x))
        by_turn = (np.arange(_SPAN)[:, None] == turn.ravel()).astype(x.dtype) @ ds.reshape(-1, 2 * _SPAN)
        g = {"o": learned.T @ out, "b": out.sum(axis=0), "q": x.T @ dq, "p": x.T @ dp, "k": x.T @ dk, "v": x.T @ dv}
        past = _BACK >= 0
        g["r"] = np.bincount(_BACK[past], by_turn[past], 2 * _SPAN).astype(x.dtype)
        dx = dq @ w["q"].T + dp @ w["p"].T + dk @ w["k"].T + dv @ w["v"].T
        order = np.argsort(ids, kind="stable")
        first = np.flatnonzero(np.diff(ids[order], prepend=-1))
        g["e"] = np.add.reduceat(dx[order], first, axis=0)
        return g, ids[order[first]]

    def _step(self, g: dict[str, np.ndarray], rows: np.ndarray, speed: float) -> None:
        """Move the weights; the slopes of the embeddings are those of ``rows``."""
        for name, slope in g.items():
            at = rows if name == "e" else slice(None)
            pace = self.pace[name][at] + slope**2
            self.pace[name][at] = pace
            self.w[name][at] -= speed * slope / np.sqrt(pace)


def _parts(n: int, asked: np.ndarray | None, blocks: int = 32) -> Iterator[tuple[slice, np.ndarray]]:
    """Groups of ``blocks`` blocks, each led by the block before it, and which of their places to predict from."""
    for at in range(0, n, blocks * _SPAN):
        part = slice(max(at - _SPAN, 0), min(at + blocks * _SPAN, n))
        new = np.ones(part.stop - part.start, bool) if asked is None else asked[part].copy()
        new[: at - part.start] = False
        yield part, new


def _windows(rows: np.ndarray, fill: int = 0) -> np.ndarray:
    """What each block sees of ``rows``, itself and the block before it: (blocks, columns, places), without copies."""
    padded = np.full((_SPAN * (1 - (-len(rows) // _SPAN)), rows.shape[1]), fill, rows.dtype)
    padded[_SPAN : _SPAN + len(rows)] = rows
    return np.lib.stride_tricks.sliding_window_view(padded, 2 * _SPAN, axis=0)[::_SPAN]


def _unwindowed(slopes: np.ndarray, n: int) -> np.ndarray:
    """Sums by row of what the windows of all blocks, (blocks, places, columns), hold for it."""
    own = slopes[:, _SPAN:].copy()
    own[:-1] += slopes[1:, :_SPAN]
    return own.reshape(-1, slopes.shape[2])[:n]


class Words(dict):
    """Word -> its number in tables of keys, subwords and counts, which fill themselves; number 0 is the end token."""

    def __init__(self, encoder: SubwordEncoder, key_of: np.ndarray, n_of: np.ndarray):
        self.encoder, self.key_of, self.n_of = encoder, key_of, n_of
        self.end = encoder.size - 1
        self.starts = np.zeros(encoder.size, bool)
        self.starts[[i for token, i in encoder.full._mergeable_ranks.items() if token[:1] == b" "]] = True
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.new: list[bytes] = []
        self.key, self.n, self.begin, self.subwords = array("q"), array("q"), array("q", [0]), array("q")
        self._add([_END], [1], [self.end])

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        self.new.append(word)
        return number

    @property
    def full(self) -> bool:
        return len(self) >= _CACHE_ENTRIES or len(self.subwords) >= 8 * _CACHE_ENTRIES

    def _add(self, keys: list[int], sizes: np.ndarray | list[int], subwords: np.ndarray | list[int]) -> None:
        key = np.array(keys, np.int64)
        at = np.minimum(np.searchsorted(self.key_of, key), max(len(self.key_of) - 1, 0))
        n = np.where(self.key_of[at] == key, self.n_of[at], 0) if len(self.key_of) else np.zeros_like(key)
        ends = self.begin[-1] + np.cumsum(sizes)
        for held, more in ((self.key, key), (self.n, n), (self.begin, ends), (self.subwords, subwords)):
            held.frombytes(np.asarray(more, np.int64).tobytes())

    def of(self, words: list[bytes]) -> np.ndarray:
        """Numbers of the words of a text and of its end."""
        numbers = np.zeros(len(words) + 1, np.int64)
        numbers[:-1] = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            text = b"".join(b" " + w for w in self.new).decode()
            text = _OTHER_SPACE.sub("_", text)  # so that the first subword of each word, and no other, begins with a space
            found = np.array(self.encoder.plain.encode_ordinary(text), np.int64)
            sizes = np.diff(np.append(np.flatnonzero(self.starts[found]), len(found)))
            self._add([xxhash.xxh64_intdigest(w) >> 1 for w in self.new], sizes, found)
            self.new = []
        return numbers

    def spell(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Subwords of the numbered words in a row, and the places where words begin."""
        begin = np.frombuffer(self.begin, np.int64)
        size = begin[numbers + 1] - begin[numbers]
        first = np.cumsum(size) - size
        place = np.repeat(begin[numbers] - first, size) + np.arange(size.sum())
        return np.frombuffer(self.subwords, np.int64)[place], first


class Scorer:
    """What a task needs to turn texts into subwords, word classes and word counts."""

    def __init__(self, content: str, weight: np.ndarray | None = None, key_of: np.ndarray = _NONE, n_of: np.ndarray = _NONE):
        """``weight``: by first subword, the occurrences of its words in the corpus, each counted once more; ``n_of``: counts of the words with the sorted keys ``key_of``."""
        self.words = Words(SubwordEncoder(content), key_of, n_of)
        if weight is not None:
            # Classes of about equal weight, with subwords of like frequency.
            order = np.argsort(-weight, kind="stable")
            sums = np.cumsum(weight[order]) / max(weight.sum(), 1)
            self.group = np.empty(len(weight), np.int64)
            self.group[order] = np.minimum((sums * _CLASSES).astype(np.int64), _CLASSES - 1)
            share = np.bincount(self.group, weight, _CLASSES) + 1
            self.share = share / share.sum()

    def chunks(self, texts: list[str | None]) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Groups of texts as word numbers, the subwords before and after each place, the text of each place, and whether a word follows it."""
        words, parts, size = [], [], 0
        for at, text in enumerate(texts):
            words.append(self.words.of(words_of(text)))
            parts.append(self.words.spell(words[-1]))
            size += len(parts[-1][0])
            if size >= _CHUNK or at == len(texts) - 1:
                after = np.concatenate([p for p, _ in parts])
                sizes = np.array([len(p) for p, _ in parts])
                doc = np.repeat(np.arange(len(parts)), sizes)
                before = np.append(self.words.end, after[:-1])
                asked = np.zeros(len(after), bool)
                asked[np.concatenate([first for _, first in parts]) + np.repeat(np.cumsum(sizes) - sizes, [len(w) for w in words])] = True
                yield words, before, after, doc, asked
                words, parts, size = [], [], 0
                if self.words.full:
                    self.words.clear()


def score_texts(docs: DataFrame, held_out: str = "held_out", tokenizer: str | None = None) -> DataFrame:
    """Score every whole text, learning only from rows whose ``held_out`` is false.

    Takes ``doc_id``, ``text`` and ``held_out``; other columns are ignored.
    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens, base_score (add-one word frequencies) and score
    (the model), both as log10 probabilities. Both give an unseen word the
    weight of one more occurrence. Null texts count as empty, and repeated rows
    are scored each. Words are counted by 64-bit hashes.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    rows = docs.select(F.col("doc_id").cast("long"), F.col(held_out).alias("held_out"), "text")
    train = rows.where("not held_out").select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Scorer(content.value).words
        tally = np.zeros(0, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                numbers = words.of(words_of(text))
                if len(words) >= len(tally):
                    tally = np.append(tally, np.zeros(2 * len(words) + 1, np.int64))
                np.add.at(tally, numbers, 1)
                if words.full:
                    yield counted(words, tally)
                    words.clear()
                    tally[:] = 0
        if tally.any():
            yield counted(words, tally)

    def counted(words: Words, tally: np.ndarray) -> pa.RecordBatch:
        some = np.flatnonzero(tally)
        first = np.frombuffer(words.subwords, np.int64)[np.frombuffer(words.begin, np.int64)[some]]
        return pa.record_batch([pa.array(c) for c in (np.frombuffer(words.key, np.int64)[some], tally[some], first)], names=["key", "n", "first"])

    with RunTables(spark, "lm") as tables:
        counts = train.mapInArrow(count, "key long, n long, first long").groupBy("key")
        counts = tables.write(counts.agg(F.sum("n").alias("n"), F.min("first").alias("first")))
        weight = np.zeros(SubwordEncoder(content.value).size)
        total = kinds = 0
        by_first = counts.groupBy("first").agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
        for first, n, k in by_first.collect():  # a row per subword at most
            weight[first] = n + k
            total, kinds = total + n, kinds + k
        frequent = counts.orderBy(F.desc("n"), "key").limit(_FREQUENT).select("key", "n").toArrow().sort_by("key")
        known = frequent.column("key").to_numpy(), frequent.column("n").to_numpy()
        shared = spark.sparkContext.broadcast((weight, *known))
        weights = spark.sparkContext.broadcast(_average(train, content, shared))
        unit = np.log10(total + kinds + 1)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weight, key_of, n_of = shared.value
            scorer, model = Scorer(content.value, weight, key_of, n_of), AttentionModel(len(weight))
            model.w = weights.value
            for batch in batches:
                out: list[tuple] = []
                for words, before, after, doc, asked in scorer.chunks(batch.column("text").to_pylist()):
                    numbers = np.concatenate(words)
                    key, n = np.frombuffer(scorer.words.key, np.int64)[numbers], np.frombuffer(scorer.words.n, np.int64)[numbers]
                    group = scorer.group[after]
                    gain = model.next_class(before, doc, group, asked) - np.log10(scorer.share)[group[asked]]
                    known, ends = np.log10(n + 1.0), np.cumsum([len(part) for part in words])
                    for lo, hi in zip([0, *ends[:-1]], ends, strict=True):
                        rare = key[lo:hi][n[lo:hi] == 0]
                        base = known[lo:hi].sum() - (hi - lo) * unit
                        out.append((hi - lo, hi - lo - len(rare), float(base), float(base + gain[lo:hi].sum()), rare))
                if out:
                    kinds_ = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()))
                    columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds_, strict=True)]
                    yield pa.record_batch([batch.column("doc_id"), batch.column("held_out"), *columns], names=names)

        names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"]
        schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>"
        scored = tables.write(rows.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()))
        # Words outside the broadcast table get their counts by a join.
        rare = scored.select("row", F.explode("rare").alias("key")).join(counts, "key")
        rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
        more, gain = F.coalesce("more", F.lit(0)), F.coalesce("gain", F.lit(0.0))
        return checkpointed(scored.join(rare, "row", "left").select(
            "doc_id", "held_out", "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base_score") + gain).alias("base_score"), (F.col("score") + gain).alias("score"),
        ))


def _average(train: DataFrame, content, shared) -> dict[str, np.ndarray]:
    """Train one copy of the model per task and average the copies by the text they saw."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, seen = Scorer(content.value, shared.value[0]), 0
        model = AttentionModel(len(scorer.group), scorer.share)
        for batch in batches:
            for _, before, after, doc, asked in scorer.chunks(batch.column("text").to_pylist()):
                model.train(before, doc, scorer.group[after], asked=asked)
                seen += len(after)
        if seen:
            flat = [(name, i, part.tobytes()) for name, w in model.w.items() for i, part in enumerate(np.array_split(w.ravel(), 16))]
            name, part, value = zip(*flat, strict=True)
            yield pa.record_batch([pa.array(name), pa.array(part, pa.int32()), pa.array([float(seen)] * len(part)), pa.array(value)], names=["name", "part", "seen", "value"])

    def mean(key: tuple, table: pa.Table) -> pa.Table:
        seen = table.column("seen").to_numpy()
        whole = sum(s * np.frombuffer(v.as_py(), np.float32) for s, v in zip(seen / seen.sum(), table.column("value"), strict=True))
        return pa.table({"name": [key[0].as_py()], "part": pa.array([key[1].as_py()], pa.int32()), "value": [whole.astype(np.float32).tobytes()]})

    copies = train.mapInArrow(fit, "name string, part int, seen double, value binary")
    found = copies.groupBy("name", "part").applyInArrow(mean, "name string, part int, value binary").collect()  # one model
    w = AttentionModel(len(shared.value[0])).w  # kept only where there is nothing to learn from
    for name in {r.name for r in found}:
        parts = sorted((r.part, r.value) for r in found if r.name == name)
        w[name] = np.frombuffer(b"".join(v for _, v in parts), np.float32).reshape(w[name].shape)
    return w
