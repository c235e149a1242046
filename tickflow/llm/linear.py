"""Hashed word features and logistic regression by FTRL-proximal updates.

A text is the set of its hashed features, so a score is the sum of a few hundred
weights. FTRL (McMahan et al., 2013) gives each weight a learning rate of its
own and leaves those without evidence at zero.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.texts import Memo, in_short_batches, raw_texts, small_batches, windows, word_hashes

BITS = 20


def _shape(word: bytes) -> bytes:
    """A word with its runs of letters and digits written as one character each."""
    word = re.sub(rb"[0-9]+", b"9", word)
    word = re.sub(rb"[A-Z]?[a-z\x80-\xff]+", b"a", word)
    return re.sub(rb"[A-Z]+", b"A", word)


def _hashed(seed: int, make) -> Memo:
    return Memo(lambda word: xxhash.xxh3_64_intdigest(make(word), seed))


SHAPES = _hashed(1, _shape)
#: Starts of words, for inflected forms.
STARTS = [_hashed(2, lambda word: word.lower()[:4]), _hashed(3, lambda word: word.lower()[:6])]
BARE = _hashed(4, lambda word: re.sub(rb"[^a-z0-9\x80-\xff]", b"", word.lower()))


def style_features(text: bytes) -> np.ndarray:
    """Single words, word pairs, and the same for word shapes."""
    words = text.split()
    hashes, shapes = word_hashes(words), np.fromiter(map(SHAPES.__getitem__, words), np.uint64, len(words))
    return _numbers([hashes, windows(hashes, 2), shapes, windows(shapes, 2)])


def topic_features(text: bytes) -> np.ndarray:
    """Single words without punctuation, and their starts."""
    distinct = {*text.split()}
    return _numbers([np.fromiter(map(memo.__getitem__, distinct), np.uint64, len(distinct)) for memo in (BARE, *STARTS)])


def _numbers(hashes: list[np.ndarray]) -> np.ndarray:
    return np.unique(np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int32)


def probability(score: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(score, -35, 35)))


class Model:
    """Weights of hashed features, of a few further values, and a constant."""

    def __init__(self, further: int = 0, rate: float = 0.5, l1: float = 1.0, l2: float = 1.0):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.own = (1 << BITS) + np.arange(further + 1)
        self.z, self.n = np.zeros((1 << BITS) + further + 1), np.zeros((1 << BITS) + further + 1)

    def _weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.z[at]
        kept = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -kept / ((1 + np.sqrt(self.n[at])) / self.rate + self.l2)

    def fit(self, texts: Sequence[np.ndarray], further: np.ndarray, labels: Sequence[int], turns: int = 4) -> np.ndarray:
        """Learns from examples in a mixed order; returns the weights."""
        order = np.random.default_rng(0).permutation(len(texts))
        for k in np.tile(order, turns).tolist():
            at, x = np.concatenate([texts[k], self.own]), np.ones(len(texts[k]) + len(self.own))
            x[len(texts[k]):-1] = further[k]
            weights = self._weights(at)
            slope = (probability(weights @ x) - labels[k]) * x
            n = self.n[at]
            self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / self.rate * weights
            self.n[at] = n + slope * slope
        return self._weights(slice(None)).astype(np.float32)


def score(weights: np.ndarray, text: np.ndarray, further: Sequence[float] = ()) -> float:
    """Probability of label 1."""
    total = weights[text].sum(dtype=np.float64) + weights[-1]
    return float(probability(total + sum(w * x for w, x in zip(weights[1 << BITS:-1].tolist(), further, strict=True))))


def training_sample(docs: DataFrame, labels: DataFrame, features, most: int) -> DataFrame:
    """Features and labels of at most ``most`` labelled documents, chosen by a hash of doc_id.

    ``labels`` has doc_id and label columns, of which none may be null. If an id is
    labelled repeatedly, its greatest labels count.
    """
    names = [name for name in labels.columns if name != "doc_id"]
    chosen = labels.dropna().groupBy("doc_id").agg(*(F.max(name).cast("int").alias(name) for name in names)).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(most)
    kinds = ", ".join(f"`{name}` int" for name in names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [features(text).tobytes() for text in raw_texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(batch.column(name) for name in names), pa.array(found, pa.binary())],
                                             names=["doc_id", *names, "features"])

    return in_short_batches(docs).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", *names).mapInArrow(
        run, f"doc_id long, {kinds}, features binary")


def examples(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(x, np.int32) for x in table.column("features").to_pylist()]
