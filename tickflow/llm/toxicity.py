"""Toxicity categories by a chain of linear classifiers.

Categories are predicted in order, and each model also sees the probabilities of
the categories before it. In training these come from models that haven't seen
the document (out of fold), so that a later model learns how far to trust them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm import linear
from tickflow.llm.texts import in_short_batches, raw_texts, small_batches

MOST_LABELLED = 8000
FOLDS = 4


def fit_chain(texts: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
    """Weights for each column of ``labels``, in order."""
    fold, earlier, chain = np.arange(len(texts)) % FOLDS, np.empty((len(texts), 0)), []
    for column, own in enumerate(labels.T.tolist()):
        chain.append(linear.Model(column).fit(texts, earlier, own))
        if column + 1 == labels.shape[1]:
            break
        unseen = np.zeros(len(texts))
        for k in range(FOLDS):
            rest = np.flatnonzero(fold != k)
            weights = linear.Model(column).fit([texts[x] for x in rest], earlier[rest], [own[x] for x in rest])
            for x in np.flatnonzero(fold == k).tolist():
                unseen[x] = linear.score(weights, texts[x], earlier[x].tolist())
        earlier = np.column_stack([earlier, unseen])
    return chain


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> dict[str, np.ndarray]:
    """Weights by category, from ``docs`` (doc_id, text) and ``labels`` (doc_id and a 0/1 column for each category).

    At most ``most`` labelled documents are used. Without any, all weights are 0.
    """
    names = [name for name in labels.columns if name != "doc_id"]

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        marks = np.column_stack([table.column(name).to_numpy() for name in names])
        return pa.table({"chain": [pickle.dumps(fit_chain(linear.examples(table), marks))]})

    sample = linear.training_sample(docs, labels, linear.topic_features, most)
    row = sample.groupBy().applyInArrow(fit, "chain binary").first()
    chain = pickle.loads(row[0]) if row else [np.zeros((1 << linear.BITS) + k + 1, np.float32) for k in range(len(names))]
    return dict(zip(names, chain, strict=True))


def score(docs: DataFrame, chain: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, a probability for each category) of every row; null text counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for text in raw_texts(batch):
                found, features = [], linear.topic_features(text)
                for weights in chain.values():
                    found.append(linear.score(weights, features, found))
                rows.append(found)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.float64()) for x in zip(*rows, strict=True))],
                                             names=["doc_id", *chain])

    return in_short_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ", ".join(["doc_id long", *(f"`{name}` double" for name in chain)]))
