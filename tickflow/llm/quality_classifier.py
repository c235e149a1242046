"""Quality of texts by a linear model over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm import linear
from tickflow.llm.texts import in_short_batches, raw_texts, small_batches

#: Most labelled documents the model learns from.
MOST_LABELLED = 8000


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> np.ndarray:
    """Weights learnt from ``docs`` (doc_id, text) with ``labels`` (doc_id, quality 0 or 1).

    At most ``most`` labelled documents are used. Without any, all weights are 0
    and every score is a half.
    """

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        weights = linear.Model().fit(linear.examples(table), np.empty((len(table), 0)), table.column("quality").to_pylist())
        return pa.table({"weights": [weights.tobytes()]})

    sample = linear.training_sample(docs, labels.select("doc_id", "quality"), linear.style_features, most)
    row = sample.groupBy().applyInArrow(fit, "weights binary").first()
    return np.frombuffer(row[0], np.float32) if row else np.zeros((1 << linear.BITS) + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, higher for better texts; replaces one of that name.

    Null text counts as empty and gets the score of a text without words.
    """
    docs = in_short_batches(docs.drop("score"))
    names = docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = [linear.score(weights, linear.style_features(text)) for text in raw_texts(batch)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*names, "score"])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(run, f"{kinds}, score double")
