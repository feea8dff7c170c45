"""Logistic regression over hashed features, trained with follow-the-regularised-leader updates.

Every coordinate keeps its own learning rate and a threshold under which its
weight is exactly zero, so most of the hashed space stays empty. Parts of
the training rows are learned side by side. Spark averages their weights, so
one weight per hashed index reaches the driver however many parts there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Features:
    """Feature occurrences of ``texts`` texts: the text, the hashed index and the value of each."""

    text: np.ndarray
    index: np.ndarray
    value: np.ndarray
    texts: int


def in_text_order(f: Features) -> Features:
    order = np.argsort(f.text, kind="stable")
    return Features(f.text[order], f.index[order], f.value[order], f.texts)


# Turns a column of texts into the features of consecutive runs of them.
Extract = Callable[[pa.Array], Iterator[Features]]

# Features that a task holds at a time; it goes over these rows ``epochs`` times before it reads on.
HELD_FEATURES = 8_000_000


@dataclass
class HashedLogit:
    """A model trained on ``rows`` texts: ``weights`` by hashed index, the last one being the intercept."""

    weights: np.ndarray
    extract: Extract
    presence: bool
    rows: int

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Probability of label 1 for each text; the intercept alone for a text without features."""
        margins = []
        for f in self.extract(texts):
            weight = self.weights[f.index]
            text, index, value = f.text, f.index, f.value
            if self.presence:
                live = np.flatnonzero(weight)
                pairs = np.unique(text[live].astype(np.int64) * len(self.weights) + index[live])
                text, index = np.divmod(pairs, len(self.weights))
                weight, value = self.weights[index], 1.0
            margins.append(self.weights[-1] + np.bincount(text, weight * value, f.texts))
        margin = np.clip(np.concatenate(margins or [np.zeros(0)]), -500, 500)
        return pa.array(1 / (1 + np.exp(-margin)), pa.float64())

    def score(self, text: Column) -> Column:
        """The probability of label 1 as a column; a null text scores like an empty one."""
        model = self

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            return model.probabilities(texts)

        return probability(text)


def train(texts: DataFrame, extract: Extract, dimensions: int, *, presence: bool = False,
          epochs: int = 3, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.5, l2: float = 1e-3) -> HashedLogit:
    """Fit a model on all of ``texts(text, label)``, each partition being a part learned by itself.

    ``presence`` counts a feature once per text however often it occurs. No
    texts give a model that scores every text 0.5.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        z, n = np.zeros(dimensions + 1), np.zeros(dimensions + 1)
        threshold = np.full(dimensions + 1, l1)
        threshold[-1] = 0
        order = np.random.default_rng(0)

        def weight(at):
            return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - threshold[at], 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

        def go_over(rows):
            for _ in range(epochs):
                for k in order.permutation(len(rows)):
                    index, value, label = rows[k]
                    w = weight(index)
                    gradient = (1 / (1 + np.exp(-np.clip(w @ value, -50, 50))) - label) * value
                    z[index] += gradient - (np.sqrt(n[index] + gradient**2) - np.sqrt(n[index])) / alpha * w
                    n[index] += gradient**2

        rows, held, seen = [], 0, 0
        for batch in batches:
            labels, done = batch.column("label").to_numpy(zero_copy_only=False), 0
            for f in map(in_text_order, extract(batch.column("text"))):
                cuts = np.searchsorted(f.text, np.arange(f.texts + 1))
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    index, first, count = np.unique(f.index[a:b], return_index=True, return_counts=True)
                    value = np.ones(len(index)) if presence else f.value[a:b][first] * count
                    rows.append((np.append(index, dimensions), np.append(value, 1.0), labels[done + i]))
                    held += len(index) + 1
                done += f.texts
                if held > HELD_FEATURES:
                    go_over(rows)
                    rows, held, seen = [], 0, seen + len(rows)
        go_over(rows)
        seen += len(rows)
        learned = weight(np.arange(dimensions + 1))
        # The index after the intercept's carries the number of rows.
        at = np.flatnonzero(learned)
        yield pa.RecordBatch.from_pydict({"index": np.append(at, dimensions + 1), "weight": np.append(learned[at] * seen, float(seen))})

    learned = texts.mapInArrow(learn, "index long, weight double").groupBy("index").agg(F.sum("weight").alias("weight")).toArrow()
    weights = np.zeros(dimensions + 2)
    weights[learned["index"].to_numpy()] = learned["weight"].to_numpy()
    rows = int(weights[-1])
    return HashedLogit((weights[:-1] / max(1, rows)).astype(np.float32), extract, presence, rows)
