"""Document quality by a factorisation machine.

The score of a text is a bias, one weight for each of its features (hashed
words and word ends, bins of its structure, its stated size) and a product
of low-rank vectors for every pair of features.  The sum over pairs equals
half of (the square of the sum - the sum of the squares) in each dimension,
so a text is scored in time linear in its features.
"""

from __future__ import annotations

from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.features import (
    BATCH_ROWS, BUCKETS, SAMPLE_ROWS, Adam, Sparse, as_lists, batches, frequent, from_lists, renumbered, scored,
    sigmoid, text_features, training_sample,
)
from tessera.llm.text import slices

RANK = 4
DECAY = 1e-5
STEPS = 200


def _sums(x: Sparse, w: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score without bias, the vectors' sum in each dimension, and the scale of each text.

    A text's features share one value, one over the root of their number.
    """
    scale = 1 / np.sqrt(np.maximum(np.bincount(x.row, minlength=x.rows), 1))
    linear = np.bincount(x.row, w[x.column], minlength=x.rows) * scale
    total = np.stack([np.bincount(x.row, f[x.column], minlength=x.rows) * scale for f in v])
    squares = np.bincount(x.row, np.square(v).sum(axis=0)[x.column], minlength=x.rows) * scale**2
    return linear + (np.square(total).sum(axis=0) - squares) / 2, total, scale


class QualityModel(NamedTuple):
    bias: float
    weights: np.ndarray  # one for each feature bucket
    vectors: np.ndarray  # a row for each dimension

    def probability(self, text: Column, stated: Column) -> Column:
        """Probability from 0 to 1 that a text is good; null texts count as empty."""
        bias, weights, vectors = self

        @F.arrow_udf("double")
        def good(texts: pa.Array, sizes: pa.Array) -> pa.Array:
            def work(part: pa.Array, start: int) -> np.ndarray:
                x = text_features(part, declared=sizes.slice(start, len(part)))
                return sigmoid(bias + _sums(x, weights, vectors)[0])

            return scored(texts, work)

        return good(text, stated)


def fit_machine(x: Sparse, y: np.ndarray) -> QualityModel:
    """Bias, weights and vectors for features ``x`` and labels ``y``."""
    positives = float(y.sum())
    prior = float(np.log((positives + 1) / (len(y) - positives + 1)))
    weights, vectors = np.zeros(BUCKETS, dtype=np.float32), np.zeros((RANK, BUCKETS), dtype=np.float32)
    if not 0 < positives < len(y):
        return QualityModel(prior, weights, vectors)
    bucket, place = frequent(np.bincount(x.column, minlength=BUCKETS))
    w, bias = np.zeros(len(bucket)), np.array([prior])
    v = np.random.default_rng(7).normal(0, 0.05, (RANK, len(bucket)))
    steps, parts = Adam([w, v, bias], 0.05), max(1, len(y) // BATCH_ROWS)
    for i, part in enumerate(islice(cycle(batches(renumbered(x, place), parts)), STEPS)):
        z, total, scale = _sums(part, w, v)
        error = (sigmoid(bias + z) - y[i % parts :: parts]) / part.rows
        by = lambda values: np.bincount(part.column, values[part.row], minlength=len(w))
        square = by(error * scale**2)
        gv = np.stack([by(error * scale * total[d]) - v[d] * square for d in range(RANK)])
        steps.descend([by(error * scale) + DECAY * w, gv + DECAY * v, np.array([error.sum()])])
    weights[bucket] = w
    vectors[:, bucket] = v
    return QualityModel(float(bias[0]), weights, vectors)


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
    stated: str = "n_chars", rows: int = SAMPLE_ROWS,
) -> QualityModel:
    """Fit on at most ``rows`` labelled documents; without both labels the score is constant."""

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array, sizes: pa.Array) -> pa.Array:
        out, start = [pa.array([], pa.list_(pa.int32()))], 0
        for part in slices(texts):
            out.append(as_lists(text_features(part, declared=sizes.slice(start, len(part)))))
            start += len(part)
        return pa.concat_arrays(out)

    sample = training_sample(docs.select(key, text, stated), labels, label, key, rows)
    found = sample.select(features(F.col(text), F.col(stated)).alias("x"), F.col("__label").alias("y"), "__key")
    table = found.orderBy(F.xxhash64("__key"), "__key").toArrow()  # the same order each time, so the same model
    return fit_machine(from_lists(table["x"]), np.asarray(table["y"], dtype=float))
