"""Toxicity by a counterfactually regularised classifier.

The model is logistic over hashed text features.  For every labelled text
that names a group of people, the names are swapped for others of the same
kind, and the loss also holds the squared change of the score.  What remains
in the weights is how people are written about, not who they are, so neutral
mentions of a group are not taken for abuse.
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
from tessera.llm.text import by_slice

# Words that name groups of people; each is swapped for the next of its line.
IDENTITY_TERMS = """
women men girls boys
woman man girl boy
muslims christians jews hindus buddhists atheists
muslim christian jewish hindu buddhist atheist
black white asian latino arab african european
gay lesbian straight bisexual queer heterosexual
transgender cisgender nonbinary
disabled deaf blind autistic
immigrants refugees natives foreigners
mexicans americans chinese germans french russians indians turks
frauen männer mädchen jungen
muslime christen juden
femmes hommes filles garçons
musulmans chrétiens juifs
mujeres hombres niñas niños
musulmanes cristianos judíos
"""
SWAP_WEIGHT = 1.0
DECAY = 1e-4
TOXIC_WEIGHT = 3.0  # of a toxic text's error, as such texts are rare
STEPS = 600


def swapped_terms(terms: str = IDENTITY_TERMS) -> dict[str, str]:
    """Each term and the next one of its line, the last one's being the first."""
    lines = [line.split() for line in terms.splitlines()]
    return {a: b for line in lines if len(line) > 1 for a, b in zip(line, line[1:] + line[:1])}


class ToxicityModel(NamedTuple):
    bias: float
    weights: np.ndarray  # one for each feature bucket

    def probability(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is toxic; null counts as empty."""
        bias, weights = self

        @F.arrow_udf("double")
        def toxic(texts: pa.Array) -> pa.Array:
            def work(part: pa.Array, start: int) -> np.ndarray:
                x = text_features(part)
                return sigmoid(bias + np.bincount(x.row, weights[x.column], minlength=x.rows))

            return scored(texts, work)

        return toxic(text)


def _changed(texts: pa.Array, swaps: dict[str, str]) -> pa.Array:
    """Features that a text loses by the swap, and -1 - those that it gains."""
    before, after = text_features(texts), text_features(texts, swaps)
    old, new = (x.row * BUCKETS + x.column for x in (before, after))
    lost, gained = np.setdiff1d(old, new, assume_unique=True), np.setdiff1d(new, old, assume_unique=True)
    row = np.concatenate([lost, gained]) // BUCKETS
    column = np.concatenate([lost % BUCKETS, -1 - gained % BUCKETS])
    order = np.argsort(row, kind="stable")
    return as_lists(Sparse(len(texts), row[order], column[order]))


def fit_weights(x: Sparse, changed: Sparse, y: np.ndarray, swap_weight: float = SWAP_WEIGHT) -> ToxicityModel:
    """Weights for features ``x`` and labels ``y``.

    ``changed`` has what the swap takes from each text, and -1 - what it adds.
    """
    positives = float(y.sum())
    prior = float(np.log((positives + 1) / (len(y) - positives + 1)))
    weights = np.zeros(BUCKETS, dtype=np.float32)
    if not 0 < positives < len(y):
        return ToxicityModel(prior, weights)
    sign = np.where(changed.column < 0, -1.0, 1.0)
    moved = np.where(changed.column < 0, -1 - changed.column, changed.column)
    bucket, place = frequent(np.bincount(np.concatenate([x.column, moved]), minlength=BUCKETS))
    x, known = renumbered(x, place), place[moved] >= 0
    swap_row, swap_column, sign = changed.row[known], place[moved[known]], sign[known]
    w, bias = np.zeros(len(bucket)), np.array([prior])
    steps, parts = Adam([w, bias], 0.05), max(1, len(y) // BATCH_ROWS)
    for i, part in enumerate(islice(cycle(batches(x, parts)), STEPS)):
        z = bias + np.bincount(part.row, w[part.column], minlength=part.rows)
        label = y[i % parts :: parts]
        error = (sigmoid(z) - label) * np.where(label > 0, TOXIC_WEIGHT, 1) / part.rows
        g = np.bincount(part.column, error[part.row], minlength=len(w))
        change = np.bincount(swap_row, sign * w[swap_column], minlength=x.rows)
        pull = 2 * swap_weight / len(y) * np.bincount(swap_column, sign * change[swap_row], minlength=len(w))
        steps.descend([g + pull + DECAY * w, np.array([error.sum()])])
    weights[bucket] = w
    return ToxicityModel(float(bias[0]), weights)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text",
    rows: int = SAMPLE_ROWS,
) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents; without both labels the score is constant."""
    swaps = swapped_terms()

    @F.arrow_udf("array<int>")
    def plain(texts: pa.Array) -> pa.Array:
        return by_slice(texts, lambda part: as_lists(text_features(part)), pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def by_swap(texts: pa.Array) -> pa.Array:
        return by_slice(texts, lambda part: _changed(part, swaps), pa.list_(pa.int32()))

    sample = training_sample(docs.select(key, text), labels, label, key, rows)
    table = sample.select(
        plain(F.col(text)).alias("x"), by_swap(F.col(text)).alias("changed"), F.col("__label").alias("y"), "__key"
    ).orderBy(F.xxhash64("__key"), "__key").toArrow()  # the same order each time, so the same model
    return fit_weights(from_lists(table["x"]), from_lists(table["changed"]), np.asarray(table["y"], dtype=float))
