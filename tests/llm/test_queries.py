"""What the corpus queries return on small made-up tables, column by column."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest

from tessera.llm import queries

TEXTS = {1: "Under the MIT license, under the mit license", 2: "CC BY-NC: free", 3: None, 4: "", 5: "a b a", 6: "plain words here",
         7: "plain words here", 8: "A B a"}
VECTORS = {0: [1.0, 0.0], 1: [0.99, 0.05], 2: [0.0, 1.0], 20: [0.5, 0.5], 21: None, 22: [float("nan"), 1.0], 40: [-1.0, 0.26]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, f"s{i % 2}", "en", None if t is None else len(t), 9.0) for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING, lang STRING, n_chars LONG, score DOUBLE").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(i > 3)) for i in TEXTS], "doc_id LONG, toxic INT, quality INT").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(list(VECTORS.items()), "vec_id LONG, embedding ARRAY<FLOAT>").write.parquet(f"{root}/embeddings.parquet")
    return root


def fold(key, folds):
    return zlib.crc32(str(key).encode()) % folds


def test_licence_notices(spark, folder):
    rows = {r.doc_id: r for r in queries.license_notices(spark, folder).collect()}
    assert tuple(rows[1])[1:6] == (8, 2, 0, 4, "mit") and rows[1].labels == "mit" and 0 < rows[1].score <= 1
    assert tuple(rows[2])[1:6] == (4, 1, 0, 0, "cc-by-nc")
    assert tuple(rows[3])[1:] == tuple(rows[4])[1:] == (0, 0, None, None, "", "", 0.0)


def test_language_model_scores(spark, folder):
    words = {i: [*(t or "").lower().split(), None] for i, t in TEXTS.items()}
    counts = Counter(w for i, ws in words.items() if fold(i, 7) != 2 for w in ws)
    total = sum(counts.values())
    for r in queries.language_model_scores(spark, folder).collect():
        own = words[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(r.doc_id, 7) == 2, len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


@pytest.mark.parametrize("query, threshold", [(queries.toxicity_scores, 0.5), (queries.quality_scores, 0.3)])
def test_classifier_scores(spark, folder, query, threshold):
    rows = query(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(TEXTS)
    assert all(r.held_out == (fold(r.doc_id, 5) == 0) and 0 <= r.score <= 1 and r.predicted == int(r.score >= threshold) for r in rows)


def test_near_copy_groups(spark, folder):
    rows = {r.doc_id: r for r in queries.near_copy_groups(spark, folder).collect()}
    assert rows[3].fingerprint == rows[4].fingerprint == "0" * 16 and rows[3].component_id == rows[4].component_id == 3
    assert rows[6].component_id == rows[7].component_id == 6 and rows[5].component_id == rows[8].component_id == 5
    assert all(len(r.fingerprint) == 16 and r.fingerprint == r.fingerprint.lower() for r in rows.values())


def test_linked_embeddings(spark, folder):
    rows = {r.vec_id: tuple(r)[1:4] for r in queries.linked_embeddings(spark, folder).select("vec_id", "n_links", "component_id", "kept").collect()}
    assert rows == {0: (1, 0, True), 1: (1, 0, False)} | {i: (0, i, True) for i in VECTORS if i > 1}


def test_nearest_embeddings(spark, folder):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in VECTORS.items() if i not in (21, 22)}
    whole[1] = [63, 3]  # as single-precision numbers
    want = []
    for q in (0, 20, 40):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, queries.nearest_embeddings(spark, folder).collect())) == want
