"""Corpus operators against plain versions, on small made-up rows with nulls, blanks and repeats."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import (
    ball_tree, embedding_links, features, language_model, licenses, mixing, packing, quality, queries, simhash,
    token_matrix, toxicity,
)

# Made-up documents: odd ids and texts, a column named like a result, a group of copies, one very long text.
TEXTS = [None, "", " \n ", "one", "Two words", "the cat sat on the mat", "The cat  sat on the mat", "é  ü \n x"]
ROWS = [(i if i != 3 else None, t, None if i == 4 else f"s{i % 3}", i, 0.5) for i, t in enumerate(TEXTS)]
ROWS += [(100 + i, "same words in all of these copies", "s0", 33, None) for i in range(20)]
ROWS += [(7, TEXTS[7], "s1", 7, 0.5), (200, "long text " * 3000, "s2", None, None)]
SCHEMA = "doc_id LONG, text STRING, source STRING, n_chars LONG, score DOUBLE"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().lower().split()


def groups(edges, nodes):
    """Smallest node reachable from each, by plain search."""
    found = {}
    for start in sorted(nodes):
        queue = [] if start in found else [start]
        while queue:
            node = queue.pop()
            if node not in found:
                found[node] = start
                queue += edges[node]
    return found


def test_licence_scan_counts_base_phrases_and_suppresses_inner_matches(spark, docs, none):
    made = [(1, "Under the MIT License. x Apache License, Version 2.0"), (2, "CC-BY-NC-SA 4.0"), (3, None),
            (4, "GNU General Public License version 3"), (5, "submit license"), (6, "under the mit license " * 3000)]
    rows = licenses.scan_licenses(spark.createDataFrame(made, "doc_id LONG, text STRING")).collect()
    found = {r.doc_id: [(m["label"], m["start"], m["stop"]) for m in r.licenses["matches"]] for r in rows}
    assert set(found[1]) == {("mit", 0, 3), ("apache-2", 5, 8), ("apache-2", 5, 9)}
    assert {x[0] for x in found[2]} == {"cc-by-nc", "cc-by-nc-sa"}
    assert found[3] == found[5] == []
    assert found[4] == [("gpl-3", 0, 5)]
    assert [x[1] for x in found[6]] == list(range(0, 12000, 4))
    assert licenses.scan_licenses(docs).count() == len(ROWS) and licenses.scan_licenses(none).count() == 0
    assert len(licenses.signature_rules()) > 200


def examples(pattern):
    """Texts that a parsed pattern matches: every alternative, with and without each optional part."""
    texts = [""]
    for kind, value in pattern:
        more = {
            "LITERAL": lambda: [chr(value)],
            "IN": lambda: [chr(v) if str(k) == "LITERAL" else "7" for k, v in value],
            "SUBPATTERN": lambda: examples(value[3]),
            "BRANCH": lambda: [text for branch in value[1] for text in examples(branch)],
            "MAX_REPEAT": lambda: [text * n for n in {value[0], 1} for text in examples(value[2])],
            "ASSERT_NOT": lambda: [""],
        }[str(kind)]()
        texts = [a + b for a in texts for b in more]
    return texts


def test_every_licence_rule_finds_all_that_its_pattern_matches(spark):
    for rule in licenses.signature_rules():
        for text in examples(re._parser.parse(rule.pattern)):
            assert re.search(rule.pattern, text) and set(rule.keywords) & set(text.split()), text
    # Made-up notices.
    made = {"For noncommercial use only.": "non-commercial", "CreativeML OpenRAIL-M license": "bigscience-rail",
            "the FreeBSD License": "bsd-2", "PSF license": "psf", "Etalab 2.0": "etalab-2",
            "End-user license agreement": "proprietary", "No part of this book may be reproduced": "proprietary",
            "without prior written permission": "proprietary"}
    found = licenses.scan_licenses(spark.createDataFrame([(t,) for t in made], "text STRING"))
    assert {r.text: r.labels for r in found.select("text", licenses.joined_labels(F.col("licenses.matches")).alias("labels")).collect()} == made


def test_simhash_equals_plain_version(spark, docs, none):
    def plain(text):
        w = words(text)
        h = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum((2 * sum(x >> b & 1 for x in h) > len(h)) << b for b in range(64))

    prints = Counter((r[0], plain(r[1])) for r in ROWS)
    got = simhash.simhash_components(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64) for r in got) == prints
    distinct = {p for _, p in prints}
    root = groups({a: [b for b in distinct if (a ^ b).bit_count() <= 3] for a in distinct}, distinct)
    lowest = {}
    for key, p in prints:
        if key is not None:
            lowest[root[p]] = min(key, lowest.get(root[p], key))
    assert all(r.component_id == lowest.get(root[r.fingerprint % 2**64]) for r in got)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(root.values()))
    assert simhash.keep_one_per_group(none).count() == simhash.simhash_components(none).count() == 0


def test_postings_lose_no_pair_within_the_distance(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-2**63, 2**63 - 1, 200)
    near = [int(b) ^ sum(1 << int(i) for i in rng.choice(63, 3, replace=False)) for b in base]
    prints = spark.createDataFrame([(int(x),) for x in {*base.tolist(), *near}], "fingerprint LONG")
    links = {frozenset(r) for r in simhash.linked_fingerprints(prints).collect()}
    assert links == {frozenset((int(a), b)) for a, b in zip(base, near)}


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 16))
    x[100:200] = x[:100] + 0.05 * rng.normal(size=(100, 16))
    x[200:230] = x[0]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in embedding_links.link_embeddings(
        spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>")).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = u @ u.T >= 0.9
    edges = {i: np.flatnonzero(row).tolist() for i, row in enumerate(close)}
    root = groups(edges, edges)
    assert len(got) == len(rows)
    assert [got[i].n_links for i in edges] == (close.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in edges] == [root[i] for i in edges]
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(1000, 1006))


def test_cells_and_counts_keep_their_recall():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = rng.normal(size=x.shape)
    side -= (side * x).sum(axis=1, keepdims=True) * x
    y = 0.9 * x + math.sqrt(1 - 0.81) * side / np.linalg.norm(side, axis=1, keepdims=True)
    signs, tables = embedding_links.sign_tables(1_000_000, 0.9)
    shared = (embedding_links._keys(x, signs, tables) == embedding_links._keys(y, signs, tables)).any(axis=1)
    d = embedding_links._directions(64, embedding_links.DIRECTIONS, 1)
    counts = (np.abs(x @ d - y @ d) <= math.sqrt(0.2)).sum(axis=1)
    least = embedding_links.least_count(embedding_links.DIRECTIONS, 1.0, embedding_links.MISSED)
    assert (shared & (counts >= least)).mean() > 0.98


def test_top_inner_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ball_tree, "SHARD_ROWS", 100)
    x = np.random.default_rng(2).integers(-3, 4, (400, 5))  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1, None, 1, 1, 1]), (902, [])]
    df = spark.createDataFrame(rows, "vec_id LONG, vector ARRAY<LONG>")
    got = ball_tree.top_inner_products(df, F.col("vec_id") % 20 == 0, 7).collect()
    want = []
    for q in range(0, 400, 20):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(400) if i != q)[:7]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want


def test_top_inner_products_with_repeated_rows(spark, none, monkeypatch):
    monkeypatch.setattr(ball_tree, "SHARD_ROWS", 40)
    x = np.random.default_rng(6).integers(-9, 10, (150, 4)).tolist()
    rows = [(i, v, "x", 0) for i, v in enumerate(x)]
    rows += 2 * rows[:30] + [rows[77]]  # queries and candidates given up to three times
    df = spark.createDataFrame(rows, "vec_id LONG, vector ARRAY<LONG>, code STRING, rank INT").repartition(4)
    got = ball_tree.top_inner_products(df, F.col("vec_id") % 10 == 0, 6).collect()
    want = []
    for q in range(0, 150, 10):
        best = sorted((-sum(a * b for a, b in zip(x[q], v)), i) for i, v, *_ in rows if i != q)[:6]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want
    assert ball_tree.top_inner_products(df.limit(0), F.lit(True), 6).count() == 0


def test_language_model_base_scores_and_mixture(docs, none):
    learn = F.col("doc_id") % 2 == 0
    got = language_model.score_texts(docs, learn).collect()
    counts = Counter(w for r in ROWS if r[0] is not None and r[0] % 2 == 0 for w in [*words(r[1]), 0])
    total = sum(counts.values())

    def plain(text):
        tokens = [*words(text), 0]
        score = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        return len(tokens), sum(w in counts for w in tokens), round(score, 6)

    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == Counter(
        (r[0], *plain(r[1])) for r in ROWS)
    assert all(r.score < 0 and r.train_tokens == total for r in got)
    assert language_model.score_texts(none, learn).count() == 0


@pytest.mark.parametrize("fan", [2, 3])
def test_language_model_is_the_same_however_messages_are_merged(docs, monkeypatch, fan):
    learn = F.col("doc_id") % 2 == 0
    rounded = lambda: sorted((r.doc_id is None, r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 9), round(r.score, 9))
                             for r in language_model.score_texts(docs, learn, order=3).collect())
    whole = rounded()
    monkeypatch.setattr(language_model, "FAN", fan)  # ten blocks: three rounds of merging, or four
    assert rounded() == whole


def test_language_model_counts_and_messages_have_no_ceiling():
    grams = np.arange(2, 2002, dtype=np.uint64)
    most = np.full(2000, 3 << 30)
    split = language_model.Split(8)
    sent = pa.concat_tables([language_model._messages(grams, most, most + b, split, 0, b) for b in range(5)])
    assert len(sent) == 5 * 8
    mine = sent.filter(pc.equal(sent["owner"], 3))
    told = language_model._counts(language_model._answer(mine), "held")
    assert (told == 5 * (3 << 30) + 10).all() and len(told) == mine["n"].to_numpy().sum()


def test_expectation_maximisation_prefers_the_better_estimate():
    bins = np.array([[3, -40, -4], [3, -40, -8]])
    weights = language_model.fit_weights(bins, np.array([50.0, 50.0]), 2, 1e-4)
    assert weights[3, 2] > 0.95 and np.allclose(weights.sum(axis=1), 1)


def test_token_matrices_round_trip(docs, none):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], token_matrix.VOCABULARY)
    encoding: tiktoken.Encoding = token_matrix.tokenizer(open(ranks, "rb").read())
    pieces = {}
    for m in token_matrix.pack_token_ids(docs, ranks, width=64).collect():
        ids, positions = (np.frombuffer(x, np.uint16) for x in (m.ids, m.positions))
        assert len(ids) == m.n_rows * m.width == m.segment_ends[-1]
        for a, b, key, start in zip(m.segment_ends, m.segment_ends[1:], m["keys"], m.starts):
            if start is not None:
                assert positions[a:b].tolist() == list(range(b - a)) and a // 64 == (b - 1) // 64
                pieces.setdefault(key, []).append((start, ids[a:b].tolist()))
    for key, text in {r[0]: r[1] for r in ROWS if r[0] not in (7, None)}.items():
        assert sum((ids for _, ids in sorted(pieces[key])), []) == [*encoding.encode_ordinary(text or ""), 50256]
    assert token_matrix.pack_token_ids(none, ranks).count() == 0


def test_packing_keeps_everything_without_conflicts(docs, none):
    rows = packing.pack_documents(docs, capacity=50).collect()
    bins = {}
    for r in rows:
        bins.setdefault(r.bin_id, []).append(r)
    assert sum(r.length for r in rows) == sum(len(words(r[1])) + 1 for r in ROWS)
    for held in bins.values():
        spans = sorted((r.offset, r.offset + r.length) for r in held)
        assert spans[-1][1] <= 50 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
        sources = [r.source for r in held if r.source is not None]
        assert len(sources) == len(set(sources))
    assert packing.pack_documents(none).count() == 0


def test_equal_rows_are_packed_in_many_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_ROWS", 500)
    rows = spark.range(20_000).select(F.lit(1).cast("long").alias("doc_id"), F.lit("a b").alias("text"), F.lit("s").alias("source"))
    bins = packing.pack_documents(rows).groupBy(F.shiftright("bin_id", packing.BIN_BITS).alias("shard")).agg(
        F.count("*").alias("n"), F.count_distinct("bin_id").alias("bins")).collect()
    assert sum(r.n for r in bins) == sum(r.bins for r in bins) == 20_000
    assert len(bins) == 40 and max(r.n for r in bins) < 700


def test_no_sequence_holds_two_near_copies(spark, tmp_path):
    # Made-up texts: groups of copies that differ in one word of many, each from another source.
    text = lambda g, i: " ".join(f"w{g}x{j}" for j in range(300)) + f" end{i}"
    rows = [(10 * g + i, text(g, i), f"s{10 * g + i}", 1) for g in range(12) for i in range(4)] + [(None, None, None, None), (5, "x", "y", 1)]
    spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING, cluster INT").write.parquet(f"{tmp_path}/documents.parquet")
    group = {r.doc_id: r.component_id for r in queries.near_copy_groups(spark, str(tmp_path)).collect()}
    held = {}
    for r in queries.packed_documents(spark, str(tmp_path)).collect():
        held.setdefault(r.bin_id, []).append(group[r.doc_id])
    assert sum(map(len, held.values())) == len(rows) and len(set(group.values())) < 20
    assert all(len(g) == len(set(g)) for g in held.values()) and max(map(len, held.values())) > 3


def test_tightest_free_bin_is_chosen():
    rng = np.random.default_rng(3)
    lengths, sources, clusters = rng.integers(1, 60, 300).tolist(), (1 << rng.integers(0, 9, 300)).tolist(), (1 << rng.integers(0, 40, 300)).tolist()
    bins, offsets = packing.best_fit(lengths, sources, clusters, 100)
    room, own = [], []
    for i in sorted(range(300), key=lambda i: -lengths[i]):  # every bin is looked at for every document
        free = [(left, b) for b, left in enumerate(room) if left >= lengths[i] and not any(
            sources[j] & sources[i] or clusters[j] & clusters[i] for j in own[b])]
        if not free:
            free, _, _ = [(100, len(room))], room.append(100), own.append([])
        left, b = min(free)
        assert (bins[i], offsets[i]) == (b, 100 - left)
        room[b] -= lengths[i]
        own[b].append(i)


def test_mixture_stays_within_one_block_of_its_targets(spark, docs, none):
    rows = [(i, "a" if i < 6000 else "b" if i < 9000 else None) for i in range(10000)]
    targets = {"a": 0.5, "b": 0.3}
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id LONG, source STRING"), targets=targets, block=10)
    got = sorted((r.position, r.row.source) for r in mixed.select("position", "row").collect())
    assert len({p for p, _ in got}) == len(rows)
    slots = [source for position, source in got if position % 10 == 0][:400]
    had = Counter()
    for t, source in enumerate(slots, 1):
        had[source] += 1
        assert all(abs(had[s] - w * t) < 1 for s, w in (("a", 0.5), ("b", 0.3), (None, 0.2)))
    assert Counter(mixing.in_mixed_order(docs).collect()) == Counter(docs.collect())
    assert mixing.in_mixed_order(none).count() == 0


def test_timetables_stay_within_one_block_and_equal_a_plain_scheduler():
    rng = np.random.default_rng(8)
    for trial in range(200):
        n = int(rng.integers(2, 31))
        weights = rng.random(n) ** rng.integers(1, 6) + 1e-3
        weights = (weights / weights.sum()).tolist()
        slots = mixing.timetable([2000] * n, weights)[:2000]  # none has run out by then
        had = np.cumsum(np.eye(n)[slots], axis=0)
        assert np.abs(had - np.outer(np.arange(1, 2001), weights)).max() < 1

    def plain(blocks, shares, whole):
        """Looks at every source in every slot; shares are whole numbers that add up to ``whole``."""
        got, done = [], [0] * len(blocks)
        while min(b - d for b, d in zip(blocks, done)) > 0:
            free = [i for i, s in enumerate(shares) if done[i] * whole // s <= len(got)]
            i = min(free, key=lambda i: (math.ceil((done[i] + 1) * whole / shares[i]), i))
            got.append(i)
            done[i] += 1
        return got

    for shares in ([8, 4, 4], [1, 15], [5, 6, 1, 4], [1] * 16):
        want = plain([40] * len(shares), shares, 16)
        assert mixing.timetable([40] * len(shares), [s / 16 for s in shares])[: len(want)] == want
    assert mixing.timetable([3, 0, 2], [1.0, 0.0, 0.0]) == [0, 0, 0, 2, 2] and mixing.timetable([], []) == []


def largest_deviation(mixed, weights, until):
    """Most blocks that a source was ahead of or behind its weight in the first slots."""
    slots = mixed.groupBy("slot").agg(F.min("row.source").alias("source")).orderBy("slot").limit(until).collect()
    assert [r.slot for r in slots] == list(range(until))
    had, most = Counter(), 0
    for t, r in enumerate(slots, 1):
        had[r.source] += 1
        most = max(most, *(abs(had[s] - w * t) for s, w in weights.items()))
    return most


def test_mixture_does_not_drift_from_weights_that_are_no_round_numbers(spark):
    # One source with a third of the rows and 19 equal others, one row a block.
    rows = spark.range(171_000).select(
        F.when(F.col("id") < 57_000, "s0").otherwise(F.concat(F.lit("s"), F.col("id") % 19 + 1)).alias("source"), "id"
    )
    roots = {f"s{i}": math.sqrt(57_000 if i == 0 else 6_000) for i in range(20)}
    weights = {s: root / sum(roots.values()) for s, root in roots.items()}
    assert largest_deviation(mixing.mix_sources(rows, block=1), weights, 120_000) < 1


def test_every_source_of_many_has_its_own_weight(spark):
    rows = spark.range(20_000).select((F.col("id") % 1000).cast("string").alias("source"), "id")
    assert largest_deviation(mixing.mix_sources(rows, block=1), {str(i): 0.001 for i in range(1000)}, 20_000) < 1


def test_packed_sequences_hold_the_mixture(spark, tmp_path):
    # One source with a third of the rows and longer texts than the 19 others, which last for 18,600 rows of the mixture.
    made = spark.range(24_000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('word ', if(id < 8000, 400, 100))").alias("text"),
        F.expr("if(id < 8000, 's0', concat('s', id % 19 + 1))").alias("source"),
    )
    queries.in_source_mix(spark, made, "").write.parquet(f"{tmp_path}/mixed")
    rows = queries.packed(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").select("bin_id", "source", "doc_id").collect()
    assert len({r.doc_id for r in rows}) == len(rows) == 24_000
    held = [r.source for r in sorted(rows)]
    weight = math.sqrt(8000) / (math.sqrt(8000) + 19 * math.sqrt(16_000 / 19))
    for start in range(0, 16_000, 1000):
        assert abs(held[start : start + 1000].count("s0") / 1000 - weight) < 0.05


def test_classifiers_learn_held_out_documents(spark, docs, none):
    # Made-up sentences: one insult in ten, and lines of marks as junk.
    rng = np.random.default_rng(4)
    names = [f"word{i}" for i in range(60)]
    rows = []
    for i in range(1500):
        text = " ".join(rng.choice(names, 30)) + (" you utter nitwit" if i % 10 == 0 else "")
        rows.append((i, text + (" ### $$$" * 8 if i % 7 == 0 else ""), 0, int(i % 10 == 0), int(i % 7 != 0)))
    table = spark.createDataFrame(rows, "doc_id LONG, text STRING, n_chars LONG, toxic INT, quality INT")
    taught = table.where("doc_id % 5 <> 1").select("doc_id", "toxic", "quality")
    toxic = toxicity.fit_toxicity(table, taught).probability(F.col("text"))
    good = quality.fit_quality(table, taught).probability(F.col("text"), F.col("n_chars"))
    held = table.where("doc_id % 5 = 1")
    right = held.select(((toxic >= 0.5).cast("int") == F.col("toxic")).alias("t"), ((good >= 0.3).cast("int") == F.col("quality")).alias("q"))
    assert all(r.t and r.q for r in right.collect())
    blank = toxicity.fit_toxicity(none, taught)
    scores = docs.select(blank.probability(F.col("text")).alias("s")).collect()
    assert len(scores) == len(ROWS) and all(0 <= r.s <= 1 for r in scores)


def test_one_document_for_each_label_and_swaps_next_to_punctuation(spark):
    docs = spark.range(50_000).select((F.col("id") % 2 * F.col("id") % 10).alias("doc_id"), F.lit("text").alias("text"), "id")
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id LONG, toxic INT")
    assert features.training_sample(docs, labels, "toxic", "doc_id", 100).count() == docs.select("doc_id").distinct().count()
    swaps = toxicity.swapped_terms()
    assert features.swapped_word("(women,", swaps) == f"({swaps['women']},"
    assert [features.swapped_word(w, swaps) for w in ("--", "nobody.", "")] == ["--", "nobody.", ""]


def test_factorisation_machine_equals_the_sum_over_all_pairs(spark):
    rng = np.random.default_rng(2)
    w, v = rng.normal(size=features.BUCKETS).astype(np.float32), rng.normal(size=(quality.RANK, features.BUCKETS)).astype(np.float32)
    texts = ["", "one", "a few words, and a line\nmore", "word " * 50 + "x y z", None]
    x = features.text_features(pa.array(texts, pa.string()))
    z, _, scale = quality._sums(x, w, v)
    for i in range(len(texts)):
        own = x.column[x.row == i]
        pairs = sum(float(v[:, a].astype(float) @ v[:, b]) for n, a in enumerate(own) for b in own[n + 1:])
        assert z[i] == pytest.approx(scale[i] * w[own].sum() + scale[i] ** 2 * pairs, rel=1e-3, abs=1e-3)


def test_swap_penalty_evens_out_group_names():
    # Made-up labels that blame one group: without the penalty its name alone raises the score.
    texts = pa.array(["women nitwit", "women here", "men here", "men here"] * 100)
    x, y = features.text_features(texts), np.array([1.0, 0, 0, 0] * 100)
    changed = toxicity._changed(texts, toxicity.swapped_terms())
    column = pa.array([c for row in changed.to_pylist() for c in row])
    swapped = features.Sparse(len(texts), np.repeat(np.arange(len(texts)), np.asarray(changed.value_lengths())), np.asarray(column))

    def gap(weight):
        model = toxicity.fit_weights(x, swapped, y, weight)
        score = lambda text: model.weights[features.text_features(pa.array([text])).column].sum()
        return abs(score("women here") - score("girls here"))

    assert gap(10.0) < gap(0.0) / 2


def test_pipeline_stages_keep_columns_and_survive_odd_rows(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(5, 1, 0), (None, 0, 1)], "doc_id LONG, quality INT, toxic INT").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
