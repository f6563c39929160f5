"""The Merkle manifest against a plain tree, with repeated rows, nulls and blocks of several rounds."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest, queries


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root and each leaf's siblings, by joining eight neighbours until one is left."""
    nodes, under, paths = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                others = "".join(nodes[run[0]:i]), "".join(nodes[i + 1:run[-1] + 1])
                for leaf in under[i]:
                    paths[leaf].append(others)
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def plain_manifest(rows):
    """Each row (key, group, digest) with subroot, root and path."""
    order = lambda x: (x is not None, x if x is not None else 0)
    groups = {}
    for row in sorted(rows, key=lambda r: (order(r[0]), r[2])):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([r[2] for r in groups[g]]) for g in names}
    root, tops = plain_tree([trees[g][0] for g in names])
    return [(*row, trees[g][0], root, tuple(path + top))
            for g, top in zip(names, tops) for row, path in zip(groups[g], trees[g][1])]


SCHEMA = "key LONG, group STRING, digest STRING, root INT"


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 9, "é": 1, "Z": 65}, {"a": 513, "b": 64, "": 2}, {None: 4100}])
def test_manifest_equals_plain_tree(spark, sizes):
    # Every ninth key is null or repeated, and the last rows of each group are equal.
    rows = [(None if i % 9 == 0 else i - (i % 9 == 1), g, digest(f"{g}{min(i, n - 3)}"), 7) for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = manifest.merkle_manifest(table, "digest", "key", "group").withColumn(
        "folded", manifest.folded(F.col("row.digest"), F.col("path"))).collect()
    found = Counter((r.row.key, r.row.group, r.row.digest, r.subroot, r.root, tuple(tuple(s) for s in r.path)) for r in got)
    assert found == Counter(plain_manifest([r[:3] for r in rows]))
    assert all(r.folded == r.root and r.row.root == 7 for r in got)


def test_many_small_groups(spark):
    rows = [(i, f"g{i}", digest(str(i)), 0) for i in range(700)]
    got = manifest.merkle_manifest(spark.createDataFrame(rows, SCHEMA), "digest", "key", "group").collect()
    assert {(r.row.key, r.root) for r in got} == {(r[0], r[4]) for r in plain_manifest([r[:3] for r in rows])}


def test_documents_whose_text_was_changed_do_not_verify(spark, tmp_path):
    # Made-up documents; the trial lower-cases those whose checksum of the id is divisible by three.
    made = [(1, "Abc", "en", "s", 3), (2, "Abc", "en", None, None), (3, None, None, "s", 1), (4, "abc", "de", "s", 3), (None, "ABC", "", "s", 3)]
    made += [(i, "Big Text", "en", "s", 8) for i in range(10, 40)]
    spark.createDataFrame(made, "doc_id LONG, text STRING, lang STRING, source STRING, n_chars INT").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.dataset_manifest(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    rows = {r.doc_id: r for r in got.collect()}
    import zlib

    for key, text, *_ in made:
        changed = key is not None and zlib.crc32(str(key).encode()) % 3 == 0 and text is not None and text != text.lower()
        assert rows[key].verified is not changed
    assert rows[2].leaf == digest("1:2-2:en-3:Abc")
    assert len({r.root for r in rows.values()}) == 1


def test_empty_table(spark):
    assert manifest.merkle_manifest(spark.createDataFrame([], SCHEMA), "digest", "key", "group").count() == 0
