"""Rearranged texts against a plain version that cuts a list of lines."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import fill_middle, queries

# Made-up texts: blanks, line ends only, no last line end, wide characters, marks, one very long text.
TEXTS = [None, "", "\n", "\n\n\n", "one line", "a\nb", "a\nb\n", "é\n日本\n😀😀\n\nß", "x <P\ny>\n<S\n", "holds <M> already\nx",
         "\r\n \x8a\n\x0b\n", "line of text\n" * 300_000 + "end", "12345678\n" * 9, "<P\n<\n>\nS>"]


def plain(key, text, rate=100, swap_rate=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    drawn = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < swap_rate else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return len(lines), form, len(prefix), len(middle), output


def test_rearranged_texts_equal_plain_version_and_are_restored(spark):
    rows = [(None if i == 5 else i, TEXTS[i % len(TEXTS)], i) for i in range(10 * len(TEXTS)) if i < 20 or i % len(TEXTS) != 11]
    table = spark.createDataFrame(rows, "doc_id LONG, text STRING, output INT").repartition(3)
    for rate in (100, 60):
        filled = fill_middle.fill_in_middle(table, rate=rate)
        back = fill_middle.restored(F.col("rearranged.output"), F.col("rearranged.form"))
        for r in filled.withColumn("back", back).collect():
            assert tuple(r.rearranged) == plain(r.doc_id, r.text, rate)
            assert r.back == (r.text or "")
    assert fill_middle.fill_in_middle(table.limit(0)).count() == 0


def test_restoring_searches_no_text_for_a_pattern(spark, tmp_path):
    spark.createDataFrame([(1, "a\nb\n")], "doc_id LONG, text STRING").write.parquet(f"{tmp_path}/documents.parquet")
    plan = queries.middles_to_fill(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert "substring_index(" in plan and "split(" not in plan


def test_line_ends_are_found_in_any_memory():
    rng = np.random.default_rng(0)
    for size in (0, 1, 7, 8, 9, 64, 1000):
        memory = rng.choice(np.array([10, 11, 138, 9, 0, 255], np.uint8), size)
        ends = np.flatnonzero(memory == 10)
        found = fill_middle.LineEnds(memory)
        places = np.arange(size + 1)
        assert (found.count(places) == np.searchsorted(ends, places)).all()
        assert (found.after(np.arange(1, len(ends) + 1)) == ends + 1).all()


def test_query_returns_digests(spark, tmp_path):
    spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id LONG, text STRING").write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {tuple(r) for r in queries.middles_to_fill(spark, str(tmp_path)).collect()}
    assert got == {(i, *plain(i, t)[:4], sha(plain(i, t)[4]), sha(t or "")) for i, t in enumerate(TEXTS)}
