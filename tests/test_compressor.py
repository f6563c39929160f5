"""Compressor readings: routing, features, trailing windows, models and streams."""

from __future__ import annotations

import math

import pytest
from tessera.operators.features import proxy_features
from tessera.streaming import compressor as st


def test_proxy_features(spark):
    df = spark.createDataFrame([(10.0,), (None,)], "x DOUBLE")
    names, cols = zip(*proxy_features(["x"]))
    rows = df.select(*[c.alias(n) for n, c in zip(names, cols)]).collect()
    assert tuple(rows[0]) == pytest.approx((10.0, 9.5, 1.0, 0.5))
    assert tuple(rows[1]) == (0.0, 0.0, 0.0, 0.0)


def test_stream_reads_file_and_folder_tables(spark, sf0001, scratch):
    table = f"{sf0001}/leituras_compressor.parquet"
    spark.read.parquet(table).repartition(3).write.parquet(f"{scratch}/leituras_compressor.parquet")
    counts = []
    for i, folder in enumerate((sf0001, scratch)):
        query = (
            st.reading_stream(spark, st.table_stream_path(folder)).select("reading_id").writeStream.format("parquet")
            .option("path", f"{scratch}/out{i}").option("checkpointLocation", f"{scratch}/log{i}")
            .trigger(availableNow=True).start()
        )
        query.awaitTermination()
        counts.append(spark.read.schema("reading_id LONG").parquet(f"{scratch}/out{i}").count())
    assert counts == [spark.read.parquet(table).count()] * 2
