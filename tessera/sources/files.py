"""Delimited-text and JSON sources, typed loading, and SQL over named frames.

``read_csv_text`` reads every column as text, fails on a malformed file
instead of guessing, and turns the missing-value markers a default CSV
reader recognises into nulls; typing is then explicit and strict (see
``tessera.functions.values``).  Files split across tasks keep their order:
each row's place in the file is recovered from the file name, the split's
start offset and the row's position inside the split, and numbered 1..n
without gaps, so "first row in the file" stays meaningful after the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.values import null_missing
from tessera.operators.keys import surrogate_key
from tessera.operators.quality import require_key

_ROW_MASK = (1 << 33) - 1


def read_csv_text(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    line_column: str | None = None,
    sep: str = ",",
) -> DataFrame:
    """CSV with a header, every listed column as text, missing markers as null.

    With ``line_column`` the rows also get their 1-based position in file
    order (files in name order), gap-free.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    raw = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("sep", sep)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    cleaned = [null_missing(c).alias(c) for c in columns]
    if not line_column:
        return raw.select(*cleaned)
    located = raw.select(
        *cleaned,
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_MASK))).alias("__pos"),
    )
    order = [F.col("__file").asc(), F.col("__block").asc(), F.col("__pos").asc()]
    return surrogate_key(located, order, line_column).drop("__file", "__block", "__pos")


def read_json_records(
    spark: SparkSession, path: str, schema: T.StructType, array: bool = True
) -> DataFrame:
    """Flat JSON records with a declared schema.

    ``array=True`` reads files holding one top-level array of objects; with
    ``array=False`` the files are JSON Lines, which Spark splits across tasks.
    Malformed input fails the read.
    """
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if array:
        reader = reader.option("multiLine", "true")
    return reader.json(path).select(*schema.fieldNames())


def load_table(df: DataFrame, schema: T.StructType, key: Sequence[str], table: str) -> DataFrame:
    """Rows cast to their declared types; fails on a null or repeated key."""
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return require_key(typed, list(key), table)


def query(spark: SparkSession, sql: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Run SQL over DataFrames exposed under the given names (CTEs allowed)."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)
