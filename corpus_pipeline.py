"""From raw documents to packed training sequences, as stages that each read what the last one wrote.

Toxic and poor documents go, one document of each group of near-copies stays,
the sources are mixed to their target weights, and the result is packed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import queries
from tessera.session import run_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("toxicity", queries.without_toxic),
    ("quality", queries.without_poor),
    ("near_copies", queries.without_near_copies),
    ("source_mix", queries.in_source_mix),
    ("packing", queries.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
