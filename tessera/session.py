"""Session helpers: the shared folders a job writes to.

Jobs that cut lineage (``DataFrame.checkpoint``), publish tables or keep
stream progress need a folder every executor can reach.  On a cluster that is
the folder named by ``spark.checkpoint.dir``; it is read from the session and
never invented.  Only a local session without the setting gets a fresh
private folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "tessera.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session, set up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-checkpoint-"))
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame, eager: bool = True) -> DataFrame:
    """``df`` written to the shared checkpoint folder, which is set up first if needed."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def output_root(spark: SparkSession) -> str:
    """Root folder for published tables, exports, models and stream state.

    ``tessera.output.dir`` wins when set; otherwise a ``tessera`` folder in
    the configured ``spark.checkpoint.dir`` (stable across sessions), and
    only without that setting one inside this session's checkpoint folder.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return shared.rstrip("/") + "/tessera"
    return checkpoint_dir(spark).rstrip("/") + "/tessera"


def new_version() -> str:
    """A sortable, unique version name for one write."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the output root, unique to this call."""
    return "/".join([output_root(spark), *parts, new_version()])


def local_path(path: str) -> str | None:
    """The local filesystem path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return os.path.abspath(path)
