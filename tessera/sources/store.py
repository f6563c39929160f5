"""Versioned table store: publish a DataFrame under a name, read the latest.

Every publish writes a complete new version folder and then appends one line
to the table's log.  Readers resolve the newest logged version, so a rerun
replaces what readers see without ever deleting or overwriting earlier
files, and a half-written version is never visible because it is logged
only after its write finished.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_version

LOG = "version STRING, path STRING, format STRING"


class TableStore:
    """A folder of named, versioned tables (Parquet or delimited text)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log_path(self, name: str) -> str:
        return f"{self.root}/{name}/_log"

    def publish(self, df: DataFrame, name: str, fmt: str = "parquet", **options: str) -> str:
        """Write ``df`` as the new current version of ``name``; return its folder."""
        version = new_version()
        path = f"{self.root}/{name}/{version}"
        df.write.format(fmt).options(**options).save(path)
        self._log(name, version, path, fmt)
        return path

    def publish_together(self, tables: dict[str, DataFrame], name: str) -> str:
        """Write several tables as the new current version of ``name``, which readers see at once or not at all.

        Each is a Parquet folder named after it in the version's folder, which is returned.
        """
        version = new_version()
        path = f"{self.root}/{name}/{version}"
        for table, df in tables.items():
            df.write.parquet(f"{path}/{table}")
        self._log(name, version, path, "parquet")
        return path

    def has(self, name: str) -> bool:
        """Whether any version of ``name`` was ever published."""
        try:
            self.current(name)
        except FileNotFoundError:
            return False
        return True

    def _log(self, name: str, version: str, path: str, fmt: str) -> None:
        entry = self.spark.createDataFrame([(version, path, fmt)], LOG)
        entry.coalesce(1).write.mode("append").json(self._log_path(name))

    def current(self, name: str) -> tuple[str, str]:
        """(folder, format) of the newest published version of ``name``."""
        try:
            log = self.spark.read.schema(LOG).json(self._log_path(name))
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                raise FileNotFoundError(f"no published version of {name} under {self.root}") from exc
            raise
        row = log.agg(F.max_by(F.struct("path", "format"), "version").alias("v")).first()
        if row is None or row["v"] is None:
            raise FileNotFoundError(f"no published version of {name} under {self.root}")
        return row["v"]["path"], row["v"]["format"]

    def read(self, name: str, **options: str) -> DataFrame:
        path, fmt = self.current(name)
        return self.spark.read.format(fmt).options(**options).load(path)
