"""tessera: operational data to warehouse reports and model decisions, on Spark.

The library is a set of DataFrame operators (``tessera.operators``), column
functions (``tessera.functions``), readers and writers (``tessera.sources``),
streaming jobs (``tessera.streaming``) and whole jobs built from them
(``tessera.plans``).  Every job is a Spark plan: the heavy work runs on the
executors, and only small summaries (class counts, partition offsets, fitted
models) ever reach the driver.
"""

__all__ = ["session"]
