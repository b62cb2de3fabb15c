"""Retail order and support-ticket analytics on Spark DataFrames.

The package is organised by what the code does:

* ``ordermill.sources``   -- reading and writing tables (Parquet, CSV, catalog tables)
* ``ordermill.functions`` -- column expressions (text clean-up, dates, money, durations)
* ``ordermill.operators`` -- DataFrame operators (profiling, constraints, cleaning,
  joins, aggregation, ranking, table changes)
* ``ordermill.plans``     -- the jobs and reports built from those operators, one
  function per report taking ``(spark, data_dir)``
* ``ordermill.streaming`` -- restartable Structured Streaming versions of the
  incremental jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
