"""evotrace: Spark jobs over the logs of repeated evolutionary optimisation runs.

The package turns raw log lines (node console logs, per-population metric files
and population monitor logs) into typed tables and chart-ready curves, using
built-in Spark expressions so that the same plans run on a laptop or a cluster.

Layout:

* ``sources``   - read the line tables, or raw log trees, as ``(path, line_no, line)``
* ``functions`` - column expressions: line patterns, path keys, clocks, metric bags
* ``operators`` - DataFrame-to-DataFrame building blocks (parsing, deduplication,
  per-file time axes, mean over experiments, scalable running scans, upserts)
* ``plans``     - the user-facing jobs; each ``job(spark, tables_dir)`` returns a DataFrame
* ``streaming`` - Structured Streaming versions of the ingest and chart jobs
"""

__version__ = "0.1.0"
