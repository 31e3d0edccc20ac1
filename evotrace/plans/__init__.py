"""User-facing jobs. Each ``job(spark, tables_dir)`` reads the line tables stored as
``<tables_dir>/<name>.parquet`` and returns a DataFrame; the DataFrame-level
functions beside them take the line tables directly."""
