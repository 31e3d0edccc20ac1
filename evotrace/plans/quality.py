"""Data-quality and health reports over the raw line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evotrace.functions import columns as C
from evotrace.functions import patterns as P
from evotrace.operators import entries as E
from evotrace.operators import scans
from evotrace.sources.tables import (CONSOLE_LINES, LINE_TABLES, distinct_lines, read_lines)


def _console(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, tables_dir, CONSOLE_LINES)


def log_file_inventory(spark: SparkSession, tables_dir: str, root: str = E.LOG_ROOT) -> DataFrame:
    """Every console log file (rotated ones included) with its path keys and line count."""
    lines = _console(spark, tables_dir).select("path", "line_no")
    per_path = lines.distinct().groupBy("path").agg(F.count(F.lit(1)).alias("lines"))
    series = C.segment_below(root)
    return per_path.select(
        "path", C.segment_from_end(1).alias("file_name"), series.alias("series"),
        C.segment_from_end(3).alias("experiment"), C.segment_from_end(2).alias("node"),
        C.digits_to_long(series).alias("nodes_count"),
        (C.depth_below(root) - 1).cast("bigint").alias("depth"),
        "lines")


def _levels(lines: DataFrame) -> DataFrame:
    level = C.line_level()
    return distinct_lines(lines.select(
        "path", "line_no", level.alias("level"),
        F.col("line").contains(P.CRASH_MARKER).alias("crash"),
        F.when(level == "error", C.line_clock()).alias("error_clock")))


def log_level_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per log level, lines without a level and crash reports, per console file."""
    lv = _levels(_console(spark, tables_dir))
    level = F.col("level")
    return lv.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(level == "info").alias("info"),
        F.count_if(level == "warning").alias("warning"),
        F.count_if(level == "error").alias("error"),
        F.count_if(level.isNotNull() & ~level.isin("info", "warning", "error")).alias("other_level"),
        F.count_if(level.isNull()).alias("no_level"),
        F.count_if("crash").alias("crash_reports"))


def log_message_catalog(spark: SparkSession, tables_dir: str, root: str = E.LOG_ROOT) -> DataFrame:
    """Kinds of messages besides measurements: how often, where and when each occurs.

    A message is a line's text up to its first line feed without the clock; numbers in it are
    replaced by #, so messages that differ only in processes or nodes are one kind.
    """
    text = F.regexp_replace(F.substring_index("line", "\n", 1), P.CLOCK_PREFIX + r"\s*", "")
    lines = distinct_lines(_console(spark, tables_dir).where(~F.col("line").contains("<MEASUREMENT-")).select(
        "path", "line_no", F.regexp_replace(text, "[0-9]+", "#").alias("template"), C.line_clock().alias("clock")))
    files = lines.groupBy("template", "path").agg(
        F.count(F.lit(1)).alias("lines"), F.min("clock").alias("first_at"), F.max("clock").alias("last_at"))
    return files.groupBy("template").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("files"),
        F.count_distinct(F.struct(C.segment_below(root), C.segment_from_end(3))).alias("experiments"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def crash_summary(spark: SparkSession, tables_dir: str, root: str = E.LOG_ROOT) -> DataFrame:
    """Error lines, crash reports and the first error time per experiment."""
    lv = _levels(_console(spark, tables_dir))
    keyed = lv.select(C.segment_below(root).alias("series"),
                      C.segment_from_end(3).alias("experiment"), "level", "crash", "error_clock")
    return keyed.groupBy("series", "experiment").agg(
        F.count_if(F.col("level") == "error").alias("error_lines"),
        F.count_if("crash").alias("crash_reports"),
        F.min("error_clock").alias("first_error_at"))


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose clock is earlier than that of a line before them in the same file."""
    lines = _console(spark, tables_dir)
    clocked = distinct_lines(
        lines.select("path", "line_no", C.line_clock().alias("clock"))
        .where(F.col("clock").isNotNull()))
    ms = clocked.withColumn("ms", F.unix_millis("clock"))
    prior = scans.running_max(ms, ["path"], "line_no", "ms", "latest_before", inclusive=False)
    late = prior.where(F.col("ms") < F.col("latest_before"))
    return late.select("path", "line_no", "clock",
                       (F.col("latest_before") - F.col("ms")).alias("lag_ms"))


def repeated_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered more than once, per table and file."""
    parts = []
    for name in LINE_TABLES:
        lines = read_lines(spark, tables_dir, name).select("path", "line_no")
        copies = (lines.groupBy("path", "line_no").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") > 1))
        parts.append(copies.groupBy("path").agg(
            F.count(F.lit(1)).alias("repeated_lines"),
            F.sum(F.col("n") - 1).alias("extra_rows"))
            .select(F.lit(name).alias("table_name"), "path", "repeated_lines", "extra_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
