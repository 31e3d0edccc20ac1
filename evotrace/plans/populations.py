"""Jobs over population monitor logs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evotrace.operators import points as PT
from evotrace.operators import scans
from evotrace.session import work_dir, written
from evotrace.sources.tables import POPULATION_LINES, RUN_KEYS, in_runs, read_lines

WRAP_DROP = 43200
COUNTERS = ("reproduction", "fight", "death", "migration", "received_agents", "node_migration")


def _points(spark: SparkSession, tables_dir: str, gathered: bool = False) -> DataFrame:
    """All points; for jobs that gather them into arrays, in small tasks of neighbouring lines."""
    lines = read_lines(spark, tables_dir, POPULATION_LINES)
    return PT.points(in_runs(lines), keys=RUN_KEYS) if gathered else PT.points(lines)


def _sum_of(metric: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("metric") == metric, F.col("value"))), F.lit(0.0))


def population_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of typed points, one per population, counter and line, as written."""
    return written(_points(spark, tables_dir), "population-points")


def timelines(points_df: DataFrame) -> DataFrame:
    """Points gathered per (path, population, metric) into epoch and value arrays in line order.

    The arrays are the chart form and nest a whole timeline into one row, so
    this is the last step; the points table is the long form that scales.
    """
    pts = F.array_sort(F.collect_list(F.struct("line_no", "epoch", "value")))
    return (points_df.groupBy("path", "population", "metric").agg(pts.alias("pts"))
            .select("path", "population", "metric",
                    F.col("pts.epoch").alias("xs"), F.col("pts.value").alias("ys")))


def metric_maps(timelines_df: DataFrame) -> DataFrame:
    """Nest timelines per population: path, population, metrics map<metric, struct<xs, ys>>.

    The last step for charting one population with all its counters.
    """
    entry = F.struct(F.col("metric"), F.struct("xs", "ys"))
    return timelines_df.groupBy("path", "population").agg(
        F.map_from_entries(F.collect_list(entry)).alias("metrics"))


def population_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counter of every population as parallel epoch and value arrays in line order."""
    return written(timelines(_points(spark, tables_dir)), "population-timelines")


def energy_points(lines: DataFrame, metrics: tuple[str, ...] = ("total_energy",)) -> DataFrame:
    """Points of the allow-listed metrics: path, population, line_no, metric, epoch, value."""
    return (PT.points(lines).where(F.col("metric").isin(*metrics))
            .select("path", "population", "line_no", "metric", "epoch", "value"))


def population_metric_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per population with the timelines of all its counters."""
    return written(metric_maps(timelines(_points(spark, tables_dir, gathered=True))), "population-metric-maps")


def population_energy_export(spark: SparkSession, tables_dir: str,
                             metrics: tuple[str, ...] = ("total_energy",)) -> DataFrame:
    """The allow-listed points (total energy by default), written to one folder per population.

    The export lies in a fresh folder below the session's shared one; the rows returned are
    read back from it.
    """
    out = os.path.join(work_dir(spark, "population-export"), "points")
    export_by_population(energy_points(read_lines(spark, tables_dir, POPULATION_LINES), metrics), out)
    return read_export(spark, out)


def export_by_population(points_df: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Write points into one folder per population (``population=<b>/``).

    The population column is stored as text so that reading the folder back
    with ``read_export`` gives the same rows and types. An existing output is
    left alone unless the caller asks for another ``mode``.
    """
    points_df.write.mode(mode).partitionBy("population").parquet(out_dir)


def read_export(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read an export written by ``export_by_population``."""
    schema = "path string, line_no bigint, metric string, epoch bigint, value double, population string"
    return (spark.read.schema(schema).option("basePath", out_dir).parquet(out_dir)
            .select("path", "population", "line_no", "metric", "epoch", "value"))


def population_counter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums of the event counters each population reported."""
    p = _points(spark, tables_dir)
    return p.groupBy("path", "population").agg(
        F.count_distinct("line_no").alias("lines"), *[_sum_of(c).alias(c) for c in COUNTERS])


def population_energy_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First, last, lowest and highest total energy of each population."""
    p = _points(spark, tables_dir).where(F.col("metric") == "total_energy")
    agg = p.groupBy("path", "population").agg(
        F.min_by("value", "line_no").alias("first_value"),
        F.max_by("value", "line_no").alias("last_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.count(F.lit(1)).alias("points"))
    return agg.withColumn("change", F.col("last_value") - F.col("first_value"))


def population_minute_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproductions, fights and deaths per population and minute of the day."""
    p = (_points(spark, tables_dir)
         .where(F.col("metric").isin("reproduction", "fight", "death"))
         .withColumn("minute", F.floor(F.col("epoch") / 60).cast("bigint")))
    return p.groupBy("path", "population", "minute").agg(
        *[_sum_of(c).alias(c) for c in ("reproduction", "fight", "death")])


def population_migration_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents sent away against agents received, per monitored experiment."""
    p = _points(spark, tables_dir).select(*PT.experiment_keys(), "metric", "value")
    agg = p.groupBy("series", "experiment").agg(
        _sum_of("migration").alias("migrated"), _sum_of("node_migration").alias("node_migrated"),
        _sum_of("received_agents").alias("received"))
    return agg.withColumn(
        "balance", F.col("received") - F.col("migrated") - F.col("node_migrated"))


def timeline_midnight_wraps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population timelines whose seconds-of-day clock wraps at midnight."""
    p = _points(spark, tables_dir)
    entries = p.select("path", "population", "line_no", "epoch").dropDuplicates(
        ["path", "population", "line_no"])
    prev = scans.previous_value(entries, ["path", "population"], "line_no", "epoch", "prev")
    wraps = prev.where(F.col("epoch") <= F.col("prev") - WRAP_DROP)
    return wraps.groupBy("path", "population").agg(
        F.count(F.lit(1)).alias("wraps"), F.min("line_no").alias("first_wrap_line"),
        F.min_by("prev", "line_no").alias("last_epoch_before"))


def low_population_points(lines: DataFrame, threshold: float = 10.0) -> DataFrame:
    """agents_count points below ``threshold``: path, line_no, population, epoch, value."""
    return (PT.points(lines)
            .where((F.col("metric") == "agents_count") & (F.col("value") < threshold))
            .select("path", "line_no", "population", "epoch", "value"))


def low_population_alerts(spark: SparkSession, tables_dir: str, threshold: float = 10.0) -> DataFrame:
    """Batch form of the low-population alerts."""
    return low_population_points(read_lines(spark, tables_dir, POPULATION_LINES), threshold)
