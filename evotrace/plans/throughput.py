"""Reproduction throughput against cluster size.

The series folder of a console log is the number of nodes in the cluster. For
each experiment, reproductions of all nodes and islands inside a window of
measurement ticks (both ends excluded) are summed and divided by a fixed
duration, whatever the number of ticks actually present; experiments with no
entry in the window are absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evotrace.functions import columns as C
from evotrace.operators import curves
from evotrace.operators import entries as E
from evotrace.sources.tables import CONSOLE_LINES, read_lines

LOW_TICK = 50
HIGH_TICK = 250
DURATION = 200.0


def in_window(samples: DataFrame, lo: int = LOW_TICK, hi: int = HIGH_TICK) -> DataFrame:
    """Samples (series, experiment, tick, value, ...) of numeric series inside the window."""
    return (samples.where((F.col("tick") > lo) & (F.col("tick") < hi))
            .withColumn("nodes_count", C.digits_to_long(F.col("series")))
            .where(F.col("nodes_count").isNotNull()))


def window_samples(lines: DataFrame, root: str = E.LOG_ROOT, lo: int = LOW_TICK,
                   hi: int = HIGH_TICK) -> DataFrame:
    """Reproduction samples from fixed-depth logs of numeric series inside the window."""
    s = E.samples(lines, "reproduction", keys=("series", "experiment", "node", "tick"),
                  root=root, layout=E.FIXED_DEPTH)
    return in_window(s, lo, hi)


def rates_of(window: DataFrame, duration: float = DURATION) -> DataFrame:
    """Per (nodes_count, experiment): reproductions per second and distinct ticks."""
    return window.groupBy("nodes_count", "experiment").agg(
        (F.sum("value") / F.lit(duration)).alias("value"),
        F.count_distinct("tick").alias("ticks"))


def experiment_rates(lines: DataFrame, root: str = E.LOG_ROOT,
                     duration: float = DURATION) -> DataFrame:
    """nodes_count, experiment, value (reproductions per second), ticks."""
    return rates_of(window_samples(lines, root), duration)


def throughput_curve(lines: DataFrame, root: str = E.LOG_ROOT) -> DataFrame:
    """Unweighted mean of the experiment rates per cluster size."""
    rates = experiment_rates(lines, root)
    return rates.groupBy("nodes_count").agg(F.avg("value").alias("value"))


def reproduction_throughput_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean reproductions per second for each cluster size, ordered numerically."""
    lines = read_lines(spark, tables_dir, CONSOLE_LINES)
    return curves.chart(throughput_curve(lines), "reproduction-throughput", "nodes_count")


def throughput_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproduction entries under series folders that are not node counts.

    The throughput jobs read the series folder as the cluster size and leave
    these entries out; this is their report: path, line_no, series, reason.
    """
    return E.non_numeric_series(read_lines(spark, tables_dir, CONSOLE_LINES))


def experiment_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproductions per second of each single experiment, with its distinct ticks."""
    return experiment_rates(read_lines(spark, tables_dir, CONSOLE_LINES))


def node_throughput(spark: SparkSession, tables_dir: str,
                    duration: float = DURATION) -> DataFrame:
    """Reproductions per second of every node, and its share of the experiment."""
    s = window_samples(read_lines(spark, tables_dir, CONSOLE_LINES))
    nodes = s.groupBy("nodes_count", "experiment", "node").agg(F.sum("value").alias("total"))
    totals = nodes.groupBy("nodes_count", "experiment").agg(F.sum("total").alias("exp_total"))
    return nodes.join(totals, ["nodes_count", "experiment"]).select(
        "nodes_count", "experiment", "node",
        (F.col("total") / F.lit(duration)).alias("value"),
        F.try_divide(F.col("total"), F.col("exp_total")).alias("share"))


def scaling_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed-up and parallel efficiency relative to the smallest cluster measured."""
    tp = throughput_curve(read_lines(spark, tables_dir, CONSOLE_LINES))
    # One row: the smallest cluster size and its throughput.
    base = tp.agg(F.min("nodes_count").alias("b"), F.min_by("value", "nodes_count").alias("vb"))
    speedup = F.when(F.col("vb") != 0, F.col("value") / F.col("vb"))
    out = tp.crossJoin(F.broadcast(base)).select(
        "nodes_count", F.col("value").alias("throughput"), speedup.alias("speedup"),
        (speedup * F.col("b") / F.col("nodes_count")).alias("efficiency"))
    return curves.ordered(out, "nodes_count")


def approx_throughput_quantiles(spark: SparkSession, tables_dir: str,
                                accuracy: int = 10000) -> DataFrame:
    """Quartiles of the per-experiment rates for each cluster size."""
    rates = experiment_rates(read_lines(spark, tables_dir, CONSOLE_LINES))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (rates.groupBy("nodes_count")
            .agg(F.count(F.lit(1)).alias("experiments"), q.alias("q"))
            .select("nodes_count", "experiments", F.col("q")[0].alias("q1"),
                    F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3")))
