"""Chart jobs over node console logs: best fitness and energy curves.

Each job comes in two forms: a DataFrame function taking the console line table
(``*_curve``), and a job taking ``(spark, tables_dir)`` that reads the table and
returns the ordered result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evotrace.operators import curves
from evotrace.operators import entries as E
from evotrace.sources.tables import CONSOLE_LINES, read_lines


def best_fitness_curve(lines: DataFrame, root: str = E.LOG_ROOT,
                       layout: str = E.ANY_DEPTH) -> DataFrame:
    """Mean over experiments of each experiment's largest best_fitness per tick.

    Max is idempotent, so lines delivered twice need no deduplication shuffle.
    """
    s = E.samples(lines, "best_fitness", root=root, layout=layout, distinct=False)
    return curves.mean_across_experiments(s, F.max)


def best_fitness_pooled_curve(lines: DataFrame, root: str = E.LOG_ROOT) -> DataFrame:
    """Largest best_fitness per series and tick over all experiments together."""
    s = E.samples(lines, "best_fitness", root=root, layout=E.FIXED_DEPTH, distinct=False)
    return s.groupBy("series", "tick").agg(F.max("value").alias("value"))


def energy_pooled_curve(lines: DataFrame, root: str = E.LOG_ROOT) -> DataFrame:
    """Mean total_energy per series and tick over all entries, each weighing the same."""
    s = E.samples(lines, "total_energy", root=root, layout=E.FIXED_DEPTH)
    return s.groupBy("series", "tick").agg(F.avg("value").alias("value"))


def energy_mean_curve(lines: DataFrame, root: str = E.LOG_ROOT) -> DataFrame:
    """Mean over experiments of each experiment's mean total_energy per tick."""
    s = E.samples(lines, "total_energy", root=root, layout=E.FIXED_DEPTH)
    return curves.mean_across_experiments(s, F.avg)


def best_fitness_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry-point chart: best fitness per series and tick, experiments weighted equally."""
    return curves.chart(best_fitness_curve(read_lines(spark, tables_dir, CONSOLE_LINES)),
                        "best-fitness", "series", "tick")


def best_fitness_pooled_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled best fitness from logs at the fixed folder depth."""
    return curves.chart(best_fitness_pooled_curve(read_lines(spark, tables_dir, CONSOLE_LINES)),
                        "best-fitness-pooled", "series", "tick")


def energy_pooled_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled mean energy from logs at the fixed folder depth."""
    return curves.chart(energy_pooled_curve(read_lines(spark, tables_dir, CONSOLE_LINES)),
                        "energy-pooled", "series", "tick")


def energy_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy chart with experiments weighted equally."""
    return curves.ordered(energy_mean_curve(read_lines(spark, tables_dir, CONSOLE_LINES)),
                          "series", "tick")


def rotated_logs_best_fitness_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best fitness chart that also reads rotated ``console.log.<n>`` files."""
    lines = read_lines(spark, tables_dir, CONSOLE_LINES)
    return curves.ordered(best_fitness_curve(lines, layout=E.WITH_ROTATED), "series", "tick")


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best fitness chart nested per series into parallel xs/ys arrays."""
    curve = best_fitness_curve(read_lines(spark, tables_dir, CONSOLE_LINES))
    return curves.ordered(curves.to_chart_series(curve), "series")
