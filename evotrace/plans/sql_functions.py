"""Functions that analysts call from SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evotrace.operators import entries as E
from evotrace.sources.tables import CONSOLE_LINES, read_lines

ENTRIES = "measurement_entries"

METRIC_CURVE = f"""
CREATE OR REPLACE TEMPORARY FUNCTION metric_curve(
    metric STRING DEFAULT 'reproduction' COMMENT 'name of a metric in the logs',
    reducer STRING DEFAULT 'sum' COMMENT 'min, max, mean or sum over the nodes and islands of an experiment')
RETURNS TABLE (series STRING, tick BIGINT, value DOUBLE)
COMMENT 'Mean over experiments of a metric at every tick, by series'
RETURN
  SELECT series, tick, avg(value) FROM (
    SELECT series, tick, CASE metric_curve.reducer WHEN 'min' THEN low WHEN 'max' THEN high WHEN 'mean' THEN mean WHEN 'sum' THEN total
        ELSE CAST(raise_error('unknown reducer ' || metric_curve.reducer || ': use min, max, mean or sum') AS DOUBLE) END AS value
    FROM (SELECT series, experiment, tick, min(v) AS low, max(v) AS high, avg(v) AS mean, sum(v) AS total
          FROM (SELECT series, experiment, tick, metrics[metric_curve.metric] AS v FROM {ENTRIES}) WHERE v IS NOT NULL
          GROUP BY series, experiment, tick))
  GROUP BY series, tick
"""


def register(spark: SparkSession, tables_dir: str) -> None:
    """Define ``metric_curve(metric, reducer)`` and the view ``measurement_entries`` for a session.

    For example ``SELECT * FROM metric_curve('total_energy', 'mean') ORDER BY series, tick``.
    """
    lines = read_lines(spark, tables_dir, CONSOLE_LINES)
    E.accepted(lines, ["series", "experiment", "node", "origin", "tick", "step", "metrics"]).createOrReplaceTempView(ENTRIES)
    spark.sql(METRIC_CURVE)


def sql_metric_curve(spark: SparkSession, tables_dir: str, metric: str = "reproduction", reducer: str = "sum") -> DataFrame:
    """The curve of a metric, called the way an analyst calls it."""
    register(spark, tables_dir)
    return spark.sql("SELECT * FROM metric_curve(:metric, :reducer)", {"metric": metric, "reducer": reducer})
