"""Curves: reduce within an experiment at each tick, then average over experiments.

Most charts of repeated runs have one shape::

    samples (series, experiment, tick, value)
      -> one statistic per experiment and tick        (min | max | mean | sum | count)
      -> unweighted mean of it over the experiments    (an experiment with no sample
                                                        at a tick is left out)
      -> ordered by series and tick

Both steps are hash aggregates with a map-side partial step, so a tick or an
experiment holding a large share of the rows is combined before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evotrace.session import written

Inner = Callable[[Column], Column]


def per_experiment(samples: DataFrame, inner: Inner, keys=("series", "experiment"),
                   x: str = "tick", value: str = "value") -> DataFrame:
    """One statistic per experiment and x: keys, x, value."""
    return samples.groupBy(*keys, x).agg(inner(F.col(value)).alias(value))


def mean_across_experiments(samples: DataFrame, inner: Inner, series=("series",),
                            experiment: str = "experiment", x: str = "tick",
                            value: str = "value") -> DataFrame:
    """Unweighted mean over experiments of a per-experiment statistic: series, x, value."""
    stats = per_experiment(samples, inner, (*series, experiment), x, value)
    return stats.groupBy(*series, x).agg(F.avg(value).alias(value))


def truncate_count(value: Column, places: int = 9) -> Column:
    """A mean of counts as bigint: rounded to ``places`` decimals, then toward zero.

    The rounding absorbs summation-order noise (a mean of means that should be
    exactly 3 may come out as 2.9999999999); the cast truncates like int().
    """
    return F.round(value, places).cast("bigint")


def ordered(curve: DataFrame, *keys: str) -> DataFrame:
    """Curve rows sorted by their keys (a range-partitioned global sort)."""
    return curve.orderBy(*keys)


def chart(curve: DataFrame, name: str, *keys: str) -> DataFrame:
    """A chart's table, written in the order of its keys below the shared folder and returned as read back."""
    return ordered(written(ordered(curve, *keys), name), *keys)


def to_chart_series(curve: DataFrame, series: str = "series", x: str = "tick",
                    value: str = "value") -> DataFrame:
    """One record per series with parallel ``xs`` and ``ys`` arrays sorted by x.

    This nests a whole curve into one row, so it is the last step of a job; the
    long ``curve`` frame is the form to join or filter on.
    """
    pts = F.array_sort(F.collect_list(F.struct(F.col(x).alias("x"), F.col(value).alias("y"))))
    return (curve.groupBy(series).agg(pts.alias("pts"))
            .select(series, F.col("pts.x").alias("xs"), F.col("pts.y").alias("ys")))
