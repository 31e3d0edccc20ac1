"""Population monitor logs: one point per population, counter and line.

A monitor line looks like::

    2026-03-24 09:40:30.395 [info] <0.101.0> [{total_energy,8613},{agents_count,26},...]

The middle number of the process id is the population; the clock gives the
second of the day (it restarts at midnight and is kept that way). Only unsigned
integer pairs are counters; signed or fractional pairs are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evotrace.functions import columns as C
from evotrace.functions import patterns as P
from evotrace.sources.tables import distinct_lines

MONITOR_ROOT = "/data/evo/monitor"

POINT_COLUMNS = ["path", "line_no", "population", "metric", "epoch", "value"]


def monitor_entries(lines: DataFrame, distinct: bool = True, keys: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Population entries: the keys of their line, population, epoch, counters.

    With ``distinct`` copies of a line, equal in ``keys``, are removed (the last step, after parsing).
    """
    m = P.POPULATION_LINE
    line = F.col("line")
    epoch = (F.regexp_extract(line, m, 1).cast("bigint") * 3600
             + F.regexp_extract(line, m, 2).cast("bigint") * 60
             + F.regexp_extract(line, m, 3).cast("bigint"))
    bag, _ = C.pair_bag(F.regexp_extract(line, m, 5), P.COUNTER_PAIR)
    out = lines.where(line.rlike(m)).select(
        *keys, F.regexp_extract(line, m, 4).alias("population"),
        epoch.alias("epoch"), bag.alias("counters"))
    return distinct_lines(out, keys) if distinct else out


def points(lines: DataFrame, distinct: bool = True, keys: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """One row per entry and counter name: path, line_no, population, metric, epoch, value."""
    e = monitor_entries(lines, distinct, keys)
    return e.select("path", "line_no", "population", "epoch",
                    F.explode("counters").alias("metric", "value")).select(*POINT_COLUMNS)


def experiment_keys(root: str = MONITOR_ROOT) -> list:
    """Series (first folder below root) and experiment (third-last segment) columns."""
    return [C.segment_below(root).alias("series"), C.segment_from_end(3).alias("experiment")]
