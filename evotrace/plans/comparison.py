"""Overviews of many runs: thinned curves, confidence bands, target profiles and totals at every level."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evotrace.operators import curves
from evotrace.operators import entries as E
from evotrace.session import materialize
from evotrace.sources.tables import CONSOLE_LINES, read_lines

#: Redraws behind a confidence band; its ends are then off by about a third of a percent.
REDRAWS = 2000


def _best_per_tick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest best fitness of each experiment at each tick: series, experiment, tick, value."""
    lines = read_lines(spark, tables_dir, CONSOLE_LINES)
    return curves.per_experiment(E.samples(lines, "best_fitness", distinct=False), F.max)


# --- curves of bounded size -------------------------------------------------------

def thinned(curve: DataFrame, keys: list[str], width: int, x: str = "tick", y: str = "value") -> DataFrame:
    """One row per key with the points that a chart of ``width`` columns can show.

    Each column of pixels keeps its first, last, lowest and highest point, so peaks survive. Returns keys, ``xs``,
    ``ys`` (at most four times width of each) and ``points``, how many the curve has.
    """
    curve = materialize(curve)
    ends = curve.groupBy(*keys).agg(F.min(x).alias("first"), F.max(x).alias("last"), F.count("*").alias("points"))
    column = F.expr(f"({x} - first) * {width} div (last - first + 1)")
    point = F.struct(F.col(x).alias("x"), F.col(y).alias("y"))
    kept = [F.min(point), F.max(point), F.min_by(point, F.struct(y, x)), F.min_by(point, F.struct(-F.col(y), F.col(x)))]
    columns = (curve.join(ends, keys).groupBy(*keys, "points", column.alias("column"))
               .agg(F.array_distinct(F.array(*kept)).alias("kept")))
    whole = columns.groupBy(*keys, "points").agg(F.array_sort(F.flatten(F.collect_list("kept"))).alias("kept"))
    return whole.select(*keys, F.col("kept.x").alias("xs"), F.col("kept.y").alias("ys"), "points")


def experiment_chart_points(spark: SparkSession, tables_dir: str, width: int = 100) -> DataFrame:
    """The best-fitness curve of every run, thinned to a chart of ``width`` columns."""
    return thinned(_best_per_tick(spark, tables_dir), ["series", "experiment"], width)


# --- confidence band --------------------------------------------------------------

def redraw_weights(seeds: np.ndarray, redraws: int) -> np.ndarray:
    """How often each experiment is drawn in each redraw: Poisson numbers with mean 1.

    They follow from a hash of seed and redraw alone, so every task and every rerun draws alike.
    """
    x = seeds.astype(np.uint64)[:, None] + np.arange(1, redraws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    chance = np.cumsum(np.exp(-1.0) / np.cumprod(np.r_[1.0, np.arange(1, 18)]))
    return np.searchsorted(chance, x.astype(np.float64) / 2.0**64, "right")


def band(best: DataFrame, redraws: int = REDRAWS) -> DataFrame:
    """The mean over experiments at each series and tick, and where 95 percent of redrawn means lie.

    ``best`` has series, experiment, tick and value. Experiments are redrawn with replacement: each counts
    as often as a Poisson number says. Rows are sorted, and each task keeps the sums of one
    tick at a time, however many experiments it has.
    """
    names = ["series", "tick", "experiments", "value", "low", "high"]

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, many, total, least, most = None, 0, 0.0, 0.0, 0.0
        drawn = weighted = np.zeros(redraws)

        def row() -> tuple:
            means = np.sort((weighted[drawn > 0] / drawn[drawn > 0]).clip(least, most))
            at = int(0.025 * len(means))
            low, high = (means[at], means[-1 - at]) if len(means) else (least, most)
            return *key, many, min(max(total / many, least), most), low, high

        for batch in batches:
            done = []
            series, ticks = batch["series"].to_pylist(), batch["tick"].to_pylist()
            values, seeds = batch["value"].to_numpy(), batch["seed"].to_numpy().view(np.uint64)
            for start in range(0, len(ticks), 256):
                weights = redraw_weights(seeds[start:start + 256], redraws)
                for k, weight in enumerate(weights, start):
                    value = values[k]
                    if (series[k], ticks[k]) != key:
                        if key:
                            done.append(row())
                        key, many, total, least, most = (series[k], ticks[k]), 0, 0.0, value, value
                        drawn, weighted = np.zeros(redraws), np.zeros(redraws)
                    many, total, least, most = many + 1, total + value, min(least, value), max(most, value)
                    drawn += weight
                    weighted += weight * value
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names)
        if key:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(row())], names)

    rows = best.select("series", "tick", "experiment", "value", F.xxhash64("series", "experiment").alias("seed"))
    return rows.repartition("series", "tick").sortWithinPartitions("series", "tick", "experiment").mapInArrow(
        sums, "series string, tick bigint, experiments bigint, value double, low double, high double")


def best_fitness_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-fitness chart with a 95 percent confidence band."""
    return band(_best_per_tick(spark, tables_dir))


# --- targets ----------------------------------------------------------------------

def target_profile(spark: SparkSession, tables_dir: str,
                   targets: tuple[float, ...] = (-1000.0, -500.0, -100.0, -50.0)) -> DataFrame:
    """Share of runs and target fitnesses that each series has reached by each tick.

    Experiments that ended before a tick still count, with what they reached.
    """
    best = materialize(_best_per_tick(spark, tables_dir))
    wanted = sorted(set(targets))
    hits = best.groupBy("series", "experiment").agg(
        F.array(*(F.min(F.when(F.col("value") >= t, F.col("tick"))) for t in wanted)).alias("hits"))
    pairs = hits.groupBy("series").agg((F.count("*") * len(wanted)).alias("pairs"))
    new = hits.select("series", F.explode("hits").alias("tick")).where("tick is not null")
    steps = (best.select("series", "tick", F.lit(0).alias("n")).union(new.select("series", "tick", F.lit(1)))
             .groupBy("series", "tick").agg(F.sum("n").alias("n")))
    # One row for each tick of a series, however many runs it has.
    reached = F.expr("sum(n) over (partition by series order by tick)")
    return steps.select("series", "tick", reached.alias("reached")).join(pairs, "series").select(
        "series", "tick", "pairs", "reached", (F.col("reached") / F.col("pairs")).alias("share"))


# --- totals at every level --------------------------------------------------------

LEVELS = {"all": [], "series": ["series"], "experiment": ["series", "experiment"],
          "node": ["series", "experiment", "node"], "island": ["series", "experiment", "node", "origin"]}


def measurement_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, reproductions, mean energy and best fitness of everything, each series, experiment, node and island.

    Islands are totalled first; the levels above are grouping sets of that small table.
    """
    rows = E.accepted(read_lines(spark, tables_dir, CONSOLE_LINES), [
        "series", "experiment", "node", "origin",
        *(E.metric(m).alias(m) for m in ("reproduction", "total_energy", "best_fitness"))])
    keys = LEVELS["island"]
    islands = rows.groupBy(*keys).agg(
        F.count("*").alias("entries"), F.sum("reproduction").alias("reproduction"), F.sum("total_energy").alias("energy"),
        F.count("total_energy").alias("energies"), F.max("best_fitness").alias("best"))
    # Each key that a level leaves out sets one bit, so missing names can't be taken for totals.
    level: Column = F.lit(None)
    for name, kept in LEVELS.items():
        level = F.when(F.grouping_id() == 2 ** (len(keys) - len(kept)) - 1, name).otherwise(level)
    return islands.groupingSets([[F.col(c) for c in kept] for kept in LEVELS.values()], *map(F.col, keys)).agg(
        level.alias("level"), F.sum("entries").alias("entries"), F.coalesce(F.sum("reproduction"), F.lit(0.0)).alias("reproduction"),
        F.try_divide(F.sum("energy"), F.sum("energies")).alias("mean_energy"), F.max("best").alias("best")).where(
        "entries > 0").select("level", *keys, "entries", "reproduction", "mean_energy", "best")
