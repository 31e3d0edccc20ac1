"""Per-experiment analyses of measurement entries from node console logs.

The per-experiment best fitness at a tick, m(t), is the largest best_fitness
any node or island of the experiment wrote for that tick; most jobs here start
from that table (one row per series, experiment and tick), which is far smaller
than the entries it comes from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evotrace.functions import columns as C
from evotrace.operators import curves, scans
from evotrace.operators import entries as E
from evotrace.plans import throughput
from evotrace.session import materialize, work_dir
from evotrace.sources.tables import CONSOLE_LINES, read_lines

EXPERIMENT = ["series", "experiment"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, tables_dir, CONSOLE_LINES)


def experiment_best(lines: DataFrame, root: str = E.LOG_ROOT) -> DataFrame:
    """m(t): series, experiment, tick, value = largest best_fitness at that tick.

    Max is idempotent, so copies of a line need no deduplication here.
    """
    s = E.samples(lines, "best_fitness", root=root, distinct=False)
    return curves.per_experiment(s, F.max)


# --- typed tables -----------------------------------------------------------------

def measurement_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed entries table, keyed by (path, line_no), written with its rejects beside it."""
    out = work_dir(spark, "measurement-entries")
    write_entries(_lines(spark, tables_dir), f"{out}/entries", f"{out}/rejects")
    return spark.read.parquet(f"{out}/entries")


def rotated_log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement entries of the rotated parts (console.log.<n>) of node logs.

    The standard jobs read only current console.log files; this table keeps the
    older, rotated history auditable with the same columns and keys.
    """
    return E.accepted(_lines(spark, tables_dir), layout=E.ROTATED_ONLY)


def console_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries with a bad number or without best_fitness, with the raw line."""
    return E.reject_reasons(_lines(spark, tables_dir))


def metric_samples(spark: SparkSession, tables_dir: str, name: str = "total_energy") -> DataFrame:
    """One named metric of every accepted entry as samples keyed by experiment and tick."""
    return E.samples(_lines(spark, tables_dir), name)


def write_entries(lines: DataFrame, entries_dir: str, rejects_dir: str,
                  root: str = E.LOG_ROOT, mode: str = "errorifexists") -> None:
    """Write the entries table keyed by (path, line_no) and its rejects.

    The rows are a function of the input alone, so a rerun on the same input
    (with ``mode="overwrite"`` chosen by the caller) leaves the tables unchanged.
    """
    E.accepted(lines, root=root).write.mode(mode).parquet(entries_dir)
    E.reject_reasons(lines, root=root).where("reason = 'bad_number'").write.mode(mode).parquet(rejects_dir)


# --- per experiment and tick ------------------------------------------------------

def experiment_tick_stats(spark: SparkSession, tables_dir: str,
                          name: str = "best_fitness") -> DataFrame:
    """Min, max, mean, sum and count of one metric per experiment and tick."""
    s = E.samples(_lines(spark, tables_dir), name)
    v = F.col("value")
    return s.groupBy("series", "experiment", "tick").agg(
        F.min(v).alias("min_value"), F.max(v).alias("max_value"),
        F.avg(v).alias("avg_value"), F.sum(v).alias("sum_value"),
        F.count(F.lit(1)).alias("entries"))


def island_best_fitness_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best fitness of every island (node and origin process) at every tick."""
    s = E.samples(_lines(spark, tables_dir), "best_fitness",
                  keys=("series", "experiment", "node", "origin", "tick"))
    return s.groupBy("series", "experiment", "node", "origin", "tick").agg(
        F.max("value").alias("value"), F.count(F.lit(1)).alias("entries"))


def measurement_clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wall-clock spread between the entries of one experiment for one tick."""
    e = E.accepted(_lines(spark, tables_dir),
                   ["series", "experiment", "tick", C.utc_clock(F.col("clock_text")).alias("clock")])
    out = e.groupBy("series", "experiment", "tick").agg(
        F.count(F.lit(1)).alias("entries"),
        F.min("clock").alias("first_clock"), F.max("clock").alias("last_clock"))
    return out.withColumn(
        "skew_ms", F.unix_millis("last_clock") - F.unix_millis("first_clock"))


def long_run_hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-by-hour summary of each run: entries, best fitness, mean energy, reproductions."""
    e = E.accepted(_lines(spark, tables_dir), [
        "series", "experiment",
        F.floor((F.col("tick") - 1) / 3600).cast("bigint").alias("hour"),
        E.metric("best_fitness").alias("bf"), E.metric("total_energy").alias("te"),
        E.metric("reproduction").alias("rp")])
    return e.groupBy("series", "experiment", "hour").agg(
        F.count(F.lit(1)).alias("entries"), F.max("bf").alias("best"),
        F.avg("te").alias("mean_energy"),
        F.coalesce(F.sum("rp"), F.lit(0.0)).alias("reproduction"))


def energy_fitness_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of mean energy and best fitness over an experiment's ticks."""
    e = E.accepted(_lines(spark, tables_dir), [
        "series", "experiment", "tick",
        E.metric("total_energy").alias("te"), E.metric("best_fitness").alias("bf")])
    per_tick = e.groupBy("series", "experiment", "tick").agg(
        F.avg("te").alias("e"), F.max("bf").alias("m"))
    both = F.col("e").isNotNull() & F.col("m").isNotNull()
    pe, pm = F.when(both, F.col("e")), F.when(both, F.col("m"))
    agg = per_tick.groupBy("series", "experiment").agg(
        F.count(pe).alias("pairs"), F.corr(pe, pm).alias("r"),
        F.var_samp(pe).alias("ve"), F.var_samp(pm).alias("vm"))
    ok = (F.col("pairs") >= 2) & (F.col("ve") > 0) & (F.col("vm") > 0)
    return agg.select("series", "experiment", "pairs",
                      F.when(ok, F.col("r")).alias("correlation"))


# --- per experiment ---------------------------------------------------------------

def experiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overview per experiment: nodes, islands, entries, tick range, final and best fitness.

    The log is read once. Entries are combined at once by blocks of 64 lines and 16 ticks of an island: bits
    mark the lines and ticks seen, so copies count once, and each tick of a block keeps its best fitness. All
    of these are plain numbers, which Spark aggregates by hashing instead of sorting the entries in memory.
    """
    e = E.accepted(_lines(spark, tables_dir), ["origin", "tick", E.metric("best_fitness").alias("bf")], distinct=False)
    slots = [f"best_{k}" for k in range(16)]
    blocks = e.groupBy("path", "origin", F.shiftright("line_no", 6).alias("lines_from"), F.shiftright("tick", 4).alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(line_no & 63))")).alias("lines"),
        F.bit_or(F.expr("shiftleft(1L, int(tick & 15))")).alias("ticks"),
        F.min("tick").alias("first_tick"), F.max("tick").alias("last_tick"), F.max("bf").alias("best"),
        *(F.max(F.when(F.expr("tick & 15") == k, F.col("bf"))).alias(slot) for k, slot in enumerate(slots)))
    keyed = blocks.withColumns({"series": C.segment_below(E.LOG_ROOT), "experiment": C.segment_from_end(3),
                                "node": C.segment_from_end(2)})
    # One row for each block of ticks, each node and each island of an experiment.
    sets = [[*EXPERIMENT, "block"], [*EXPERIMENT, "node"], [*EXPERIMENT, "node", "origin"]]
    parts = keyed.groupingSets(sets, *EXPERIMENT, "block", "node", "origin").agg(
        F.grouping("block").alias("no_block"), F.grouping("origin").alias("no_origin"),
        F.sum(F.bit_count("lines")).alias("entries"), F.bit_count(F.bit_or("ticks")).alias("ticks"),
        F.min("first_tick").alias("first_tick"), F.max("last_tick").alias("last_tick"), F.max("best").alias("best"),
        *(F.max(slot).alias(slot) for slot in slots))
    of_block, of_island = F.col("no_block") == 0, F.col("no_origin") == 0
    at_last = F.get(F.array(*slots), F.expr("int(last_tick & 15)"))
    return parts.groupBy(*EXPERIMENT).agg(
        F.count_if(~of_block & ~of_island).alias("nodes"), F.count_if(of_island).alias("islands"),
        F.sum(F.when(of_block, F.col("entries"))).alias("entries"),
        F.min("first_tick").alias("first_tick"), F.max("last_tick").alias("last_tick"),
        F.coalesce(F.sum(F.when(of_block, F.col("ticks"))), F.lit(0)).cast("bigint").alias("ticks"),
        F.max_by(at_last, F.when(of_block, F.col("last_tick"))).alias("final_best"), F.max("best").alias("overall_best"))


def search_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-fitness improvement per thousand reproductions, per experiment.

    m(t) at the first and last tick having best fitness give the improvement;
    reproductions are summed over all the experiment's entries (copies once).
    One aggregate over the entries feeds both, so the logs are read once:
    series, experiment, first_best, final_best, improvement, reproductions,
    gain_per_1000 (NULL without reproductions).
    """
    bf, rp = E.metric("best_fitness"), E.metric("reproduction")
    e = E.accepted(_lines(spark, tables_dir), ["series", "experiment", "tick",
                                               bf.alias("bf"), rp.alias("rp")])
    per_tick = e.groupBy(*EXPERIMENT, "tick").agg(F.max("bf").alias("m"), F.sum("rp").alias("rp"))
    has_m = F.col("m").isNotNull()
    out = per_tick.groupBy(*EXPERIMENT).agg(
        F.min(F.when(has_m, F.struct("tick", "m"))).alias("first"),
        F.max(F.when(has_m, F.struct("tick", "m"))).alias("last"),
        F.coalesce(F.sum("rp"), F.lit(0.0)).alias("reproductions"))
    improvement = F.col("last.m") - F.col("first.m")
    return (out.where(F.col("first").isNotNull())
            .select(*EXPERIMENT, F.col("first.m").alias("first_best"),
                    F.col("last.m").alias("final_best"), improvement.alias("improvement"),
                    "reproductions",
                    F.when(F.col("reproductions") > 0,
                           improvement / F.col("reproductions") * 1000).alias("gain_per_1000")))


def time_to_target(spark: SparkSession, tables_dir: str, target: float = -500.0) -> DataFrame:
    """First tick at which an experiment's best fitness reaches ``target``."""
    m = experiment_best(_lines(spark, tables_dir))
    hit = F.when(F.col("value") >= F.lit(target), F.struct("tick", "value"))
    return (m.groupBy(*EXPERIMENT).agg(F.min(hit).alias("hit"))
            .select(*EXPERIMENT, F.col("hit.tick").alias("first_tick"),
                    F.col("hit.value").alias("best_at_first")))


def expected_running_time(spark: SparkSession, tables_dir: str,
                          targets: tuple[float, ...] = (-1000.0, -500.0, -100.0, -50.0)) -> DataFrame:
    """Mean ticks a configuration needs to reach each target fitness, failed runs included.

    All ticks spent, up to success or to the end of runs that never get there, are divided by
    the number of successes; NULL if there are none.
    """
    m = experiment_best(_lines(spark, tables_dir))
    targets = sorted({float(t) for t in targets})
    runs = m.groupBy(*EXPERIMENT).agg(F.max("tick").alias("last_tick"), F.array(*(
        F.struct(F.lit(t).alias("target"), F.min(F.when(F.col("value") >= t, F.col("tick"))).alias("first_tick"))
        for t in targets)).alias("reached"))
    return (runs.select("series", "last_tick", F.inline("reached")).groupBy("series", "target").agg(
        F.count(F.lit(1)).alias("experiments"), F.count("first_tick").alias("successes"),
        F.try_divide(F.sum(F.coalesce("first_tick", "last_tick")), F.count("first_tick")).alias("expected_ticks")))


def series_rank_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank-sum test for every two series: does one reach better fitness than chance explains?

    superiority is the share of pairings of their experiments that series_a wins, ties counting
    half. Pairings are counted from running totals over the sorted fitness values, never listed.
    """
    best = (experiment_best(_lines(spark, tables_dir)).groupBy(*EXPERIMENT).agg(F.max("value").alias("x"))
            .groupBy("series", "x").agg(F.count(F.lit(1)).cast("double").alias("n")))
    best = materialize(best)
    others = best.select(F.col("series").alias("other")).distinct()
    mine, other = F.col("series"), F.col("other")
    first = mine < other
    values = (best.join(others, mine != other)       # one row per series: the result has one per pair of them
              .groupBy(F.least(mine, other).alias("series_a"), F.greatest(mine, other).alias("series_b"), "x")
              .agg(F.sum(F.when(first, F.col("n")).otherwise(0.0)).alias("a"),
                   F.sum(F.when(first, 0.0).otherwise(F.col("n"))).alias("b")))
    below = Window.partitionBy("series_a", "series_b").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    tied = F.col("a") + F.col("b")
    sums = (values.withColumn("below", F.coalesce(F.sum("b").over(below), F.lit(0.0)))
            .groupBy("series_a", "series_b").agg(
                F.sum("a").alias("a"), F.sum("b").alias("b"),
                F.sum(F.col("a") * (F.col("below") + F.col("b") / 2)).alias("won"),
                F.sum(tied * tied * tied - tied).alias("ties")))
    pairings, n = F.col("a") * F.col("b"), F.col("a") + F.col("b")
    deviation = F.sqrt(pairings / 12 * (n + 1 - F.col("ties") / (n * (n - 1))))
    return (sums.withColumn("superiority", F.col("won") / pairings)
            .withColumn("z", F.when(deviation > 0, (F.col("superiority") - 0.5) * pairings / deviation))
            .select("series_a", "series_b", F.col("a").cast("bigint").alias("n_a"), F.col("b").cast("bigint").alias("n_b"),
                    "superiority", "z", (F.abs("z") > 1.96).alias("significant")))


def best_so_far(lines: DataFrame, root: str = E.LOG_ROOT) -> DataFrame:
    """m(t) with the running maximum over the experiment's ticks up to t."""
    m = experiment_best(lines, root)
    return scans.running_max(m, EXPERIMENT, "tick", "value", "best_so_far")


def running_best_fitness_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean over experiments of the best fitness found so far, per series and tick."""
    b = best_so_far(_lines(spark, tables_dir))
    curve = b.groupBy("series", "tick").agg(F.avg("best_so_far").alias("value"))
    return curves.ordered(curve, "series", "tick")


def best_fitness_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of m(t) over experiments."""
    m = experiment_best(_lines(spark, tables_dir))
    v = F.col("value")
    return m.groupBy("series", "tick").agg(
        F.count(F.lit(1)).alias("experiments"), F.avg(v).alias("mean_value"),
        F.stddev_samp(v).alias("stddev_value"), F.min(v).alias("min_value"),
        F.max(v).alias("max_value"))


def fitness_plateaus(spark: SparkSession, tables_dir: str, min_ticks: int = 20) -> DataFrame:
    """Maximal runs of ticks where an experiment's best-so-far fitness did not improve.

    A tick improves when m(t) exceeds the maximum of all earlier ticks. The
    best-so-far value is constant over a run of non-improving ticks and differs
    between runs, so grouping non-improving ticks by it yields the plateaus
    without a per-experiment sequential pass.
    """
    m = experiment_best(_lines(spark, tables_dir))
    prior = scans.running_max(m, EXPERIMENT, "tick", "value", "before", inclusive=False)
    flat = prior.where(F.col("before").isNotNull() & (F.col("value") <= F.col("before")))
    runs = flat.groupBy(*EXPERIMENT, F.col("before").alias("level")).agg(
        F.min("tick").alias("start_tick"), F.max("tick").alias("end_tick"),
        F.count(F.lit(1)).alias("ticks"))
    return (runs.where(F.col("end_tick") - F.col("start_tick") + 1 >= min_ticks)
            .select(*EXPERIMENT, "start_tick", "end_tick", "ticks", "level"))


def series_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per series: experiments, final and best curve value, and throughput.

    The logs are parsed once into one small table per experiment and tick
    holding both the best fitness (any depth) and the reproductions counted by
    the throughput job (fixed-depth logs, inside the window); the curve and the
    throughput branch from it, with its lineage cut in the shared folder.
    """
    bf, rp = E.metric("best_fitness"), E.metric("reproduction")
    tick = F.col("tick")
    counted = (E.file_filter(E.FIXED_DEPTH) & (tick > throughput.LOW_TICK)
               & (tick < throughput.HIGH_TICK))
    e = E.accepted(_lines(spark, tables_dir),
                   ["series", "experiment", "tick", bf.alias("bf"),
                    F.when(counted, rp).alias("rp")],
                   where=bf.isNotNull() | rp.isNotNull())
    per_tick = materialize(e.groupBy(*EXPERIMENT, "tick").agg(
        F.max("bf").alias("m"), F.sum("rp").alias("rp"), F.count("rp").alias("n_rp")))
    m = per_tick.where(F.col("m").isNotNull())
    per_series = (m.groupBy("series", "tick").agg(F.avg("m").alias("value"))
                  .groupBy("series").agg(
                      F.max("tick").alias("last_tick"),
                      F.max_by("value", "tick").alias("final_value"),
                      F.max("value").alias("best_value")))
    experiments = (m.groupBy("series").agg(F.count_distinct("experiment").alias("experiments")))
    rates = (per_tick.where(F.col("n_rp") > 0)
             .withColumn("_n", C.digits_to_long(F.col("series"))).where(F.col("_n").isNotNull())
             .groupBy("_n", "experiment")
             .agg((F.sum("rp") / F.lit(throughput.DURATION)).alias("rate")))
    tp = rates.groupBy("_n").agg(F.avg("rate").alias("throughput"))
    out = (per_series.join(experiments, "series")
           .withColumn("_n", C.digits_to_long(F.col("series")))
           .join(tp, "_n", "left"))
    return out.select("series", "experiments", "last_tick", "final_value", "best_value",
                      "throughput")


def metric_name_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric names seen in payloads per series: entries, experiments, value range.

    Entries are combined at once by blocks of 64 lines of a file. Bits mark the lines that hold a metric, so copies
    count once, and only numbers are aggregated, which Spark does by hashing instead of sorting all pairs.
    """
    e = E.parsed(_lines(spark, tables_dir)).where(~F.col("bad_number"))
    pairs = e.select("path", "line_no", "series", "experiment",
                     F.explode("metrics").alias("metric", "value"))
    blocks = pairs.groupBy("path", "series", "experiment", "metric", F.shiftright("line_no", 6).alias("lines_from")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(line_no & 63))")).alias("lines"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    return blocks.groupBy("series", "metric").agg(
        F.sum(F.bit_count("lines")).alias("entries"),
        F.count_distinct("experiment").alias("experiments"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))


def node_clock_drift(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """How far each node's log clock runs ahead of or behind the rest of its experiment.

    For every experiment and tick the median clock over its entries is the
    reference; a node's offset at that tick is its earliest entry clock minus
    that median, in milliseconds. One row per (series, experiment, node):
    ticks compared, median_offset_ms, max_abs_offset_ms. Medians are
    approximate percentiles, so the plan stays one aggregate per tick.
    """
    e = E.accepted(_lines(spark, tables_dir), [
        "series", "experiment", "node", "tick",
        F.unix_millis(C.utc_clock(F.col("clock_text"))).alias("ms")])
    e = e.where(F.col("ms").isNotNull())
    per_node = e.groupBy("series", "experiment", "node", "tick").agg(F.min("ms").alias("ms"))
    median = e.groupBy("series", "experiment", "tick").agg(
        F.percentile_approx("ms", 0.5, accuracy).alias("median_ms"))
    off = (per_node.join(median, ["series", "experiment", "tick"])
           .withColumn("offset", F.col("ms") - F.col("median_ms")))
    return off.groupBy("series", "experiment", "node").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.percentile_approx("offset", 0.5, accuracy).alias("median_offset_ms"),
        F.max(F.abs("offset")).alias("max_abs_offset_ms"))


# --- approximate ------------------------------------------------------------------

def approx_best_fitness_quantiles(spark: SparkSession, tables_dir: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of m(t) over experiments, from mergeable summaries."""
    m = experiment_best(_lines(spark, tables_dir))
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (m.groupBy("series", "tick")
            .agg(F.count(F.lit(1)).alias("experiments"), q.alias("q"))
            .select("series", "tick", "experiments",
                    F.col("q")[0].alias("median_value"), F.col("q")[1].alias("p90_value")))


def approx_distinct_islands(spark: SparkSession, tables_dir: str, lg_entries: int = 12) -> DataFrame:
    """Distinct islands and experiments per series from theta sketches.

    A theta sketch with 2^12 nominal entries is exact below 4096 distinct
    values and has about 1.6% relative standard error above; the per-series
    buffers are fixed-size and merge across partitions.
    """
    e = E.accepted(_lines(spark, tables_dir), ["series", "experiment", "node", "origin"],
                   distinct=False)
    island = F.to_json(F.array("experiment", "node", "origin"))
    return e.groupBy("series").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(island, lg_entries)).alias("islands"),
        F.theta_sketch_estimate(F.theta_sketch_agg("experiment", lg_entries)).alias("experiments"))
