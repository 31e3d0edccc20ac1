"""Jobs over per-population metric files (fitness, agents_count, energy, reproduction)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evotrace.functions import columns as C
from evotrace.operators import curves, scans
from evotrace.operators import readings as R
from evotrace.session import materialize, work_dir, written
from evotrace.sources.tables import METRIC_LINES, in_small_tasks, read_lines
from evotrace.streaming import changelog

FITNESS_FLOOR = -10000.0
EMPTY_BELOW = 10.0


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, tables_dir, METRIC_LINES)


# --- typed tables -----------------------------------------------------------------

def metric_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of typed readings with path keys, as written; malformed rows are left to metric_rejects."""
    return written(R.readings(_lines(spark, tables_dir)), "metric-readings")


def metric_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that are not an integer timestamp and a number, with the reason."""
    return R.rejects(_lines(spark, tables_dir))


def upsert_readings(lines: DataFrame, table_dir: str, batch_id: int) -> None:
    """Merge the readings of a batch of lines into a stored table keyed by path and timestamp.

    The larger line_no wins, so batches may come in any order, and again.
    """
    new = R.readings(lines, distinct=False).select("path", "timestamp", "value", "line_no")
    changelog.merge_batch(new, table_dir, batch_id,
                          lambda rows: R.last_per_timestamp(in_small_tasks(rows, "path", "timestamp")))


def metric_readings_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored (path, timestamp)-keyed table after merging all readings, here as one batch."""
    table = work_dir(spark, "metric-readings-upsert")
    upsert_readings(_lines(spark, tables_dir), table, 0)
    return changelog.read_current(spark, table, "path string, timestamp bigint, value double, line_no bigint")


def metric_file_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metric file on its own axis of seconds since its first timestamp."""
    r = R.readings(_lines(spark, tables_dir), distinct=False).select("path", "line_no", "timestamp", "value")
    won = R.file_seconds(R.last_per_timestamp(r))
    return R.with_keys(won).select("path", "series", "experiment", "population", "metric",
                                   "second", "value")


# --- charts -----------------------------------------------------------------------

def fitness_floor_curve(lines: DataFrame, floor: float = FITNESS_FLOOR,
                        root: str = R.RESULTS_ROOT) -> DataFrame:
    """Mean over experiments of the smallest fitness above ``floor`` per second."""
    f = R.metric_files(lines, "fitness", root)
    kept = f.where((F.col("value") > floor) & ~F.isnan("value"))
    return curves.mean_across_experiments(kept, F.min, x="second").withColumnRenamed("second", "tick")


def min_fitness_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric-file fitness chart, ordered by series and second."""
    return curves.chart(fitness_floor_curve(_lines(spark, tables_dir)), "min-fitness", "series", "tick")


def agents_panel(lines: DataFrame, root: str = R.RESULTS_ROOT) -> DataFrame:
    """Min, max, mean and total population size per second, averaged over experiments.

    One read of the agents_count files feeds all four statistics.
    """
    a = R.metric_files(lines, "agents_count", root)
    finite = a.where(~F.isnan("value") & (F.abs("value") != F.lit(float("inf"))))
    v = F.col("value")
    per_exp = finite.groupBy("series", "experiment", "second").agg(
        F.min(v).alias("mn"), F.max(v).alias("mx"), F.avg(v).alias("av"), F.sum(v).alias("tot"))
    out = per_exp.groupBy("series", "second").agg(
        *[curves.truncate_count(F.avg(c)).alias(name)
          for c, name in (("mn", "min_agents"), ("mx", "max_agents"), ("av", "avg_agents"),
                          ("tot", "total_agents"))])
    return out.withColumnRenamed("second", "tick")


def non_finite_readings(lines: DataFrame, metric: str = "agents_count",
                        root: str = R.RESULTS_ROOT) -> DataFrame:
    """Winning readings of a metric's files whose value is NaN or infinite.

    The population-size charts leave these out; this is their report:
    path, second, line_no, value, reason.
    """
    a = R.metric_files(lines, metric, root)
    v = F.col("value")
    return (a.where(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
            .select("path", "second", "line_no", "value", F.lit("non_finite").alias("reason")))


def agents_count_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-finite agents counts that the population-size charts leave out."""
    return non_finite_readings(_lines(spark, tables_dir))


def agents_count_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four population-size curves side by side, ordered by series and second."""
    return curves.chart(agents_panel(_lines(spark, tables_dir)), "agents-count", "series", "tick")


def _panel_column(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    p = agents_panel(_lines(spark, tables_dir))
    return curves.ordered(p.select("series", "tick", F.col(column).alias("value")),
                          "series", "tick")


def agents_count_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean over experiments of the smallest population per second."""
    return _panel_column(spark, tables_dir, "min_agents")


def agents_count_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean over experiments of the largest population per second."""
    return _panel_column(spark, tables_dir, "max_agents")


def agents_count_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean over experiments of the mean population per second."""
    return _panel_column(spark, tables_dir, "avg_agents")


def agents_count_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean over experiments of the total agents per second."""
    return _panel_column(spark, tables_dir, "total_agents")


def empty_populations_curve(lines: DataFrame, below: float = EMPTY_BELOW,
                            root: str = R.RESULTS_ROOT) -> DataFrame:
    """Mean over experiments of the number of populations under ``below`` agents."""
    a = R.metric_files(lines, "agents_count", root)
    per_exp = a.groupBy("series", "experiment", "second").agg(
        F.count_if(F.col("value") < below).alias("n"))
    out = per_exp.groupBy("series", "second").agg(
        curves.truncate_count(F.avg("n")).alias("value"))
    return out.withColumnRenamed("second", "tick")


def empty_populations_chart(spark: SparkSession, tables_dir: str,
                            below: float = EMPTY_BELOW) -> DataFrame:
    """Empty-populations chart, ordered by series and second."""
    return curves.chart(empty_populations_curve(_lines(spark, tables_dir), below),
                        "empty-populations", "series", "tick")


# --- per file ---------------------------------------------------------------------

def _seconds(lines: DataFrame, metric: str) -> DataFrame:
    return R.metric_files(lines, metric, exact_depth=False)


def population_extinctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each population first reached zero agents and whether it came back."""
    a = _seconds(_lines(spark, tables_dir), "agents_count").where(F.col("metric") == "agents_count")
    v = F.col("value")
    agg = a.groupBy("path", "series", "experiment", "population").agg(
        F.min(F.when(v == 0, F.col("second"))).alias("first_zero"),
        F.max(F.when(~F.isnan(v) & (v > 0), F.col("second"))).alias("last_alive"),
        F.count(F.lit(1)).alias("seconds"))
    recovered = F.when(F.col("first_zero").isNotNull(),
                       F.coalesce(F.col("last_alive") > F.col("first_zero"), F.lit(False)))
    return agg.select("path", "series", "experiment", "population", "first_zero",
                      recovered.alias("recovered"), "seconds")


def fitness_agents_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitness and agents count of each population folder, aligned on file seconds.

    Both metrics are read in one pass and pivoted on (folder, second), which
    aligns them without a join.
    """
    lines = _lines(spark, tables_dir)
    r = R.readings(lines, where=C.segment_from_end(1).isin("fitness", "agents_count"), distinct=False)
    won = R.file_seconds(R.last_per_timestamp(
        r.select("path", "line_no", "timestamp", "value")))
    folder = F.regexp_replace("path", "/[^/]*$", "")
    m = C.segment_from_end(1)
    return won.groupBy(folder.alias("folder"), "second").agg(
        F.max(F.when(m == "fitness", F.col("value"))).alias("fitness"),
        F.max(F.when(m == "agents_count", F.col("value"))).alias("agents_count"))


def final_population_fitness(spark: SparkSession, tables_dir: str,
                             floor: float = FITNESS_FLOOR) -> DataFrame:
    """Last usable fitness of every population file and the best it ever reported."""
    f = _seconds(_lines(spark, tables_dir), "fitness").where(F.col("metric") == "fitness")
    kept = f.where((F.col("value") > floor) & ~F.isnan("value"))
    return kept.groupBy("path", "series", "experiment", "population").agg(
        F.max("second").alias("last_second"), F.max_by("value", "second").alias("last_value"),
        F.min("value").alias("min_value"), F.count(F.lit(1)).alias("kept"))


def metric_file_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality report per metric file: rows, rejects, corrections, gaps, disorder."""
    c = materialize(R.classified(_lines(spark, tables_dir)).drop("line"))
    valid = c.where(F.col("reason").isNull()).select("path", "line_no", "timestamp")
    per_ts = valid.groupBy("path", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    ts = per_ts.groupBy("path").agg(
        F.sum(F.col("n") - 1).alias("corrected"), F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"), F.count(F.lit(1)).alias("distinct_ts"))
    prev = scans.previous_value(valid, ["path"], "line_no", "timestamp", "prev_ts")
    unordered = prev.groupBy("path").agg(
        F.count_if(F.col("timestamp") < F.col("prev_ts")).alias("unordered"))
    rows = c.groupBy("path").agg(F.count(F.lit(1)).alias("rows"),
                                 F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    out = rows.join(ts, "path", "left").join(unordered, "path", "left")
    return out.select(
        "path", "rows", "rejected", F.coalesce("corrected", F.lit(0)).cast("bigint").alias("corrected"),
        "first_ts", "last_ts", F.coalesce("distinct_ts", F.lit(0)).alias("distinct_ts"),
        (F.col("last_ts") - F.col("first_ts") + 1 - F.col("distinct_ts")).alias("gaps"),
        F.coalesce("unordered", F.lit(0)).alias("unordered"))


def metric_load_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which loads, each a series and metric, hold rows that can't be read, and the first of them.

    ``readings.strict_load`` refuses the loads that aren't accepted here.
    """
    lines = _lines(spark, tables_dir).where(C.under(R.RESULTS_ROOT) & C.at_depth(R.RESULTS_ROOT, 5, "[^/]+"))
    bad = F.col("reason").isNotNull()
    files = R.classified(lines).groupBy("path").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad_rows"),
        F.min(F.when(bad, F.col("line_no"))).alias("line_no"))
    first = F.min(F.when(F.col("bad_rows") > 0, F.struct("path", "line_no")))
    return (R.with_keys(files).groupBy("series", "metric").agg(
        F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"), F.sum("bad_rows").alias("bad_rows"),
        first.alias("first"))
        .select("series", "metric", "files", "rows", "bad_rows", F.col("first.path").alias("first_bad_path"),
                F.col("first.line_no").alias("first_bad_line_no"), (F.col("bad_rows") == 0).alias("accepted")))


def population_lifetime_summary(spark: SparkSession, tables_dir: str,
                                below: float = EMPTY_BELOW) -> DataFrame:
    """Life of every population: seconds alive, extinctions, recoveries, longest low stretch.

    Per agents_count file on its own time axis (rows of metric_file_seconds):
    alive_seconds = seconds with a count above 0; extinctions = seconds at 0
    whose previous second (in file order) was above 0; recoveries = seconds
    above 0 following one at 0; longest_low = the most consecutive seconds of
    the file below ``below`` agents. NaN counts are neither alive nor low.
    Runs of low seconds are found without a per-file sequential pass: each low
    second takes the latest run start at or before it (a blocked running
    maximum), and runs are grouped on that start.
    """
    a = _seconds(_lines(spark, tables_dir), "agents_count").where(F.col("metric") == "agents_count")
    v = F.col("value")
    state = materialize(a.select(
        "path", "series", "experiment", "population", "second",
        F.when(F.isnan(v), F.lit(None)).otherwise(v > 0).alias("alive"),
        (~F.isnan(v) & (v < below)).alias("low")))
    prev = scans.previous_value(state.withColumn("_s", F.struct("alive", "low")),
                                ["path"], "second", "_s", "_prev")
    starts = prev.withColumn(
        "run_start", F.when(F.col("low") & ~F.coalesce(F.col("_prev.low"), F.lit(False)),
                            F.col("second")))
    runs = scans.running_max(starts, ["path"], "second", "run_start", "current_run")
    per_run = runs.groupBy("path", "series", "experiment", "population", "current_run").agg(
        F.count(F.lit(1)).alias("seconds"),
        F.count_if("low").alias("low_seconds"),
        F.count_if(F.col("alive")).alias("alive_seconds"),
        F.count_if((F.col("alive") == F.lit(False)) & (F.col("_prev.alive") == F.lit(True)))
        .alias("extinctions"),
        F.count_if((F.col("alive") == F.lit(True)) & (F.col("_prev.alive") == F.lit(False)))
        .alias("recoveries"))
    return per_run.groupBy("path", "series", "experiment", "population").agg(
        F.sum("seconds").alias("seconds"), F.sum("alive_seconds").alias("alive_seconds"),
        F.sum("extinctions").alias("extinctions"), F.sum("recoveries").alias("recoveries"),
        F.coalesce(F.max(F.when(F.col("current_run").isNotNull(), F.col("low_seconds"))),
                   F.lit(0)).alias("longest_low"))
