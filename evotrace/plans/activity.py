"""What nodes and islands were doing when: sessions, lag, shifts of throughput, errors in context."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evotrace.functions import columns as C
from evotrace.functions import patterns as P
from evotrace.operators import entries as E
from evotrace.operators import readings as R
from evotrace.operators import scans
from evotrace.sources.tables import CONSOLE_LINES, ISLAND_LINES, METRIC_LINES, distinct_lines, read_lines, table_path


def _folder() -> Column:
    return F.regexp_replace("path", "/[^/]*$", "")


def _folder_keys() -> list[Column]:
    """series, experiment and node of a log folder."""
    return [C.segment_below(E.LOG_ROOT, "folder").alias("series"), C.segment_from_end(2, "folder").alias("experiment"),
            C.segment_from_end(1, "folder").alias("node")]


# --- sessions ---------------------------------------------------------------------

def node_activity_sessions(spark: SparkSession, tables_dir: str, silence: int = 60) -> DataFrame:
    """Stretches in which a node wrote its log, parted by at least ``silence`` seconds without a line.

    Lines written late count at their clock. ``silent_ms`` is the silence before a session.
    """
    lines = read_lines(spark, tables_dir, CONSOLE_LINES).select("path", "line_no", C.line_clock().alias("clock"))
    lines = distinct_lines(lines.where("clock is not null")).select(_folder().alias("folder"), "clock")
    # Many lines share a clock. Counting those first leaves less to sort.
    clocks = lines.groupBy("folder", "clock").agg(F.count("*").alias("n"))
    # Windows that only touch are joined, so the gap ends a millisecond, the clocks' unit, before the silence.
    gap = F.session_window("clock", f"{1000 * silence - 1} milliseconds")
    sessions = clocks.groupBy("folder", gap).agg(
        F.min("clock").alias("start_at"), F.max("clock").alias("end_at"), F.sum("n").alias("lines"))
    before = F.lag("end_at").over(Window.partitionBy("folder").orderBy("start_at"))
    return sessions.select("folder", *_folder_keys(), "start_at", "end_at", "lines",
                           (F.unix_millis("start_at") - F.unix_millis(before)).alias("silent_ms"))


# --- lag --------------------------------------------------------------------------

def island_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many ticks each island trails the fastest one of its run, at every minute.

    An island keeps its last tick in minutes without a line, until the run's last minute.
    """
    entries = E.accepted(read_lines(spark, tables_dir, CONSOLE_LINES), ["origin", "tick", C.line_clock().alias("clock")],
                         layout=E.WITH_ROTATED, distinct=False, where=C.line_clock().isNotNull())
    minutes = entries.groupBy(_folder().alias("folder"), "origin", F.date_trunc("minute", "clock").alias("minute")).agg(
        F.max(F.struct("clock", "tick"))["tick"].alias("tick"))
    minutes = minutes.withColumn("run", F.regexp_replace("folder", "/[^/]*$", ""))
    runs = minutes.groupBy("run").agg(F.max("minute").alias("last"))
    after = F.lead("minute").over(Window.partitionBy("folder", "origin").orderBy("minute"))
    until = F.coalesce(F.col("next") - F.expr("interval 1 minute"), F.col("last"))
    grid = minutes.withColumn("next", after).join(runs, "run").select(
        "run", "folder", "origin", "tick", F.explode(F.sequence("minute", until, F.expr("interval 1 minute"))).alias("minute"))
    fastest = grid.groupBy("run", "minute").agg(F.max("tick").alias("fastest"))
    return grid.join(fastest, ["run", "minute"]).select(
        "folder", *_folder_keys(), "origin", "minute", "tick", "fastest", (F.col("fastest") - F.col("tick")).alias("lag"))


# --- shifts -----------------------------------------------------------------------

def segments(x: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """Start and end of the stretches of x that keep one level, by binary segmentation.

    A stretch is cut where that lowers the squared deviations from the mean most, as long
    as they fall by more than ``penalty`` times the noise times ln(n). Half the mean squared step
    between neighbours measures the noise, which a few shifts of level hardly change.
    """
    noise = float(np.mean(np.diff(x) ** 2)) / 2 if len(x) > 1 else 0.0
    found, open_ = [], [(0, len(x))]
    while open_:
        start, end = open_.pop()
        n = end - start
        if noise and n > 1:
            size = np.arange(1, n)
            above = np.cumsum(x[start:end] - x[start:end].mean())[:-1]
            gain = above**2 * n / (size * (n - size))
            best = gain.max()
            if best > penalty * noise * np.log(len(x)):
                cut = start + 1 + int(np.argmax(gain >= best * (1 - 1e-9)))
                open_ += [(cut, end), (start, cut)]
                continue
        found.append((start, end))
    return found


def throughput_shifts(spark: SparkSession, tables_dir: str, penalty: float = 3.0) -> DataFrame:
    """Stretches of each run with one level of reproductions per tick.

    The log is totalled to one number per tick before a task takes a run's series, 16 bytes a tick.
    """
    samples = E.samples(read_lines(spark, tables_dir, CONSOLE_LINES), "reproduction", layout=E.WITH_ROTATED)
    ticks = samples.groupBy("series", "experiment", "tick").agg(F.sum("value").alias("x"))

    def cut(table: pa.Table) -> pa.Table:
        table = table.sort_by("tick")
        x, tick = table["x"].to_numpy(), table["tick"].to_numpy()
        parts = segments(x, penalty)
        rows = [(k, tick[a], tick[b - 1], b - a, x[a:b].mean()) for k, (a, b) in enumerate(parts, 1)]
        return pa.table([*([table[c][0].as_py()] * len(rows) for c in ("series", "experiment")), *map(list, zip(*rows))],
                        ["series", "experiment", "segment", "first_tick", "last_tick", "ticks", "level"])

    return ticks.groupBy("series", "experiment").applyInArrow(
        cut, "series string, experiment string, segment bigint, first_tick bigint, last_tick bigint, ticks bigint, level double")


# --- errors -----------------------------------------------------------------------

def error_population_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every error of an island with the size of its population just before.

    ``age`` is how old that reading was, in seconds. Errors of unknown islands, or before the first
    reading, have no size.
    """
    origin = F.regexp_extract("line", P.CLOCK_PREFIX + r"\s+\[error\]\s+(<\d+\.\d+\.\d+>)(?:\s|$)", 2)
    errors = distinct_lines(read_lines(spark, tables_dir, ISLAND_LINES).where(F.col("line").contains("[error]")).select(
        "path", "line_no", C.line_clock().alias("clock"), origin.alias("origin")).where("origin <> '' and clock is not null"))
    islands = spark.read.parquet(table_path(tables_dir, "population_islands")).select(
        F.col("log_path").alias("path"), "origin", "folder")
    errors = errors.join(islands, ["path", "origin"], "left").withColumn("second", F.unix_seconds("clock"))
    sizes = R.last_per_timestamp(R.readings(read_lines(spark, tables_dir, METRIC_LINES), distinct=False,
                                            where=F.col("path").endswith("/agents_count")).select(
        "path", "line_no", "timestamp", "value")).where("not isnan(value) and abs(value) < double('inf')")
    known = sizes.select(_folder().alias("folder"), F.col("timestamp").alias("second"),
                         F.struct("timestamp", "value").alias("reading"))
    asked = errors.where("folder is not null")
    both = known.unionByName(asked, allowMissingColumns=True)
    seen = scans.last_known(both, ["folder"], "second", "reading", "before").where("path is not null")
    columns = ["path", "line_no", "clock", "origin", "folder"]
    return seen.select(*columns, F.col("before.value").alias("agents_count"),
                       (F.col("second") - F.col("before.timestamp")).alias("age")).unionByName(
        errors.where("folder is null").select(*columns), allowMissingColumns=True)
