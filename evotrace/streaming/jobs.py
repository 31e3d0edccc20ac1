"""Structured Streaming jobs over line tables that grow while runs are going on.

Every job reads a line table as a Parquet file stream, keeps its progress in a
checkpoint, and writes exactly once: file sinks record committed batches in
their own log, and ``foreachBatch`` writers add a folder for each attempt of a
batch, of which readers take one. A line delivered twice must count once however late it
arrives, so no watermark is set; ``once.each_line_once`` drops copies with a small state.

The ``*_stream`` functions start a query and return it; the jobs taking
``(spark, tables_dir)`` run the stream over everything available, wait for it
to finish and return the table it wrote.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evotrace.functions import columns as C
from evotrace.operators import entries as E
from evotrace.operators import points as PT
from evotrace.session import work_dir
from evotrace.sources.tables import CONSOLE_LINES, LINE_SCHEMA, POPULATION_LINES
from evotrace.streaming import changelog
from evotrace.streaming.once import each_line_once

ENTRY_SCHEMA = ("path string, line_no bigint, series string, experiment string, node string, "
                "tick bigint, step bigint, metrics map<string,double>")
REJECT_SCHEMA = "path string, line_no bigint, reason string, line string"
MAXIMA_SCHEMA = "series string, experiment string, tick bigint, value double"
MINUTE_SCHEMA = ("series string, experiment string, window_start timestamp, "
                 "reproduction double, entries bigint")
ALERT_SCHEMA = "path string, line_no bigint, population string, epoch bigint, value double"
PROGRESS_SCHEMA = ("series string, experiment string, latest_tick bigint, "
                   "best_at_latest double, entries bigint")


# --- plumbing ---------------------------------------------------------------------

def read_stream(spark: SparkSession, folder: str, file_glob: str = "*",
                files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files of ``folder`` whose names match ``file_glob``, as a stream of lines.

    New files dropped into the folder are picked up as they arrive;
    ``files_per_batch`` bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored line table as a stream, be it a file or a folder of part files.

    The brackets make the path a pattern, which streams accept for both.
    """
    return read_stream(spark, os.path.join(tables_dir, f"[{name[0]}]{name[1:]}.parquet"))


def _file_sink(df: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.outputMode("append").start()


def _batch_sink(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool,
                mode: str = "append") -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def _measurements(lines: DataFrame) -> DataFrame:
    """The measurement lines of a stream of console lines, each once."""
    return each_line_once(lines.where(E.file_filter(E.ANY_DEPTH)), F.col("line").contains("<MEASUREMENT-"))


# --- entries ----------------------------------------------------------------------

def entries_stream(lines: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> list[StreamingQuery]:
    """Ingest entries into ``out/entries`` and rejected entries into ``out/rejects``, each once."""
    found = _measurements(lines)
    rejects = E.parsed(found).where(F.col("bad_number")).select(
        "path", "line_no", F.lit("bad_number").alias("reason"), "line")
    return [_file_sink(rows, os.path.join(out, name), os.path.join(checkpoint, name), available_now)
            for name, rows in (("entries", E.accepted(found, distinct=False)), ("rejects", rejects))]


def read_entries(spark: SparkSession, out: str) -> DataFrame:
    """The entries table written by ``entries_stream``."""
    return spark.read.schema(ENTRY_SCHEMA).parquet(os.path.join(out, "entries"))


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    """The rejected entries written by ``entries_stream``."""
    return spark.read.schema(REJECT_SCHEMA).parquet(os.path.join(out, "rejects"))


def entries_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement entries written by the streaming ingest, after all input arrived."""
    base = work_dir(spark, "entries-ingest")
    lines = read_table_stream(spark, tables_dir, CONSOLE_LINES)
    for q in entries_stream(lines, os.path.join(base, "out"), os.path.join(base, "ckpt"), True):
        q.awaitTermination()
    return read_entries(spark, os.path.join(base, "out"))


# --- best fitness curve -----------------------------------------------------------

def best_fitness_stream(lines: DataFrame, out: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Keep per-experiment tick maxima current in a changelog table.

    The running max per (series, experiment, tick) is the stream's state; each
    trigger writes the maxima that changed. Max is idempotent, so copies of a
    line need no deduplication state.
    """
    s = E.accepted(lines, ["series", "experiment", "tick", E.metric("best_fitness").alias("value")],
                   distinct=False, where=E.metric("best_fitness").isNotNull())
    maxima = s.groupBy("series", "experiment", "tick").agg(F.max("value").alias("value"))
    return _batch_sink(maxima, lambda rows, n: changelog.write_batch(rows, out, n), checkpoint, available_now, "update")


def read_best_fitness_curve(spark: SparkSession, out: str) -> DataFrame:
    """The curve from the current maxima: mean over experiments per series and tick."""
    m = changelog.read_latest(spark, out, ["series", "experiment", "tick"], MAXIMA_SCHEMA)
    return (m.groupBy("series", "tick").agg(F.avg("value").alias("value"))
            .orderBy("series", "tick"))


def streaming_best_fitness_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best fitness chart maintained by the stream, after all input arrived."""
    base = work_dir(spark, "best-fitness")
    lines = read_table_stream(spark, tables_dir, CONSOLE_LINES)
    best_fitness_stream(lines, os.path.join(base, "out"), os.path.join(base, "ckpt"),
                        True).awaitTermination()
    return read_best_fitness_curve(spark, os.path.join(base, "out"))


# --- reproduction per minute --------------------------------------------------------

def _minute_totals(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("series", "experiment", "window_start")
            .agg(F.sum("reproduction").alias("reproduction"), F.sum("entries").alias("entries")))


def reproduction_minutes_stream(lines: DataFrame, out: str, checkpoint: str,
                                available_now: bool = False) -> StreamingQuery:
    """Reproductions per experiment and minute of the log clock, kept current in one table."""
    rows = E.accepted(
        _measurements(lines),
        ["series", "experiment", F.date_trunc("minute", C.utc_clock(F.col("clock_text"))).alias("window_start"),
         E.metric("reproduction").alias("reproduction"), F.lit(1).cast("bigint").alias("entries")],
        distinct=False, where=E.metric("reproduction").isNotNull()).drop("path", "line_no")
    return _batch_sink(rows, lambda new, n: changelog.merge_batch(_minute_totals(new), out, n, _minute_totals),
                       checkpoint, available_now)


def read_reproduction_minutes(spark: SparkSession, out: str) -> DataFrame:
    """The per-minute table written by ``reproduction_minutes_stream``."""
    return changelog.read_current(spark, out, MINUTE_SCHEMA)


def streaming_reproduction_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproductions per experiment and clock minute, after all input arrived."""
    base = work_dir(spark, "reproduction-minutes")
    lines = read_table_stream(spark, tables_dir, CONSOLE_LINES)
    reproduction_minutes_stream(lines, os.path.join(base, "out"), os.path.join(base, "ckpt"),
                                True).awaitTermination()
    return read_reproduction_minutes(spark, os.path.join(base, "out"))


# --- low population alerts --------------------------------------------------------

def low_population_stream(lines: DataFrame, out: str, checkpoint: str, threshold: float = 10.0,
                          available_now: bool = False) -> StreamingQuery:
    """Emit one alert per agents_count point below ``threshold``, each exactly once."""
    pts = PT.points(each_line_once(lines, F.col("line").contains("{agents_count,")), distinct=False)
    alerts = (pts.where((F.col("metric") == "agents_count") & (F.col("value") < threshold))
              .select("path", "line_no", "population", "epoch", "value"))
    return _file_sink(alerts, out, checkpoint, available_now)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts written by ``low_population_stream``."""
    return spark.read.schema(ALERT_SCHEMA).parquet(out)


def streaming_low_population_alerts(spark: SparkSession, tables_dir: str,
                                    threshold: float = 10.0) -> DataFrame:
    """Alerts emitted by the stream, after all input arrived."""
    base = work_dir(spark, "low-population")
    lines = read_table_stream(spark, tables_dir, POPULATION_LINES)
    low_population_stream(lines, os.path.join(base, "out"), os.path.join(base, "ckpt"),
                          threshold, True).awaitTermination()
    return read_alerts(spark, os.path.join(base, "out"))


# --- experiment progress ----------------------------------------------------------

def _progress(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("series", "experiment")
            .agg(F.max(F.struct("latest_tick", "best_at_latest")).alias("last"), F.sum("entries").alias("entries"))
            .select("series", "experiment", "last.*", "entries"))


def progress_stream(lines: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Latest tick, best fitness there and entries of each experiment, kept current in one table."""
    rows = E.accepted(_measurements(lines), [
        "series", "experiment", F.col("tick").alias("latest_tick"), E.metric("best_fitness").alias("best_at_latest"),
        F.lit(1).cast("bigint").alias("entries")], distinct=False).drop("path", "line_no")
    return _batch_sink(rows, lambda new, n: changelog.merge_batch(_progress(new), out, n, _progress),
                       checkpoint, available_now)


def read_progress(spark: SparkSession, out: str) -> DataFrame:
    """The progress table written by ``progress_stream``: one row for each experiment."""
    return changelog.read_current(spark, out, PROGRESS_SCHEMA)


def streaming_experiment_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live progress table after all input arrived."""
    base = work_dir(spark, "progress")
    lines = read_table_stream(spark, tables_dir, CONSOLE_LINES)
    progress_stream(lines, os.path.join(base, "out"), os.path.join(base, "ckpt"),
                    True).awaitTermination()
    return read_progress(spark, os.path.join(base, "out"))
