"""Line tables: the raw text of log files as ``(path string, line_no bigint, line string)``.

A file-ingest job delivers each line read as one row, possibly more than once and
out of order. ``(path, line_no)`` identifies a line and equal keys are copies, so
deduplication keys on those two columns only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONSOLE_LINES = "console_lines"
METRIC_LINES = "metric_lines"
POPULATION_LINES = "population_lines"
ISLAND_LINES = "island_lines"
LINE_TABLES = (CONSOLE_LINES, METRIC_LINES, POPULATION_LINES)

LINE_SCHEMA = "path string, line_no bigint, line string"

#: Rows that one task aggregates when nearly every row has a key of its own.
TASK_ROWS = 250_000

#: Lines that one task takes when each becomes several rows that are gathered into arrays.
TASK_LINES = 50_000

#: Keys of a line among those of ``in_runs``.
RUN_KEYS = ("path", "run", "line_no")


def table_path(tables_dir: str, name: str) -> str:
    """Location of a line table inside a tables folder (``<dir>/<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one line table as stored (copies included)."""
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(tables_dir, name))


def distinct_lines(lines: DataFrame, keys: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Keep one row per line key.

    Copies are identical in every column, so any survivor is right. Planned as
    an aggregate with a map-side partial step, a key delivered many times
    collapses before the shuffle instead of landing whole in one task.
    """
    return lines.dropDuplicates(list(keys))


def in_small_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by their keys to tasks of about TASK_ROWS rows, for an aggregate by these keys.

    Log lines compress so well that one file split holds millions of them. An aggregate that combines few
    rows would keep a whole split in memory before its shuffle; on rows dealt this way it needs no other one.
    """
    return df.repartition(df.count() // TASK_ROWS + 1, *keys)


def in_runs(lines: DataFrame) -> DataFrame:
    """Lines with their ``run``, 8192 lines of a file, dealt by it to tasks of about TASK_LINES lines.

    For jobs that gather what lines hold into arrays. A task has few arrays and long pieces of them, and keeps
    little in memory; a long file goes to many tasks. Copies of a line meet and are removed by ``RUN_KEYS``.
    """
    runs = lines.withColumn("run", F.shiftright("line_no", 13))
    return runs.repartition(lines.count() // TASK_LINES + 1, "path", "run")
