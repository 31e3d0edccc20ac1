"""A keyed table kept current by micro-batches, on plain Parquet.

Each micro-batch writes the rows whose value changed into a fresh folder,
``<table>/batch_id=<n>/attempt=<id>``, and then records the attempt in
``<table>/_commits``. A batch replayed after a restart writes a second attempt
with the same rows; readers use one committed attempt per batch, so a replay
never duplicates rows and nothing is ever deleted or overwritten. Reading takes,
per key, the row of the latest batch: an upsert without a table format that
supports MERGE.

Tables of totals, which are small next to the lines behind them, are written whole by each
batch instead (``merge_batch``), so the newest version alone is the current table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def write_batch(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows as a new attempt, then commit it."""
    attempt = uuid.uuid4().hex
    rows.write.mode("errorifexists").parquet(
        os.path.join(table_dir, f"batch_id={batch_id}", f"attempt={attempt}"))
    marker = rows.sparkSession.createDataFrame([(batch_id, attempt)], "batch_id bigint, attempt string")
    marker.coalesce(1).write.mode("errorifexists").parquet(
        os.path.join(table_dir, COMMITS, f"{batch_id}-{attempt}"))


def committed(spark: SparkSession, table_dir: str) -> DataFrame:
    """One committed attempt per batch: batch_id, attempt."""
    marks = (spark.read.schema("batch_id bigint, attempt string")
             .option("recursiveFileLookup", "true").parquet(os.path.join(table_dir, COMMITS)))
    return marks.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def read_rows(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All rows of the committed attempts, with their batch_id."""
    log = (spark.read.schema(schema + ", batch_id bigint, attempt string")
           .option("basePath", table_dir).parquet(table_dir))
    return log.join(committed(spark, table_dir), ["batch_id", "attempt"],
                    "left_semi").drop("attempt")


def read_latest(spark: SparkSession, table_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The table: per key, the row written by the latest batch."""
    log = read_rows(spark, table_dir, schema)
    value_cols = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = F.max_by(F.struct(*value_cols), "batch_id")
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")


def newest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> str | None:
    """Folder of the table's newest committed version, optionally of one before a given batch."""
    try:
        marks = committed(spark, table_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = (marks if before is None else marks.where(F.col("batch_id") < before)).orderBy(F.desc("batch_id")).first()
    return last and os.path.join(table_dir, f"batch_id={last['batch_id']}", f"attempt={last['attempt']}")


def merge_batch(changes: DataFrame, table_dir: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write the table's next version: its rows and the changes of one batch, merged.

    A replayed batch starts from the same version as before, so its changes count once.
    The version before can be deleted when nobody reads it any more.
    """
    now = newest_version(changes.sparkSession, table_dir, before=batch_id)
    both = changes if now is None else changes.unionByName(changes.sparkSession.read.schema(changes.schema).parquet(now))
    write_batch(merge(both), table_dir, batch_id)


def read_current(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The table as of its newest version: one row for each key."""
    now = newest_version(spark, table_dir)
    return spark.createDataFrame([], schema) if now is None else spark.read.schema(schema).parquet(now)
