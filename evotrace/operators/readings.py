"""Per-population metric files: one ``<unix seconds>,<number>`` line per second.

Paths look like ``<root>/<series>/<experiment>/<host>/<node>/<population>/<metric>``.
A file may write a timestamp twice (the later line is the correction) and holds
its own clock, so every file is put on its own axis of seconds since its first
timestamp before files of a run are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evotrace.functions import columns as C
from evotrace.functions import patterns as P
from evotrace.session import materialize
from evotrace.sources.tables import distinct_lines

RESULTS_ROOT = "/data/evo/results"

READING_COLUMNS = ["path", "line_no", "series", "experiment", "host", "node", "population",
                   "metric", "timestamp", "value"]


def _fields() -> tuple[Column, Column, Column]:
    parts = F.split(F.col("line"), ",")
    first = F.try_element_at(parts, F.lit(1))
    second = F.try_element_at(parts, F.lit(2))
    return F.size(parts), first, second


def _checked() -> tuple[Column, Column, Column]:
    """Why a row can't be read (NULL if it can), its timestamp and its value."""
    n, first, second = _fields()
    timestamp = F.when(first.rlike(P.INTEGER_FIELD), F.trim(first).try_cast("bigint"))
    value = F.when(second.rlike(P.SIGNED_NAN), F.lit(float("nan"))).otherwise(F.trim(second).try_cast("double"))
    reason = (F.when(n < 2, F.lit("too_few_fields"))
              .when(timestamp.isNull(), F.lit("bad_timestamp"))
              .when(~second.rlike(P.NUMBER_FIELD), F.lit("bad_value")))
    return reason, timestamp, value


def classified(lines: DataFrame) -> DataFrame:
    """All metric-file rows, copies removed, with a validity reason.

    Columns: path, line_no, line, timestamp, value, reason (NULL when valid).
    A row is valid when its first comma field is an integer of 64 bits and its second
    a decimal, exponent, nan or inf number; later fields are ignored.
    """
    reason, timestamp, value = _checked()
    return distinct_lines(lines.select(
        "path", "line_no", "line", reason.alias("reason"),
        F.when(reason.isNull(), timestamp).alias("timestamp"),
        F.when(reason.isNull(), value).alias("value")))


def with_keys(df: DataFrame, root: str = RESULTS_ROOT) -> DataFrame:
    """Add series (first folder below root) and the keys read from the path's end."""
    return df.select(
        *[c for c in df.columns if c not in ("series", "experiment", "host", "node",
                                             "population", "metric")],
        C.segment_below(root).alias("series"),
        C.segment_from_end(5).alias("experiment"),
        C.segment_from_end(4).alias("host"),
        C.segment_from_end(3).alias("node"),
        C.segment_from_end(2).alias("population"),
        C.segment_from_end(1).alias("metric"))


def readings(lines: DataFrame, root: str = RESULTS_ROOT, where: Column | None = None,
             distinct: bool = True) -> DataFrame:
    """Valid readings with path keys (all repeated timestamps kept).

    Files outside root are read too; they have no series. Jobs that go on to
    ``last_per_timestamp`` pass ``distinct=False``: copies of a line are equal, so
    the winner is the same without the shuffle that removes them.
    """
    reason, timestamp, value = _checked()
    base = lines if where is None else lines.where(where)
    out = base.where(reason.isNull()).select(
        "path", "line_no", timestamp.alias("timestamp"), value.alias("value"))
    return with_keys(distinct_lines(out) if distinct else out, root).select(*READING_COLUMNS)


def rejects(lines: DataFrame) -> DataFrame:
    """Rows that cannot be read: path, line_no, reason, line."""
    out = (lines.select("path", "line_no", _checked()[0].alias("reason"), "line")
           .where(F.col("reason").isNotNull()))
    return distinct_lines(out)


def last_per_timestamp(readings_df: DataFrame, keys=("path",)) -> DataFrame:
    """Per file and timestamp, the reading with the largest line_no (the correction).

    A hash aggregate on (file, timestamp): a large file spreads over its many
    timestamps, and the partial step combines before the shuffle.
    """
    other = [c for c in readings_df.columns if c not in (*keys, "timestamp")]
    return readings_df.groupBy(*keys, "timestamp").agg(
        *(F.max(c).alias(c) if c == "line_no" else F.max_by(c, "line_no").alias(c) for c in other))


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of readings into a (path, timestamp)-keyed table.

    The larger line_no wins, never the reverse, so merging is associative,
    commutative and idempotent: any split of the input into batches, in any
    arrival order, merged any number of times, gives the same table.
    """
    cols = ["path", "timestamp", "value", "line_no"]
    both = current.select(*cols).unionByName(batch.select(*cols))
    return last_per_timestamp(both)


def file_seconds(latest: DataFrame) -> DataFrame:
    """Add ``second`` = timestamp minus the file's smallest timestamp.

    The per-file minimum is a small aggregate joined back on the path; adaptive
    execution splits the partitions of a very large file in that join. The
    winners feed both sides, so they are materialized in the shared checkpoint
    folder (when there is one) instead of being parsed twice.
    """
    latest = materialize(latest)
    first = latest.groupBy("path").agg(F.min("timestamp").alias("_first"))
    return (latest.join(first, "path")
            .withColumn("second", F.col("timestamp") - F.col("_first")).drop("_first"))


def metric_files(lines: DataFrame, metric: str, root: str = RESULTS_ROOT,
                 exact_depth: bool = True) -> DataFrame:
    """Winning readings of the files named ``metric`` on their per-file axis.

    With ``exact_depth`` only ``<root>/<series>/<experiment>/<a>/<b>/<c>/<metric>``
    is read. Columns: path, series, experiment, population, second, value, line_no.
    """
    where = (C.under(root) & C.at_depth(root, 5, P.quote(metric)) if exact_depth
             else C.under(root) & F.col("path").endswith("/" + metric))
    r = readings(lines, root, where=where, distinct=False).select("path", "line_no", "timestamp", "value")
    won = file_seconds(last_per_timestamp(r))
    return with_keys(won, root).select("path", "series", "experiment", "population", "metric",
                                       "second", "value", "line_no")


class RejectedReadings(ValueError):
    """Raised when a strict load meets a row that can't be read."""


def strict_load(lines: DataFrame, series: str, metric: str, out_dir: str, root: str = RESULTS_ROOT) -> None:
    """Write the readings of one series and metric, or fail if any of its rows is malformed.

    The error names a bad row. Rows are checked before anything is written.
    """
    chosen = C.at_depth(root, 5, P.quote(metric)) & (C.segment_below(root) == series)
    load = lines.where(C.under(root) & chosen)
    bad = rejects(load).limit(1).collect()
    if bad:
        raise RejectedReadings(f"{bad[0]['path']}:{bad[0]['line_no']}: {bad[0]['reason']}")
    readings(load, root).write.parquet(out_dir)
