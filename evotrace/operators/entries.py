"""Measurement entries of node console logs.

A measurement line looks like::

    2026-03-14 18:00:04.202 [info] <0.198.0> <MEASUREMENT-21> <STEP-1638> [{best_fitness,-3395.2},...]

``parsed`` finds such lines and parses them; ``accepted`` keeps those whose
numbers all read as decimals; ``reject_reasons`` explains the ones the fitness,
energy and throughput jobs cannot use. Path keys are read from the end of the
path (experiment third-last, node second-last) and the series is the first
folder below the log root, so a run nested one folder deeper keeps its series.

Deduplication of lines delivered twice is always the last step of these
operators: filters and projections run first, so only the few columns a job
needs are shuffled, and only for lines that survive the filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evotrace.functions import columns as C
from evotrace.functions import patterns as P
from evotrace.sources.tables import distinct_lines

LOG_ROOT = "/data/evo/logs"

# Which console files a job reads.
ANY_DEPTH = "any_depth"        # files named exactly console.log, at any depth
FIXED_DEPTH = "fixed_depth"    # only <root>/<series>/<experiment>/<node>/console.log
WITH_ROTATED = "with_rotated"  # console.log and rotated console.log.<n>, any depth
ROTATED_ONLY = "rotated_only"  # only the rotated parts console.log.<n>, any depth

ENTRY_COLUMNS = ["path", "line_no", "series", "experiment", "node", "tick", "step", "metrics"]


def file_filter(layout: str, root: str = LOG_ROOT) -> Column:
    """Predicate on ``path`` choosing the console files of a layout."""
    if layout == ANY_DEPTH:
        return C.under(root) & F.col("path").endswith("/console.log")
    if layout == FIXED_DEPTH:
        # The prefix test is what Parquet can push into the scan; the regex pins the depth.
        return C.under(root) & C.at_depth(root, 3, r"console\.log")
    if layout == WITH_ROTATED:
        return C.under(root) & C.segment_from_end(1).rlike(r"^console\.log(\.\d+)?$")
    if layout == ROTATED_ONLY:
        return C.under(root) & C.segment_from_end(1).rlike(r"^console\.log\.\d+$")
    raise ValueError(f"unknown layout {layout!r}")


def _path_keys(root: str) -> dict[str, Column]:
    return {"series": C.segment_below(root), "experiment": C.segment_from_end(3), "node": C.segment_from_end(2)}


def parsed(lines: DataFrame, root: str = LOG_ROOT, layout: str = ANY_DEPTH) -> DataFrame:
    """Every measurement line of the chosen files, parsed, copies not yet removed.

    Columns: path, line_no, line, series, experiment, node, origin, clock_text,
    tick, step, payload, metrics, bad_number. The path filter and a cheap
    ``contains`` test run before any regex. Columns a job does not use are
    pruned by the optimizer: the full ``metrics`` map is only built by jobs that
    output it, while jobs needing one or two metrics read them straight from the
    payload with ``metric(name)``.
    """
    m = P.MEASUREMENT_LINE
    line = F.col("line")
    # One pass marks all fields. None before the payload can hold a line feed. The optimizer would repeat the
    # expression in every later filter, but it moves none of them below an explode.
    marked = F.split(F.regexp_replace(line, m + ".*", "$1 $2\n$4\n$5\n$6\n$7"), "\n", 5)
    fields = F.col("fields")
    bag, _ = C.pair_bag(F.col("payload"), P.METRIC_PAIR)
    return (
        lines.where(file_filter(layout, root))
        .where(line.contains("<MEASUREMENT-") & line.rlike(m))
        .select("path", "line_no", "line", F.explode(F.array(marked)).alias("fields"))
        .select(
            "path", "line_no", "line",
            *(key.alias(name) for name, key in _path_keys(root).items()),
            fields[1].alias("origin"), fields[0].alias("clock_text"),
            fields[2].try_cast("bigint").alias("tick"), fields[3].try_cast("bigint").alias("step"),
            fields[4].alias("payload"), fields[4].rlike(P.BAD_METRIC_PAIR).alias("bad_number"),
        )
        .withColumn("metrics", bag)
    )


def accepted(lines: DataFrame, columns: list[str | Column] | None = None,
             root: str = LOG_ROOT, layout: str = ANY_DEPTH, distinct: bool = True,
             where: Column | None = None) -> DataFrame:
    """Accepted entries (all numbers valid), projected to ``columns``.

    ``where`` is applied before deduplication. With ``distinct`` a line
    delivered twice counts once; jobs whose aggregates are all idempotent
    (max, min, distinct counts) pass ``False`` and skip that shuffle with the
    same result. Keys that follow from the path are read after copies are gone,
    so that numbers alone can be deduplicated by hashing.
    """
    out = parsed(lines, root, layout).where(~F.col("bad_number"))
    if where is not None:
        out = out.where(where)
    columns = columns or ENTRY_COLUMNS[2:]
    if not distinct:
        return out.select("path", "line_no", *columns)
    keys = _path_keys(root)
    late = [isinstance(c, str) and c in keys for c in columns]
    out = distinct_lines(out.select("path", "line_no", *(c for c, k in zip(columns, late) if not k)))
    rest = iter(out.columns[2:])
    return out.select("path", "line_no", *(keys[c].alias(c) if k else next(rest) for c, k in zip(columns, late)))


def metric(name: str) -> Column:
    """The value of one named metric of an entry, NULL when absent (case-sensitive).

    Read from the payload with one forward regex scan (the last pair of that
    name wins), which stays inside generated code, unlike a lookup in the full
    ``metrics`` map.
    """
    found = F.regexp_extract_all(F.col("payload"), F.lit(P.pair_value(name)), 1)
    return F.try_element_at(found, F.lit(-1)).try_cast("double")


def samples(lines: DataFrame, name: str, keys: tuple[str, ...] = ("series", "experiment", "tick"),
            root: str = LOG_ROOT, layout: str = ANY_DEPTH, distinct: bool = True) -> DataFrame:
    """One row per accepted entry holding metric ``name``: path, line_no, keys, value."""
    return accepted(lines, [*keys, metric(name).alias("value")], root, layout, distinct,
                    where=metric(name).isNotNull())


def reject_reasons(lines: DataFrame, root: str = LOG_ROOT, layout: str = ANY_DEPTH,
                   required: str = "best_fitness") -> DataFrame:
    """Entries the fitness jobs cannot use: path, line_no, reason, line.

    ``bad_number`` when any pair holds a number that is not a valid decimal,
    otherwise ``missing_<required>`` when no pair carries that name. The reason
    is computed before deduplication, so only rejected lines are shuffled. Most
    entries are fine: the whole line shows it, and they are left out before they
    are parsed or, in raw files, joined with their line numbers.
    """
    line = F.col("line")
    suspect = ~line.rlike(P.entry_with(required)) | line.rlike(P.BAD_METRIC_PAIR)
    reason = (F.when(F.col("bad_number"), F.lit("bad_number"))
              .when(metric(required).isNull(),
                    F.lit("missing_" + required)))
    out = (parsed(lines.where(suspect), root, layout)
           .select("path", "line_no", reason.alias("reason"), "line")
           .where(F.col("reason").isNotNull()))
    return distinct_lines(out)


def non_numeric_series(lines: DataFrame, name: str = "reproduction", root: str = LOG_ROOT,
                       layout: str = FIXED_DEPTH) -> DataFrame:
    """Entries holding ``name`` under a series folder that is not all digits.

    The cluster-size jobs read the series as a node count and leave these out;
    this is their report: path, line_no, series, reason.
    """
    return (accepted(lines, ["series"], root, layout,
                     where=metric(name).isNotNull()
                     & ~C.segment_below(root).rlike(r"^\d+$"))
            .withColumn("reason", F.lit("non_numeric_series")))


class RejectedEntries(ValueError):
    """Raised by ``require_clean`` when a job must not silently drop entries."""


def require_clean(lines: DataFrame, name: str = "best_fitness", root: str = LOG_ROOT,
                  layout: str = ANY_DEPTH) -> None:
    """Fail when any entry has a bad number or lacks metric ``name``.

    For pipelines that prefer stopping to dropping: only one offending row is
    fetched, so the check costs one filtered pass over the entries.
    """
    first = reject_reasons(lines, root, layout, required=name).limit(1).collect()
    if first:
        r = first[0]
        raise RejectedEntries(f"{r['path']}:{r['line_no']}: {r['reason']}")
