"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from evotrace.functions import patterns


def segments(path: str | Column = "path") -> Column:
    """The '/'-separated segments of a path (the leading empty one included)."""
    return F.split(_col(path), "/")


def segment_from_end(n: int, path: str | Column = "path") -> Column:
    """The n-th segment counted from the end (1 = file name); NULL when missing."""
    return F.try_element_at(segments(path), F.lit(-n))


def segment_below(root: str, path: str | Column = "path") -> Column:
    """The first segment below ``root`` (e.g. the series folder); NULL outside it."""
    prefix = root.rstrip("/") + "/"
    rest = F.substring(_col(path), len(prefix) + 1, 1 << 30)
    return F.when(_col(path).startswith(prefix),
                  F.nullif(F.substring_index(rest, "/", 1), F.lit("")))


def depth_below(root: str, path: str | Column = "path") -> Column:
    """Number of folders between ``root`` and the file name (series included)."""
    prefix = root.rstrip("/") + "/"
    rest = F.substring(_col(path), len(prefix) + 1, 1 << 30)
    return F.size(F.split(rest, "/")) - 1


def at_depth(root: str, depth: int, file_regex: str,
             path: str | Column = "path") -> Column:
    """True when the path is ``root`` + exactly ``depth`` folders + a matching file name."""
    prefix = patterns.quote(root.rstrip("/") + "/")
    return _col(path).rlike("^" + prefix + "[^/]+/" * depth + file_regex + "$")


def under(root: str, path: str | Column = "path") -> Column:
    """True when the path lies below ``root``."""
    return _col(path).startswith(root.rstrip("/") + "/")


def digits_to_long(text: Column) -> Column:
    """A string of digits as bigint, NULL when it is not all digits."""
    return F.when(text.rlike(r"^\d+$"), (text).try_cast("bigint"))


def utc_clock(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS.mmm' read as UTC wall time, whatever the session zone."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")),
                              F.lit("yyyy-MM-dd HH:mm:ss.SSSX"))


def line_clock(line: str | Column = "line") -> Column:
    """The clock a line starts with, NULL when it has none."""
    raw = F.regexp_extract(_col(line), patterns.CLOCK_PREFIX, 1)
    return F.when(raw != "", utc_clock(raw))


def line_level(line: str | Column = "line") -> Column:
    """The word inside the first [..] after a leading clock, NULL when absent."""
    raw = F.regexp_extract(_col(line), patterns.LEVEL_PREFIX, 1)
    return F.when(raw != "", raw)


def pair_bag(payload: Column, pair_regex: str) -> tuple[Column, Column]:
    """A payload's ``{name,number}`` pairs as a (map, has_bad_number) pair.

    One regex pass finds the pairs; names and numbers are then cut out of each
    short pair text with plain string functions. Numbers that do not read as a
    double make ``has_bad_number`` true. A name written twice keeps its last
    value, so the map never holds duplicate keys (the session's map-key policy
    is left alone). The lambdas only touch their own element, so nothing is
    re-evaluated per pair.
    """
    pairs = F.transform(
        F.regexp_extract_all(payload, F.lit(pair_regex), 0),
        lambda p: F.struct(
            F.substring(F.substring_index(p, ",", 1), 2, 1 << 20).alias("name"),
            F.substring_index(F.substring_index(p, ",", -1), "}", 1)
            .try_cast("double").alias("value")))
    bad = F.exists(pairs, lambda e: e["value"].isNull())
    last_wins = F.aggregate(
        pairs, F.array_compact(F.array(F.lit(None).cast("struct<name:string,value:double>"))),
        lambda acc, e: F.array_append(F.filter(acc, lambda x: x["name"] != e["name"]), e))
    return F.map_from_entries(last_wins), bad


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
