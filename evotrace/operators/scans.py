"""Ordered scans (running maximum, previous row) that stay parallel inside hot keys.

A window partitioned by a file or an experiment sends all of its rows to one
task; a soak run or one long log can hold a large share of a table. These
operators split each key into blocks of 65536 consecutive order values, scan
every block with a window partitioned by ``(key, block)``, and carry the result
of earlier blocks in from a small per-block table (one row per block), so a
task holds one block of a key, or the block table of one key. The input feeds
both the block table and the windows, so it is materialized in the session's
shared checkpoint folder (when there is one) rather than computed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evotrace.session import materialize

BLOCK = 1 << 16


def _block(order: str, size: int) -> Column:
    # Never null, so the join on it infers no extra filter; both branches of a
    # scan then share one shuffle of their input instead of reading it twice.
    return F.coalesce(F.floor(F.col(order) / F.lit(size)).cast("bigint"), F.lit(-1))


def running_max(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                inclusive: bool = True, block: int = BLOCK, levels: int = 1) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows of the same keys ordered before.

    With ``inclusive`` the current row and its peers (equal order value) count;
    without it only rows with a strictly smaller order value do. The maximum of
    earlier blocks comes from one window over the per-block table (rows / 65536
    rows for a key); with ``levels`` > 1 that table is blocked again, for keys
    so large that even their block table should not sit in one task.
    """
    blk = f"_scan_block{levels}"
    staged = materialize(df).withColumn(blk, _block(order, block))
    per_block = staged.groupBy(*keys, blk).agg(F.max(value).alias("_block_max"))
    if levels > 1:
        carried = (running_max(per_block, keys, blk, "_block_max", "_prior", inclusive=False,
                               block=block, levels=levels - 1)
                   .drop("_block_max").withColumnRenamed("_prior", "_carried"))
    else:
        earlier = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
        carried = per_block.select(*keys, blk, F.max("_block_max").over(earlier).alias("_carried"))
    within = Window.partitionBy(*keys, blk).orderBy(order)
    end = Window.currentRow if inclusive else -1
    local = F.max(value).over(within.rangeBetween(Window.unboundedPreceding, end))
    return (staged.withColumn("_local", local)
            .join(carried, [*keys, blk])
            .withColumn(out, F.greatest("_local", "_carried"))
            .drop(blk, "_local", "_carried"))


def previous_value(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                   block: int = BLOCK, levels: int = 1) -> DataFrame:
    """Add ``out`` = ``value`` of the row just before in ``order`` within the keys.

    Order values must be unique within a key (a line number after copies are
    removed). The first row of a key gets NULL. The last value of the previous
    block comes from one window over the per-block table; with ``levels`` > 1 that
    table is blocked again.
    """
    blk = f"_scan_block{levels}"
    staged = materialize(df).withColumn(blk, _block(order, block))
    per_block = staged.groupBy(*keys, blk).agg(F.max_by(value, order).alias("_block_last"))
    if levels > 1:
        carried = (previous_value(per_block, keys, blk, "_block_last", "_prior",
                                  block=block, levels=levels - 1)
                   .drop("_block_last").withColumnRenamed("_prior", "_carried"))
    else:
        earlier = Window.partitionBy(*keys).orderBy(blk)
        carried = per_block.select(*keys, blk, F.lag("_block_last").over(earlier).alias("_carried"))
    within = Window.partitionBy(*keys, blk).orderBy(order)
    first = F.row_number().over(within) == 1
    return (staged.withColumn("_local", F.lag(value).over(within))
            .withColumn("_is_first", first)
            .join(carried, [*keys, blk])
            .withColumn(out, F.when(F.col("_is_first"), F.col("_carried")).otherwise(F.col("_local")))
            .drop(blk, "_local", "_carried", "_is_first"))


def with_halo(df: DataFrame, order: str, back: int = 0, ahead: int = 0,
              block: int = BLOCK) -> DataFrame:
    """Prepare rows for bounded sliding windows that stay parallel inside hot keys.

    Each row gets ``_scan_block`` = its block of ``order`` values and ``_own`` =
    True. Rows within ``back`` of their block's end are also copied (``_own``
    False) into the next block, and rows within ``ahead`` of its start into the
    previous one. A window partitioned by (keys, ``_scan_block``) whose range
    reaches at most ``back`` before and ``ahead`` after the current row then
    sees every row it needs; keep only ``_own`` rows afterwards.
    """
    if max(back, ahead) >= block:
        raise ValueError("the window reach must be smaller than the block")
    blk = _block(order, block)
    offset = F.col(order) - blk * F.lit(block)
    empty = F.lit(None).cast("bigint")
    targets = F.array(
        F.struct(blk.alias("b"), F.lit(True).alias("own")),
        F.struct(F.when(offset >= block - back, blk + 1).otherwise(empty).alias("b"),
                 F.lit(False).alias("own")),
        F.struct(F.when(offset < ahead, blk - 1).otherwise(empty).alias("b"),
                 F.lit(False).alias("own")))
    return (df.withColumn("_t", F.explode(targets)).where(F.col("_t.b").isNotNull())
            .withColumn("_scan_block", F.col("_t.b")).withColumn("_own", F.col("_t.own"))
            .drop("_t"))


def last_known(df: DataFrame, keys: list[str], time: str, value: str, out: str, block: int = BLOCK) -> DataFrame:
    """Add ``out`` = the latest non-null ``value`` of the same keys at or before each row's ``time``.

    An as-of join: unite the rows that know a value with those that ask for one, and scan. ``time``
    is an integer. Rows of equal time see each other's value; of several, the greatest counts.
    The last value of earlier blocks comes from one window over the per-block table.
    """
    staged = materialize(df.withColumn("_scan_block", _block(time, block)))
    known = F.struct(F.col(time).alias("t"), F.col(value).alias("v"))
    latest = F.max(F.when(F.col(value).isNotNull(), known))
    within = Window.partitionBy(*keys, "_scan_block").orderBy(time).rangeBetween(Window.unboundedPreceding, 0)
    per_block = staged.groupBy(*keys, "_scan_block").agg(latest.alias("_block_last"))
    earlier = Window.partitionBy(*keys).orderBy("_scan_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(*keys, "_scan_block", F.max("_block_last").over(earlier).alias("_carried"))
    return (staged.withColumn("_local", latest.over(within)).join(carried, [*keys, "_scan_block"])
            .withColumn(out, F.coalesce("_local", "_carried")["v"]).drop("_scan_block", "_local", "_carried"))
