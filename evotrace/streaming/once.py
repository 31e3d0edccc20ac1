"""Pass every line of a stream on once, however often and late its copies arrive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Line numbers of a file that share one state, so that a long file spreads over many tasks.
BLOCK = 1 << 16


def unseen(numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of the numbers lie in none of the sorted intervals [start, end]."""
    at = np.searchsorted(starts, numbers, "right") - 1
    return (at < 0) | (numbers > np.r_[ends, -1][at])


def joined(numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The intervals with new numbers added; intervals without a gap between them become one."""
    starts, ends = np.sort(np.r_[starts, numbers]), np.sort(np.r_[ends, numbers])
    apart = starts[1:] > ends[:-1] + 1
    return starts[np.r_[True, apart]], ends[np.r_[apart, True]]


def each_line_once(lines: DataFrame, wanted: Column) -> DataFrame:
    """The wanted rows of a stream of (path, line_no, line), each the first time it arrives.

    The state holds the intervals of line numbers seen, not a key for each line: a file read from
    its start to its end is one interval for each BLOCK lines, in any order of arrival. Lines that
    are not wanted are noted too, without their text, since they would leave gaps.
    """
    def step(key: tuple, frames: Iterable[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
        for frame in frames:
            frame = frame.drop_duplicates("line_no")
            frame = frame[unseen(frame["line_no"].to_numpy(), starts, ends)]
            if len(frame):
                starts, ends = joined(frame["line_no"].to_numpy(), starts, ends)
                yield frame.loc[frame["line"].notna(), ["path", "line_no", "line"]]
        state.update((starts.tolist(), ends.tolist()))

    rows = lines.select("path", "line_no", F.when(wanted, F.col("line")).alias("line"),
                        F.floor(F.col("line_no") / BLOCK).alias("block"))
    return rows.groupBy("path", "block").applyInPandasWithState(
        step, "path string, line_no bigint, line string", "starts array<bigint>, ends array<bigint>",
        "append", "NoTimeout")
