"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. Each word is known by a 64-bit hash of its bytes, and runs of words by
hashes of those, so that tasks can compare long passages without Python strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Which bytes separate words.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: The same with all ASCII characters that are neither letters nor digits.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        _powers = tuple(np.cumprod(np.r_[np.uint64(1), np.full(n, x, np.uint64)])
                        for x in (_BASE, _INVERSE))
    return _powers[0][:n], _powers[1][:n]


class Words(NamedTuple):
    """Words of several texts, one after the other."""

    hash: np.ndarray    # 64-bit hash of each word
    first: np.ndarray   # index of each text's first word, then the number of words
    start: np.ndarray   # byte offset of each word's start in data
    end: np.ndarray     # byte offset behind each word's end
    data: np.ndarray    # the texts' UTF-8 bytes

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def left(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.hash))


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offset of each text's start and of the end."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:][: len(texts) + 1] if len(texts) \
        else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split(texts: pa.Array, lower: bool = False, between: np.ndarray = SPACE) -> Words:
    """Words of the texts; null counts as empty. lower: hash A-Z as a-z.

    between: the bytes that separate words.
    """
    data, offsets = joined(texts)
    space = between[data]
    start = ~space
    start[1:] &= space[:-1]
    edge = offsets[:-1][offsets[:-1] < len(data)]
    start[edge] = ~space[edge]
    end = ~space
    end[:-1] &= space[1:]
    edge = offsets[1:][offsets[1:] > 0] - 1
    end[edge] = ~space[edge]
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    return Words(hashed(data, start, end, lower), np.searchsorted(start, offsets), start, end, data)


def hashed(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end. lower: hash A-Z as a-z."""
    power, inverse = powers(len(data))
    byte = _BYTE[LOWER] if lower else _BYTE
    total = np.r_[np.uint64(0), np.cumsum(byte[data] * power)]
    return mix((total[end] - total[start]) * inverse[start])


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive values, text borders not minded."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    power, inverse = powers(len(hashes))
    total = np.r_[np.uint64(0), np.cumsum(hashes * power)]
    return mix((total[n:] - total[:-n]) * inverse[: len(hashes) - n + 1])


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 1 << 19
           ) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about limit bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size + 64, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def one_per_id(docs: DataFrame) -> DataFrame:
    """doc_id and text, one row for each doc_id that is not null.

    Rows that repeat a doc_id count once, with that of their texts whose hash is greatest; a
    null text is empty. Other columns are left behind.
    """
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .where(F.col("doc_id").isNotNull())
            .groupBy("doc_id").agg(F.max_by("text", F.xxhash64("text")).alias("text")))
