"""Best-fit packing of documents into training sequences, free of conflicts."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evotrace.llm import tokens

#: Tokens that a training sequence holds.
CONTEXT = 16_384
#: Documents that one task packs together.
SHARD = 5000


def best_fit(lengths: list[int], marks: list[int], capacity: int) -> list[int]:
    """The bin of each piece; marks are bitmaps, and pieces in a bin have no bit in common.

    Longest pieces go first. The open bins are kept in order of the room left in them. From
    the tightest that holds a piece, the search goes on to the next roomier one until the
    bitmaps agree, so each piece gets the tightest bin without a conflict.
    """
    room: list[tuple[int, int]] = []
    held: list[int] = []
    chosen = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        size, mark = lengths[i], marks[i]
        at = bisect_left(room, (size, -1))
        while at < len(room) and held[room[at][1]] & mark:
            at += 1
        left, number = room.pop(at) if at < len(room) else (capacity, len(held))
        if number == len(held):
            held.append(0)
        held[number] |= mark
        if left > size:
            insort(room, (left - size, number))
        chosen[i] = number
    return chosen


def pack(docs: DataFrame, length: Column, capacity: int, name: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Pack documents into bins of capacity so that no two of a source or with equal texts meet.

    Returns the columns in name, piece, start, length, shard and bin: a row for each piece of each row of
    docs. name: columns that tell documents apart, where doc_id alone doesn't. length is a column of docs' lengths.
    Documents longer than capacity are cut into pieces of that length and a rest, and full pieces fill bins
    alone. Documents are dealt at random to shards of about SHARD, each packed by one task; shard and bin together
    name a bin. Texts that differ only in the case of letters count as equal. Rows without a source
    conflict with no source; null and empty texts have length 0 and no duplicates.
    """
    return _packed(docs.select(*name, "source", F.coalesce(length, F.lit(0)).cast("long").alias("size"), *_marks()),
                   docs.count(), capacity, name)


def pack_tokens(docs: DataFrame, capacity: int = CONTEXT, path: str | None = None,
                name: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Pack documents by their length in tokens; otherwise as pack.

    start, length and capacity count tokens, so long documents are cut between two tokens.
    path: the vocabulary file, as in tokens.encode.
    """
    counted = tokens.count_tokens(docs.select(*name, "source", "text", *_marks()), path,
                                  keep=(*name, "source", "cluster", "deal"))
    return _packed(counted.withColumnRenamed("n_tokens", "size"), docs.count(), capacity, name)


def _marks() -> list[Column]:
    """What equal texts have in common, and what deals documents to shards."""
    return [F.when(F.length("text") > 0, F.xxhash64(F.lower("text"))).alias("cluster"),
            F.xxhash64("doc_id", "text").alias("deal")]


def _packed(measured: DataFrame, many: int, capacity: int, name: tuple[str, ...]) -> DataFrame:
    """Bins for many documents with the columns in name, source, size, cluster and deal."""
    shards = many // SHARD + 1

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), *((c, "ascending") for c in name)])
        sizes, sources, clusters = (table[c].to_pylist() for c in ("size", "source", "cluster"))
        often = Counter(clusters)
        bits: dict[tuple, int] = {}

        def bit(kind: str, value: object) -> int:
            return 0 if value is None else 1 << bits.setdefault((kind, value), len(bits))

        pieces, marks, full = [], [], []        # row, number, start and length of each piece
        for row, (size, source, cluster) in enumerate(zip(sizes, sources, clusters)):
            whole, rest = divmod(size, capacity)
            full += [(row, k, k * capacity, capacity) for k in range(whole)]
            if rest or not whole:
                pieces.append((row, whole, whole * capacity, rest))
                marks.append(bit("source", source) | (bit("cluster", cluster) if often[cluster] > 1 else 0))
        bins = best_fit([p[3] for p in pieces], marks, capacity)
        bins += range(max(bins, default=-1) + 1, max(bins, default=-1) + 1 + len(full))
        rows, *places = zip(*pieces, *full)
        return pa.table([*table.select(name).take(pa.array(rows)).columns, *map(pa.array, places),
                         pa.array([table["shard"][0].as_py()] * len(rows)), pa.array(bins)], names)

    names = [*name, "piece", "start", "length", "shard", "bin"]
    kinds = [f"{c} {measured.schema[c].dataType.simpleString()}" for c in name] + [f"{c} long" for c in names[len(name):]]
    return (measured.withColumn("shard", F.pmod("deal", F.lit(shards))).drop("deal")
            .groupBy("shard").applyInArrow(fill, ", ".join(kinds)))


def documents_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 16,384 tokens."""
    return pack_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"))
