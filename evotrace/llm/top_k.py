"""Exact nearest vectors by inner product, with vector-approximation files."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors and queries that meet in one task.
VECTORS, QUERIES = 4096, 1024
#: Cells that each component's range is cut into.
CELLS = 16


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(column), -1)


def search_file(ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, own: int, k: int,
                cells: np.ndarray, edges: np.ndarray) -> list[tuple[int, int]]:
    """The k best (score, id) for a query.

    cells has each component's cell, edges the least and greatest value in each cell. One pass
    over the cells gives the greatest score possible for every vector. Exact vectors are then
    read from the greatest bound down, until no bound left reaches the kth score.
    """
    best = np.where(query[:, None] > 0, edges[1], edges[0]) * query[:, None]
    bound = np.zeros(len(ids), np.int64)
    for component in range(len(query)):
        bound += best[component][cells[component]]
    order = np.argsort(-bound, kind="stable")
    found: list[tuple[int, int]] = []
    for start in range(0, len(order), 64):
        if len(found) == k and bound[order[start]] < -found[-1][0]:
            break
        some = order[start: start + 64]
        scores = vectors[some] @ query
        found = sorted(found + [(-int(s), int(i)) for s, i in zip(scores, ids[some]) if i != own])[:k]
    return [(-s, i) for s, i in found]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of vectors that score highest with each query.

    Both have vec_id and embedding. Components count as floor(1024 * x); the score is their
    integer inner product; equal scores rank by vec_id, and a query never finds its own vec_id.
    Vectors meet only vectors of their own length. Those that are null or empty or hold null or
    non-finite components take no part; repeated rows count once. Other columns are ignored.

    Blocks of queries meet blocks of vectors, each pair in a task of its own, which keeps k
    results for each query.
    """
    whole = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")).cast("long"))
    ready, asked = (x.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                    .select("vec_id", whole.alias("vector"), F.size("embedding").alias("length")).distinct()
                    for x in (vectors, queries))
    blocks, askers = ready.count() // VECTORS + 1, asked.count() // QUERIES + 1

    def meet(frame: DataFrame, own: str, mine: int, other: str, others: int) -> DataFrame:
        return frame.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(mine)),
                                  other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))})

    keys = ["length", "block", "asker"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if left.num_rows and right.num_rows:
            ids, values = left["vec_id"].to_numpy(), matrix(left["vector"])
            low, high = values.min(axis=0), values.max(axis=0)
            width = (high - low) // CELLS + 1
            cells = np.ascontiguousarray(((values - low) // width).T)
            edges = low[:, None] + width[:, None] * np.arange(CELLS), low[:, None] + width[:, None] * np.arange(1, CELLS + 1) - 1
            for own, query in zip(right["vec_id"].to_pylist(), matrix(right["vector"])):
                rows += [(own, i, s) for s, i in search_file(ids, values, query, own, k, cells, np.stack(edges))]
        return pa.table({name: pa.array([r[n] for r in rows], pa.int64()) for n, name in enumerate(("query_id", "vec_id", "score"))})

    found = (meet(ready, "block", blocks, "asker", askers).groupBy(*keys)
             .cogroup(meet(asked, "asker", askers, "block", blocks).groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embeddings_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 best matches among all vectors for every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
