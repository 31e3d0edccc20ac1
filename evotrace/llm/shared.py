"""Intermediate tables in the cluster's shared folder, and connected components."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Edges that one task joins at a time.
EDGES = 500_000
#: Tasks that the members of one group are dealt to when they are joined with its figures.
SALTS = 16


def folder(spark: SparkSession) -> str:
    """The folder for intermediate tables that spark.checkpoint.dir names.

    A session on one machine that names none gets a temporary one; a cluster must name a
    folder that all of its machines share.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """Write df to the shared folder and go on from there.

    Executors that are lost later cost only the work done since.
    """
    folder(df.sparkSession)
    return df.checkpoint()


def with_group(members: DataFrame, groups: DataFrame, keys: list[str], member: str, how: str = "inner") -> DataFrame:
    """members joined with the one row that groups has for their keys.

    member is a column that differs within a group. It deals the members of one group to SALTS tasks, so
    groups should hold few rows: leave out those of groups with one member and join with how="left".
    """
    salted = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return (members.withColumn("salt", F.pmod(F.xxhash64(member), F.lit(SALTS)).cast("int"))
            .join(salted, [*keys, "salt"], how).drop("salt"))


def _forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over one partition's edges: an edge from each node to its smallest."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    roots = [(x, root) for x in parent if (root := find(x)) != x]
    yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in roots], pa.int64()) for k in (0, 1)], ["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the undirected edges (a, b).

    component is the smallest node reachable. Each task joins up to about EDGES edges by
    union-find. If that takes several tasks, steps follow that move a node's neighbours to the
    smallest of them (first those above the node, then those below), until every node hangs
    on its component's smallest; the steps grow with the logarithm of the longest path.
    """
    edges = cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    parts = edges.count() // EDGES + 1
    now = cut(edges.coalesce(parts).mapInArrow(_forest, "a long, b long"))
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first() if parts > 1 else None
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        seen = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        above = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("least"))
        below = above.join(least, "a").where("b <> least").select("b", "least")
        now = cut(below.union(least).distinct().toDF("a", "b"))
