"""Near-duplicate vectors, found by searching a flat graph of pruned neighbours."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evotrace.llm import shared
from evotrace.llm.top_k import matrix, usable

#: Vectors for each pivot, and the most pivots there are.
SPREAD, PIVOTS = 4000, 4096
#: Vectors that one task compares; larger shards are dealt out in pairs of blocks.
BLOCK = 3000
#: Sketches that are compared with each other, their components, and vectors searched in one graph.
CELL, WIDTH, PART = 8000, 32, 200
#: Share of the pairs at the very limit that no cell may hold together; nearer pairs are lost far more rarely.
LOST = 1e-6


def neighbours(units: np.ndarray) -> list[np.ndarray]:
    """Pruned neighbour lists of unit vectors.

    From the nearest on, a vector becomes a neighbour unless it is nearer to one that already
    is. So for any two vectors, the first has a neighbour nearer to the second than itself,
    and a greedy walk reaches every vector from anywhere.
    """
    near = units @ units.T
    lists = []
    for i, row in enumerate(near):
        left = np.flatnonzero(np.arange(len(row)) != i)
        left = left[np.argsort(-row[left], kind="stable")]
        kept = []
        while len(left):
            kept.append(left[0])
            left = left[1:]
            left = left[near[kept[-1], left] <= row[left]]
        lists.append(np.array(kept, np.int64))
    return lists


def search(units: np.ndarray, lists: list[np.ndarray], least: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each vector, the others with a cosine of at least least.

    Greedy steps lead from the medoid to the vector itself. From there the search spreads over
    neighbours within twice the allowed distance: the walk from a vector to any match
    stays inside. Matches are verified in double precision.
    """
    if not len(units):
        return
    wide = 1 - 4 * (1 - least) - 1e-9       # cosine at twice the distance: |x - y|^2 = 2 - 2 cos
    medoid = int(np.argmax(units @ units.sum(axis=0)))
    for i, unit in enumerate(units):
        at, value = medoid, units[medoid] @ unit
        while len(lists[at]):
            values = units[lists[at]] @ unit
            if values.max() <= value:
                break
            at, value = int(lists[at][values.argmax()]), values.max()
        seen, edge = np.zeros(len(units), bool), np.unique([at, i])
        seen[edge] = True
        while len(edge):
            fresh = np.unique(np.concatenate([lists[j] for j in edge]))
            fresh = fresh[~seen[fresh]]
            edge = fresh[units[fresh] @ unit >= wide]
            seen[edge] = True
        seen[i] = False
        some = np.flatnonzero(seen)
        yield i, some[(units[some] * unit).sum(axis=1) >= least]


def places(units: np.ndarray, pivots: np.ndarray, reach: float) -> np.ndarray:
    """Which pivots' shards (columns) each unit vector (rows) goes to.

    A vector goes to its nearest pivot, and to every other one to whose side a step of length
    reach could take it. So two vectors within reach of each other meet at the nearest pivot of
    either: the border between the sides of pivots p and q is a plane, (y.q - y.p) / |q - p| from y.
    """
    near = units @ pivots.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots[home] @ pivots.T, 0))
    return near.max(axis=1)[:, None] - near <= reach * apart + 1e-9


def choose_pivots(units: np.ndarray, most: int, reach: float) -> np.ndarray:
    """Up to most of the unit vectors, as many as leave the fewest pairs to compare.

    Pivots are more than twice reach apart, so a group of near copies keeps to one shard. Where
    vectors lie in no groups, most of them are near many borders and go to many shards; then
    fewer pivots, or a single one, take less work.
    """
    kept = units[:1]
    for unit in units[1:most]:
        if (kept @ unit).max() < 1 - 2 * reach ** 2:
            kept = np.vstack([kept, unit])
    counts = [*(2 ** k for k in range(len(kept).bit_length()) if 2 ** k < len(kept)), len(kept)]
    sample = units[-1000:]
    return kept[:min(counts, key=lambda n: (places(sample, kept[:n], reach).mean(axis=0) ** 2).sum())]


class Sketches(NamedTuple):
    """Directions that shorten unit vectors to sketches, and planes that deal them to cells."""

    axes: np.ndarray
    planes: np.ndarray      # table, bit, component
    middle: np.ndarray      # table, bit

    def codes(self, units: np.ndarray) -> np.ndarray:
        return np.rint(127 * (units @ self.axes)).astype(np.int8)

    def cells(self, units: np.ndarray) -> np.ndarray:
        """The cell of each unit vector (rows) in each table (columns)."""
        tables, bits, _ = self.planes.shape
        sides = np.einsum("nc,tbc->ntb", units, self.planes, optimize=True) > self.middle
        return sides @ (1 << np.arange(bits)) + (np.arange(tables) << bits)


def sketches(units: np.ndarray, bits: int, reach: float) -> Sketches:
    """Sketches for vectors like units, with 2 ** bits cells in each table.

    A sketch keeps the directions in which the vectors differ most. There are as many tables as it takes
    for all but LOST of the pairs that are reach apart to share a cell in one of them.
    """
    rand = np.random.default_rng(5)
    width = units.shape[1]
    axes = np.linalg.svd(np.cov(units.T, bias=True).reshape(width, width))[0][:, :WIDTH]
    if not bits:
        return Sketches(axes, np.zeros((1, 0, width)), np.zeros((1, 0)))
    planes = rand.normal(size=(64, bits, width))
    middle = np.median(np.einsum("nc,tbc->ntb", units, planes, optimize=True), axis=0)
    every = Sketches(axes, planes, middle)
    moved = rand.normal(size=units.shape)
    moved = units + reach * moved / np.linalg.norm(moved, axis=1)[:, None]
    together = (every.cells(units) == every.cells(moved)).mean()
    tables = int(np.ceil(np.log(LOST) / np.log1p(-min(max(together, 0.01), 1 - LOST))))
    planes = rand.normal(size=(tables, bits, width))
    return Sketches(axes, planes, np.median(np.einsum("nc,tbc->ntb", units, planes, optimize=True), axis=0))


def joined(codes: np.ndarray, reach: float) -> np.ndarray:
    """For each sketch, the first one that it reaches in steps between vectors that may be within reach.

    Shortening never moves vectors apart and rounding by half a unit in each component at most,
    so no pair within reach is missed.
    """
    points = codes.astype(np.float32)
    half, ones = (points ** 2).sum(axis=1, keepdims=True) / 2, np.ones((len(points), 1), np.float32)
    left, right = np.hstack([points, -half, ones]), np.hstack([points, ones, -half])
    least = -(127 * reach + np.sqrt(codes.shape[1])) ** 2 / 2
    root = np.arange(len(points))
    step = 2 ** 23 // max(1, len(points)) + 1
    for k in range(0, len(points), step):
        near = left[k: k + step] @ right[k:].T >= least
        for i in np.flatnonzero(np.count_nonzero(near, axis=1) > 1):
            found = root[k:][near[i]]
            if (found != found[0]).any():
                merged = np.zeros(len(points), bool)
                merged[found] = True
                root[merged[root]] = found.min()
    return root


def _units(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Up to PIVOTS of the vectors, chosen by a hash, at length one; by number of components."""
    drawn: dict[int, list[np.ndarray]] = {}
    for x in vectors.orderBy(F.xxhash64("node")).limit(PIVOTS).select("embedding").toArrow()["embedding"].to_pylist():
        drawn.setdefault(len(x), []).append(np.array(x, float) / np.linalg.norm(x))
    return {n: np.array(x) for n, x in drawn.items()}


def close_groups(nodes: DataFrame, reach: float) -> DataFrame:
    """(node, component) of the nodes that may have others within reach; linked ones share a component.

    Nodes are compared by short sketches, and only within cells of about CELL nodes. Several tables of cells
    lie differently, so a pair that one table parts meets in another.
    """
    most = nodes.groupBy("label", F.size("embedding")).count().agg(F.max("count")).first()[0] or 0
    bits = max(0, int(np.ceil(np.log2(max(1, most) / CELL))))
    made = {n: sketches(x, bits, reach) for n, x in _units(nodes).items()}

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            for n in np.unique(lengths):
                part = batch.filter(pa.array(lengths == n))
                units = part["embedding"].flatten().to_numpy().astype(float).reshape(len(part), n)
                units /= np.linalg.norm(units, axis=1)[:, None]
                # a length that no drawn vector has is rare: one cell, and sketches that tell nothing apart
                by = made.get(int(n)) or Sketches(np.zeros((n, 1)), np.zeros((1, 0, n)), np.zeros((1, 0)))
                codes = pa.array([c.tobytes() for c in by.codes(units)], pa.binary())
                for cell in by.cells(units).T:
                    yield pa.RecordBatch.from_arrays([part["label"], pa.array(np.full(len(part), n, np.int64)), pa.array(cell.astype(np.int64)),
                                                      part["node"], codes], ["label", "length", "cell", "node", "code"])

    def join(table: pa.Table) -> pa.Table:
        ids = table["node"].to_numpy()
        root = joined(np.frombuffer(b"".join(table["code"].to_pylist()), np.int8).reshape(len(ids), -1), reach)
        other = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[other], "b": ids[root[other]]})

    cells = nodes.select("label", "node", "embedding").mapInArrow(sketch, "label long, length long, cell long, node long, code binary")
    return shared.components(cells.groupBy("label", "length", "cell").applyInArrow(join, "a long, b long"))


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine is at least least.

    vectors has vec_id, embedding and label. Returns vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable over links) and kept (vec_id =
    component_id), one row for each row. Vectors without a label, null or zero ones and those
    that hold null or non-finite components link with nothing. Other columns are ignored.

    Equal vectors of a label become one node that knows how many it stands for. Sketches tell which nodes may
    have near ones (see close_groups); only those are searched, group by group. Large groups go to
    shards around pivots such that every pair to be linked meets in one (see places). Each shard
    yields a graph of pruned neighbours, the lists of a node are united over its shards, and
    every shard is searched with them. A pair that meets in several shards counts in the first.
    """
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    vectors = vectors.select("vec_id", "embedding", F.col("label").cast("long"))
    ready = vectors.where(F.col("label").isNotNull() & usable(F.col("embedding"))).where(length > 0)
    nodes = shared.cut(ready.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                       .where("node is not null"))
    reach = float(np.sqrt(max(2 - 2 * least, 0)))
    close = shared.cut(nodes.join(close_groups(nodes, reach), "node"))
    count, labels = close.agg(F.count("*"), F.count_distinct("label")).first()
    some = close.withColumn("part", F.pmod(F.xxhash64("component"), F.lit(count // (PART * max(1, labels)) + 1))).drop("component")
    sizes = shared.cut(some.groupBy("label", "part").count().where(F.col("count") > SPREAD))
    many = sizes.agg(F.max("count")).first()[0] or 0
    some = some.join(F.broadcast(sizes), ["label", "part"], "left").withColumn("large", F.col("count").isNotNull())
    pivots = {n: choose_pivots(x, many // SPREAD + 1, reach) for n, x in _units(some.where("large")).items()} if many else {}

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(x, float) for x in batch["embedding"].to_pylist()]
            units = [x / np.linalg.norm(x) for x in rows]
            shards = [[0]] * len(units)     # also for lengths that no pivot has
            large = batch["large"].to_pylist()
            for n in pivots.keys() & {len(u) for u in units}:
                some = [i for i, u in enumerate(units) if len(u) == n and large[i]]
                for part in (some[k: k + 500] for k in range(0, len(some), 500)):
                    for i, row in zip(part, places(np.array([units[i] for i in part]), pivots[n], reach)):
                        shards[i] = np.flatnonzero(row).tolist()
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("label", "part", "node", "copies")), pa.array(units, pa.list_(pa.float64())),
                                              pa.array(shards, pa.list_(pa.int64()))], ["label", "part", "node", "copies", "unit", "shards"])

    placed = some.mapInArrow(place, "label long, part long, node long, copies long, unit array<double>, shards array<long>")
    dealt = shared.cut(_blocks(placed.withColumn("length", F.size("unit"))))
    keys = ["label", "part", "length", "shard", "i", "j"]

    def build(table: pa.Table) -> pa.Table:
        ids = table["node"].to_numpy()
        return pa.table({"node": ids, "near": pa.array([ids[x] for x in neighbours(matrix(table["unit"]))], pa.list_(pa.int64()))})

    graph = (dealt.groupBy(*keys).applyInArrow(build, "node long, near array<long>")
             .groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))

    def find(table: pa.Table) -> pa.Table:
        ids, copies, groups = table["node"].to_numpy(), table["copies"].to_numpy(), table["shards"].to_pylist()
        blocks = table["block"].to_numpy()
        here = tuple(table[k][0].as_py() for k in ("shard", "i", "j"))
        order = np.argsort(ids)
        lists = []
        for near in table["near"]:
            near = near.values.to_numpy()
            at = np.minimum(np.searchsorted(ids[order], near), len(ids) - 1)
            lists.append(order[at[ids[order][at] == near]])
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i, found in search(matrix(table["unit"]), lists, least):
            first = [j for j in found if min(set(groups[i]) & set(groups[j])) == here[0]
                     and (here[1] == here[2] or blocks[i] != blocks[j] or _home(blocks[i], here))]
            links[i] = copies[first].sum()
            joined = np.unique(root[np.r_[i, found]])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
        return pa.table({"node": ids, "links": links, "member": ids[root]})

    found = shared.cut(dealt.join(graph, "node").groupBy(*keys).applyInArrow(find, "node long, links long, member long"))
    groups = shared.components(found.select(F.col("node").alias("a"), F.col("member").alias("b")))
    counted = (nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .join(groups, "node", "left").where("links is not null or copies > 1")
               .select(*_names(), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    return (vectors.select("vec_id", *_names()).join(counted, ["name", "other_name"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _names() -> list[Column]:
    """Two hashes that stand for a label and a vector, so that the vector itself needn't move."""
    return [F.xxhash64("label", "embedding").alias("name"), F.xxhash64("embedding", "label").alias("other_name")]


def _home(block: int, pair: tuple[int, int, int]) -> bool:
    """Two vectors of one block meet in every pair of blocks with it; the pair with its
    neighbour block counts them."""
    return pair[1:] == ((0, 1) if block == 0 else (block - 1, block))


def _blocks(placed: DataFrame) -> DataFrame:
    """A row for each node, shard and pair of blocks (i, j) in which it is compared."""
    placed = placed.withColumn("shard", F.explode("shards"))
    sizes = placed.groupBy("label", "part", "length", "shard").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = placed.join(sizes, ["label", "part", "length", "shard"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    return (placed.withColumn("other", F.explode(F.when(F.col("blocks") > 1, F.array_remove(every, F.col("block"))).otherwise(every)))
            .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("other", "blocks"))


def embeddings_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal vectors among all embeddings: same label, cosine 0.98."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
