"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evotrace.llm import shared, signatures, words

#: Documents, and shingles in all, that one task compares with each other; larger groups are cut into blocks.
BLOCK, SHINGLES = 1000, 500_000
#: Documents of a large group that are compared with all others of it at first.
GUIDES = 16


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of shingles (size words) overlap by percent or more.

    Returns doc_id, n_shingles (distinct shingles), component_id (smallest doc_id reachable
    over links) and kept (doc_id = component_id), one row for each doc_id.

    Documents with equal sets form one class and only its smallest doc_id is looked at
    further. Signatures propose groups: documents that share a band, directly or through
    others. Every pair inside a group that no links connect yet is then compared on the full
    sets. A pair at exactly 75 percent shares no band in about 1 of 200,000 cases.

    A text of fewer than size words has its whole sequence as its only shingle. Null and
    empty texts have none and link with nothing. Repeated and null doc_ids: see
    words.one_per_id. Only doc_id and text are read, so other columns can't clash.
    """
    texts = words.one_per_id(docs)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            hashes, counts = signatures.shingle_sets(batch["text"], size)
            sums = np.zeros((2, len(counts)), np.uint64)
            keys = np.zeros((len(counts), signatures.BANDS), np.uint64)
            if len(hashes):
                at = np.r_[0, np.cumsum(counts[counts > 0])[:-1]]
                for k in range(2):
                    sums[k, counts > 0] = np.add.reduceat(words.mix(hashes + np.uint64(k << 50)), at)
                keys[counts > 0] = signatures.bands(signatures.signatures(hashes, counts))
            offsets = np.arange(len(counts) + 1, dtype=np.int32) * signatures.BANDS
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), *(pa.array(x.view(np.int64)) for x in sums),
                 pa.ListArray.from_arrays(offsets, keys.reshape(-1).view(np.int64))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    signed = shared.cut(texts.mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    classes = signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("head"), F.count("*").alias("copies"))
    groups = _candidate_groups(signed.join(classes.select(F.col("head").alias("doc_id")), "doc_id"))
    links = _verified(groups, texts, size, percent)
    found = shared.components(links).select(F.col("node").alias("head"), "component")
    classes = (classes.join(found, "head", "left").where("copies > 1 or component is not null")
               .select("set_a", "set_b", F.coalesce("component", "head").alias("component")))
    return (shared.with_group(signed.drop("bands"), classes, ["set_a", "set_b"], "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _candidate_groups(heads: DataFrame) -> DataFrame:
    """(node, component, n_shingles) of the documents that share a band with another."""
    banded = heads.select("doc_id", F.explode("bands").alias("band"))
    shared_bands = banded.groupBy("band").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    groups = shared.components(banded.join(shared_bands, "band").select(F.col("doc_id").alias("a"), F.col("least").alias("b")))
    return groups.join(heads.select(F.col("doc_id").alias("node"), "n_shingles"), "node")


def _blocks(documents: F.Column, shingles: F.Column) -> F.Column:
    """How many blocks that many documents and shingles make."""
    return F.greatest(F.ceil(documents / BLOCK), F.ceil(shingles / SHINGLES))


def first_tasks(groups: DataFrame) -> DataFrame:
    """(doc_id, part, i, j): the tasks that compare small groups whole and large ones block by block.

    About GUIDES documents of a large group are in all of its blocks and connect them.
    """
    small = F.col("blocks").isNull()
    tasks = groups.where(small).agg(_blocks(F.count("*"), F.sum("n_shingles"))).first()[0] or 1
    guide = F.pmod(F.xxhash64(F.lit(1), "node"), F.ceil(F.col("members") / GUIDES)) == 0
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    return groups.select(
        F.col("node").alias("doc_id"),
        F.when(small, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.col("component")).alias("part"),
        F.explode(F.when(small, F.array(F.lit(-1).cast("long"))).when(guide, every)
                  .otherwise(F.array(F.pmod(F.xxhash64("node"), "blocks")))).alias("i"), F.lit(0).cast("long").alias("j"))


def rest_tasks(large: DataFrame) -> DataFrame:
    """(doc_id, part, i, j): the tasks that compare what the blocks left apart.

    large has node, component, blocks, n_shingles and linked, the documents' component over the links found
    so far. The rest of a group is all outside its largest linked part. Two documents not yet connected
    can't both lie in that part, so block i of the rest meets block j of the whole group.
    """
    parts = large.groupBy("component", "linked").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("w"))
    rests = parts.groupBy("component").agg(F.max(F.struct("n", "linked", "w")).alias("main"), F.sum("n").alias("n"), F.sum("w").alias("w"))
    rests = rests.where("n > main.n").select("component", F.col("main.linked").alias("main"),
                                             _blocks(F.col("n") - F.col("main.n"), F.col("w") - F.col("main.w")).alias("rest_blocks"))
    zero, place = F.lit(0).cast("long"), F.xxhash64("node")
    i, j = F.pmod(place, "rest_blocks"), F.pmod(place, "blocks")
    as_member = F.transform(F.sequence(zero, F.col("rest_blocks") - 1), lambda x: F.struct(x.alias("i"), j.alias("j")))
    as_rest = F.transform(F.sequence(zero, F.col("blocks") - 1), lambda x: F.struct(i.alias("i"), x.alias("j")))
    return shared.with_group(large, rests, ["component"], "node").select(
        F.col("node").alias("doc_id"), F.col("component").alias("part"),
        F.explode(F.when(F.col("linked") == F.col("main"), as_member)
                  .otherwise(F.array_union(as_member, as_rest))).alias("task")).select("doc_id", "part", "task.*")


def _verified(groups: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (a, b) that connect what the links inside each group connect.

    No task grows with a group. In a large group of near copies, nearly all are connected once each
    block has been compared with itself; only the rest is compared with the whole group.
    """
    def link(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        sets = [signatures.shingle_sets(batch["text"], size) for batch in words.slices(table.to_batches())]
        hashes, counts = (np.concatenate(x) for x in zip(*sets))
        return pa.table({"a": ids, "b": ids[linked(hashes, counts, percent)]})

    def compared(tasks: DataFrame) -> DataFrame:
        return shared.cut(tasks.join(texts, "doc_id").groupBy("part", "i", "j").applyInArrow(link, "a long, b long").where("a <> b"))

    groups = shared.cut(groups)
    texts = shared.cut(texts.join(groups.select(F.col("node").alias("doc_id")), "doc_id"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"), _blocks(F.count("*"), F.sum("n_shingles")).alias("blocks"))
    groups = shared.cut(shared.with_group(groups, sizes.where("blocks > 1"), ["component"], "node", "left"))
    edges = compared(first_tasks(groups))
    large = groups.where("blocks is not null")
    if large.isEmpty():
        return edges
    found = shared.components(edges).select("node", F.col("component").alias("linked"))
    large = shared.cut(large.join(found, "node", "left").withColumn("linked", F.coalesce("linked", "node")))
    return edges.union(compared(rest_tasks(large)))


def linked(hashes: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """For each set, a member of its component over links of at least percent overlap."""
    n = len(counts)
    owner = np.repeat(np.arange(n), counts)
    order = np.argsort(hashes, kind="stable")       # postings: equal shingles side by side, by owner
    ranked, posted = hashes[order], owner[order]
    end = np.searchsorted(ranked, ranked, "right")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))            # where each set's shingles stand in the postings
    later = end[place] - place - 1                  # owners behind it with the same shingle
    first = np.r_[0, np.cumsum(counts)]
    root = np.arange(n)
    for x in range(n):
        at, many = place[first[x]: first[x + 1]], later[first[x]: first[x + 1]]
        if not many.any():
            continue
        common = np.bincount(posted[np.repeat(at + 1 - np.r_[0, np.cumsum(many)[:-1]], many) + np.arange(many.sum())],
                             minlength=n)
        near = np.flatnonzero((common > 0) & (100 * common >= percent * (counts[x] + counts - common)))
        if len(near):
            joined = np.unique(root[np.r_[x, near]])
            root[np.isin(root, joined)] = joined[0]
    return root


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents: five-word shingles, 75 percent."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
