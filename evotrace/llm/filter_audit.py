"""What each quality filter removes in every order in which the filters can be applied."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evotrace.llm import shared, words

#: The filters, each with the condition under which a document fails it.
FILTERS = {
    "A": "under 200 words",
    "B": "under half of the words distinct",
    "C": "more than 2 in 100 characters are A-Z",
    "D": "holds one of #$%&*|",
    "E": "same text as a document with a smaller doc_id",
}
LETTERS = "".join(FILTERS)
_SIGN = np.isin(np.arange(256), [ord(c) for c in "#$%&*|"])
_BYTE = np.arange(256)
_CAPITAL = (_BYTE >= 65) & (_BYTE <= 90)
_STARTS = (_BYTE & 0xC0) != 0x80      # bytes that start a character
#: What is counted of the documents of each mask, whose bit k stands for a failed filter k.
_COUNTS = ("documents", "good", "toxic")


def failures(texts: pa.Array) -> np.ndarray:
    """A mask for each text of the filters A to D that it fails; null counts as empty."""
    found = words.split(texts)
    data, offsets = words.joined(texts)
    count = found.counts
    pairs = np.lexsort((found.hash, found.text))
    owner, hashes = found.text[pairs], found.hash[pairs]
    fresh = np.ones(len(pairs), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    distinct = np.bincount(owner[fresh], minlength=len(texts))

    def total(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(kind[data])][offsets])

    fails = (count < 200, 100 * distinct < 50 * count, 100 * total(_CAPITAL) > 2 * total(_STARTS), total(_SIGN) > 0)
    return sum(fail.astype(np.int64) << k for k, fail in enumerate(fails))


def removal_steps() -> np.ndarray:
    """For each mask and filter order, the step (from 0) that removes a document; 5 if none does.

    A min-plus product: masks hold 0 for a failed filter and 5 for a passed one, and orders hold the
    place of each filter, which is the inverse of the order. The least sum is the first failure.
    """
    size = len(LETTERS)
    mask = np.where(np.arange(2**size)[:, None] >> np.arange(size) & 1, 0, size)
    place = np.argsort(np.array(list(permutations(range(size)))), axis=1)
    return np.minimum((mask[:, None, :] + place[None, :, :]).min(axis=2), size)


def report(part: str, masks: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """The rows of one part: a row for each order and step.

    masks are those that occur, and counts their documents, good and toxic ones.
    """
    size = len(LETTERS)
    orders = np.array(list(permutations(range(size))))
    steps = removal_steps()[masks]                                  # mask, order
    many = np.zeros((size + 1, len(orders), len(_COUNTS)), np.int64)
    np.add.at(many, (steps, np.arange(len(orders))[None, :]), counts[:, None, :])
    removed = many[:size].transpose(1, 0, 2)                        # order, step, kind of count
    fails = masks[:, None] >> np.arange(size) & 1                   # mask, filter
    failing = (fails * counts[:, :1]).sum(axis=0)
    only = (fails * counts[:, :1] * (fails.sum(axis=1) == 1)[:, None]).sum(axis=0)
    shapley = np.zeros(size, np.int64)
    np.add.at(shapley, orders, removed[:, :, 0])
    cells = len(orders) * size
    return {
        "part": np.repeat(np.array([part], object), cells),
        "filter_order": np.repeat(np.array(["".join(LETTERS[k] for k in o) for o in orders], object), size),
        "step": np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)),
        "kept": (counts[:, 0].sum() - np.cumsum(removed[:, :, 0], axis=1)).reshape(-1),
        "removed": removed[:, :, 0].reshape(-1),
        "redundant": (failing[orders] - removed[:, :, 0]).reshape(-1),
        "unique_fails": only[orders].reshape(-1),
        "good_lost": removed[:, :, 1].reshape(-1),
        "toxic_lost": removed[:, :, 2].reshape(-1),
        "shapley": shapley[orders].reshape(-1),
    }


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes from each source, at each step of each order of the filters.

    docs has doc_id, text and source, and labels doc_id, quality and toxic; other columns are
    left behind. Returns part (the source; null counts as ''), filter_order, step (from 1; its
    filter is that letter of filter_order), and numbers of documents: kept after the step, removed by it,
    redundant (they fail its filter but went earlier), unique_fails (they fail its filter
    only), good_lost and toxic_lost (removed ones of quality 1, of toxic 1), and shapley (what its
    filter removes, summed over all orders). A source has a row for every order and
    step, zeros included.

    Every doc_id counts once, with that of its texts whose hash is greatest; rows without a doc_id are
    left out. A doc_id with several labels is good or toxic if one of them says so. Null texts are
    empty, and all empty texts are equal.
    """
    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            keys = [hashlib.md5(t or b"").digest() for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], pa.array(failures(batch["text"])), pa.array(keys, pa.binary())],
                ["doc_id", "part", "mask", "text_key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (docs.where("doc_id is not null").select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
            .mapInArrow(measured, f"doc_id {kind}, part string, mask long, text_key binary")
            .groupBy("doc_id").agg(F.max(F.struct("text_key", "part", "mask")).alias("d")).select("doc_id", "d.*"))
    marks = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("int")).alias(k)
                                           for c, k in (("quality", "good"), ("toxic", "toxic"))))
    group = F.struct("part", "mask", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")))
    rows = shared.cut(rows.join(marks, "doc_id", "left").select("doc_id", "text_key", group.alias("g")))
    # Equal texts fail the same filters, only the smallest doc_id passes the last one. So every document
    # counts as failing it, and each different text once as passing in place of failing.
    last = 1 << (len(LETTERS) - 1)
    every = rows.groupBy("g").agg(F.count("*").alias("n"))
    first = (rows.groupBy("text_key").agg(F.min_by("g", "doc_id").alias("g")).groupBy("g").agg(F.count("*").alias("n")))
    signed = (every.select("g.*", "n", F.lit(last).alias("more")).union(first.select("g.*", -F.col("n"), F.lit(last)))
              .union(first.select("g.*", "n", F.lit(0))))
    counts = (signed.groupBy("part", (F.col("mask") + F.col("more")).alias("mask"))
              .agg(F.sum("n").alias("documents"), *(F.sum(F.col("n") * F.col(c)).alias(c) for c in ("good", "toxic"))))
    # At most one entry for each of the 32 masks.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", *_COUNTS)).alias("masks"))

    def reported(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, masks in zip(batch["part"].to_pylist(), batch["masks"].to_pylist()):
                yield pa.RecordBatch.from_pydict(report(
                    part, np.array([m["mask"] for m in masks]), np.array([[m[c] for c in _COUNTS] for m in masks])))

    return parts.mapInArrow(reported, "part string, filter_order string, step int, " + ", ".join(
        f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")))


def documents_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source of the documents, in every order."""
    return audit(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels")))
