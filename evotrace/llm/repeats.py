"""Passages that occur more than once, by suffix trees over ranges of word prefixes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evotrace.llm import shared, words

#: A suffix is compared by this many hashes of consecutive parts of its first words.
PARTS = 2
#: One document in SAMPLE is searched for frequent anchors, of which up to FREQUENT are kept.
SAMPLE, FREQUENT = 64, 100_000


def _sliding(values: np.ndarray, span: int, pick: np.ufunc) -> np.ndarray:
    """pick (minimum or maximum) over every span consecutive values."""
    done = 1
    while done < span:
        step = min(done, span - done)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def _anchors(found: words.Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least hash of a third-of-a-window run in each window, whether the window lies in one
    text, and the hashes of the runs."""
    size = max(1, window // 3)
    grams = words.runs(found.hash, size)
    least = _sliding(grams, window - size + 1, np.minimum)
    return least, found.left()[: len(least)] >= window, grams


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """(doc_id, places): where windows start whose words also start elsewhere in texts.

    Suffixes are sorted by Spark: range partitioning cuts their order at prefixes as long as
    it takes for groups of about equal size, and each sorted group is a subtree whose inner
    nodes are the prefixes that neighbours share. Nodes at least window words deep are the
    repeats, so suffixes are kept to that depth. Equal suffixes are cut by doc_id and place, so
    a passage that fills much of the corpus spreads over many tasks; the suffixes at the edges
    of the tasks, two of each, are compared at the end.

    Most suffixes are unique and never leave their task: equal windows have an equal anchor,
    the least hash among the short runs inside, and only windows whose anchor occurs twice
    enter the trees. An anchor that already occurs twice in a sample needs no count over all
    texts, so the documents that hold a very frequent one are never brought together.
    """
    span = window - max(1, window // 3) + 1

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            found = words.split(batch["text"])
            least, whole, grams = _anchors(found, window)
            if not whole.any():
                continue
            edge = np.zeros(span - 1, np.uint64)
            best = _sliding(np.r_[edge, np.where(whole, least, np.uint64(0)), edge], span, np.maximum)
            at = np.flatnonzero(best == grams)
            owner, anchor = found.text[at], grams[at]
            order = np.lexsort((anchor, owner))
            owner, anchor = owner[order], anchor[order]
            first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (anchor[1:] != anchor[:-1])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[first].view(np.int64)), batch["doc_id"].take(pa.array(owner[first])),
                 pa.array(np.diff(np.r_[first, len(at)]))], ["anchor", "doc_id", "times"])

    keys = texts.mapInArrow(anchors, "anchor long, doc_id long, times long")
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0).mapInArrow(anchors, keys.schema)
    frequent = (sample.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1")
                .orderBy(F.desc("n")).limit(FREQUENT).select("anchor", F.lit(True).alias("frequent")))
    together = Window.partitionBy("anchor", F.when(F.col("frequent"), F.xxhash64("doc_id")))
    known = (keys.join(F.broadcast(frequent), "anchor", "left")
             .withColumn("n", F.sum("times").over(together)).where("frequent or n > 1")
             .groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")))

    def suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            found = words.split(batch["text"])
            least, whole, _ = _anchors(found, window)
            repeated = batch["anchors"].flatten().to_numpy().view(np.uint64)
            at = np.flatnonzero(whole & np.isin(least, repeated))
            cuts = np.linspace(0, window, PARTS + 1).astype(int)
            parts = [words.runs(found.hash, b - a)[at + a] if b > a else np.zeros(len(at), np.uint64)
                     for a, b in zip(cuts, cuts[1:])]
            owner = found.text[at]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x.view(np.int64)) for x in parts), batch["doc_id"].take(pa.array(owner)),
                 pa.array(at - found.first[owner], pa.int32())], [*names, "doc_id", "place"])

    names = [f"part_{k}" for k in range(PARTS)]
    tree = (texts.join(known, "doc_id").mapInArrow(
        suffixes, ", ".join(f"{x} long" for x in names) + ", doc_id long, place int")
        .repartitionByRange(*names, "doc_id", "place").sortWithinPartitions(*names))
    found = shared.cut(tree.mapInArrow(_deep_nodes, "doc_id long, place int, edge array<long>"))
    joined = (found.where("edge is not null").withColumn("n", F.count("*").over(Window.partitionBy("edge")))
              .where("n > 1"))
    return found.where("edge is null").union(joined.drop("n")).groupBy("doc_id").agg(
        F.collect_set("place").alias("places"))


def _deep_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted suffixes, those that share their whole prefix with a neighbour.

    The first and the last suffix may have an equal neighbour in another task. They come once
    more, with their prefix as edge; for all others edge is null.
    """
    edges = pa.list_(pa.int64())

    def rows_of(rows: pa.RecordBatch, edge: pa.Array | None = None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [rows["doc_id"], rows["place"], pa.nulls(rows.num_rows, edges) if edge is None else edge],
            ["doc_id", "place", "edge"])

    first, last, count = None, None, 0
    repeats = False     # whether last equals the suffix before it
    for batch in batches:
        rows = batch if last is None else pa.concat_batches([last, batch])
        if not batch.num_rows:
            continue
        count += batch.num_rows
        first = first or rows[:1]
        same = np.logical_and.reduce([np.diff(rows[k].to_numpy()) == 0 for k in range(PARTS)])
        deep = np.r_[repeats, same] | np.r_[same, False]
        yield rows_of(rows[:-1].filter(pa.array(deep[:-1])))
        last, repeats = rows[-1:], bool(deep[-1])
    if repeats:
        yield rows_of(last)
    for row in (first, last)[:min(count, 2)]:
        yield rows_of(row, pa.array([[row[k][0].as_py() for k in range(PARTS)]], edges))


def _found(docs: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """For each doc_id, how many texts equal its own (copies); where repeated windows start (places).

    Of texts with exact copies only the first is searched, so the others have no places.
    """
    hashed = (docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .select("doc_id", F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")).alias("text"))
              .groupBy("doc_id").agg(F.max("text").alias("text")).select("doc_id", "text.*"))
    copies = hashed.groupBy("a", "b").agg(F.min("doc_id").alias("head"), F.count("*").alias("copies")).where("copies > 1")
    copies = shared.cut(shared.with_group(hashed, copies, ["a", "b"], "doc_id", "left").select(
        "doc_id", F.coalesce("copies", F.lit(1)).alias("copies"), (F.col("doc_id") == F.coalesce("head", "doc_id")).alias("first")))
    places = repeated_windows(words.one_per_id(docs).join(copies.where("first").select("doc_id"), "doc_id"), window)
    return copies, places


def _rests(batch: pa.RecordBatch, window: int) -> list[tuple[int, int, list[list[int]], str]]:
    """Words, removed words, cut passages and kept words of each text, from its copies and places."""
    found = words.split(batch["text"])
    opened = np.zeros(len(found.hash) + 1, np.int64)
    every = np.repeat(batch["copies"].to_numpy() > 1, found.counts) & (found.left() >= window)
    listed = batch["places"].fill_null([])
    at = (np.repeat(found.first[:-1], pc.list_value_length(listed).to_numpy())
          + listed.flatten().to_numpy())
    starts = np.union1d(at, np.flatnonzero(every)).astype(np.int64)
    np.add.at(opened, starts, 1)
    np.add.at(opened, starts + window, -1)
    gone = np.cumsum(opened[:-1]) > 0
    rows = []
    for a, b in zip(found.first, found.first[1:]):
        cut = np.flatnonzero(np.diff(np.r_[False, gone[a:b], False]))
        kept = [found.data[s:e].tobytes() for s, e in zip(found.start[a:b][~gone[a:b]], found.end[a:b][~gone[a:b]])]
        rows.append((b - a, int(gone[a:b].sum()), cut.reshape(-1, 2).tolist(), b" ".join(kept).decode()))
    return rows


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Cut every passage of at least window words that also occurs elsewhere.

    Returns doc_id, n_words, n_removed, spans (start and end of the cut passages, in words)
    and text (the kept words joined by single spaces), one row for each doc_id. All
    occurrences go, also when they lie in the same document or overlap. Exact copies of a
    text are looked at once. Null, empty and short texts lose nothing. Repeated and null
    doc_ids: see words.one_per_id. Only doc_id and text are read, so other columns can't clash.
    """
    copies, places = _found(docs, window)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            rows = _rests(batch, window)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                    (pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.string())))],
                ["doc_id", "n_words", "n_removed", "spans", "text"])

    return words.one_per_id(docs).join(copies, "doc_id").join(places, "doc_id", "left").mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, spans array<array<long>>, text string")


def without_repeats(docs: DataFrame, key: str, window: int = 35) -> DataFrame:
    """docs with all their columns, without the passages that remove_repeats cuts.

    key names a column of integers, none null, that only equal rows share; one of them is returned. Texts that lose
    nothing stay as they are, white space included. The other columns travel with the text, so it moves
    once and needs no join afterwards.
    """
    copies, places = _found(docs.select(F.col(key).alias("doc_id"), "text"), window)
    rest = F.struct(*(c for c in docs.columns if c != "text")).alias("rest")
    rows = docs.select(F.col(key).alias("doc_id"), "text", rest)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            changed = pa.array([text if removed else None for _, removed, _, text in _rests(batch, window)], pa.string())
            yield pa.RecordBatch.from_arrays([pc.coalesce(changed, batch["text"]), batch["rest"]], ["text", "rest"])

    return (rows.join(copies, "doc_id").join(places, "doc_id", "left").dropDuplicates(["doc_id"])
            .mapInArrow(keep, rows.select("text", "rest").schema)
            .select(*("text" if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns)))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
