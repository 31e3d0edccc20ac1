"""Toxic texts, by a small convolutional network over hashed words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evotrace.llm import learning, words

BUCKETS, SIZE, WIDTHS, FILTERS = 2**17, 8, (1, 2, 3), 8
#: Frequent words that tell the language of a text.
LANGUAGES = (
    "the and of to is that for with",
    "der die und das ist den nicht ein",
    "le les des est une et dans pour",
    "el los que una por las del con",
)
#: A text is toxic from this score on.
CUT = 0.7
#: Characters of text that one task trains on.
PART = 2 ** 23


class Model(NamedTuple):
    """Embeddings of the buckets, filters of each width, output weights and cuts by language."""

    table: np.ndarray
    filters: list[np.ndarray]
    out: np.ndarray
    cuts: np.ndarray


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each word and of its first five bytes; each text's first word; its language."""
    found = words.split(texts, lower=True, between=words.SIGNS)
    prefix = np.zeros(len(found.start), np.uint64)
    low = words.LOWER[np.r_[found.data, np.zeros(5, np.uint8)]]
    for k in range(5):
        prefix = prefix * np.uint64(257) + np.where(found.start + k < found.end, low[found.start + k], 0).astype(np.uint64)
    both = np.stack([found.hash, words.mix(prefix + np.uint64(1))], axis=1) % np.uint64(BUCKETS)
    counts = np.zeros((len(texts), len(LANGUAGES)))
    for k, listed in enumerate(LANGUAGES):
        known = np.isin(found.hash, words.split(pa.array([listed])).hash)
        counts[:, k] = np.bincount(found.text[known], minlength=len(texts))
    return both.astype(np.int64), found.first, counts.argmax(axis=1)


def _pooled(model: Model, buckets: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Greatest value of each filter in each text (0 at least), where it stands, and the vectors."""
    vectors = model.table[buckets].sum(axis=1)
    best, places = [], []
    filled = np.flatnonzero(np.diff(first) > 0)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(vectors))
    padded = np.r_[vectors, np.zeros((max(WIDTHS), SIZE), vectors.dtype)]
    for width, filters in zip(WIDTHS, model.filters):
        values = vectors @ filters[0]
        for k in range(1, width):       # filters end with the text, so a score never depends on the next one
            values += np.where((left > k)[:, None], padded[k: k + len(vectors)] @ filters[k], 0)
        top, place = np.zeros((len(first) - 1, FILTERS), vectors.dtype), np.zeros((len(first) - 1, FILTERS), np.int64)
        for i in filled:
            part = values[first[i]: first[i + 1]]
            place[i] = part.argmax(axis=0)
            top[i] = part[place[i], np.arange(FILTERS)]
            place[i] += first[i]
        best.append(np.maximum(top, 0))
        places.append(place)
    return np.concatenate(best, axis=1), places, padded


class Texts(NamedTuple):
    """Buckets of all words of some texts, where each text starts, and each text's language."""

    buckets: np.ndarray
    first: np.ndarray
    language: np.ndarray

    def of(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        return self.buckets[self.first[i]: self.first[i + 1]], self.first[i: i + 2] - self.first[i]


def read(texts: pa.Array) -> Texts:
    made = [_buckets(part["text"]) for part in words.slices([pa.RecordBatch.from_arrays([texts], ["text"])])] or [_buckets(texts)]
    return Texts(np.concatenate([m[0].astype(np.int32) for m in made]),
                 np.r_[0, np.cumsum(np.concatenate([np.diff(m[1]) for m in made]))], np.concatenate([m[2] for m in made]))


def count(texts: Texts, labels: np.ndarray) -> np.ndarray:
    """Clean and toxic texts (rows) that hold each bucket; the last column counts all texts."""
    counts = np.zeros((2, BUCKETS + 1), np.int64)
    for i, label in enumerate(labels):
        counts[int(label), np.r_[np.unique(texts.of(i)[0]), BUCKETS]] += 1
    return counts


def begin(counts: np.ndarray) -> Model:
    """The network before its first step.

    The first coordinate of the embeddings starts from how much more often a bucket's words
    stand in toxic texts, shrunk for rare words, so max pooling looks at telling words at once.
    """
    random = np.random.default_rng(7)
    share = counts[:, :-1] / np.maximum(1, counts[:, -1:])
    table = random.normal(0, 0.02, (BUCKETS, SIZE)).astype(np.float32)
    smooth = 3 / max(1, counts[:, -1].sum() / 2)
    table[:, 0] = np.log((share[1] + smooth) / (share[0] + smooth))
    filters = [random.normal(0, 0.1, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
    for f in filters:
        f[:, 0] += 0.5 / len(f)
    out = np.r_[np.full(len(WIDTHS) * FILTERS, 0.1), -1].astype(np.float32)
    return Model(table, filters, out, np.zeros(len(LANGUAGES)))


def fit(model: Model, texts: Texts, labels: np.ndarray, epochs: int = 6, batch: int = 32) -> None:
    """Improve the model, in place, on some labelled texts."""
    random = np.random.default_rng(8)
    table, filters, out, _ = model
    buckets, first, _ = texts
    adam = learning.Adam([*filters, out], 0.01)
    for _ in range(epochs):
        for part in np.array_split(random.permutation(len(labels)), max(1, len(labels) // batch)):
            rows = np.concatenate([np.arange(first[i], first[i + 1]) for i in part] or [np.zeros(0, np.int64)])
            begin = np.r_[0, np.cumsum(np.diff(first)[part])]
            top, places, padded = _pooled(model, buckets[rows], begin)
            error = (learning.sigmoid(top @ out[:-1] + out[-1]) - labels[part]) / max(1, len(part))
            slope = (error[:, None] * out[:-1] * (top > 0)).astype(np.float32)
            slopes = []
            for k, (width, place) in enumerate(zip(WIDTHS, places)):
                own = slope[:, k * FILTERS: (k + 1) * FILTERS]
                inside = [own * (place + j < begin[1:, None]) for j in range(width)]
                slopes.append(np.stack([np.einsum("nf,nfs->sf", inside[j], padded[place + j]) for j in range(width)]))
                for j in range(width):
                    at = np.minimum(place + j, max(0, len(rows) - 1))
                    step = 2.0 * inside[j][:, :, None] * model.filters[k][j].T[None]
                    for column in range(2 if len(rows) else 0):
                        np.add.at(table, buckets[rows][at, column].reshape(-1), -step.reshape(-1, SIZE))
            adam.step([*slopes, np.r_[top.T @ error, error.sum()].astype(np.float32)])


def values(model: Model, texts: Texts) -> np.ndarray:
    """The logit of each text, text by text to save memory."""
    return np.array([logits(model, *texts.of(i))[0] for i in range(len(texts.language))], float)


def with_cuts(model: Model, found: np.ndarray, labels: np.ndarray, language: np.ndarray, many: np.ndarray) -> Model:
    """The model with the best cut for each language.

    many says how many texts share a logit (found), label and language.
    """
    every = learning.threshold(found, labels, many) if len(set(labels)) == 2 else 0.0
    cuts = np.zeros(len(LANGUAGES))
    for k in range(len(LANGUAGES)):
        own = language == k
        fewer = min((many * labels)[own].sum(), (many * (1 - labels))[own].sum())
        cut = learning.threshold(found[own], labels[own], many[own]) if fewer else every
        cuts[k] = (fewer * cut + 10 * every) / (fewer + 10)     # few texts: close to the common cut
    return model._replace(cuts=cuts)


def train(texts: pa.Array, labels: np.ndarray) -> Model:
    """A model from texts in memory; every fifth text is kept back to set the cuts."""
    back = np.arange(len(labels)) % 5 == 0
    made, kept = read(texts.filter(pa.array(~back))), read(texts.filter(pa.array(back)))
    model = begin(count(made, labels[~back]))
    fit(model, made, labels[~back])
    return with_cuts(model, values(model, kept), labels[back], kept.language, np.ones(back.sum()))


def logits(model: Model, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
    return _pooled(model, buckets, first)[0] @ model.out[:-1] + model.out[-1]


def _scores(model: Model, texts: pa.Array) -> np.ndarray:
    buckets, first, language = _buckets(texts)
    value = logits(model, buckets, first) - model.cuts[language] + np.log(CUT / (1 - CUT))
    return learning.sigmoid(value.astype(np.float64))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1; toxic from CUT on) of each row of docs.

    Only the text counts. Its language, told from frequent words, decides which calibrated cut
    becomes CUT. Null and empty texts are scored like texts without any telling word.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_scores(model, batch["text"]))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of docs, with all their columns, that score below CUT."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            yield batch.filter(pa.array(_scores(model, batch["text"]) < CUT))

    return docs.mapInArrow(run, docs.schema)


def _rows(model: Model) -> np.ndarray:
    """All weights as rows of SIZE numbers, those of the buckets first."""
    rest = np.concatenate([*(f.reshape(-1) for f in model.filters), model.out])
    return np.vstack([model.table, np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)])


def _from_rows(rows: np.ndarray) -> Model:
    rest, filters = rows[BUCKETS:].reshape(-1), []
    for width in WIDTHS:
        filters.append(rest[:width * SIZE * FILTERS].reshape(width, SIZE, FILTERS))
        rest = rest[width * SIZE * FILTERS:]
    return Model(rows[:BUCKETS], filters, rest[:len(WIDTHS) * FILTERS + 1], np.zeros(len(LANGUAGES)))


def fitted(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from all labelled texts, none of them held out.

    Held out are the ids whose crc32 has the remainder 1 modulo 3. Of the others, a fifth sets the cuts. The
    rest are counted, then trained on in parts of about PART characters. Each part trains the same first model, and the
    mean of the weights that the parts changed is the result. Only counts and weights reach the driver.

    Texts move once, to the task of their part, and meet their labels there. They stay on its disk until the model is done.
    """
    known = labels.where((learning.remainder(3) != 1) & F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("int").alias("label"))
    usable = docs.select("doc_id", "text").where((learning.remainder(3) != 1) & F.col("text").isNotNull())
    back = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    sizes = usable.where(~back).select("doc_id", F.length("text").alias("size")).join(known, "doc_id")
    parts = (sizes.agg(F.sum("size")).first()[0] or 0) // PART + 1
    texts = (usable.repartition(parts, "doc_id").join(known.repartition(parts, "doc_id"), "doc_id")
             .withColumn("back", back).persist(StorageLevel.DISK_ONLY))
    learned = texts.where("not back")

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS + 1), np.int64)
        for batch in words.slices(batches):
            total += count(read(batch["text"]), batch["label"].to_numpy())
        some = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(t[some]) for t in total)], ["bucket", "clean", "toxic"])

    counts = np.zeros((2, BUCKETS + 1), np.int64)
    found = (learned.select("text", "label").mapInArrow(counted, "bucket long, clean long, toxic long")
             .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    counts[:, found["bucket"].to_numpy()] = [found["clean"].to_numpy(), found["toxic"].to_numpy()]
    start = begin(counts)
    columns = [f"w{k}" for k in range(SIZE)]

    def improved(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = list(batches)
        if not own:
            return
        table = pa.Table.from_batches(own).sort_by([("doc_id", "ascending"), ("text", "ascending")])
        before = _rows(start)
        model = _from_rows(before.copy())
        fit(model, read(table["text"].combine_chunks()), table["label"].to_numpy().astype(float))
        after = _rows(model)
        changed = np.flatnonzero((after != before).any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(changed), *(pa.array(after[changed, k]) for k in range(SIZE))], ["row", *columns])

    mean = (learned.select("doc_id", "text", "label").mapInArrow(improved, ", ".join(["row long", *(f"{c} float" for c in columns)]))
            .groupBy("row").agg(*(F.avg(c).alias(c) for c in columns)).toArrow())
    rows = _rows(start)
    rows[mean["row"].to_numpy()] = np.stack([mean[c].to_numpy() for c in columns], axis=1)
    model = _from_rows(rows)

    def valued(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            made = read(batch["text"])
            yield pa.RecordBatch.from_arrays([pa.array(values(model, made).round(2)), batch["label"], pa.array(made.language)],
                                             ["value", "label", "language"])

    kept = (texts.where("back").select("text", "label").mapInArrow(valued, "value double, label int, language long")
            .groupBy("value", "label", "language").count().toArrow().sort_by([(c, "ascending") for c in ("value", "label", "language")]))
    texts.unpersist()
    return with_cuts(model, *(kept[c].to_numpy() for c in ("value", "label", "language", "count")))


def documents_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, and whether its label was held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fitted(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score(docs, model).select("doc_id", (learning.remainder(3) == 1).alias("held_out"), "score",
                                     (F.col("score") >= CUT).cast("int").alias("predicted"))
