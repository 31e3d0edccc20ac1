"""Text quality from trusted good texts and unlabelled ones (positive-unlabelled learning)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evotrace.llm import learning, words

#: Classes of bytes that are counted: each ASCII sign on its own, then the groups below.
_SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
_KIND = np.full(256, len(_SIGNS) + 4)                       # parts of letters outside ASCII
_KIND[:128] = len(_SIGNS) + 3                               # white space and control characters
_KIND[48:58], _KIND[65:91], _KIND[97:123] = (len(_SIGNS) + k for k in range(3))
_KIND[_SIGNS] = np.arange(len(_SIGNS))
_KINDS = len(_SIGNS) + 5
HIDDEN = 24
#: A text is good from this score on.
CUT = 0.3


class Model(NamedTuple):
    """Scaling of the features, two layers of weights, and the share of good texts they assume."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    prior: float


def features(texts: pa.Array) -> np.ndarray:
    """How each text is written: shares of byte classes, and how much its words repeat."""
    found = words.split(texts, lower=True)
    data, offsets = words.joined(texts)
    sizes, many = np.diff(offsets), found.counts
    owner = np.repeat(np.arange(len(texts)), sizes)
    shares = np.bincount(owner * _KINDS + _KIND[data], minlength=len(texts) * _KINDS).reshape(-1, _KINDS)
    keyed = np.sort(found.text.astype(np.uint64) << np.uint64(48) | found.hash >> np.uint64(16))
    fresh = keyed[np.r_[True, keyed[1:] != keyed[:-1]]] if len(keyed) else keyed
    distinct = np.bincount((fresh >> np.uint64(48)).astype(np.int64), minlength=len(texts))
    again = np.r_[False, (found.hash[1:] == found.hash[:-1]) & (found.text[1:] == found.text[:-1])][: len(found.hash)]
    return np.column_stack([
        np.sqrt(shares / np.maximum(sizes, 1)[:, None]), np.log1p(many), distinct / np.maximum(many, 1),
        np.bincount(found.text[again], minlength=len(texts)) / np.maximum(many, 1), sizes / np.maximum(many, 1) / 10])


def value(model: Model, rows: np.ndarray) -> np.ndarray:
    """How good each text is: above 0 if it is rather good than bad."""
    first, second = model.layers
    hidden = np.tanh(np.clip((rows - model.mean) / model.scale, -8, 8) @ first[:-1] + first[-1])
    return hidden @ second[:-1] + second[-1]


def train(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 60, batch: int = 256) -> Model:
    """Minimise the non-negative unbiased risk.

    With prior the share of good texts, the risk of calling bad texts good is what unlabelled
    texts cost as bad ones, less the part that good texts among them cost. That difference
    can't be negative; where a batch says so, the step goes back instead of overfitting.
    """
    random = np.random.default_rng(7)
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    good, rest = (np.clip((x - mean) / scale, -8, 8) for x in (trusted, unlabelled))
    layers = [random.normal(0, 0.15, (good.shape[1] + 1, HIDDEN)), random.normal(0, 0.15, HIDDEN + 1)]
    adam = learning.Adam(layers, 0.003)

    def slopes(rows: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        hidden = np.tanh(rows @ layers[0][:-1] + layers[0][-1])
        back = weight[:, None] * layers[1][:-1] * (1 - hidden**2)
        return [np.r_[rows.T @ back, back.sum(axis=0)[None]], np.r_[hidden.T @ weight, weight.sum()]]

    for _ in range(epochs * max(1, len(rest) // batch)):
        p, u = good[random.integers(len(good), size=batch)], rest[random.integers(len(rest), size=batch)]
        a, b = (learning.sigmoid(np.tanh(x @ layers[0][:-1] + layers[0][-1]) @ layers[1][:-1] + layers[1][-1]) for x in (p, u))
        bad_risk = b.mean() - prior * a.mean()              # sigmoid loss: the score itself, if the text is bad
        from_good = slopes(p, prior * a * (1 - a) / batch)
        from_rest = slopes(u, b * (1 - b) / batch)
        if bad_risk >= 0:
            adam.step([r - 2 * g for r, g in zip(from_rest, from_good)])
        else:
            adam.step([g - r for r, g in zip(from_rest, from_good)])
    return Model(mean, scale, layers, prior)


def class_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimated share of good texts among unlabelled ones, from the values of both.

    Above any cut lie all good unlabelled texts that trusted ones lead to expect, and perhaps bad ones. So
    the least ratio of the two shares, over several cuts, bounds the prior, and comes close to it where
    only good texts are left. Half of the trusted texts lie above every cut, which keeps chance small.
    """
    cuts = np.quantile(trusted, np.linspace(0.05, 0.5, 10))
    above = [np.mean(values[:, None] >= cuts, axis=0) for values in (unlabelled, trusted)]
    return float(np.clip((above[0] / above[1]).min(), 0.02, 0.98))


def fitted(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> Model:
    """A model from up to rows texts labelled good and up to rows documents whose labels are not looked at.

    Both are chosen by hashes of doc_id, none of them held out: held out are the ids whose crc32 is
    divisible by 5. A first model tells trusted from unlabelled texts; what it says of trusted texts
    that it hasn't seen gives the class prior. Labels of bad texts are never used. Only features reach the driver,
    about 50 numbers for each text. Without trusted texts, every document counts as one.
    """
    seen = learning.remainder(5) != 0
    named = [labels.where(seen & (F.col("quality") == 1)), docs.where(seen & F.col("text").isNotNull())]
    chosen = [ids.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id", F.lit(k)), "doc_id")
              .limit(rows).withColumn("kind", F.lit(k)) for k, ids in enumerate(named)]

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["kind"], pa.array(list(features(batch["text"])))],
                                             ["doc_id", "kind", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
             .mapInArrow(measured, f"doc_id {kind}, kind int, features array<double>").toArrow()
             .sort_by([("doc_id", "ascending"), ("kind", "ascending")]))
    made = np.array(found["features"].to_pylist()).reshape(-1, _KINDS + 4)
    trusted, unlabelled = (made[found["kind"].to_numpy() == k] for k in (0, 1))
    unlabelled = unlabelled if len(unlabelled) else np.zeros((1, made.shape[1]))
    trusted = trusted if len(trusted) > 1 else unlabelled
    trusted = np.random.default_rng(3).permutation(trusted)
    first = train(trusted[::2], unlabelled, 0.5, epochs=30)
    unseen = trusted[1::2] if len(trusted) > 1 else trusted
    return train(trusted, unlabelled, class_prior(value(first, unseen), value(first, unlabelled)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1; good from CUT on) of each row of docs.

    Only the text counts. Null and empty texts are scored by the same model, as texts without words.
    """
    shift = np.log(CUT / (1 - CUT))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            scores = learning.sigmoid(value(model, features(batch["text"])) + shift)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, and whether its label was held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fitted(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score(docs, model).select("doc_id", (learning.remainder(5) == 0).alias("held_out"), "score",
                                     (F.col("score") >= CUT).cast("int").alias("predicted"))
