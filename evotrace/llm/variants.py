"""Spelling variants: words one edit apart, found by pivotal bigrams, and the form they stand for."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evotrace.llm import shared, words

#: Different words that a task counts before it passes the counts on.
COUNTED = 500_000
#: One in so many runs of letters of a document has a letter missing.
DAMAGE = 199


def word_counts(docs: DataFrame, shortest: int = 6, least: int = 5, damage: int | None = None) -> DataFrame:
    """(word, n): runs of Latin letters of at least shortest characters that occur least times.

    A-Z count as a-z. damage: in about one of so many runs, chosen by a checksum of doc_id and the run,
    the letter that the checksum picks is deleted first; a null doc_id counts as ''.
    Null texts hold no words, and repeated rows count each time.
    """
    run = re.compile(r"[a-zÀ-ÿ]{%d,}" % shortest)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def passed() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())],
                                             ["word", "n"])
            total.clear()
            return out

        for batch in words.slices(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                if not text:
                    continue
                found = run.findall(text.lower().decode())      # bytes.lower changes A-Z only
                total.update(found)
                if damage:
                    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                    for word in set(found):
                        if (h := zlib.crc32(word.encode(), start)) % damage == 0:
                            times, at = found.count(word), h % len(word)
                            total[word] -= times
                            total[word[:at] + word[at + 1:]] += times
            if len(total) > COUNTED:
                yield passed()
        yield passed()

    return (docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
            .where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def pivotal(word: str, often: dict[str, int]) -> tuple[list[int], list[int]]:
    """Places of a word's prefix grams and of its two pivots.

    All bigrams of the corpus have one order, rarest first. The prefix grams are the word's first three
    in it, with all that equal the third. One edit spoils at most one of two bigrams that don't overlap.
    The pivots are the two such prefix grams that occur least often in all words together, chosen
    by dynamic programming from left to right.
    """
    grams = sorted(((often[word[k:k + 2]], word[k:k + 2], k) for k in range(len(word) - 1)))
    third = grams[2][:2]
    prefix = sorted((k, n) for n, gram, k in grams if (n, gram) <= third)
    best: list[tuple[int, tuple[int, ...]]] = []     # cheapest single gram up to each place
    pair: tuple[int, tuple[int, ...]] | None = None
    for i, (k, n) in enumerate(prefix):
        free = next((j for j in range(i - 1, -1, -1) if prefix[j][0] <= k - 2), None)
        if free is not None:
            two = best[free][0] + n, (*best[free][1], k)
            pair = min(pair, two) if pair else two
        best.append(min(best[-1], (n, (k,))) if best else (n, (k,)))
    return [k for k, _ in prefix], list(pair[1])


def keys(word: str, places: list[int]) -> list[int]:
    """What a word has in common at these grams with words one edit away, as checksums.

    An edit leaves a gram whole and stands either behind it or before it. The text on the other side is then
    the same, and so is the first or the last half of the text on the edit's side. Halves are
    measured on the shorter word, which is this one or one character shorter.
    """
    found = []
    for k in places:
        for shorter in (len(word) - 1, len(word)):
            for side, same, rest in ((0, word[:k + 2], word[k + 2:]), (1, word[k:], word[:k])):
                size = shorter - len(same)
                if size >= 0:
                    half = size // 2
                    for last, text in enumerate((rest[:half], rest[len(rest) - size + half:])):
                        found.append(zlib.crc32(f"{same} {text}".encode()) | (shorter * 4 + side * 2 + last) << 32)
    return found


def near_words(counted: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for every two words of counted that are one edit apart, both ways.

    counted has word, of at least four letters, and n. Of two such words, the one whose last prefix
    gram comes first in the order has a pivot that the edit leaves whole, and that gram is among the other's
    prefix grams. It stands as far from the start in both words, or as far from the end. So
    pivots and prefix grams are joined by place and surrounding text, and pairs are then verified.
    """
    counted = shared.cut(counted)
    # One row for each pair of letters that occurs, however large the corpus is.
    often = {r.gram: r.n for r in counted.select(F.explode(F.expr(
        "transform(sequence(1, length(word) - 1), k -> substring(word, k, 2))")).alias("gram"))
        .groupBy("gram").agg(F.count("*").alias("n")).collect()}

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(word, pivotal(word, often)) for word in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["word"], batch["n"], *(pa.array([keys(word, both[k]) for word, both in found], pa.list_(pa.int64()))
                                              for k in (0, 1))], ["word", "n", "prefix", "pivots"])

    indexed = shared.cut(counted.repartition("word").mapInArrow(
        index, "word string, n long, prefix array<long>, pivots array<long>"))
    pivots = indexed.select("word", "n", F.explode("pivots").alias("key"))
    prefix = indexed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode("prefix").alias("key"))
    found = pivots.join(prefix, "key").where("word <> other and levenshtein(word, other, 1) = 1").drop("key")
    return found.union(found.select("other", "other_n", "word", "n")).distinct()


def spelling_variants(counted: DataFrame, times: int = 5) -> DataFrame:
    """The usual spelling that each word of counted stands for.

    Returns word, form, root, n, n_near and form_n. Of the words one edit away (n_near of them), form
    is the most frequent one (of equal ones the first in code-point order), provided that it
    occurs at least times as often as the word, and null otherwise; form_n is how often it occurs. root is
    where following forms ends: the word itself if it has none.
    """
    counted = shared.cut(counted)
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= times * F.col("n")
    formed = shared.cut(counted.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is more frequent than the one before, so there are few steps, and each doubles its reach.
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = shared.cut(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if roots.where("next is not null").isEmpty():
            break
        roots = roots.drop("next")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def documents_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among all words of the documents, some of them damaged on purpose."""
    return spelling_variants(word_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"), damage=DAMAGE))
