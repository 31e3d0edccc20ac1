"""From raw documents to packed training sequences, in stages that can be run one by one.

Each stage takes the documents that the one before it kept and returns documents with the same
columns; the last returns where every piece of every document goes.

Every row is a document of its own, also if its doc_id is null or occurs again with another
text. Rows that are equal in every column are one document; the stages that compare documents
return it once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evotrace.llm import near_duplicates, packing, repeats, secrets, shared, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    model = toxicity.fitted(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near duplicates.

    Documents without a doc_id come last in that order.
    """
    rows = keyed(docs)
    groups = near_duplicates.near_duplicates(_by_key(rows)).select(F.col("doc_id").alias("row_key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    kept = rows.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(first).select("first.row_key")
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).drop("row_key")


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages of 35 words or more that occur elsewhere too."""
    return _with_text(docs, repeats.without_repeats(keyed(docs), "row_key"), F.col("text"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with passwords, access keys and long hexadecimal strings masked."""
    redacted = secrets.redact(docs)
    return _with_text(docs, redacted, F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 16,384 tokens.

    row_key names the document, also where doc_id is null or shared: see keyed.
    """
    return packing.pack_tokens(keyed(docs), name=("doc_id", "row_key"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def _hash(docs: DataFrame, seed: int) -> F.Column:
    """A hash of all columns. Nulls are hashed too, or a value could move to the next column unseen."""
    return F.xxhash64(F.lit(seed), *(x for c in docs.columns for x in (F.col(c), F.col(c).isNull())))


def keyed(docs: DataFrame) -> DataFrame:
    """docs with row_key, which only rows share that are equal in every column.

    It is a hash of the row. Of n different rows, about n * n / 2**65 pairs share one by chance, some 40 of
    40 billion rows; those are found by a second hash, which then is their key.
    """
    both = docs.withColumn("row_key", _hash(docs, 0)).withColumn("second_key", _hash(docs, 1))
    shared_ = (both.groupBy("row_key").agg(F.min("second_key").alias("least"), F.max("second_key").alias("most"))
               .where("least <> most").select("row_key", F.lit(True).alias("clash")))
    key = F.when(F.col("clash"), F.col("second_key")).otherwise(F.col("row_key"))
    return both.join(F.broadcast(shared_), "row_key", "left").select(*docs.columns, key.alias("row_key"))


def _by_key(rows: DataFrame) -> DataFrame:
    """The texts of keyed rows, with the key in place of doc_id."""
    return rows.select(F.col("row_key").alias("doc_id"), "text")


def _with_text(docs: DataFrame, changed: DataFrame, text: F.Column) -> DataFrame:
    """changed with the columns of docs, the new text and its length."""
    return changed.select(*(text.alias(c) if c == "text" else F.length(text).cast("long").alias(c) if c == "n_chars"
                            else F.col(c) for c in docs.columns))


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is kept as Parquet in the shared folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{shared.folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
