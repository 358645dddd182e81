"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on what the stage before it
kept; all but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm import exact_copies, near_copies, packing, secret_scan, toxicity
from citeflow.llm.tokenizer_files import tokenizer_file
from citeflow.session import fresh_path


def _without(docs: DataFrame, key: Column, dropped: Column, decisions: DataFrame) -> DataFrame:
    """(document, key) of the rows whose key isn't that of a dropped row; `document` holds all columns."""
    keyed = docs.select(F.struct("*").alias("document"), key.alias("key"))
    return keyed.join(decisions.where("not kept").select(dropped.alias("key")), "key", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier finds toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return docs.where(toxicity.toxicity_of(docs, labels) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of rows with equal texts, keep one, which has the largest id; null texts count as empty.

    Rows are told apart by id and text, so an id that is null or repeated puts
    no other text at risk.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    left = _without(docs, F.struct("doc_id", digest.alias("digest")), F.struct("doc_id", F.col("text_sha256").alias("digest")), exact_copies.find_copies(docs))
    return left.dropDuplicates(["key"]).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep one.

    Texts differ by now, so a text's hash names it better than an id that may
    be null or repeated.  The text with the smallest hash stays.
    """
    name = F.xxhash64("text")
    decisions = near_copies.find_near_copies(docs.select(name.alias("doc_id"), "text"), shingle_words=5)
    return _without(docs, name, F.col("doc_id"), decisions).select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords and keys by a mark."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order, each written to the shared folder before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus-stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
