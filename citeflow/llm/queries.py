"""Reports over a folder of tables, one function per report, taking (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeflow.llm import bin_completion, bpe, exact_copies, near_copies, packing, passages, personal_data, repeated_lines, resampling, secret_scan, toxicity
from citeflow.llm.tokenizer_files import tokenizer_file


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    return personal_data.find_personal_data(_documents(spark, folder))


def byte_pair_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document encoded by byte-level BPE, and of its decoding."""
    return bpe.encode_documents(_documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_copies.find_copies(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of at most 4096 tokens."""
    return packing.pack_documents(_documents(spark, folder), tokenizer_file("word_bpe_49k.json", tokenizer_dir))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out fifth."""
    return toxicity.score_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    return secret_scan.find_secrets(_documents(spark, folder))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its group of near copies."""
    return near_copies.find_near_copies(_documents(spark, folder))


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the lines that repeat an earlier run of lines."""
    return repeated_lines.find_repeated_lines(_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that repeat one in another document, and where they stay."""
    return passages.find_repeated_passages(_documents(spark, folder))


def whole_document_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in as few sequences of 1024 tokens as possible, cutting longer ones only."""
    return bin_completion.pack_whole_documents(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document resembles the benchmark texts, and the tenth drawn for that."""
    return resampling.resample(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
