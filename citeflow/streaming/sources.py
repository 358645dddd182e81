"""Streams of feed messages: (topic, kafka_partition, kafka_offset, ts, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.schema import MESSAGE_SCHEMA


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: list[str], **options: str) -> DataFrame:
    """Messages read from Kafka, in the feed's column layout."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .options(**options)
    )
    return reader.load().select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("ts"),
        F.col("value").cast("string").alias("value"),
    )


def file_messages(spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages arriving as Parquet files in a folder (each new file is new input)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
