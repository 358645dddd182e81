"""The streaming queries run over a folder's message table as their source.

Each function streams `record_messages` from the folder (the file source
treats the table as one arrival), runs until the available input is
processed, and returns the result table read back.  Output and checkpoint
folders are fresh paths in the shared folder unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeflow.schema import RECORD_FIELDS, RECORD_SCHEMA
from citeflow.session import fresh_path
from citeflow.sinks.changelog import ChangeLog
from citeflow.sources.landed import read_landed
from citeflow.sources.tables import RECORD_MESSAGES, is_folder, table_path
from citeflow.streaming import live
from citeflow.streaming.landing import land_topic_hourly as land
from citeflow.streaming.sources import file_messages


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message table as a stream, be it one file or a folder of part files."""
    table = table_path(folder, RECORD_MESSAGES)
    if is_folder(spark, table):
        return file_messages(spark, table)
    return file_messages(spark, folder, glob=f"{RECORD_MESSAGES}.parquet")


def _current(spark: SparkSession, root: str, keys: list[str], schema: str) -> DataFrame:
    """The change log's current table, or an empty one when no batch has run."""
    table = ChangeLog(spark, root, keys).read()
    return table if table is not None else spark.createDataFrame([], schema)


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def land_topic_hourly(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or fresh_path(spark, "landed")
    _await(land(_messages(spark, folder), root, f"{root}_checkpoint"))
    return read_landed(spark, root).select("topic", "dt", "hr", "value")


def stream_parse_records(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or fresh_path(spark, "parsed")
    _await(*live.parse_stream(_messages(spark, folder), f"{root}/records", f"{root}/quarantine", f"{root}/_checkpoints"))
    schema = T.StructType([T.StructField("topic", T.StringType()), T.StructField("kafka_offset", T.LongType()),
                           *RECORD_SCHEMA.fields])
    return spark.read.schema(schema).parquet(f"{root}/records").select("topic", "kafka_offset", *RECORD_FIELDS)


def stream_citation_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or fresh_path(spark, "citation_counts")
    _await(live.citation_counts_stream(_messages(spark, folder), f"{root}/log", f"{root}/_checkpoint"))
    table = _current(spark, f"{root}/log", ["cited_id"], "cited_id bigint, num_cited bigint")
    return table.select("cited_id", F.col("num_cited").cast("long"))


def stream_collaboration_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or fresh_path(spark, "collaborations")
    _await(live.collaboration_counts_stream(_messages(spark, folder), f"{root}/log", f"{root}/_checkpoint"))
    table = _current(spark, f"{root}/log", ["author", "collaborator"],
                     "author string, collaborator string, num_collab bigint")
    return table.select("author", "collaborator", F.col("num_collab").cast("long"))


def stream_hourly_volume(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or fresh_path(spark, "hourly_volume")
    _await(live.hourly_volume_stream(_messages(spark, folder), f"{root}/log", f"{root}/_checkpoint"))
    table = _current(spark, f"{root}/log", ["topic", "hour"],
                     "topic string, hour timestamp, n_messages bigint, n_bytes bigint")
    return table.select("topic", "hour", F.col("n_messages").cast("long"), F.col("n_bytes").cast("long"))


def stream_dedup_messages(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or fresh_path(spark, "dedup")
    _await(*live.dedup_stream(_messages(spark, folder), f"{root}/first", f"{root}/stats", f"{root}/_checkpoints"))
    stats = _current(spark, f"{root}/stats", ["topic", "value_sha"],
                     "topic string, value_sha string, first_ts timestamp, first_offset bigint, n_copies bigint")
    first = spark.read.schema("topic string, value_sha string, value string").parquet(f"{root}/first")
    return stats.join(first, ["topic", "value_sha"]).select("topic", "value", "first_ts", "first_offset", F.col("n_copies").cast("long"))


def stream_h_index(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or fresh_path(spark, "h_index_stream")
    _await(live.h_index_stream(_messages(spark, folder), f"{root}/tables", f"{root}/_checkpoint"))
    return _current(spark, f"{root}/tables/h_index", ["author"], "author string, h_index bigint").select(
        "author", "h_index"
    )
