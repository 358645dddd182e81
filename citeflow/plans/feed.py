"""Reports and maintenance over the raw feed table (`record_messages`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.operators import feed as Fd
from citeflow.operators import request_time
from citeflow.session import fresh_path
from citeflow.sinks.tables import VersionedTable
from citeflow.sources import messages as M
from citeflow.sources.tables import LOOKUP_REQUESTS, publications, read_table, record_messages


def read_publication_messages(spark: SparkSession, folder: str) -> DataFrame:
    return M.read_publication_messages(record_messages(spark, folder))


def malformed_messages(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Failed messages, written with their value to a quarantine table."""
    target = target or fresh_path(spark, "quarantined_messages")
    M.malformed_messages(record_messages(spark, folder)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("topic", "kafka_partition", "kafka_offset", "reason")


def topic_hour_audit(spark: SparkSession, folder: str) -> DataFrame:
    return Fd.topic_hour_audit(record_messages(spark, folder))


def latest_record_versions(spark: SparkSession, folder: str) -> DataFrame:
    return Fd.latest_record_versions(record_messages(spark, folder))


def append_lead_author(spark: SparkSession, folder: str, topic: str = "pubs_simulated") -> DataFrame:
    msgs = record_messages(spark, folder).where(F.col("topic") == topic)
    return Fd.lead_author_lists(msgs)


def merge_landed_records(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The corpus merged with the newest feed version of each record, as a new table version."""
    table = VersionedTable(spark, root or fresh_path(spark, "publications"))
    base = table.read()
    corpus = base if base is not None else publications(spark, folder)
    merged = Fd.merge_feed_into_corpus(corpus, record_messages(spark, folder))
    version = table.commit(merged, ["recid"])
    return table.read(version)


def request_time_h_index(spark: SparkSession, folder: str) -> DataFrame:
    """The h-index that every lookup request would have seen."""
    records = M.complete_records(record_messages(spark, folder)).select("ts", "recid", "authors", "co_authors", "references")
    return request_time.request_time_h_index(read_table(spark, folder, LOOKUP_REQUESTS), records)
