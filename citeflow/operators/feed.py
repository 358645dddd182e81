"""Operators over the raw feed: audits, replays and record versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.operators.ranking import max_before
from citeflow.sinks.tables import upsert_rows
from citeflow.sources.landed import utc_hour_start
from citeflow.sources.messages import allow_repeated_keys, bare_string_authors, complete_records, is_json_object, parse_records
from citeflow.schema import RECORD_FIELDS


def topic_hour_audit(messages: DataFrame) -> DataFrame:
    """Per topic and UTC hour: volume, unreadable lines, distinct values, late messages.

    A message is late when an earlier offset of its topic partition carries
    a later timestamp.
    """
    allow_repeated_keys(messages)
    # Only a flag and a 32-byte digest of each line cross the shuffles (equal lines, equal digests).
    narrow = messages.select(
        "topic", "kafka_partition", "kafka_offset", "ts", (~is_json_object("value")).alias("unreadable"), F.sha2("value", 256).alias("digest")
    )
    flagged = max_before(
        narrow,
        ["topic", "kafka_partition"],
        [F.asc("kafka_offset")],
        "ts",
        "_max_earlier_ts",
    )
    return (
        flagged.withColumn("hour", utc_hour_start(F.col("ts")))
        .groupBy("topic", "hour")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if("unreadable").alias("n_unreadable"),
            F.countDistinct("digest").alias("n_distinct_values"),
            F.count_if(F.col("ts") < F.col("_max_earlier_ts")).alias("n_late"),
        )
        .select(
            "topic", "hour",
            *[F.col(c).cast("long") for c in ["n_messages", "n_unreadable", "n_distinct_values", "n_late"]],
        )
    )


def _latest_first(columns: list[str]):
    """Newest message first: greatest ts, then offset, topic and partition."""
    return F.max(F.struct(F.col("ts"), F.col("kafka_offset"), F.col("topic"), F.col("kafka_partition"),
                          *[F.col(c) for c in columns]))


def latest_record_versions(messages: DataFrame) -> DataFrame:
    """The newest message of every record id, with how many messages carried it."""
    parsed = parse_records(messages).where(F.col("readable") & F.col("recid").isNotNull())
    latest = parsed.groupBy("recid").agg(_latest_first(["value"]).alias("m"), F.count("*").alias("n_copies"))
    return latest.select(
        "recid",
        F.col("m.topic").alias("topic"),
        F.col("m.kafka_partition").alias("kafka_partition"),
        F.col("m.kafka_offset").alias("kafka_offset"),
        F.col("m.ts").alias("ts"),
        F.col("m.value").alias("value"),
        F.col("n_copies").cast("long"),
    )


def latest_complete_records(messages: DataFrame) -> DataFrame:
    """The newest complete version of every record id on the feed."""
    latest = complete_records(messages).groupBy("recid").agg(_latest_first(RECORD_FIELDS).alias("m"))
    return latest.select(*[F.col(f"m.{c}").alias(c) for c in RECORD_FIELDS])


def merge_feed_into_corpus(corpus: DataFrame, messages: DataFrame) -> DataFrame:
    """The corpus with each feed record id replaced by its newest feed version.

    Ids the feed never carried keep all their rows, repeats included.
    """
    return upsert_rows(corpus.select(*RECORD_FIELDS), latest_complete_records(messages), ["recid"])


def lead_author_lists(messages: DataFrame) -> DataFrame:
    """Simulated records: co-authors followed by the one bare-string lead author."""
    return bare_string_authors(messages).select(
        "kafka_offset", "recid", F.concat("co_authors", "authors").alias("all_authors")
    )
