"""Result tables kept current as records stream in.

Counts are Spark streaming aggregations: their running totals live in the
state store of the checkpoint, and each micro-batch hands the keys it
changed to a change log.  No watermark is set, because late messages must
count like any other; state therefore grows with the number of keys, and
is spread over the state store's partitions.

The h-index cannot be one streaming aggregation (it needs the citation
count of every publication an author holds, and a citation may arrive
before or after the record it cites), so it is maintained in
`foreachBatch`: each batch updates citation counts and author credits,
then recomputes h for just the authors it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from citeflow.functions.scalar import is_named, merge_authors
from citeflow.operators.citations import h_index
from citeflow.operators.collaboration import collaboration_counts, collaboration_pairs
from citeflow.operators.records import citation_edges
from citeflow.schema import RECORD_FIELDS
from citeflow.sinks.changelog import ChangeLog
from citeflow.sources.landed import utc_hour_start
from citeflow.sources.messages import complete_records, malformed_messages


def _start(df: DataFrame, checkpoint: str, available_now: bool, mode: str = "update", sink=None, path=None):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(path)


def _to_log(spark: SparkSession, root: str, keys: list[str]):
    def sink(changes: DataFrame, batch_id: int) -> None:
        ChangeLog(spark, root, keys).write(changes, batch_id)

    return sink


def parse_stream(stream: DataFrame, records_path: str, quarantine_path: str, checkpoint_root: str,
                 available_now: bool = True) -> list[StreamingQuery]:
    """Append complete typed records to one table and failing messages to another."""
    records = complete_records(stream).select("topic", "kafka_offset", *RECORD_FIELDS)
    failed = malformed_messages(stream)
    return [
        _start(records, f"{checkpoint_root}/records", available_now, "append", path=records_path),
        _start(failed, f"{checkpoint_root}/quarantine", available_now, "append", path=quarantine_path),
    ]


def citation_counts_stream(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    counts = citation_edges(complete_records(stream)).groupBy("cited_id").agg(F.count("*").alias("num_cited"))
    return _start(counts, checkpoint, available_now, sink=_to_log(stream.sparkSession, root, ["cited_id"]))


def collaboration_counts_stream(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    counts = collaboration_counts(collaboration_pairs(complete_records(stream)))
    return _start(counts, checkpoint, available_now, sink=_to_log(stream.sparkSession, root, ["author", "collaborator"]))


def hourly_volume_stream(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Messages and bytes per topic and event hour; late messages count in their own hour."""
    volume = stream.groupBy("topic", utc_hour_start(F.col("ts")).alias("hour")).agg(
        F.count("*").alias("n_messages"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("n_bytes"),
    )
    return _start(volume, checkpoint, available_now, sink=_to_log(stream.sparkSession, root, ["topic", "hour"]))


def dedup_stream(stream: DataFrame, first_copies_path: str, stats_root: str, checkpoint_root: str,
                 available_now: bool = True) -> list[StreamingQuery]:
    """Drop replays: append the first copy of each (topic, value) once, and keep copy statistics.

    Both key on a SHA-256 of the value, so no message text is kept in state;
    nothing is ever forgotten, so a replay is caught however late it comes.
    First copies carry the digest as `value_sha`, by which the statistics
    name them.
    """
    valued = stream.where(F.col("value").isNotNull()).withColumn("value_sha", F.sha2("value", 256))
    first = valued.dropDuplicates(["topic", "value_sha"])
    stats = valued.groupBy("topic", "value_sha").agg(
        F.min("ts").alias("first_ts"),
        F.min("kafka_offset").alias("first_offset"),
        F.count("*").alias("n_copies"),
    )
    return [
        _start(first, f"{checkpoint_root}/first", available_now, "append", path=first_copies_path),
        _start(stats, f"{checkpoint_root}/stats", available_now,
               sink=_to_log(stream.sparkSession, stats_root, ["topic", "value_sha"])),
    ]


_COUNTS = T.StructType([T.StructField("cited_id", T.LongType()), T.StructField("num_cited", T.LongType())])
_CREDITS = T.StructType([T.StructField("author", T.StringType()), T.StructField("cited_id", T.LongType())])


def _current(log: ChangeLog, before: int, schema: T.StructType) -> DataFrame:
    table = log.read(before=before)
    return table if table is not None else log.spark.createDataFrame([], schema)


def h_index_stream(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain every author's h-index, batch by batch.

    Per batch: add the batch's citations to the running counts of the ids
    they cite; record new (author, publication) credits; then recompute h
    for the authors who gained a credit or hold a publication whose count
    changed.  Each step reads only earlier batches and overwrites its own
    batch folder, so a replayed batch gives the same rows.
    """
    spark = stream.sparkSession
    counts_log = ChangeLog(spark, f"{root}/citation_counts", ["cited_id"])
    credits_log = ChangeLog(spark, f"{root}/credits", ["author", "cited_id"])
    h_log = ChangeLog(spark, f"{root}/h_index", ["author"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        recs = batch.select("recid", "references", merge_authors().alias("all_authors")).persist()
        try:
            old_counts = _current(counts_log, batch_id, _COUNTS)
            delta = citation_edges(recs).groupBy("cited_id").agg(F.count("*").alias("d"))
            changed = delta.join(old_counts, "cited_id", "left").select(
                "cited_id", (F.col("d") + F.coalesce("num_cited", F.lit(0))).alias("num_cited")
            )
            counts_log.write(changed, batch_id)

            old_credits = _current(credits_log, batch_id, _CREDITS).select("author", "cited_id")
            batch_credits = (
                recs.select(F.col("recid").alias("cited_id"), F.explode("all_authors").alias("author"))
                .where(is_named("author"))
                .select("author", "cited_id")
                .distinct()
            )
            added = batch_credits.join(old_credits, ["author", "cited_id"], "left_anti")
            credits_log.write(added.withColumn("credited", F.lit(True)), batch_id)

            credits = old_credits.unionByName(added)
            counts = _current(counts_log, batch_id + 1, _COUNTS)
            touched = (
                credits.join(changed.select("cited_id"), "cited_id", "left_semi").select("author")
                .unionByName(added.select("author"))
                .distinct()
            )
            held = credits.join(touched, "author", "left_semi").join(counts, "cited_id")
            h_log.write(h_index(held), batch_id)
        finally:
            recs.unpersist()

    records = complete_records(stream).select("recid", "authors", "co_authors", "references")
    return _start(records, checkpoint, available_now, "append", sink=apply)
