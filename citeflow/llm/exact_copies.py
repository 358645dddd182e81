"""Exact copies, found by grouping and kept in an extendible-hash index on shared files.

A text's key is its 64-bit hash.  A directory of 2^depth entries maps the
key's leading bits to buckets; a bucket that would hold more than
BUCKET_TEXTS texts is split by one more bit, doubling the directory where
needed.  The index is written to the shared folder, one range of keys per
owner task.  Within a key, texts are told apart by their bytes: each
different text is a link of the key's chain.

Copies are combined before they are moved, so a text that a third of all
documents share reaches its owner once per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citeflow.session import fresh_path

BUCKET_TEXTS = 2_000
#: The directory has at most 2^MAX_DEPTH entries; beyond that, buckets just grow.
MAX_DEPTH = 12


def split_directory(counts: dict[int, int], capacity: int = BUCKET_TEXTS, max_depth: int = MAX_DEPTH) -> list[int]:
    """The bucket of every value of a key's `max_depth` leading bits.

    `counts` has the number of texts per such value.  Starts from one bucket
    and splits overfull ones by their next bit.
    """
    directory, n_buckets = [0], 1
    while True:
        size = 1 << (max_depth - (len(directory).bit_length() - 1))  # leading values per entry
        filled: dict[int, int] = {}
        for value, n in counts.items():
            bucket = directory[value // size]
            filled[bucket] = filled.get(bucket, 0) + n
        overfull = {b for b, n in filled.items() if n > capacity}
        if not overfull or size == 1:
            break
        directory = [bucket for bucket in directory for _ in (0, 1)]
        for bucket in sorted(overfull):
            first, width = directory.index(bucket), directory.count(bucket)
            directory[first + width // 2 : first + width] = [n_buckets] * (width // 2)
            n_buckets += 1
    return [bucket for bucket in directory for _ in range(size)]


def _leading_bits(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int")


def write_index(docs: DataFrame, path: str) -> None:
    """Write the index of all texts: bucket, key, chain, text_sha256, keep_id and group_size."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    counts = texts.groupBy(_leading_bits(F.col("key")).alias("bits")).count()  # at most 2^MAX_DEPTH rows
    directory = F.array(*map(F.lit, split_directory({row["bits"]: row["count"] for row in counts.collect()})))
    # Grouping by the text itself compares bytes, also where two texts share a key.
    groups = texts.groupBy("key", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    links = groups.select(
        F.element_at(directory, _leading_bits(F.col("key")) + 1).alias("bucket"),
        "key",
        F.sha2("text", 256).alias("text_sha256"),
        "keep_id",
        "group_size",
    )
    owned = links.repartition("bucket")  # every owner task gets whole buckets
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("text_sha256"))
    owned.withColumn("chain", chain).write.parquet(path)


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per document: the copy that stays (largest doc_id) and the size of its group.

    Texts are equal when their bytes are; a null text counts as empty.  Null
    ids sort first, so a group of them alone has a null keep_id and keeps all
    its rows; rows that repeat an id are all kept if that id stays.  Other
    columns are ignored.
    """
    path = fresh_path(docs.sparkSession, "text-index")
    write_index(docs, path)
    index = docs.sparkSession.read.parquet(path).select("key", "text_sha256", "keep_id", "group_size")
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    return keyed.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
