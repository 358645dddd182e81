"""Declared schemas of the publication record and the result tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of a publication record, in table order.  The JSON feed
# spells the co-author field "co-authors"; tables store it as co_authors.
RECORD_FIELDS = [
    "recid",
    "title",
    "authors",
    "co_authors",
    "references",
    "citations",
    "creation_date",
    "abstract",
    "free_keywords",
    "standardized_keywords",
]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("recid", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("authors", T.ArrayType(T.StringType())),
        T.StructField("co_authors", T.ArrayType(T.StringType())),
        T.StructField("references", T.ArrayType(T.LongType())),
        T.StructField("citations", T.ArrayType(T.LongType())),
        T.StructField("creation_date", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("free_keywords", T.ArrayType(T.StringType())),
        T.StructField("standardized_keywords", T.ArrayType(T.StringType())),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

AUTHOR_PUBLICATION_SCHEMA = T.StructType(
    [
        T.StructField("author", T.StringType()),
        T.StructField("cited_id", T.LongType()),
        T.StructField("num_cited", T.LongType()),
        T.StructField("creation_date", T.IntegerType()),
    ]
)
