"""Reading the stored tables of a corpus folder.

A folder holds one Parquet table per name (`<folder>/<name>.parquet`).
Parquet keeps column pruning and filter pushdown at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeflow.operators.records import drop_incomplete, project_publications

PUBLICATIONS = "publications"
RECORD_MESSAGES = "record_messages"
AUTHOR_CITATION_STORE = "author_citation_store"
H_INDEX_STORE = "h_index_store"
COLLABORATION_STORE = "collaboration_store"
LOOKUP_REQUESTS = "lookup_requests"
NAME_PAIR_LABELS = "name_pair_labels"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a folder, on whatever file system it lies."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def publications(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PUBLICATIONS)


def complete_publications(spark: SparkSession, folder: str) -> DataFrame:
    """Records with every field present: the input of all analytics."""
    return drop_incomplete(publications(spark, folder))


def analytic_publications(spark: SparkSession, folder: str) -> DataFrame:
    """Complete records, five analytic columns: recid, authors, co_authors, references, creation_date."""
    return project_publications(publications(spark, folder))


def write_clean_publications(spark: SparkSession, folder: str, path: str) -> None:
    """Write the five analytic columns of `folder`'s complete records to `path`.

    Deciding completeness reads every field, long texts too.  Jobs that run
    several operators over one state of the corpus can read `path` instead and
    pass it to them; no report picks it up by itself, since records may have
    arrived after it was written.
    """
    analytic_publications(spark, folder).write.mode("errorifexists").parquet(path)


def record_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RECORD_MESSAGES)


def requested_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null names users asked for, exactly as typed."""
    return (
        read_table(spark, folder, LOOKUP_REQUESTS)
        .where("author IS NOT NULL")
        .select("author")
        .distinct()
    )
