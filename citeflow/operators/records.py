"""Record-level operators: cleaning, projecting and unnesting publication records.

Every analytic starts from the complete records: a null in any of the ten
fields drops the record, even in a field no analytic reads.  Empty strings,
empty lists and null elements inside lists do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.functions.scalar import (
    complete,
    first_author,
    is_named,
    merge_authors as merged_author_list,
    null_fields,
    publication_year as year_of,
)
from citeflow.schema import RECORD_FIELDS


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Rows with a value in every record field, one output row per input row."""
    return raw.where(complete())


def quarantine_incomplete(raw: DataFrame) -> DataFrame:
    """Rows with at least one null field, with the names of those fields.

    Together with `drop_incomplete(raw)` this is exactly the input.
    """
    return raw.where(~complete()).select("recid", null_fields().alias("null_fields"))


def project_publications(raw: DataFrame) -> DataFrame:
    """Complete records reduced to the five fields the analytics use."""
    return drop_incomplete(raw).select("recid", "authors", "co_authors", "references", "creation_date")


def citation_edges(pubs: DataFrame) -> DataFrame:
    """One (recid, cited_id) row per non-null element of each reference list."""
    return (
        pubs.select("recid", F.explode("references").alias("cited_id"))
        .where(F.col("cited_id").isNotNull())
    )


def lead_authors(pubs: DataFrame) -> DataFrame:
    """Each record's first listed author; other lead authors are ignored."""
    return pubs.select("recid", first_author("authors").alias("author"), "co_authors", "creation_date")


def with_year(pubs: DataFrame) -> DataFrame:
    return pubs.select("recid", "creation_date", year_of("creation_date").alias("pub_year"))


def merge_authors(pubs: DataFrame) -> DataFrame:
    return pubs.select("recid", merged_author_list().alias("all_authors"))


def credited_authors(pubs: DataFrame, authors_col: str = "all_authors") -> DataFrame:
    """One row per named author occurrence: null and '' names earn no credit."""
    if authors_col not in pubs.columns:
        pubs = pubs.withColumn(authors_col, merged_author_list())
    return drop_blank_authors(pubs.select("recid", F.explode(authors_col).alias("author")))


def drop_blank_authors(df: DataFrame, column: str = "author") -> DataFrame:
    """Rows whose name column holds a real name: neither null nor ''."""
    return df.where(is_named(column))


def row_fingerprint(columns: list[str] = RECORD_FIELDS):
    """SHA-256 of a row's JSON form, nulls written out.

    Equal rows always share it; two different rows share it only by a
    256-bit hash collision.
    """
    fields = F.struct(*[F.col(c) for c in columns])
    return F.sha2(F.to_json(fields, {"ignoreNullFields": "false"}), 256)


def duplicate_recids(raw: DataFrame) -> DataFrame:
    """Ids carried by two or more rows, with how many distinct versions.

    Rows are the same version when all ten fields are equal, nulls equal to
    nulls.  Each row is reduced to its fingerprint before the shuffle, so
    long titles and abstracts never cross the network; replays of one
    version then collapse map-side.
    """
    per_version = raw.groupBy("recid", row_fingerprint().alias("version")).agg(F.count("*").alias("n"))
    return (
        per_version.groupBy("recid")
        .agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_versions"))
        .where(F.col("n_rows") >= 2)
        .select("recid", F.col("n_rows").cast("long"), F.col("n_versions").cast("long"))
    )


def unparsed_years(raw: DataFrame) -> DataFrame:
    """Date texts of complete records that hold no four-digit year."""
    return (
        drop_incomplete(raw)
        .where(year_of("creation_date").isNull())
        .groupBy("creation_date")
        .agg(F.count("*").alias("n_records"), F.min("recid").alias("min_recid"))
    )
