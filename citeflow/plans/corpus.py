"""Reports over the publication corpus of a table folder.

Each function takes a session and a folder of Parquet tables and returns a
DataFrame; nothing is collected.  The reference SQL of each report sits in
`corpus_sql` under the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.functions.scalar import publication_map_text as map_text
from citeflow.operators import citations as C
from citeflow.operators import collaboration as K
from citeflow.operators import records as R
from citeflow.operators import related
from citeflow.operators.timeline import h_index_timeline as timeline
from citeflow.sources.tables import (
    H_INDEX_STORE,
    analytic_publications,
    complete_publications,
    publications,
    read_table,
)


def _author_pubs(spark: SparkSession, folder: str) -> DataFrame:
    return C.author_publications_from(analytic_publications(spark, folder))


def citation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return C.citation_counts(analytic_publications(spark, folder))


def cited_publications(spark: SparkSession, folder: str) -> DataFrame:
    pubs = analytic_publications(spark, folder)
    return C.cited_publications(C.citation_counts(pubs), pubs)


def author_publications(spark: SparkSession, folder: str) -> DataFrame:
    return _author_pubs(spark, folder).select("author", "cited_id", "num_cited", "pub_year")


def h_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every author's h-index from the complete records: the flagship metric."""
    credited, n_rows = C.sized_author_publications(analytic_publications(spark, folder))
    return C.h_index(credited, n_rows=n_rows)


def publication_maps(spark: SparkSession, folder: str) -> DataFrame:
    return C.publication_maps(_author_pubs(spark, folder))


def publication_map_text(spark: SparkSession, folder: str) -> DataFrame:
    maps = C.publication_maps(_author_pubs(spark, folder))
    return maps.select("author", map_text("pubs").alias("pub"))


def citation_curve(spark: SparkSession, folder: str, descending: bool = True) -> DataFrame:
    return C.citation_curve(_author_pubs(spark, folder), descending)


def collaboration_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return K.collaboration_pairs(analytic_publications(spark, folder))


def collaboration_counts(spark: SparkSession, folder: str) -> DataFrame:
    return K.collaboration_counts(K.collaboration_pairs(analytic_publications(spark, folder)))


def collaborator_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return K.collaborator_degrees(collaboration_counts(spark, folder))


def drop_incomplete_records(spark: SparkSession, folder: str) -> DataFrame:
    return complete_publications(spark, folder)


def project_publications(spark: SparkSession, folder: str) -> DataFrame:
    return R.project_publications(publications(spark, folder))


def citation_edges(spark: SparkSession, folder: str) -> DataFrame:
    return R.citation_edges(analytic_publications(spark, folder))


def lead_authors(spark: SparkSession, folder: str) -> DataFrame:
    return R.lead_authors(analytic_publications(spark, folder))


def publication_year(spark: SparkSession, folder: str) -> DataFrame:
    return R.with_year(analytic_publications(spark, folder))


def merge_authors(spark: SparkSession, folder: str) -> DataFrame:
    return R.merge_authors(analytic_publications(spark, folder))


def credited_authors(spark: SparkSession, folder: str) -> DataFrame:
    return R.credited_authors(analytic_publications(spark, folder))


def duplicate_recids(spark: SparkSession, folder: str) -> DataFrame:
    return R.duplicate_recids(publications(spark, folder))


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    raw = publications(spark, folder)
    return C.dangling_references(R.drop_incomplete(raw), raw)


def unparsed_years(spark: SparkSession, folder: str) -> DataFrame:
    return R.unparsed_years(publications(spark, folder))


def top_authors_by_h_index(spark: SparkSession, folder: str) -> DataFrame:
    credited, n_rows = C.sized_author_publications(analytic_publications(spark, folder))
    return C.top_authors_by_h_index(credited, 100, n_rows)


def h_index_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return C.h_index_distribution(h_index(spark, folder))


def most_cited_publications(spark: SparkSession, folder: str) -> DataFrame:
    return C.most_cited_publications(complete_publications(spark, folder), 100)


def author_yearly_citations(spark: SparkSession, folder: str) -> DataFrame:
    return C.author_yearly_citations(_author_pubs(spark, folder))


def author_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return C.author_summaries(*C.sized_author_publications(analytic_publications(spark, folder)))


def h_index_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Authors whose h from today's records differs from the stored table."""
    new = h_index(spark, folder).withColumnRenamed("h_index", "new_h")
    old = read_table(spark, folder, H_INDEX_STORE).select(
        "author", F.col("h_index").cast("long").alias("old_h")
    )
    both = old.join(new, "author", "full").select(
        "author",
        F.coalesce("old_h", F.lit(0)).cast("long").alias("old_h"),
        F.coalesce("new_h", F.lit(0)).cast("long").alias("new_h"),
    )
    return both.where(F.col("old_h") != F.col("new_h"))


def h_index_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return timeline(analytic_publications(spark, folder))


def related_publications(spark: SparkSession, folder: str) -> DataFrame:
    """The ten publications most often cited together with each cited publication."""
    return related.related_publications(analytic_publications(spark, folder))
