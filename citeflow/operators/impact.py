"""Fairer comparisons of authors: without self-citations, relative to the year, and through time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.functions.scalar import first_author, is_named, merge_authors, publication_year
from citeflow.operators.citations import author_publications_from, author_stats, citation_counts
from citeflow.operators.timeline import citations_through_years, h_index_steps
from citeflow.session import durable

#: Years that the corpus spans.
FIRST_YEAR, LAST_YEAR = 1961, 2015


def collaboration_strength_by_year(pubs: DataFrame) -> DataFrame:
    """How often each first author listed each co-author in each publication year (null: no year)."""
    pairs = pubs.where(F.size("authors") > 0).select(
        first_author("authors").alias("author"), publication_year("creation_date").alias("pub_year"), F.explode("co_authors").alias("collaborator")
    )
    named = pairs.where(is_named("author") & F.col("collaborator").isNotNull())
    return named.groupBy("author", "collaborator", "pub_year").agg(F.count("*").alias("num_collab"))


def own_citations(pubs: DataFrame, credited: DataFrame) -> DataFrame:
    """(author, cited_id, own): how often records that list the author cite a publication credited to them.

    A much-cited publication meets all records that cite it.  Spark splits them
    over tasks only where the join reads plain shuffled rows and what follows
    is shuffled anew, hence the written names and the repartition.
    """
    cited_names = durable(credited.groupBy("cited_id").agg(F.collect_list("author").alias("cited_names")))  # one publication's authors
    citing = pubs.select(F.explode("references").alias("cited_id"), merge_authors().alias("citing_names"))
    return (
        citing.join(cited_names, "cited_id")
        .select("cited_id", F.explode(F.array_intersect("citing_names", "cited_names")).alias("author"))
        .repartition("author", "cited_id")
        .groupBy("author", "cited_id")
        .agg(F.count("*").alias("own"))
    )


def author_self_citations(pubs: DataFrame) -> DataFrame:
    """Citations and h-index of each author, in total and without records the author wrote."""
    credited = durable(author_publications_from(pubs).select("author", "cited_id", "num_cited"))
    own = own_citations(pubs, credited)
    both = durable(credited.join(own, ["author", "cited_id"], "left").withColumn("own", F.coalesce("own", F.lit(0))))
    independent = author_stats(both.withColumn("others", F.col("num_cited") - F.col("own")), "others")
    return (
        author_stats(both)
        .select("author", F.col("total_citations").alias("citations"), "h_index")
        .join(independent.select("author", F.col("total_citations").alias("others"), F.col("h_index").alias("independent_h_index")), "author")
        .select("author", "citations", (F.col("citations") - F.col("others")).alias("self_citations"), "h_index", "independent_h_index")
    )


def author_normalized_impact(pubs: DataFrame) -> DataFrame:
    """Mean over an author's dated publications of citations relative to the year's mean."""
    dated = pubs.groupBy("recid").agg(F.max(publication_year("creation_date")).alias("pub_year")).where("pub_year is not null")
    counted = dated.join(citation_counts(pubs), dated["recid"] == F.col("cited_id"), "left").select("recid", "pub_year", F.coalesce("num_cited", F.lit(0)).alias("num_cited"))
    counted = durable(counted)
    usual = counted.groupBy("pub_year").agg(F.avg("num_cited").alias("usual"))
    scores = counted.join(usual, "pub_year").select("recid", F.when(F.col("usual") > 0, F.col("num_cited") / F.col("usual")).otherwise(0.0).alias("score"))
    listed = pubs.select("recid", F.explode(merge_authors()).alias("author")).where(is_named("author")).distinct()
    return listed.join(scores, "recid").groupBy("author").agg(F.count("*").alias("n_publications"), F.avg("score").alias("mean_score"))


def h_index_by_year_of_citation(pubs: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Every author's h-index at the end of each year, counting only citations made by then."""
    pubs = durable(pubs.select("recid", "authors", "co_authors", "references", "creation_date"))  # several steps read them
    credited = durable(author_publications_from(pubs).select("author", "cited_id"))
    running = citations_through_years(pubs.select("references", publication_year("creation_date").alias("year")).where("year is not null"))
    steps = h_index_steps(credited.withColumn("first_year", F.lit(0)), running)
    # At most one step per year and author.
    grown = steps.groupBy("author").agg(F.collect_list(F.struct("year", "h_index")).alias("steps"))

    def at_end_of(year):
        reached = F.filter("steps", lambda s: s["year"] <= year)
        return F.struct(year.alias("year"), F.coalesce(F.array_max(F.transform(reached, lambda s: s["h_index"])), F.lit(0)).cast("long").alias("h_index"))

    years = F.sequence(F.lit(first_year), F.lit(last_year))
    return credited.select("author").distinct().join(grown, "author", "left").select("author", F.inline(F.transform(years, at_end_of)))
