"""The directed first-author collaboration network.

An edge runs from a record's first author to each of its co-authors.  Other
lead authors make no edges.  Counting groups on the (author, collaborator)
pair, so one very prolific first author is spread over many reducers and
partial aggregation collapses repeats before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.functions.scalar import first_author
from citeflow.operators.ranking import rank_within


def collaboration_pairs(pubs: DataFrame) -> DataFrame:
    """One (author, collaborator) row per co-author listing; null sides dropped."""
    return (
        pubs.where(F.size("authors") > 0)
        .select(first_author("authors").alias("author"), F.explode("co_authors").alias("collaborator"))
        .where(F.col("author").isNotNull() & F.col("collaborator").isNotNull())
    )


def credited_pairs(pubs: DataFrame) -> DataFrame:
    """Pairs whose first author is a real name ('' cannot be a first author)."""
    return collaboration_pairs(pubs).where(F.col("author") != "")


def collaboration_counts(pairs: DataFrame) -> DataFrame:
    """Weighted directed edges; a name holding '__' is still one name."""
    return pairs.where(F.col("author") != "").groupBy("author", "collaborator").agg(
        F.count("*").alias("num_collab")
    )


def collaborator_degrees(collabs: DataFrame) -> DataFrame:
    """Distinct collaborators out and in, and pairs out, for every name in the network."""
    out = collabs.groupBy(F.col("author").alias("name")).agg(
        F.count("*").alias("n_out"), F.sum("num_collab").alias("n_pairs_out")
    )
    inc = collabs.groupBy(F.col("collaborator").alias("name")).agg(F.count("*").alias("n_in"))
    return out.join(inc, "name", "full").select(
        "name",
        F.coalesce("n_out", F.lit(0)).cast("long").alias("n_out"),
        F.coalesce("n_in", F.lit(0)).cast("long").alias("n_in"),
        F.coalesce("n_pairs_out", F.lit(0)).cast("long").alias("n_pairs_out"),
    )


def collaborators_outgoing(collabs: DataFrame, names: DataFrame) -> DataFrame:
    """Stored edges whose first author is a requested name (exact match)."""
    return collabs.join(names.select("author").distinct(), "author", "left_semi")


def collaborators_incoming(collabs: DataFrame, names: DataFrame) -> DataFrame:
    """Stored edges whose collaborator is a requested name (exact match)."""
    wanted = names.select(F.col("author").alias("collaborator")).distinct()
    return collabs.join(wanted, "collaborator", "left_semi")


def ranked_collaborators(collabs: DataFrame, direction: str = "incoming") -> DataFrame:
    """Each person's collaborators, strongest tie first, then by name.

    `incoming` ranks, for every person, the first authors who listed them;
    `outgoing` ranks, for every first author, the co-authors they listed.
    """
    if direction == "incoming":
        edges = collabs.select(
            F.col("collaborator").alias("author"), F.col("author").alias("collaborator"), "num_collab"
        )
    elif direction == "outgoing":
        edges = collabs.select("author", "collaborator", "num_collab")
    else:
        raise ValueError(f"direction must be 'incoming' or 'outgoing', not {direction!r}")
    ranked = rank_within(edges, ["author"], [F.desc("num_collab"), F.asc("collaborator")])
    return ranked.select("author", "rank", "collaborator", F.col("num_collab").cast("long"))
