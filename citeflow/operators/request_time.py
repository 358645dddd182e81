"""What a lookup would have answered at the moment it was made.

An author's h-index only grows as records arrive.  It reaches k when the k-th
of the author's publications has k citations, so one table of these moments
answers every request by an as-of join: the latest step before it counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.functions.scalar import is_named, merge_authors
from citeflow.operators.citations import h_index
from citeflow.operators.ranking import max_before, rank_within
from citeflow.session import durable


def h_index_moments(records: DataFrame, names: DataFrame) -> DataFrame:
    """(author, h_index, ts): when each of the `names` (author) reached each h-index.

    `records` are complete records with the time `ts` at which they arrived.
    Times are ranked in slices, so neither a classic publication nor a
    collaboration that leads many records is gathered in one task.
    """
    listed = records.select("ts", F.col("recid").alias("cited_id"), F.explode(merge_authors()).alias("author")).join(names, "author", "left_semi")
    own = durable(listed.groupBy("author", "cited_id").agg(F.min("ts").alias("since")))
    cites = records.select("ts", F.explode("references").alias("cited_id")).join(own.select("cited_id").distinct(), "cited_id", "left_semi")
    nth = durable(rank_within(cites, ["cited_id"], [F.asc("ts")], "k"))
    totals = nth.groupBy("cited_id").agg(F.max("k").alias("num_cited"))
    # An author's final h-index bounds the steps that are looked at.
    final = h_index(own.join(totals, "cited_id").select("author", "num_cited")).withColumnRenamed("h_index", "final")
    cited = own.join(final, "author").join(nth, "cited_id").where(F.col("k") <= F.col("final"))
    reached = cited.select("author", "k", F.greatest("since", "ts").alias("ts"))
    return rank_within(reached, ["author", "k"], [F.asc("ts")], "nth").where(F.col("nth") == F.col("k")).select("author", F.col("k").alias("h_index"), "ts")


def request_time_h_index(requests: DataFrame, records: DataFrame) -> DataFrame:
    """(request_id, author, h_index) for every request: the h-index from the records that had arrived by then.

    A record that arrives at the very moment of a request counts.  Names are
    exact; a null, empty or unknown name has h-index 0.
    """
    named = requests.where(is_named("author"))
    steps = h_index_moments(durable(records), named.select("author").distinct())
    asked = F.lit(True).alias("asked")
    events = steps.select("author", "ts", "h_index", F.lit(None).cast("long").alias("request_id"), F.lit(False).alias("asked")).unionByName(
        named.select("author", "ts", F.lit(None).cast("long").alias("h_index"), "request_id", asked)
    )
    answered = max_before(events, ["author"], [F.asc("ts"), F.asc("asked"), F.asc("request_id")], "h_index", "reached").where("asked")
    others = requests.where(~F.coalesce(is_named("author"), F.lit(False))).select("request_id", "author", F.lit(0).cast("long").alias("h_index"))
    return answered.select("request_id", "author", F.coalesce("reached", F.lit(0)).cast("long").alias("h_index")).unionByName(others)
