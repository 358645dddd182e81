"""How each author's h-index grew, year by year.

Only dated records take part: a citation counts from the year of the citing
record, a publication from the first year a record of it lists the author.

The h-index at year Y is the largest k such that k publications each had k
citations by Y.  For a publication c of author a and a level k, the year
a-c "qualifies at k" is the later of the year c was first credited to a and
the year c reached k citations.  The year a's h first reaches k is then the
k-th earliest qualifying year over a's publications, and h only steps at
those years.  Levels above an author's final h can never be reached, so
they are not generated: the work is bounded by publications x final h, not
by citations x years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeflow.functions.scalar import is_named, merge_authors, publication_year
from citeflow.operators.citations import h_index
from citeflow.session import durable, tasks_for

#: How many (author, publication, level) rows one task counts per year and sorts on average.
LEVELS_PER_TASK = 150_000

#: How many citation levels of a publication one row carries to its author's tasks.
LEVELS_PER_ROW = 4


def citations_through_years(dated: DataFrame) -> DataFrame:
    """(cited_id, year, n, upto): citations made in each year, and by its end."""
    tasks = tasks_for(dated.agg(F.sum(F.size("references"))).first()[0])
    per_year = (
        dated.select(F.explode("references").alias("cited_id"), "year")
        .where(F.col("cited_id").isNotNull())
        .repartition(tasks, "cited_id", "year")
        .groupBy("cited_id", "year")
        .agg(F.count("*").alias("n"))
        .repartition(tasks, "cited_id")
    )
    through = Window.partitionBy("cited_id").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return durable(per_year.withColumn("upto", F.sum("n").over(through)))


def h_index_steps(credited: DataFrame, running: DataFrame) -> DataFrame:
    """(author, year, h_index) at every year where an author's h changes.

    `credited` has author, cited_id and the first_year in which the
    publication counts; `running` comes from `citations_through_years`.  The rows
    of `credited` stream past the figures of ids and authors that they look up.
    """
    totals = running.groupBy("cited_id").agg(F.max("upto").alias("num_cited"))
    credit = durable(credited.join(totals.hint("shuffle_hash"), "cited_id"))
    tasks = tasks_for(credit.count())
    # Kept by author, so that neither the h-index nor looking it up moves these rows again.
    by_author = durable(credit.repartition(tasks, "author"), keep_partitioning=True)
    final_h = durable(h_index(by_author).withColumnRenamed("h_index", "final_h"), keep_partitioning=True)
    bounded = by_author.join(final_h.hint("shuffle_hash"), "author").withColumn("top", F.least("num_cited", "final_h").cast("int"))

    # Each cited id's years in order, in each of which it reached the citation levels lo to hi.
    years = running.repartition(tasks, "cited_id").groupBy("cited_id").agg(
        F.sort_array(F.collect_list(F.struct("year", (F.col("upto") - F.col("n") + 1).alias("lo"), F.col("upto").alias("hi")))).alias("years")
    )

    def qualifying(span: Column) -> Column:
        """The span's year, once for each level up to the top one."""
        return F.array_repeat(F.greatest("first_year", span["year"]), (F.least(span["hi"], "top") - span["lo"] + 1).cast("int"))

    reached = bounded.select("author", "cited_id", "first_year", "top").repartition(tasks, "cited_id").join(years.hint("shuffle_hash"), "cited_id").select(
        "author", "top", F.flatten(F.transform(F.filter("years", lambda span: span["lo"] <= F.col("top")), qualifying)).alias("by_level")
    )
    # Neighbouring levels k, k + 1, ... of a publication travel in one row.
    grouped = reached.select("author", "by_level", F.explode(F.sequence(F.lit(1), "top", F.lit(LEVELS_PER_ROW))).alias("k"))
    # As many tasks as there are levels for, so that none holds more of them when the corpus grows.
    n_levels = bounded.agg(F.sum("top")).first()[0] or 0
    dealt = grouped.select("author", "k", F.slice("by_level", F.col("k"), LEVELS_PER_ROW).alias("years")).repartition(n_levels // LEVELS_PER_TASK + 1, "author", "k")
    per_year = dealt.select("author", "k", F.posexplode("years").alias("above", "year")).groupBy("author", "k", "above", "year").agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("author", "k", "above").orderBy("year").rowsBetween(Window.unboundedPreceding, 0))
    level = F.col("k") + F.col("above")
    reach = per_year.withColumn("so_far", so_far).where((F.col("so_far") >= level) & (F.col("so_far") - F.col("n") < level))
    return reach.groupBy("author", "year").agg(F.max(level).cast("long").alias("h_index"))


def h_index_timeline(pubs: DataFrame) -> DataFrame:
    """(author, year, h_index) at every year where an author's h changes."""
    dated = pubs.select(
        "recid", "references", merge_authors().alias("all_authors"),
        publication_year("creation_date").alias("year"),
    ).where(F.col("year").isNotNull())
    # Records move whole, before their authors are unnested: once by id serves the first years and the join after them.
    earliest = Window.partitionBy("cited_id", "author").orderBy("year")
    credited = (
        dated.select(F.col("recid").alias("cited_id"), "year", "all_authors")
        .repartition("cited_id")
        .select("cited_id", "year", F.explode("all_authors").alias("author"))
        .where(is_named("author"))
        .withColumn("place", F.row_number().over(earliest))
        .where("place = 1")
        .select("author", "cited_id", F.col("year").alias("first_year"))
    )
    return h_index_steps(credited, citations_through_years(dated))
