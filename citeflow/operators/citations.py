"""Citation counting, author credit and the h-index.

Citations are counted per publication id (counts combine map-side) before
records are joined to them, and authors are unnested only for ids that are
cited.  Per-author figures come from a histogram of
citation counts rather than from sorting each author's publications, so a
prolific author never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeflow.functions.scalar import first_author, is_named, merge_authors, publication_year
from citeflow.operators.ranking import rank_within, top_n
from citeflow.operators.records import citation_edges
from citeflow.session import durable, tasks_for


def citation_counts(pubs: DataFrame) -> DataFrame:
    """How often each id occurs in reference lists; repeats all count."""
    return (
        citation_edges(pubs)
        .groupBy("cited_id")
        .agg(F.count("*").alias("num_cited"))
    )


def cited_publications(counts: DataFrame, pubs: DataFrame, authors: str | None = None) -> DataFrame:
    """Each count joined to every record carrying its id (inner join).

    `authors` names a precomputed author-list column; by default the lead
    authors are followed by the co-authors.
    """
    author_list = F.col(authors) if authors else merge_authors()
    records = pubs.select(
        F.col("recid").alias("cited_id"),
        author_list.alias("all_authors"),
        publication_year("creation_date").alias("pub_year"),
    )
    return counts.join(records, "cited_id").select("cited_id", "num_cited", "all_authors", "pub_year")


def author_publications(cited: DataFrame) -> DataFrame:
    """One row per (author, cited_id): credit is given once per name.

    The year is the largest among the author's copies of the record.
    """
    return (
        cited.select("cited_id", "num_cited", "pub_year", F.explode("all_authors").alias("author"))
        .where(is_named("author"))
        .groupBy("author", "cited_id")
        .agg(F.max("num_cited").alias("num_cited"), F.max("pub_year").alias("pub_year"))
    )


def author_publications_from(pubs: DataFrame, authors: str | None = None) -> DataFrame:
    """Complete records straight to author publication rows."""
    return sized_author_publications(pubs, authors)[0]


def sized_author_publications(pubs: DataFrame, authors: str | None = None) -> tuple[DataFrame, int]:
    """The author publication rows of complete records, and how many there are at most.

    Citations and records of every id are counted as plain numbers, combined
    before they are moved, so a heavily cited id costs one row per task.  Records
    then meet their counts, which are small enough to be looked up while the
    records stream past: long author lists are neither sorted nor gathered.  Only
    where an id has several records are these gathered, equal ones once, to credit
    each name once.  Authors are credited row by row, so no task holds the credits
    of all its ids at once.  The number of names on cited records sets how many
    tasks share them.
    """
    names = F.col(authors) if authors else merge_authors()
    n_names = F.size(authors) if authors else F.size("authors") + F.size("co_authors")
    sizes = F.size("references").alias("n"), n_names.alias("n_names")
    ids = pubs.select(*sizes, F.posexplode(F.concat("references", F.array("recid"))).alias("place", "cited_id"))
    is_record = F.col("place") == F.col("n")
    counts = durable(
        ids.where(F.col("cited_id").isNotNull())
        .groupBy("cited_id")
        .agg(F.count_if(~is_record).alias("num_cited"), F.count_if(is_record).alias("n_records"), F.sum(F.when(is_record, F.col("n_names"))).alias("n_names"))
        .where("num_cited >= 1 and n_records >= 1")
    )
    n_rows = counts.agg(F.sum("n_names")).first()[0] or 0
    tasks = tasks_for(n_rows)
    records = pubs.select(F.col("recid").alias("cited_id"), publication_year("creation_date").alias("pub_year"), names.alias("names"))
    cited = records.repartition(tasks, "cited_id").join(counts.drop("n_names").repartition(tasks, "cited_id").hint("shuffle_hash"), "cited_id")
    copies = F.collect_set(F.struct("pub_year", "names")).alias("copies")
    repeated = cited.where("n_records > 1").groupBy("cited_id").agg(F.max("num_cited").alias("num_cited"), copies)

    def latest_year(name: Column) -> Column:
        listing = F.filter("copies", lambda c: F.array_contains(c["names"], name))
        return F.array_max(F.transform(listing, lambda c: c["pub_year"]))

    def credited(ids: DataFrame, listed: Column, year: Callable[[Column], Column]) -> DataFrame:
        named = F.filter(F.array_distinct(listed), lambda name: is_named(name))
        credits = F.transform(named, lambda name: F.struct(name.alias("author"), year(name).alias("pub_year")))
        return ids.select("cited_id", "num_cited", F.inline(credits)).select("author", "cited_id", "num_cited", "pub_year")

    single = credited(cited.where("n_records = 1"), F.col("names"), lambda _: F.col("pub_year"))
    return single.unionByName(credited(repeated, F.flatten("copies.names"), latest_year)), n_rows


def author_histogram(author_pubs: DataFrame, count_col: str = "num_cited", n_rows: int | None = None) -> DataFrame:
    """Per (author, citation count k): publications with k citations and their years.

    A null count counts as 0.  An author has at most as many rows as distinct
    citation counts.  Where the number of rows is known, they are dealt to as many
    tasks as they need; otherwise they are combined before they are moved.
    """
    k = F.coalesce(F.col(count_col), F.lit(0)).alias("k")
    year = F.col("pub_year") if "pub_year" in author_pubs.columns else F.lit(None).cast("int")
    counted = author_pubs.select("author", k, year.alias("year"))
    if n_rows is not None:
        counted = counted.repartition(tasks_for(n_rows), "author", "k")
    return counted.groupBy("author", "k").agg(
        F.count("*").alias("n"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )


def author_stats(author_pubs: DataFrame, count_col: str = "num_cited", n_rows: int | None = None) -> DataFrame:
    """Per author: h-index, publications, citations, best count and active years.

    A running total from the highest count down gives, for each count k,
    how many publications have at least k citations, and
    h = max(min(k, that total)).  At an author's lowest count every running
    figure is complete, so that row is the result: one sort of the histogram
    serves all figures, and no table of authors is held beside it.  `n_rows`,
    where known, is about how many rows `author_pubs` has, and sets the number of tasks.
    """
    hist = author_histogram(author_pubs, count_col, n_rows)
    if n_rows is not None:
        hist = hist.repartition(tasks_for(n_rows), "author")
    order = Window.partitionBy("author").orderBy(F.desc("k"))
    down = order.rowsBetween(Window.unboundedPreceding, 0)
    running = hist.select(
        "author", "k",
        F.sum("n").over(down).cast("long").alias("n_publications"),
        F.sum(F.col("k") * F.col("n")).over(down).cast("long").alias("total_citations"),
        F.max("k").over(down).cast("long").alias("max_cited"),
        F.min("first_year").over(down).alias("first_year"),
        F.max("last_year").over(down).alias("last_year"),
        F.lead("k").over(order).isNull().alias("is_lowest"),
    )
    reached = F.max(F.least("k", "n_publications")).over(down).cast("long")
    return running.withColumn("h_index", reached).where("is_lowest").select(
        "author", "h_index", "n_publications", "total_citations", "max_cited", "first_year", "last_year"
    )


def h_index(author_pubs: DataFrame, count_col: str = "num_cited", n_rows: int | None = None, figures: Sequence[str] = ()) -> DataFrame:
    """The largest h such that h of an author's publications have >= h citations.

    `figures` names other columns of `author_stats` to keep beside it.
    """
    return author_stats(author_pubs, count_col, n_rows).select("author", "h_index", *figures)


def publication_maps(author_pubs: DataFrame) -> DataFrame:
    """One map of publication id to citation count per author."""
    entries = F.sort_array(F.collect_list(F.struct("cited_id", "num_cited")))
    return author_pubs.groupBy("author").agg(F.map_from_entries(entries).alias("pubs"))


def citation_curve(author_pubs: DataFrame, descending: bool = True) -> DataFrame:
    """Each author's publications ranked by citations, ties by id ascending."""
    by_count = F.desc("num_cited") if descending else F.asc("num_cited")
    ranked = rank_within(
        author_pubs.select("author", "cited_id", "num_cited"), ["author"], [by_count, F.asc("cited_id")]
    )
    return ranked.select("author", "rank", "cited_id", "num_cited")


def author_summaries(author_pubs: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Publications, citations, best-cited count, h-index and active years per author."""
    return author_stats(author_pubs, n_rows=n_rows).select(
        "author", "n_publications", "total_citations", "max_cited", "h_index", "first_year", "last_year"
    )


def author_yearly_citations(author_pubs: DataFrame) -> DataFrame:
    """Per (author, year): how many cited publications and their citations."""
    return author_pubs.groupBy("author", "pub_year").agg(
        F.count("*").cast("long").alias("n_publications"),
        F.sum("num_cited").cast("long").alias("citations"),
    )


def h_index_distribution(h: DataFrame) -> DataFrame:
    """Authors per h-index value."""
    return h.groupBy("h_index").agg(F.count("*").cast("long").alias("n_authors"))


def top_authors_by_h_index(author_pubs: DataFrame, n: int = 100, n_rows: int | None = None) -> DataFrame:
    """Leaderboard: h descending, then publication count descending, then name."""
    board = author_stats(author_pubs, n_rows=n_rows)
    order = [F.desc("h_index"), F.desc("n_publications"), F.asc("author")]
    return top_n(board, n, order).select("rank", "author", "h_index", "n_publications")


def most_cited_publications(pubs: DataFrame, n: int = 100) -> DataFrame:
    """The n most cited ids, with whether a record exists and its smallest title."""
    counts = citation_counts(pubs)
    best = top_n(counts, n, [F.desc("num_cited"), F.asc("cited_id")])
    titles = (
        pubs.select(F.col("recid").alias("cited_id"), "title")
        .join(best.select("cited_id"), "cited_id", "left_semi")
        .groupBy("cited_id")
        .agg(F.min("title").alias("title"))
    )
    return best.join(titles, "cited_id", "left").select(
        "rank",
        "cited_id",
        F.col("num_cited").cast("long"),
        F.col("title").isNotNull().alias("has_record"),
        "title",
    )


def dangling_references(pubs: DataFrame, raw: DataFrame) -> DataFrame:
    """Cited ids with no complete record, and whether an incomplete one exists."""
    edges = citation_edges(pubs)
    stats = edges.groupBy("cited_id").agg(
        F.count("*").alias("num_cited"), F.countDistinct("recid").alias("n_citing")
    )
    kept_ids = pubs.select(F.col("recid").alias("cited_id"))
    dangling = stats.join(kept_ids, "cited_id", "left_anti")
    all_ids = raw.select(F.col("recid").alias("cited_id")).distinct().withColumn("has_incomplete_record", F.lit(True))
    return dangling.join(all_ids, "cited_id", "left").select(
        "cited_id",
        F.col("num_cited").cast("long"),
        F.col("n_citing").cast("long"),
        F.coalesce("has_incomplete_record", F.lit(False)).alias("has_incomplete_record"),
    )


def author_citation_network(pubs: DataFrame) -> DataFrame:
    """(citing_author, cited_author, n_citations, n_returned) among first authors.

    Every reference counts, repeats included, for each distinct first author
    of the cited id.  Both directions of a pair are counted in one row, so how
    often a citation is returned needs no second pass.  References are summed
    per author and id before they are joined.
    """
    leading = pubs.select("recid", "references", first_author("authors").alias("author")).where(is_named("author"))
    cites = leading.select("author", F.explode("references").alias("cited_id")).groupBy("author", "cited_id").agg(F.count("*").alias("n"))
    owners = leading.select(F.col("recid").alias("cited_id"), F.col("author").alias("cited")).distinct()
    pairs = cites.join(owners, "cited_id").groupBy(F.least("author", "cited").alias("a"), F.greatest("author", "cited").alias("b")).agg(
        F.coalesce(F.sum(F.when(F.col("author") <= F.col("cited"), F.col("n"))), F.lit(0)).alias("a_cites"),
        F.coalesce(F.sum(F.when(F.col("author") >= F.col("cited"), F.col("n"))), F.lit(0)).alias("b_cites"),
    )

    def direction(*columns: str) -> Column:
        names = ("citing_author", "cited_author", "n_citations", "n_returned")
        return F.struct(*[F.col(c).alias(name) for c, name in zip(columns, names, strict=True)])

    there, back = direction("a", "b", "a_cites", "b_cites"), direction("b", "a", "b_cites", "a_cites")
    both = F.when(F.col("a") == F.col("b"), F.array(there)).otherwise(F.array(there, back))
    return pairs.select(F.inline(both)).where("n_citations > 0")
