"""Repeated runs of lines, found by winnowing.

Each text is its sequence of non-blank lines' hashes.  In every LEAST_LINES
neighbouring lines the smallest hash is a fingerprint, so two equal runs of
that many lines have a fingerprint in common.  Lines around fingerprints that
occur once are done with.  Around the others, matches are extended to runs of
LEAST_LINES lines on either side, and each run is compared with its first
occurrence in the corpus.  Longer repeated runs are made of such runs.

Everything is built from Spark's own functions.  Runs meet their first
occurrence and never each other, so one that a third of all documents have
costs one row per document, and a text's cost grows with its lines only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.session import durable

#: Shorter repeats stay.
LEAST_LINES = 3


def line_runs(docs: DataFrame, least_lines: int = LEAST_LINES) -> DataFrame:
    """(doc_id, at, mark, run, numbers): every run of `least_lines` non-blank lines, with its fingerprint, hash and line numbers."""
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("number"), F.trim(line).alias("line")))
    kept = docs.select("doc_id", F.filter(lines, lambda x: x["line"] != "").alias("kept"))
    hashed = kept.select("doc_id", F.col("kept.number").alias("numbers"), F.transform("kept.line", lambda x: F.xxhash64(x)).alias("lines"))

    def run(i):
        own = [F.col("lines")[i + k] for k in range(least_lines)]
        return F.struct(F.least(*own).alias("mark"), F.xxhash64(*own).alias("run"), F.slice("numbers", i + 1, F.lit(least_lines)).alias("numbers"))

    runs = F.transform(F.sequence(F.lit(0), F.size("lines") - least_lines), run)
    return hashed.where(F.size("lines") >= least_lines).select("doc_id", F.posexplode(runs).alias("at", "found")).select("doc_id", "at", "found.*")


def find_repeated_lines(docs: DataFrame, least_lines: int = LEAST_LINES) -> DataFrame:
    """One row per document: how many lines it has, and which repeat an earlier run.

    A line is deleted if it lies in a run of at least `least_lines` lines that
    begins earlier too, by doc_id and then by line.  The two may overlap: of many
    equal lines, the first stays.  `deleted_lines` are line numbers from 0.
    Lines are compared without leading and trailing blanks, and blank lines
    neither count nor break a run.  A null text counts as one empty line.  Rows
    with a null id repeat nothing and keep all lines; of rows that repeat an
    id, each is matched on its own and they share what is deleted.  Other
    columns are ignored.
    """
    runs = durable(line_runs(docs.where("doc_id is not null and text is not null"), least_lines))
    shared = runs.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark")
    place = F.struct("doc_id", "at")
    first = runs.join(shared, "mark", "left_semi").groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    later = runs.join(first.select("run", "first"), "run").where(place > F.col("first"))
    deleted = later.groupBy("doc_id").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("numbers")))).alias("deleted_lines"))  # a few per line of the text
    none = F.expr("cast(array() as array<int>)")
    counted = docs.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines"))
    return counted.join(deleted, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("deleted_lines"), F.lit(0)).alias("n_deleted"), F.coalesce("deleted_lines", none).alias("deleted_lines")
    )
