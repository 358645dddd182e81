"""Record files and generated records."""

import gzip
import os
import tempfile

from pyspark.sql import functions as F

from citeflow.operators import citations as C
from citeflow.operators.records import drop_incomplete
from citeflow.sources.records import read_publications
from citeflow.sources.synthetic import synthesize_publications
from tests.conftest import rows

REST = ('"co-authors": [], "references": [1], "citations": [], "creation_date": "1999", '
        '"title": "t", "abstract": "", "free_keywords": [], "standardized_keywords": []')


def test_reads_both_author_shapes_plain_and_gzip(spark):
    folder = tempfile.mkdtemp(prefix="run-records-")
    # Made-up record lines: a bare-string author, an array, and a truncated line.
    lines = ['{"recid": 1, "authors": "123", ' + REST + "}", '{"recid": 2, "authors": ["A, b"], ' + REST + "}",
             '{"recid": 3, "authors": ["C, d"], "title": ']
    with open(os.path.join(folder, "part1.json"), "w") as f:
        f.write("\n".join(lines[:2]) + "\n")
    with gzip.open(os.path.join(folder, "part2.json.gz"), "wt") as f:
        f.write(lines[2] + "\n" + lines[0] + "\n")
    got = read_publications(spark, f"{folder}/*")
    assert rows(got, "recid", "authors") == [(1, ["123"]), (1, ["123"]), (2, ["A, b"])]
    assert drop_incomplete(got).count() == 3


def test_generated_records_keep_their_bounds(spark):
    recs = synthesize_publications(spark, first_id=2, n=3000, n_authors=500, seed=7)
    assert drop_incomplete(recs).count() == 3000
    stats = recs.select(
        F.min(F.size("co_authors")).alias("co_min"), F.max(F.size("co_authors")).alias("co_max"),
        F.min(F.size("references")).alias("ref_min"), F.max(F.size("references")).alias("ref_max"),
        F.min(F.length("title")).alias("t_min"), F.max(F.length("title")).alias("t_max"),
        F.min(F.col("creation_date").cast("int")).alias("y_min"), F.max(F.col("creation_date").cast("int")).alias("y_max"),
        F.max(F.expr("size(filter(references, r -> r >= recid or r < 1))")).alias("bad_refs"),
        F.max(F.expr("size(filter(co_authors, c -> c = authors[0]))")).alias("self_co"),
        F.max(F.expr("size(references) - size(array_distinct(references))")).alias("repeats"),
    ).first()
    assert 0 <= stats.co_min and stats.co_max <= 50
    assert 1 <= stats.ref_min and stats.ref_max <= 30
    assert 1 <= stats.t_min and stats.t_max <= 50
    assert 1961 <= stats.y_min and stats.y_max <= 2015
    assert stats.bad_refs == 0 and stats.self_co == 0 and stats.repeats == 0


def test_generated_records_do_not_depend_on_partitioning(spark):
    a = synthesize_publications(spark, 2, 500, 100, seed=3, partitions=1)
    b = synthesize_publications(spark, 2, 500, 100, seed=3, partitions=7)
    assert rows(a) == rows(b)
    assert rows(synthesize_publications(spark, 2, 500, 100, seed=4)) != rows(a)
    h = C.h_index(C.author_publications_from(b))
    assert h.count() > 0


def test_reports_follow_the_corpus_after_a_clean_table_was_written(spark, tmp_path, golden):
    """A record that arrives later counts, whatever clean table lies beside the corpus."""
    from citeflow.plans.corpus import h_index
    from citeflow.sources.tables import write_clean_publications

    folder = str(tmp_path)
    golden.write.parquet(f"{folder}/publications.parquet")
    write_clean_publications(spark, folder, f"{folder}/publications_clean.parquet")
    assert spark.read.parquet(f"{folder}/publications_clean.parquet").columns == ["recid", "authors", "co_authors", "references", "creation_date"]
    before = h_index(spark, folder).count()
    golden.limit(1).selectExpr("99 AS recid", "title", "array('New, N.') AS authors", "co_authors", "array(99L) AS references", "citations", "creation_date", "abstract", "free_keywords", "standardized_keywords").selectExpr("bigint(recid) AS recid", "* EXCEPT (recid)").write.mode("append").parquet(f"{folder}/publications.parquet")
    assert h_index(spark, folder).count() == before + 1
