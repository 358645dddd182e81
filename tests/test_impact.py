"""Author comparisons against their reference SQL, and fixes that small tables don't show."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from citeflow.operators import impact as operators
from citeflow.operators.feed import lead_author_lists
from citeflow.operators.graph import connected_components, undirected_edges
from citeflow.operators.impact import own_citations
from citeflow.operators.records import drop_incomplete
from citeflow.operators.sketches import theta_distinct_per_group
from citeflow.sources.messages import malformed_messages, read_publication_messages
from tests.conftest import rows


def test_a_long_chain_is_one_component(spark):
    """Two thousand people, each known only to the next; the two smallest names are at opposite ends."""
    n = 2000
    names = ["a0", *[f"m{i:05d}" for i in range(1, n - 1)], "a1"]
    pairs = spark.createDataFrame(list(zip(names, names[1:], strict=False)), "author string, collaborator string")
    labels = connected_components(*undirected_edges(pairs))
    assert labels.agg(F.count("*"), F.min("component"), F.max("component")).first() == (n, "a0", "a0")


#: Made-up feed lines: whether each is one JSON object.
LINES = {
    '{"recid": 1, "title": "x"}': True,
    '{"recid": 1} xyz': False,
    '{"recid": 1}{"recid": 2}': False,
    '{"recid": 1},"#end"': False,
    '{"recid": 1},"#end"]': False,
    '{"recid": 1},"end"],[': False,
    '{"recid": 1}],[{"recid": 2}': False,
    '\t\n {"recid": 1}': True,
    '{"recid": 1, "recid": 1}': True,
    '[{"recid": 1}]': False,
    '"text"': False,
    "": False,
}


def test_only_json_objects_are_records(spark):
    rows = [("t", 0, i, line) for i, line in enumerate(LINES)]
    messages = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, value string")
    read = {row["kafka_offset"] for row in read_publication_messages(messages).collect()}
    assert read == {i for i, good in enumerate(LINES.values()) if good}
    unreadable = {row["kafka_offset"] for row in malformed_messages(messages).where("reason = 'unreadable'").collect()}
    assert unreadable == {i for i, good in enumerate(LINES.values()) if not good}


def test_lead_author_follows_the_co_authors(spark):
    """A made-up simulated record, whose lead author is one bare string."""
    rest = '"title":"","references":[],"citations":[],"creation_date":"","abstract":"","free_keywords":[],"standardized_keywords":[]'
    lines = [f'{{"recid":1,"authors":"7","co-authors":["8","9"],{rest}}}', f'{{"recid":2,"authors":["7"],"co-authors":["8"],{rest}}}']
    messages = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(lines)], "topic string, kafka_partition int, kafka_offset long, value string")
    assert [(r["recid"], r["all_authors"]) for r in lead_author_lists(messages).collect()] == [(1, ["8", "9", "7"])]


def test_distinct_counts_include_the_empty_name(spark):
    pairs = spark.createDataFrame([("a", ""), ("b", "x"), ("b", "y"), ("b", "x"), ("b", None)], "author string, collaborator string")
    counts = theta_distinct_per_group(pairs, "author", "collaborator", "n").collect()
    assert {(r["author"], r["n"]) for r in counts} == {("a", 1), ("b", 2)}


def test_citations_of_a_much_cited_publication_are_split_over_tasks(spark, capsys):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        # Made-up records: all cite publication 1, and each has an author of its own besides Ada.
        pubs = spark.range(2, 20_002, 1, 8).selectExpr("array(1L, id) AS references", "array('Ada, A.') AS authors", "array(string(id)) AS co_authors")
        credited = spark.range(1, 3).selectExpr("'Ada, A.' AS author", "id AS cited_id")
        own = own_citations(pubs, credited)
        assert sorted(map(tuple, own.collect())) == [("Ada, A.", 1, 20_000), ("Ada, A.", 2, 1)]
        own.explain()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "skew=true" in capsys.readouterr().out


def test_h_index_by_year_reads_its_records_once(golden, tmp_path, monkeypatch):
    golden.write.parquet(f"{tmp_path}/records")
    files = []
    for step in ("author_publications_from", "citations_through_years"):
        original = getattr(operators, step)
        monkeypatch.setattr(operators, step, lambda records, original=original: files.append(records.inputFiles()) or original(records))
    records = drop_incomplete(golden.sparkSession.read.parquet(f"{tmp_path}/records"))
    grown = operators.h_index_by_year_of_citation(records, 1989, 1990).where("author = 'Ada, A.'")
    assert files == [[], []]  # kept rows, no table to read again
    assert rows(grown, "year", "h_index") == [(1989, 1), (1990, 2)]
