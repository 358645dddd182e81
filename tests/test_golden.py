"""Hand-worked cases over the nine-record golden corpus."""

import json

import pytest
from pyspark.sql import functions as F

from citeflow.functions.scalar import profile_title, publication_map_text
from citeflow.operators import citations as C
from citeflow.operators import collaboration as K
from citeflow.operators import records as R
from citeflow.schema import RECORD_SCHEMA
from tests.conftest import record, rows

ADA, BO, CY, DI, TEAM = "Ada, A.", "Bo, B.", "Cy, C.", "Di, D.", "Team__X"


@pytest.fixture(scope="module")
def pubs(golden):
    return R.drop_incomplete(golden)


@pytest.fixture(scope="module")
def author_pubs(pubs):
    return C.author_publications_from(pubs)


def test_clean_records_and_edges(pubs):
    assert pubs.count() == 7
    assert R.citation_edges(pubs).count() == 14


def test_citation_counts(pubs):
    got = dict(rows(C.citation_counts(pubs)))
    assert got == {1: 4, 2: 2, 3: 3, 4: 1, 5: 1, 6: 1, 8: 1, 999: 1}


def test_years(pubs):
    got = dict(rows(R.with_year(pubs), "recid", "pub_year"))
    assert [got[i] for i in range(1, 7)] == [1961, 1975, 1980, 1990, 2001, None]


def test_cited_publications_and_credit(pubs, author_pubs):
    counts = C.citation_counts(pubs)
    cited = C.cited_publications(counts, pubs)
    assert cited.count() == 6
    exploded = cited.select(F.explode("all_authors").alias("a"))
    assert exploded.count() == 13
    assert author_pubs.count() == 11


def test_collaborations(pubs):
    got = rows(K.collaboration_counts(K.collaboration_pairs(pubs)))
    assert got == sorted([(ADA, BO, 2), (ADA, CY, 1), (BO, ADA, 2), (DI, DI, 1), (DI, "", 1), (DI, TEAM, 1)])


def test_maps_and_h_index(author_pubs):
    maps = C.publication_maps(author_pubs).select("author", publication_map_text("pubs").alias("pub"))
    got = {a: json.loads(p) for a, p in rows(maps)}
    assert got == {
        ADA: {"1": 4, "2": 2, "3": 3, "4": 1},
        BO: {"1": 4, "2": 2, "3": 3},
        CY: {"2": 2, "3": 3, "5": 1},
        TEAM: {"6": 1},
    }
    assert dict(rows(C.h_index(author_pubs))) == {ADA: 2, BO: 2, CY: 2, TEAM: 1}


def test_corpus_loaded_twice(golden):
    twice = R.drop_incomplete(golden.unionByName(golden))
    assert dict(rows(C.h_index(C.author_publications_from(twice)))) == {ADA: 3, BO: 3, CY: 2, TEAM: 1}
    counts = dict(rows(C.citation_counts(twice)))
    assert counts[1] == 8
    collabs = dict(((a, c), n) for a, c, n in rows(K.collaboration_counts(K.collaboration_pairs(twice))))
    assert collabs[(ADA, BO)] == 4


@pytest.mark.parametrize(
    "counts,expected",
    [([1], 1), ([100], 1), ([1, 1, 1], 1), ([3, 3, 3], 3), ([10, 8, 5, 4, 3], 4), ([6] * 6, 6), ([0, 0], 0)],
)
def test_h_of_lists(spark, counts, expected):
    df = spark.createDataFrame([("x", i, c) for i, c in enumerate(counts)], "author string, cited_id long, num_cited long")
    assert rows(C.h_index(df)) == [("x", expected)]


def test_citation_curve(author_pubs):
    curve = C.citation_curve(author_pubs).where(F.col("author") == ADA)
    assert [r.cited_id for r in curve.orderBy("rank").collect()] == [1, 3, 2, 4]
    assert [r.rank for r in curve.orderBy("rank").collect()] == [1, 2, 3, 4]


def test_collaborator_directions(spark, pubs):
    collabs = K.collaboration_counts(K.collaboration_pairs(pubs))
    names = spark.createDataFrame([(ADA,)], "author string")
    assert rows(K.collaborators_incoming(collabs, names), "author", "num_collab") == [(BO, 2)]
    assert rows(K.collaborators_outgoing(collabs, names), "collaborator", "num_collab") == [(BO, 2), (CY, 1)]
    ranked = K.ranked_collaborators(collabs, "outgoing").where(F.col("author") == DI).orderBy("rank")
    assert [r.collaborator for r in ranked.collect()] == ["", DI, TEAM]


def test_profile_titles(spark):
    df = spark.createDataFrame([(ADA, 2), (TEAM, 1), ("Nobody", 0)], "author string, h long")
    got = [r[0] for r in df.select(profile_title("author", "h")).collect()]
    assert got == [" A.Ada: H-index = 2", "Team__X: H-index = 1", " Could you please check the spelling?"]


def test_quarantine_is_the_complement(golden):
    q = R.quarantine_incomplete(golden)
    assert rows(q) == [(8, ["title"]), (9, ["co_authors"])]
    assert q.count() + R.drop_incomplete(golden).count() == golden.count()


def test_authors_are_credited_without_holding_all_credits(spark):
    copies = [record(1, ["A"], ["B", None], [], "1990"), record(1, ["A"], ["B", None], [], "1990"),
              record(1, ["A", "A"], ["C", ""], [1, 1], "1995"), record(1, ["B"], [], [2], "n.d.")]
    credited = C.author_publications_from(spark.createDataFrame(copies, RECORD_SCHEMA))
    assert rows(credited) == [("A", 1, 2, 1995), ("B", 1, 2, 1990), ("C", 1, 2, 1995)]
    plan = credited._jdf.queryExecution().sparkPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "author#" in line.split("functions=")[0]]


def test_author_lists_are_gathered_for_repeated_records_only(spark):
    copies = [record(1, [ADA], [BO, BO], [1, 1], "2001")] * 3 + [record(1, [ADA], [""], [], "2003"), record(2, [CY], [None], [2], "n.d.")]
    credited = C.author_publications_from(spark.createDataFrame(copies, RECORD_SCHEMA))
    assert rows(credited) == [(ADA, 1, 6, 2003), (BO, 1, 6, 2001), (CY, 2, 1, None)]
    single = credited._jdf.queryExecution().optimizedPlan().children().apply(0)
    assert "collect_set" not in single.toString()
