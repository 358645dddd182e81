"""Laws of the h-index and of ranking, and the name matcher's guarantees."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citeflow import session
from citeflow.operators import citations as C
from citeflow.operators import names as N
from citeflow.operators import timeline
from citeflow.operators.ranking import rank_within
from citeflow.plans import people
from tests.conftest import rows


def brute_h(counts):
    ordered = sorted(counts, reverse=True)
    return max([i + 1 for i, c in enumerate(ordered) if c >= i + 1], default=0)


author_pubs = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 30), st.integers(1, 12)),
    min_size=1, max_size=40, unique_by=lambda t: (t[0], t[1]),
)


@settings(max_examples=15, deadline=None)
@given(author_pubs)
def test_h_index_equals_definition(spark, data):
    df = spark.createDataFrame(data, "author string, cited_id long, num_cited long")
    got = dict(rows(C.h_index(df)))
    by_author = {}
    for a, _, n in data:
        by_author.setdefault(a, []).append(n)
    assert got == {a: brute_h(ns) for a, ns in by_author.items()}
    for a, ns in by_author.items():
        assert got[a] <= min(len(ns), max(ns))


@settings(max_examples=10, deadline=None)
@given(author_pubs, st.integers(0, 3))
def test_a_new_citation_never_lowers_h(spark, data, which):
    a, cid, n = data[which % len(data)]
    bumped = [(x, c, m + 1 if (x, c) == (a, cid) else m) for x, c, m in data]
    before = dict(rows(C.h_index(spark.createDataFrame(data, "author string, cited_id long, num_cited long"))))
    after = dict(rows(C.h_index(spark.createDataFrame(bumped, "author string, cited_id long, num_cited long"))))
    assert all(after[k] >= v for k, v in before.items())


def test_ranks_do_not_depend_on_partitioning(spark):
    # Made-up skewed input: one group holds most rows.
    data = [("hot", i, i % 7) for i in range(500)] + [(f"g{i % 9}", i, i % 3) for i in range(60)]
    df = spark.createDataFrame(data, "g string, id long, w long")
    order = [F.desc("w"), F.asc("id")]
    want = None
    for parts in (1, 3, 11):
        got = rows(rank_within(df.repartition(parts), ["g"], order), "g", "id", "rank")
        want = want or got
        assert got == want
    hot = sorted((r for r in data if r[0] == "hot"), key=lambda r: (-r[2], r[1]))
    got_hot = {i: k for g, i, k in want if g == "hot"}
    assert [got_hot[r[1]] for r in hot] == list(range(1, 501))
    over_all = dict(rows(rank_within(df.withColumn("key", F.concat_ws(":", "g", "id")), [], [F.desc("w"), F.asc("id"), F.asc("g")]), "key", "rank"))
    assert over_all == {f"{g}:{i}": n + 1 for n, (g, i, _) in enumerate(sorted(data, key=lambda r: (-r[2], r[1], r[0])))}


def test_matcher_is_symmetric_and_accurate(spark):
    from tests.conftest import data_root

    folder = f"{data_root()}/sf0.01"
    path, held_out_accuracy = people.fit_matcher(spark, folder)
    assert held_out_accuracy >= 0.85
    labels = spark.read.parquet(f"{folder}/name_pair_labels.parquet")
    model = people.load_matcher(path)
    forward = dict(rows(N.score_pairs(model, labels), "pair_id", "score"))
    swapped = labels.select("pair_id", F.col("name_b").alias("name_a"), F.col("name_a").alias("name_b"), "same_author")
    backward = dict(rows(N.score_pairs(model, swapped), "pair_id", "score"))
    assert all(abs(forward[k] - backward[k]) < 1e-6 for k in forward)
    again = dict(rows(N.score_pairs(people.load_matcher(people.fit_matcher(spark, folder)[0]), labels), "pair_id", "score"))
    assert all(abs(forward[k] - again[k]) < 1e-9 for k in forward)


def test_clusters_cover_every_spelling_once_and_merging_never_lowers_h(spark):
    from tests.conftest import data_root
    from citeflow.operators.records import drop_incomplete

    folder = f"{data_root()}/sf0.001"
    model = people.load_matcher(people.fit_matcher(spark, folder)[0])
    pubs = drop_incomplete(spark.read.parquet(f"{folder}/publications.parquet"))
    names = people.corpus_names(pubs)
    clusters = N.cluster_names(names, model)
    got = rows(clusters, "name", "cluster")
    assert sorted(n for n, _ in got) == sorted(r.name for r in names.collect())
    heads = {c for _, c in got}
    assert all((h, h) in set(got) for h in heads)
    author_pubs = C.author_publications_from(pubs)
    single = dict(rows(C.h_index(author_pubs)))
    merged = {p: h for p, h, _ in rows(N.merged_h_index(author_pubs, clusters))}
    for name, cluster in got:
        if name in single:
            assert merged[cluster] >= single[name]


def test_a_short_name_joins_one_person_only(spark):
    """Made-up spellings: 'Lee, J.' may be Jane or John, and joins the one who is named more often."""
    from tests.conftest import data_root

    model = people.load_matcher(people.fit_matcher(spark, f"{data_root()}/sf0.01")[0])
    names = [("Lee, Jane", 9), ("Lee, J.", 20), ("Lee, John", 4), ("LEE, JANE", 1), ("Jane Lee", 2), ("Kim, J.", 1), ("Lee", 1), ("", 1)]
    found = dict(rows(N.cluster_names(spark.createDataFrame(names, "name string, n long"), model), "name", "cluster"))
    assert len(found) == len(names)
    assert found["Lee, J."] == found["Lee, Jane"] == found["LEE, JANE"] == found["Jane Lee"] == "Lee, J."
    assert found["Lee, John"] == "Lee, John" and found["Kim, J."] == "Kim, J."


def test_author_figures_need_no_table_of_authors_beside_the_sorted_histogram(spark, capsys):
    C.author_stats(spark.createDataFrame([("Ada, A.", 1, 3)], "author string, cited_id long, num_cited long")).explain()
    plan = capsys.readouterr().out  # the last step comes first
    assert "Aggregate" not in plan[: plan.rindex("Window")]


def test_timeline_takes_more_tasks_for_more_rows(spark, monkeypatch, capsys):
    monkeypatch.setattr(timeline, "LEVELS_PER_TASK", 3)
    credited = spark.createDataFrame([("Ada, A.", c, 0) for c in (1, 2, 3)], "author string, cited_id long, first_year int")
    running = spark.createDataFrame([(c, 1990 + c, 3, 3) for c in (1, 2, 3)], "cited_id long, year int, n long, upto long")
    steps = timeline.h_index_steps(credited, running)
    assert sorted(map(tuple, steps.collect())) == [("Ada, A.", 1991, 1), ("Ada, A.", 1992, 2), ("Ada, A.", 1993, 3)]
    steps.explain()
    assert re.search(r"hashpartitioning\(author#\d+, k#\d+L?, 4\), REPARTITION_BY_NUM", capsys.readouterr().out)


def test_timeline_follows_its_definition_and_moves_levels_together(spark, capsys):
    """Made-up records: repeated ids and references, blank names, a record without a year, and h-indexes up to 8."""
    names = ["Ada, A.", "Bo, B.", "", None]
    pubs = [(i % 14, [names[0]], [names[i % 4], names[i % 3]], [r for r in range(12) if (i + r) % 4] + [None, i % 5], f"{1990 + i % 9}" if i % 11 else "n.d.") for i in range(40)]
    df = spark.createDataFrame(pubs, "recid long, authors array<string>, co_authors array<string>, references array<long>, creation_date string")
    dated = [(recid, {*lead, *others} - {"", None}, references, int(date)) for recid, lead, others, references, date in pubs if date != "n.d."]
    wanted, before = [], {}
    for until in range(1990, 1999):
        known = [r for r in dated if r[3] <= until]
        for name in names[:2]:
            h = brute_h([sum(r[2].count(c) for r in known) for c in {r[0] for r in known if name in r[1]}])
            if h != before.get(name, 0):
                wanted.append((name, until, h))
            before[name] = h
    assert max(before.values()) > 2 * timeline.LEVELS_PER_ROW - 1
    steps = timeline.h_index_timeline(df)
    assert rows(steps, "author", "year", "h_index") == sorted(wanted)
    steps.explain()
    plan = capsys.readouterr().out  # the last step comes first
    assert "posexplode(years" in plan[: plan.index("REPARTITION_BY_NUM")]


@pytest.fixture
def few_rows_per_task(monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1)


def test_author_figures_take_more_tasks_for_more_rows(spark, few_rows_per_task, capsys):
    """Made-up records: three of them are cited and credit two names each."""
    pubs = spark.createDataFrame(
        [(r, ["Ada, A."], ["Bo, B."], [1, 2, 3], "1999") for r in (1, 2, 3, 4)],
        "recid long, authors array<string>, co_authors array<string>, references array<long>, creation_date string",
    )
    credited, n_rows = C.sized_author_publications(pubs)
    assert n_rows == credited.count() == 6
    h = C.h_index(credited, n_rows=n_rows)
    assert dict(rows(h)) == {"Ada, A.": 3, "Bo, B.": 3}
    h.explain()
    plan = capsys.readouterr().out
    for keys in (r"cited_id#\d+L", r"author#\d+, k#\d+L", r"author#\d+"):
        assert re.search(rf"hashpartitioning\({keys}, 7\), REPARTITION_BY_NUM", plan)


def test_citations_through_years_take_more_tasks_for_more_references(spark, few_rows_per_task):
    dated = spark.createDataFrame([([1, 1, None, 2], 1990), ([1, 2], 1991), ([], 1992)], "references array<long>, year int")
    running = timeline.citations_through_years(dated)
    assert sorted(map(tuple, running.collect())) == [(1, 1990, 2, 2), (1, 1991, 1, 3), (2, 1990, 1, 1), (2, 1991, 1, 2)]
    assert running.rdd.getNumPartitions() == 7
