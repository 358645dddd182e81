"""Graph analytics against straightforward Python versions on a small corpus."""

import numpy as np
import pytest

from citeflow.operators import graph as G
from citeflow.operators.collaboration import collaboration_pairs
from citeflow.operators.records import drop_incomplete
from citeflow.session import durable


@pytest.fixture(scope="module")
def pubs(spark, small_dir):
    return drop_incomplete(spark.read.parquet(f"{small_dir}/publications.parquet"))


@pytest.fixture(scope="module")
def local(pubs):
    return [r.asDict() for r in pubs.collect()]


def _edges(local):
    pairs = []
    for r in local:
        if r["authors"]:
            a = r["authors"][0]
            for c in r["co_authors"]:
                if a and c:
                    pairs.append((a, c))
    return pairs


def assert_reach_bounds(got, want):
    """Exact up to the exact-set limit; otherwise within 5% for 95% of rows and 15% for all."""
    for k, v in want.items():
        if v <= G.REACH_EXACT_LIMIT:
            assert got[k] == v
    large = [k for k, v in want.items() if v > G.REACH_EXACT_LIMIT]
    assert sum(abs(got[k] - want[k]) <= 0.05 * want[k] for k in large) >= 0.95 * len(large)
    assert all(abs(got[k] - want[k]) <= 0.15 * want[k] for k in large)


def test_reach_estimates_long_chains(spark):
    # A made-up chain 1 <- 2 <- ... <- 150 with a back edge 149 -> 150 closing a cycle at its end.
    n = 150
    pairs = [(i, i - 1) for i in range(2, n + 1)] + [(n - 1, n)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    recids = spark.createDataFrame([(i,) for i in range(1, n + 1)], "recid long")
    got = {r.recid: r.reach for r in G.reach_estimates(recids, edges).collect()}
    want = {i: i - 1 for i in range(1, n - 1)}
    want[n - 1] = n - 1  # reaches n and, through it, itself and everything below
    want[n] = n - 1
    assert_reach_bounds(got, want)


def test_reach_handles_cycles(spark):
    # A made-up three-record cycle plus a tail: 1 -> 2 -> 3 -> 1, 3 -> 4.
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "src long, dst long")
    recids = spark.createDataFrame([(1,), (2,), (3,), (5,)], "recid long")
    got = {r.recid: r.reach for r in G.reach_estimates(recids, edges).collect()}
    assert got == {1: 3, 2: 3, 3: 3, 5: 0}


def test_pairs_drop_blank_sides(spark, golden):
    nodes, _ = G.undirected_edges(collaboration_pairs(drop_incomplete(golden)))
    assert "" not in {r.name for r in nodes.collect()}


def test_rows_written_with_their_partitioning_are_not_moved_again(spark, capsys):
    kept = durable(spark.range(100).repartition(4, "id"), keep_partitioning=True)
    kept.groupBy("id").count().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
