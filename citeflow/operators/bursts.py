"""Years in which a publication was cited unusually often.

A two-state model (Kleinberg 2002): in a calm year a publication draws its
usual share of all citations, in a bursting one twice that.  Starting a burst
costs something, so single odd years don't count.  The cheapest course of
states over all years is found by dynamic programming, for many publications
at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.functions.scalar import publication_year

FIRST_YEAR, LAST_YEAR = 1961, 2015


def cheapest_states(calm: np.ndarray, bursting: np.ndarray, start_cost: float) -> np.ndarray:
    """Whether each year (column) is bursting, for the cheapest course of each row; of equal ones, that with the fewest bursting years."""
    n, years = calm.shape
    # Cost so far and bursting years so far, when the latest year is calm or bursting.
    cost = np.stack([np.zeros(n), np.full(n, np.inf)])
    length = np.zeros((2, n), dtype=np.int64)
    from_burst = np.zeros((years, 2, n), dtype=bool)
    for year in range(years):
        entered = np.stack([cost, cost + np.array([[start_cost], [0.0]])])  # [next state, latest state]
        better = (entered[:, 1] < entered[:, 0]) | ((entered[:, 1] == entered[:, 0]) & (length[1] < length[0]))
        from_burst[year] = better
        length = np.where(better, length[1], length[0]) + np.array([[0], [1]])
        cost = np.where(better, entered[:, 1], entered[:, 0]) + np.stack([calm[:, year], bursting[:, year]])
    state = (cost[1] < cost[0]) | ((cost[1] == cost[0]) & (length[1] < length[0]))
    states = np.zeros((n, years), dtype=bool)
    for year in reversed(range(years)):
        states[:, year] = state
        state = np.where(state, from_burst[year, 1], from_burst[year, 0])
    return states


def bursts_of(cited: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> pd.DataFrame:
    """Bursts of publications, given their citations per year (one row each) and all citations per year."""
    share = counts.sum(axis=1, keepdims=True) / totals.sum()
    fits = share[:, 0] < 0.5  # with half of all citations, there is no double share
    cited, counts, share = cited[fits], counts[fits], share[fits]
    calm = -counts * np.log(share) - (totals - counts) * np.log1p(-share)
    bursting = -counts * np.log(2 * share) - (totals - counts) * np.log1p(-2 * share)
    states = cheapest_states(calm, bursting, np.log(len(totals)))
    edges = np.diff(np.pad(states, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    rows, first = np.nonzero(edges == 1)
    end = np.nonzero(edges == -1)[1]
    within = [slice(a, b) for a, b in zip(first, end, strict=True)]
    return pd.DataFrame(
        {
            "cited_id": cited[rows],
            "start_year": FIRST_YEAR + first,
            "end_year": FIRST_YEAR + end - 1,
            "n_citations": np.array([counts[row, years].sum() for row, years in zip(rows, within, strict=True)], dtype=np.int64),
            "strength": np.array([(calm - bursting)[row, years].sum() for row, years in zip(rows, within, strict=True)], dtype=float),
        }
    )


def citation_bursts(pubs: DataFrame) -> DataFrame:
    """One row per burst: cited_id, start_year, end_year, n_citations in it, and its strength.

    Only records dated FIRST_YEAR to LAST_YEAR count.  `strength` says by how
    much bursting explains the burst's citations better than calm.
    """
    dated = pubs.select("references", publication_year("creation_date").alias("year")).where(F.col("year").between(FIRST_YEAR, LAST_YEAR))
    yearly = dated.select(F.explode("references").alias("cited_id"), "year").where("cited_id is not null").groupBy("cited_id", "year").agg(F.count(F.lit(1)).alias("n"))
    totals = np.zeros(LAST_YEAR - FIRST_YEAR + 1, dtype=np.int64)
    for row in yearly.groupBy("year").agg(F.sum("n").alias("n")).collect():  # one row per year
        totals[row["year"] - FIRST_YEAR] = row["n"]
    histories = yearly.groupBy("cited_id").agg(F.collect_list("year").alias("years"), F.collect_list("n").alias("counts"))  # at most one entry per year

    def find(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts = np.zeros((len(frame), len(totals)), dtype=np.int64)
            owner = np.repeat(np.arange(len(frame)), frame["years"].map(len))
            if len(frame):
                counts[owner, np.concatenate(frame["years"].tolist()) - FIRST_YEAR] = np.concatenate(frame["counts"].tolist())
                yield bursts_of(frame["cited_id"].to_numpy(), counts, totals)

    return histories.mapInPandas(find, "cited_id long, start_year int, end_year int, n_citations long, strength double")
