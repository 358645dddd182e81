"""Approximate aggregates for the largest corpora, in bounded memory.

Each keeps a fixed-size summary per group, merged partially before any
shuffle: theta and HyperLogLog sketches for distinct counts, a quantile
summary for percentiles, and mergeable Misra-Gries counters for the most
cited ids.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeflow.operators.ranking import top_n
from citeflow.session import durable

# Theta sketch size: exact below 2^12 distinct values, about 1.6% error above.
THETA_LG_ENTRIES = 12
# For a few large groups: about 0.4% error.
FINE_THETA_LG_ENTRIES = 16
# Rank error of percentile summaries, as a fraction of the population.
PERCENTILE_ACCURACY = 10_000
DEFAULT_PERCENTILES = (0.5, 0.9, 0.99, 0.999)
# Counters per Misra-Gries summary: counts are within total / (m + 1).
HEAVY_HITTER_COUNTERS = 20_000


def theta_distinct_per_group(df: DataFrame, group: str, value: str, out: str,
                             lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Distinct values per group by theta sketch: exact while a group has
    fewer than 2^lg_entries values.  The sketch skips empty strings, so values
    get a prefix."""
    marked = F.concat(F.lit("="), F.col(value))
    return df.groupBy(group).agg(
        F.round(F.theta_sketch_estimate(F.theta_sketch_agg(marked, lg_entries))).cast("long").alias(out)
    )


def approx_percentiles(df: DataFrame, value: str, percentiles: Sequence[float] = DEFAULT_PERCENTILES,
                       accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """(percentile, value): population values at the chosen percentiles, never interpolated."""
    ps = [float(p) for p in percentiles]
    row = df.agg(F.percentile_approx(value, ps, accuracy).alias("vals"))
    return row.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("percentile"), F.col("vals").alias("v"))).alias("z")
    ).select(F.col("z.percentile").alias("percentile"), F.col("z.v").cast("long").alias(value))


def _summaries(m: int):
    """Per-partition Misra-Gries summaries, built as a closure so Spark ships
    it to Python workers by value."""

    def prune(counts: pd.Series) -> tuple[pd.Series, int]:
        if len(counts) <= m:
            return counts, 0
        cut = int(counts.nlargest(m + 1).iloc[-1])
        kept = counts - cut
        return kept[kept > 0], cut

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        slack = 0
        for batch in batches:
            counts = counts.add(batch["item"].value_counts(), fill_value=0).astype("int64")
            counts, cut = prune(counts)
            slack += cut
        yield pd.DataFrame({"item": counts.index.astype("int64"), "count": counts.values.astype("int64"),
                            "slack": pd.Series([0] * len(counts), dtype="int64")})
        yield pd.DataFrame({"item": pd.Series([None], dtype="Int64"), "count": [0], "slack": [slack]})

    return summarise


def heavy_hitters(items: DataFrame, column: str, n: int = 100, counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """(rank, item, est_count) for the n largest estimated counts.

    Each partition keeps a Misra-Gries summary of at most `counters`
    counters, which undercounts an item by at most what it subtracted (its
    slack).  Summaries are added per item, a shuffle of at most
    counters x partitions rows; adding the total slack back makes every
    estimate an overestimate by at most total / (counters + 1).  An item
    missing from every summary has at most that many occurrences, so the
    true leaders cannot be missed.
    """
    schema = T.StructType([
        T.StructField("item", T.LongType()), T.StructField("count", T.LongType()), T.StructField("slack", T.LongType())
    ])
    local = items.select(F.col(column).alias("item")).where(F.col("item").isNotNull()).mapInPandas(
        _summaries(counters), schema
    )
    local = durable(local)
    slack = local.agg(F.coalesce(F.sum("slack"), F.lit(0))).first()[0]
    est = (
        local.where(F.col("item").isNotNull())
        .groupBy("item")
        .agg((F.sum("count") + F.lit(slack)).cast("long").alias("est_count"))
    )
    return top_n(est, n, [F.desc("est_count"), F.asc("item")]).select("rank", "item", "est_count")
