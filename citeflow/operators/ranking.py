"""Exact ranking that stays balanced when one group is huge.

A plain `row_number()` over `Window.partitionBy(group)` sends every row of a
group to one task.  When one author holds a third of all rows, that task
holds a third of the data.  Here rows are range-partitioned on the group and
sort keys together, so groups of any size are spread over slices in order.
Each row knows its position in its slice, and a small table with one row per
slice of each group says where the group begins there and how many of its rows
lie in earlier slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeflow.session import durable

#: `monotonically_increasing_id` has the partition above these bits and the row's position below.
_POSITION_BITS = 33


def _sliced(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The rows sorted by group and `order`, with their `_slice` and their position `_pos` in it."""
    row = F.col("_row")
    placed = df.orderBy(*group_cols, *order).withColumn("_row", F.monotonically_increasing_id())
    # Written once, so that both uses see the same slice of every row.
    return durable(
        placed.withColumn("_slice", F.shiftright(row, _POSITION_BITS)).withColumn("_pos", row.bitwiseAND((1 << _POSITION_BITS) - 1)).drop("_row")
    )


def rank_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add `rank_col`, 1..n within each group in `order`, with no gaps; without group columns, over all rows.

    `order` must be a total order within each group (add a unique tie-break
    key), so the ranks do not depend on partitioning.  Group columns must
    not be null.
    """
    keys = [*group_cols, "_slice"]
    sliced = _sliced(df, group_cols, order)
    parts = sliced.groupBy(*keys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*(group_cols or [F.lit(0)])).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(*keys, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return sliced.join(offsets, keys).select(*df.columns, (F.col("_pos") + F.col("_offset")).cast("long").alias(rank_col))


def max_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Add `out_col`: the largest `value_col` among earlier rows of the group.

    Null for the first row of a group.  Balanced like `rank_within`: each
    slice scans its own rows, and the maxima of earlier slices of the same
    group come from a small per-slice table.
    """
    sliced = _sliced(df, group_cols, order)
    inside = Window.partitionBy(*group_cols, "_slice").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.max(value_col).over(inside))
    per_slice = sliced.groupBy(*group_cols, "_slice").agg(F.max(value_col).alias("_m"))
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(*group_cols, "_slice", F.max("_m").over(earlier).alias("_prior"))
    return local.join(offsets, [*group_cols, "_slice"]).select(*df.columns, F.greatest("_local", "_prior").alias(out_col))


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first `n` rows in `order`, numbered 1..n.

    Each partition keeps its own best `n` before the merge, so only
    n x partitions rows meet in the final step.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))
