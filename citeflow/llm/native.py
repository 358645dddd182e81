"""Column helpers for text work that stays in Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements summed together on the way to running sums.
_BLOCK = 64


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, also where `use` needs it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def running_sums(values: Column, levels: int = 3) -> Column:
    """The sums of an integer array's first 1, 2, ... elements.

    Whole blocks are summed first, and blocks of blocks before them, so the
    work per element stays the same up to _BLOCK ** levels elements.
    """

    def within(values: Column, start: Column | int, i: Column) -> Column:
        return total(F.slice(values, start + F.lit(1), i - start + 1))

    def by_block(values: Column) -> Column:
        last = F.floor((F.size(values) - 1) / _BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda b: total(F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK))))

        def add(done: Column) -> Column:
            def sum_to(_, i: Column) -> Column:
                block = F.floor(i / _BLOCK).cast("int")
                return F.coalesce(F.get(done, block - 1), F.lit(0)) + within(values, block * _BLOCK, i)

            return F.transform(values, sum_to)

        return let(running_sums(blocks, levels - 1), add)

    if levels == 1:
        return let(values, lambda v: F.transform(v, lambda _, i: within(v, F.lit(0), i)))
    return let(values, lambda v: F.when(F.size(v) > 0, by_block(v)).otherwise(F.slice(v, 1, 0)))


def replace_matches(text: Column, pattern: str, written: Callable[[Column], Column], group: int = 0) -> Column:
    """The text with `written(match)` in place of every match, where `match` has the whole `text` and its group as `token`."""

    def replaced(text: Column) -> Column:
        whole, tokens = (F.regexp_extract_all(text, F.lit(pattern), F.lit(n)) for n in (0, group))
        found = F.transform(F.arrays_zip(whole.alias("text"), tokens.alias("token")), written)
        # The text after the last match has none beside it.
        return F.array_join(F.zip_with(F.split(text, pattern, -1), found, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")

    return let(text, lambda text: F.when(text.rlike(pattern), replaced(text)).otherwise(text))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All leftmost non-overlapping matches as (start, end, token), in code points with exclusive ends.

    `token` is the match's group `group`.  No match, no rows; a null text gives null.
    """
    none = F.expr("cast(array() as array<struct<start:int,end:int,token:string>>)")

    def spans(lengths: Column) -> Column:
        gaps = F.slice(F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap)), F.lit(1), F.size(lengths))
        ends = running_sums(F.zip_with(gaps, lengths, lambda gap, length: gap + length))
        starts = F.zip_with(ends, lengths, lambda end, length: end - length)
        tokens = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        return F.transform(
            F.arrays_zip(starts.alias("start"), ends.alias("end"), tokens.alias("token")),
            lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["token"].alias("token")),
        )

    lengths = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda token: F.length(token))
    return F.when(text.rlike(pattern), let(lengths, spans)).otherwise(F.when(text.isNotNull(), none))
