"""Generated publication records for scale runs.

Records get consecutive ids; every random draw is a hash of (seed, record
id, field, position), so the same arguments give the same rows at any
partition count, and generation needs no shuffle: each task makes its own
id range.  Shapes follow the simulated feed:

- one lead author drawn from a pool of `n_authors` numeric names;
- 1-50 co-author draws from the pool, repeats removed, never the lead author;
- 1-30 references drawn from the earlier ids 1 .. recid - 1, repeats removed;
- a year from 1961 to 2015 as the date text;
- a title of 1-50 lower-case letters;
- no citations, abstract or keywords (empty, not null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIRST_YEAR, LAST_YEAR = 1961, 2015
MAX_CO_AUTHORS, MAX_REFERENCES, MAX_TITLE_LETTERS = 50, 30, 50


def _draw(seed: int, field: str, position: Column | int, modulus: Column | int) -> Column:
    """A value in [0, modulus) fixed by (seed, recid, field, position)."""
    pos = position if isinstance(position, Column) else F.lit(position)
    mod = modulus if isinstance(modulus, Column) else F.lit(modulus)
    return F.pmod(F.xxhash64(F.lit(seed), F.col("recid"), F.lit(field), pos), mod.cast("long"))


def synthesize_publications(
    spark: SparkSession, first_id: int, n: int, n_authors: int, seed: int = 0, partitions: int | None = None,
    hot_author_share: float = 0.0,
) -> DataFrame:
    """`n` complete records with ids first_id .. first_id + n - 1 (first_id >= 2).

    With `hot_author_share` > 0, that share of the records is led by the one
    author "0", to test how the jobs behave when one key dominates.
    """
    if first_id < 2:
        raise ValueError("first_id must be at least 2, so every record has an earlier id to cite")
    ids = spark.range(first_id, first_id + n, numPartitions=partitions).select(F.col("id").alias("recid"))
    hot = _draw(seed, "hot", 0, 1_000_000) < int(hot_author_share * 1_000_000)
    lead = F.when(hot, F.lit("0")).otherwise(_draw(seed, "lead", 0, n_authors).cast("string"))
    co_draws = F.transform(
        F.sequence(F.lit(1), _draw(seed, "n_co", 0, MAX_CO_AUTHORS) + 1),
        lambda i: _draw(seed, "co", i, n_authors).cast("string"),
    )
    ref_draws = F.transform(
        F.sequence(F.lit(1), _draw(seed, "n_ref", 0, MAX_REFERENCES) + 1),
        lambda i: _draw(seed, "ref", i, F.col("recid") - 1) + 1,
    )
    letters = F.transform(
        F.sequence(F.lit(1), _draw(seed, "n_title", 0, MAX_TITLE_LETTERS) + 1),
        lambda i: F.char(_draw(seed, "title", i, 26) + 97),
    )
    year = (_draw(seed, "year", 0, LAST_YEAR - FIRST_YEAR + 1) + FIRST_YEAR).cast("string")
    return ids.select(
        "recid",
        F.concat_ws("", letters).alias("title"),
        F.array(lead).alias("authors"),
        F.array_remove(F.array_distinct(co_draws), lead).alias("co_authors"),
        F.array_distinct(ref_draws).alias("references"),
        F.array().cast("array<bigint>").alias("citations"),
        year.alias("creation_date"),
        F.lit("").alias("abstract"),
        F.array().cast("array<string>").alias("free_keywords"),
        F.array().cast("array<string>").alias("standardized_keywords"),
    )
