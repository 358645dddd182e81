"""Column expressions applied across whole tables.

All are built-in Spark expressions, so they run inside whole-stage codegen;
the only Python helper is the Unicode name normaliser, which Spark lacks.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeflow.schema import RECORD_FIELDS

# The year of a record: the first run of four ASCII digits in its date text.
YEAR_PATTERN = "[0-9]{4}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def publication_year(date_text: Column | str) -> Column:
    """First four consecutive digits as an int, or null when there are none."""
    return F.regexp_extract(_col(date_text), YEAR_PATTERN, 0).try_cast("int")


def merge_authors(authors: Column | str = "authors", co_authors: Column | str = "co_authors") -> Column:
    """Lead authors followed by co-authors; repeats, '' and nulls kept."""
    return F.concat(_col(authors), _col(co_authors))


def append_lead_author(lead: Column | str, co_authors: Column | str = "co_authors") -> Column:
    """Co-authors followed by the one lead author of a simulated record."""
    return F.concat(_col(co_authors), F.array(_col(lead)))


def first_author(authors: Column | str = "authors") -> Column:
    """The first element of the author list, null when the list is empty."""
    return F.get(_col(authors), 0)


def is_named(name: Column | str) -> Column:
    """True for a name that can earn credit: neither null nor ''."""
    c = _col(name)
    return c.isNotNull() & (c != F.lit(""))


def complete(columns: list[str] = RECORD_FIELDS) -> Column:
    """True when none of the record fields is null."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNotNull()
    return cond


def null_fields(columns: list[str] = RECORD_FIELDS) -> Column:
    """Names of the null fields, in table order."""
    return F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull(),
    )


def publication_map_text(pubs: Column | str = "pubs") -> Column:
    """A map of publication id to count, as JSON text such as {"1":4}."""
    return F.to_json(_col(pubs))


def profile_title(author: Column | str, h_index: Column | str) -> Column:
    """The profile heading: name parts swapped at the first comma, then h.

    'Ada, A.' with h 2 gives ' A.Ada: H-index = 2'; a name without a comma is
    kept whole; h = 0 gives a hint to check the spelling.
    """
    name = _col(author)
    h = _col(h_index)
    parts = F.split(name, ",", -1)
    swapped = F.when(F.size(parts) >= 2, F.concat(F.get(parts, 1), F.get(parts, 0))).otherwise(name)
    return F.when(
        (h == 0) | name.isNull(), F.lit(" Could you please check the spelling?")
    ).otherwise(F.concat(swapped, F.lit(": H-index = "), h.cast("string")))


def _normaliser(casefold: bool, squash: bool):
    """A Series-to-Series name normaliser, built as a closure so Spark ships it
    to Python workers by value."""

    def normalise(s: pd.Series) -> pd.Series:
        def one(v):
            if v is None:
                return None
            text = unicodedata.normalize("NFC", v)
            text = unicodedata.normalize("NFC", text.casefold()) if casefold else text.lower()  # folding can take letters apart
            return " ".join(text.split()) if squash else text.strip()

        return s.map(one)

    return normalise


# Spark has no Unicode normalisation; these two small Arrow-batched helpers
# give the normal forms name matching needs.
name_key = F.pandas_udf(_normaliser(casefold=True, squash=True), T.StringType())
name_key.__doc__ = "NFC, full case folding, NFC again, trimmed, inner white space runs squashed to one space."

spelling_key = F.pandas_udf(_normaliser(casefold=False, squash=False), T.StringType())
spelling_key.__doc__ = "NFC, lower case, trimmed."
