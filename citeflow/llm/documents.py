"""Running a pandas function over documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_texts(docs: DataFrame, function: Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]], columns: str) -> DataFrame:
    """`function` over frames of doc_id and text; returns doc_id and `columns`.

    In pandas the ids are strings, and they are numbers again in the result:
    one null would turn a frame's integers into floats, which cut long ids.
    """
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(function, f"doc_id string, {columns}")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
