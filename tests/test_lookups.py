"""Bulk lookups against per-request Python answers."""

import json
import random
import unicodedata

import pytest


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def table(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def test_names_that_case_folding_takes_apart_still_match(spark):
    """Made-up names whose folded letters carry their accents separately."""
    from citeflow.functions.scalar import name_key

    keys = spark.createDataFrame([("\u01f0\u0323",), ("J\u0323\u030c",)], "name string").select(name_key("name").alias("key")).distinct()
    assert keys.count() == 1
