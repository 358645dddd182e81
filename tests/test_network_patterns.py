"""Citation and collaboration patterns against plain Python versions."""

import json
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from citeflow.operators import bursts
from citeflow.operators.citations import h_index
from citeflow.operators.records import drop_incomplete
from citeflow.plans import feed
from citeflow.sources.messages import complete_records


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def records(spark, folder):
    return [r.asDict() for r in drop_incomplete(spark.read.parquet(f"{folder}/publications.parquet")).collect()]


def citations(records):
    cites = defaultdict(set)
    for r in records:
        cites[r["recid"]] |= {c for c in r["references"] if c is not None and c != r["recid"]}
    return {r: c for r, c in cites.items() if c}


def plain_bursts(records):
    per_id, totals = defaultdict(Counter), Counter()
    for r in records:
        year = re.search("[0-9]{4}", r["creation_date"])
        if year and 1961 <= int(year[0]) <= 2015:
            for c in r["references"]:
                if c is not None:
                    per_id[c][int(year[0])] += 1
                    totals[int(year[0])] += 1
    found = []
    for c, own in per_id.items():
        p = sum(own.values()) / sum(totals.values())
        if p >= 0.5:
            continue
        cost = {x: {y: -own[y] * math.log(x) - (totals[y] - own[y]) * math.log(1 - x) for y in range(1961, 2016)} for x in (p, 2 * p)}
        calm, burst = (0.0, 0, ()), (math.inf, 0, ())
        for y in range(1961, 2016):
            to_calm = min(calm, burst, key=lambda s: s[:2])
            to_burst = min((calm[0] + math.log(55), *calm[1:]), burst, key=lambda s: s[:2])
            calm = (to_calm[0] + cost[p][y], to_calm[1], to_calm[2])
            burst = (to_burst[0] + cost[2 * p][y], to_burst[1] + 1, (*to_burst[2], y))
        years = min(calm, burst, key=lambda s: s[:2])[2]
        for y in years:
            if y - 1 not in years:
                end = next(e for e in range(y, 2017) if e + 1 not in years)
                run = range(y, end + 1)
                found.append((c, y, end, sum(own[z] for z in run), round(sum(cost[p][z] - cost[2 * p][z] for z in run), 6)))
    return sorted(found)


def test_no_citations_no_bursts(spark):
    empty = spark.createDataFrame([], "recid long, references array<long>, creation_date string")
    assert bursts.citation_bursts(empty).count() == 0


def neighbours(records):
    around = defaultdict(set)
    for r in records:
        if r["authors"] and r["authors"][0]:
            for c in r["co_authors"]:
                if c:
                    around[r["authors"][0]] |= {c} - {r["authors"][0]}
                    around[c] |= {r["authors"][0]} - {c}
    return around


def plain_cores(around):
    left, core, k = {n: set(v) for n, v in around.items()}, {}, 0
    while left:
        name = min(left, key=lambda n: len(left[n]))
        k = max(k, len(left[name]))
        core[name] = k
        for other in left.pop(name):
            left[other].discard(name)
    return core


def h_of(counts):
    return max((i + 1 for i, c in enumerate(sorted(counts, reverse=True)) if c >= i + 1), default=0)


def test_requests_see_the_records_that_had_arrived(spark, folder):
    messages = spark.read.parquet(f"{folder}/record_messages.parquet")
    kept = sorted(complete_records(messages).select("ts", "recid", "authors", "co_authors", "references").collect(), key=lambda r: r["ts"])
    asked = spark.read.parquet(f"{folder}/lookup_requests.parquet").select("request_id", "ts", "author").collect()
    got = sorted(map(tuple, feed.request_time_h_index(spark, folder).collect()), key=json.dumps)
    cited, own, seen, want = Counter(), defaultdict(set), 0, []
    for request in sorted(asked, key=lambda r: (r["ts"] is None, r["ts"])):
        while seen < len(kept) and request["ts"] is not None and kept[seen]["ts"] <= request["ts"]:
            cited.update(c for c in kept[seen]["references"] if c is not None)
            for name in {*kept[seen]["authors"], *kept[seen]["co_authors"]} - {"", None}:
                own[name].add(kept[seen]["recid"])
            seen += 1
        want.append((request["request_id"], request["author"], h_of([cited[c] for c in own.get(request["author"], ())])))
    assert got == sorted(want, key=json.dumps)
    assert any(h for _, _, h in want)
