"""Importance resampling against a plain computation."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from citeflow.llm.resampling import Features, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def features(text, longest_run):
    words = WORD.findall(lowered(text))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]


def expected(rows, target, percent, least_words, longest_run, buckets, seed):
    def bucket(feature):
        return crc32(feature.encode()) % buckets

    own = [(doc_id, *features(text, longest_run)) for doc_id, text in rows]
    s, t = Counter(), Counter()
    for _, _, found in own:
        s.update(map(bucket, found))
    for text in target:
        t.update(map(bucket, features(text, longest_run)[1]))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in range(buckets)]
    result = []
    for doc_id, n_words, found in own:
        weight = sum(gain[bucket(f)] for f in found)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        result.append((doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    eligible = sorted((r for r in result if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(eligible[: percent * len(eligible) // 100])}
    return sorted((doc_id, n, weight, score, rank.get(doc_id)) for doc_id, _, n, weight, score in result)


def test_equals_a_plain_computation(spark):
    texts = [None, "", "...", "One", "É é İx 日本 日本", "a\x00b~c_d", "Tie tie TIE"] + [f"word{i % 7} and w{i} the end{i % 3}, " * (i % 9) for i in range(200)]
    rows = list(enumerate(texts))
    target = ["the end0 word1", None, "AND the w5"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as score", "2 as rank").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest_run, buckets in ((1, 10_000), (3, 100), (2, 70_000)):
        got = resample(docs, wanted, 30, 8, longest_run, buckets, 7)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert sorted(map(tuple, got.collect())) == expected(rows, target, 30, 8, longest_run, buckets, 7)
    drawn = [r["rank"] for r in resample(docs, wanted, 30, 8).collect() if r["rank"]]
    assert sorted(drawn) == list(range(1, len(drawn) + 1)) and drawn


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "same text " * 20), (1, "same text " * 20), (None, "no id " * 20)], "doc_id long, text string")
    assert sorted(r["rank"] for r in resample(docs, docs, 100).collect()) == [1, 2, 3]
    empty = docs.limit(0)
    assert resample(empty, docs).count() == 0
    assert resample(docs, empty).count() == 3


def test_a_run_is_its_words_joined_by_blanks():
    count, found = Features(2, 1 << 20).of("The, end.\nNow")
    assert count == 3 and len(found) == 4 * 5
