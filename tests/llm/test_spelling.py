"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from citeflow.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = max(a, b, key=len), min(a, b, key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts, least_letters, least_count):
    counts = Counter()
    for text in texts:
        counts.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) if len(w) >= least_letters)
    words = {w: n for w, n in counts.items() if n >= least_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items())


def grouped(spark, texts, **options):
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    found = spelling.group_spelling_variants(docs, **options)
    assert found.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    return sorted(map(tuple, found.collect()), key=lambda r: r[0])


def test_equals_a_comparison_of_all_pairs(spark):
    draw = random.Random(11)
    for letters, low, high in (("ab", 1, 9), ("abcÉ", 5, 8), ("ab", 12, 40)):
        words = ["".join(draw.choice(letters) for _ in range(draw.randint(low, high))) for _ in range(60)]
        for word in list(words):
            at = draw.randint(0, len(word))
            words += [word[:at] + word[at + 1 :], word[:at] + draw.choice(letters) + word[at:]]
        texts = [None, "", "... 12"] + [" ".join([w.upper() if len(w) % 2 else w] * draw.choice([1, 2, 30, 400])) for w in words]
        for least in (1, 7):
            assert grouped(spark, texts, least_letters=least) == expected(texts, least, 2)


def test_groups_reach_over_frames_and_comparisons_are_split(spark, monkeypatch):
    """Many words that meet in one group, in frames of a few rows."""
    words = [f"common{a}{b}{c}" for a in "abcdefg" for b in "abcdefg" for c in "abcdefg"]
    text = " ".join(words * 2)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        assert all(row[2] == 18 for row in grouped(spark, [text]))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    frame = spelling.pd.DataFrame({"around": ["common|"] * len(words), "part": [w[6:] for w in words], "n": 1})
    whole = spelling.near_words(frame)
    monkeypatch.setattr(spelling, "RANGES_AT_ONCE", 50)
    assert spelling.near_words(frame).equals(whole)


def test_very_long_words_and_empty_tables(spark):
    long = "lettersa" * 2000
    found = grouped(spark, [f"{long} {long} {long[1:]} {long[1:]}", "single"])
    assert [(row[1], row[2]) for row in found] == [(2, 1), (2, 1)]
    assert grouped(spark, []) == []
