"""Repeated lines against a brute-force search, and what the randomness tests find; all texts and keys are made up."""

import random
import time

import pytest
from pyspark.sql import functions as F

from citeflow.llm import secret_scan
from citeflow.llm.repeated_lines import LEAST_LINES, find_repeated_lines

ENCODINGS = {
    "upper-case hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower-case letters and digits": "abcdefghijklmnopqrstuvwxyz0123456789",
    "letters and digits": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
}
ORDINARY = [
    "internationalization", "counterrevolutionaries", "CamelCaseIdentifierNames", "AbstractFactoryBeanProvider", "snake_case_variable_name", "ELECTROENCEPHALOGRAPHICALLY",
    "usr/local/share/documentation", "2024-01-18-2024-02-19", "0000-0000-0000-0000-0000", "well-known-and-much-loved-songs", "Donaudampfschifffahrtsgesellschaft",
    "------------------------", "zzzzzzzzzzzzzzzzzzzzzzzzzz", "chapter_01_section_02_page_03", "MAXIMUM_NUMBER_OF_ATTEMPTS",
]


def plain_repeats(texts, least):
    seen, deleted = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = [(n, line.strip(" ")) for n, line in enumerate(text.split("\n")) if line.strip(" ")]
        own = set()
        for i in range(len(lines) - least + 1):
            run = tuple(line for _, line in lines[i : i + least])
            if run in seen:
                own |= {n for n, _ in lines[i : i + least]}
            seen.add(run)
        deleted[doc_id] = sorted(own)
    return deleted


@pytest.mark.parametrize("least", [LEAST_LINES, 2])
def test_all_repeated_runs_are_found(spark, least):
    draw = random.Random(8)
    texts = {}
    for i in range(300):
        lines = [draw.choice(["a", "b", " c ", "", f"line {draw.randint(0, 40)}", f"own {i}"]) for _ in range(draw.randint(0, 30))]
        texts[i] = "\n".join(lines)
    found = find_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4), least).collect()
    assert {r["doc_id"]: r["deleted_lines"] for r in found} == plain_repeats(texts, least)
    assert all(r["n_deleted"] == len(r["deleted_lines"]) for r in found)


def seconds(df):
    start = time.perf_counter()
    df.write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start


def test_a_text_of_equal_lines_takes_time_in_proportion(spark):
    docs = spark.createDataFrame([(1, "the same line\n" * 100_000)], "doc_id long, text string")
    assert seconds(find_repeated_lines(docs)) < 20
    assert find_repeated_lines(docs).first()["n_deleted"] == 99_999


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("length", [32, 40, 64])
def test_random_keys_are_found(spark, encoding, length):
    draw = random.Random(length)
    keys = [("see " + "".join(draw.choice(ENCODINGS[encoding]) for _ in range(length)) + " there",) for _ in range(300)]
    docs = spark.createDataFrame(keys, "text string").withColumn("doc_id", F.monotonically_increasing_id())
    found = secret_scan.find_secrets(docs).where(F.col("spans").contains(f":4:{4 + length}")).count()
    assert found >= 270


def test_ordinary_text_is_left_alone(spark):
    docs = spark.createDataFrame([(i, f"the {word} of") for i, word in enumerate(ORDINARY)] + [(99, " ".join(ORDINARY))], "doc_id long, text string")
    assert [r["spans"] for r in secret_scan.find_secrets(docs).where("spans like '%random%'").collect()] == []
    assert secret_scan.redact_secrets(docs).exceptAll(docs).count() == 0


def test_many_secrets_take_time_in_proportion(spark):
    draw = random.Random(2)
    text = " ".join("".join(draw.choice("0123456789abcdef") for _ in range(32)) + " and " + "".join(draw.choice(ENCODINGS["base32"]) for _ in range(32)) for _ in range(10_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert seconds(secret_scan.find_secrets(docs)) < 20
    clean = secret_scan.redact_secrets(docs).first()["text"]
    assert clean.count("<secret>") > 18_000 and clean.startswith("<secret> and ")
