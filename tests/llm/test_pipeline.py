"""The corpus pipeline on small made-up tables: odd rows, no rows, and columns named like the operators' own."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from citeflow.llm import bpe, exact_copies, fingerprints, near_copies, packing, passages, personal_data, repeated_lines, secret_scan, toxicity
from citeflow.llm.tokenizer_files import tokenizer_file

STAGES = dict(corpus_pipeline.STAGES)
FILTERS_AND_EDITS = list(STAGES)[:-1]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that operators use for columns of their own.
CLASHING = ["toxicity", "secrets", "kept", "keep_id", "key", "member", "text_sha256", "component_id", "text_key", "row", "value", "label", "toxic"]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"word{draw.randint(0, 5000)}" for _ in range(n))


def document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


# Made-up documents.  Id 7 stands for two different texts, one of which has copies and near copies elsewhere.
ROWS = [
    document(1, prose(1, 80)),
    document(2, prose(1, 80)),
    document(2, prose(1, 80)),
    document(3, prose(3, 80) + " end"),
    document(7, prose(3, 80)),
    document(7, prose(7, 80)),
    document(8, prose(3, 80)),
    document(None, prose(9, 80)),
    document(None, prose(9, 80)),
    document(None, prose(10, 80)),
    document(10, None, None, None),
    document(11, ""),
    document(12, "long " * 50_000),
    document(13, "password = " + "hunter2hunter2", None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with the documents and a few labels."""
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i == 3)) for i in range(4)] + [(None, None, None), (12, None, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    frame = spark.read.parquet(f"{folder}/documents.parquet")
    return frame.select("*", *(F.lit(name).alias(name) for name in CLASHING))


@pytest.mark.parametrize("stage", FILTERS_AND_EDITS)
def test_stage_keeps_the_columns(spark, folder, docs, stage):
    found = STAGES[stage](spark, docs, folder)
    assert found.schema.simpleString() == docs.schema.simpleString()
    rows = found.collect()
    assert rows and all(row[name] == name for row in rows for name in CLASHING)


@pytest.mark.parametrize("stage", list(STAGES))
def test_stage_on_an_empty_table(spark, folder, docs, stage):
    assert STAGES[stage](spark, docs.limit(0), folder).count() == 0


def test_exact_copies_leave_one_row_of_each_text(spark, folder, docs):
    left = [(row["doc_id"], row["text"] or "") for row in STAGES["exact copies"](spark, docs, folder).collect()]
    texts = {text or "" for _, text, *_ in ROWS}
    assert len(left) == len(texts) and {text for _, text in left} == texts
    assert {i for i, text in left if text == prose(1, 80)} == {2} and {i for i, text in left if text == prose(3, 80)} == {8}


def test_near_copies_leave_one_document_of_each_group(spark, folder, docs):
    distinct = STAGES["exact copies"](spark, docs, folder)
    left = [row["text"] or "" for row in STAGES["near copies"](spark, distinct, folder).collect()]
    assert sum(text.startswith(prose(3, 80)) for text in left) == 1
    assert prose(7, 80) in left and prose(9, 80) in left and prose(10, 80) in left
    assert len(left) == distinct.count() - 1


def test_near_copies_of_a_repeated_id_are_judged_by_their_own_text(spark, folder):
    """Id 7 is a near copy of id 3 in one row only; the other row stays."""
    docs = spark.createDataFrame([document(3, prose(3, 80) + " end"), document(7, prose(3, 80)), document(7, prose(7, 80))], SCHEMA)
    left = {row["text"] for row in STAGES["near copies"](spark, docs, folder).collect()}
    assert len(left) == 2 and prose(7, 80) in left


def test_secrets_change_only_the_texts_that_hold_them(spark, folder, docs):
    before = sorted(map(str, docs.where("doc_id is null or doc_id != 13").collect()))
    after = STAGES["secrets"](spark, docs, folder)
    assert sorted(map(str, after.where("doc_id is null or doc_id != 13").collect())) == before
    redacted = after.where("doc_id = 13").first()
    assert redacted["text"] == "<secret>" and redacted["n_chars"] == len("<secret>")


def test_whole_pipeline(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert {row["doc_id"] for row in pieces.collect()} >= {None, 2, 7, 12, 13}


def operators(labels):
    return {
        "personal data": personal_data.find_personal_data,
        "byte pairs": lambda docs: bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken")),
        "near copies": near_copies.find_near_copies,
        "exact copies": exact_copies.find_copies,
        "repeated lines": repeated_lines.find_repeated_lines,
        "passages": passages.find_repeated_passages,
        "packing": lambda docs: packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")),
        "fingerprints": lambda docs: fingerprints.compare_versions(docs.withColumn("edited_text", F.col("text")).withColumn("next_text", F.lit(None).cast("string"))),
        "toxicity": lambda docs: toxicity.score_documents(docs, labels),
        "secrets": secret_scan.find_secrets,
    }


@pytest.mark.parametrize("name", list(operators(None)))
def test_operator_ignores_other_columns_and_takes_empty_tables(spark, folder, docs, name):
    """Clashing columns change nothing; most operators return a row per document."""
    apply = operators(spark.read.parquet(f"{folder}/labels.parquet"))[name]
    plain = sorted(map(str, apply(docs.select("doc_id", "text")).collect()))
    assert sorted(map(str, apply(docs).collect())) == plain
    if name not in ("passages", "packing"):
        assert len(plain) == len(ROWS)
    assert apply(docs.limit(0)).count() == 0


def test_ids_keep_all_their_digits_beside_null_ids(spark):
    """Ids that are 64-bit hashes must not pass through floating point."""
    big = (1 << 60) + 1
    docs = spark.createDataFrame([(big, "some text"), (None, "other text")], "doc_id long, text string").coalesce(1)
    for name, apply in operators(spark.createDataFrame([], "doc_id long, quality int, toxic int")).items():
        if name != "passages":
            assert {row["doc_id"] for row in apply(docs).collect()} == {big, None}, name
