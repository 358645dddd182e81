"""Document operators against plain Python versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citeflow.llm import bpe, exact_copies, fingerprints, near_copies, packing, passages, personal_data, repeated_lines, secret_scan, toxicity
from citeflow.llm.tokenizer_files import read_ranks, tokenizer_file

WORDS = "the and sun moon river stone green little walks over under again never always house tree bird cloud rain light".split()
LONG = "word " * 60_000


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ".", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and empty texts, repeated texts, a very long one, a null id, and an extra column with a clashing name."""
    rows = [(1, "same text here"), (2, "same text here"), (3, None), (4, ""), (5, LONG), (6, prose(1, 300)), (7, prose(1, 300) + " end"), (None, "no id")]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def joined(spans, kinds) -> str:
    return ",".join(f"{kinds[k]}:{a}:{b}" for k, a, b in spans)


def test_personal_data_rules_equal_the_patterns():
    """Random strings of the characters that matter."""

    def plain(text):
        found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
            digits = personal_data.digits_of(m[0])
            if 16 <= len(digits) <= 19 and personal_data.luhn(digits):
                found.append((2, *m.span()))
        found += [(3, *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 8 <= len(personal_data.digits_of(m[0])) <= 15]
        return sorted(found)

    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choices("1234567890" + draw.choice(["", ". ", " .-+()@ab"]), k=draw.randint(1, 60)))
        assert personal_data.rule_spans(text) == plain(text)


def test_personal_data_field_on_unseen_examples():
    weights = personal_data.train_field()
    examples = personal_data.training_examples(300, seed=123)
    right = 0
    for text, truth in examples:
        base = personal_data.rule_spans(text)
        right += set(base + personal_data.field_spans(text, base, weights)) == truth
    assert right / len(examples) > 0.95


def test_personal_data_of_odd_rows(odd_docs):
    found = by_id(personal_data.find_personal_data(odd_docs))
    assert len(found) == 8 and found[3]["spans"] == "" and found[3]["base_sha256"] == sha("")


def test_byte_pairs_equal_the_public_encoder(odd_docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = read_ranks(path)
    public = tiktoken.Encoding("public", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    small_leaves = bpe.BytePairCodec(ranks, leaf_chars=7)
    draw = random.Random(2)
    pieces = ["a", "aa", " ", "   ", "\n", "'s", "'ll", "é", "12", "!", "the", "日本", "x" * 90, "ab" * 40]
    for _ in range(500):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 40)))
        ids = small_leaves.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == public.encode_ordinary(text)
        assert small_leaves.decode(ids) == text.encode()
    rows = by_id(bpe.encode_documents(odd_docs, path))
    assert all(row["round_trip"] for row in rows.values()) and rows[3]["n_tokens"] == 0
    assert rows[5]["ids_sha256"] == sha(np.array(public.encode_ordinary(LONG), "<u4").tobytes())


def test_near_copies_equal_all_pairs(spark, odd_docs):
    draw = random.Random(3)
    texts = {}
    for group in range(12):
        words = [draw.choice(WORDS) + str(draw.randint(0, 40)) for _ in range(draw.choice([3, 12, 60, 120]))]
        for copy in range(draw.choice([1, 2, 30])):
            edited = [w if draw.random() > 0.012 * (copy % 5) else "changed" + str(draw.random()) for w in words]
            texts[group * 100 + copy] = " ".join(edited)
    texts |= {5000: None, 5001: "", 5002: " \n"}

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())

    sets = {i: shingles(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    found = by_id(near_copies.find_near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), component[i]) for i in texts}
    odd = by_id(near_copies.find_near_copies(odd_docs))
    assert odd[2]["component_id"] == 1 and odd[7]["component_id"] == 6 and odd[3]["kept"] and odd[None]["component_id"] is None


def test_strays_are_compared_by_pairs_of_blocks(spark):
    """A group of 300 that mostly differ from their leader: every pair is found, and no task holds many members."""
    sets = {i: list(range(i // 3 * 100, i // 3 * 100 + 20)) for i in range(240)} | {i: list(range(20)) for i in range(240, 300)}
    groups = spark.createDataFrame([(0, i) for i in sets], "leader long, member long")
    hashes = spark.createDataFrame(list(sets.items()), "member long, hashes array<long>")
    component = {i: i for i in sets}
    for row in near_copies.confirmed_links(groups, hashes, block_members=20).collect():
        assert sets[row["a"]] == sets[row["b"]]
        old, new = component[row["a"]], component[row["b"]]
        component = {i: new if c == old else c for i, c in component.items()}
    assert len(set(component.values())) == 80
    dealt = near_copies.dealt_members(groups.withColumn("stray", F.col("member").between(3, 239)), 20)
    tasks = dealt.groupBy("leader", "low", "high").agg(F.count(F.lit(1)).alias("n")).collect()
    assert max(row["n"] for row in tasks) < 80


def test_exact_copies(odd_docs):
    rows = by_id(exact_copies.find_copies(odd_docs))
    assert (rows[1]["keep_id"], rows[1]["group_size"], rows[1]["kept"]) == (2, 2, False)
    assert rows[3]["keep_id"] == 4 and rows[4]["kept"] and rows[4]["text_sha256"] == sha("")
    assert rows[None]["kept"]


def test_directory_splits_overfull_buckets():
    directory = exact_copies.split_directory({i: 10 for i in range(16)}, capacity=40, max_depth=4)
    assert [directory.count(b) for b in sorted(set(directory))] == [4, 4, 4, 4]
    assert directory == sorted(directory, key=directory.index)
    assert set(exact_copies.split_directory({3: 1000, 9: 1}, capacity=10, max_depth=4)) != {0}
    assert set(exact_copies.split_directory({}, capacity=10, max_depth=4)) == {0}


def test_repeated_lines(spark, odd_docs):
    """A run of three lines repeats with a blank line in between; a single repeated line stays."""
    run = ["first line", "second line", "third line"]
    rows = [(1, "\n".join(["a", *run, "b"])), (2, "\n".join(["c", "", run[0], " ", *run[1:], "d"])), (3, "a\nz\nb"), (4, "\n".join(run + run))]
    found = by_id(repeated_lines.find_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["deleted_lines"] for i, r in found.items()} == {1: [], 2: [2, 4, 5], 3: [], 4: [0, 1, 2, 3, 4, 5]}
    assert len(by_id(repeated_lines.find_repeated_lines(odd_docs))) == 8


def test_repeated_passages(spark, odd_docs):
    passage = "Here " + prose(50, 70)
    rows = [(i, prose(100 + i, 80) + ". " + (passage if i in (3, 8) else "") + ". " + prose(200 + i, 80)) for i in range(12)]
    found = passages.find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["kept_doc_id"]) for r in found} == {(8, 3)}
    covered = " ".join(rows[8][1][r["start"] : r["end"]] for r in found)
    assert len(covered) > 0.6 * len(passage)
    assert {r["doc_id"] for r in passages.find_repeated_passages(odd_docs).collect()} == {7}


def test_passages_without_capitals_or_punctuation(spark):
    """Every shared stretch of 50 words is found, whatever stands around it."""
    draw = random.Random(8)

    def plain(n):
        return [draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n)]

    rows = []
    for i in range(40):
        passage = plain(50)
        rows += [(2 * i + k, " ".join(plain(60) + passage + plain(60))) for k in (0, 1)]
    found = passages.find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["kept_doc_id"]) for r in found} == {(2 * i + 1, 2 * i) for i in range(40)}


def test_passages_whose_first_document_differs(spark):
    """Copies are linked with each other also where the first paragraph with their value is another one."""
    draw = random.Random(9)
    rows = []
    for i in range(0, 80, 4):
        shared = ["Here"] + [draw.choice(WORDS) + str(draw.randint(0, 99)) for _ in range(49)]
        changed = [w if k % 16 != 8 else "changed" for k, w in enumerate(shared)]
        rows += [(i + k, " ".join([f"a{i + k}x{n}" for n in range(40)] + (shared if k else changed) + [f"b{i + k}x{n}" for n in range(40)])) for k in range(4)]
    found = passages.find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["kept_doc_id"]) for r in found} >= {(i + k, i + 1) for i in range(0, 80, 4) for k in (2, 3)}


def test_packing_holds_every_token_once(odd_docs):
    path = tokenizer_file("word_bpe_49k.json")
    public = Tokenizer.from_file(path)
    public.encode_special_tokens = True
    texts = {row["doc_id"]: row["text"] or "" for row in odd_docs.collect()}
    places, at = {}, {}
    for row in sorted(packing.pack_documents(odd_docs, path).collect(), key=lambda r: (r["doc_id"] or 0, r["start"])):
        ids = np.array([*public.encode(texts[row["doc_id"]], add_special_tokens=False).ids, packing.END_TOKEN], "<u4")
        assert row["start"] == at.get(row["doc_id"], 0) and row["doc_tokens"] == len(ids)
        at[row["doc_id"]] = row["start"] + row["length"]
        assert row["ids_crc32"] == zlib.crc32(ids[row["start"] : at[row["doc_id"]]].tobytes())
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    assert len(at) == len(texts)
    for pieces in places.values():
        total = 0
        for offset, length in sorted(pieces):
            assert offset == total
            total += length
        assert total <= packing.SEQUENCE_TOKENS and total & (total - 1) == 0
    assert packing.pack_documents(odd_docs.limit(0), path).count() == 0


def test_open_windows_stay_bounded():
    windows, draw, placed, total = packing.OpenWindows(100, 4), random.Random(5), 0, 0
    for i in range(500):
        n = draw.randint(1, 250)
        total += n
        for sequence in windows.add(packing.Piece(i, 0, bytes(4 * n), n)):
            assert sum(map(len, sequence)) == 100
            placed += 100
        assert len(windows.windows) <= 4
    full, left = windows.merge()
    assert placed + 100 * len(full) + sum(map(len, left)) == total


def test_fingerprints(spark, odd_docs):
    def pairs(rows):
        return spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_text string")

    text = " ".join(f"w{i}" for i in range(4000))
    half = text[: len(text) // 2]
    rows = by_id(fingerprints.compare_versions(pairs([(1, text, half, "other words entirely here now"), (2, text, text, None), (3, None, "", ""), (4, "one two", "one two", "two one")])))
    assert rows[1]["fingerprint"] == rows[2]["fingerprint"] and rows[2]["near_edited"] == 1
    assert abs(rows[1]["near_edited"] - 0.5) < 0.08 and rows[1]["edited_contained"] > 0.98 and rows[1]["near_next"] == 0
    assert rows[3]["near_edited"] == 1 and (rows[4]["near_edited"], rows[4]["near_next"]) == (1, 0)


def test_toxicity_on_held_out_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = toxicity.score_documents(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    judged = scores.where("held_out").join(labels.select("doc_id", "toxic"), "doc_id").toPandas()
    assert (judged["predicted"] == judged["toxic"]).mean() > 0.96
    clean = judged[judged["toxic"] == 0]
    assert clean["predicted"].mean() < 0.01


def test_toxicity_without_labels(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {row["predicted"] for row in toxicity.score_documents(odd_docs, labels).collect()} == {0}


def test_secret_patterns(spark):
    """Made-up strings, none of them a real credential."""

    def plain(text):
        assigned = re.finditer(r"""((?ai:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text)
        found = [(m.start(), 0, m.end()) for m in assigned if len(m[2]) >= 12]
        found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16])

    draw = random.Random(6)
    pieces = ["token", "Password", "=", ":", '"', " ", "AKIA", "ABC123DEF", "ff00aa", "deadbeef01", "é日", "secret", "api_key", "0" * 16, "\n", "Zk9/+_q"]
    texts = {i: "".join(draw.choices(pieces, k=draw.randint(0, 40))) for i in range(400)} | {900: None, 901: "deadbeefdeadbeef é " * 3000}
    found = by_id(secret_scan.find_secrets(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    for i, text in texts.items():
        spans = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in plain(text or ""))
        assert found[i]["base_sha256"] == sha(spans)


def test_random_strings_and_redaction(spark):
    """Made-up random strings are found; long words and repeated characters are not."""
    draw = random.Random(7)
    symbols = secret_scan.ENCODINGS[-1][1][:62]
    rows = [(i, f"key {''.join(draw.choices(symbols, k=40))} end") for i in range(100)] + [(200, "incomprehensibilitiesandmore " + "z" * 40), (201, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("extra", F.lit(1))
    clean = by_id(secret_scan.redact_secrets(docs))
    assert sum(clean[i]["text"] == "key <secret> end" for i in range(100)) > 90
    assert clean[200]["text"] == rows[100][1] and clean[201]["text"] is None and clean[1]["extra"] == 1
