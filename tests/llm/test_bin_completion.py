"""Packing of whole documents: optimal on small cases, exact on every document."""

import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from citeflow.llm.bin_completion import ByteTokenizer, complete_bins, least_sequences, merge_ranks, pack_whole_documents
from citeflow.llm.tokenizer_files import tokenizer_file

#: Made-up texts: unusual white space, contractions, symbols, other scripts, and words that no vocabulary has.
ODD_TEXTS = [
    None, "", " ", "a", "  two  blanks ", "it's Bob's; don't!", "tabs\tand\r\nlines\n\n end", "naïve café é", "日本語 テキスト", "x y z\x1cw\x85v",
    "<|endoftext|>", "a,b.c  ,d \n e", "İstanbul'da ", "🙂🙂 ‍", "1234 5.6e7", "q" * 3000, "word " * 3000,
    "blank" + " " * 100_000, "\n" * 100_000,
]


def fewest(sizes, capacity):
    """The smallest number of sequences, by trying every placement."""
    best = len(sizes)

    def place(i, filled):
        nonlocal best
        if len(filled) >= best:
            return
        if i == len(sizes):
            best = len(filled)
            return
        for room in {f for f in filled if f + sizes[i] <= capacity}:
            rest = list(filled)
            rest[rest.index(room)] += sizes[i]
            place(i + 1, rest)
        place(i + 1, [*filled, sizes[i]])

    place(0, [])
    return best


def test_small_cases_are_packed_optimally():
    draw = random.Random(3)
    for _ in range(150):
        sizes = [draw.randint(1, 20) for _ in range(draw.randint(0, 10))]
        packing = complete_bins(Counter(sizes), 20)
        placed = Counter()
        for contents, times in packing:
            assert sum(contents) <= 20
            placed.update({size: n * times for size, n in Counter(contents).items()})
        assert placed == Counter(sizes)
        assert least_sequences(Counter(sizes), 20) <= sum(n for _, n in packing) == fewest(sorted(sizes, reverse=True), 20)


def test_ids_are_the_tokenizers():
    path = tokenizer_file("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    own = ByteTokenizer(definition, merge_ranks(definition))
    assert own.fast
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    draw = random.Random(5)
    signs = "ab Z éŁ's\n\t.,!-' \x1f1२İß日́ "
    texts = [t for t in ODD_TEXTS if t is not None] + ["".join(draw.choice(signs) for _ in range(draw.randint(1, 30))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_id_has_one_place(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = [(i, text, i) for i, text in enumerate(ODD_TEXTS * 2)] + [(None, "no id", 0), (3, "a repeated id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long").repartition(3)
    pieces = pack_whole_documents(docs, path).collect()
    filled = {}
    for piece in pieces:
        filled.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    for placed in filled.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 1024
    for doc_id, text, _ in rows[: len(ODD_TEXTS)]:
        if doc_id == 3:
            continue
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["piece"])
        assert [p["piece"] for p in own] == list(range(-(-len(ids) // 1024)))
        assert all(p["length"] == 1024 for p in own[1:])
        at = 0
        for p in own:
            assert p["start"] == at and p["ids_crc32"] == zlib.crc32(ids[at : at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids)
    assert pack_whole_documents(docs.limit(0), path).count() == 0
