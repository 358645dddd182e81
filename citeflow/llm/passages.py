"""Repeated passages, found by MinHash banding of paragraphs.

A paragraph here is a stretch of PARAGRAPH_WORDS words.  Paragraphs begin where
the text's own words say so: at the smallest word hash of every START_WORDS
neighbouring words.  A passage of PARAGRAPH_WORDS + START_WORDS - 1 words thus
holds the same paragraph in all its copies, in any script and whatever stands
around it.  Sentences and clauses begin paragraphs too, which finds many shorter
passages.

Each paragraph has one MinHash value per band.  Paragraphs with equal shingles
are one node; different ones that share a value are linked when the exact
Jaccard similarity of their shingles is high enough, in the way that near
copies of texts are: with a leader first, and those that differ from it with
each other.  Nodes form components; the first document of a component keeps
its paragraph and the others are removals.

Values that occur in one document only, which most do, are dropped before
anything is joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citeflow.llm.near_copies import LEAST_SIMILARITY, confirmed_links
from citeflow.llm.shingles import Words, batches, mix
from citeflow.operators.graph import component_labels
from citeflow.session import durable

SHINGLE_WORDS = 5
PARAGRAPH_WORDS = 32
PARAGRAPH_SHINGLES = PARAGRAPH_WORDS - SHINGLE_WORDS + 1
#: Neighbouring words of which one begins a paragraph.
START_WORDS = 19
#: The similarity from which near copies are linked.
SIMILARITY = LEAST_SIMILARITY / 100
#: Paragraphs in a block; they are far smaller than texts.
BLOCK_PARAGRAPHS = 20_000
#: Wanted chance that two paragraphs of just that similarity become candidates.
RECALL = 0.95


def bands_for(similarity: float, recall: float, rows: int = 1) -> int:
    """How many bands of `rows` values find a pair of that similarity with that chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


BANDS = bands_for(SIMILARITY, RECALL)
_FACTORS = mix(np.arange(501, 501 + BANDS, dtype=np.uint64)) | np.uint64(1)
_CLAUSE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?,;:"])
_CAPITALS = np.isin(np.arange(256), range(ord("A"), ord("Z") + 1))


def content_starts(hashes: np.ndarray, within: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether each word is the first smallest one of START_WORDS neighbours that can begin a paragraph.

    Takes each word's hash, its index within its text, and its text's number of words.
    """
    n, last = len(hashes), counts - PARAGRAPH_WORDS
    ranked = np.where(within <= last, hashes | np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFFFFFFFFFF))
    ranked = np.append(ranked - np.uint64(0xFFFFFFFF) + np.arange(n, dtype=np.uint64), np.full(START_WORDS, 0xFFFFFFFFFFFFFFFF, np.uint64))
    width = 1
    while width < START_WORDS:  # smallest of `width` words from each one on
        step = min(width, START_WORDS - width)
        ranked[:-step] = np.minimum(ranked[:-step], ranked[step:])
        width += step
    windows = (within <= last) & (within <= np.maximum(last - START_WORDS + 1, 0))
    begins = np.zeros(n, dtype=bool)
    begins[(ranked[:n][windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)] = True
    return begins


class Paragraphs:
    """Paragraph starts (word indices within each text) and shingles of a run of texts."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        self.words = words = Words(texts)
        self.shingles, self.bounds = words.shingles(SHINGLE_WORDS)
        counts = np.diff(words.bounds)
        owner = np.repeat(np.arange(len(texts)), counts)
        starts = words.starts
        begins = _CAPITALS[data[starts]] | (data[np.maximum(starts, 1) - 1] == ord("\n"))
        begins[1:] |= _CLAUSE_ENDS[data[words.ends[:-1] - 1]]
        within = np.arange(len(starts)) - words.bounds[owner]
        begins |= within == 0
        by_content = content_starts(words.hashes, within, counts[owner])
        chosen = np.flatnonzero((begins | by_content) & (within + PARAGRAPH_WORDS <= counts[owner]))
        self.by_content = by_content[chosen]
        self.owner, self.at = owner[chosen], within[chosen]
        self.first = self.bounds[self.owner] + self.at  # index of the paragraph's first shingle

    def minima(self, band: int) -> np.ndarray:
        """Each paragraph's smallest shingle hash under the band's own order."""
        if not len(self.first):
            return np.zeros(0, dtype=np.uint64)
        ranked = np.append(self.shingles * _FACTORS[band], np.uint64(0))
        windows = np.stack([self.first, self.first + PARAGRAPH_SHINGLES], axis=1).ravel()
        return np.minimum.reduceat(ranked, windows)[::2]


def postings(docs: DataFrame) -> DataFrame:
    """(value, doc_id, word): each text's MinHash values, each with a paragraph that has it."""

    def post(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = frame["doc_id"].to_numpy()
            for first, run in batches(frame["text"].tolist()):
                found = Paragraphs(run)
                for band in range(BANDS):
                    minima = found.minima(band)
                    # Paragraphs chosen by content are always posted.  Of the others, neighbours overlap and mostly share their
                    # minimum.  One is posted: the first in even bands and the last in odd ones, so that text before or after a
                    # shared passage spoils one only.
                    changes = (minima[1:] != minima[:-1]) | (found.owner[1:] != found.owner[:-1])
                    new = np.append(changes, True) if band % 2 else np.append(True, changes)
                    new = new[: len(minima)] | found.by_content
                    yield pd.DataFrame({"value": mix(minima[new] + np.uint64(band)).view(np.int64), "doc_id": ids[first + found.owner[new]], "word": found.at[new]})

    return docs.select("doc_id", "text").mapInPandas(post, "value long, doc_id long, word int")


def exact_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, end, kept_doc_id) of texts that equal one with a smaller id."""
    digests = docs.select("doc_id", F.sha2("text", 256).alias("digest"), F.char_length("text").alias("end"), F.size(F.split(F.trim("text"), r"[\x20\x09-\x0D]+")).alias("n_words"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("kept_doc_id"), F.max("doc_id").alias("last")).where("kept_doc_id < last")
    return digests.join(first, "digest").where("doc_id != kept_doc_id").select("doc_id", "n_words", "end", "kept_doc_id")


def in_several_documents(posted: DataFrame) -> DataFrame:
    """The postings whose value more than one document has."""
    same = Window.partitionBy("value")
    ends = posted.select("*", F.min("doc_id").over(same).alias("first"), F.max("doc_id").over(same).alias("last"))
    return ends.where("first < last").drop("first", "last")


def similar_paragraphs(hits: DataFrame, contents: DataFrame) -> DataFrame:
    """Links (a, b) between the digests of different paragraphs that share a value and are alike."""
    valued = hits.join(contents.select("doc_id", "word", "digest"), ["doc_id", "word"]).select("value", "digest").distinct()
    leaders = valued.groupBy("value").agg(F.min("digest").alias("leader"), F.max("digest").alias("last")).where("leader < last")
    groups = durable(valued.join(leaders, "value").select("leader", F.col("digest").alias("member")).distinct())
    sets = contents.join(groups.select(F.col("member").alias("digest")).distinct(), "digest", "left_semi")
    sets = durable(sets.groupBy(F.col("digest").alias("member")).agg(F.first("hashes").alias("hashes")))
    return confirmed_links(groups, sets, BLOCK_PARAGRAPHS)


def paragraph_contents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, word, start, end, hashes, digest) of the wanted paragraphs: code points and distinct shingles."""
    listed = wanted.groupBy("doc_id").agg(F.sort_array(F.collect_set("word")).alias("paragraphs"))  # at most one per word of the text

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = frame["doc_id"].to_numpy()
            for first, run in batches(frame["text"].tolist()):
                words = Words(run)
                shingles, bounds = words.shingles(SHINGLE_WORDS)
                wanted = frame["paragraphs"].iloc[first : first + len(run)]
                owner = np.repeat(np.arange(len(run)), wanted.map(len))
                word = np.concatenate(wanted.tolist())
                data = np.frombuffer(b"\n".join(run) + b"\n", dtype=np.uint8)
                points = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # code points before each byte
                begin = words.bounds[owner] + word
                before = points[words.text_starts[owner]]
                own = np.sort(shingles.astype(np.uint32).view(np.int32)[(bounds[owner] + word)[:, None] + np.arange(PARAGRAPH_SHINGLES)], axis=1)
                hashes = list(own)
                for i in np.flatnonzero((own[:, 1:] == own[:, :-1]).any(axis=1)):
                    hashes[i] = np.unique(own[i])
                ends = points[words.ends[begin + PARAGRAPH_WORDS - 1]] - before
                yield pd.DataFrame({"doc_id": ids[first + owner], "word": word, "start": points[words.starts[begin]] - before, "end": ends, "hashes": hashes})

    texts = docs.select("doc_id", "text").join(listed, "doc_id")
    return texts.mapInPandas(read, "doc_id long, word int, start int, end int, hashes array<int>").withColumn("digest", F.xxhash64("hashes"))


def find_repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages to remove: one row per stretch of text that repeats one in another document.

    `start` and `end` are code points with an exclusive end; `kept_doc_id` is
    the smallest id of a document that keeps the passage.  Texts shorter than
    a paragraph, null ones too, and rows with a null id have no passages.  Rows
    that repeat an id count as one document.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    copies = durable(exact_copies(docs))
    # Exact copies of a text would only repeat its paragraphs.
    others = in_several_documents(postings(docs)).join(copies.select("doc_id"), "doc_id", "left_anti")
    hits = durable(in_several_documents(others))
    contents = durable(paragraph_contents(docs, hits.select("doc_id", "word")))
    components = durable(component_labels(similar_paragraphs(hits, contents)))
    placed = contents.join(components, contents["digest"] == components["node"], "left").select(
        "doc_id", "start", "end", F.coalesce("component", "digest").alias("component")
    )
    kept = placed.groupBy("component").agg(F.min("doc_id").alias("kept_doc_id"))
    removed = placed.join(kept, "component").where(F.col("doc_id") != F.col("kept_doc_id"))

    def last(done):
        return F.get(done, F.size(done) - 1)

    def merged(stretches):
        """Overlapping paragraphs of a document as one stretch."""
        return F.aggregate(
            F.array_sort(stretches),
            F.expr("cast(array() as array<struct<start:int,end:int>>)"),
            lambda done, s: F.when(
                last(done)["end"] >= s["start"],
                F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(last(done)["start"].alias("start"), F.greatest(last(done)["end"], s["end"]).alias("end")))),
            ).otherwise(F.concat(done, F.array(s))),
        )

    # A document has at most one paragraph per word, so the gathered list is no longer than its text.
    partial = (
        removed.groupBy("doc_id", "kept_doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("stretches"))
        .select("doc_id", "kept_doc_id", F.explode(merged(F.col("stretches"))).alias("passage"))
        .select("doc_id", "kept_doc_id", "passage.start", "passage.end")
    )
    whole = copies.where(F.col("n_words") >= PARAGRAPH_WORDS).select("doc_id", "kept_doc_id", F.lit(0).alias("start"), "end")
    return partial.unionByName(whole)
