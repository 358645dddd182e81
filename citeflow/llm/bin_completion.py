"""Packing whole documents into as few training sequences as possible.

Only a document longer than a sequence is cut.  How well pieces fit together
depends on their lengths alone, and there are no more lengths than a sequence
has tokens.  So a table of how many pieces have each length, which stays small
however large the corpus is, decides the packing of all of it:

* *completion*: the longest piece left opens a sequence, which is completed
  with shorter ones.  Only undominated fillings are tried, those with the least
  waste first, each for as many sequences as its pieces last;
* *branch and bound*: the first complete packing is the incumbent.  Other
  fillings are tried while they could still save a sequence, up to SEARCH_STEPS.

Pieces are then dealt to the places of their length, by number.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from citeflow.llm.documents import map_texts
from citeflow.session import durable

SEQUENCE_TOKENS = 1024
#: Ends every document.
END_TOKEN = 2
#: Fillings tried beyond the first packing, in search of one with fewer sequences.
SEARCH_STEPS = 1000

#: Texts on whose letters and white space all Unicode tables agree.
PLAIN = re.compile("[\t\n -~À-ɏ]*")
#: White space too long for the faster encoder's stack.
LONG_BLANK = re.compile(r"\s{1000}")
#: How words split off in byte-level vocabularies of this kind.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Such vocabularies write bytes that are visible Latin-1 characters as these, and the others, in order, as the characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = {chr(byte): byte for byte in _VISIBLE} | {chr(256 + i): byte for i, byte in enumerate(sorted(set(range(256)) - _VISIBLE))}


def merge_ranks(definition: str) -> dict[bytes, int] | None:
    """Token bytes to id, if the vocabulary is numbered in the order of its merges; else None."""
    parsed = json.loads(definition)
    vocabulary = parsed["model"]["vocab"]
    merged = [vocabulary["".join(merge if isinstance(merge, list) else merge.split(" "))] for merge in parsed["model"]["merges"]]
    if merged != sorted(merged):
        return None
    special = {token["content"] for token in parsed["added_tokens"]}
    return {bytes(map(_BYTES.__getitem__, token)): rank for token, rank in vocabulary.items() if token not in special}


class ByteTokenizer:
    """Token ids of texts by a byte-level tokenizer, given its definition and merge ranks.

    With ranks, plain texts go through a faster encoder with the same vocabulary.
    """

    def __init__(self, definition: str, ranks: dict[bytes, int] | None):
        self.definition = definition
        self.fast = ranks and tiktoken.Encoding("fast", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        plain = self.fast and PLAIN.fullmatch(text) and not LONG_BLANK.search(text)
        ids = self.fast.encode_ordinary(text) if plain else self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()


def least_sequences(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no packing can go below (Martello and Toth's second bound)."""
    best = 0
    large = {size: n for size, n in counts.items() if 2 * size > capacity}
    for least in sorted({size for size in counts if 2 * size <= capacity} | {0}):
        alone = sum(n for size, n in large.items() if size > capacity - least)
        shared = {size: n for size, n in large.items() if size <= capacity - least}
        small = sum(size * n for size, n in counts.items() if least <= size and 2 * size <= capacity)
        beyond = small - sum((capacity - size) * n for size, n in shared.items())
        best = max(best, alone + sum(shared.values()) + max(0, -(-beyond // capacity)))
    return best


def _reachable(sizes: list[int], counts: dict[int, int], room: int) -> list[int]:
    """For every i, the sums up to `room` that pieces of sizes[i:] can have, as the bits of a number."""
    within, sums = (1 << (room + 1)) - 1, [1]
    for size in reversed(sizes):
        reached, left, step = sums[-1], min(counts[size], room // size), 1
        while left:
            step = min(step, left)
            reached |= (reached << (size * step)) & within
            left, step = left - step, 2 * step
        sums.append(reached)
    return sums[::-1]


def _dominated(filling: tuple[int, ...], waste: int, counts: dict[int, int]) -> bool:
    """Whether one piece could take the place of two in the filling, or of a shorter one, and still fit."""
    sizes = set(filling)
    pairs = {a + b for i, a in enumerate(filling[:8]) for b in filling[i + 1 : 9]}
    return any(counts.get(pair + more) for pair in pairs for more in range(waste + 1)) or any(
        counts.get(size + more) and size + more not in sizes for size in sizes for more in range(1, waste + 1)
    )


def fillings(room: int, counts: dict[int, int], most_waste: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Undominated ways to fill `room` with pieces, each with its waste; the least waste and the longest pieces first."""
    sizes = sorted((size for size, n in counts.items() if n and size <= room), reverse=True)
    sums = _reachable(sizes, counts, room)

    def exact(total: int, i: int) -> Iterator[tuple[int, ...]]:
        """Pieces of sizes[i:] with that total; only ways that lead to one are followed."""
        while total and sums[i] >> total & 1:
            size = sizes[i]
            i += 1
            for n in range(min(counts[size], total // size), 0, -1):
                if sums[i] >> (total - n * size) & 1:
                    for rest in exact(total - n * size, i):
                        yield (size,) * n + rest
        if not total:
            yield ()

    first = True
    for waste in range(min(room, most_waste) + 1):
        if sums[0] >> (room - waste) & 1:
            for filling in exact(room - waste, 0):
                if first or not _dominated(filling, waste, counts):
                    yield filling, waste
                first = False
                if len(filling) == 1 and not waste:
                    return  # any other filling would fit into this piece's place


def complete_bins(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, search_steps: int = SEARCH_STEPS) -> list[tuple[tuple[int, ...], int]]:
    """The contents of all sequences: piece lengths, and how many sequences have them."""
    left = Counter({size: n for size, n in counts.items() if n})
    total, bound = sum(size * n for size, n in left.items()), least_sequences(left, capacity)
    best: list[tuple[tuple[int, ...], int]] = []
    best_size, wasted, steps = None, 0, 0
    chosen: list[tuple[tuple[int, ...], int, int]] = []
    branches: list[Iterator] = []

    def allowed() -> int:
        """Waste that a packing with one sequence less than the incumbent can still have."""
        return capacity if best_size is None else (best_size - 1) * capacity - total - wasted

    def branch() -> Iterator[tuple[tuple[int, ...], int]]:
        longest = max(left)
        others = left - Counter([longest])
        return (((longest, *filling), waste) for filling, waste in fillings(capacity - longest, others, allowed()))

    if left:
        branches.append(branch())
    while branches:
        if len(chosen) == len(branches):  # back from the branch below: return its pieces
            contents, times, waste = chosen.pop()
            left.update({size: n * times for size, n in Counter(contents).items()})
            wasted -= waste * times
        found = next(branches[-1], None)
        if found is None or (best_size is not None and found[1] > allowed()):
            branches.pop()
            continue
        contents, waste = found
        needed = Counter(contents)
        times = min(left[size] // n for size, n in needed.items())
        left -= Counter({size: n * times for size, n in needed.items()})
        wasted += waste * times
        chosen.append((contents, times, waste))
        steps += best_size is not None
        if left and (best_size is None or allowed() >= 0):
            branches.append(branch())
        elif not left:
            size = sum(n for _, n, _ in chosen)
            if best_size is None or size < best_size:
                best, best_size = [(contents, n) for contents, n, _ in chosen], size
        if best_size == bound or steps >= search_steps:
            break
    return best


PLACES_COLUMNS = "length long, first long, last long, together long, sequence long, at long"


def places(packing: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, ...]]:
    """Where the pieces of each length go.

    Those numbered from `first` up to `last` fill sequences from `sequence` on,
    `together` in each, side by side from token `at`.
    """
    rows, placed, sequence = [], Counter(), 0
    for contents, times in packing:
        at = 0
        for length, n in sorted(Counter(contents).items(), reverse=True):
            rows.append((length, placed[length], placed[length] + n * times, n, sequence, at))
            placed[length] += n * times
            at += n * length
        sequence += times
    return rows


def pack_whole_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every document's ids, one row per piece with its place in a sequence.

    A document of up to `capacity` tokens is one piece.  Of a longer one, all
    pieces but the first have `capacity` tokens.  A null or empty text is packed
    as its end token alone.  Rows are independent: repeated rows and null ids
    are packed as documents of their own.  Other columns are ignored; an empty
    table gives no rows.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    vocabulary = spark.sparkContext.broadcast((definition, merge_ranks(definition)))  # a few megabytes at any corpus size
    end = np.array([END_TOKEN], dtype="<u4").tobytes()

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, seen, task = ByteTokenizer(*vocabulary.value), Counter(), TaskContext.get().partitionId()
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                ids = tokenizer.encode(text or "") + end
                n = len(ids) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), task, seen[b - a]))
                    seen[b - a] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    pieces = durable(map_texts(docs, cut, "piece int, start long, length long, ids_crc32 long, task int, nth long"))
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {row["length"]: row["n"] for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `capacity` rows
    # Every filling uses up a length, or all but a few of its pieces, so this table doesn't grow with the corpus either.
    table = F.broadcast(spark.createDataFrame(places(complete_bins(counts, capacity)), PLACES_COLUMNS))
    numbered = pieces.join(before, ["length", "task"]).withColumn("number", F.col("nth") + F.col("before"))
    within = F.col("number") - F.col("first")
    return numbered.join(table, (numbered["length"] == table["length"]) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last"))).select(
        "doc_id",
        "piece",
        "start",
        numbered["length"],
        "ids_crc32",
        (F.col("sequence") + F.floor(within / F.col("together"))).alias("sequence_id"),
        (F.col("at") + F.pmod(within, "together") * numbered["length"]).alias("offset"),
    )
