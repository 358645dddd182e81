"""Packing tokenized documents into training sequences, in bounded space.

Each partition is packed on its own, in one pass: a fixed number of windows
stays open, a document goes into the window it fits best, and when it fits
none, the fullest window is topped up with the document's head and emitted.
So sequences are full, most documents lie in one piece, and memory holds
OPEN_WINDOWS windows however large the partition.  The few windows left open
at the end are merged across groups of partitions; what then still doesn't
fill a sequence is cut into lengths that are powers of two, which need no
padding.
"""

from __future__ import annotations

import string
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citeflow.llm.documents import map_texts
from citeflow.llm.tokenizer_files import Memo
from citeflow.session import durable

SEQUENCE_TOKENS = 4096
OPEN_WINDOWS = 64
#: Partitions whose leftovers are merged together.
MERGED_PARTITIONS = 256
#: Ends every document.
END_TOKEN = 2

PIECES_COLUMNS = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: Symbols that may follow a word's letters; an apostrophe may start a contraction.
_WORD_ENDS = string.punctuation.replace("'", "")


class WordTokenizer:
    """Token ids of texts, remembering each word's.

    The tokenizer drops white space and encodes every run of letters and every
    run of symbols separately, so a text's ids are those of its words in order.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.parts = Memo(self._encode)
        self.words = Memo(self._word)

    def _encode(self, text: str) -> bytes:
        if text.isascii() and text.islower() and text.isalpha():  # no normalising or splitting to do
            return array("I", [token.id for token in self.tokenizer.model.tokenize(text)]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        letters = word.rstrip(_WORD_ENDS)
        if not letters.lower().isalpha():  # lower-casing can add marks, which join the symbols
            return self._encode(word)
        return self.parts[letters.lower() if letters.isascii() else letters] + (self.parts[word[len(letters) :]] if len(letters) < len(word) else b"")

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


class Piece:
    """A run of one document's ids."""

    __slots__ = ("doc_id", "start", "ids", "doc_tokens")

    def __init__(self, doc_id, start: int, ids: bytes, doc_tokens: int):
        self.doc_id, self.start, self.ids, self.doc_tokens = doc_id, start, ids, doc_tokens

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc_id, self.start, self.ids[: 4 * length], self.doc_tokens),
            Piece(self.doc_id, self.start + length, self.ids[4 * length :], self.doc_tokens),
        )


class OpenWindows:
    """Best-fit packing with a fixed number of open windows."""

    def __init__(self, capacity: int = SEQUENCE_TOKENS, limit: int = OPEN_WINDOWS):
        self.capacity, self.limit = capacity, limit
        self.gaps: list[tuple[int, int]] = []  # free tokens and number of each open window, smallest gap first
        self.windows: dict[int, list[Piece]] = {}
        self.opened = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; yields the sequences that this fills."""
        while len(piece) >= self.capacity:
            full, piece = piece.cut(self.capacity)
            yield [full]
        if not len(piece):
            return
        best = bisect_left(self.gaps, (len(piece), -1))
        if best == len(self.gaps) and len(self.gaps) >= self.limit:
            gap, window = self.gaps.pop(0)
            head, piece = piece.cut(gap)
            yield [*self.windows.pop(window), head]
            best = bisect_left(self.gaps, (len(piece), -1))
        if best < len(self.gaps):
            gap, window = self.gaps.pop(best)
        else:
            gap, window = self.capacity, self.opened
            self.windows[window] = []
            self.opened += 1
        self.windows[window].append(piece)
        if gap == len(piece):
            yield self.windows.pop(window)
        else:
            insort(self.gaps, (gap - len(piece), window))

    def merge(self) -> tuple[list[list[Piece]], list[Piece]]:
        """Close all windows: full sequences, and the pieces (less than one sequence) that remain."""
        pieces = [piece for _, window in self.gaps for piece in self.windows[window]]
        return chained(pieces, self.capacity)


def chained(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    full, current, room = [], [], capacity
    for piece in pieces:
        while len(piece) >= room:
            head, piece = piece.cut(room)
            full.append([*current, head])
            current, room = [], capacity
        if len(piece):
            current.append(piece)
            room -= len(piece)
    return full, current


def powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """Cut less than a sequence of pieces into sequences whose lengths are powers of two."""
    sequences, total = [], sum(map(len, pieces))
    while total:
        length = 1 << (total.bit_length() - 1)
        (first,), rest = chained(pieces, length) if total < 2 * length else ([], [])
        sequences.append(first)
        pieces, total = rest, total - length
    return sequences


def rows_of(sequence: list[Piece], sequence_id: int) -> Iterator[tuple]:
    offset = 0
    for piece in sequence:
        yield piece.doc_id, piece.start, len(piece), zlib.crc32(piece.ids), piece.doc_tokens, sequence_id, offset
        offset += len(piece)


_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every document's ids, one row per piece with its place in a sequence.

    A null or empty text is packed as its end token alone.  Rows are
    independent: repeated rows and null ids are packed as documents of their
    own.  Other columns are ignored; an empty table gives no rows.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary: a few megabytes at any corpus size
    end = np.array([END_TOKEN], dtype="<u4").tobytes()

    def frame_of(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=[*_COLUMNS, "ids"])

    def pack(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, windows = WordTokenizer(definition.value), OpenWindows(capacity)
        sequence_id = TaskContext.get().partitionId() << 32
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                ids = tokenizer.encode(text or "") + end
                for sequence in windows.add(Piece(doc_id, 0, ids, len(ids) // 4)):
                    rows += [(*row, None) for row in rows_of(sequence, sequence_id)]
                    sequence_id += 1
            yield frame_of(rows)
        full, left = windows.merge()
        rows = []
        for sequence in full:
            rows += [(*row, None) for row in rows_of(sequence, sequence_id)]
            sequence_id += 1
        rows += [(*row, piece.ids) for row, piece in zip(rows_of(left, sequence_id), left, strict=True)]
        yield frame_of(rows)

    def merge(left: pd.DataFrame) -> pd.DataFrame:
        left = left.sort_values(["sequence_id", "offset"])
        pieces = [Piece(*row) for row in zip(left["doc_id"], left["start"], left["ids"], left["doc_tokens"], strict=True)]
        full, rest = chained(pieces, capacity)
        first = int(left["sequence_id"].min()) + (1 << 31)
        rows = [row for n, sequence in enumerate(full + powers_of_two(rest)) for row in rows_of(sequence, first + n)]
        return pd.DataFrame(rows, columns=_COLUMNS)

    packed = durable(map_texts(docs, pack, PIECES_COLUMNS + ", ids binary"))
    # Ids are strings in pandas, as in map_texts.
    left = packed.where("ids is not null").withColumn("doc_id", F.col("doc_id").cast("string"))
    leftovers = left.groupBy(F.expr(f"sequence_id div {MERGED_PARTITIONS << 32}").alias("partitions"))
    merged = leftovers.applyInPandas(merge, f"doc_id string, {PIECES_COLUMNS}").withColumn("doc_id", F.col("doc_id").cast("long"))
    return packed.where("ids is null").drop("ids").unionByName(merged)
