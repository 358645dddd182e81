"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid: an element is a stretch of text with its tokens, and
joining two neighbours re-encodes only a window around the seam.

* A *text* is cut into halves down to leaves.  Neighbours are joined by
  splitting a window around the seam again, until the new words end where the
  right half's words begin; all words beyond that are settled, because a word's
  extent depends only on the text from its start on.
* A *word* longer than a few bytes is cut into halves too.  Neighbours are
  joined by merging a growing window of tokens around the seam.  A token
  sequence is the encoding of its bytes exactly when every adjacent pair of its
  tokens is the encoding of the pair's bytes, so as soon as both edges of the
  window hold as pairs, the tokens outside are proven final.

Decoding concatenates token bytes up the same kind of tree.  Work per text
stays linear, also for one endless word.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from citeflow.llm.documents import map_texts
from citeflow.llm.tokenizer_files import Memo, read_ranks

#: Where texts are split into words before any merge (contractions, letters, digits, symbols, white space).
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A word's extent can depend on this many characters from its start, beside one past its end.
LOOKAHEAD = 3
LEAF_CHARS = 1 << 16
LEAF_BYTES = 48
LEAF_IDS = 1 << 16

ENCODED_COLUMNS = "n_tokens long, ids_sha256 string, decoded_sha256 string, round_trip boolean"


class Segment:
    """A stretch of text, `start` to `ends[-1]`, with the ends of its words."""

    def __init__(self, start: int, ends: np.ndarray):
        self.start, self.ends = start, ends


class BytePairCodec:
    """Encodes and decodes by a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, leaf_chars: int = LEAF_CHARS):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern)
        self.leaf_chars = leaf_chars
        self.word_ids = Memo(self._word_bytes)
        self.pair_holds = lru_cache(1 << 16)(self._pair_holds)

    # Words of a text

    def words(self, text: str) -> list[str]:
        if len(text) <= self.leaf_chars:
            return self.split.findall(text)
        ends = self._segment(text, 0, len(text)).ends.tolist()
        return [text[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def _ends(self, text: str, start: int, end: int) -> np.ndarray:
        lengths = [len(word) for word in self.split.findall(text, start, end)]
        return start + np.cumsum(lengths, dtype=np.int64)

    def _segment(self, text: str, start: int, end: int) -> Segment:
        if end - start <= self.leaf_chars:
            return Segment(start, self._ends(text, start, end))
        middle = (start + end) // 2
        return self._join(text, self._segment(text, start, middle), self._segment(text, middle, end))

    @staticmethod
    def _settled(start: int, ends: np.ndarray, end: int) -> int:
        """How many leading words stay as they are when text follows `end`."""
        starts = np.concatenate([[start], ends[:-1]])
        open_words = np.flatnonzero((ends >= end) | (starts + LOOKAHEAD > end))
        return int(open_words[0]) if len(open_words) else len(ends)

    def _join(self, text: str, left: Segment, right: Segment) -> Segment:
        seam, end = right.start, int(right.ends[-1])
        keep = self._settled(left.start, left.ends, seam)
        start = int(left.ends[keep - 1]) if keep else left.start
        window = 64
        while True:
            stop = min(end, seam + window)
            again = self._ends(text, start, stop)
            sure = again if stop == end else again[: self._settled(start, again, stop)]
            met = sure[np.isin(sure, right.ends)]
            if len(met) or stop == end:
                break
            window *= 4
        if len(met):
            again = sure[sure <= met[0]]
            rest = right.ends[right.ends > met[0]]
        else:
            rest = right.ends[:0]
        return Segment(left.start, np.concatenate([left.ends[:keep], again, rest]))

    # Tokens of a word

    def _merge(self, data: bytes) -> list[int]:
        """Merge the pair of lowest rank, leftmost first, until none is left."""
        ranks = self.ranks
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                rank = ranks.get(parts[i] + parts[i + 1])
                if rank is not None and (best is None or rank < best):
                    best, at = rank, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [ranks[part] for part in parts]

    def _merge_long(self, data: bytes) -> list[int]:
        """The same merges for long stretches: a queue of pairs by rank and position."""
        ranks = self.ranks
        n = len(data)
        ends = list(range(1, n + 1))  # end of the part that starts here; 0 once it was merged away
        before = list(range(-1, n - 1))
        queue = [(ranks[data[i : i + 2]], i, i + 1, i + 2) for i in range(n - 1) if data[i : i + 2] in ranks]
        heapq.heapify(queue)

        def offer(start: int) -> None:
            middle = ends[start]
            if middle < n:
                rank = ranks.get(data[start : ends[middle]])
                if rank is not None:
                    heapq.heappush(queue, (rank, start, middle, ends[middle]))

        while queue:
            _, start, middle, end = heapq.heappop(queue)
            if ends[start] != middle or middle == n or ends[middle] != end:
                continue  # one of the two parts has changed since
            ends[start], ends[middle] = end, 0
            if end < n:
                before[end] = start
                offer(start)
            if before[start] >= 0:
                offer(before[start])
        parts, start = [], 0
        while start < n:
            parts.append(ranks[data[start : ends[start]]])
            start = ends[start]
        return parts

    def _pair_holds(self, left: int, right: int) -> bool:
        return self._merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def _merge_tree(self, data: bytes) -> list[int]:
        if len(data) <= LEAF_BYTES:
            return self._merge(data)
        middle = len(data) // 2
        return self._join_tokens(self._merge_tree(data[:middle]), self._merge_tree(data[middle:]))

    def _join_tokens(self, left: list[int], right: list[int]) -> list[int]:
        i, j = min(2, len(left)), min(2, len(right))
        while True:
            window = b"".join(self.tokens[t] for t in left[len(left) - i :] + right[:j])
            middle = self._merge(window) if len(window) <= 2 * LEAF_BYTES else self._merge_long(window)
            left_holds = i == len(left) or self.pair_holds(left[len(left) - i - 1], middle[0])
            right_holds = j == len(right) or self.pair_holds(middle[-1], right[j])
            if left_holds and right_holds:
                return left[: len(left) - i] + middle + right[j:]
            if not left_holds:
                i = min(2 * i, len(left))
            if not right_holds:
                j = min(2 * j, len(right))

    def encode_word(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        return [whole] if whole is not None else self._merge_tree(data)

    def _word_bytes(self, word: str) -> bytes:
        return np.array(self.encode_word(word.encode("utf-8", "replace")), dtype="<u4").tobytes()

    # Whole texts

    def encode(self, text: str) -> bytes:
        """Token ids of the text, as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.word_ids.__getitem__, self.words(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        if len(ids) <= 4 * LEAF_IDS:
            return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
        middle = len(ids) // 8 * 4
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text; one row of digests per document.

    A null text counts as empty and has no tokens.  Rows are independent:
    repeated rows and null ids give rows of their own.  `round_trip` says
    whether decoding gave the text's own bytes back.  Other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))  # a vocabulary: about a megabyte at any corpus size

    def encode(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = BytePairCodec(ranks.value)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                text = text or ""
                ids = codec.encode(text)
                decoded = codec.decode(ids)
                rows.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest(), decoded == text.encode("utf-8", "replace")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "round_trip"])

    return map_texts(docs, encode, ENCODED_COLUMNS)
