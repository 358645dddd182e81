"""Word shingles of many texts at once, hashed with numpy inside Spark tasks.

A batch of texts is joined into one byte buffer; words, their hashes and the
hashes of every run of k words then come from a few passes over whole arrays,
so the cost per text is its length and not a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Most bytes hashed in one go; a longer text forms a batch of its own.
BATCH_BYTES = 4_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the SplitMix generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def batches(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8 in runs of about BATCH_BYTES, each with the index of its first text."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if run and size + len(data) > BATCH_BYTES:
            yield first, run
            first, run, size = i, [], 0
        run.append(data)
        size += len(data) + 1
    if run:
        yield first, run


class Words:
    """Words of a run of texts: byte starts and ends in the joined buffer, hashes, and each text's share."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        self.text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        space = _SPACES[data]
        edges = np.flatnonzero(np.diff(space.view(np.int8), prepend=np.int8(1)))
        self.starts, self.ends = edges[0::2], edges[1::2]
        powers = np.full(len(data), _BASE, dtype=np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        terms = (_LOWER[data].astype(np.uint64) + np.uint64(1)) * powers
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        inverse = np.full(len(data), _BASE_INVERSE, dtype=np.uint64)
        inverse[0] = 1
        np.multiply.accumulate(inverse, out=inverse)
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts]) if len(self.starts) else np.zeros(0, np.uint64)
        #: Index of each text's first word, and the end of the last text's words.
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of k words within a text, with each text's first index (and the end).

        A text of fewer than k words, but at least one, has its whole word
        sequence as its only shingle; a text without words has none.
        """
        counts = np.diff(self.bounds)
        n = len(self.hashes)
        rolled = np.zeros(n, dtype=np.uint64)
        for i in range(k):
            rolled[: n - i] += mix(self.hashes[i:] + np.uint64(i + 1))
        runs = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
        bounds = np.concatenate([[0], np.cumsum(runs)])
        owner = np.repeat(np.arange(len(counts)), runs)
        at = np.arange(bounds[-1]) - bounds[owner] + self.bounds[owner]
        out = rolled[at]
        for j in np.flatnonzero((counts > 0) & (counts < k)):
            own = self.hashes[self.bounds[j] : self.bounds[j + 1]]
            out[bounds[j]] = np.sum(mix(own + np.arange(1, len(own) + 1, dtype=np.uint64)), dtype=np.uint64) + np.uint64(len(own))
        return mix(out), bounds
