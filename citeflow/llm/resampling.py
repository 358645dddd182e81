"""Importance resampling: drawing documents that resemble a target collection.

Words and runs of words are counted in hashed buckets, once over all documents
and once over the target texts.  A bucket's gain says how much more likely the
target is to hold it, and a document's weight is the sum over its features.
Documents are then drawn without replacement with chances in proportion to
exp(weight / 1000): each gets random noise from its id, and the highest scores win.

A public tokenizer's splitting step, which needs no vocabulary, finds the words
and their offsets; a run is the text between two words' offsets with single
blanks.  Each text is split once: its buckets are kept as two bytes per feature.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from citeflow.llm.documents import map_texts
from citeflow.llm.tokenizer_files import Memo
from citeflow.operators.ranking import rank_within
from citeflow.session import durable

#: Digits, lower-case letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONGEST_RUN = 1
BUCKETS = 10_000
#: A document with fewer words isn't drawn.
LEAST_WORDS = 20
PERCENT_DRAWN = 10
SEED = 2024


class Features:
    """Buckets of the runs of 1 to `longest_run` words of a text."""

    def __init__(self, longest_run: int = LONGEST_RUN, buckets: int = BUCKETS):
        self.longest_run = longest_run
        self.kind = np.min_scalar_type(buckets - 1)
        self.splitter = Split(Regex(WORD), "removed", invert=True)
        self.bucket = Memo(lambda feature: crc32(feature.encode()) % buckets)

    def of(self, text: str) -> tuple[int, bytes]:
        """Number of words, and the bucket of every feature."""
        lowered = text.encode().lower().decode()  # of bytes, only A-Z change
        found = self.splitter.pre_tokenize_str(lowered)
        features = [word for word, _ in found]
        if self.longest_run > 1:
            # Only the gaps between words are replaced, so a run's words lie at the same places among the words joined by blanks.
            joined = " ".join(features)
            ends = np.cumsum([end - start + 1 for _, (start, end) in found]) - 1
            starts = np.append(0, ends[:-1] + 1) if found else ends
            for more in range(1, self.longest_run):
                features += [joined[a:b] for a, b in zip(starts.tolist(), ends[more:].tolist(), strict=False)]
        return len(found), np.fromiter(map(self.bucket.__getitem__, features), self.kind, len(features)).tobytes()


def bucketed(docs: DataFrame, longest_run: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, features): the buckets of every text's features; none for a null text."""

    def split(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = Features(longest_run, buckets)
        for frame in frames:
            found = [features.of(text or "") for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_words": [n for n, _ in found], "features": [f for _, f in found]})

    return map_texts(docs, split, "n_words long, features binary")


def histogram(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features fall into each bucket; every task sends one sum per bucket."""
    kind = np.min_scalar_type(buckets - 1)

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for frame in frames:
            for own in frame["features"]:
                total += np.bincount(np.frombuffer(own, dtype=kind), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(buckets, dtype=np.int64)
    for row in features.select("features").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share in the target and in the corpus, with one added to each count."""
    buckets = len(corpus)
    in_corpus, in_target = float(corpus.sum() + buckets), float(target.sum() + buckets)
    return np.array([math.floor(1000 * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT_DRAWN,
    least_words: int = LEAST_WORDS,
    longest_run: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """One row per document: n_features, weight, score, and its rank among the drawn ones, or null.

    Of the documents with at least `least_words` words, `percent` per cent are
    drawn, those with the highest scores, and the smaller id first where scores
    are equal.  Documents without words have weight 0.  Rows are independent:
    repeated rows are drawn one by one, and a null id takes the noise of an
    empty one.  Other columns are ignored; with an empty target, frequent words
    weigh less than rare ones.
    """
    kind = np.min_scalar_type(buckets - 1)
    features = durable(bucketed(docs, longest_run, buckets))
    wanted = bucketed(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), longest_run, buckets)
    gain = gains(histogram(features, buckets), histogram(wanted, buckets))  # one number per bucket

    @F.pandas_udf("long")
    def weight(own: pd.Series) -> pd.Series:
        return pd.Series([int(gain[np.frombuffer(f, dtype=kind)].sum()) for f in own], dtype="int64")

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(draw)))
    n_features = F.floor(F.octet_length("features") / kind.itemsize).cast("long")
    scored = features.select("doc_id", "n_words", n_features.alias("n_features"), weight("features").alias("weight")).withColumn("score", F.col("weight") + noise)
    eligible = F.col("n_words") >= least_words
    ordered = rank_within(scored, [], [F.desc(eligible), F.desc("score"), F.asc("doc_id"), F.desc("weight"), F.desc("n_features")], "place")
    drawn = features.where(eligible).count() * percent // 100
    return ordered.select("doc_id", "n_features", "weight", "score", F.when(eligible & (F.col("place") <= drawn), F.col("place")).alias("rank"))
