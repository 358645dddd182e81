"""Toxicity scores from weak supervision.

Many weak voters look at a text: lexicons of words and word beginnings that
abusive texts share, a seed lexicon, and patterns of shouting.  A generative
label model estimates, by expectation maximisation, how often each voter fires
on toxic and on clean texts and how far voters repeat each other, and turns
their votes into the probability that a text is toxic.  Curators' labels only
teach the lexicons; they are no votes, so a wrong label can be outvoted.  A linear classifier is
then trained on these probabilities, over all words and word beginnings, and
scores every document.

Training uses a bounded sample (MAX_TRAINING_DOCUMENTS); scoring is one pass
over all texts without any shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeflow.llm.tokenizer_files import Memo

#: Most labelled documents that the model is trained on, taken in hash order.
MAX_TRAINING_DOCUMENTS = 6000
PREFIX_LENGTHS = (4, 6)
#: A feature seen in fewer toxic or clean training documents tells nothing.
LEAST_DOCUMENTS = 4
#: Standard errors by which a feature's log odds must differ from zero to be an input of the classifier.
LEAST_EVIDENCE = 4.0
LEXICONS_PER_FAMILY = 4
#: Voters that must fire on a text for the label model to start from it as toxic.
LEAST_VOTERS = 2

#: English insults that need no learning.
SEED_LEXICON = frozenset({"idiot", "stupid", "moron", "scum", "loser", "trash", "pathetic", "worthless", "disgusting", "clown", "dumb", "filthy", "garbage", "fool", "imbecile"})

WORD = re.compile(r"[^\W\d_]+")
SHOUTING = re.compile(r"[A-Z]{3,}[!?]{2,}")


def held_out_column(doc_id: str = "doc_id"):
    """Whether a row is kept out of training: a fifth of all ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def word_features(word: str) -> list[str]:
    """A word and its beginnings."""
    return [word, *(word[:k] + "*" for k in PREFIX_LENGTHS if len(word) > k)]


def text_features(text: str, known: Memo) -> tuple[str, ...]:
    """A text's distinct features; `known` gives a word's, so that texts share the strings."""
    return tuple(sorted(set().union(*map(known.__getitem__, set(WORD.findall(text.lower()))))))


@dataclass
class LabelModel:
    """How voters behave on toxic and clean texts, and how much each one's vote counts."""

    prior: float
    fires_toxic: np.ndarray
    fires_clean: np.ndarray
    weights: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of a toxic text for each row of votes."""
        fired = np.log(self.fires_toxic / self.fires_clean) * self.weights
        silent = np.log((1 - self.fires_toxic) / (1 - self.fires_clean)) * self.weights
        odds = np.log(self.prior / (1 - self.prior)) + votes @ fired + (1 - votes) @ silent
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 15) -> LabelModel:
    """Expectation maximisation from starting probabilities `start`.

    Two voters that agree beyond what the label explains share one vote: each
    voter's weight is one over the sum of its correlations within a class.
    """
    toxic = start.astype(float)
    model = None
    for _ in range(rounds):
        p = np.clip(toxic, 1e-4, 1 - 1e-4)
        rates = [np.clip((votes.T @ q + 0.5) / (q.sum() + 1), 1e-4, 1 - 1e-4) for q in (p, 1 - p)]
        residual = votes - np.outer(p, rates[0]) - np.outer(1 - p, rates[1])
        spread = np.sqrt((residual**2).mean(axis=0)) + 1e-6
        correlation = np.clip(residual.T @ residual / len(votes) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(correlation, 1)
        model = LabelModel(float(p.mean()), rates[0], rates[1], 1 / correlation.sum(axis=1))
        toxic = model.posterior(votes)
    return model


def first_guess(votes: np.ndarray) -> np.ndarray:
    """Starting probabilities: a text is likely toxic when several voters fire."""
    return 0.05 + 0.9 * (votes.sum(axis=1) >= LEAST_VOTERS)


class Voters:
    """Lexicon and pattern voters, with lexicons learned from labelled texts."""

    def __init__(self, features: list[tuple[str, ...]], labels: np.ndarray):
        toxic, clean = Counter(), Counter()
        for own, label in zip(features, labels, strict=True):
            (toxic if label else clean).update(own)
        n_toxic, n_clean = max(1, int(labels.sum())), max(1, int((1 - labels).sum()))
        self.lexicon: dict[str, int] = {}
        for feature, count in toxic.items():
            lift = (count + 0.5) / (n_toxic + 1) * (n_clean + 1) / (clean[feature] + 0.5)
            if count >= LEAST_DOCUMENTS and lift >= 20:
                family = PREFIX_LENGTHS.index(len(feature) - 1) + 1 if feature.endswith("*") else 0
                self.lexicon[feature] = family * LEXICONS_PER_FAMILY + crc32(feature.encode()) % LEXICONS_PER_FAMILY
        self.n_lexicons = (len(PREFIX_LENGTHS) + 1) * LEXICONS_PER_FAMILY

    def votes(self, text: str, features: tuple[str, ...]) -> np.ndarray:
        """Which voters fire.  The text's own label has no say."""
        row = np.zeros(self.n_lexicons + 2)
        for feature in features:
            if feature in self.lexicon:
                row[self.lexicon[feature]] = 1
        row[-2:] = not SEED_LEXICON.isdisjoint(features), SHOUTING.search(text) is not None
        return row


def informative_features(features: list[tuple[str, ...]], targets: np.ndarray) -> list[str]:
    """Features that are clearly more frequent in toxic or in clean texts."""
    toxic, every = Counter(), Counter()
    for own, target in zip(features, targets, strict=True):
        every.update(own)
        if target >= 0.5:
            toxic.update(own)
    names = sorted(f for f, n in every.items() if n >= LEAST_DOCUMENTS)
    n_toxic = int((targets >= 0.5).sum())
    n_clean = len(targets) - n_toxic
    in_toxic = np.array([toxic[f] for f in names]) + 0.5
    in_clean = np.array([every[f] for f in names]) + 1 - in_toxic
    odds = np.log(in_toxic / (n_toxic + 1 - in_toxic)) - np.log(in_clean / (n_clean + 1 - in_clean))
    error = np.sqrt(1 / in_toxic + 1 / in_clean)
    return [names[i] for i in np.flatnonzero(np.abs(odds) >= LEAST_EVIDENCE * error)]


def train_linear(features: list[tuple[str, ...]], targets: np.ndarray, rounds: int = 400, penalty: float = 2e-4) -> tuple[dict[str, float], float]:
    """Logistic regression on soft targets: a weight per informative feature, and the bias."""
    names = informative_features(features, targets)
    index = {feature: i for i, feature in enumerate(names)}
    pairs = np.array([(row, index[f]) for row, own in enumerate(features) for f in own if f in index], dtype=np.int64).reshape(-1, 2)
    rows, columns = pairs.T
    weights, bias = np.zeros(len(names)), float(np.log((targets.mean() + 1e-3) / (1 - targets.mean() + 1e-3)))
    squares = np.full(len(names) + 1, 1e-6)
    for _ in range(rounds):
        total = np.bincount(rows, weights=weights[columns], minlength=len(features)) + bias
        error = targets - 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        gradient = np.append(np.bincount(columns, weights=error[rows], minlength=len(names)) / len(features) - penalty * weights, error.mean())
        squares += gradient**2
        step = 0.3 * gradient / np.sqrt(squares)
        weights, bias = weights + step[:-1], bias + step[-1]
    return {f: float(w) for f, w in zip(names, weights, strict=True)}, float(bias)


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def scorer(self):
        """A function from text to score; remembers which features each word has."""
        known = Memo(lambda word: tuple(f for f in word_features(word) if f in self.weights))

        def score(text: str) -> float:
            features = set().union(*map(known.__getitem__, set(WORD.findall(text.lower()))))
            total = self.bias + sum(map(self.weights.__getitem__, sorted(features)))
            return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

        return score


def train_model(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Voters, then the label model, then the linear classifier on its posteriors."""
    if not len(texts) or labels.min() == labels.max():
        return ToxicityModel({}, -3.0)
    known = Memo(word_features)
    features = [text_features(text, known) for text in texts]
    voters = Voters(features, labels)
    votes = np.array([voters.votes(*row) for row in zip(texts, features, strict=True)])
    posterior = fit_label_model(votes, first_guess(votes)).posterior(votes)
    return ToxicityModel(*train_linear(features, posterior))


def training_sample(docs: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Up to `limit` labelled training texts, chosen by the hash of their ids.

    An id that several rows share gives one text, the smallest, and the larger
    label, so no more than `limit` texts are ever collected.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out_column())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    # At most `limit` rows of two numbers, so every task can hold them.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    rows = texts.orderBy("doc_id").collect()
    return [row["text"] or "" for row in rows], np.array([row["toxic"] for row in rows], dtype=np.int64)


def toxicity_of(docs: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING_DOCUMENTS) -> Column:
    """The toxicity of the column `text`, from 0 to 1, by a model trained on the labelled documents.

    Only texts are inputs of a score: equal texts score alike, and a null text
    counts as empty.  Unless toxic and clean training documents exist, nothing
    speaks against any text, and all score low.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_model(*training_sample(docs, labels, limit)))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.value.scorer()
        for texts in batches:
            yield pd.Series([scorer(text or "") for text in texts], dtype="float64")

    return F.pandas_udf(score, "double")("text")


def score_documents(docs: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING_DOCUMENTS) -> DataFrame:
    """Score every document for toxicity: doc_id, held_out, score and predicted.

    Rows are independent; null ids are scored and count as not held out.  Other
    columns are ignored.
    """
    held_out = F.coalesce(held_out_column(), F.lit(False)).alias("held_out")
    scored = docs.select("doc_id", held_out, toxicity_of(docs, labels, limit).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
