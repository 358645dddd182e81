"""The label model corrects labels, and training stays within its bound."""

import random

import numpy as np
from pyspark.sql import functions as F

from citeflow.llm import toxicity


def made_up_texts(n=600, wrong=0.05, seed=3):
    """Invented texts, a fifth of them abusive, with some labels turned round: (texts, labels, truth)."""
    rng = random.Random(seed)
    neutral = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    abusive = ["idiot", "moron", "vileword", "grubface", "snotling", "dimwitted", "hateful", "rotten"]
    truth = np.array([rng.random() < 0.2 for _ in range(n)], dtype=np.int64)
    texts = [" ".join(rng.sample(neutral, 20) + (rng.sample(abusive, 4) if t else [])) for t in truth]
    turned = np.array([rng.random() < wrong for _ in range(n)])
    return texts, np.where(turned, 1 - truth, truth), truth


def test_votes_overrule_wrong_labels():
    texts, labels, truth = made_up_texts()
    features = [toxicity.text_features(text, toxicity.Memo(toxicity.word_features)) for text in texts]
    voters = toxicity.Voters(features, labels)
    votes = np.array([voters.votes(*row) for row in zip(texts, features, strict=True)])
    posterior = toxicity.fit_label_model(votes, toxicity.first_guess(votes)).posterior(votes)
    corrected = (posterior >= 0.5) == truth
    assert (labels != truth).sum() > 15
    assert corrected.mean() > 0.99 > (labels == truth).mean()


def test_an_id_that_many_rows_share_gives_one_text(spark):
    docs = spark.range(3000).select((F.col("id") % 3 + 1).alias("doc_id"), F.concat(F.lit("text "), F.col("id").cast("string")).alias("text"))
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, None), (None, 1)], "doc_id long, toxic int")
    texts, found = toxicity.training_sample(docs, labels)
    assert (texts, found.tolist()) == (["text 0", "text 1"], [1, 0])
    texts, _ = toxicity.training_sample(docs.withColumn("text", F.lit(None).cast("string")), labels, limit=1)
    assert texts == [""]
