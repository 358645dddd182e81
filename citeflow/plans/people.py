"""Author identity: the learned name matcher, name clusters and per-person h-index."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.functions.scalar import is_named, merge_authors
from citeflow.operators import names as N
from citeflow.operators.citations import author_publications_from
from citeflow.session import fresh_path
from citeflow.sources.tables import NAME_PAIR_LABELS, analytic_publications, read_table


def fit_matcher(spark: SparkSession, folder: str, model_path: str | None = None) -> tuple[str, float]:
    """Train on the training rows, save the model, and measure it on the held-out rows.

    Returns the saved model's path and its held-out accuracy; the accuracy is
    also written beside the model.
    """
    labels = read_table(spark, folder, NAME_PAIR_LABELS)
    train, held = N.holdout_split(labels)
    model = N.train_matcher(train)
    model_path = model_path or fresh_path(spark, "name_matcher")
    model.write().save(f"{model_path}/model")
    measured = N.accuracy(N.score_pairs(PipelineModel.load(f"{model_path}/model"), held))
    measured.write.mode("errorifexists").json(f"{model_path}/holdout_accuracy")
    return model_path, float(measured.first()["accuracy"] or 0.0)


def load_matcher(model_path: str) -> PipelineModel:
    return PipelineModel.load(f"{model_path}/model")


def author_name_matcher(spark: SparkSession, folder: str) -> DataFrame:
    """Score every labelled pair with a matcher trained on the training rows only."""
    model_path, _ = fit_matcher(spark, folder)
    labels = read_table(spark, folder, NAME_PAIR_LABELS)
    return N.score_pairs(load_matcher(model_path), labels).select("pair_id", "score", "same_author_pred")


def corpus_names(pubs: DataFrame) -> DataFrame:
    """Every credited spelling with its number of uses."""
    return (
        pubs.select(F.explode(merge_authors()).alias("name"))
        .where(is_named("name"))
        .groupBy("name")
        .agg(F.count("*").alias("n"))
    )


def author_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """(name, cluster, cluster_size): every spelling with the head spelling of its person."""
    model = load_matcher(fit_matcher(spark, folder)[0])
    clusters = N.cluster_names(corpus_names(analytic_publications(spark, folder)), model)
    sizes = clusters.groupBy("cluster").agg(F.count("*").cast("long").alias("cluster_size"))
    return clusters.join(sizes, "cluster").select("name", "cluster", "cluster_size")


def merged_author_h_index(spark: SparkSession, folder: str) -> DataFrame:
    """(person, h_index, n_spellings): h-index after merging a person's spellings."""
    pubs = analytic_publications(spark, folder)
    model = load_matcher(fit_matcher(spark, folder)[0])
    clusters = N.cluster_names(corpus_names(pubs), model)
    return N.merged_h_index(author_publications_from(pubs), clusters)
