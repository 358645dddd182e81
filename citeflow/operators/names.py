"""Learning which author-name spellings denote one person, and merging them.

A name is parsed into a family name and given-name parts ('Family, Given'
or 'Given Family'), with accents, case, dots and spacing folded away.  A
pair of names is described by symmetric features (same family, compatible
initials, conflicting full given names, family edit distance), so swapping
the two names cannot change a score.  A logistic regression learns the
weights from curated labels.

Clustering never compares all pairs: a name is scored only against the fuller
names that it can be an abbreviation of.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeflow.operators.citations import h_index
from citeflow.operators.graph import connected_components
from citeflow.session import durable

PARTS = T.StructType([
    T.StructField("family", T.StringType()),
    T.StructField("initials", T.StringType()),
    T.StructField("given", T.StringType()),
])

FEATURES = [
    "same_norm", "same_family", "family_distance", "same_first_initial",
    "initials_prefix", "same_initials", "full_given_conflict", "full_given_same", "no_given",
]


def _parser():
    def fold(text: str) -> str:
        text = unicodedata.normalize("NFKD", text)
        text = "".join(ch for ch in text if not unicodedata.combining(ch))
        return " ".join(text.casefold().replace(".", " ").split())

    def parse_one(name):
        if name is None:
            return {"family": None, "initials": None, "given": None}
        if "," in name:
            family, given = name.split(",", 1)
        else:
            words = name.split()
            family, given = (words[-1], " ".join(words[:-1])) if words else ("", "")
        family, given = fold(family), fold(given)
        tokens = given.split()
        full = " ".join(t for t in tokens if len(t) > 1)
        return {"family": family, "initials": "".join(t[0] for t in tokens), "given": full}

    def parse(names: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([parse_one(v) for v in names], columns=["family", "initials", "given"])

    return parse


# Name parsing is a small per-name Python helper (Unicode folding); the
# pairwise features below are Spark expressions.
parse_name = F.pandas_udf(_parser(), PARTS)


def pair_features(pairs: DataFrame, a: str = "name_a", b: str = "name_b") -> DataFrame:
    """Add the symmetric feature columns for names `a` and `b`."""
    p = pairs.withColumn("_pa", parse_name(F.col(a))).withColumn("_pb", parse_name(F.col(b)))
    fa, fb = F.col("_pa.family"), F.col("_pb.family")
    ia, ib = F.col("_pa.initials"), F.col("_pb.initials")
    ga, gb = F.col("_pa.given"), F.col("_pb.given")

    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False)).cast("double")

    longest = F.greatest(F.length(fa), F.length(fb), F.lit(1))
    return p.select(
        "*",
        flag(F.concat_ws(",", fa, ia, ga) == F.concat_ws(",", fb, ib, gb)).alias("same_norm"),
        flag(fa == fb).alias("same_family"),
        (F.levenshtein(fa, fb) / longest).cast("double").alias("family_distance"),
        flag(F.substring(ia, 1, 1) == F.substring(ib, 1, 1)).alias("same_first_initial"),
        flag(ia.startswith(ib) | ib.startswith(ia)).alias("initials_prefix"),
        flag(ia == ib).alias("same_initials"),
        flag((ga != "") & (gb != "") & (ga != gb)).alias("full_given_conflict"),
        flag((ga != "") & (ga == gb)).alias("full_given_same"),
        flag((ia == "") | (ib == "")).alias("no_given"),
    ).drop("_pa", "_pb")


def train_matcher(labelled: DataFrame) -> PipelineModel:
    """Fit the matcher on (name_a, name_b, same_author) rows.

    Logistic regression fitted by L-BFGS involves no random draw, so the
    same rows always give the same model.  Regularisation keeps the few
    wrong labels from pulling the weights far.
    """
    data = pair_features(labelled).withColumn("label", F.col("same_author").cast("double"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(maxIter=100, regParam=0.01, featuresCol="features", labelCol="label"),
    ])
    return model.fit(data)


def score_pairs(model: PipelineModel, pairs: DataFrame, a: str = "name_a", b: str = "name_b") -> DataFrame:
    """Add `score` (belief that the two names are one person) and `same_author_pred`."""
    scored = model.transform(pair_features(pairs, a, b))
    score = F.get(vector_to_array(F.col("probability")), 1)
    return scored.withColumn("score", score).withColumn("same_author_pred", F.col("score") >= 0.5).drop(
        *FEATURES, "features", "rawPrediction", "probability", "prediction"
    )


def holdout_split(labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows (pair_id mod 5 != 0) and held-out rows (pair_id mod 5 = 0)."""
    held = F.pmod(F.col("pair_id"), F.lit(5)) == 0
    return labels.where(~held), labels.where(held)


def accuracy(scored: DataFrame) -> DataFrame:
    """One row: the share of rows whose prediction equals the label."""
    return scored.agg(F.avg((F.col("same_author_pred") == F.col("same_author")).cast("double")).alias("accuracy"))


def shorter_forms(forms: DataFrame) -> DataFrame:
    """(family, initials, given, fuller, uses): every way to shorten a name form.

    Initials are cut from the right and given names are reduced to the first
    or left out, so a form has at most three shorter ones per initial.
    """
    cut = forms.where("initials != ''").select(
        "family", "given", F.col("form").alias("fuller"), F.col("n").alias("uses"), "initials",
        F.explode(F.sequence(F.lit(1), F.length("initials"))).alias("kept"),
    )
    given = F.array_distinct(F.array(F.col("given"), F.substring_index("given", " ", 1), F.lit("")))
    return cut.select("family", F.expr("left(initials, kept)").alias("initials"), F.explode(given).alias("given"), "fuller", "uses")


def cluster_names(names: DataFrame, model: PipelineModel) -> DataFrame:
    """(name, cluster): each spelling joined to the most used spelling of its person.

    `names` has (name, n) with n the spelling's number of uses.  Spellings
    that differ only in accents, case, dots or order are one form.  A short
    form ('Lee, J.') may stand for many people; it joins the most used of the
    fuller forms ('Lee, Jane', 'Lee, J. K.') that the matcher accepts for it,
    so it never merges two people with each other.  Fuller forms are found by
    an equality join on what they shorten to.
    """
    profile = ["family", "initials", "given"]
    parsed = durable(names.withColumn("_p", parse_name("name")).select("name", "n", "_p.*"))
    most_used = F.min(F.struct((-F.col("n")).alias("uses"), F.col("name")))["name"]
    forms = durable(parsed.groupBy(*profile).agg(most_used.alias("form"), F.sum("n").alias("n")))
    candidates = shorter_forms(forms).join(forms.select(*profile, "form"), profile).where("form != fuller")
    accepted = score_pairs(model, candidates.select("form", "fuller", "uses"), "form", "fuller").where("same_author_pred")
    chosen = accepted.groupBy("form").agg(F.max(F.struct("uses", "fuller"))["fuller"].alias("fuller"))
    people = connected_components(forms.select(F.col("form").alias("name")), chosen.select(F.col("form").alias("u"), F.col("fuller").alias("v")))
    person_of = forms.join(people.withColumnRenamed("name", "form"), "form").select(*profile, "component")
    placed = durable(parsed.join(person_of, profile).select("name", "n", "component"))
    heads = placed.groupBy("component").agg(most_used.alias("cluster"))
    return placed.join(heads, "component").select("name", "cluster")


def merged_h_index(author_pubs: DataFrame, clusters: DataFrame) -> DataFrame:
    """h-index per person: a cluster's spellings pool their publications, each counted once."""
    person_pubs = (
        author_pubs.join(clusters.select(F.col("name").alias("author"), "cluster"), "author")
        .groupBy("cluster", "cited_id")
        .agg(F.max("num_cited").alias("num_cited"))
        .select(F.col("cluster").alias("author"), "cited_id", "num_cited")
    )
    spellings = clusters.groupBy(F.col("cluster").alias("author")).agg(F.count("*").alias("n_spellings"))
    return h_index(person_pubs).join(spellings, "author").select(
        F.col("author").alias("person"), "h_index", F.col("n_spellings").cast("long")
    )
