"""Predict a place's activity category from its name."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.functions.taxonomy import CATEGORIES, PUBLISHED
from blockflow.operators.joins import join_aggregates
from blockflow.plans.dataset import Dataset
from blockflow.scratch import materialize

OTHER = "Other"
LABELS = (*CATEGORIES, OTHER)
# Smoothing pseudo-count: each word is treated as appearing in this many extra names, distributed by the label priors.
_PRIOR_NAMES = 5


def impute_place_category(
    spark: SparkSession, data_dir: str, holdout_every: int = 5
) -> DataFrame:
    """Impute a category for each place without a NAICS code, so that it does not have to be dropped.

    Labelled places whose ID is divisible by ``holdout_every`` form a holdout set. They are excluded from training and
    also get predictions, so that accuracy can be evaluated.
    """
    naics_code = F.col("naics_code")
    label = F.when(
        naics_code.isNotNull(), F.coalesce(PUBLISHED.category(naics_code), F.lit(OTHER))
    )
    is_holdout = F.col("place_id") % holdout_every == 0
    role = (
        F.when(naics_code.isNull(), "unlabelled")
        .when(is_holdout, "holdout")
        .otherwise("training")
    )
    named_places = (
        Dataset(spark, data_dir)
        .current_places("location_name", "naics_code")
        .dropna(subset="location_name")
    )
    places = materialize(
        named_places.select(
            "place_id", role.alias("role"), label.alias("label"), "location_name"
        )
    )
    return predict_labels(
        places.filter("role = 'training'"), places.filter("role != 'training'")
    )


def predict_labels(training_set: DataFrame, places: DataFrame) -> DataFrame:
    """Classify ``places`` with naive Bayes on name tokens, replacing ``location_name`` with the ``predicted`` label."""
    count_exprs = [F.count_if(F.col("label") == label).alias(label) for label in LABELS]
    label_counts = training_set.agg(*count_exprs).first()
    priors = {
        label: (label_counts[label] + 1) / (sum(label_counts) + len(LABELS))
        for label in LABELS
    }

    words = F.explode_outer(_tokenize(F.col("location_name"))).alias("word")
    word_counts = training_set.select("label", words).groupBy("word").agg(*count_exprs)

    def score_label(label: str) -> Column:
        word_score = F.log1p(
            F.coalesce(label, F.lit(0)) / (_PRIOR_NAMES * priors[label])
        )
        return F.struct(
            math.log(priors[label]) + F.sum(word_score), F.lit(label).alias("label")
        )

    group_keys = [name for name in places.columns if name != "location_name"]
    predicted = F.greatest(*map(score_label, LABELS))["label"].alias("predicted")
    return (
        join_aggregates(
            places.select(*group_keys, words), word_counts, ["word"], "left"
        )
        .groupBy(*group_keys)
        .agg(predicted)
    )


def _tokenize(name: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
