"""Predict a player's age band and consent from their other attributes.

All features are categorical values from the lookups, so the number of *profiles* (feature combinations) is bounded.
Models train on one weighted row per profile and label. Each profile is scored once and joined back to the players.
Both models are logistic regressions, whose probabilities stay calibrated even though the features are correlated.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_entries,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from rollcall.operators.joins import broadcast_if_small
from rollcall.plans.dimensions import UNKNOWN_AGE_BAND
from rollcall.storage.scratch import materialize, staged

# Each model predicts one of these from the others. Regions and individual campaigns are excluded
# because they would mostly add noise on top of country and channel.
FEATURE_COLUMNS = (
    "country_code",
    "platform_code",
    "channel",
    "age_band_label",
    "consent_analytics",
)
MIN_PROBABILITY = 1e-6


def predict_age_bands(details_df: DataFrame, train_before: date) -> DataFrame:
    """Predict the age band for players of unknown age and for the holdout set, registered from ``train_before`` on."""
    is_training = (col("registration_date") < train_before) & (
        col("age_band_label") != UNKNOWN_AGE_BAND
    )
    band_scores = transform(
        map_entries("chances"),
        lambda entry: struct(entry.value, entry.key.alias("band")),
    )
    predicted_band = array_max(band_scores)["band"].alias("predicted_band")
    scored_df = _fit_predict(details_df, is_training, "age_band_label", predicted_band)
    return scored_df.filter(~is_training).select(
        "player_key", "age_band_label", "predicted_band"
    )


def predict_consent(details_df: DataFrame, train_before: date) -> DataFrame:
    """Predict each player's consent ``probability``, for inverse propensity weighting of consent-only counts."""
    is_training = (col("registration_date") < train_before) & col(
        "consent_analytics"
    ).isNotNull()
    p_true, p_false = (
        try_element_at("chances", lit(label)) for label in ("true", "false")
    )
    raw_probability = coalesce(p_true, 1 - p_false, lit(0.5))
    probability = least(
        greatest(raw_probability, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY)
    ).alias("probability")
    scored_df = _fit_predict(details_df, is_training, "consent_analytics", probability)
    return scored_df.select(
        "player_key",
        "consent_analytics",
        is_training.alias("is_training"),
        "probability",
    )


def _encode_profile(feature_columns: Sequence[str]) -> Column:
    """Encode features as an array of ``name=value`` strings. Null is its own category, encoded as just the name."""
    return array(
        *(
            concat_ws("=", lit(name), col(name).cast("string"))
            for name in feature_columns
        )
    )


def _fit_predict(
    details_df: DataFrame, is_training: Column, target: str, prediction: Column
) -> DataFrame:
    """Fit ``target`` on the training rows and add ``prediction``, derived from the profile's ``chances``, to each row."""
    players_df = details_df.withColumn(
        "profile", _encode_profile([name for name in FEATURE_COLUMNS if name != target])
    )
    counts_df = players_df.groupBy(
        "profile", col(target).cast("string").alias("target")
    ).agg(count_if(is_training).alias("weight"))
    with staged(details_df.sparkSession, counts_df) as staged_counts_df:
        predictions_df = materialize(
            _score_profiles(staged_counts_df).select("profile", prediction)
        )
    return players_df.join(broadcast_if_small(predictions_df), "profile")


def _score_profiles(counts_df: DataFrame) -> DataFrame:
    """Return each profile with ``chances``, a map from each training label (as a string) to its probability.

    Categories not seen in training are ignored.
    """
    train_df = counts_df.filter(col("weight") > 0)
    profiles_df = counts_df.select("profile").distinct()
    labels, vocabulary = (
        train_df.select("target", explode("profile").alias("category"))
        .agg(sort_array(collect_set("target")), sort_array(collect_set("category")))
        .first()
    )
    label_array = lit(labels).cast("array<string>")
    if len(labels) < 2:
        return profiles_df.withColumn(
            "chances", map_from_arrays(label_array, array_repeat(lit(1.0), len(labels)))
        )
    encoder = CountVectorizerModel.from_vocabulary(vocabulary, "profile", "features")
    labeled_df = train_df.withColumn(
        "label", array_position(label_array, col("target")) - 1
    )
    regression = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4)
    model = PipelineModel([encoder, regression.fit(encoder.transform(labeled_df))])
    probabilities = map_from_arrays(label_array, vector_to_array(col("probability")))
    return model.transform(profiles_df).select(
        "profile", probabilities.alias("chances")
    )
