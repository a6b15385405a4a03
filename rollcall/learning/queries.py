"""Models fitted to a snapshot, with the last weeks held out to evaluate predictions against actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.learning.classifiers import (
    FEATURE_COLUMNS,
    predict_age_bands,
    predict_consent,
)
from rollcall.learning.forecast import forecast_by_platform
from rollcall.learning.segments import segment_countries
from rollcall.snapshot import (
    LAST_COMPLETE_DAY,
    ONE_DAY,
    ONE_WEEK,
    OPENING_DAY,
    Snapshot,
)
from rollcall.storage.scratch import materialize

FORECAST_HORIZON = 2 * ONE_WEEK
FIRST_TEST_DAY = LAST_COMPLETE_DAY + ONE_DAY - 4 * ONE_WEEK


def _load_player_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the features so they are derived from bronze only once for both training and scoring."""
    return materialize(
        Snapshot(spark, data_dir).details.select(
            "player_key", "registration_date", *FEATURE_COLUMNS
        )
    )


def forecast_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual registrations per platform for the last two weeks, trained on earlier data."""
    silver_df = Snapshot(spark, data_dir).silver
    return forecast_by_platform(
        silver_df,
        OPENING_DAY,
        LAST_COMPLETE_DAY - FORECAST_HORIZON,
        FORECAST_HORIZON.days,
    )


def impute_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an age band for players missing one and for all players registered in the last four weeks."""
    return predict_age_bands(_load_player_features(spark, data_dir), FIRST_TEST_DAY)


def consent_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's probability of consenting to analytics, holding out the last four weeks from training."""
    return predict_consent(_load_player_features(spark, data_dir), FIRST_TEST_DAY)


def country_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries into four market segments."""
    return segment_countries(Snapshot(spark, data_dir).silver)
