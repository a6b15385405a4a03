"""The fact table: one pseudonymized row per player, without raw ID, birth year or time of day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from rollcall.functions.dates import age_at_registration
from rollcall.functions.keys import date_key, pseudonymize, surrogate_key
from rollcall.operators.joins import broadcast_if_small
from rollcall.plans.dimensions import (
    DIMENSION_KEYS,
    NATURAL_KEYS,
    ORGANIC_CAMPAIGN,
    UNKNOWN_AGE_BAND,
    UNKNOWN_CAMPAIGN,
    Dimensions,
    lookup_dimensions,
)
from rollcall.sources.lookups import InvalidLookup, Lookups

# Each band becomes a branch of one expression, so reject lookups far larger than a hand-maintained table would be.
_MAX_AGE_BANDS = 1000


def with_age_band(
    silver: DataFrame, age_bands: DataFrame, output_col: str = "age_band_label"
) -> DataFrame:
    """Add each player's age band, defaulting to unknown. If bands overlap, use the label that sorts first."""
    bounded_df = age_bands.select("age_band_label", "min_age", "max_age").dropna()
    bands = bounded_df.filter(col("age_band_label") != UNKNOWN_AGE_BAND).take(
        _MAX_AGE_BANDS + 1
    )
    if len(bands) > _MAX_AGE_BANDS:
        raise InvalidLookup(f"age_bands has more than {_MAX_AGE_BANDS} rows")
    band_exprs = (
        when(col("_age").between(min_age, max_age), label)
        for label, min_age, max_age in sorted(bands)
    )
    with_age_df = silver.withColumn("_age", age_at_registration())
    return with_age_df.withColumn(
        output_col, coalesce(*band_exprs, lit(UNKNOWN_AGE_BAND))
    ).drop("_age")


def with_campaign_member(silver: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add ``campaign_member``: the player's campaign if it is in the lookup, otherwise a catch-all member."""
    lookup_df = broadcast_if_small(
        campaigns.select(col("campaign_id").alias("_listed"))
    )
    catch_all = when(col("campaign_id").isNull(), ORGANIC_CAMPAIGN).otherwise(
        UNKNOWN_CAMPAIGN
    )
    joined_df = silver.join(lookup_df, col("campaign_id") == col("_listed"), "left")
    return joined_df.withColumn("campaign_member", coalesce("_listed", catch_all)).drop(
        "_listed"
    )


def _with_natural_keys(silver: DataFrame, lookups: Lookups, salt: str) -> DataFrame:
    """Return each player's pseudonymized key and their natural key for each dimension."""
    return with_campaign_member(
        with_age_band(silver, lookups.age_bands), lookups.campaigns
    ).select(
        pseudonymize("player_id", salt).alias("player_key"),
        "registration_date",
        "platform_code",
        "country_code",
        "age_band_label",
        col("campaign_member").alias("campaign_id"),
        "consent_analytics",
    )


def build_fact(silver: DataFrame, lookups: Lookups, salt: str) -> DataFrame:
    """Build one fact row per silver row without a shuffle. Consent is passed through, not used as a filter."""
    return _with_natural_keys(silver, lookups, salt).select(
        "player_key",
        date_key("registration_date").alias("date_key"),
        surrogate_key("platform_code").alias("platform_key"),
        surrogate_key("country_code").alias("country_key"),
        surrogate_key("age_band_label").alias("age_band_key"),
        surrogate_key("campaign_id").alias("channel_key"),
        "registration_date",
        "consent_analytics",
    )


def denormalize_fact(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Join the fact table to the four lookup dimensions to produce its *details*. Unmatched rows are dropped."""
    return _join_dimensions(fact, dimensions, DIMENSION_KEYS)


def build_details_from_silver(
    silver: DataFrame, lookups: Lookups, salt: str
) -> DataFrame:
    """Build the ``denormalize_fact`` output when no fact table is stored. Avoids hashing four keys per row."""
    return _join_dimensions(
        _with_natural_keys(silver, lookups, salt),
        lookup_dimensions(lookups),
        NATURAL_KEYS,
    )


def _join_dimensions(
    df: DataFrame, dimensions: Dimensions, join_keys: Mapping[str, str]
) -> DataFrame:
    for name in NATURAL_KEYS:
        df = df.join(broadcast_if_small(dimensions[name]), join_keys[name])
    return df.select(
        "player_key",
        "registration_date",
        "country_code",
        "country_name",
        "region",
        "platform_code",
        "platform_name",
        "platform_family",
        "age_band_label",
        col("sort_order").alias("age_band_sort"),
        "is_minor",
        "campaign_id",
        "channel",
        "partner",
        "consent_analytics",
    )
