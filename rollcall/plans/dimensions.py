"""The five dimensions of the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, quarter, weekday, year

from rollcall.clock import to_utc_date
from rollcall.functions.dates import days, week_start, year_month
from rollcall.functions.keys import date_key, surrogate_key
from rollcall.operators.frames import create_literal_df
from rollcall.schemas import LOOKUPS
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.lookups import Lookups

ORGANIC_CAMPAIGN = "__organic__"
UNKNOWN_CAMPAIGN = "__unknown__"
UNKNOWN_AGE_BAND = "Unknown"

# Default (campaign, channel, partner) members for players with no campaign or one missing from the lookup.
CATCH_ALL_CAMPAIGNS = (
    (ORGANIC_CAMPAIGN, "Organic", "None"),
    (UNKNOWN_CAMPAIGN, "Unknown", "Unknown"),
)

# Key column of each dimension. The fact table's foreign key has the same name.
DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_country": "country_key",
    "dim_platform": "platform_key",
    "dim_age_band": "age_band_key",
    "dim_acquisition_channel": "channel_key",
}
# Natural key of each lookup dimension, hashed to produce its surrogate key.
NATURAL_KEYS = {
    "dim_country": "country_code",
    "dim_platform": "platform_code",
    "dim_age_band": "age_band_label",
    "dim_acquisition_channel": "campaign_id",
}

Dimensions = Mapping[str, DataFrame]

_SATURDAY = 5


def build_dim_date(
    spark: SparkSession, run_at: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the date dimension: one row per day from the calendar start through the run date plus the horizon."""
    end_date = to_utc_date(run_at) + timedelta(days=settings.calendar_horizon_days)
    calendar_df = spark.range(1, numPartitions=1).select(
        explode(days(settings.calendar_start, end_date)).alias("date_day")
    )
    return calendar_df.select(
        date_key("date_day").alias("date_key"),
        "date_day",
        week_start("date_day").cast("timestamp").alias("week_start"),
        year_month("date_day").alias("year_month"),
        quarter("date_day").alias("quarter"),
        year("date_day").alias("year"),
        (weekday("date_day") >= _SATURDAY).alias("is_weekend"),
    )


def _keyed(
    df: DataFrame, key_col: str, natural_key: str, *attributes: str
) -> DataFrame:
    return df.select(
        surrogate_key(natural_key).alias(key_col), natural_key, *attributes
    )


def build_dim_country(country_codes: DataFrame) -> DataFrame:
    """Build the country dimension, including each country's reporting region."""
    return _keyed(
        country_codes, "country_key", "country_code", "country_name", "region"
    )


def build_dim_platform(platforms: DataFrame) -> DataFrame:
    """Build the platform dimension, including each platform's family."""
    return _keyed(platforms, "platform_key", *LOOKUPS["platforms"].names)


def build_dim_age_band(age_bands: DataFrame) -> DataFrame:
    """Build the age band dimension, including each band's bounds and display order."""
    return _keyed(age_bands, "age_band_key", *LOOKUPS["age_bands"].names)


def build_dim_acquisition_channel(campaigns: DataFrame) -> DataFrame:
    """Build the acquisition channel dimension with its two catch-all members. It is keyed by campaign, not channel."""
    schema = LOOKUPS["campaigns"]
    known_campaigns = campaigns.filter(
        ~col("campaign_id").isin(ORGANIC_CAMPAIGN, UNKNOWN_CAMPAIGN)
    )
    catch_all_df = create_literal_df(
        campaigns.sparkSession, CATCH_ALL_CAMPAIGNS, schema
    )
    return _keyed(
        known_campaigns.select(*schema.names).union(catch_all_df),
        "channel_key",
        *schema.names,
    )


def lookup_dimensions(lookups: Lookups) -> dict[str, DataFrame]:
    """Build the four lookup-based dimensions, keyed by table name."""
    return {
        "dim_country": build_dim_country(lookups.country_codes),
        "dim_platform": build_dim_platform(lookups.platforms),
        "dim_age_band": build_dim_age_band(lookups.age_bands),
        "dim_acquisition_channel": build_dim_acquisition_channel(lookups.campaigns),
    }
