"""Analytics report queries that run against a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.plans.dimensions import build_dim_date
from rollcall.reports import campaigns, demographics, trends, versions
from rollcall.snapshot import (
    LAST_BUILD,
    LAST_COMPLETE_DAY,
    ONE_DAY,
    ONE_WEEK,
    OPENING_DAY,
    Snapshot,
)
from rollcall.storage.scratch import new_scratch_folder
from rollcall.storage.table import Table

# The game launched on a Monday.
COMPLETE_WEEKS = (LAST_COMPLETE_DAY + ONE_DAY - OPENING_DAY) // ONE_WEEK


def registration_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized, pseudonymized row per player."""
    return Snapshot(spark, data_dir).details


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations per platform for each complete day, with a moving average and running total."""
    snapshot = Snapshot(spark, data_dir)
    return trends.compute_platform_trend(
        snapshot.details, snapshot.lookups.platforms, OPENING_DAY, LAST_COMPLETE_DAY
    )


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week growth by region and channel, for complete weeks only."""
    return trends.compute_growth_by_channel(
        Snapshot(spark, data_dir).details, OPENING_DAY, COMPLETE_WEEKS
    )


def monthly_calendar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations per month of the date dimension, with weekday and weekend averages."""
    fact = Snapshot(spark, data_dir).fact
    return trends.build_calendar_summary(
        fact, build_dim_date(spark, LAST_BUILD), LAST_COMPLETE_DAY
    )


def signup_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations by region and hour of week, for scheduling campaigns and maintenance."""
    snapshot = Snapshot(spark, data_dir)
    return trends.count_by_hour_of_week(snapshot.silver, snapshot.country_codes)


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag volume spikes and drops per platform, which pass reconciliation because they match the source."""
    return trends.flag_anomalous_days(
        Snapshot(spark, data_dir).silver, OPENING_DAY, LAST_COMPLETE_DAY
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a scorecard for every campaign."""
    snapshot = Snapshot(spark, data_dir)
    return campaigns.build_campaign_scorecard(
        snapshot.details, snapshot.dimensions["dim_acquisition_channel"]
    )


def top_campaigns_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three campaigns by registrations for each week and region."""
    return campaigns.rank_weekly_campaigns(Snapshot(spark, data_dir).details)


def monthly_demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize monthly subtotals, since aggregating in the dashboard would omit suppressed cells."""
    cube = demographics.monthly_cube(Snapshot(spark, data_dir).details)
    return Table(new_scratch_folder(spark, "gold") / "monthly_cube").replace(cube)


def platform_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's share of registrations per country."""
    return demographics.compute_platform_shares(Snapshot(spark, data_dir).silver)


def minor_consent_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of minors and consent responses per country, for the legal team."""
    return demographics.summarize_minor_consent(Snapshot(spark, data_dir).details)


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize age at registration per country and platform, as a basis for choosing age bands."""
    return demographics.compute_age_quartiles(Snapshot(spark, data_dir).silver)


def demographic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week drift in new player demographics, for complete weeks only."""
    return demographics.compute_mix_shift(
        Snapshot(spark, data_dir).details, OPENING_DAY, COMPLETE_WEEKS
    )


def app_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily client version shares among new players, to track adoption of the latest version."""
    return versions.compute_version_adoption(Snapshot(spark, data_dir).silver)
