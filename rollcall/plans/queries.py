"""Build each warehouse table from a snapshot. Every function writes its table and returns the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.ingest.bronze import filter_loaded_as_of
from rollcall.plans import dimensions
from rollcall.plans.quarantine import build_quarantine
from rollcall.plans.silver import merge_silver, silver_table
from rollcall.snapshot import LAST_BUILD, ONE_WEEK, Snapshot
from rollcall.storage.scratch import new_scratch_folder
from rollcall.storage.table import Table


def _store(name: str, df: DataFrame) -> DataFrame:
    return Table(new_scratch_folder(df.sparkSession, name)).replace(df)


def silver_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from all of bronze, with one cleaned row per non-internal player."""
    return silver_table(new_scratch_folder(spark, "silver")).replace(
        Snapshot(spark, data_dir).silver
    )


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver as of one week before the last build, then incrementally merge the rows loaded since."""
    snapshot = Snapshot(spark, data_dir)
    silver = silver_table(new_scratch_folder(spark, "silver"))
    for run_at in (LAST_BUILD - ONE_WEEK, LAST_BUILD):
        merge_silver(
            silver,
            filter_loaded_as_of(snapshot.bronze, run_at),
            snapshot.country_codes,
            run_at,
        )
    return silver.read()


def quarantine_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table: invalid bronze rows from the last 30 days, each with its reason."""
    bronze = Snapshot(spark, data_dir).bronze_with_further_columns
    return _store("quarantine", build_quarantine(bronze, LAST_BUILD))


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension."""
    return _store(
        "dim_country",
        dimensions.build_dim_country(Snapshot(spark, data_dir).country_codes),
    )


def dim_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the platform dimension."""
    platforms = Snapshot(spark, data_dir).lookup("platforms")
    return _store("dim_platform", dimensions.build_dim_platform(platforms))


def dim_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the age band dimension."""
    age_bands = Snapshot(spark, data_dir).lookup("age_bands")
    return _store("dim_age_band", dimensions.build_dim_age_band(age_bands))


def dim_acquisition_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign dimension, including its organic and unknown members."""
    campaigns = Snapshot(spark, data_dir).lookup("campaigns")
    return _store(
        "dim_acquisition_channel", dimensions.build_dim_acquisition_channel(campaigns)
    )


def fact_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pseudonymized fact table."""
    return _store("fact", Snapshot(spark, data_dir).fact)
