"""Evaluate new age bands against the full history. To restate gold with them, rebuild it in a separate folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from rollcall.functions.dates import year_month
from rollcall.plans.fact import with_age_band


def add_oldest_age_band(
    age_bands: DataFrame, label: str, min_age: int, max_age: int
) -> DataFrame:
    """Add a new oldest age band, sorted last, and cap the other bands at ``min_age - 1``."""
    other_bands = age_bands.filter(col("age_band_label") != label)
    oldest_band = other_bands.agg(
        lit(label).alias("age_band_label"),
        lit(min_age).alias("min_age"),
        lit(max_age).alias("max_age"),
        lit(False).alias("is_minor"),
        (coalesce(F.max("sort_order"), lit(0)) + 1).alias("sort_order"),
    )
    capped_max_age = when(col("max_age") >= min_age, min_age - 1).otherwise(
        col("max_age")
    )
    return other_bands.withColumn("max_age", capped_max_age).unionByName(oldest_band)


def count_band_transitions(
    silver: DataFrame, old_bands: DataFrame, new_bands: DataFrame
) -> DataFrame:
    """Count players by registration month, old band and new band, including those whose band is unchanged."""
    with_bands = with_age_band(
        with_age_band(silver, old_bands, "old_band"), new_bands, "new_band"
    )
    month = year_month("registration_date").alias("year_month")
    return with_bands.groupBy(month, "old_band", "new_band").agg(
        count("*").alias("players")
    )
