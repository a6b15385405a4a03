"""Client version adoption among newly registered players."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, split, when

_VERSION_PATTERN = r"\A[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}\z"


def parse_version(column: str) -> Column:
    """Parse a version such as 1.10.0 into three integers that sort in release order, or null if malformed."""
    return when(
        col(column).rlike(_VERSION_PATTERN), split(column, r"\.").try_cast("array<int>")
    )


def compute_version_adoption(silver: DataFrame) -> DataFrame:
    """Compute each version's share of daily registrations per platform, and flag the newest version to date.

    Versions are free text and may have high cardinality, so the running maximum is computed over daily
    aggregates instead of per-version rows.
    """
    keys = ["registration_date", "platform_code"]
    counts = silver.groupBy(*keys, "app_version").agg(count("*").alias("registrations"))
    cumulative_window = Window.partitionBy("platform_code").orderBy("registration_date")
    daily_stats = (
        counts.groupBy(*keys)
        .agg(
            F.sum("registrations").alias("day_total"),
            F.max(parse_version("app_version")).alias("newest"),
        )
        .withColumn("newest", F.max("newest").over(cumulative_window))
    )
    return counts.join(daily_stats, keys).select(
        *counts.columns,
        (col("registrations") / col("day_total")).alias("share"),
        coalesce(parse_version("app_version") == col("newest"), lit(False)).alias(
            "is_newest"
        ),
    )
