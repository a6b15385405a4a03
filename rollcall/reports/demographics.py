"""Demographic reports on newly registered players."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    grouping_id,
    try_divide,
    when,
)

from rollcall.functions.cleaning import UNKNOWN_PLATFORM
from rollcall.functions.compare import share_of_group
from rollcall.functions.dates import age_at_registration, week_start, year_month
from rollcall.operators.frames import create_literal_df, unpivot_values
from rollcall.operators.suppression import suppress_small_counts
from rollcall.plans.dimensions import UNKNOWN_AGE_BAND
from rollcall.settings import DEFAULTS, Settings

CUBE_ATTRIBUTES = ("region", "platform_family", "age_band_label", "channel")
MIX_ATTRIBUTES = ("country_code", "platform_code", "age_band_label", "channel")


def monthly_cube(details: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute exact monthly subtotals for every subset of the cube attributes, suppressing small counts.

    ``rolled_up`` is the grouping ID, which distinguishes subtotal nulls from nulls in the data. It has a bit
    set for each rolled-up attribute, from 8 for region down to 1 for channel. Players are pre-aggregated,
    so only the counts are expanded into the 16 grouping sets.
    """
    month = year_month("registration_date").alias("year_month")
    grouping_sets = [
        ["year_month", *subset]
        for size in range(len(CUBE_ATTRIBUTES) + 1)
        for subset in combinations(CUBE_ATTRIBUTES, size)
    ]
    subtotals = (
        details.groupBy(month, *CUBE_ATTRIBUTES)
        .count()
        .groupingSets(grouping_sets, "year_month", *CUBE_ATTRIBUTES)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("registration_count"),
        )
        .select("year_month", "rolled_up", *CUBE_ATTRIBUTES, "registration_count")
    )
    return suppress_small_counts(
        subtotals, "registration_count", settings.min_cell_size
    )


def compute_platform_shares(
    silver: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count registrations per country, with each platform's share in a ``<code>_share`` column."""
    codes = dict.fromkeys([*settings.platform_aliases, UNKNOWN_PLATFORM])
    shares = (
        (count_if(col("platform_code") == code) / count("*")).alias(f"{code}_share")
        for code in codes
    )
    return silver.groupBy("country_code").agg(
        count("*").alias("registrations"), *shares
    )


def summarize_minor_consent(details: DataFrame) -> DataFrame:
    """Count minors, analytics consent responses and minors without consent per month and country."""
    consent = col("consent_analytics")
    is_minor = col("is_minor")
    conditions = {
        "minors": is_minor,
        "age_unknown": col("age_band_label") == UNKNOWN_AGE_BAND,
        "consented": consent,
        "declined": ~consent,
        "not_asked": consent.isNull(),
        "minors_without_consent": is_minor & ~consent.eqNullSafe(True),
    }
    return details.groupBy(
        year_month("registration_date").alias("year_month"), "country_code"
    ).agg(
        count("*").alias("players"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )


def compute_age_quartiles(silver: DataFrame) -> DataFrame:
    """Compute the mean and exact quartiles of age per country and platform.

    Uses a histogram of ages in whole years to avoid sorting or collecting each group's player rows.
    """
    group_cols = ("country_code", "platform_code")
    histogram = silver.groupBy(*group_cols, age_at_registration().alias("age")).count()
    known_age_count = when(col("age").isNotNull(), col("count")).otherwise(0)
    window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum(known_age_count).over(window.orderBy("age")),
            "with_age": F.sum(known_age_count).over(window),
        }
    )
    quartiles = (
        F.min(when(col("up_to") * 100 >= col("with_age") * percent, col("age"))).alias(
            f"age_p{percent}"
        )
        for percent in (25, 50, 75)
    )
    return cumulative.groupBy(*group_cols).agg(
        F.sum("count").alias("players"),
        F.sum(known_age_count).alias("with_age"),
        try_divide(F.sum(col("age") * col("count")), F.sum(known_age_count)).alias(
            "mean_age"
        ),
        *quartiles,
    )


def compute_mix_shift(
    details: DataFrame, first_monday: date, num_weeks: int
) -> DataFrame:
    """Measure week-over-week drift in each attribute's distribution, starting from the second week.

    ``distance`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones, and null
    if either week is empty.
    """
    weekly_counts = details.groupBy(
        week_start("registration_date").alias("week"), *MIX_ATTRIBUTES
    ).count()
    attribute_values = unpivot_values(
        {name: col(name) for name in MIX_ATTRIBUTES}, "attribute", "value"
    )
    is_current = col("week") == col("week_start")
    # Explode each count into two rows: "current" for its own week and "previous" for the following week.
    paired_counts = (
        weekly_counts.select("week", "count", attribute_values)
        .withColumn("week_start", explode(array("week", date_add("week", 7))))
        .groupBy("week_start", "attribute", "value")
        .agg(
            F.sum(when(is_current, col("count")).otherwise(0)).alias("current"),
            F.sum(when(~is_current, col("count")).otherwise(0)).alias("previous"),
        )
    )
    keys = ["week_start", "attribute"]
    shifts = (
        paired_counts.withColumn(
            "shift",
            F.abs(share_of_group("current", *keys) - share_of_group("previous", *keys)),
        )
        .groupBy(*keys)
        .agg(
            F.sum("current").alias("players"),
            F.sum("previous").alias("previous_players"),
            (F.sum("shift") / 2).alias("distance"),
        )
    )
    grid_rows = [
        (first_monday + timedelta(weeks=i), name)
        for i in range(1, num_weeks)
        for name in MIX_ATTRIBUTES
    ]
    grid = create_literal_df(
        details.sparkSession, grid_rows, "week_start date, attribute string"
    )
    return grid.join(shifts, keys, "left").fillna(0, ["players", "previous_players"])
