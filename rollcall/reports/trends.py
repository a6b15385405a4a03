"""Time series reports on player registrations."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    floor,
    greatest,
    hour,
    lag,
    lit,
    sequence,
    sort_array,
    transform,
    try_divide,
    weekday,
    when,
)

from rollcall.functions.compare import share_of_group
from rollcall.functions.dates import days, week_start
from rollcall.operators.frames import fill_gaps
from rollcall.operators.joins import broadcast_if_small
from rollcall.schemas import DAY

HOURS_PER_WEEK = 7 * 24
# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def build_daily_series(
    players: DataFrame, start: date, end: date, platforms: DataFrame | None = None
) -> DataFrame:
    """Count daily ``registrations`` per platform from ``start`` to ``end`` inclusive, filling gaps with zero.

    Covers the platforms in the ``platforms`` lookup if given, otherwise those with a registration in the range.
    """
    counts = (
        players.filter(col(DAY).between(start, end))
        .groupBy("platform_code", DAY)
        .agg(F.count("*").alias("registrations"))
    )
    if platforms is not None:
        counts = platforms.select("platform_code").join(counts, "platform_code", "left")
    series = fill_gaps(
        counts, ["platform_code"], DAY, days(start, end), "registrations"
    )
    return series.select(DAY, "platform_code", "registrations")


def compute_platform_trend(
    details: DataFrame, platforms: DataFrame, start: date, end: date
) -> DataFrame:
    """Return each platform's daily series with a 7-day moving average, running total and week-over-week change."""
    window = Window.partitionBy("platform_code").orderBy(DAY)
    return build_daily_series(details, start, end, platforms).withColumns(
        {
            "average_7d": avg("registrations").over(window.rowsBetween(-6, 0)),
            "running_total": F.sum("registrations").over(window),
            "weekly_change": col("registrations")
            - lag("registrations", 7).over(window),
        }
    )


def compute_growth_by_channel(
    details: DataFrame, first_monday: date, num_weeks: int
) -> DataFrame:
    """Compute registrations, week-over-week growth and regional share per region, channel and week."""
    last_sunday = first_monday + timedelta(weeks=num_weeks, days=-1)
    counts = (
        details.filter(col(DAY).between(first_monday, last_sunday))
        .groupBy("region", "channel", week_start(DAY).alias("week_start"))
        .agg(F.count("*").alias("registrations"))
    )
    series = fill_gaps(
        counts,
        ["region", "channel"],
        "week_start",
        days(first_monday, last_sunday, 7),
        "registrations",
    )
    previous_count = lag("registrations").over(
        Window.partitionBy("region", "channel").orderBy("week_start")
    )
    return series.select(
        "week_start",
        "region",
        "channel",
        "registrations",
        try_divide(col("registrations") - previous_count, previous_count).alias(
            "growth"
        ),
        share_of_group("registrations", "region", "week_start").alias("region_share"),
    )


def count_by_hour_of_week(silver: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Count registrations per region for all 168 UTC hours of the week. ``day_of_week`` is 1 for Monday."""
    hour_of_week = (weekday("registered_at") * 24 + hour("registered_at")).alias("hour")
    counts = (
        silver.join(broadcast_if_small(country_codes), "country_code", "left")
        .groupBy("region", hour_of_week)
        .agg(F.count("*").alias("registrations"))
    )
    all_hours = sequence(lit(0), lit(HOURS_PER_WEEK - 1))
    return fill_gaps(counts, ["region"], "hour", all_hours, "registrations").select(
        "region",
        (floor(col("hour") / 24) + 1).cast("int").alias("day_of_week"),
        (col("hour") % 24).alias("hour_utc"),
        "registrations",
        share_of_group("registrations", "region").alias("share"),
    )


def _median(values: Column, size: int) -> Column:
    sorted_values = sort_array(values)
    return (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) / 2


def flag_anomalous_days(
    players: DataFrame,
    start: date,
    end: date,
    history_days: int = 14,
    threshold: float = 3.5,
) -> DataFrame:
    """Flag anomalous daily counts per platform using a robust z-score against the trailing median.

    Days without a full history window are dropped. Medians keep one spike from masking the next. The scale
    has a floor of one registration so that small changes in a flat series are not flagged.
    """
    trailing_window = (
        Window.partitionBy("platform_code").orderBy(DAY).rowsBetween(-history_days, -1)
    )
    deviations = transform("history", lambda count: F.abs(count - col("baseline")))
    scale = greatest(lit(1.0), MAD_TO_SIGMA * col("spread"))
    return (
        build_daily_series(players, start, end)
        .withColumn("history", collect_list("registrations").over(trailing_window))
        .filter(F.size("history") == history_days)
        .withColumn("baseline", _median(col("history"), history_days))
        .withColumn("spread", _median(deviations, history_days))
        .withColumn("score", (col("registrations") - col("baseline")) / scale)
        .withColumn("is_anomaly", F.abs("score") > threshold)
        .drop("history")
    )


def build_calendar_summary(
    fact: DataFrame, dim_date: DataFrame, end: date
) -> DataFrame:
    """Count registrations per calendar month through ``end``, with daily averages for weekdays and weekends."""
    daily_counts = fact.groupBy("date_key").agg(F.count("*").alias("players"))
    calendar = (
        dim_date.filter(col("date_day") <= end)
        .join(daily_counts, "date_key", "left")
        .fillna(0, "players")
    )
    return calendar.groupBy("year", "quarter", "year_month").agg(
        F.count("*").alias("days"),
        F.sum("players").alias("registrations"),
        avg(when(~col("is_weekend"), col("players"))).alias("weekday_average"),
        avg(when(col("is_weekend"), col("players"))).alias("weekend_average"),
    )
