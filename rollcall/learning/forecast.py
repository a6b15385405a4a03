"""Short-term registration forecast: each platform's current level multiplied by its weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    median,
    try_divide,
    weekday,
    when,
)

from rollcall.reports.trends import build_daily_series
from rollcall.schemas import DAY

LEVEL_DAYS = 21


def forecast_by_platform(
    players_df: DataFrame, train_start: date, train_end: date, horizon_days: int
) -> DataFrame:
    """Fit on ``train_start`` through ``train_end`` and return ``forecast`` and ``actual`` for the next ``horizon_days``.

    A weekday's seasonal index (``rhythm``) is its median ratio to the centered 7-day moving average. The level is the
    deseasonalized median of the last three weeks. Medians are robust to launch spikes, bot bursts and outages.
    """
    platform_window = Window.partitionBy("platform_code")
    centered_window = platform_window.orderBy(DAY).rowsBetween(-3, 3)
    weekday_window = Window.partitionBy("platform_code", weekday(DAY))
    is_recent = col(DAY) > train_end - timedelta(days=LEVEL_DAYS)
    fitted_df = (
        build_daily_series(
            players_df, train_start, train_end + timedelta(days=horizon_days)
        )
        .withColumn("known", when(col(DAY) <= train_end, col("registrations")))
        .withColumn("ratio", try_divide("known", avg("known").over(centered_window)))
        .withColumn("rhythm", median("ratio").over(weekday_window))
        .withColumn(
            "level",
            median(when(is_recent, try_divide("known", "rhythm"))).over(
                platform_window
            ),
        )
        .withColumn("has_history", F.sum("known").over(platform_window) > 0)
    )
    return fitted_df.filter(col("has_history") & (col(DAY) > train_end)).select(
        "platform_code",
        DAY,
        col("registrations").alias("actual"),
        coalesce(col("level") * col("rhythm"), lit(0.0)).alias("forecast"),
    )
