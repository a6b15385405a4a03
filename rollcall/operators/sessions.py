"""Sessionize events by inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros

from rollcall.functions.dates import floor_divide


def merge_sessions(
    intervals_df: DataFrame, key_cols: Sequence[str], max_gap: timedelta, size: str
) -> DataFrame:
    """Merge each key's intervals (``first_at`` to ``last_at``) that are at most ``max_gap`` apart, summing ``size``.

    Events are zero-length intervals and sessions are also intervals, so sessions can be extended with events in
    any order. Intervals starting in the same time bucket of width ``max_gap`` always merge and are pre-aggregated
    before the shuffle. Each window partition therefore has at most one row per bucket, regardless of event count.
    """
    agg_exprs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum(size).alias(size),
    ]
    bucket = floor_divide(unix_micros("first_at"), max_gap // timedelta(microseconds=1))
    window_spec = Window.partitionBy(*key_cols).orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.groupBy(*key_cols, bucket)
        .agg(*agg_exprs)
        .withColumn("after_pause", col("first_at") > prev_max_end + lit(max_gap))
        .withColumn("session", count_if("after_pause").over(window_spec))
        .groupBy(*key_cols, "session")
        .agg(*agg_exprs)
        .drop("session")
    )
