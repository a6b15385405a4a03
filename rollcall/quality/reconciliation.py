"""Reconcile daily warehouse player counts against the source control totals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from rollcall.clock import to_utc_date
from rollcall.operators.dedupe import last_per_key
from rollcall.operators.frames import union_all
from rollcall.schemas import DAY
from rollcall.settings import DEFAULTS, Settings

REPORT_KEY = (DAY, "shard_id")
REPORT_ORDER = ("_ingested_at", "_source_file", "registration_count")


def _with_shard_id(source_counts: DataFrame) -> DataFrame:
    """Add ``shard_id`` to the control totals if it is missing, treating the source as a single shard."""
    if "shard_id" in source_counts.columns:
        return source_counts
    return source_counts.withColumn("shard_id", lit(0).cast("bigint"))


def get_latest_reports(source_counts: DataFrame) -> DataFrame:
    """Return the latest report per day and shard. Each day is reported repeatedly and may be revised."""
    return last_per_key(_with_shard_id(source_counts), REPORT_KEY, REPORT_ORDER)


def compute_source_totals(reports: DataFrame) -> DataFrame:
    """Compute the daily ``source_count``. Expects one report per day and shard."""
    return reports.groupBy(DAY).agg(F.sum("registration_count").alias("source_count"))


def compute_warehouse_totals(players: DataFrame) -> DataFrame:
    """Compute the unsuppressed daily ``warehouse_count`` from silver or the fact table."""
    return players.groupBy(DAY).agg(count("*").alias("warehouse_count"))


def join_daily_totals(
    source_totals: DataFrame, warehouse_totals: DataFrame, how: str = "left"
) -> DataFrame:
    """Join source and warehouse totals by day, filling a missing ``warehouse_count`` with 0."""
    return source_totals.join(warehouse_totals, DAY, how).fillna(0, "warehouse_count")


def is_drifting(settings: Settings = DEFAULTS) -> Column:
    """Return whether the totals differ by more than one player and by more than the unrounded tolerance."""
    abs_diff = F.abs(col("source_count") - col("warehouse_count"))
    return (abs_diff > 1) & (
        abs_diff > col("source_count") * lit(settings.reconcile_tolerance)
    )


def find_drifting_days(
    source_counts: DataFrame,
    players: DataFrame,
    run_at: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return recent complete days that fail reconciliation. Days the source never reported are skipped."""
    is_recent = col(DAY).between(
        to_utc_date(run_at, settings.reconcile_days), to_utc_date(run_at, 1)
    )
    source_totals = compute_source_totals(
        get_latest_reports(source_counts.filter(is_recent))
    )
    return join_daily_totals(
        source_totals, compute_warehouse_totals(players.filter(is_recent))
    ).filter(is_drifting(settings))


def compare_all_days(
    source_counts: DataFrame, players: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare totals for every day in either input, with the first and latest source counts and a status."""
    report = struct(*REPORT_ORDER)
    source_totals = (
        _with_shard_id(source_counts)
        .groupBy(*REPORT_KEY)
        .agg(F.min(report).alias("first"), F.max(report).alias("last"))
        .groupBy(DAY)
        .agg(
            F.sum("first.registration_count").alias("first_source_count"),
            F.sum("last.registration_count").alias("source_count"),
        )
    )
    status = when(col("source_count").isNull(), "no_source").when(
        is_drifting(settings), "drift"
    )
    return join_daily_totals(
        source_totals, compute_warehouse_totals(players), "full"
    ).withColumn("status", status.otherwise("ok"))


def summarize_revisions_by_age(source_counts: DataFrame) -> DataFrame:
    """Summarize the number and size of count revisions by ``days_after``, the days from registration to report.

    This shows when daily counts stabilize, and so how long the reconciliation lookback should be. A shard
    reports each day about once per extract, which bounds the window partition size.
    """
    previous_count = lag("registration_count").over(
        Window.partitionBy(*REPORT_KEY).orderBy(*REPORT_ORDER)
    )
    change = coalesce(col("registration_count") - previous_count, lit(0))
    return (
        _with_shard_id(source_counts)
        .select(
            datediff("ingest_date", DAY).alias("days_after"), change.alias("change")
        )
        .groupBy("days_after")
        .agg(
            count("*").alias("reports"),
            count_if(col("change") != 0).alias("revisions"),
            F.sum(greatest("change", lit(0))).alias("accounts_added"),
            F.sum(greatest(-col("change"), lit(0))).alias("accounts_removed"),
        )
    )


def explain_drift(accounts: DataFrame, silver: DataFrame) -> DataFrame:
    """Break down the daily difference between source and warehouse counts by cause.

    Counted only by the source: ``null_ids``, ``repeated_ids``, IDs with a different date in silver
    (``other_date``) and IDs missing from silver (``not_loaded``). Counted only by the warehouse: players
    since ``deleted`` from the source, and players ``uncounted`` by the source for any other reason.
    """
    source_date = when(~col("is_internal"), to_date("created_at")).alias("source_date")
    source_id_counts = accounts.groupBy("player_id", source_date).agg(
        count("*").alias("source_rows")
    )
    players = silver.select("player_id", col(DAY).alias("player_date"))

    # After aggregation, each side has at most one row per ID and date, regardless of duplicates.
    player_window = Window.partitionBy("player_id")
    combined = union_all([source_id_counts, players]).withColumns(
        {
            DAY: coalesce("source_date", "player_date"),
            "held_on": F.max("player_date").over(player_window),
            "at_source": count("source_rows").over(player_window) > 0,
        }
    )
    is_source_id = col("source_date").isNotNull() & col("player_id").isNotNull()
    is_silver_row = col("player_date").isNotNull()
    matched_count = count_if(is_source_id & (col("held_on") == col(DAY)))
    source_rows = coalesce("source_rows", lit(0))
    return (
        combined.filter(col(DAY).isNotNull())
        .groupBy(DAY)
        .agg(
            F.sum(source_rows).alias("source_count"),
            F.sum(when(col("player_id").isNull(), source_rows).otherwise(0)).alias(
                "null_ids"
            ),
            F.sum(when(is_source_id, source_rows - 1).otherwise(0)).alias(
                "repeated_ids"
            ),
            count_if(is_source_id & (col("held_on") != col(DAY))).alias("other_date"),
            count_if(is_source_id & col("held_on").isNull()).alias("not_loaded"),
            count_if(is_silver_row & ~col("at_source")).alias("deleted"),
            (count_if(is_silver_row & col("at_source")) - matched_count).alias(
                "uncounted"
            ),
            count_if(is_silver_row).alias("warehouse_count"),
        )
    )
