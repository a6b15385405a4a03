"""Data freshness checks for the bronze tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    when,
)

from rollcall.clock import utc
from rollcall.functions.dates import hours_between
from rollcall.operators.frames import union_with_label
from rollcall.settings import DEFAULTS, Settings

PASS, WARN, ERROR = "pass", "warn", "error"


def _freshness_status(hours: Column, settings: Settings) -> Column:
    is_error = hours > settings.stale_error_hours
    is_warning = hours > settings.stale_warn_hours
    return when(is_error, ERROR).when(is_warning, WARN).otherwise(PASS)


def grade_freshness(
    tables: Mapping[str, DataFrame],
    check_times: Sequence[datetime],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the age and freshness status of each table's last load at each check time. Empty tables get ``error``."""
    last_loads = {
        name: df.agg(F.max("_ingested_at").alias("last_loaded_at"))
        for name, df in tables.items()
    }
    checked_at = explode(
        array(*(lit(utc(check_time)) for check_time in check_times))
    ).alias("checked_at")
    age_hours = hours_between("last_loaded_at", "checked_at")
    status = when(age_hours.isNull(), ERROR).otherwise(
        _freshness_status(age_hours, settings)
    )
    return (
        union_with_label(last_loads, "table_name")
        .select("table_name", checked_at, "last_loaded_at")
        .withColumns({"age_hours": age_hours, "status": status})
    )


def build_load_history(
    tables: Mapping[str, DataFrame], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each table's loads with file and record counts, hours since the previous load, and freshness status."""
    lineage = {
        name: df.select(col("_ingested_at").alias("loaded_at"), "_source_file")
        for name, df in tables.items()
    }
    loads = (
        union_with_label(lineage, "table_name")
        .groupBy("table_name", "loaded_at")
        .agg(count_distinct("_source_file").alias("files"), count("*").alias("records"))
    )
    previous_loaded_at = lag("loaded_at").over(
        Window.partitionBy("table_name").orderBy("loaded_at")
    )
    with_gaps = loads.withColumn(
        "gap_hours", hours_between(previous_loaded_at, "loaded_at")
    )
    return with_gaps.withColumn("status", _freshness_status(col("gap_hours"), settings))
