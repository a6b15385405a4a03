"""Quarantine: bronze rows that fail validation, retained for investigation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from rollcall.clock import start_of_utc_day
from rollcall.functions.cleaning import (
    MALFORMED_CREATED_AT,
    MISSING_CREATED_AT,
    invalid_reason,
    is_valid,
)
from rollcall.ingest.bronze import filter_loaded_since
from rollcall.schemas import rescued_column_name
from rollcall.settings import DEFAULTS, Settings


def quarantine_reason(bronze: DataFrame) -> Column:
    """Return the reason a row is invalid, or null. A rescued ``created_at`` counts as malformed, not missing."""
    if rescued_column_name("created_at") not in bronze.columns:
        return invalid_reason()
    is_malformed = (invalid_reason() == MISSING_CREATED_AT) & col(
        rescued_column_name("created_at")
    ).isNotNull()
    return when(is_malformed, MALFORMED_CREATED_AT).otherwise(invalid_reason())


def find_invalid_rows(bronze: DataFrame) -> DataFrame:
    """Return rows missing an ID or creation time, with ``quarantine_reason`` prepended to their columns."""
    return bronze.filter(~is_valid()).select(
        quarantine_reason(bronze).alias("quarantine_reason"), "*"
    )


def build_quarantine(
    bronze: DataFrame, run_at: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return invalid rows loaded within the retention period, including duplicates and internal accounts."""
    return find_invalid_rows(
        filter_loaded_since(bronze, start_of_utc_day(run_at, settings.quarantine_days))
    )


def count_newly_quarantined(
    quarantine: DataFrame, run_at: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count ``records`` per reason for rows loaded in the warning window (by default, since the start of yesterday)."""
    recent_df = filter_loaded_since(
        quarantine, start_of_utc_day(run_at, settings.quarantine_warning_days)
    )
    return recent_df.groupBy("quarantine_reason").agg(count("*").alias("records"))
