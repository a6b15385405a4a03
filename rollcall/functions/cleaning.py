"""Row-level validation and standardization rules for accounts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    lower,
    nullif,
    trim,
    try_element_at,
    upper,
    when,
)

UNKNOWN_PLATFORM = "unknown"
UNKNOWN_COUNTRY_SOURCE = "unknown"
MISSING_PLAYER_ID = "missing_player_id"
MISSING_CREATED_AT = "missing_created_at"
MALFORMED_CREATED_AT = "malformed_created_at"


def is_valid() -> Column:
    """Check that ``player_id`` and ``created_at`` are non-null. An empty-string ID is valid."""
    return col("player_id").isNotNull() & col("created_at").isNotNull()


def invalid_reason() -> Column:
    """Return the validation failure reason, or null for a valid row. A missing ID takes precedence."""
    return when(col("player_id").isNull(), MISSING_PLAYER_ID).when(
        col("created_at").isNull(), MISSING_CREATED_AT
    )


def is_internal() -> Column:
    """Check whether a row is a staff or test account. A null flag is treated as false."""
    return coalesce(col("is_internal").cast("boolean"), lit(False))


def normalize_platform(platform: Column | str) -> Column:
    """Trim and lowercase a raw platform value to match the alias mapping."""
    return lower(trim(platform))


def platform_code(platform: Column | str, alias_to_code: Mapping[str, str]) -> Column:
    """Map a raw platform value to its canonical code, defaulting to ``UNKNOWN_PLATFORM``."""
    alias_map = create_map(
        *(lit(text) for pair in alias_to_code.items() for text in pair)
    )
    return coalesce(
        try_element_at(alias_map, normalize_platform(platform)), lit(UNKNOWN_PLATFORM)
    )


def normalize_country(country: Column | str) -> Column:
    """Trim and uppercase a raw country value to match the country code lookup."""
    return upper(trim(country))


def country_source(source: Column | str) -> Column:
    """Lowercase the country source and map null to unknown. Whitespace is left for data quality checks to flag."""
    return coalesce(lower(source), lit(UNKNOWN_COUNTRY_SOURCE))


def clean_birth_year(birth_year_col: str, created_at_col: str, min_year: int) -> Column:
    """Return the birth year if it is between ``min_year`` and the sign-up year inclusive, otherwise null."""
    year = col(birth_year_col)
    return when(year.between(min_year, F.year(created_at_col)), year.cast("int"))


def blank_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces and convert empty strings to null."""
    return nullif(trim(text), lit(""))
