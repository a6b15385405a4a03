"""Column expressions for reporting periods, ages and durations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_format,
    lit,
    make_interval,
    pmod,
    sequence,
    trunc,
    unix_micros,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date_col, "week")


def year_month(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date_col, "yyyy-MM")


def days(start: date, end: date, step: int = 1) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, ``step`` days apart."""
    return sequence(lit(start), lit(end), make_interval(days=lit(step)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def floor_divide(micros: Column, micros_per_unit: int) -> Column:
    """Convert microseconds to whole units using exact integer division, rounding toward negative infinity."""
    return call_function(
        "div", micros - pmod(micros, lit(micros_per_unit)), lit(micros_per_unit)
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the duration from ``start`` to ``end`` in fractional hours."""
    return micros_between(start, end) / MICROS_PER_HOUR


def age_at_registration() -> Column:
    """Return the age at registration for a silver row. May be one year too high, as only the birth year is known."""
    return year("registration_date") - col("birth_year")
