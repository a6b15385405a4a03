"""Generic data quality checks. A check passes when it finds no violations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from rollcall.operators.frames import unpivot_values
from rollcall.operators.joins import broadcast_if_small


def _count_records(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("records"))


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the total row count and null count for each column in a single scan."""
    counts_df = df.agg(
        count("*").alias("total_rows"),
        *(count_if(col(name).isNull()).alias(name) for name in columns),
    )
    unpivot_expr = unpivot_values(
        {name: col(name) for name in columns}, "column_name", "null_rows"
    )
    return counts_df.select("total_rows", unpivot_expr).select(
        "column_name", "total_rows", "null_rows"
    )


def find_duplicate_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate value combinations with their ``records`` count. Nulls compare as equal."""
    return _count_records(df, *columns).filter(col("records") > 1)


def find_duplicate_values(
    df: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate non-null values with their ``records`` count, grouped by the ``within`` columns."""
    return find_duplicate_combinations(
        df.filter(col(column).isNotNull()), [*within, column]
    )


def is_orphan(column: str, parent_df: DataFrame) -> Column:
    """Return a predicate matching non-null values that are missing from the same column in ``parent_df``.

    Using a predicate instead of a join lets several checks share one scan and avoids fan-out on duplicate parent keys.
    """
    foreign_key = col(column)
    parent_keys = broadcast_if_small(parent_df.select(column).dropna())
    # A plain NOT IN would be planned as a nested loop join to handle nulls, which cannot occur here.
    return when(foreign_key.isin(parent_keys), False).otherwise(foreign_key.isNotNull())


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Iterable[str]
) -> DataFrame:
    """Return non-null values outside ``accepted_values`` with their ``records`` count."""
    return _count_records(df.filter(~col(column).isin(*accepted_values)), column)
