"""Deduplicate rows by key.

These operators use an aggregate instead of a window to handle skew. Partial aggregation runs before the
shuffle, so even a key covering a third of the table shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_cols`` (ascending, nulls first). Other columns are dropped."""
    return _select_per_key(df, key_cols, order_cols, F.min)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_cols`` (ascending, nulls first). Other columns are dropped."""
    return _select_per_key(df, key_cols, order_cols, F.max)


def _select_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    return (
        df.groupBy(*key_cols)
        .agg(agg_func(struct(*order_cols)).alias("_row"))
        .select(*key_cols, "_row.*")
    )
