"""Small-cell suppression for counts that could identify individuals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when


def suppress_small_counts(
    df: DataFrame, count_col: str, min_cell_size: int
) -> DataFrame:
    """Set counts below ``min_cell_size`` to null and add an ``is_suppressed`` flag. No rows are dropped."""
    is_suppressed = col(count_col) < min_cell_size
    return df.withColumns(
        {
            count_col: when(~is_suppressed, col(count_col)),
            "is_suppressed": is_suppressed,
        }
    )
