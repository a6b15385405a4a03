"""Column expressions for row comparisons and shares of group totals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, nullif, try_divide, when


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or null if none are true."""
    matching_names = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return nullif(matching_names, lit(""))


def differing_fields(left: str, right: str, fields: Iterable[str]) -> Column:
    """Return the comma-separated fields that differ between two structs (null-safe), or null if none differ."""
    return concat_matching_names(
        {name: ~col(left)[name].eqNullSafe(col(right)[name]) for name in fields}
    )


def share_of_group(measure: str, *group_cols: str) -> Column:
    """Return ``measure`` as a fraction of its group total, or null if the total is 0. Intended for aggregated rows."""
    return try_divide(measure, F.sum(measure).over(Window.partitionBy(*group_cols)))
