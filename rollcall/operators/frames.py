"""Helpers to create, union and gap-fill DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from rollcall.clock import EPOCH


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and can scan it without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def unpivot_values(
    values: Mapping[str, Column], label_col: str, value_col: str
) -> Column:
    """Return a generator column for ``select`` that unpivots ``values`` into ``label_col`` and ``value_col``."""
    return inline(
        array(
            *(
                struct(lit(name).alias(label_col), column.alias(value_col))
                for name, column in values.items()
            )
        )
    )


def fill_gaps(
    counts_df: DataFrame,
    key_cols: Sequence[str],
    bucket_col: str,
    buckets: Column,
    measure_col: str,
) -> DataFrame:
    """Return one row per key and element of the ``buckets`` array, filling missing ``measure_col`` values with 0.

    ``counts_df`` must have at most one row per key and bucket, so the list collected per key is bounded by
    the calendar rather than the data volume. A row with a null bucket contributes only its key.
    """
    entries = collect_list(
        when(col(bucket_col).isNotNull(), struct(bucket_col, measure_col))
    )
    series_df = counts_df.groupBy(*key_cols).agg(
        map_from_entries(entries).alias("_series")
    )
    return series_df.select(
        *key_cols, "_series", explode(buckets).alias(bucket_col)
    ).select(
        *key_cols,
        bucket_col,
        coalesce(try_element_at("_series", bucket_col), lit(0)).alias(measure_col),
    )


def get_max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum of a timestamp column as a timezone-aware datetime, or None if it has no values."""
    micros = df.agg(unix_micros(F.max(column))).first()[0]
    return None if micros is None else EPOCH + timedelta(microseconds=micros)
