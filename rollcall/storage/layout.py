"""Cluster input rows by date without shuffling those that are already co-located."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    spark_partition_id,
    xxhash64,
)

from rollcall.operators.frames import union_all
from rollcall.operators.joins import split_by_candidate_keys
from rollcall.storage.scratch import staged
from rollcall.storage.table import Table

ORIGIN = "_origin"

# A chunk is the rows that share an origin and date. It skips the shuffle if it is large enough for its own file and
# the large chunks for its date span no more tasks than their row count requires, plus a few boundary tasks.
MIN_ROWS_PER_CHUNK = 1000
_ROWS_PER_TASK = 20_000
_EDGE_TASKS = 3


def with_origin_id(bronze_df: DataFrame) -> DataFrame:
    """Add a hash of each row's input file path, falling back to ``_source_file`` if there is no file metadata."""
    try:
        origin = bronze_df.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        origin = col("_source_file")
    return bronze_df.withColumn(ORIGIN, xxhash64(origin))


@contextmanager
def grouped_by_date(
    table: Table, delivered: DataFrame, *unordered: DataFrame
) -> Iterator[DataFrame]:
    """Yield all input rows clustered by date, for a ``grouped`` write to ``table`` inside the ``with`` block.

    ``delivered`` needs the column from ``with_origin_id`` and is scanned several times. Only its small or fragmented
    chunks are shuffled, along with the ``unordered`` rows. Input order affects only how much is shuffled.
    """
    df = delivered.withColumn("_lot", xxhash64(ORIGIN, table.date_column)).drop(ORIGIN)
    chunks_df = (
        df.select("_lot", table.date_column, spark_partition_id().alias("task"))
        .groupBy("_lot", table.date_column)
        .agg(count("*").alias("size"), count_distinct("task").alias("tasks"))
        .filter(col("size") >= MIN_ROWS_PER_CHUNK)
    )
    row_count, task_count = (
        F.sum(name).over(Window.partitionBy(table.date_column))
        for name in ("size", "tasks")
    )
    flagged_df = chunks_df.select(
        "_lot",
        (task_count <= _EDGE_TASKS + row_count / _ROWS_PER_TASK).alias("is_compact"),
    )
    with staged(table.spark, flagged_df.filter("is_compact")) as compact_df:
        clustered_df, unclustered_df = (
            part.drop("_lot")
            for part in split_by_candidate_keys(df, compact_df, "_lot")
        )
        yield clustered_df.unionByName(
            table.group_by_date(union_all([unclustered_df, *unordered]))
        )
