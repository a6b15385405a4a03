"""Key-based upserts and deletes for date-partitioned tables.

A key can be in any partition, so each operation first scans only the key column to find the partitions
with rows to remove, and rewrites just those; new rows are appended. The driver collects only one row per
affected partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Set
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, xxhash64
from pyspark.sql.types import StructType

from rollcall.operators import joins
from rollcall.operators.frames import union_all
from rollcall.storage.scratch import staged
from rollcall.storage.table import Day, Table

# A partition spread over more folders than this is compacted by the next upsert that does not otherwise change it.
MAX_FOLDERS_PER_DATE = 16


def get_distinct_dates(df: DataFrame, column: str) -> set[Day]:
    """Return the distinct values of a date column as strings."""
    return {
        row[0]
        for row in df.select(column)
        .distinct()
        .select(col(column).cast("string"))
        .collect()
    }


def upsert_into(
    table: Table, df: DataFrame, key: str, grouped: bool = False, **notes: Any
) -> None:
    """Upsert ``df`` into the table, matching on ``key`` across all partitions.

    ``df`` must be unique on ``key``. The commit notes record ``inserted``, ``replaced`` and ``total_rows``.
    Set ``grouped`` to skip the shuffle if the rows are already clustered by date.
    """
    if table.exists():
        with staged(table.spark, df) as batch_df:
            upsert_stored(table, batch_df, key, grouped, **notes)
    else:
        folders = table.write(df, grouped)
        row_count = table.scan(folders, df.schema).count()
        table.commit(
            folders,
            df.schema,
            inserted=row_count,
            replaced=0,
            total_rows=row_count,
            **notes,
        )


def upsert_stored(
    table: Table, df: DataFrame, key: str, grouped: bool = False, **notes: Any
) -> None:
    """Upsert an already materialized batch into an existing table. See ``upsert_into``."""
    with staged(
        table.spark,
        joins.filter_by_keys(table.read().select(key, table.date_column), df, key),
    ) as matched_df:
        replace_rows(table, matched_df, df, key, grouped, **notes)


def replace_rows(
    table: Table,
    deletes_df: DataFrame,
    inserts_df: DataFrame,
    key: str,
    grouped: bool = False,
    **notes: Any,
) -> None:
    """Atomically delete the rows that match ``deletes_df`` on key and date, and insert ``inserts_df``.

    Late-arriving duplicates remove a few rows from many old partitions, so a broadcast anti join avoids a shuffle.
    Only partitions whose deleted keys exceed the broadcast limit are shuffled. Fully deleted ones are just dropped.
    """
    clustered_df = inserts_df if grouped else table.group_by_date(inserts_df)
    retained_dfs, dates, counts = _plan_row_replacement(
        table, deletes_df, inserts_df, key
    )
    table.append(
        union_all([clustered_df, *retained_dfs]),
        dropping=dates,
        grouped=True,
        **counts,
        **notes,
    )


def replace_with_staged_rows(
    table: Table,
    deletes_df: DataFrame,
    folders: list[str],
    schema: StructType,
    key: str,
    **notes: Any,
) -> None:
    """Like ``replace_rows``, but insert rows that ``table.write`` has already written to ``folders``."""
    retained_dfs, dates, counts = _plan_row_replacement(
        table, deletes_df, table.scan(folders, schema), key
    )
    rewritten_folders = (
        table.write(union_all(retained_dfs), grouped=True) if retained_dfs else []
    )
    table.append_written(folders + rewritten_folders, schema, dates, **counts, **notes)


def _plan_row_replacement(
    table: Table, deletes_df: DataFrame, inserts_df: DataFrame, key: str
) -> tuple[list[DataFrame], set[Day], dict[str, int]]:
    """Return the existing rows to rewrite, the partitions to drop, and the row counts for the commit notes."""
    day = col(table.date_column).cast("string").alias("day")
    changes_df = union_all(
        [
            inserts_df.select(day),
            deletes_df.select(day, octet_length(key).alias("key_bytes")),
        ]
    )
    aggs = (
        count("*").alias("changed"),
        count("key_bytes").alias("lost"),
        F.sum("key_bytes").alias("key_bytes"),
    )
    stats = changes_df.groupBy("day").agg(*aggs).collect()

    delete_dates = {row.day for row in stats if row.lost}
    row_counts = (
        dict(table.read(delete_dates).groupBy(day).count().collect())
        if delete_dates
        else {}
    )
    rewrites = sorted(
        (row for row in stats if row.lost < row_counts.get(row.day, 0)),
        key=lambda row: row.key_bytes,
    )
    n_broadcast = sum(
        total <= joins.MAX_BROADCAST_BYTES
        for total in accumulate(row.key_bytes for row in rewrites)
    )
    broadcast_dates = {row.day for row in rewrites[:n_broadcast]} | (
        get_fragmented_dates(table) - {row.day for row in stats}
    )
    shuffle_dates = {row.day for row in rewrites[n_broadcast:]}

    def get_keys(dates: Set[Day]) -> DataFrame:
        return deletes_df.filter(
            col(table.date_column).cast("string").isin(dates)
        ).select(key)

    retained_dfs = []
    if broadcast_dates:
        retained_dfs.append(
            table.read(broadcast_dates).join(
                broadcast(get_keys(broadcast_dates)), key, "left_anti"
            )
        )
    if shuffle_dates:
        retained_dfs.append(
            table.group_by_date(
                table.read(shuffle_dates).join(
                    get_keys(shuffle_dates).hint("merge"), key, "left_anti"
                )
            )
        )

    replaced = sum(row.lost for row in stats)
    inserted = sum(row.changed for row in stats) - 2 * replaced
    counts = {
        "inserted": inserted,
        "replaced": replaced,
        "total_rows": _count_rows(table) + inserted,
    }
    return retained_dfs, broadcast_dates | delete_dates, counts


def delete_from(table: Table, keys_df: DataFrame, key: str) -> None:
    """Delete every row whose ``key`` is in the materialized ``keys_df``. Rows with a null key are retained.

    Rows are joined on key and file to mitigate skew: a hot key, or the null key, is spread over as many
    tasks as it has files. Regardless of the number of keys, little more than the matching rows is shuffled.
    An unpartitioned table is rewritten in full.
    """
    if not table.has_files():
        return
    partition_cols = [table.date_column] if table.date_column else []
    file_id = xxhash64("_metadata.file_path").alias("_file")
    key_files_df = joins.prefilter_by_keys(
        table.read().select(key, file_id, *partition_cols), keys_df, key
    ).distinct()
    with staged(
        table.spark, key_files_df.join(keys_df.select(key), key, "left_semi")
    ) as deletes_df:

        def apply_deletes(existing_df: DataFrame) -> DataFrame:
            df = existing_df.select("*", file_id)
            pairs_df = deletes_df.select(key, "_file")
            if joins.is_small(deletes_df):
                return df.join(
                    broadcast(pairs_df), pairs_df.columns, "left_anti"
                ).select(*existing_df.columns)
            candidates_df, unmatched_df = joins.split_by_candidate_keys(
                df, deletes_df, key
            )
            retained_df = candidates_df.join(
                pairs_df.hint("merge"), pairs_df.columns, "left_anti"
            )
            return unmatched_df.unionByName(table.group_by_date(retained_df)).select(
                *existing_df.columns
            )

        if table.date_column is None:
            table.replace(apply_deletes(table.read()))
        elif dates := get_distinct_dates(deletes_df, table.date_column):
            table.replace_dates(apply_deletes(table.read(dates)), dates, grouped=True)


def get_fragmented_dates(table: Table) -> set[Day]:
    """Return the partition dates that span more than ``MAX_FOLDERS_PER_DATE`` folders."""
    return {
        day
        for day, folder_count in Counter(table.dates()).items()
        if folder_count > MAX_FOLDERS_PER_DATE
    }


def _count_rows(table: Table) -> int:
    return table.current_note("total_rows") or (
        table.read().count() if table.has_files() else 0
    )
