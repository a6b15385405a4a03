"""Change classification, drift detection and replay for incremental silver merges."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, lit, struct, when

from rollcall.clock import utc
from rollcall.functions.compare import differing_fields
from rollcall.ingest.bronze import filter_loaded_as_of
from rollcall.operators.frames import create_literal_df
from rollcall.plans.silver import ATTRIBUTES, merge_silver
from rollcall.settings import DEFAULTS, Settings
from rollcall.storage.changes import get_distinct_dates
from rollcall.storage.table import Day, Table


def _pack_attributes(silver: DataFrame, struct_name: str) -> DataFrame:
    return silver.select(
        "player_id", struct("registration_date", *ATTRIBUTES).alias(struct_name)
    )


def classify_changes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each player written by a merge as ``inserted``, ``moved``, ``updated`` or ``unchanged``.

    ``moved`` means the registration date changed. Lineage columns are not compared.
    """
    old_date = col("old.registration_date")
    new_date = col("new.registration_date")
    change_type = (
        when(col("old").isNull(), "inserted")
        .when(old_date != new_date, "moved")
        .when(~col("old").eqNullSafe(col("new")), "updated")
        .otherwise("unchanged")
    )
    joined = _pack_attributes(updates, "new").join(
        _pack_attributes(existing, "old"), "player_id", "left"
    )
    return joined.select(
        "player_id",
        change_type.alias("change_type"),
        old_date.alias("old_registration_date"),
        new_date.alias("new_registration_date"),
    )


def dates_changed_by_last_merge(silver: Table) -> set[Day]:
    """Return the dates where the last merge added, removed or updated a player, excluding no-op rewrites."""
    previous_version = silver.version - 1
    rewritten_dates = silver.dates_written_since(previous_version)
    if not previous_version:
        return rewritten_dates
    updates = silver.read(rewritten_dates).filter(
        col("_loaded_at") == lit(utc(silver.last_note("run_at")))
    )
    changes = classify_changes(
        silver.read(rewritten_dates, version=previous_version), updates
    )
    affected_dates = explode(
        array_compact(array("old_registration_date", "new_registration_date"))
    )
    return get_distinct_dates(
        changes.filter(col("change_type") != "unchanged").select(
            affected_dates.alias("day")
        ),
        "day",
    )


def diff_against_full_build(incremental: DataFrame, full: DataFrame) -> DataFrame:
    """Return the players that are in only one of the two silver tables, or whose ``values`` differ between them."""
    joined = _pack_attributes(incremental, "merged").join(
        _pack_attributes(full, "rebuilt"), "player_id", "full"
    )
    unmatched_label = when(col("rebuilt").isNull(), "only_incremental").when(
        col("merged").isNull(), "only_full"
    )
    return joined.filter(~col("merged").eqNullSafe(col("rebuilt"))).select(
        "player_id",
        unmatched_label.otherwise("values").alias("difference"),
        when(
            unmatched_label.isNull(), differing_fields("merged", "rebuilt", ATTRIBUTES)
        ).alias("differing_columns"),
    )


def replay_merges(
    silver: Table,
    bronze: DataFrame,
    country_codes: DataFrame,
    run_times: Iterable[datetime],
    settings: Settings = DEFAULTS,
) -> None:
    """Restore silver by replaying merges against bronze as of each run time, skipping completed merges."""
    last_run_at = silver.last_note("run_at")
    for run_at in sorted(map(utc, run_times)):
        if last_run_at is None or run_at > utc(last_run_at):
            merge_silver(
                silver,
                filter_loaded_as_of(bronze, run_at),
                country_codes,
                run_at,
                settings,
            )


def read_merge_log(silver: Table) -> DataFrame:
    """Return one row per silver merge, with its read and write metrics and the resulting player count."""
    merges = [
        (
            utc(metadata["run_at"]),
            metadata["lookback_from"] and utc(metadata["lookback_from"]),
            *(
                metadata[metric]
                for metric in ("batch_rows", "inserted", "replaced", "total_rows")
            ),
        )
        for metadata in silver.notes()
        if "run_at" in metadata
    ]
    return create_literal_df(
        silver.spark,
        reversed(merges),
        "run_at timestamp, lookback_from timestamp, batch_rows bigint, inserted bigint, replaced bigint, "
        "silver_rows bigint",
    )
