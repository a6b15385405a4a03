"""Roll back bad loads. Merges never delete rows, so one bad file could otherwise block publishing indefinitely."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from rollcall.functions.cleaning import is_valid
from rollcall.ingest.withdrawals import is_in_loads
from rollcall.jobs.warehouse import Warehouse
from rollcall.operators.joins import filter_by_keys, prefilter_by_keys
from rollcall.plans.silver import build_silver
from rollcall.schemas import DAY
from rollcall.storage.changes import replace_rows
from rollcall.storage.scratch import materialize, staged


def withdraw_loads(
    warehouse: Warehouse,
    bronze: DataFrame,
    country_codes: DataFrame,
    load_times: Iterable[datetime],
    run_at: datetime,
) -> DataFrame:
    """Withdraw the loads at ``load_times`` and rebuild the affected players from their remaining bronze rows.

    Returns one row per changed player with the ``outcome``, the ``old_registration_date`` and the new silver row.
    The outcome is ``removed`` if no valid record remains or the earliest one is internal, ``restored`` if a
    withdrawn internal record had excluded the player, and ``replaced`` otherwise. Players whose stored row
    came from another load are unchanged.

    Withdrawals are recorded first, so later builds skip these loads and a rerun completes an interrupted run.
    """
    withdrawals = warehouse.withdrawals
    silver = warehouse.silver
    withdrawals.add(load_times)
    pending_loads = withdrawals.pending()
    withdrawn_df = bronze.filter(
        is_in_loads("_ingested_at", pending_loads) & is_valid()
    )
    old, new = col("old"), col("new")

    with staged(
        warehouse.spark, withdrawn_df.select("player_id").distinct()
    ) as affected_ids:
        remaining_df = prefilter_by_keys(
            withdrawals.remaining(bronze), affected_ids, "player_id"
        )
        rebuilt_df = filter_by_keys(
            build_silver(remaining_df, country_codes, run_at, warehouse.settings),
            affected_ids,
            "player_id",
        )
        existing_df = filter_by_keys(silver.read(), affected_ids, "player_id")
        joined_df = _pack_as_struct(existing_df, "old").join(
            _pack_as_struct(rebuilt_df, "new"), "player_id", "full"
        )
        changes_df = materialize(
            joined_df.filter(
                old.isNull() | is_in_loads("old._bronze_ingested_at", pending_loads)
            )
        )
    if pending_loads:
        deletes_df, inserts_df = (
            changes_df.dropna(subset=side).select(f"{side}.*")
            for side in ("old", "new")
        )
        replace_rows(silver, deletes_df, inserts_df, "player_id")
        withdrawals.settle()

    outcome = (
        when(new.isNull(), "removed")
        .when(old.isNull(), "restored")
        .otherwise("replaced")
    )
    new_columns = (
        new[name].alias(name)
        for name in rebuilt_df.drop("player_id", "_loaded_at").columns
    )
    return changes_df.select(
        "player_id",
        outcome.alias("outcome"),
        old[DAY].alias(f"old_{DAY}"),
        *new_columns,
    )


def _pack_as_struct(silver: DataFrame, name: str) -> DataFrame:
    return silver.select("player_id", struct("*").alias(name))
