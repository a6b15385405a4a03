"""Backfill late-committed accounts that the daily extract missed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from rollcall.jobs.warehouse import Warehouse
from rollcall.plans.silver import to_bronze_rows, build_silver
from rollcall.schemas import ACCOUNTS
from rollcall.sources.accounts import AccountSource
from rollcall.storage.changes import upsert_into


def backfill(
    warehouse: Warehouse,
    source: AccountSource,
    country_codes: DataFrame,
    since: datetime,
    until: datetime,
    run_at: datetime,
) -> str | None:
    """Re-extract a time range and upsert it into silver without updating the watermark.

    Current source rows overwrite existing player rows; no rows are deleted. Returns the path of the
    landed batch, which is the ``_source_file`` of the written rows, or None if the range is empty.

    Load the batch into bronze before the next full build, which would otherwise drop the backfilled accounts.
    Corrections to players already in bronze are temporary: the earlier record takes precedence in a full build and
    in any merge whose lookback window still includes it. To remove an incorrect record, withdraw its load.
    """
    batch = warehouse.extract_from(source).land_range(since, until, run_at)
    if batch is None:
        return None
    bronze_rows = to_bronze_rows(
        warehouse.spark.read.schema(ACCOUNTS).parquet(batch.path), batch.path
    )
    upsert_into(
        warehouse.silver,
        build_silver(bronze_rows, country_codes, run_at, warehouse.settings),
        "player_id",
    )
    return batch.path
