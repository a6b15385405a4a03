"""Maintenance jobs run on a snapshot."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollcall.clock import start_of_utc_day, utc
from rollcall.ingest.bronze import (
    LOAD_DATE,
    bronze_table,
    filter_loaded_as_of,
    filter_loaded_since,
    overwrite_bronze,
    with_load_date,
)
from rollcall.jobs.gold import Gold, Release
from rollcall.jobs.warehouse import Warehouse
from rollcall.maintenance import merges, restatement
from rollcall.maintenance.backfill import backfill
from rollcall.maintenance.erasure import erase_and_publish, erase_deleted
from rollcall.maintenance.history import build_attribute_history
from rollcall.maintenance.sampling import sample_players
from rollcall.maintenance.withdrawal import withdraw_loads
from rollcall.operators.frames import create_literal_df
from rollcall.operators.joins import upsert
from rollcall.plans.fact import build_fact
from rollcall.plans.silver import (
    LINEAGE_COLUMNS,
    build_silver,
    get_lookback_start,
    merge_silver,
    rebuild_silver,
    silver_table,
)
from rollcall.schemas import DAY
from rollcall.session import run_concurrently
from rollcall.settings import DEFAULTS
from rollcall.snapshot import EXAMPLE_SALT, LAST_BUILD, ONE_DAY, ONE_WEEK, Snapshot
from rollcall.storage.scratch import materialize, new_scratch_folder
from rollcall.storage.table import Table

SAMPLE_SALT = "sample-salt"
BAD_LOADS = (utc("2024-04-06 11:00"), utc("2024-04-09 15:00"))


def _get_last_merge_inputs(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Return silver as of one week before the last build, and the rows that the last build merges into it."""
    previous_run_at = LAST_BUILD - ONE_WEEK
    existing = materialize(
        build_silver(
            filter_loaded_as_of(snapshot.bronze, previous_run_at),
            snapshot.country_codes,
            previous_run_at,
        )
    )
    lookback_rows = filter_loaded_since(
        filter_loaded_as_of(snapshot.bronze, LAST_BUILD), get_lookback_start(existing)
    )
    return existing, build_silver(lookback_rows, snapshot.country_codes, LAST_BUILD)


def silver_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change type of each player written by the last merge."""
    return merges.classify_changes(*_get_last_merge_inputs(Snapshot(spark, data_dir)))


def silver_incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players that differ between incrementally merged silver and a full rebuild."""
    snapshot = Snapshot(spark, data_dir)
    return merges.diff_against_full_build(
        upsert(*_get_last_merge_inputs(snapshot), "player_id"), snapshot.silver
    )


def silver_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore silver by replaying the last eight daily merges and return the merge log."""
    snapshot = Snapshot(spark, data_dir)
    silver = silver_table(new_scratch_folder(spark, "silver"))
    merges.replay_merges(
        silver,
        snapshot.bronze,
        snapshot.country_codes,
        [LAST_BUILD - days_ago * ONE_DAY for days_ago in range(8)],
    )
    return merges.read_merge_log(silver)


def silver_backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after backfilling the reconciliation week; ``backfilled`` flags the upserted rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse(new_scratch_folder(spark, "warehouse"), EXAMPLE_SALT)
    warehouse.silver.replace(snapshot.silver)
    since = start_of_utc_day(LAST_BUILD, DEFAULTS.reconcile_days)
    until = start_of_utc_day(LAST_BUILD)
    batch_path = backfill(
        warehouse, snapshot.source, snapshot.country_codes, since, until, LAST_BUILD
    )
    silver = warehouse.silver.read().withColumn(
        "backfilled", col("_source_file").eqNullSafe(batch_path)
    )
    return silver.drop(*LINEAGE_COLUMNS)


def gold_refresh_changed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the aggregate over two merges; ``refreshed`` flags dates changed by the last merge."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse(new_scratch_folder(spark, "warehouse"), EXAMPLE_SALT)
    for run_at in (LAST_BUILD - ONE_WEEK, LAST_BUILD):
        merge_silver(
            warehouse.silver,
            filter_loaded_as_of(snapshot.bronze, run_at),
            snapshot.country_codes,
            run_at,
        )
        changed_dates = merges.dates_changed_by_last_merge(warehouse.silver)
        warehouse.gold.rebuild(
            warehouse.silver.read(),
            snapshot.lookups,
            EXAMPLE_SALT,
            run_at,
            dates=changed_dates,
        )
    aggregate = warehouse.gold.tables["aggregate"].read()
    return aggregate.withColumn(
        "refreshed", col("registration_date").isin(changed_dates)
    )


def player_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of each player's country, birth year, internal flag and consent."""
    snapshot = Snapshot(spark, data_dir)
    return Table(new_scratch_folder(spark, "history")).replace(
        build_attribute_history(snapshot.bronze, snapshot.country_codes)
    )


def erase_deleted_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted players from copies of the bronze, silver and fact tables and return the audit ledger."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse(new_scratch_folder(spark, "warehouse"), EXAMPLE_SALT)

    def write_silver_and_fact() -> None:
        silver = rebuild_silver(
            warehouse.silver, snapshot.bronze, snapshot.country_codes, LAST_BUILD
        )
        warehouse.gold.tables["fact"].replace(
            build_fact(silver, snapshot.lookups, EXAMPLE_SALT), grouped=True
        )

    run_concurrently(
        spark,
        write_silver_and_fact,
        lambda: overwrite_bronze(warehouse.bronze_registrations, snapshot.bronze),
    )
    return erase_deleted(warehouse, snapshot.accounts)


def withdraw_bad_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw two loads of manually landed files and return the players whose silver row changes."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse(new_scratch_folder(spark, "warehouse"), EXAMPLE_SALT)
    warehouse.silver.replace(snapshot.silver)
    return withdraw_loads(
        warehouse, snapshot.bronze, snapshot.country_codes, BAD_LOADS, LAST_BUILD
    )


def age_band_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate gold with a 65+ age band, without publishing, and return player counts by band transition."""
    snapshot = Snapshot(spark, data_dir)
    silver = silver_table(new_scratch_folder(spark, "silver")).replace(snapshot.silver)
    new_bands = restatement.add_oldest_age_band(
        snapshot.lookups.age_bands, "65+", 65, 120
    )
    restated = Gold(new_scratch_folder(spark, "restated"))
    restated.rebuild(
        silver, replace(snapshot.lookups, age_bands=new_bands), EXAMPLE_SALT, LAST_BUILD
    )
    return restatement.count_band_transitions(
        silver, snapshot.lookups.age_bands, new_bands
    )


def dev_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one in sixteen players and write all their rows to a separate bronze table."""
    sample = sample_players(Snapshot(spark, data_dir).bronze, SAMPLE_SALT)
    return (
        bronze_table(new_scratch_folder(spark, "sample"))
        .replace(with_load_date(sample))
        .drop(LOAD_DATE)
    )
