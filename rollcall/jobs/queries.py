"""End-to-end warehouse runs on a snapshot, each starting from empty storage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from rollcall.ingest.bronze import filter_loaded_as_of
from rollcall.jobs.daily import run_daily
from rollcall.jobs.gold import Release
from rollcall.jobs.stepwise import build_stepwise
from rollcall.jobs.warehouse import BronzeInputs, Warehouse
from rollcall.operators.frames import (
    get_max_timestamp,
    create_literal_df,
    union_with_label,
)
from rollcall.quality.suite import RESULT_SCHEMA
from rollcall.snapshot import EXAMPLE_SALT, LAST_BUILD, LAST_EXTRACT, ONE_WEEK, Snapshot
from rollcall.sources.lookups import write_lookups
from rollcall.storage.scratch import new_scratch_folder

RETRY_DELAY = timedelta(minutes=10)


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count after a daily run that is interrupted twice and retried.

    Each attempt creates a new ``Warehouse``, so it recovers from persisted state only.
    """
    snapshot = Snapshot(spark, data_dir)
    root = new_scratch_folder(spark, "warehouse")
    run_daily(
        spark,
        snapshot.source,
        snapshot.lookups,
        root=root.path,
        run_at=LAST_EXTRACT - ONE_WEEK,
        salt=EXAMPLE_SALT,
    )

    interrupted_before_watermark = Warehouse(root, EXAMPLE_SALT)
    interrupted_before_watermark.extract_from(snapshot.source).land_new(LAST_EXTRACT)

    interrupted_before_publish = Warehouse(root, EXAMPLE_SALT)
    retry_at = LAST_EXTRACT + RETRY_DELAY
    interrupted_before_publish.extract_from(snapshot.source).run(retry_at)
    interrupted_before_publish.load(retry_at)
    interrupted_before_publish.build_if_fresh(
        interrupted_before_publish.bronze(), snapshot.lookups, retry_at
    )

    warehouse = Warehouse(root, EXAMPLE_SALT)
    bronze = warehouse.bronze()
    warehouse.publish(
        warehouse.build_if_fresh(bronze, snapshot.lookups, retry_at + RETRY_DELAY)
    )

    release = warehouse.gold.published()
    empty_df = spark.range(0)
    tables = {
        "bronze_registrations": bronze.registrations,
        "bronze_source_counts": bronze.source_counts,
        "quarantine": (
            warehouse.quarantine.read() if warehouse.quarantine.exists() else empty_df
        ),
        "silver": warehouse.silver.read() if warehouse.silver.exists() else empty_df,
        "fact": release.read("fact") if release else empty_df,
        "aggregate": release.read("aggregate") if release else empty_df,
    }
    row_counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label(row_counts, "table_name")


def warehouse_build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build from the snapshot's bronze tables and return all data quality check results."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse(new_scratch_folder(spark, "warehouse"), EXAMPLE_SALT)
    report = warehouse.build(
        BronzeInputs(snapshot.bronze, snapshot.source_counts),
        snapshot.lookups,
        LAST_BUILD,
        full=True,
    )
    return create_literal_df(spark, report.checks, RESULT_SCHEMA)


def publish_last_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two full builds a week apart and summarize the check results and published release after each."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse(new_scratch_folder(spark, "warehouse"), EXAMPLE_SALT)
    runs = []
    for run_at in (LAST_BUILD - ONE_WEEK, LAST_BUILD):
        bronze = BronzeInputs(
            filter_loaded_as_of(snapshot.bronze, run_at),
            filter_loaded_as_of(snapshot.source_counts, run_at),
        )
        report = warehouse.build_if_fresh(bronze, snapshot.lookups, run_at, full=True)
        issue_counts = (
            (None, None)
            if report.is_stale
            else (len(report.errors), len(report.warnings))
        )
        published = warehouse.publish(report)
        runs.append(
            (
                run_at,
                report.is_stale,
                *issue_counts,
                published,
                *_summarize_release(warehouse.gold.published()),
            )
        )
    return create_literal_df(
        spark,
        runs,
        "run_at timestamp, is_stale boolean, failed_checks bigint, warned_checks bigint, published boolean, "
        "visible_built_at timestamp, visible_players bigint, visible_cells bigint",
    )


def build_skip_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's outcome in three stepwise full builds, which skip tables downstream of a failure."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse(new_scratch_folder(spark, "warehouse"), EXAMPLE_SALT)
    lookups = write_lookups(snapshot.lookups, warehouse.lookup_folder)
    outcomes = []
    for run_at in (LAST_BUILD - 13 * ONE_WEEK, LAST_BUILD - ONE_WEEK, LAST_BUILD):
        bronze = BronzeInputs(
            filter_loaded_as_of(snapshot.bronze, run_at),
            filter_loaded_as_of(snapshot.source_counts, run_at),
        )
        report = build_stepwise(warehouse, bronze, lookups, run_at, full=True)
        warehouse.record(report)
        warehouse.publish(report)
        outcomes += [(run_at, *outcome) for outcome in report.outcomes]
    schema = "run_at timestamp, table_name string, outcome string, row_count bigint, failed_checks bigint"
    return create_literal_df(spark, outcomes, schema)


def _summarize_release(release: Release | None) -> tuple:
    """Return a release's build time, player count and dashboard cell count."""
    if release is None:
        return None, None, None
    status_df = release.read("status")
    return (
        get_max_timestamp(status_df, "built_at"),
        status_df.first().total_players,
        release.read("aggregate").count(),
    )
