"""Data quality checks and audit queries on a snapshot."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import assertions
from rollcall.operators.frames import union_with_label
from rollcall.plans.dimensions import build_dim_date
from rollcall.plans.quarantine import build_quarantine, count_newly_quarantined
from rollcall.quality import coverage, deliveries, freshness, reconciliation, sketches
from rollcall.quality.suite import RELATIONSHIPS, Check, list_orphans
from rollcall.schemas import ACCOUNTS
from rollcall.settings import DEFAULTS
from rollcall.snapshot import FIRST_EXTRACTED, LAST_BUILD, LAST_EXTRACT, Snapshot
from rollcall.storage.scratch import materialize, new_scratch_folder
from rollcall.storage.table import Table


def _bronze_tables(snapshot: Snapshot) -> dict[str, DataFrame]:
    return {
        "raw_registrations": snapshot.bronze,
        "source_daily_counts": snapshot.source_counts,
    }


def _account_tables(snapshot: Snapshot) -> dict[str, DataFrame]:
    return {"accounts": snapshot.accounts, "raw_registrations": snapshot.bronze}


def check_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both bronze tables' freshness at the last build and 30 and 54 hours later, assuming no new loads."""
    check_times = [LAST_BUILD + timedelta(hours=hours) for hours in (0, 30, 54)]
    return freshness.grade_freshness(
        _bronze_tables(Snapshot(spark, data_dir)), check_times
    )


def check_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days in the last week where the fact table drifts from the source control totals."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.find_drifting_days(
        snapshot.source_counts, snapshot.fact, LAST_BUILD
    )


def check_quarantine_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly quarantined rows by reason."""
    return count_newly_quarantined(
        build_quarantine(Snapshot(spark, data_dir).bronze, LAST_BUILD), LAST_BUILD
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each account column of the source and bronze, before cleaning hides them."""
    tables = _account_tables(Snapshot(spark, data_dir))
    null_counts = {
        name: assertions.count_nulls(df, ACCOUNTS.names) for name, df in tables.items()
    }
    return union_with_label(null_counts, "table_name")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate player IDs in the source and in bronze."""
    tables = _account_tables(Snapshot(spark, data_dir))
    duplicates = {
        name: assertions.find_duplicate_values(df, "player_id")
        for name, df in tables.items()
    }
    return union_with_label(duplicates, "table_name")


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate registrations within a single source file, which extract overlap cannot explain."""
    bronze = Snapshot(spark, data_dir).bronze
    return assertions.find_duplicate_combinations(
        bronze, ["player_id", "created_at", "_source_file"]
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign keys for the suite's relationship checks, plus unmapped campaigns (non-blocking)."""
    snapshot = Snapshot(spark, data_dir)
    tables = {
        **snapshot.lookups.by_name(),
        **snapshot.dimensions,
        "dim_date": materialize(build_dim_date(spark, LAST_BUILD)),
        "silver": snapshot.silver,
        "fact": snapshot.fact,
    }
    return list_orphans(
        tables,
        [
            *RELATIONSHIPS,
            Check("silver", "relationships", "campaign_id", parent="campaigns"),
        ],
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unexpected ``country_source`` values in silver."""
    silver = Snapshot(spark, data_dir).silver
    return assertions.find_unaccepted_values(
        silver, "country_source", DEFAULTS.country_sources
    )


def load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each bronze load with the time since that table's previous load."""
    return freshness.build_load_history(_bronze_tables(Snapshot(spark, data_dir)))


def reconciliation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and warehouse counts for all days, not only those that gate publishing."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.compare_all_days(snapshot.source_counts, snapshot.silver)


def reconciliation_drift_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily difference between source and warehouse counts by cause."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.explain_drift(snapshot.accounts, snapshot.silver)


def control_total_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revisions to the source control totals by days since the registration date."""
    return reconciliation.summarize_revisions_by_age(
        Snapshot(spark, data_dir).source_counts
    )


def bronze_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source file's rows by processing outcome."""
    return deliveries.count_row_outcomes(Snapshot(spark, data_dir).bronze)


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players with conflicting duplicates, whose silver values depend on deduplication order."""
    return deliveries.find_conflicting_duplicates(Snapshot(spark, data_dir).bronze)


def missed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source accounts in the extracted time range that no extract picked up."""
    snapshot = Snapshot(spark, data_dir)
    return deliveries.find_missing_accounts(
        snapshot.accounts, snapshot.bronze, FIRST_EXTRACTED, LAST_EXTRACT
    )


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify quarantined players as delivered in a valid row, repairable from the source, or lost."""
    snapshot = Snapshot(spark, data_dir)
    return deliveries.triage_quarantine(
        build_quarantine(snapshot.bronze, LAST_BUILD),
        snapshot.bronze,
        snapshot.accounts,
    )


def source_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players in silver that no longer match the source."""
    snapshot = Snapshot(spark, data_dir)
    return deliveries.detect_source_changes(
        snapshot.silver, snapshot.accounts, snapshot.country_codes
    )


def split_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players double-counted because their IDs differ only in case or surrounding whitespace."""
    return deliveries.find_id_variants(Snapshot(spark, data_dir).silver)


def impossible_signup_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize out-of-range registration timestamps by source file."""
    return deliveries.find_out_of_range_timestamps(Snapshot(spark, data_dir).silver)


def unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw platform, country and campaign values that map to unknown."""
    snapshot = Snapshot(spark, data_dir)
    return coverage.find_unmapped(snapshot.bronze, snapshot.lookups)


def suggest_platform_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a platform for each misspelled value, with the number of players a new alias would map."""
    return coverage.suggest_aliases(Snapshot(spark, data_dir).bronze)


def quality_by_app_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values discarded during cleaning, by app version."""
    snapshot = Snapshot(spark, data_dir)
    return coverage.count_losses_by_app_version(snapshot.bronze, snapshot.lookups)


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players by ingest date, by month and overall, from stored daily sketches."""
    daily_sketches = sketches.sketch_players(Snapshot(spark, data_dir).bronze)
    return sketches.estimate_players(
        Table(new_scratch_folder(spark, "player_sketches")).replace(daily_sketches)
    )


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bronze ingestion lag, to show whether the overlap and lookback windows are long enough."""
    return sketches.estimate_ingest_lag(Snapshot(spark, data_dir).bronze)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which player IDs, campaigns and app versions appear in at least 1% of bronze rows."""
    bronze = Snapshot(spark, data_dir).bronze
    return sketches.estimate_frequent_values(
        bronze, ["player_id", "campaign_id", "app_version"]
    )
