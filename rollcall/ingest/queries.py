"""Extraction queries over a snapshot's accounts. Each returns the rows it wrote to the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.ingest.extract import IncrementalExtractor
from rollcall.schemas import ACCOUNTS, CONTROL_TOTALS
from rollcall.snapshot import FIRST_EXTRACTED, LAST_EXTRACT, ONE_DAY, ONE_WEEK, Snapshot
from rollcall.sources.landing import read_landed
from rollcall.storage.scratch import new_scratch_folder


def _create_extractor(spark: SparkSession, data_dir: str) -> IncrementalExtractor:
    return IncrementalExtractor(
        Snapshot(spark, data_dir).source, new_scratch_folder(spark, "landing")
    )


def extract_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of raw accounts from one hour before launch up to the last extract."""
    extractor = _create_extractor(spark, data_dir)
    extractor.land_range(FIRST_EXTRACTED, LAST_EXTRACT, run_at=LAST_EXTRACT)
    return read_landed(extractor.registrations, ACCOUNTS).select(*ACCOUNTS.names)


def extract_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental extracts with a shared watermark. Accounts in an overlap hour appear in both runs."""
    extractor = _create_extractor(spark, data_dir)
    for run_at in (LAST_EXTRACT - ONE_WEEK, LAST_EXTRACT - ONE_DAY, LAST_EXTRACT):
        extractor.run(run_at)
    return read_landed(extractor.registrations, ACCOUNTS)


def extract_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract source control totals for the seven complete days before the last extract."""
    extractor = _create_extractor(spark, data_dir)
    extractor.land_control_totals(LAST_EXTRACT)
    return read_landed(extractor.source_counts, CONTROL_TOTALS).drop("run_at")
