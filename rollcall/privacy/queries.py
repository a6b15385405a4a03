"""Disclosure control queries over a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from rollcall.privacy import iterative, risk
from rollcall.privacy.cells import count_cells
from rollcall.privacy.generalization import pool_small_cells
from rollcall.privacy.linked_totals import protect_linked_totals
from rollcall.settings import DEFAULTS
from rollcall.snapshot import Snapshot
from rollcall.storage.scratch import new_scratch_folder
from rollcall.storage.table import Table


def _load_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_cells(Snapshot(spark, data_dir).details)


def suppression_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells and players suppressed at each of four candidate minimum cell sizes."""
    return risk.compute_loss_by_threshold(
        _load_cell_counts(spark, data_dir), thresholds=(5, 10, 20, 50)
    )


def suppression_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suppressed counts that can be recovered from a single subtotal."""
    return risk.find_exposed_cells(
        _load_cell_counts(spark, data_dir), DEFAULTS.min_cell_size
    )


def fact_reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many players in the fact table are unique, or nearly so, on their quasi-identifiers."""
    return risk.build_anonymity_profile(Snapshot(spark, data_dir).fact)


def generalize_small_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard table that generalizes small cells so that very few players are suppressed."""
    return pool_small_cells(Snapshot(spark, data_dir).details, DEFAULTS.min_cell_size)


def complementary_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell counts, suppressed so that none can be recovered from a single subtotal."""
    return iterative.apply_complementary_suppression(
        _load_cell_counts(spark, data_dir), DEFAULTS.min_cell_size
    )


def optimal_cell_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells with daily, monthly and overall totals, preventing exact disclosure at low information loss."""
    return protect_linked_totals(
        _load_cell_counts(spark, data_dir), DEFAULTS.min_cell_size
    )


def estimate_suppressed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute counts for the suppressed cells."""
    return iterative.estimate_suppressed_counts(
        _load_cell_counts(spark, data_dir), DEFAULTS.min_cell_size
    )
