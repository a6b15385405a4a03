"""Metrics for the information loss caused by suppression and the remaining disclosure risk."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, trunc, when

from rollcall.functions.dates import week_start
from rollcall.operators.frames import create_literal_df, unpivot_values
from rollcall.plans.dimensions import DIMENSION_KEYS
from rollcall.privacy.cells import ATTRIBUTES, CELL_KEY
from rollcall.schemas import DAY


def compute_loss_by_threshold(cells: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count the cells and players each minimum cell size would suppress at daily, weekly and monthly grain."""
    periods = {"day": col(DAY), "week": week_start(DAY), "month": trunc(DAY, "month")}
    is_small = col("size") < col("min_cell_size")
    losses = (
        cells.select(*ATTRIBUTES, "players", unpivot_values(periods, "grain", "period"))
        .groupBy("grain", "period", *ATTRIBUTES)
        .agg(F.sum("players").alias("size"))
        .withColumn("min_cell_size", explode(lit(list(thresholds))))
        .groupBy("grain", "min_cell_size")
        .agg(
            count("*").alias("cells"),
            F.sum("size").alias("players"),
            count_if(is_small).alias("hidden_cells"),
            F.sum(when(is_small, col("size"))).alias("hidden_players"),
        )
    )
    grid = create_literal_df(
        cells.sparkSession,
        product(periods, thresholds),
        "grain string, min_cell_size int",
    )
    return grid.join(losses, grid.columns, "left").fillna(0)


def find_exposed_cells(cells: DataFrame, min_cell_size: int) -> DataFrame:
    """Find suppressed cells recoverable from a subtotal over one attribute, with a row per cell and attribute.

    A cell is exposed to differencing when all other cells in the subtotal are visible and can be subtracted.
    """
    is_suppressed = col("players") < min_cell_size

    def compute_disclosive_subtotal(attribute: str) -> Column:
        subtotal_window = Window.partitionBy(
            *(name for name in CELL_KEY if name != attribute)
        )
        is_disclosive = (count_if(is_suppressed).over(subtotal_window) == 1) & (
            count("*").over(subtotal_window) > 1
        )
        return when(is_disclosive, F.sum("players").over(subtotal_window))

    # All four windows include the day in their partition key, so they share one shuffle.
    with_subtotals = cells.repartition(DAY).withColumns(
        {f"{name}_total": compute_disclosive_subtotal(name) for name in ATTRIBUTES}
    )
    subtotals = unpivot_values(
        {name: col(f"{name}_total") for name in ATTRIBUTES},
        "exposed_along",
        "line_total",
    )
    exposures = with_subtotals.filter(is_suppressed).select(
        *CELL_KEY, subtotals, col("players").alias("recovered_count")
    )
    return exposures.dropna(subset="line_total")


def build_anonymity_profile(fact: DataFrame) -> DataFrame:
    """Build a k-anonymity profile: player counts by equivalence class size over the five dimension keys.

    The cumulative share uses an unpartitioned window over distinct class sizes, fewer than sqrt(2n) for n players.
    """
    class_sizes = (
        fact.groupBy(*DIMENSION_KEYS.values())
        .agg(count("*").alias("class_size"))
        .groupBy("class_size")
        .agg(count("*").alias("classes"), F.sum("class_size").alias("players"))
    )
    cumulative_window = Window.orderBy("class_size")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return class_sizes.withColumn(
        "cumulative_share",
        F.sum("players").over(cumulative_window) / F.sum("players").over(total_window),
    )
