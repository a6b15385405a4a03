"""Generalization of small cells as an alternative to suppression."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from rollcall.operators.suppression import suppress_small_counts
from rollcall.privacy.cells import count_cells
from rollcall.schemas import DAY

PUBLISHED_ATTRIBUTES = (
    "region",
    "country_code",
    "platform_family",
    "platform_code",
    "age_band_label",
    "channel",
)
# Generalization level n sets the first n of these attributes to null.
GENERALIZATION_ORDER = (
    "channel",
    "platform_code",
    "country_code",
    "age_band_label",
    "platform_family",
    "region",
)


def pool_small_cells(details: DataFrame, min_cell_size: int) -> DataFrame:
    """Count each player at the lowest generalization ``level`` where their group reaches ``min_cell_size``.

    Each level groups the unassigned players by one fewer attribute. At the last level, a day's remaining
    players form a single row, which is suppressed if it is still below the threshold.

    Each level's groups nest within the next level's, so all levels share one shuffle and one sort of the cells.
    """
    cells = (
        count_cells(details, PUBLISHED_ATTRIBUTES)
        .repartition(DAY)
        .withColumn("level", lit(None).cast("int"))
    )
    for level in range(len(GENERALIZATION_ORDER)):
        level_window = Window.partitionBy(DAY, *reversed(GENERALIZATION_ORDER[level:]))
        unassigned_count = F.sum(when(col("level").isNull(), col("players"))).over(
            level_window
        )
        cells = cells.withColumn(
            "level", coalesce("level", when(unassigned_count >= min_cell_size, level))
        )

    generalized_cols = (
        when(col("level") <= GENERALIZATION_ORDER.index(name), col(name)).alias(name)
        for name in PUBLISHED_ATTRIBUTES
    )
    pooled_counts = (
        cells.fillna(len(GENERALIZATION_ORDER), "level")
        .groupBy(DAY, "level", *generalized_cols)
        .agg(F.sum("players").alias("registration_count"))
    )
    return suppress_small_counts(pooled_counts, "registration_count", min_cell_size)
