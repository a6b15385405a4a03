"""Cell counts used as input to disclosure control.

Spark aggregates players to one count per cell. The number of cells per day is bounded by the cardinality of
the lookup tables (countries x platforms x age bands x channels, about 20,000), regardless of player count.
This bound makes it safe to process a day's cells in a single window partition or task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from rollcall.schemas import DAY

ATTRIBUTES = ("country_code", "platform_code", "age_band_label", "channel")
CELL_KEY = (DAY, *ATTRIBUTES)
CELL_SCHEMA = f"{DAY} date, " + ", ".join(f"{name} string" for name in ATTRIBUTES)


def count_cells(
    details: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Count ``players`` by day and attributes. The counts are unsuppressed and must not be published."""
    return details.groupBy(DAY, *attributes).agg(count("*").alias("players"))
