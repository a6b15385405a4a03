"""Build a small, pseudonymized sample of bronze for development and CI builds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring

from rollcall.functions.keys import pseudonymize


def sample_players(bronze: DataFrame, salt: str, sixteenths: int = 1) -> DataFrame:
    """Return all rows for a ``sixteenths / 16`` sample of players, with pseudonymized IDs.

    Sampling uses the pseudonym's first hex digit, so it is deterministic and players stay in the sample as bronze
    grows. Use a different salt from the fact table's, otherwise the sample could be joined to it.
    """
    if not 1 <= sixteenths <= 16:
        raise ValueError("sixteenths must lie between 1 and 16")
    pseudonymized = bronze.withColumn("player_id", pseudonymize("player_id", salt))
    return pseudonymized.filter(substring("player_id", 1, 1) <= f"{sixteenths - 1:x}")
