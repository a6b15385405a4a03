"""Player attribute history (SCD Type 2), limited to the changes observed across successive loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from rollcall.functions.cleaning import is_valid
from rollcall.operators.dedupe import first_per_key
from rollcall.plans.silver import DEDUP_ORDER, standardize
from rollcall.settings import DEFAULTS, Settings

TRACKED_COLUMNS = ("country_code", "birth_year", "is_internal", "consent_analytics")


def build_attribute_history(
    bronze: DataFrame, country_codes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a numbered version for each load that changes a player's tracked columns, valid until the next version.

    Rows are first deduplicated by player and load, so each window partition is bounded by the number of
    loads, regardless of how many rows the player has.
    """
    dedup_keys = ["player_id", "_ingested_at"]
    deduplicated = first_per_key(
        bronze.filter(is_valid()),
        dedup_keys,
        [name for name in DEDUP_ORDER if name not in dedup_keys],
    )
    states = standardize(deduplicated, country_codes, settings).select(
        "player_id",
        col("_bronze_ingested_at").alias("valid_from"),
        struct(*TRACKED_COLUMNS).alias("state"),
    )
    player_window = Window.partitionBy("player_id").orderBy("valid_from")
    changes = states.withColumn("previous", lag("state").over(player_window)).filter(
        ~col("state").eqNullSafe(col("previous"))
    )
    return changes.select(
        "player_id",
        row_number().over(player_window).alias("version"),
        "state.*",
        "valid_from",
        lead("valid_from").over(player_window).alias("valid_to"),
    )
