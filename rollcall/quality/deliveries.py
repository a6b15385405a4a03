"""Source-to-silver reconciliation: audits for duplicate, missing, invalid and changed records.

Bronze and the source can be heavily skewed toward one player id, so both are reduced to one row per id
before joining on it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    struct,
    when,
)

from rollcall.functions.cleaning import (
    MISSING_CREATED_AT,
    MISSING_PLAYER_ID,
    invalid_reason,
    is_internal,
    is_valid,
)
from rollcall.functions.compare import differing_fields, concat_matching_names
from rollcall.operators.dedupe import first_per_key
from rollcall.plans.silver import (
    ATTRIBUTES,
    DEDUP_ORDER,
    to_bronze_rows,
    standardize,
    deduplicate_bronze,
)
from rollcall.schemas import ACCOUNTS
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.accounts import created_within
from rollcall.storage.scratch import materialize

# Space, tab and no-break space.
_PADDING = " \t\xa0"


def count_row_outcomes(bronze: DataFrame) -> DataFrame:
    """Count the rows in each source file that were invalid, duplicate, internal or kept in silver."""
    raw_counts = bronze.groupBy("_source_file").agg(
        count("*").alias("total_rows"),
        *(
            count_if(invalid_reason() == reason).alias(reason)
            for reason in (MISSING_PLAYER_ID, MISSING_CREATED_AT)
        ),
        count_if(is_valid()).alias("valid_rows"),
    )
    deduped_counts = (
        deduplicate_bronze(bronze)
        .groupBy("_source_file")
        .agg(
            count_if(is_internal()).alias("internal_rows"),
            count_if(~is_internal()).alias("kept_rows"),
        )
    )
    file_counts = raw_counts.join(deduped_counts, "_source_file", "left").fillna(
        0, ["internal_rows", "kept_rows"]
    )
    return file_counts.select(
        "_source_file",
        "total_rows",
        MISSING_PLAYER_ID,
        MISSING_CREATED_AT,
        (col("valid_rows") - col("internal_rows") - col("kept_rows")).alias(
            "duplicate_rows"
        ),
        "internal_rows",
        "kept_rows",
    )


def find_conflicting_duplicates(bronze: DataFrame) -> DataFrame:
    """Return the players whose valid bronze duplicates have conflicting raw values, and the columns that differ."""
    value_cols = ACCOUNTS.names[1:]
    variants = bronze.filter(is_valid()).groupBy("player_id", *value_cols).count()
    has_conflict = {
        name: (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)
        for name in value_cols
    }
    players = variants.groupBy("player_id").agg(
        F.sum("count").alias("copies"),
        count("*").alias("variants"),
        concat_matching_names(has_conflict).alias("conflicting_columns"),
    )
    return players.filter(col("variants") > 1)


def find_missing_accounts(
    accounts: DataFrame, bronze: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Return the external accounts created in the time range that have no valid row in bronze."""
    expected_accounts = (
        accounts.filter(is_valid() & ~is_internal() & created_within(since, until))
        .groupBy("player_id")
        .agg(F.min("created_at").alias("created_at"), count("*").alias("source_rows"))
    )
    return expected_accounts.join(
        bronze.filter(is_valid()).select("player_id").distinct(),
        "player_id",
        "left_anti",
    )


def triage_quarantine(
    quarantine: DataFrame, bronze: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Classify each id quarantined for a missing ``created_at`` as ``delivered``, ``repairable`` or ``lost``.

    The ids are materialized first so that Spark knows their size. If there are few, it filters both large
    tables during the scan; otherwise it joins after aggregating.
    """
    quarantined_ids = materialize(
        quarantine.filter(col("quarantine_reason") == MISSING_CREATED_AT)
        .groupBy("player_id")
        .agg(count("*").alias("quarantined_rows"))
    )

    def get_earliest_created_at(df: DataFrame, output_col: str) -> DataFrame:
        earliest_per_id = (
            df.filter(is_valid())
            .groupBy("player_id")
            .agg(F.min("created_at").alias(output_col))
        )
        return earliest_per_id.join(quarantined_ids, "player_id", "left_semi")

    joined = quarantined_ids.join(
        get_earliest_created_at(bronze, "in_bronze"), "player_id", "left"
    ).join(get_earliest_created_at(accounts, "at_source"), "player_id", "left")
    outcome = (
        when(col("in_bronze").isNotNull(), "delivered")
        .when(col("at_source").isNotNull(), "repairable")
        .otherwise("lost")
    )
    recovered_created_at = coalesce("in_bronze", "at_source").alias(
        "recovered_created_at"
    )
    return joined.select(
        "player_id", "quarantined_rows", outcome.alias("outcome"), recovered_created_at
    )


def detect_source_changes(
    silver: DataFrame,
    accounts: DataFrame,
    country_codes: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the silver players that were ``deleted``, ``excluded`` or ``changed`` at the source after loading.

    The daily extract reads only new accounts, so it misses these changes. A player is excluded if their id
    still exists but would no longer produce a silver row.
    """
    source_rows = to_bronze_rows(
        accounts.filter(col("player_id").isNotNull()), "source"
    )
    # Sort rows with a null created_at last instead of dropping them, so their ids are not reported as deleted.
    source_rows = source_rows.withColumn("undated", col("created_at").isNull())
    current = standardize(
        first_per_key(source_rows, ["player_id"], ["undated", *DEDUP_ORDER]),
        country_codes,
        settings,
    )

    joined = silver.select(
        "player_id", "registration_date", struct(*ATTRIBUTES).alias("loaded")
    ).join(
        current.select(
            "player_id", struct(*ATTRIBUTES, "is_internal").alias("current")
        ),
        "player_id",
        "left",
    )
    is_excluded = col("current.is_internal") | col("current.registered_at").isNull()
    changed_cols = when(~is_excluded, differing_fields("loaded", "current", ATTRIBUTES))
    change_type = (
        when(col("current").isNull(), "deleted")
        .when(is_excluded, "excluded")
        .when(changed_cols.isNotNull(), "changed")
    )
    return joined.select(
        "player_id",
        "registration_date",
        change_type.alias("change_type"),
        changed_cols.alias("changed_columns"),
    ).dropna(subset="change_type")


def find_id_variants(silver: DataFrame) -> DataFrame:
    """Find likely duplicate players in silver whose ids differ only in case or surrounding whitespace.

    Silver deduplicates on the exact id, so a file that went through a spreadsheet can inflate the counts.
    """
    normalized_id = lower(btrim("player_id", lit(_PADDING))).alias("plain_id")
    id_groups = silver.groupBy(normalized_id).agg(
        count("*").alias("silver_rows"),
        F.min("registered_at").alias("first_registered_at"),
        F.max("registered_at").alias("last_registered_at"),
    )
    return id_groups.filter(col("silver_rows") > 1)


def find_out_of_range_timestamps(
    silver: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize out-of-range registration times by source file and cause (``before_calendar`` or ``after_load``).

    These players either have no row in the date dimension, which blocks publishing, or make the data look
    fresher than it is.
    """
    cause = when(
        col("registration_date") < settings.calendar_start, "before_calendar"
    ).when(col("registered_at") > col("_bronze_ingested_at"), "after_load")
    return (
        silver.filter(cause.isNotNull())
        .groupBy("_source_file", cause.alias("cause"))
        .agg(
            count("*").alias("players"),
            F.min("registered_at").alias("first_registered_at"),
            F.max("registered_at").alias("last_registered_at"),
        )
    )
