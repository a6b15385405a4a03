"""Reports on values discarded during cleaning, used to fix aliases, lookup tables and clients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    length,
    levenshtein,
    lit,
    struct,
    to_date,
    trim,
    when,
)

from rollcall.functions.cleaning import (
    UNKNOWN_PLATFORM,
    normalize_country,
    normalize_platform,
)
from rollcall.operators.frames import (
    create_literal_df,
    unpivot_values,
    union_with_label,
)
from rollcall.operators.joins import broadcast_if_small
from rollcall.plans.silver import (
    UNKNOWN_COUNTRY,
    build_country_aliases,
    select_silver_source_rows,
    standardize,
)
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.lookups import Lookups


def find_unmapped(
    bronze: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return unmapped platform, country and campaign values with their player counts and date ranges."""
    normalized_cols = {
        "platform": normalize_platform("platform"),
        "country": normalize_country("country_code"),
        "campaign": trim("campaign_id"),
    }
    observed_values = (
        select_silver_source_rows(bronze)
        .select(
            to_date("created_at").alias("day"),
            unpivot_values(normalized_cols, "field_name", "unmapped_value"),
        )
        .filter(col("unmapped_value") != "")
        .groupBy("field_name", "unmapped_value")
        .agg(
            count("*").alias("players"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    accepted_by_field = {
        "platform": create_literal_df(
            bronze.sparkSession, zip(settings.platform_by_spelling), "spelling string"
        ),
        "country": build_country_aliases(lookups.country_codes).select("spelling"),
        "campaign": lookups.campaigns.select(col("campaign_id").alias("spelling")),
    }
    accepted_values = union_with_label(
        accepted_by_field, "field_name"
    ).withColumnRenamed("spelling", "unmapped_value")
    return observed_values.join(
        broadcast_if_small(accepted_values),
        ["field_name", "unmapped_value"],
        "left_anti",
    )


def suggest_aliases(
    bronze: DataFrame, settings: Settings = DEFAULTS, max_edits: int = 2
) -> DataFrame:
    """Return each unmapped platform with its player count and, for likely typos, the nearest alias.

    A value is a likely typo if its Levenshtein distance is at most ``max_edits`` and less than its own length.
    """
    code_by_alias = settings.platform_by_spelling
    value = col("unmapped_value")
    unmapped = (
        select_silver_source_rows(bronze)
        .groupBy(normalize_platform("platform").alias("unmapped_value"))
        .agg(count("*").alias("players"))
        .filter(~value.isin("", *code_by_alias))
    )
    candidates = (
        struct(
            levenshtein(value, lit(alias)).alias("distance"),
            lit(alias).alias("nearest_alias"),
            lit(code).alias("suggested_code"),
        )
        for alias, code in code_by_alias.items()
    )
    edit_distance = col("best.distance")
    return (
        unmapped.withColumn("best", array_min(array(*candidates)))
        .withColumn(
            "best",
            when(
                (edit_distance <= max_edits) & (edit_distance < length(value)),
                col("best"),
            ),
        )
        .select(
            value,
            "players",
            "best.nearest_alias",
            "best.suggested_code",
            "best.distance",
        )
    )


def count_losses_by_app_version(
    bronze: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the players with unknown, missing or invalid values for each app version."""
    has_birth_year = col("birth_year").isNotNull().alias("gave_year")
    players = standardize(
        select_silver_source_rows(bronze),
        lookups.country_codes,
        settings,
        [has_birth_year],
    )
    known_campaigns = broadcast_if_small(
        lookups.campaigns.select("campaign_id", lit(True).alias("is_listed"))
    )
    loss_conditions = {
        "unknown_platform": col("platform_code") == UNKNOWN_PLATFORM,
        "unknown_country": col("country_code") == UNKNOWN_COUNTRY,
        "unknown_campaign": col("campaign_id").isNotNull() & col("is_listed").isNull(),
        "missing_birth_year": ~col("gave_year"),
        "impossible_birth_year": col("gave_year") & col("birth_year").isNull(),
    }
    return (
        players.join(known_campaigns, "campaign_id", "left")
        .groupBy("app_version")
        .agg(
            count("*").alias("players"),
            *(
                count_if(condition).alias(name)
                for name, condition in loss_conditions.items()
            ),
        )
    )
