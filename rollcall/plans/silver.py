"""Silver layer: one cleaned, standardized row per non-internal player."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    posexplode,
    to_date,
    xxhash64,
)

from rollcall.clock import utc
from rollcall.functions import cleaning
from rollcall.ingest.bronze import filter_loaded_since
from rollcall.operators.assertions import find_duplicate_values
from rollcall.operators.dedupe import first_per_key
from rollcall.operators.frames import get_max_timestamp
from rollcall.operators.joins import (
    MAX_KEY_LIST_BYTES,
    broadcast_if_small,
    is_small,
    split_by_candidate_keys,
)
from rollcall.schemas import ACCOUNTS
from rollcall.settings import DEFAULTS, Settings
from rollcall.storage.changes import upsert_into, upsert_stored
from rollcall.storage.layout import ORIGIN, grouped_by_date, with_origin_id
from rollcall.storage.location import Location
from rollcall.storage.scratch import materialize, staged
from rollcall.storage.table import Table

UNKNOWN_COUNTRY = "XX"

# Deduplication keeps each player's earliest record by creation time, then load time. The remaining columns
# are tie-breakers that make the result independent of read order.
DEDUP_ORDER = ("created_at", "_ingested_at", "_source_file", *ACCOUNTS.names[2:])

# Player attribute columns and row lineage columns in silver.
ATTRIBUTES = (
    "registered_at",
    "platform_code",
    "country_code",
    "country_source",
    "birth_year",
    "campaign_id",
    "app_version",
    "consent_analytics",
)
LINEAGE_COLUMNS = ("_bronze_ingested_at", "_source_file", "_loaded_at")


def silver_table(location: Location) -> Table:
    """Return the silver table at ``location``."""
    return Table(location, "registration_date")


def to_bronze_rows(accounts: DataFrame, source_file: str) -> DataFrame:
    """Add lineage columns to account rows that bypass bronze. Their null load time never advances the lookback."""
    lineage = {
        "_ingested_at": lit(None).cast("timestamp"),
        "_source_file": lit(source_file),
    }
    return accounts.withColumns(lineage)


def first_copies(bronze: DataFrame) -> DataFrame:
    """Return the earliest valid bronze row per player ID, uncleaned and including internal accounts."""
    return first_per_key(bronze.filter(cleaning.is_valid()), ["player_id"], DEDUP_ORDER)


def deduplicate_bronze(bronze: DataFrame) -> DataFrame:
    """Deduplicate like ``first_copies``, but sort and shuffle only candidate duplicates for large stored tables.

    Candidates are found eagerly from 8-byte ID hashes. Small inputs are deduplicated in a single pass, as are
    inputs that are not file-backed, since those may change between reads.
    """
    if not bronze.inputFiles() or is_small(bronze):
        return first_copies(bronze)
    valid_df = _select_valid_with_id_hash(bronze)
    candidates_df, unique_df = split_by_candidate_keys(
        valid_df,
        materialize(_find_duplicate_hashes(valid_df)),
        "_id",
        MAX_KEY_LIST_BYTES,
    )
    return first_copies(candidates_df).unionByName(unique_df.drop("_id"))


def _select_valid_with_id_hash(bronze: DataFrame, *extra_cols: str) -> DataFrame:
    valid_df = bronze.filter(cleaning.is_valid())
    return valid_df.select(
        "player_id", *DEDUP_ORDER, *extra_cols, xxhash64("player_id").alias("_id")
    )


def _find_duplicate_hashes(df: DataFrame) -> DataFrame:
    return find_duplicate_values(df, "_id").select("_id")


def exclude_internal_accounts(df: DataFrame) -> DataFrame:
    """Drop staff and test accounts."""
    return df.filter(~cleaning.is_internal())


def select_silver_source_rows(bronze: DataFrame) -> DataFrame:
    """Return the bronze source row for each silver row, excluding IDs whose earliest record is internal."""
    return exclude_internal_accounts(deduplicate_bronze(bronze))


def build_country_aliases(country_codes: DataFrame) -> DataFrame:
    """Map each accepted ``spelling`` to its ``listed_code``. A country code takes precedence over an equal ``alpha3``."""
    aliases_df = country_codes.select(
        col("country_code").alias("listed_code"),
        posexplode(array("country_code", "alpha3")).alias("preference", "spelling"),
    )
    return first_per_key(aliases_df, ["spelling"], ["preference", "listed_code"]).drop(
        "preference"
    )


def resolve_country(df: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Replace the raw ``country_code`` with the lookup's two-letter code, or ``UNKNOWN_COUNTRY`` if unmatched."""
    aliases_df = broadcast_if_small(build_country_aliases(country_codes))
    joined_df = df.join(
        aliases_df,
        cleaning.normalize_country("country_code") == col("spelling"),
        "left",
    )
    resolved_code = coalesce("listed_code", lit(UNKNOWN_COUNTRY))
    return joined_df.withColumn("country_code", resolved_code).drop(
        "spelling", "listed_code"
    )


def standardize(
    df: DataFrame,
    country_codes: DataFrame,
    settings: Settings = DEFAULTS,
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    """Convert bronze rows one-to-one to the silver schema, appending ``extra_cols``."""
    registered_at = col("created_at").cast("timestamp")
    return resolve_country(df, country_codes).select(
        col("player_id").cast("string"),
        registered_at.alias("registered_at"),
        to_date(registered_at).alias("registration_date"),
        cleaning.platform_code("platform", settings.platform_by_spelling).alias(
            "platform_code"
        ),
        "country_code",
        cleaning.country_source("country_source").alias("country_source"),
        cleaning.clean_birth_year(
            "birth_year", "created_at", settings.min_birth_year
        ).alias("birth_year"),
        cleaning.blank_to_null("campaign_id").alias("campaign_id"),
        "app_version",
        cleaning.is_internal().alias("is_internal"),
        col("consent_analytics").cast("boolean"),
        col("_ingested_at").alias("_bronze_ingested_at"),
        "_source_file",
        *extra_cols,
    )


def build_silver(
    bronze: DataFrame,
    country_codes: DataFrame,
    run_at: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate, deduplicate and clean bronze rows, shuffling each row at most once."""
    return standardize(
        select_silver_source_rows(bronze), country_codes, settings, [_loaded_at(run_at)]
    )


def _loaded_at(run_at: datetime) -> Column:
    return lit(utc(run_at)).alias("_loaded_at")


@contextmanager
def silver_by_date(
    table: Table,
    bronze: DataFrame,
    country_codes: DataFrame,
    run_at: datetime,
    settings: Settings = DEFAULTS,
) -> Iterator[DataFrame]:
    """Yield the same rows as ``build_silver``, ready for a ``grouped`` write to ``table`` within the context.

    The 8-byte ID hashes are shuffled first. Rows with a unique hash have no duplicates and are cleaned without
    a shuffle. The rest are deduplicated on the full ID, so hash collisions do not affect the result.
    """
    valid_df = _select_valid_with_id_hash(with_origin_id(bronze), ORIGIN)
    with staged(table.spark, _find_duplicate_hashes(valid_df)) as duplicate_hashes:
        candidates_df, unique_df = split_by_candidate_keys(
            valid_df, duplicate_hashes, "_id", MAX_KEY_LIST_BYTES
        )
        deduped_silver = standardize(
            exclude_internal_accounts(first_copies(candidates_df)),
            country_codes,
            settings,
            [_loaded_at(run_at)],
        )
        unique_silver = standardize(
            exclude_internal_accounts(unique_df),
            country_codes,
            settings,
            [_loaded_at(run_at), col(ORIGIN)],
        )
        with grouped_by_date(table, unique_silver, deduped_silver) as grouped_df:
            yield grouped_df


def rebuild_silver(
    table: Table,
    bronze: DataFrame,
    country_codes: DataFrame,
    run_at: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the silver table with a full rebuild from ``bronze`` and return the stored result."""
    with silver_by_date(table, bronze, country_codes, run_at, settings) as grouped_df:
        return table.replace(grouped_df, grouped=True)


def get_lookback_start(
    silver: DataFrame, settings: Settings = DEFAULTS
) -> datetime | None:
    """Return the load time from which the next merge reads bronze, or None (read everything) if silver is empty."""
    watermark = get_max_timestamp(silver, "_bronze_ingested_at")
    return (
        None
        if watermark is None
        else watermark - timedelta(days=settings.lookback_days)
    )


def merge_silver(
    table: Table,
    bronze: DataFrame,
    country_codes: DataFrame,
    run_at: datetime,
    settings: Settings = DEFAULTS,
) -> None:
    """Upsert recently loaded bronze rows into the silver table and record run metadata.

    Rows are deduplicated only within the lookback window, and the result overwrites the player's stored row.
    Unlike in a full build, a late-arriving duplicate can therefore replace the original. Players are never deleted.
    """
    watermark = _get_latest_load_time(table)
    lookback_start = watermark and watermark - timedelta(days=settings.lookback_days)
    recent_df = filter_loaded_since(bronze, lookback_start)
    metadata = {
        "run_at": utc(run_at).isoformat(),
        "lookback_from": lookback_start and lookback_start.isoformat(),
    }
    # Count in a separate action: a metric collected during the write would overcount if a lost executor's tasks reran.
    metadata["batch_rows"] = recent_df.count()
    with silver_by_date(
        table, recent_df, country_codes, run_at, settings
    ) as grouped_df:
        if watermark is None:
            upsert_into(table, grouped_df, "player_id", grouped=True, **metadata)
            return
        with staged(table.spark, grouped_df) as batch_df:
            batch_watermark = get_max_timestamp(batch_df, "_bronze_ingested_at")
            if batch_watermark and batch_watermark >= watermark:
                metadata["newest_load"] = batch_watermark.isoformat()
            upsert_stored(table, batch_df, "player_id", grouped=True, **metadata)


def _get_latest_load_time(table: Table) -> datetime | None:
    """Return the latest load time in silver, scanning the table only if its last write did not record it."""
    if recorded_watermark := table.current_note("newest_load"):
        return utc(recorded_watermark)
    return (
        get_max_timestamp(table.read(), "_bronze_ingested_at")
        if table.has_files()
        else None
    )
