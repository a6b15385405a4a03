"""Erase players whose accounts have been deleted from the source."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    replace,
    substring,
    unhex,
)

from rollcall.functions.keys import pseudonymize
from rollcall.ingest.bronze import read_landed_files
from rollcall.ingest.extract import IncrementalExtractor
from rollcall.jobs.warehouse import Warehouse
from rollcall.operators.frames import create_literal_df, union_with_label, union_all
from rollcall.operators.joins import MAX_KEY_LIST_BYTES, split_by_candidate_keys
from rollcall.schemas import ACCOUNTS, DAY
from rollcall.session import run_concurrently
from rollcall.sources.lookups import Lookups
from rollcall.storage.changes import delete_from
from rollcall.storage.location import Location
from rollcall.storage.scratch import materialize, staged

log = logging.getLogger(__name__)

_IDENTIFIER_SCHEMA = "player_id string, player_key string"


@dataclass(frozen=True)
class ErasureReport:
    """The ``erase_deleted`` audit ledger, the publish status, and the persisted ``find_residual_paths`` result."""

    ledger: DataFrame
    published: bool
    leftovers: DataFrame


def erase_and_publish(
    warehouse: Warehouse,
    accounts: DataFrame,
    lookups: Lookups,
    run_at: datetime,
    full: bool = False,
) -> ErasureReport:
    """Erase deleted players, then build, validate and publish so the erasure reaches downstream readers.

    If a check fails, the previous release stays published and its files are reported as residual paths. All steps
    are derived from persisted state, so the job is safe to rerun after an interruption.
    """
    ledger = erase_deleted(warehouse, accounts)
    published = warehouse.publish(
        warehouse.build_if_fresh(warehouse.bronze(), lookups, run_at, full)
    )
    warehouse.purge()
    residual_paths = warehouse.erasure_leftovers.replace(
        find_residual_paths(warehouse, accounts)
    )
    if count := residual_paths.count():
        log.warning(
            "%d paths still hold erased players; see %s",
            count,
            warehouse.erasure_leftovers.location.path,
        )
    return ErasureReport(ledger, published, residual_paths)


def find_deleted_ids(bronze: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the player IDs that are in bronze but no longer in the source."""
    return _subtract_keys(bronze, accounts, "player_id")


def _subtract_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return distinct non-null ``left`` keys missing from ``right``. Uses one shuffle; each task emits a key once."""
    combined = union_all(
        [left.select(key), right.select(key, lit(True).alias("found"))]
    )
    # A filter on the key itself would be pushed down to the scans, computing each key twice.
    is_missing = bool_and(col("found").isNull() & col(key).isNotNull())
    return (
        combined.groupBy(key)
        .agg(is_missing.alias("is_missing"))
        .filter("is_missing")
        .select(key)
    )


def erase_deleted(warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
    """Remove all rows for deleted player IDs from the fact, silver, quarantine and bronze tables.

    Returns an audit ledger of row counts before and after, by table and date. Bronze is processed last because
    the deleted IDs are derived from it, so a rerun after an interruption can still find them.

    Readers see the released fact table until the next build is published, which ``erase_and_publish`` handles.
    """
    fact = warehouse.gold.tables["fact"]
    bronze = warehouse.bronze_registrations
    dates_before = _get_row_dates(warehouse)
    deleted_ids = find_deleted_ids(warehouse.bronze().registrations, accounts)
    with staged(
        warehouse.spark,
        deleted_ids.withColumn("player_key", pseudonymize("player_id", warehouse.salt)),
    ) as deleted_keys:
        run_concurrently(
            warehouse.spark,
            lambda: delete_from(fact, deleted_keys, "player_key"),
            lambda: delete_from(warehouse.silver, deleted_keys, "player_id"),
            lambda: delete_from(warehouse.quarantine, deleted_keys, "player_id"),
        )
        delete_from(bronze, deleted_keys, "player_id")

    rows_before = count_if(col("moment") == "before")
    rows_after = count_if(col("moment") == "after")
    ledger = materialize(
        union_with_label(
            {"before": dates_before, "after": _get_row_dates(warehouse)}, "moment"
        )
        .groupBy("table_name", "row_date")
        .agg(
            rows_before.alias("rows_before"),
            (rows_before - rows_after).alias("rows_erased"),
            rows_after.alias("rows_after"),
        )
    )
    warehouse.purge()
    return ledger


def find_residual_paths(warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
    """Return each warehouse ``path`` containing IDs or pseudonyms missing from the source, with a ``players`` count.

    These are landed batches, files superseded or released by earlier runs, and streaming tables. Cleanup is left
    to the retention job, which must also reset the checkpoint of any stream listed here.

    Every file is scanned twice: first to find players missing from the source, then to find their paths.
    Players are keyed by the first 128 bits of their pseudonym, a salted hash, so collisions are negligible.
    """
    spark = warehouse.spark
    landing = warehouse.landing / IncrementalExtractor.REGISTRATIONS
    tables = (
        warehouse.bronze_registrations,
        warehouse.silver,
        warehouse.quarantine,
        warehouse.gold.tables["fact"],
    )
    identifier_dfs = [
        create_literal_df(spark, [], f"{_IDENTIFIER_SCHEMA}, path string")
    ]
    identifier_dfs += [
        _read_identifiers(folder)
        for folder in (*(t.location for t in tables), warehouse.live)
        if folder.exists()
    ]
    if landing.exists():
        files = (
            spark.read.load(landing.path, "binaryFile", recursiveFileLookup=True)
            .select("path")
            .collect()
        )
        landed = read_landed_files(spark, [row.path for row in files], ACCOUNTS)
        identifier_dfs.append(landed.withColumn("path", col("_source_file")))

    derived_key = pseudonymize("player_id", warehouse.salt)
    stored_keys = union_all(identifier_dfs).select(
        "path", _truncate_key(coalesce("player_key", derived_key))
    )
    deleted_keys = materialize(
        _subtract_keys(stored_keys, accounts.select(_truncate_key(derived_key)), "key")
    )
    candidates, _ = split_by_candidate_keys(
        stored_keys, deleted_keys, "key", MAX_KEY_LIST_BYTES
    )
    matches = candidates.distinct().join(deleted_keys.hint("merge"), "key")
    return matches.groupBy("path").agg(F.count("*").alias("players"))


def _truncate_key(player_key: Column) -> Column:
    return unhex(substring(player_key, 1, 32)).alias("key")


def _read_identifiers(folder: Location) -> DataFrame:
    """Recursively read IDs and pseudonyms from Parquet files, adding each file's parent folder as ``path``."""
    df = (
        folder.spark.read.schema(_IDENTIFIER_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(folder.path)
    )
    return df.withColumn(
        "path", replace("_metadata.file_path", concat(lit("/"), "_metadata.file_name"))
    )


def _get_row_dates(warehouse: Warehouse) -> DataFrame:
    dates_by_table = {
        "bronze": warehouse.bronze().registrations.select("ingest_date"),
        "silver": warehouse.silver.read_or_empty(f"{DAY} date").select(DAY),
        "fact": warehouse.gold.tables["fact"].read_or_empty(f"{DAY} date").select(DAY),
    }
    return union_with_label(
        {name: df.toDF("row_date") for name, df in dates_by_table.items()}, "table_name"
    )
