"""Landing directories, each holding the raw, unmodified batches of one dataset.

::

    registrations/ingest_date=2024-04-10/batch_20240410T050000_000.parquet/part-*.parquet

A batch is a directory because multiple tasks write it, but lineage treats it as one file. Batch paths sort
by landing time. A single Parquet file can also be added manually to a date partition.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    replace,
    substring_index,
    try_to_timestamp,
)
from pyspark.sql.types import StructType

from rollcall.clock import to_utc_date, utc
from rollcall.operators.frames import create_literal_df
from rollcall.schemas import LINEAGE
from rollcall.storage.location import Location

DAY_PREFIX = "ingest_date="


def write_landing_batch(
    df: DataFrame, landing_dir: Location, run_at: datetime
) -> Location:
    """Write ``df`` as a new batch. Existing batches are preserved, even those with the same ``run_at``."""
    partition_dir = landing_dir / f"{DAY_PREFIX}{to_utc_date(run_at)}"
    batch_prefix = f"batch_{utc(run_at):%Y%m%dT%H%M%S}"
    batch_dir = (
        partition_dir
        / f"{batch_prefix}_{len(partition_dir.names(batch_prefix)):03d}.parquet"
    )
    df.write.parquet(batch_dir.path)
    return batch_dir


def with_ingest_date(schema: StructType) -> StructType:
    """Return a landing file schema with the ``ingest_date`` partition column appended."""
    return StructType([*schema, LINEAGE["ingest_date"]])


def landing_file_path() -> Column:
    """Return the row's batch path, or its file path if added manually. Only valid when reading landing files."""
    part_suffix = concat(lit(".parquet/"), "_metadata.file_name")
    return replace(col("_metadata.file_path"), part_suffix, lit(".parquet"))


def ingest_date_from_path() -> Column:
    """Parse the ingest date from the row's partition path. Only valid when reading landing files."""
    path_suffix = substring_index("_metadata.file_path", f"/{DAY_PREFIX}", -1)
    return substring_index(path_suffix, "/", 1).try_cast("date")


def read_landed(landing_dir: Location, schema: StructType) -> DataFrame:
    """Read all landed rows, adding ``ingest_date`` and ``run_at``. ``run_at`` is null for manually added files."""
    schema = with_ingest_date(schema)
    if not landing_dir.exists():
        return create_literal_df(landing_dir.spark, [], schema).withColumn(
            "run_at", lit(None).cast("timestamp")
        )
    timestamp_str = regexp_extract(
        "_metadata.file_path", r"/batch_(\d{8}T\d{6})_\d+\.parquet/[^/]+$", 1
    )
    run_at = try_to_timestamp(timestamp_str, lit("yyyyMMdd'T'HHmmss"))
    return (
        landing_dir.spark.read.schema(schema)
        .parquet(landing_dir.path)
        .withColumn("run_at", run_at)
    )
