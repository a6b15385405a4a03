"""Bronze layer: exactly-once ingestion of raw landing rows, with load timestamp and source file lineage."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import groupby

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, to_date
from pyspark.sql.types import StructType

from rollcall.clock import to_utc_date, utc
from rollcall.ingest.conversion import conform_to_schema
from rollcall.operators.frames import create_literal_df, union_all
from rollcall.schemas import LINEAGE
from rollcall.session import run_concurrently
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.landing import (
    landing_file_path,
    ingest_date_from_path,
    with_ingest_date,
)
from rollcall.storage.layout import grouped_by_date, with_origin_id
from rollcall.storage.location import Location
from rollcall.storage.table import Table
from rollcall.streaming.runner import (
    await_queries,
    write_stream_to_table,
    read_file_stream,
)

LOAD_DATE = "_load_date"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# Spark treats every path as a glob pattern, so these characters must be escaped.
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


def bronze_table(location: Location) -> Table:
    """Return a bronze table partitioned by load date, since readers filter on recent loads."""
    return Table(location, LOAD_DATE)


def with_load_date(bronze: DataFrame) -> DataFrame:
    """Add the load date partition column, derived from ``_ingested_at``."""
    return bronze.withColumn(LOAD_DATE, to_date("_ingested_at"))


def overwrite_bronze(table: Table, bronze: DataFrame) -> DataFrame:
    """Overwrite a bronze table with externally loaded rows and return the stored data."""
    with grouped_by_date(table, with_load_date(with_origin_id(bronze))) as grouped_df:
        return table.replace(grouped_df, grouped=True)


def filter_loaded_since(bronze: DataFrame, start: datetime | None) -> DataFrame:
    """Filter to rows loaded at or after ``start``, if given, pruning earlier partitions of a stored table."""
    if start is not None:
        if LOAD_DATE in bronze.columns:
            bronze = bronze.filter(col(LOAD_DATE) >= lit(to_utc_date(start)))
        bronze = bronze.filter(col("_ingested_at") >= lit(utc(start)))
    return bronze.drop(LOAD_DATE)


def filter_loaded_as_of(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Filter to rows loaded at or before ``as_of``."""
    return bronze.filter(col("_ingested_at") <= lit(utc(as_of)))


def read_landing_stream(
    landing: Location, schema: StructType, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream landing files with the given schema as bronze rows, using the micro-batch timestamp as the load time."""
    stream_df = read_file_stream(landing, with_ingest_date(schema), settings=settings)
    return stream_df.withColumns(
        {"_ingested_at": current_timestamp(), "_source_file": landing_file_path()}
    )


def load_new_files(
    landing: Location,
    table: Table,
    loaded_at: datetime,
    declared: StructType = StructType(),
    settings: Settings = DEFAULTS,
) -> None:
    """Append unprocessed landing files to ``table`` in bounded micro-batches, then stop.

    The stream contains only file paths, so each batch's schema is inferred from its own files. New columns are
    added with their ``declared`` type, falling back to the source type. Values with a mismatched type are cast,
    or moved to a rescued column if they cannot be cast losslessly.

    The checkpoint tracks the files in each batch, and the table records the last committed batch ID.
    Replays after a failure are therefore idempotent: a batch is either appended in full or skipped.
    """
    if not landing.exists():
        return

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        target_schema = StructType([*declared, *table.schema()])
        landed_df = read_landed_files(
            table.spark, [row.path for row in batch_df.collect()], target_schema
        )
        bronze_df = landed_df.withColumn("_ingested_at", lit(utc(loaded_at)))
        output_df = bronze_df.select(
            *(f"`{name}`" for name in bronze_df.drop(*LINEAGE.names).columns),
            *LINEAGE.names,
        )
        table.append(with_load_date(output_df), grouped=True, batch_id=batch_id)

    files = read_file_stream(
        landing,
        _BINARY_FILE_SCHEMA,
        "binaryFile",
        settings=settings,
        recursiveFileLookup=True,
    )
    await_queries(
        [
            write_stream_to_table(
                files.select("path"),
                table,
                append_batch,
                table.location / "_checkpoint",
            )
        ]
    )


def read_landed_files(
    spark: SparkSession, files: Sequence[str], target_schema: StructType
) -> DataFrame:
    """Read landing files, add ``ingest_date`` and ``_source_file``, and cast columns to match ``target_schema``."""
    dfs = [create_literal_df(spark, [], LINEAGE).drop("_ingested_at")]
    for schema, paths in _group_files_by_schema(spark, sorted(files)).items():
        known_cols = {field.name.lower() for field in target_schema}
        target_schema = StructType(
            [
                *target_schema,
                *(field for field in schema if field.name.lower() not in known_cols),
            ]
        )
        df = _read_files(spark.read.schema(schema), paths)
        dfs.append(
            conform_to_schema(
                df.withColumns(
                    {
                        "ingest_date": ingest_date_from_path(),
                        "_source_file": landing_file_path(),
                    }
                ),
                target_schema,
            )
        )
    return union_all(dfs)


def _read_files(reader: DataFrameReader, files: Sequence[str]) -> DataFrame:
    return reader.option("recursiveFileLookup", True).parquet(
        *(_GLOB_METACHARACTERS.sub(r"\\\g<0>", file) for file in files)
    )


def _group_files_by_schema(
    spark: SparkSession, files: Sequence[str]
) -> dict[StructType, list[str]]:
    """Group files by compatible schema. Usually all schemas merge, so one pass over the Parquet footers is enough."""
    try:
        return (
            {
                _read_files(spark.read.option("mergeSchema", True), files).schema: list(
                    files
                )
            }
            if files
            else {}
        )
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception):
            raise
    files_by_dir = [
        list(dir_files)
        for _, dir_files in groupby(files, key=lambda file: file.rpartition("/")[0])
    ]
    splits = (
        files_by_dir
        if len(files_by_dir) > 1
        else [files[: len(files) // 2], files[len(files) // 2 :]]
    )
    files_by_schema = defaultdict(list)
    for split_groups in run_concurrently(
        spark, *(partial(_group_files_by_schema, spark, split) for split in splits)
    ):
        for schema, paths in split_groups.items():
            files_by_schema[schema] += paths
    return files_by_schema
