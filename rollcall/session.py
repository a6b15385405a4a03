"""Spark session setup and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Matches the salted hash expression in query plans, so the salt is redacted without appearing in the config.
_SALTED_HASH = r"(?s)sha2\((cast\()?concat\(.*?\), 256\)"
_MAX_CONCURRENT_STEPS = 16
_SPLIT_BYTES = 16 * 1024 * 1024
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session. Omit ``master`` when running under ``spark-submit``."""
    options = {
        # Spark's default, INT96, has no statistics, so timestamp filters could not skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Capturing the Python call site of every expression slows down plan construction.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A build generates more classes than the default cache size of 100, which would force recompilation.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Above 2,000 partitions Spark otherwise averages shuffle block sizes, which hides skewed dates.
        "spark.shuffle.accurateBlockSkewedFactor": "5",
        **(conf or {}),
    }
    builder = SparkSession.builder.appName("rollcall").config(map=options)
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, used to derive all dates, and apply tuning defaults for unset options."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    default_conf = {
        "spark.sql.redaction.string.regex": _SALTED_HASH,
        # To deduplicate or write date partitions, a task sorts its entire input, at about 15x the on-disk size.
        # Spark's default splits of up to 128 MB would take gigabytes and spill. A split holds whole row groups.
        "spark.sql.files.maxPartitionBytes": _SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": _SPLIT_BYTES // 32,
        "parquet.block.size": _SPLIT_BYTES,
        # Run partition discovery with one task per core instead of one per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        # Streaming state holds every player and does not fit on the heap. Each batch checkpoints only its changes.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the state row count costs a read before every write and is only used in progress reports.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # IDs and pseudonyms make up most of every table. Snappy cannot compress them; Zstandard halves their size.
        "spark.sql.parquet.compression.codec": "zstd",
        "parquet.compression.codec.zstd.level": 1,
    }
    if is_local_mode(spark):
        # Small datasets still produce one file per date, which a single coalesced task would write sequentially.
        default_conf["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "16k"
    for key, value in default_conf.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small ones don't leave the cluster idle.

    Results are returned in input order. An error is raised only after every step has finished.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
