"""Helpers for running NumPy and Arrow code on size-limited batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

T = TypeVar("T")

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Arrays derived from a batch of text can use up to 40x its size in memory.
_DEFAULT_MAX_BATCH_BYTES = 2 * 1024 * 1024


def _set_default_batch_limit(spark: SparkSession) -> None:
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, _DEFAULT_MAX_BATCH_BYTES)


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to the given columns as an Arrow UDF."""
    _set_default_batch_limit(SparkSession.active())

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return arrow_udf(process_batch, return_type)(*columns)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow record batch of ``df``."""
    _set_default_batch_limit(df.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (func(batch) for batch in batches if batch.num_rows)

    return df.mapInArrow(process_partition, schema)


class BroadcastValue(Generic[T]):
    """A broadcast object, deserialized once per task. Callers are responsible for limiting its size."""

    def __init__(self, spark: SparkSession, value: T):
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> T:
        return cloudpickle.loads(self._broadcast.value)

    def release(self) -> None:
        """Unpersist the broadcast on the executors. It is fetched again if a later task needs it."""
        self._broadcast.unpersist()


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each string to UTF-8 bytes, mapping nulls to empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def pack(numbers: np.ndarray) -> bytes:
    """Delta-encode and compress integers. Mostly ascending values take about one byte each."""
    return zstandard.compress(
        np.diff(numbers.astype(np.int64, copy=False), prepend=0).tobytes(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(packed), np.int64))
