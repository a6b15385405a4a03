"""Helpers for reading file streams and for starting and awaiting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from threading import Lock
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rollcall.settings import DEFAULTS, Settings
from rollcall.storage.location import Location
from rollcall.storage.table import Table

# By default Spark skips files more than a week older than the newest file, such as those restored from an archive.
_UNLIMITED_FILE_AGE = "36500d"
# PySpark starts its Py4J callback server on first use, and that initialization is not thread-safe.
_REGISTRATION_LOCK = Lock()


class StreamingJob(Protocol):
    """One or more streaming queries that together maintain a persisted result."""

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Start or resume the queries. Without a trigger interval such as ``"5 minutes"``, stop once caught up."""

    def read(self) -> DataFrame:
        """Read the result committed so far."""


def read_file_stream(
    source: Location,
    schema: StructType | str,
    file_format: str = "parquet",
    max_files: int | None = None,
    settings: Settings = DEFAULTS,
    **options: Any,
) -> DataFrame:
    """Stream a folder's existing and new files, limiting batches by ``max_files`` if set, else ``max_batch_bytes``.

    ``source`` may also be a single file, which Spark accepts only as a glob pattern.
    """
    limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": settings.max_batch_bytes}
    )
    reader = (
        source.spark.readStream.format(file_format)
        .schema(schema)
        .options(maxFileAge=_UNLIMITED_FILE_AGE, **limit, **options)
    )
    folder, slash, name = source.path.rpartition("/")
    return reader.load(
        f"{folder}{slash}{{{name}}}" if source.is_file() else source.path
    )


def _build_stream_writer(
    stream_df: DataFrame, checkpoint: Location, every: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint.path)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def write_stream_to_table(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: Location,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch's new or updated rows, skipping batches already in ``table``.

    ``write_batch`` must read its batch once and end with a commit to ``table`` that has a ``batch_id`` note.
    """
    if table.last_note("batch_id") is not None and not checkpoint.exists():
        raise FileNotFoundError(
            f"without {checkpoint.path} it is unknown what the table has taken; restore it"
        )

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_note("batch_id", -1):
            write_batch(batch_df, batch_id)
        else:
            # Spark commits a batch's state only when its rows are consumed, so read the replayed batch anyway.
            batch_df.write.format("noop").mode("append").save()

    with _REGISTRATION_LOCK:
        writer = (
            _build_stream_writer(stream_df, checkpoint, every)
            .outputMode("update")
            .foreachBatch(write_idempotently)
        )
    return writer.start()


@dataclass(frozen=True)
class FolderSink:
    """An exactly-once, append-only Parquet sink. Other streams can use its folder as a source."""

    stream: DataFrame
    folder: Location
    partition_by: Sequence[str] = ()

    def start(self, every: str | None = None) -> StreamingQuery:
        writer = _build_stream_writer(self.stream, self.folder / "_checkpoint", every)
        return writer.start(
            self.folder.path, "parquet", partitionBy=list(self.partition_by) or None
        )

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self.folder.spark.read.schema(self.stream.schema).parquet(
            self.folder.path
        )


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
