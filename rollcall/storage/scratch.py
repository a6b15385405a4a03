"""Scratch storage shared by all executors, used to truncate lineage and to hold temporary warehouses."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from tempfile import mkdtemp
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rollcall.session import is_local_mode
from rollcall.storage.location import Location


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(mkdtemp(prefix="rollcall-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Return a unique path under the scratch root."""
    return Location(spark, get_scratch_root(spark)) / f"rollcall-{label}-{uuid4().hex}"


def _write_and_reread(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they are computed only once.

    Unlike a cache, the copy survives executor loss, and Spark plans later joins using its actual size.
    It may contain raw IDs, so it is deleted when the application exits.
    """
    folder = new_scratch_folder(rows.sparkSession, "rows")
    try:
        return _write_and_reread(rows, folder)
    finally:
        folder.delete_on_exit()


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the copy when the ``with`` block exits."""
    folder = new_scratch_folder(spark, "staged")
    try:
        yield _write_and_reread(rows, folder)
    finally:
        folder.delete()
