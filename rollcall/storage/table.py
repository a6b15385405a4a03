"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place loses data if the job fails. Instead, every write goes to a new folder,
and a journal entry then records which folders make up the table::

    silver/_write=2-3f9c.../registration_date=2024-04-09/part-*.parquet
    silver/_versions/0000000002.json

Unaffected date partitions keep their existing files.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rollcall.operators.frames import create_literal_df
from rollcall.schemas import evolve_schema
from rollcall.storage.journal import Journal
from rollcall.storage.location import Location

# A date in Spark's yyyy-MM-dd format. Unlike Python dates, strings can hold out-of-range years from faulty clocks.
Day = str

_WRITE = "_write="


def _parse_partition_date(folder: str) -> Day:
    return folder.rpartition("=")[2]


def _parse_write_folder(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix(_WRITE).partition("-")[0])


class Table:
    """A single-writer table, optionally partitioned by a non-null ``date_column``.

    Every commit may include ``notes``: JSON metadata committed atomically with the rows, so that a job's
    recorded progress always matches the data. Set ``grouped`` to write without a shuffle when the rows are
    already clustered by date, such as those read from another table with only row-wise transformations.
    """

    def __init__(self, location: Location, date_column: str | None = None):
        self.spark = location.spark
        self.location = location
        self.date_column = date_column
        self._versions = Journal(location / "_versions")
        self._own_folders: set[str] = set()
        self._last_scan: tuple[list[str], StructType, DataFrame] | None = None

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits so far."""
        return self._versions.last_number()

    def _entry(self, version: int | None = None) -> dict:
        version = self.version if version is None else version
        return (
            self._versions.entry(version)
            if version
            else {"schema": {"fields": []}, "folders": []}
        )

    def _folders(self, version: int | None = None) -> list[str]:
        return self._entry(version)["folders"]

    def exists(self) -> bool:
        return self.version > 0

    def has_files(self) -> bool:
        return bool(self._folders())

    def schema(self) -> StructType:
        """Return the table schema, which is empty before the first commit."""
        return StructType.fromJson(self._entry()["schema"])

    def dates(self) -> list[Day]:
        """Return the sorted partition dates, each listed once per write that contributes to it."""
        return sorted(map(_parse_partition_date, self._folders()))

    def dates_written_since(self, version: int) -> set[Day]:
        """Return the partition dates that were added, rewritten or removed after ``version``."""
        return set(
            map(
                _parse_partition_date,
                set(self._folders(version)) ^ set(self._folders()),
            )
        )

    def notes(self) -> Iterator[dict]:
        """Iterate over the notes of every commit, newest first."""
        return (entry["notes"] for entry in self._versions.newest_first())

    def last_note(self, name: str, default: Any = None) -> Any:
        """Return the most recent value of the named note, or ``default`` if no commit has it."""
        return next((notes[name] for notes in self.notes() if name in notes), default)

    def current_note(self, name: str) -> Any:
        """Return the named note from the latest commit only, so it is never stale, or None if it is absent."""
        return next(self.notes(), {}).get(name)

    def read(
        self, dates: Iterable[Day] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot, by default of all dates at the current version. Later writes don't affect the result."""
        entry = self._entry(version)
        schema, folders = StructType.fromJson(entry["schema"]), entry["folders"]
        if not schema.fields:
            raise FileNotFoundError(
                f"no table has been written at {self.location.path}"
            )
        if dates is not None:
            requested_dates = set(map(str, dates))
            folders = [
                folder
                for folder in folders
                if _parse_partition_date(folder) in requested_dates
            ]
        return self.scan(folders, schema)

    def read_or_empty(
        self, schema: StructType | str, dates: Iterable[Day] | None = None
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame with ``schema`` if the table does not exist yet."""
        return (
            self.read(dates)
            if self.exists()
            else create_literal_df(self.spark, [], schema)
        )

    def scan(self, folders: list[str], schema: StructType) -> DataFrame:
        """Read the given folders in a single scan that supports partition pruning on the date column.

        Written folders are immutable, so repeating the last scan reuses its file listing.
        """
        if not folders:
            return create_literal_df(self.spark, [], schema)
        cached_scan = self._last_scan
        if cached_scan is None or cached_scan[:2] != (folders, schema):
            reader = self.spark.read.schema(schema).option(
                "basePath", self.location.path
            )
            df = reader.parquet(
                *((self.location / folder).path for folder in folders)
            ).select(*schema.names)
            cached_scan = self._last_scan = (folders, schema, df)
        return cached_scan[2]

    def replace(self, df: DataFrame, grouped: bool = False, **notes: Any) -> DataFrame:
        """Overwrite the table and return the committed rows."""
        return self.read(
            version=self.commit(self.write(df, grouped), df.schema, **notes)
        )

    def replace_dates(
        self, df: DataFrame, dates: Iterable[Day], grouped: bool = False, **notes: Any
    ) -> None:
        """Overwrite only the given date partitions, dropping any that have no rows in ``df``."""
        dates = set(map(str, dates))
        schema = evolve_schema(self.schema(), df.schema)
        new_folders = self.write(df, grouped) if dates else []
        if unexpected_dates := set(map(_parse_partition_date, new_folders)) - dates:
            raise ValueError(
                f"rows lie outside the dates being replaced, first on {min(unexpected_dates)}"
            )
        self.commit(self._folders_except(dates) + new_folders, schema, **notes)

    def append(
        self,
        df: DataFrame,
        dropping: Iterable[Day] = (),
        grouped: bool = False,
        **notes: Any,
    ) -> None:
        """Append ``df`` and drop existing data for the dates in ``dropping``. New columns are null in older rows."""
        schema = evolve_schema(self.schema(), df.schema)
        self.append_written(self.write(df, grouped), schema, dropping, **notes)

    def append_written(
        self,
        folders: list[str],
        schema: StructType,
        dropping: Iterable[Day],
        **notes: Any,
    ) -> None:
        """Like ``append``, but for rows that ``write`` has already written to ``folders``."""
        self.commit(
            self._folders_except(set(dropping)) + folders,
            evolve_schema(self.schema(), schema),
            **notes,
        )

    def _folders_except(self, dates: set[Day]) -> list[str]:
        return [
            folder
            for folder in self._folders()
            if _parse_partition_date(folder) not in dates
        ]

    def group_by_date(self, df: DataFrame) -> DataFrame:
        """Rebalance by date to avoid writing one file per task per date. Spark splits skewed partitions."""
        return df.hint("rebalance", self.date_column) if self.date_column else df

    def write(self, df: DataFrame, grouped: bool = False) -> list[str]:
        """Write ``df`` to new folders and return them. They are not visible to readers until committed."""
        name = f"{_WRITE}{self.version + 1}-{uuid4().hex}"
        target = self.location / name
        if self.date_column is None:
            df.write.parquet(target.path)
            folders = [name]
        else:
            (df if grouped else self.group_by_date(df)).write.partitionBy(
                self.date_column
            ).parquet(target.path)
            folders = [
                f"{name}/{partition}"
                for partition in target.names(f"{self.date_column}=")
            ]
        self._own_folders.update(folders)
        return folders

    def commit(self, folders: list[str], schema: StructType, **notes: Any) -> int:
        """Commit a new version consisting of exactly these folders, and return its number."""
        return self._versions.append(
            {"schema": schema.jsonValue(), "folders": folders, "notes": notes}
        )

    def _in_use(self, keep_versions: Iterable[int]) -> set[str]:
        return {
            folder
            for version in (None, *keep_versions)
            for folder in self._folders(version)
        }

    def purge(self, keep_versions: Iterable[int] = ()) -> None:
        """Delete folders written by this instance that neither the current version nor ``keep_versions`` references.

        Files from earlier runs are never deleted; ``superseded`` lists them for the storage retention job.
        """
        unused = self._own_folders - self._in_use(keep_versions)
        self._own_folders -= unused
        unused_write_folders = set(map(_parse_write_folder, unused)) - set(
            map(_parse_write_folder, self._own_folders)
        )
        for folder in unused | unused_write_folders:
            (self.location / folder).delete()

    def superseded(self, keep_versions: Iterable[int] = ()) -> list[str]:
        """Return the paths of data folders that are no longer referenced, excluding in-progress writes."""
        current_version = self.version
        in_use = self._in_use(keep_versions)
        on_disk = []
        for name in self.location.names(_WRITE):
            if _parse_version(name) <= current_version:
                on_disk += [
                    f"{name}/{child}"
                    for child in (self.location / name).names()
                    if "=" in child
                ] or [name]
        return [
            (self.location / folder).path for folder in on_disk if folder not in in_use
        ]


def find_tables(folder: Location) -> Iterator[Table]:
    """Recursively yield every table at or under ``folder``, for reading and maintenance."""
    names = [] if folder.is_file() else folder.names()
    if "_versions" in names:
        yield Table(folder)
    for name in names:
        if name.isidentifier() and not name.startswith("_"):
            yield from find_tables(folder / name)
