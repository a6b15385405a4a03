"""Account sources: a table on the account database's read replica, or files exported from it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollcall.clock import utc
from rollcall.schemas import ACCOUNTS, CONTROL_TOTALS

TimeRange = tuple[datetime, datetime]


class AccountSource(Protocol):
    """Interface for reading account rows."""

    def scan(self, spark: SparkSession, partition_bounds: TimeRange) -> DataFrame:
        """Read all accounts. ``partition_bounds`` is a partitioning hint: when most required rows were created."""


@dataclass(frozen=True)
class AccountFiles:
    """Account source backed by files in any format that Spark supports."""

    path: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def scan(self, spark: SparkSession, partition_bounds: TimeRange) -> DataFrame:
        reader = spark.read.format(self.file_format).options(**self.options)
        if self.file_format in ("csv", "json"):
            reader = reader.schema(ACCOUNTS).option("mode", "FAILFAST")
        return reader.load(self.path)


@dataclass(frozen=True)
class AccountDatabase:
    """Account source backed by a JDBC table, read in ``connections`` parallel partitions on ``created_at``."""

    url: str = field(repr=False)
    table: str = "accounts"
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 16
    fetch_rows: int = 10_000

    def scan(self, spark: SparkSession, partition_bounds: TimeRange) -> DataFrame:
        lower_bound, upper_bound = map(_format_sql_timestamp, partition_bounds)
        partition_options = {
            "partitionColumn": "created_at",
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        tuning_options = {
            "numPartitions": self.connections,
            "fetchsize": self.fetch_rows,
        }
        return self._read(
            spark, dbtable=self.table, **partition_options, **tuning_options
        )

    def count_external(
        self, spark: SparkSession, since: datetime, until: datetime
    ) -> DataFrame:
        """Count external accounts per day in ``[since, until)``. The database runs the query in its UTC session."""
        query = (
            "SELECT CAST(created_at AS DATE) AS registration_date, COUNT(*) AS registration_count"
            f" FROM {self.table} WHERE is_internal = FALSE"
            f" AND created_at >= TIMESTAMP '{_format_sql_timestamp(since)}' AND created_at < TIMESTAMP '{_format_sql_timestamp(until)}'"
            " GROUP BY CAST(created_at AS DATE)"
        )
        return self._read(spark, query=query).to(CONTROL_TOTALS)

    def _read(self, spark: SparkSession, **options: str | int) -> DataFrame:
        connection_options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
        }
        non_null_options = {
            name: value
            for name, value in connection_options.items()
            if value is not None
        }
        return spark.read.format("jdbc").options(**non_null_options, **options).load()


def _format_sql_timestamp(moment: datetime) -> str:
    return f"{utc(moment):%Y-%m-%d %H:%M:%S}"


def source_from_environment(environment: Mapping[str, str]) -> AccountSource:
    """Create an account source from ``ROLLCALL_SOURCE``, which is a JDBC URL or a path to Parquet files.

    A JDBC source also uses ``ROLLCALL_SOURCE_TABLE``, ``ROLLCALL_SOURCE_USER``, ``ROLLCALL_SOURCE_PASSWORD``
    and ``ROLLCALL_SOURCE_CONNECTIONS``.
    """
    source_uri = environment.get("ROLLCALL_SOURCE")
    if not source_uri:
        raise ValueError(
            "set ROLLCALL_SOURCE to a JDBC URL or to the path of exported accounts"
        )
    if not source_uri.startswith("jdbc:"):
        return AccountFiles(source_uri)
    return AccountDatabase(
        url=source_uri,
        table=environment.get("ROLLCALL_SOURCE_TABLE", AccountDatabase.table),
        user=environment.get("ROLLCALL_SOURCE_USER"),
        password=environment.get("ROLLCALL_SOURCE_PASSWORD"),
        connections=int(
            environment.get("ROLLCALL_SOURCE_CONNECTIONS", AccountDatabase.connections)
        ),
    )


def read_accounts(
    spark: SparkSession, source: AccountSource, partition_bounds: TimeRange
) -> DataFrame:
    """Read all accounts, selecting only the ``ACCOUNTS`` columns and casting them to their declared types."""
    return source.scan(spark, partition_bounds).select(
        *(
            col(column.name).cast(column.dataType).alias(column.name)
            for column in ACCOUNTS
        )
    )


def created_within(since: datetime, until: datetime) -> Column:
    """Return a predicate matching accounts created from ``since`` (inclusive) to ``until`` (exclusive)."""
    return (col("created_at") >= lit(utc(since))) & (
        col("created_at") < lit(utc(until))
    )


def read_accounts_in_range(
    spark: SparkSession, source: AccountSource, since: datetime, until: datetime
) -> DataFrame:
    """Read the accounts created in ``[since, until)``. Spark pushes the filter down to the source."""
    return read_accounts(spark, source, (since, until)).filter(
        created_within(since, until)
    )
