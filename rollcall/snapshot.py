"""Point-in-time snapshots of the source, bronze and lookup tables, each stored in a single directory.

The ``queries`` module of each package runs that package's jobs on a snapshot. These examples use fixed
timestamps and a public salt so their results are reproducible, and write any output to a new directory
in the shared scratch space. Production code passes its own timestamps, salt and directories.
"""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall import schemas
from rollcall.clock import to_utc_date, utc
from rollcall.plans.dimensions import lookup_dimensions
from rollcall.plans.fact import build_fact, build_details_from_silver
from rollcall.plans.silver import build_silver
from rollcall.session import configure_session
from rollcall.settings import DEFAULTS
from rollcall.sources.accounts import AccountFiles
from rollcall.sources.lookups import Lookups
from rollcall.storage.location import Location

# The extract runs daily at 05:00 and the build at 06:00. The snapshot was taken at the last build.
LAST_EXTRACT = utc("2024-04-10 05:00")
LAST_BUILD = utc("2024-04-10 06:00")
FIRST_EXTRACTED = DEFAULTS.first_watermark - timedelta(hours=DEFAULTS.overlap_hours)
OPENING_DAY = DEFAULTS.calendar_start
LAST_COMPLETE_DAY = to_utc_date(LAST_BUILD, days_back=1)
ONE_DAY = timedelta(days=1)
ONE_WEEK = timedelta(weeks=1)

EXAMPLE_SALT = "fixture-salt"


class Snapshot:
    """Reads a directory's ``<name>.parquet`` tables and derives the warehouse tables without materializing them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self._folder = Location(spark, folder)

    def location(self, table: str) -> Location:
        return self._folder / f"{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(table).path)

    @property
    def source(self) -> AccountFiles:
        return AccountFiles(self.location("accounts").path)

    @cached_property
    def accounts(self) -> DataFrame:
        return self._read("accounts", schemas.ACCOUNTS)

    @cached_property
    def bronze(self) -> DataFrame:
        return self._read("raw_registrations", schemas.BRONZE_REGISTRATIONS)

    @cached_property
    def bronze_with_further_columns(self) -> DataFrame:
        """The bronze table including undeclared columns. Schema merging reads every file's footer."""
        merged_df = self.spark.read.option("mergeSchema", True).parquet(
            self.location("raw_registrations").path
        )
        declared = schemas.BRONZE_REGISTRATIONS
        return self._read(
            "raw_registrations",
            schemas.evolve_schema(declared, merged_df.drop(*declared.names).schema),
        )

    @cached_property
    def source_counts(self) -> DataFrame:
        return self._read("source_daily_counts", schemas.BRONZE_SOURCE_COUNTS)

    def lookup(self, name: str) -> DataFrame:
        return self._read(name, schemas.LOOKUPS[name])

    @cached_property
    def country_codes(self) -> DataFrame:
        return self.lookup("country_codes")

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups(**{name: self.lookup(name) for name in schemas.LOOKUPS})

    @cached_property
    def silver(self) -> DataFrame:
        return build_silver(self.bronze, self.country_codes, LAST_BUILD)

    @cached_property
    def dimensions(self) -> dict[str, DataFrame]:
        return lookup_dimensions(self.lookups)

    @cached_property
    def fact(self) -> DataFrame:
        return build_fact(self.silver, self.lookups, EXAMPLE_SALT)

    @cached_property
    def details(self) -> DataFrame:
        return build_details_from_silver(self.silver, self.lookups, EXAMPLE_SALT)
