"""Gold tables and the versioned releases that expose them to readers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollcall.plans.dashboard import build_aggregate, build_status
from rollcall.plans.dimensions import DIMENSION_KEYS, build_dim_date, lookup_dimensions
from rollcall.plans.fact import build_fact, denormalize_fact
from rollcall.session import run_concurrently
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.lookups import Lookups
from rollcall.storage.journal import Journal
from rollcall.storage.location import Location
from rollcall.storage.table import Day, Table

GOLD_TABLES = (*DIMENSION_KEYS, "fact", "aggregate", "status")
_DATE_COLUMNS = {"fact": "registration_date", "aggregate": "registration_date"}

# Date partitions to recompute, or None for a full rebuild.
Dates = set[Day] | None


class Gold:
    """The eight gold tables. Versions written by a build are not visible to readers until they are released."""

    def __init__(self, folder: Location):
        self.spark = folder.spark
        self.tables = {
            name: Table(folder / name, _DATE_COLUMNS.get(name)) for name in GOLD_TABLES
        }
        self._releases = Journal(folder / "_releases")

    def rebuild(
        self,
        silver: DataFrame,
        lookups: Lookups,
        salt: str,
        run_at: datetime,
        settings: Settings = DEFAULTS,
        dates: Dates = None,
    ) -> None:
        """Write a new, unpublished version of every table from the stored, date-partitioned silver table.

        If ``dates`` is given, only those partitions of the fact and aggregate tables are recomputed. This is
        equivalent to a full rebuild if the other silver partitions, lookups, settings and salt are unchanged.
        """
        self.rebuild_star(silver, lookups, salt, run_at, settings, dates)
        self.rebuild_summaries(silver, run_at, settings, dates)

    def rebuild_star(
        self,
        silver: DataFrame,
        lookups: Lookups,
        salt: str,
        run_at: datetime,
        settings: Settings,
        dates: Dates,
    ) -> None:
        """Rebuild the fact and dimension tables (the first step of ``rebuild``)."""
        dimensions = {
            **lookup_dimensions(lookups),
            "dim_date": build_dim_date(self.spark, run_at, settings),
        }
        run_concurrently(
            self.spark,
            lambda: self._replace(
                "fact", build_fact(silver, lookups, salt), dates, grouped=True
            ),
            *(
                partial(self.tables[name].replace, df)
                for name, df in dimensions.items()
            ),
        )

    def rebuild_summaries(
        self, silver: DataFrame, run_at: datetime, settings: Settings, dates: Dates
    ) -> None:
        """Rebuild the aggregate and status tables (the second step of ``rebuild``)."""
        fact = self.tables["fact"].read()
        denormalized_df = denormalize_fact(
            fact, {name: self.tables[name].read() for name in DIMENSION_KEYS}
        )
        aggregate = build_aggregate(denormalized_df, settings)
        run_concurrently(
            self.spark,
            partial(self._replace, "aggregate", aggregate, dates),
            partial(self.tables["status"].replace, build_status(fact, silver, run_at)),
        )

    def _replace(
        self, name: str, df: DataFrame, dates: Dates, grouped: bool = False
    ) -> DataFrame:
        table = self.tables[name]
        if dates is None:
            return table.replace(df, grouped)
        table.replace_dates(
            df.filter(col(table.date_column).isin(dates)), dates, grouped
        )
        return table.read()

    def versions(self) -> dict[str, int]:
        """Return the latest version of each table, whether or not it is published."""
        return {name: table.version for name, table in self.tables.items()}

    def release(self, versions: Mapping[str, int]) -> None:
        """Atomically publish the given versions of all tables."""
        self._releases.append({name: versions[name] for name in GOLD_TABLES})

    def published(self) -> Release | None:
        """Return the current release, or None if nothing has been published."""
        versions = self._releases.latest()
        return None if versions is None else Release(self, versions)


@dataclass(frozen=True)
class Release:
    """A consistent set of gold table versions that were validated together and are unaffected by later builds."""

    gold: Gold
    versions: Mapping[str, int]

    def read(self, name: str) -> DataFrame:
        return self.gold.tables[name].read(version=self.versions[name])

    def details(self) -> DataFrame:
        """Return the denormalized fact table, which is the input to most reports."""
        return denormalize_fact(
            self.read("fact"), {name: self.read(name) for name in DIMENSION_KEYS}
        )

    def create_views(self) -> None:
        """Register each table and ``details`` as temporary views for ``spark.sql``."""
        for name in GOLD_TABLES:
            self.read(name).createOrReplaceTempView(name)
        self.details().createOrReplaceTempView("details")
