"""Incrementally extract new accounts and daily control totals from the source to the landing zone."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, to_date

from rollcall.clock import start_of_utc_day, utc
from rollcall.session import run_concurrently
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.accounts import (
    AccountDatabase,
    AccountSource,
    read_accounts_in_range,
)
from rollcall.sources.landing import write_landing_batch
from rollcall.storage.journal import Journal
from rollcall.storage.location import Location

log = logging.getLogger(__name__)


def read_control_totals(
    spark: SparkSession, source: AccountSource, run_at: datetime, days: int
) -> DataFrame:
    """Return the source's daily external account counts for the ``days`` complete days before ``run_at``.

    These are raw row counts: duplicates and null IDs are included, and rows with a null ``is_internal`` are not.
    For database sources, the aggregation is pushed down.
    """
    since = start_of_utc_day(run_at, days)
    until = start_of_utc_day(run_at)
    if isinstance(source, AccountDatabase):
        return source.count_external(spark, since, until)
    return (
        read_accounts_in_range(spark, source, since, until)
        .filter(~col("is_internal"))
        .groupBy(to_date("created_at").alias("registration_date"))
        .agg(count("*").alias("registration_count"))
    )


class IncrementalExtractor:
    """Watermark-based account extractor in which each run's window overlaps the previous one.

    The overlap captures late-committed accounts. The watermark advances only after all writes succeed, so an
    interrupted run is extracted again. Both produce duplicates, which are removed in silver.
    """

    REGISTRATIONS = "registrations"
    SOURCE_COUNTS = "source_counts"

    def __init__(
        self, source: AccountSource, landing: Location, settings: Settings = DEFAULTS
    ):
        self.spark = landing.spark
        self.source = source
        self.settings = settings
        self.registrations = landing / self.REGISTRATIONS
        self.source_counts = landing / self.SOURCE_COUNTS
        self._watermarks = Journal(landing / "_watermark")

    def watermark(self) -> datetime:
        """Return the timestamp up to which accounts have been extracted."""
        latest_entry = self._watermarks.latest()
        return utc(
            latest_entry["watermark"] if latest_entry else self.settings.first_watermark
        )

    def run(self, run_at: datetime) -> None:
        """Extract new data, then advance the watermark to ``run_at`` even if there was none."""
        self.land_new(run_at)
        self._watermarks.append({"watermark": utc(run_at).isoformat()})

    def land_new(self, run_at: datetime) -> None:
        """Write new accounts and control totals to the landing zone without advancing the watermark."""
        since = self.watermark() - timedelta(hours=self.settings.overlap_hours)
        run_concurrently(
            self.spark,
            lambda: self.land_range(since, run_at, run_at),
            lambda: self.land_control_totals(run_at),
        )

    def land_range(
        self, since: datetime, until: datetime, run_at: datetime
    ) -> Location | None:
        """Write the accounts created in a time range as one landing batch, or return None if there are none."""
        accounts = read_accounts_in_range(self.spark, self.source, since, until)
        if accounts.isEmpty():
            log.info("no accounts were created between %s and %s", since, until)
            return None
        return write_landing_batch(accounts, self.registrations, run_at)

    def land_control_totals(self, run_at: datetime) -> Location:
        """Write the control totals used for reconciliation as a landing batch, even if it is empty."""
        totals = read_control_totals(
            self.spark, self.source, run_at, self.settings.reconcile_days
        )
        return write_landing_batch(totals, self.source_counts, run_at)
