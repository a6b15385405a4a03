"""Streaming aggregations of sign-up activity. They count events, so an ID that signs up twice is counted twice.

Redelivered sign-ups are deduplicated. Both aggregations are updated incrementally from new sign-ups.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    lit,
    sha2,
    struct,
    timestamp_micros,
    to_date,
    to_json,
    trunc,
    unhex,
    unix_micros,
    window,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.cleaning import is_valid, platform_code
from rollcall.operators.joins import prefilter_by_keys
from rollcall.operators.sessions import merge_sessions
from rollcall.plans.silver import standardize, exclude_internal_accounts
from rollcall.settings import DEFAULTS, Settings
from rollcall.storage.changes import get_distinct_dates, replace_rows, upsert_into
from rollcall.storage.location import Location
from rollcall.storage.scratch import staged
from rollcall.storage.table import Day
from rollcall.streaming.runner import write_stream_to_table
from rollcall.streaming.state import first_sightings
from rollcall.streaming.tables import LiveTable


class SignupAggregationJob(ABC):
    """Base class for jobs that aggregate a bronze stream's valid, external, deduplicated sign-ups into ``table``."""

    def __init__(
        self, bronze: DataFrame, folder: Location, settings: Settings = DEFAULTS
    ):
        self.table = LiveTable(folder / "table", "day", settings)
        self.settings = settings
        self._bronze = bronze
        self._checkpoint = folder / "_checkpoint"

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        signups_df = first_sightings(
            self._signups(exclude_internal_accounts(self._bronze.filter(is_valid())))
        )
        return [
            write_stream_to_table(
                signups_df, self.table, self._absorb, self._checkpoint, every
            )
        ]

    def _absorb(self, signups_df: DataFrame, batch_id: int) -> None:
        with staged(self.table.spark, self._summarize(signups_df)) as batch_df:
            self._add(batch_df, batch_id)

    @abstractmethod
    def _signups(self, df: DataFrame) -> DataFrame:
        """Select the columns that form a sign-up's deduplication key, including ``created_at``."""

    @abstractmethod
    def _summarize(self, signups_df: DataFrame) -> DataFrame:
        """Convert new sign-ups to partial aggregates."""

    @abstractmethod
    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge partial aggregates into the table in a single commit that records ``batch_id``."""


class HourlyCounts(SignupAggregationJob):
    """Counts sign-ups per platform in one-hour windows that slide every 15 minutes."""

    def read(self) -> DataFrame:
        return self.table.read().drop("day")

    def _signups(self, df: DataFrame) -> DataFrame:
        platform = platform_code("platform", self.settings.platform_by_spelling)
        return df.select("player_id", "created_at", platform.alias("platform_code"))

    def _summarize(self, signups_df: DataFrame) -> DataFrame:
        """Compute partial window counts. A month has few windows, so all share the partition of its first day."""
        counts_df = signups_df.groupBy(
            window("created_at", "15 minutes").start.alias("at"), "platform_code"
        ).count()
        return counts_df.withColumn(
            "window", window("at", "1 hour", "15 minutes")
        ).select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "platform_code",
            trunc("window.start", "month").alias("day"),
            col("count").alias("registrations"),
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        days = get_distinct_dates(batch_df, "day")
        grouped = self.table.together_with(batch_df, days).groupBy(
            "window_start", "window_end", "platform_code", "day"
        )
        self.table.replace_dates(
            grouped.agg(F.sum("registrations").alias("registrations")),
            days,
            batch_id=batch_id,
        )


class SignupBursts(SignupAggregationJob):
    """Sessionizes a campaign's sign-ups by profile to detect bursts that suggest bot activity.

    The table has one row per burst, partitioned by end date. Each micro-batch merges its sign-ups with nearby stored
    bursts, and replaces any that were extended or merged with another.
    """

    PROFILE = ("campaign_id", "country_code", "platform_code", "birth_year")
    MAX_PAUSE = timedelta(minutes=5)

    def __init__(
        self,
        bronze: DataFrame,
        folder: Location,
        country_codes: DataFrame,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(bronze, folder, settings)
        self._country_codes = country_codes

    def read(self, min_signups: int = 10) -> DataFrame:
        """Read bursts of at least ``min_signups``. Smaller ones are also stored because late rows may merge them."""
        return (
            self.table.read()
            .filter(col("registrations") >= min_signups)
            .drop("day", "burst")
        )

    def _signups(self, df: DataFrame) -> DataFrame:
        standardized_df = standardize(df, self._country_codes, self.settings).dropna(
            subset="campaign_id"
        )
        return standardized_df.select(
            "player_id", col("registered_at").alias("created_at"), *self.PROFILE
        )

    def _summarize(self, signups_df: DataFrame) -> DataFrame:
        event_ts = col("created_at")
        burst_cols = {
            "first_at": event_ts,
            "last_at": event_ts,
            "registrations": lit(1),
            "day": to_date(event_ts),
        }
        return signups_df.withColumns(burst_cols).select(*self.PROFILE, *burst_cols)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.exists():
            upsert_into(self.table, self._merged(batch_df), "burst", batch_id=batch_id)
            return
        candidates_df = prefilter_by_keys(
            self._keyed(self._stored_near(batch_df)), self._keyed(batch_df), "profile"
        )
        with (
            staged(self.table.spark, candidates_df) as existing_df,
            staged(
                self.table.spark,
                self._merged(batch_df.union(existing_df.select(*batch_df.columns))),
            ) as merged_df,
        ):
            deletes_df = existing_df.join(
                merged_df, ["burst", "registrations"], "left_anti"
            )
            inserts_df = merged_df.join(
                existing_df, ["burst", "registrations"], "left_anti"
            ).select(*merged_df.columns)
            replace_rows(self.table, deletes_df, inserts_df, "burst", batch_id=batch_id)

    def _merged(self, intervals_df: DataFrame) -> DataFrame:
        """Merge time intervals into bursts. The ``burst`` key is a hash of the profile and start time."""
        key_json = to_json(
            struct(*self.PROFILE, unix_micros("first_at").alias("first_at"))
        )
        bursts_df = merge_sessions(
            intervals_df, self.PROFILE, self.MAX_PAUSE, "registrations"
        )
        return bursts_df.withColumns(
            {"burst": unhex(sha2(key_json, 256)), "day": to_date("last_at")}
        )

    def _stored_near(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored bursts within ``MAX_PAUSE`` of any of the batch's per-day time ranges."""
        daily_ranges_df = batch_df.groupBy(col("day").cast("string").alias("day")).agg(
            F.min(unix_micros("first_at")).alias("first"),
            F.max(unix_micros("last_at")).alias("last"),
        )
        time_ranges = [[row.first, row.last] for row in daily_ranges_df.collect()]
        if not time_ranges:
            return self.table.read().limit(0)
        max_gap_us = self.MAX_PAUSE // timedelta(microseconds=1)
        start_us = unix_micros("first_at") - max_gap_us
        end_us = unix_micros("last_at") + max_gap_us
        overlaps_batch = exists(
            lit(time_ranges),
            lambda bounds: (start_us <= bounds[1]) & (bounds[0] <= end_us),
        )
        # This lower bound is pushed down to the scan to prune earlier partitions and row groups.
        cutoff = timestamp_micros(lit(min(time_ranges)[0] - max_gap_us))
        recent_df = self.table.read().filter(
            (col("day") >= to_date(cutoff)) & (col("last_at") >= cutoff)
        )
        return recent_df.filter(overlaps_batch)

    def _keyed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("profile", xxhash64(*self.PROFILE))
