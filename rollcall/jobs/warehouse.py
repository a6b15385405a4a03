"""Build silver and gold from bronze, validate them and publish gold, all under one warehouse root.

::

    landing/   raw batches and the extract watermark
    bronze/    registrations, source_counts, and the list of withdrawn loads
    silver/    registrations, quarantine, lookups, and the paths left over from the last erasure
    gold/      five dimensions, fact, aggregate, status; the only layer without raw ids
    live/      streaming tables and checkpoints, if any streams are run
    _runs/     one report per build
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rollcall import schemas
from rollcall.clock import utc
from rollcall.functions.keys import require_salt
from rollcall.ingest.bronze import bronze_table, load_new_files, filter_loaded_since
from rollcall.ingest.extract import IncrementalExtractor
from rollcall.ingest.withdrawals import WithdrawalLog
from rollcall.jobs.gold import Gold
from rollcall.plans.dimensions import DIMENSION_KEYS
from rollcall.plans.quarantine import build_quarantine
from rollcall.plans.silver import merge_silver, rebuild_silver, silver_table
from rollcall.quality.freshness import ERROR, PASS, WARN, grade_freshness
from rollcall.quality.suite import CheckResult, get_checks_for_tables, run_suite
from rollcall.session import configure_session, run_concurrently
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.accounts import AccountSource
from rollcall.sources.lookups import Lookups
from rollcall.storage.journal import Journal
from rollcall.storage.location import Location
from rollcall.storage.table import Day, Table, find_tables

log = logging.getLogger(__name__)

SKIPPED = "skipped"


@dataclass(frozen=True)
class BronzeInputs:
    """The bronze DataFrames used as input to a build."""

    registrations: DataFrame
    source_counts: DataFrame


class TableOutcome(NamedTuple):
    """A table's most severe check status, or ``SKIPPED`` with no counts."""

    table_name: str
    outcome: str
    row_count: int | None = None
    failed_checks: int | None = None


@dataclass(frozen=True)
class BuildReport:
    """The results of a build. ``versions`` holds the checked gold table versions and is empty for a stale run.

    Only stepwise builds populate ``outcomes``.
    """

    run_at: datetime
    freshness: Mapping[str, str] = field(default_factory=dict)
    checks: Sequence[CheckResult] = ()
    versions: Mapping[str, int] = field(default_factory=dict)
    outcomes: Sequence[TableOutcome] = ()

    @property
    def skipped(self) -> list[str]:
        return [table.table_name for table in self.outcomes if table.outcome == SKIPPED]

    @property
    def is_stale(self) -> bool:
        return ERROR in self.freshness.values()

    @property
    def errors(self) -> list[CheckResult]:
        return [check for check in self.checks if check.status == ERROR]

    @property
    def warnings(self) -> list[CheckResult]:
        return [check for check in self.checks if check.status == WARN]

    @property
    def is_verified(self) -> bool:
        """Whether gold was built with no check errors. Warnings don't block publishing."""
        return bool(self.versions) and not self.errors


class Warehouse:
    """A single-writer warehouse. All state is persisted, so any step can run after another is interrupted."""

    def __init__(self, root: Location, salt: str, settings: Settings = DEFAULTS):
        self.spark = configure_session(root.spark)
        self.salt = require_salt(salt)
        self.settings = settings
        self.landing = root / "landing"
        self.live = root / "live"
        self.lookup_folder = root / "silver/lookups"
        self.bronze_registrations = bronze_table(root / "bronze/registrations")
        self.bronze_source_counts = bronze_table(root / "bronze/source_counts")
        self.withdrawals = WithdrawalLog(root / "bronze/_withdrawn")
        self.silver = silver_table(root / "silver/registrations")
        self.quarantine = Table(root / "silver/quarantine")
        self.erasure_leftovers = Table(root / "silver/erasure_leftovers")
        self.gold = Gold(root / "gold")
        self.runs = Journal(root / "_runs")
        self._gold_inputs = Journal(root / "silver/_gold_inputs")

    def extract_from(self, source: AccountSource) -> IncrementalExtractor:
        """Create an incremental extractor that writes to this warehouse's landing zone."""
        return IncrementalExtractor(source, self.landing, self.settings)

    def load(self, run_at: datetime) -> None:
        """Append the newly landed files of both datasets to bronze."""

        def make_load_task(
            dataset: str, table: Table, schema: StructType
        ) -> Callable[[], None]:
            return partial(
                load_new_files,
                self.landing / dataset,
                table,
                run_at,
                schema,
                self.settings,
            )

        run_concurrently(
            self.spark,
            make_load_task(
                IncrementalExtractor.REGISTRATIONS,
                self.bronze_registrations,
                schemas.ACCOUNTS,
            ),
            make_load_task(
                IncrementalExtractor.SOURCE_COUNTS,
                self.bronze_source_counts,
                schemas.CONTROL_TOTALS,
            ),
        )

    def bronze(self) -> BronzeInputs:
        """Read this warehouse's bronze tables. A table that has never been loaded is returned empty."""
        return BronzeInputs(
            self.bronze_registrations.read_or_empty(schemas.BRONZE_REGISTRATIONS),
            self.bronze_source_counts.read_or_empty(schemas.BRONZE_SOURCE_COUNTS),
        )

    def build_if_fresh(
        self,
        bronze: BronzeInputs,
        lookups: Lookups,
        run_at: datetime,
        full: bool = False,
        build: Callable[..., BuildReport] | None = None,
    ) -> BuildReport:
        """Check bronze freshness, build unless a table is stale, and record the outcome.

        ``build`` optionally overrides ``Warehouse.build`` with a function of the same signature.
        """
        # A load older than the cutoff is as stale as no load at all, so only recent bronze data is read.
        cutoff = run_at - timedelta(hours=self.settings.stale_error_hours)
        recent_loads = {
            name: filter_loaded_since(df, cutoff) for name, df in vars(bronze).items()
        }
        freshness_df = grade_freshness(recent_loads, [run_at], self.settings).select(
            "table_name", "status"
        )
        report = BuildReport(utc(run_at), freshness=dict(freshness_df.collect()))
        if not report.is_stale:
            build_report = (build or Warehouse.build)(
                self, bronze, lookups, run_at, full
            )
            report = replace(build_report, freshness=report.freshness)
        self.record(report)
        return report

    def build(
        self,
        bronze: BronzeInputs,
        lookups: Lookups,
        run_at: datetime,
        full: bool = False,
    ) -> BuildReport:
        """Merge into silver (or rebuild it if ``full``), rebuild quarantine and gold, and check the written tables.

        Changes are not visible to readers until ``publish`` is called.
        """
        silver_df, quarantine_df = run_concurrently(
            self.spark,
            partial(self.update_silver, bronze.registrations, lookups, run_at, full),
            partial(self.update_quarantine, bronze.registrations, run_at),
        )
        tables = {**lookups.by_name(), "silver": silver_df, "quarantine": quarantine_df}
        upstream_checks, gold_checks = run_concurrently(
            self.spark,
            partial(
                run_suite, tables, run_at, self.settings, get_checks_for_tables(tables)
            ),
            partial(
                self._update_gold, silver_df, lookups, bronze.source_counts, run_at
            ),
        )
        return BuildReport(
            utc(run_at),
            checks=upstream_checks + gold_checks,
            versions=self.gold.versions(),
        )

    def publish(self, report: BuildReport) -> bool:
        """Publish a build's gold tables if it is verified. Otherwise readers stay on the last verified release."""
        if report.is_verified:
            self.gold.release(report.versions)
        return report.is_verified

    def purge(self) -> None:
        """Delete superseded data written by this instance."""
        for table, published_versions in self._tables():
            table.purge(published_versions)

    def superseded(self) -> list[str]:
        """List the data directories that are neither current nor published, for a retention job to delete."""
        return [
            path
            for table, published_versions in self._tables()
            for path in table.superseded(published_versions)
        ]

    def _tables(self) -> Iterator[tuple[Table, list[int]]]:
        """Yield each table with its published version, if any."""
        release = self.gold.published()
        for name, table in self.gold.tables.items():
            yield table, [release.versions[name]] if release else []
        daily_tables = (
            self.bronze_registrations,
            self.bronze_source_counts,
            self.silver,
            self.quarantine,
        )
        for table in (
            *daily_tables,
            self.erasure_leftovers,
            *find_tables(self.lookup_folder),
            *find_tables(self.live),
        ):
            yield table, []

    def update_quarantine(self, bronze_df: DataFrame, run_at: datetime) -> DataFrame:
        """Rebuild quarantine, excluding withdrawn loads, and return the stored table."""
        return self.quarantine.replace(
            build_quarantine(
                self.withdrawals.remaining(bronze_df), run_at, self.settings
            )
        )

    def update_silver(
        self, bronze_df: DataFrame, lookups: Lookups, run_at: datetime, full: bool
    ) -> DataFrame:
        """Merge into or rebuild silver, excluding withdrawn loads, and return the stored table."""
        bronze_df = self.withdrawals.remaining(bronze_df)
        if full:
            return rebuild_silver(
                self.silver, bronze_df, lookups.country_codes, run_at, self.settings
            )
        merge_silver(
            self.silver, bronze_df, lookups.country_codes, run_at, self.settings
        )
        return self.silver.read()

    def _update_gold(
        self,
        silver_df: DataFrame,
        lookups: Lookups,
        source_counts_df: DataFrame,
        run_at: datetime,
    ) -> list[CheckResult]:
        """Write and check the gold tables. Fact table checks run concurrently with the aggregate write."""
        gold, settings = self.gold, self.settings
        rules_hash = self._gold_rules(lookups) if settings.incremental_gold else None
        stale_dates = self._dates_behind(rules_hash) if rules_hash else None

        def run_checks(*names: str) -> list[CheckResult]:
            tables = {name: gold.tables[name].read() for name in names}
            return run_suite(
                {**tables, "source_counts": source_counts_df},
                run_at,
                settings,
                get_checks_for_tables(names),
            )

        def rebuild_and_check_summaries() -> list[CheckResult]:
            gold.rebuild_summaries(silver_df, run_at, settings, stale_dates)
            return run_checks("aggregate")

        gold.rebuild_star(silver_df, lookups, self.salt, run_at, settings, stale_dates)
        star_checks, summary_checks = run_concurrently(
            self.spark,
            partial(run_checks, "fact", *DIMENSION_KEYS),
            rebuild_and_check_summaries,
        )
        if rules_hash:
            self._gold_inputs.append(
                {
                    "rules": rules_hash,
                    "silver": self.silver.version,
                    "gold": gold.versions(),
                }
            )
        return star_checks + summary_checks

    def _gold_rules(self, lookups: Lookups) -> str:
        """Return a hash of all gold dependencies other than silver."""
        return hashlib.sha256(
            f"{lookups.checksum()} {self.settings.min_cell_size} {self.salt}".encode()
        ).hexdigest()

    def _dates_behind(self, rules_hash: str) -> set[Day] | None:
        """Return the dates where gold lags silver, or None (all dates) unless gold is known to use the same rules."""
        last_build = self._gold_inputs.latest()
        if (
            last_build
            and last_build["rules"] == rules_hash
            and last_build["gold"] == self.gold.versions()
        ):
            return self.silver.dates_written_since(last_build["silver"])
        return None

    def record(self, report: BuildReport) -> None:
        """Log the build results and persist them for the ``status`` command."""
        log_levels = {PASS: logging.DEBUG, WARN: logging.WARNING, ERROR: logging.ERROR}
        for table, status in report.freshness.items():
            log.log(log_levels[status], "freshness of bronze %s: %s", table, status)
        for check in report.checks:
            log.log(log_levels[check.status], "%s", check)
        for table in report.skipped:
            log.error("skipped %s, which depends on a failed table", table)
        self.runs.append(
            {
                "run_at": report.run_at.isoformat(),
                "verified": report.is_verified,
                "freshness": report.freshness,
                "findings": [
                    check._asdict() for check in report.errors + report.warnings
                ],
                "skipped": report.skipped,
            }
        )
