"""Build the warehouse layer by layer, skipping tables downstream of a failed check."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from rollcall.clock import utc
from rollcall.jobs.warehouse import (
    SKIPPED,
    BronzeInputs,
    BuildReport,
    TableOutcome,
    Warehouse,
)
from rollcall.operators.frames import union_with_label
from rollcall.plans.dashboard import build_aggregate, build_status
from rollcall.plans.dimensions import (
    DIMENSION_KEYS,
    NATURAL_KEYS,
    build_dim_date,
    lookup_dimensions,
)
from rollcall.plans.fact import build_fact, denormalize_fact
from rollcall.quality.freshness import ERROR, PASS, WARN
from rollcall.quality.suite import CheckResult, get_checks_for_tables, run_suite
from rollcall.schemas import LOOKUPS
from rollcall.session import run_concurrently
from rollcall.sources.lookups import Lookups

# Tables in a layer depend only on earlier layers, so they are written and checked concurrently.
LAYERS = (
    tuple(LOOKUPS),
    ("silver", "quarantine", *DIMENSION_KEYS),
    ("fact",),
    ("aggregate", "status"),
)
UPSTREAM_TABLES = {
    "silver": ("country_codes",),
    "dim_country": ("country_codes",),
    "dim_platform": ("platforms",),
    "dim_age_band": ("age_bands",),
    "dim_acquisition_channel": ("campaigns",),
    "fact": ("silver", "dim_age_band", "campaigns"),
    "aggregate": ("fact", *NATURAL_KEYS),
    "status": ("fact", "silver"),
}


def build_stepwise(
    warehouse: Warehouse,
    bronze: BronzeInputs,
    lookups: Lookups,
    run_at: datetime,
    full: bool = False,
) -> BuildReport:
    """Build like ``Warehouse.build``, but skip a table and its checks if an upstream table failed or was skipped.

    This avoids building gold from invalid silver data, but only the earliest failures are reported. Tables with
    no upstream failure are still built, and warnings never cause a skip.
    """
    settings = warehouse.settings
    gold = warehouse.gold.tables
    dimensions = {
        **lookup_dimensions(lookups),
        "dim_date": build_dim_date(warehouse.spark, run_at, settings),
    }
    tables = {**dimensions, "source_counts": bronze.source_counts}
    writers: dict[str, Callable[[], DataFrame]] = {
        **{name: partial(getattr, lookups, name) for name in LOOKUPS},
        **{name: partial(gold[name].replace, df) for name, df in dimensions.items()},
        "silver": lambda: warehouse.update_silver(
            bronze.registrations, lookups, run_at, full
        ),
        "quarantine": lambda: warehouse.update_quarantine(bronze.registrations, run_at),
        "fact": lambda: gold["fact"].replace(
            build_fact(tables["silver"], lookups, warehouse.salt), grouped=True
        ),
        "aggregate": lambda: gold["aggregate"].replace(
            build_aggregate(denormalize_fact(tables["fact"], tables), settings)
        ),
        "status": lambda: gold["status"].replace(
            build_status(tables["fact"], tables["silver"], run_at)
        ),
    }

    outcomes: list[TableOutcome] = []
    checks: list[CheckResult] = []
    for layer in LAYERS:
        failed_or_skipped = {
            table.table_name for table in outcomes if table.outcome in (ERROR, SKIPPED)
        }
        runnable = [
            name
            for name in layer
            if failed_or_skipped.isdisjoint(UPSTREAM_TABLES.get(name, ()))
        ]
        outcomes += [
            TableOutcome(name, SKIPPED) for name in layer if name not in runnable
        ]
        if runnable:
            tables.update(
                zip(
                    runnable,
                    run_concurrently(
                        warehouse.spark, *(writers[name] for name in runnable)
                    ),
                )
            )
            results, row_counts = run_concurrently(
                warehouse.spark,
                partial(
                    run_suite, tables, run_at, settings, get_checks_for_tables(runnable)
                ),
                union_with_label(
                    {name: tables[name].select() for name in runnable}, "name"
                )
                .groupBy("name")
                .count()
                .collect,
            )
            checks += results
            outcomes += [
                _outcome(name, dict(row_counts).get(name, 0), results)
                for name in runnable
            ]
    return BuildReport(
        utc(run_at),
        checks=checks,
        versions=warehouse.gold.versions(),
        outcomes=outcomes,
    )


def _outcome(
    table_name: str, row_count: int, results: Sequence[CheckResult]
) -> TableOutcome:
    statuses = [result.status for result in results if result.table_name == table_name]
    worst_status = next(
        (status for status in (ERROR, WARN) if status in statuses), PASS
    )
    return TableOutcome(table_name, worst_status, row_count, statuses.count(ERROR))
