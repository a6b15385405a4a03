"""The daily job, from source accounts to published gold."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from rollcall.jobs.warehouse import BuildReport, Warehouse
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.accounts import AccountSource
from rollcall.sources.lookups import Lookups
from rollcall.storage.location import Location


def run_daily(
    spark: SparkSession,
    source: AccountSource,
    lookups: Lookups,
    *,
    root: str,
    run_at: datetime,
    salt: str,
    settings: Settings = DEFAULTS,
) -> BuildReport:
    """Extract, load, check freshness, build, validate and publish the warehouse at ``root``.

    The job can be rerun after a failure at any step without losing or double-counting players. Gold is
    published if and only if the returned report's ``is_verified`` is true.
    """
    warehouse = Warehouse(Location(spark, root), salt, settings)
    warehouse.extract_from(source).run(run_at)
    warehouse.load(run_at)
    report = warehouse.build_if_fresh(warehouse.bronze(), lookups, run_at)
    warehouse.publish(report)
    return report
