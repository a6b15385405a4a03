from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from rollcall.jobs.daily import run_daily
from rollcall.jobs.gold import GOLD_TABLES
from rollcall.jobs.stepwise import build_stepwise
from rollcall.jobs.warehouse import BronzeInputs, Warehouse
from rollcall.settings import DEFAULTS
from tests.support import rows
from tests.support.compare import collect_sorted_rows, values
from tests.support.rows import NOW, SALT, InMemoryAccountSource, account, delivered
from tests.support.stops import stopping_at

DAY = timedelta(days=1)


@pytest.fixture
def source():
    return InMemoryAccountSource(
        account("raw-id-1"),
        account("raw-id-2", NOW - timedelta(minutes=5)),
        account(None),
    )


@pytest.fixture
def run(spark, folder, source, lookups):
    return lambda run_at: run_daily(
        spark, source, lookups, root=folder.path, run_at=run_at, salt=SALT
    )


def read_published_status(folder):
    return collect_sorted_rows(
        Warehouse(folder, SALT).gold.published().read("status"),
        "built_at",
        "total_players",
    )


def test_published_release_is_unchanged_after_failed_checks_or_stale_data(
    folder, source, run
):
    report = run(NOW)
    assert report.is_verified and [check.check_name for check in report.warnings] == [
        "recent_records"
    ]
    published_versions = Warehouse(folder, SALT).gold.published().versions
    assert set(published_versions) == set(GOLD_TABLES)
    gold_bytes = b"".join(
        file.read_bytes()
        for file in Path(folder.path, "gold").rglob("*")
        if file.is_file()
    )
    assert b"raw-id" not in gold_bytes and SALT.encode() not in gold_bytes

    source.rows.append(account("c", NOW, country_source="guessed"))
    report = run(NOW + DAY)
    assert [check.check_name for check in report.errors] == ["accepted_values"]
    assert (
        Warehouse(folder, SALT).runs.latest()["findings"][0]["column_name"]
        == "country_source"
    )

    report = run(NOW + 4 * DAY)
    assert (
        report.freshness == {"registrations": "error", "source_counts": "pass"}
        and not report.checks
    )
    assert Warehouse(folder, SALT).silver.version == 2
    assert Warehouse(folder, SALT).gold.published().versions == published_versions
    assert read_published_status(folder) == [(NOW, 2)]


def test_job_recovers_from_crash_at_every_step(folder, source, run):
    run(NOW)
    source.rows.append(account("c", NOW))
    crash_points = (
        "_watermark",
        "bronze/registrations",
        "silver/registrations",
        "gold/aggregate",
        "_releases",
    )
    for attempt, crash_point in enumerate(crash_points):
        with stopping_at(crash_point):
            run(NOW + DAY + timedelta(minutes=attempt))
        assert read_published_status(folder) == [(NOW, 2)]

    finished_at = NOW + DAY + timedelta(minutes=30)
    assert run(finished_at).is_verified
    assert read_published_status(folder) == [(finished_at, 3)]
    assert (
        values(Warehouse(folder, SALT).bronze().registrations, "player_id").count("c")
        == 2
    )


def test_stepwise_build_skips_only_tables_downstream_of_failure(spark, folder):
    warehouse = Warehouse(folder, SALT)
    inputs = BronzeInputs(
        rows.bronze(spark, delivered("a"), delivered(None)), rows.source_counts(spark)
    )
    lookups_with_duplicates = rows.lookups(
        spark, platforms=rows.LOOKUP_ROWS["platforms"] * 2
    )
    report = build_stepwise(warehouse, inputs, lookups_with_duplicates, NOW)

    assert [outcome for outcome in report.outcomes if outcome.outcome != "pass"] == [
        ("platforms", "error", 14, 1),
        ("dim_platform", "skipped", None, None),
        ("quarantine", "warn", 1, 0),
        ("aggregate", "skipped", None, None),
    ]
    assert [
        name for name, table in warehouse.gold.tables.items() if not table.exists()
    ] == report.skipped
    assert not warehouse.publish(report)


def test_incremental_gold_rewrites_changed_dates_and_fully_rebuilds_on_lookup_change(
    spark, folder, lookups
):
    warehouse = Warehouse(folder, SALT, replace(DEFAULTS, incremental_gold=True))
    aggregate = warehouse.gold.tables["aggregate"]
    bronze_rows = [
        delivered("old", "2024-01-05", loaded="2024-01-06"),
        delivered("recent"),
    ]

    def build_and_get_rewritten_days(lookups):
        previous_version = aggregate.version
        inputs = BronzeInputs(
            rows.bronze(spark, *bronze_rows), rows.source_counts(spark)
        )
        assert warehouse.build(inputs, lookups, NOW).is_verified
        return sorted(
            int(day[-2:]) for day in aggregate.dates_written_since(previous_version)
        )

    assert build_and_get_rewritten_days(lookups) == [5, 30]
    bronze_rows.append(delivered("new", "2024-01-31"))
    assert build_and_get_rewritten_days(lookups) == [30, 31]
    assert values(aggregate.read(), "registration_date") == [
        date(2024, 1, day) for day in (5, 30, 31)
    ]
    assert values(warehouse.gold.tables["status"].read(), "total_players") == [3]

    assert build_and_get_rewritten_days(
        rows.lookups(spark, age_bands=[("Anyone", 0, 200, False, 1)])
    ) == [5, 30, 31]
    assert values(aggregate.read(), "age_band_label") == ["Anyone"] * 3
