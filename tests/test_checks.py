"""Verify that each data quality check passes on valid tables and detects injected violations."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from rollcall.jobs.warehouse import BronzeInputs, Warehouse
from rollcall.operators.frames import union_all
from rollcall.quality.freshness import grade_freshness
from rollcall.quality.reconciliation import find_drifting_days
from rollcall.quality.suite import SUITE, run_suite
from rollcall.storage.location import Location
from tests.support.compare import collect_sorted_rows, values
from tests.support.rows import (
    NOW,
    SALT,
    bronze,
    delivered,
    make_control_total,
    source_counts,
)


@pytest.fixture(scope="module")
def sound_tables(spark, lookups, tmp_path_factory):
    warehouse = Warehouse(Location(spark, tmp_path_factory.mktemp("sound")), SALT)
    inputs = BronzeInputs(
        bronze(spark, delivered("a")),
        source_counts(spark, make_control_total("2024-01-30", 1)),
    )
    report = warehouse.build(inputs, lookups, NOW)
    assert [check.status for check in report.checks] == ["pass"] * 36
    stored_tables = {
        **warehouse.gold.tables,
        "silver": warehouse.silver,
        "quarantine": warehouse.quarantine,
    }
    tables = {name: table.read() for name, table in stored_tables.items()}
    return {**tables, **lookups.by_name(), "source_counts": inputs.source_counts}


def test_every_check_counts_injected_violations(spark, sound_tables, either_join):
    def inject_violations(name, df):
        """Triplicate each row and add an all-null row, plus two rows of unrecognized values for silver and fact."""
        null_row_df = spark.range(1).select(
            *(lit(None).cast(dtype).alias(column) for column, dtype in df.dtypes)
        )
        unmatched_df = spark.range(2).select(
            *(
                col("id").cast(dtype).alias(column)
                for column, dtype in df.dtypes
                if dtype in ("string", "int")
            )
        )
        return union_all(
            [
                df,
                df,
                df,
                null_row_df,
                unmatched_df.limit(2 if name in ("silver", "fact") else 0),
            ]
        )

    tables = {name: inject_violations(name, df) for name, df in sound_tables.items()}
    tables["quarantine"] = bronze(spark, delivered(None), delivered(None)).withColumn(
        "quarantine_reason", lit("x")
    )
    results = run_suite(tables, NOW)

    for check, result in zip(SUITE, results, strict=True):
        expected_counts = {
            "unique": (
                sound_tables[check.table].count() if check.name == "unique" else None
            ),
            "not_null": (
                3 if check.column in ("registered_at", "registration_date") else 1
            ),
            "relationships": 2,
            "accepted_values": 2,
        }
        status = "warn" if check.name == "recent_records" else "error"
        assert result == (
            check.table,
            check.name,
            check.column,
            expected_counts.get(check.name, 1),
            status,
        )


def test_reconciliation_tolerates_one_player_or_half_percent_on_reported_days_in_last_week(
    spark,
):
    counts_by_day = {
        23: (50, 0),
        24: (100, 98),
        25: (100, 99),
        26: (1000, 995),
        27: (1000, 1006),
        28: (1, 0),
        29: (None, 50),
        30: (2, 0),
        31: (50, 0),
    }
    control_totals_df = source_counts(
        spark,
        *(
            make_control_total(f"2024-01-{day}", n)
            for day, (n, _) in counts_by_day.items()
            if n
        ),
    )
    players_df = union_all(
        spark.range(n, numPartitions=1).select(
            lit(date(2024, 1, day)).alias("registration_date")
        )
        for day, (_, n) in counts_by_day.items()
    )
    assert collect_sorted_rows(
        find_drifting_days(control_totals_df, players_df, NOW)
    ) == [(date(2024, 1, day), *counts_by_day[day]) for day in (24, 27, 30)]


def test_reconciliation_sums_latest_control_total_per_shard(spark):
    control_totals_df = source_counts(
        spark,
        make_control_total(
            "2024-01-30", 900, shard=1, loaded="2024-01-30 05:00", file="z"
        ),
        make_control_total("2024-01-30", 80, shard=1, file="a"),
        make_control_total("2024-01-30", 7, shard=1, file="b"),
        make_control_total("2024-01-30", 60, shard=2, loaded="2024-01-30 05:00"),
    )
    assert values(
        find_drifting_days(control_totals_df, control_totals_df.limit(0), NOW),
        "source_count",
    ) == [67]


def test_freshness_thresholds_are_exclusive_and_empty_table_is_stale(spark):
    microsecond = timedelta(microseconds=1)
    check_times = [
        NOW + timedelta(hours=hours) + offset
        for hours in (26, 48)
        for offset in (0 * microsecond, microsecond)
    ]
    freshness_df = grade_freshness(
        {"loaded": bronze(spark, delivered("a", loaded=NOW)), "unused": bronze(spark)},
        check_times,
    )
    statuses = [
        status
        for *_, status in collect_sorted_rows(
            freshness_df, "table_name", "checked_at", "status"
        )
    ]
    assert statuses == ["pass", "warn", "warn", "error"] + ["error"] * 4
