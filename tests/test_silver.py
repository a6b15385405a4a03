from datetime import timedelta

import pytest

from rollcall.clock import utc
from rollcall.plans.quarantine import build_quarantine, count_newly_quarantined
from rollcall.plans.silver import build_silver, merge_silver, silver_table
from rollcall.settings import DEFAULTS
from tests.support.compare import collect_sorted_rows, values
from tests.support.rows import NOW, make_edge_case_timestamp_rows, bronze, delivered


@pytest.mark.parametrize(
    ("raw_column", "clean_column", "expected"),
    [
        (
            "platform",
            "platform_code",
            {
                " Steam ": "pc",
                "XSS": "xbox",
                "steam\t": "unknown",
                "ps4": "unknown",
                "": "unknown",
                None: "unknown",
            },
        ),
        (
            "country_code",
            "country_code",
            {" aa ": "AA", "nan": "NA", "NA": "NA", "ZZ": "XX", "": "XX", None: "XX"},
        ),
        (
            "country_source",
            "country_source",
            {"IP_GEO": "ip_geo", " billing": " billing", None: "unknown"},
        ),
        (
            "birth_year",
            "birth_year",
            {1899: None, 1900: 1900, 2024: 2024, 2025: None, None: None},
        ),
        (
            "campaign_id",
            "campaign_id",
            {" Spring ": "Spring", "  ": None, "\t": "\t", None: None},
        ),
        ("is_internal", "is_internal", {False: False, None: False}),
    ],
)
def test_values_are_standardized(spark, lookups, raw_column, clean_column, expected):
    bronze_df = bronze(
        spark, *(delivered(repr(raw), **{raw_column: raw}) for raw in expected)
    )
    silver_df = build_silver(bronze_df, lookups.country_codes, NOW)
    assert dict(collect_sorted_rows(silver_df, "player_id", clean_column)) == {
        repr(raw): clean for raw, clean in expected.items()
    }


def test_users_can_add_platform_aliases(spark, lookups):
    settings = DEFAULTS.with_platform_aliases({"pc": ["deck"]})
    silver_df = build_silver(
        bronze(spark, delivered("a", platform="DECK")),
        lookups.country_codes,
        NOW,
        settings,
    )
    assert values(silver_df, "platform_code") == ["pc"]


def test_deduplicates_to_earliest_record_before_filtering_internal_accounts(
    spark, lookups
):
    earliest_rows = [
        delivered(
            "by creation",
            "2024-01-01 00:00",
            loaded="2024-01-31 05:30",
            app_version="won",
        ),
        delivered("by load", loaded="2024-01-30 05:00", file="z", app_version="won"),
        delivered("by file", file="B", app_version="won"),
        delivered("by null first", platform=None, app_version="won"),
        delivered("", "2024-01-01 00:00", app_version="won"),
        delivered("staff", "2024-01-01 00:00", is_internal=True),
    ]
    discarded_rows = [delivered(row["player_id"]) for row in earliest_rows] + [
        delivered("by load", None),
        delivered(None),
    ]
    silver_df = build_silver(
        bronze(spark, *discarded_rows, *earliest_rows, *earliest_rows),
        lookups.country_codes,
        NOW,
    )
    assert dict(collect_sorted_rows(silver_df, "player_id", "app_version")) == {
        row["player_id"]: "won" for row in earliest_rows[:-1]
    }


def test_merge_upserts_within_three_day_lookback_and_never_deletes(
    spark, folder, lookups
):
    table = silver_table(folder)
    first_batch = [
        delivered("newest", loaded="2024-01-10 05:00"),
        delivered("moves", "2024-01-01 12:00", loaded="2024-01-02 05:00"),
        delivered("turns internal", loaded="2024-01-02 05:00"),
    ]
    second_batch = [
        delivered("in reach", loaded="2024-01-07 05:00"),
        delivered("too late", loaded="2024-01-07 04:59:59.999999"),
        delivered("moves", "2024-01-09 12:00", loaded="2024-01-10 05:00"),
        delivered("turns internal", is_internal=True, loaded="2024-01-10 05:00"),
    ]
    merge_silver(
        table,
        bronze(spark, *first_batch),
        lookups.country_codes,
        NOW - timedelta(days=1),
    )
    merge_silver(
        table, bronze(spark, *first_batch, *second_batch), lookups.country_codes, NOW
    )

    assert values(table.read(), "player_id") == [
        "in reach",
        "moves",
        "newest",
        "turns internal",
    ]
    assert table.dates() == ["2024-01-09", "2024-01-30"]

    merged_rows = collect_sorted_rows(table.read())
    merge_silver(
        table, bronze(spark, *first_batch, *second_batch), lookups.country_codes, NOW
    )
    assert collect_sorted_rows(table.read()) == merged_rows


def test_merge_into_empty_silver_table_loads_all_bronze_rows(spark, folder, lookups):
    table = silver_table(folder)
    merge_silver(table, bronze(spark), lookups.country_codes, NOW)
    merge_silver(
        table,
        bronze(spark, delivered("a", loaded="2020-01-01")),
        lookups.country_codes,
        NOW,
    )
    assert values(table.read(), "player_id") == ["a"]


def test_merge_handles_edge_case_timestamps(spark, folder, lookups):
    table = silver_table(folder)
    for _ in range(2):
        merge_silver(
            table, make_edge_case_timestamp_rows(spark), lookups.country_codes, NOW
        )
    assert (
        table.read().filter("registration_date = to_date(registered_at)").count() == 4
    )
    assert table.last_note("replaced") == 4


def test_quarantine_retains_thirty_days_and_counts_last_day_as_new(spark):
    bronze_df = bronze(
        spark,
        delivered(None, None, loaded="2024-01-30 00:00"),
        delivered(None, loaded="2024-01-29 23:59:59"),
        delivered("a", None, loaded="2024-01-01 00:00"),
        delivered("b", None, loaded="2023-12-31 23:59:59"),
        delivered(""),
    )
    quarantine_df = build_quarantine(
        bronze_df.selectExpr("*", "'kept' AS added_later"), NOW
    )
    assert collect_sorted_rows(
        quarantine_df, "quarantine_reason", "_ingested_at", "added_later"
    ) == [
        ("missing_created_at", utc("2024-01-01 00:00"), "kept"),
        ("missing_player_id", utc("2024-01-29 23:59:59"), "kept"),
        ("missing_player_id", utc("2024-01-30 00:00"), "kept"),
    ]
    assert collect_sorted_rows(count_newly_quarantined(quarantine_df, NOW)) == [
        ("missing_player_id", 1)
    ]
