import hashlib
from datetime import date, timedelta

import pytest

from rollcall.clock import utc
from rollcall.plans.dimensions import build_dim_date, lookup_dimensions
from rollcall.plans.fact import build_fact, denormalize_fact, with_age_band
from rollcall.plans.silver import build_silver
from rollcall.snapshot import Snapshot
from tests.support import rows
from tests.support.compare import collect_sorted_rows
from tests.support.rows import NOW, SALT, bronze, delivered


def build_fact_details(spark, lookups, *bronze_rows):
    silver_df = build_silver(bronze(spark, *bronze_rows), lookups.country_codes, NOW)
    return denormalize_fact(
        build_fact(silver_df, lookups, SALT), lookup_dimensions(lookups)
    )


def hash_player_id(player_id) -> str:
    return hashlib.sha256(f"{player_id}{SALT}".encode()).hexdigest()


def test_dim_date_spans_start_date_to_one_year_after_run(spark):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(396)]
    assert days[-1] == date(2025, 1, 30)
    assert collect_sorted_rows(build_dim_date(spark, NOW)) == [
        (
            int(f"{day:%Y%m%d}"),
            day,
            utc(str(day - timedelta(days=day.weekday()))),
            f"{day:%Y-%m}",
            (day.month + 2) // 3,
            day.year,
            day.isoweekday() in (6, 7),
        )
        for day in days
    ]


def test_age_band_bounds_are_inclusive_and_unmatched_ages_are_unknown(spark, lookups):
    expected = {
        2024: "Minor",
        2007: "Minor",
        2006: "Adult",
        1914: "Adult",
        1913: "Unknown",
        None: "Unknown",
    }
    details_df = build_fact_details(
        spark, lookups, *(delivered(str(year), birth_year=year) for year in expected)
    )
    assert dict(collect_sorted_rows(details_df, "player_key", "age_band_label")) == {
        hash_player_id(year): band for year, band in expected.items()
    }


def test_open_ended_age_band_matches_extreme_ages_and_overlaps_resolve_to_min_label(
    spark,
):
    bands = [
        ("Senior", 65, 2**31 - 1, False, 1),
        ("Ancient", 8000, 9000, False, 2),
        ("Unknown", 0, 99_999, False, 9),
    ]
    lookups = rows.lookups(spark, age_bands=bands)
    banded_df = with_age_band(
        build_silver(
            rows.make_edge_case_timestamp_rows(spark), lookups.country_codes, NOW
        ),
        lookups.age_bands,
    )
    assert dict(
        collect_sorted_rows(
            banded_df.dropna(subset="birth_year"), "player_id", "age_band_label"
        )
    ) == {
        "9999-12-31 23:59": "Ancient",
        "56000-01-01 00:00": "Senior",
    }


def test_every_campaign_id_maps_to_dimension_member(spark, lookups):
    expected = {
        None: "__organic__",
        " spring ": "spring",
        "SPRING": "__unknown__",
        "__organic__": "__unknown__",
    }
    details_df = build_fact_details(
        spark,
        lookups,
        *(delivered(str(raw_id), campaign_id=raw_id) for raw_id in expected),
    )
    assert dict(collect_sorted_rows(details_df, "player_key", "campaign_id")) == {
        hash_player_id(raw_id): resolved_id for raw_id, resolved_id in expected.items()
    }


def test_build_fact_requires_salt(spark, lookups):
    with pytest.raises(ValueError, match="salt"):
        build_fact(build_silver(bronze(spark), lookups.country_codes, NOW), lookups, "")


def test_details_from_silver_match_denormalized_fact(snapshot):
    data = Snapshot(snapshot.spark, snapshot.path)
    assert collect_sorted_rows(data.details) == collect_sorted_rows(
        denormalize_fact(data.fact, data.dimensions)
    )
