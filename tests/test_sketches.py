"""Compare sketch estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from rollcall.plans.sql import IS_VALID, PLATFORM_ALIASES
from rollcall.quality import queries
from rollcall.quality.sketches import estimate_frequent_values
from rollcall.sources.sql import BRONZE
from tests.support.compare import collect_sorted_rows


@pytest.fixture(params=["large_snapshot", "awkward_snapshot", "empty_snapshot"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_players_is_within_five_percent(data):
    exact = data.sql(f"""
        SELECT period, ifnull(code, 'unknown'), count(*), count(DISTINCT player_id)
        FROM (SELECT *, unnest([ingest_date::TEXT, strftime(ingest_date, '%Y-%m'), 'all']) AS period
              FROM raw_registrations)
        LEFT JOIN ({PLATFORM_ALIASES}) ON spelling = lower(trim(platform, ' '))
        WHERE {IS_VALID} AND is_internal IS NOT TRUE GROUP BY ALL
    """)
    estimated = collect_sorted_rows(data.run(queries.approx_distinct_players))
    for (*group, estimate), (*expected_group, exact_count) in zip(
        estimated, sorted(exact), strict=True
    ):
        assert (
            group == expected_group
            and abs(estimate - exact_count) <= 0.05 * exact_count
        )


def test_lag_quantiles_are_observed_values_within_one_percent_rank_error(data):
    exact = data.sql(f"""
        SELECT ingest_date, list_sort(list(floor((epoch_us(_ingested_at) - epoch_us(created_at)) / 1e6)::BIGINT))
        FROM ({BRONZE}) WHERE created_at IS NOT NULL GROUP BY ALL
    """)
    estimated = collect_sorted_rows(data.run(queries.approx_ingest_lag))
    for (day, record_count, *quantiles, max_lag), (expected_day, lags) in zip(
        estimated, sorted(exact), strict=True
    ):
        assert (day, record_count, max_lag) == (expected_day, len(lags), lags[-1])
        for rank, lag in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert lag in lags
            assert bisect_left(lags, lag) <= (rank + 0.01) * record_count
            assert bisect_right(lags, lag) >= (rank - 0.01) * record_count


def test_frequent_values_include_all_at_one_percent_support_and_exclude_rare_values(
    data,
):
    ((total,),) = data.sql("SELECT count(*) FROM raw_registrations")
    exact = {
        (column, value): count
        for column in ("player_id", "campaign_id", "app_version")
        for value, count in data.sql(
            f"SELECT {column}, count({column}) FROM raw_registrations GROUP BY ALL"
        )
    }
    estimated = {
        (column, value): count
        for column, value, count in collect_sorted_rows(
            data.run(queries.approx_frequent_values)
        )
    }
    assert estimated.keys() >= {
        key for key, count in exact.items() if count >= 0.01 * total
    }
    for key, estimate in estimated.items():
        assert exact[key] >= 0.005 * total >= abs(estimate - exact[key])


def test_frequent_values_are_retained_when_merging_many_saturated_sketches(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id < 2100 THEN 'early' WHEN id % 201 = 0 THEN 'rare' ELSE hex(id) END"
    df = spark.range(200_000, numPartitions=16).selectExpr(
        f"{value_expr} AS text", "string(null) AS unused"
    )
    estimated = dict(
        collect_sorted_rows(
            estimate_frequent_values(df, df.columns), "frequent_value", "records"
        )
    )
    assert estimated == pytest.approx({"": 2000, "early": 2079}, abs=200)
