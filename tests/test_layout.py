"""Date-partitioned writes minimize shuffled rows and store the same data regardless of input partitioning."""

import pytest
from pyspark.sql.functions import explode, lit, sequence

from rollcall.jobs.warehouse import Warehouse
from rollcall.plans.silver import build_silver
from tests.support.compare import collect_sorted_rows
from tests.support.rows import NOW, SALT, bronze, delivered


@pytest.fixture
def delivery(spark):
    """Return a daily batch of 2,000 players, two duplicates, one late arrival and three rows excluded from silver."""
    player_ids = explode(sequence(lit(1), lit(2000)).cast("array<string>"))
    duplicates = (
        delivered("1", "2024-01-05"),
        delivered("2", "2024-01-05", is_internal=True),
    )
    excluded_rows = (
        delivered("staff", is_internal=True),
        delivered(None),
        delivered("3", None),
    )
    edge_cases_df = bronze(
        spark, *duplicates, delivered("late", "2024-01-06"), *excluded_rows
    )
    return (
        bronze(spark, delivered(""))
        .withColumn("player_id", player_ids)
        .union(edge_cases_df)
    )


def test_merge_and_retry_shuffle_only_duplicate_and_late_players(
    folder, lookups, delivery, regrouped, either_join
):
    warehouse = Warehouse(folder, SALT)
    expected = collect_sorted_rows(build_silver(delivery, lookups.country_codes, NOW))
    for _ in range(2):
        assert (
            collect_sorted_rows(
                warehouse.update_silver(delivery, lookups, NOW, full=False)
            )
            == expected
        )
    assert regrouped == [2, 2]


def test_batch_spread_across_many_partitions_is_repartitioned(
    folder, lookups, delivery, regrouped
):
    silver_df = Warehouse(folder, SALT).update_silver(
        delivery.repartition(8, "player_id"), lookups, NOW, full=False
    )
    assert collect_sorted_rows(silver_df) == collect_sorted_rows(
        build_silver(delivery, lookups.country_codes, NOW)
    )
    assert regrouped == [2000]


def test_full_build_shuffles_only_duplicate_and_late_players(
    folder, lookups, delivery, regrouped
):
    silver_df = Warehouse(folder, SALT).update_silver(delivery, lookups, NOW, full=True)
    assert collect_sorted_rows(silver_df) == collect_sorted_rows(
        build_silver(delivery, lookups.country_codes, NOW)
    )
    assert regrouped == [2]
