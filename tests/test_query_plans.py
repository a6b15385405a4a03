"""Test the physical plan properties that determine performance at scale."""

import re
from datetime import timedelta
from unittest.mock import patch

import pytest

from rollcall.ingest.bronze import bronze_table, filter_loaded_since, with_load_date
from rollcall.operators.joins import (
    filter_by_keys,
    broadcast_if_small,
    split_by_candidate_keys,
)
from rollcall.plans.silver import first_copies
from rollcall.privacy import queries as privacy
from rollcall.quality import queries as quality
from rollcall.reports import queries as reports
from rollcall.snapshot import EXAMPLE_SALT, FIRST_EXTRACTED, LAST_EXTRACT, Snapshot
from rollcall.sources.accounts import read_accounts_in_range
from rollcall.storage.changes import upsert_into
from rollcall.storage.table import Table
from tests.support.compare import values
from tests.support.rows import NOW, bronze, delivered


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(large_snapshot):
    return Snapshot(large_snapshot.spark, large_snapshot.path)


def test_deduplication_partially_aggregates_before_its_only_shuffle(data, plan_of):
    plan = plan_of(first_copies(data.bronze), "simple")
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_min")


def test_extract_window_filter_is_pushed_down_to_source(data, plan_of):
    plan = plan_of(
        read_accounts_in_range(data.spark, data.source, FIRST_EXTRACTED, LAST_EXTRACT)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created_at.*LessThan\(created_at", plan
    )


def test_lookback_prunes_earlier_load_date_partitions(spark, folder, plan_of):
    bronze_df = bronze_table(folder).replace(
        with_load_date(bronze(spark, delivered("a")))
    )
    plan = plan_of(filter_loaded_since(bronze_df, NOW - timedelta(days=3)))
    assert re.search(r"PartitionFilters: .*_load_date#\d+ >= 2024-01-28", plan)


def test_broadcast_hint_applies_only_to_lookups_of_known_small_size(
    data, lookups, plan_of, monkeypatch
):
    assert "broadcast" in plan_of(broadcast_if_small(data.country_codes), "extended")
    assert "broadcast" not in plan_of(
        broadcast_if_small(lookups.country_codes), "extended"
    )
    monkeypatch.setattr("rollcall.operators.joins.MAX_BROADCAST_BYTES", 100)
    assert "broadcast" not in plan_of(
        broadcast_if_small(data.country_codes), "extended"
    )


def players(spark, day, start_id, end_id):
    return spark.range(start_id, end_id).selectExpr(
        "string(id) AS key", f"DATE '{day}' AS day"
    )


def get_downstream_operators(plan: str, operator_text: str) -> str:
    """Return the plan lines for operators downstream of the first operator containing `operator_text`."""
    lines = plan[: plan.index(operator_text)].splitlines()
    depths = [re.search(r"\w|$", line).start() for line in lines]
    return "\n".join(
        line for i, line in enumerate(lines[:-1]) if depths[i] < min(depths[i + 1 :])
    )


def test_prefilter_excludes_most_unmatched_rows_from_shuffle_when_keys_cannot_be_broadcast(
    spark, plan_of, no_broadcasts
):
    history_df = players(spark, "2024-01-01", 0, 100_000)
    candidates_df, unmatched_df = split_by_candidate_keys(
        history_df, players(spark, "2024-01-02", 99_000, 110_000), "key"
    )
    assert "Exchange" not in get_downstream_operators(
        plan_of(candidates_df, "simple"), "Range (0, 100000"
    )
    assert 1000 <= candidates_df.count() == 100_000 - unmatched_df.count() < 3000
    assert unmatched_df.filter("key >= 99000").isEmpty()


def test_upsert_too_large_to_broadcast_does_not_shuffle_old_partitions(
    spark, folder, plan_of, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("rollcall.operators.joins.MAX_BROADCAST_BYTES", 100)
    table = Table(folder, "day")
    table.replace(
        players(spark, "2024-01-01", 0, 1000).union(
            players(spark, "2024-03-01", 1000, 1500)
        )
    )
    late_df = players(spark, "2024-01-01", 7, 12)
    recent_and_new_df = players(spark, "2024-03-01", 1100, 2000)
    with patch.object(table, "append", wraps=table.append) as append_spy:
        upsert_into(table, late_df.union(recent_and_new_df), "key")
    assert values(table.read().groupBy("day").count(), "count") == [1000, 1000]

    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = plan_of(append_spy.call_args.args[0], "simple")
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "Exchange" not in get_downstream_operators(plan, "day=2024-01-01")
    assert "Exchange" in get_downstream_operators(plan, "day=2024-03-01")


def test_filter_by_keys_does_not_broadcast_large_key_set(spark, folder, plan_of):
    history_df = spark.range(100_000).selectExpr("sha2(string(id), 256) AS key")
    matched_df = filter_by_keys(
        history_df, Table(folder).replace(history_df.limit(60_000)), "key"
    )
    assert not re.search(r"BroadcastHashJoin \[key#", plan_of(matched_df, "simple"))
    assert matched_df.count() == 60_000


def test_upsert_does_not_broadcast_keys_of_fully_replaced_partition(
    spark, folder, plan_of
):
    table = Table(folder, "day")
    table.replace(players(spark, "2024-03-01", 0, 10))
    with patch.object(table, "append", wraps=table.append) as append_spy:
        upsert_into(table, players(spark, "2024-03-01", 0, 15), "key")
    assert "Broadcast" not in plan_of(append_spy.call_args.args[0], "simple")
    assert table.read().count() == 15


def test_salt_is_not_exposed_in_query_plans(data, plan_of):
    for mode in ("extended", "formatted"):
        assert EXAMPLE_SALT not in plan_of(data.fact, mode)


@pytest.mark.parametrize(
    "query",
    [
        quality.check_relationships,
        quality.suggest_platform_aliases,
        reports.daily_trend,
        reports.weekly_growth,
        reports.signup_hours,
        reports.demographic_drift,
        privacy.suppression_loss,
        privacy.generalize_small_cells,
    ],
    ids=lambda query: query.__name__,
)
def test_grid_and_matching_queries_avoid_cross_joins_and_python_udfs(
    large_snapshot, plan_of, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python", plan_of(large_snapshot.run(query))
    )
