"""Large stored bronze sorts only its repeated players, and gives the rows that comparing all copies would."""

import pytest
from pyspark.sql.functions import explode, lit, sequence

from rollcall.learning import queries as learning
from rollcall.plans import silver
from rollcall.quality import queries as quality
from rollcall.reports import queries as reports
from rollcall.snapshot import Snapshot
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.rows import bronze, delivered

REPORTS = [
    quality.check_accepted_values,
    learning.forecast_registrations,
    quality.impossible_signup_times,
    quality.suggest_platform_aliases,
    reports.volume_anomalies,
]


@pytest.fixture(scope="module")
def data_dir(spark, lookups, tmp_path_factory) -> str:
    """2,000 players whose faulty values are made up for the test. Two of them also have an earlier copy."""
    folder = tmp_path_factory.mktemp("copies")
    ids = explode(sequence(lit(1), lit(2000)).cast("array<string>"))
    players = bronze(
        spark, delivered("", platform="andriod", country_source="guess")
    ).withColumn("player_id", ids)
    earlier = bronze(
        spark,
        delivered("1", "2023-01-05"),
        delivered("2", "2024-01-05", is_internal=True),
    )
    players.union(earlier).write.parquet(f"{folder}/raw_registrations.parquet")
    lookups.country_codes.write.parquet(f"{folder}/country_codes.parquet")
    return str(folder)


@pytest.mark.parametrize("query", REPORTS, ids=lambda query: query.__name__)
def test_a_report_on_large_bronze_sorts_only_repeated_players(
    spark, data_dir, query, request, monkeypatch
):
    expected = collect_sorted_rows(query(spark, data_dir))
    sizes = []
    first_copies = silver.first_copies

    def count_and_compare(copies):
        sizes.append(copies.count())
        return first_copies(copies)

    request.getfixturevalue("no_broadcasts")
    monkeypatch.setattr(silver, "first_copies", count_and_compare)
    assert_same_rows(collect_sorted_rows(query(spark, data_dir)), expected)
    assert expected and sizes == [4]


def test_ties_nulls_and_hot_ids_get_the_same_winners(
    awkward_snapshot, either_join, monkeypatch
):
    monkeypatch.setattr(silver, "is_small", lambda rows: False)
    rows = Snapshot(awkward_snapshot.spark, awkward_snapshot.path).bronze
    assert collect_sorted_rows(silver.deduplicate_bronze(rows)) == collect_sorted_rows(
        silver.first_copies(rows)
    )
