from datetime import timedelta
from hashlib import sha256
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from rollcall.clock import utc
from rollcall.ingest.bronze import with_load_date
from rollcall.jobs.daily import run_daily
from rollcall.jobs.warehouse import Warehouse
from rollcall.maintenance.backfill import backfill
from rollcall.maintenance.erasure import (
    find_deleted_ids,
    erase_and_publish,
    erase_deleted,
    find_residual_paths,
)
from rollcall.maintenance.merges import read_merge_log, replay_merges
from rollcall.maintenance.restatement import add_oldest_age_band
from rollcall.maintenance.sampling import sample_players
from rollcall.maintenance.withdrawal import withdraw_loads
from rollcall.plans.fact import build_fact
from rollcall.plans.quarantine import build_quarantine
from rollcall.plans.silver import build_silver, get_lookback_start, silver_table
from tests.support.compare import collect_sorted_rows, values
from tests.support.rows import (
    NOW,
    SALT,
    InMemoryAccountSource,
    account,
    accounts,
    bronze,
    delivered,
)
from tests.support.stops import stopping_at

DAY = timedelta(days=1)


@pytest.fixture
def warehouse(spark, folder, lookups):
    warehouse = Warehouse(folder, SALT)
    bronze_df = bronze(
        spark,
        delivered("stays"),
        delivered("gone"),
        delivered("gone", None),
        delivered(None),
    )
    warehouse.bronze_registrations.replace(with_load_date(bronze_df))
    warehouse.quarantine.replace(build_quarantine(bronze_df, NOW))
    silver_df = warehouse.silver.replace(
        build_silver(bronze_df, lookups.country_codes, NOW)
    )
    warehouse.gold.tables["fact"].replace(build_fact(silver_df, lookups, SALT))
    return warehouse


def run_erasure(spark, warehouse) -> dict:
    return dict(
        collect_sorted_rows(
            erase_deleted(warehouse, accounts(spark, account("stays"))),
            "table_name",
            "rows_erased",
        )
    )


def test_erasure_deletes_the_files_it_supersedes_and_is_idempotent(
    spark, folder, warehouse
):
    assert run_erasure(spark, warehouse) == {"bronze": 2, "silver": 1, "fact": 1}
    stored_rows = [
        row
        for file in Path(folder.path).rglob("*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert {row["player_id"] for row in stored_rows if "player_id" in row} == {
        "stays",
        None,
    }
    assert sum("player_key" in row for row in stored_rows) == 1
    assert run_erasure(spark, warehouse) == {"bronze": 0, "silver": 0, "fact": 0}


def test_interrupted_erasure_completes_on_retry(spark, folder, warehouse):
    with stopping_at("gold/fact"):
        run_erasure(spark, warehouse)
    reopened_warehouse = Warehouse(folder, SALT)
    assert run_erasure(spark, reopened_warehouse) == {
        "bronze": 2,
        "silver": 0,
        "fact": 1,
    }
    superseded_paths = reopened_warehouse.superseded()
    assert superseded_paths and all(Path(path).exists() for path in superseded_paths)


def test_erasure_on_reopened_warehouse_republishes_and_reports_all_residual_paths(
    spark, folder, lookups
):
    retained_accounts = [account(str(i)) for i in range(10)]
    run_daily(
        spark,
        InMemoryAccountSource(*retained_accounts, account("gone")),
        lookups,
        root=folder.path,
        run_at=NOW,
        salt=SALT,
    )
    with stopping_at("_releases"):
        erase_and_publish(
            Warehouse(folder, SALT), accounts(spark, *retained_accounts), lookups, NOW
        )
    erasure = erase_and_publish(
        Warehouse(folder, SALT), accounts(spark, *retained_accounts), lookups, NOW
    )

    release = Warehouse(folder, SALT).gold.published()
    assert erasure.published and release.read("fact").count() == 10
    assert values(release.read("aggregate"), "registration_count") == [10]

    erased_identifiers = {"gone", sha256(f"gone{SALT}".encode()).hexdigest()}
    files = (file for file in Path(folder.path).rglob("*.parquet") if file.is_file())
    residual_paths = {
        str(file.parent)
        for file in files
        if any(
            erased_identifiers & set(row.values())
            for row in pq.ParquetFile(file).read().to_pylist()
        )
    }
    assert {
        Path(path).relative_to(folder.path).parts[0] for path in residual_paths
    } == {"landing", "bronze", "silver", "gold"}
    assert {
        urlparse(path).path for path in values(erasure.leftovers, "path")
    } == residual_paths


def test_find_deleted_ids_uses_one_shuffle_and_no_join(spark, capsys):
    bronze_df = bronze(spark, *map(delivered, ("stays", "gone", "gone", "", None)))
    deleted_ids_df = find_deleted_ids(
        bronze_df, accounts(spark, *map(account, ("stays", "stays", "never loaded")))
    )
    deleted_ids_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert values(deleted_ids_df, "player_id") == ["", "gone"]


def test_residual_paths_count_each_player_once_per_path(spark, warehouse, either_join):
    residual_paths_df = find_residual_paths(
        warehouse, accounts(spark, account("stays"), account(None))
    )
    assert values(residual_paths_df, "players") == [1] * 4


def test_withdrawn_load_is_removed_from_silver_and_excluded_from_later_builds(
    spark, folder, lookups, either_join
):
    retained_rows = [
        delivered(player_id) for player_id in ("moved", "hidden", "unbeaten")
    ]
    withdrawn_rows = [
        delivered("moved", "1970-01-01", loaded=NOW),
        delivered("hidden", "1970-01-01", loaded=NOW, is_internal=True),
        delivered("unbeaten", loaded=NOW),
        delivered("only here", loaded=NOW),
    ]
    bronze_df = bronze(spark, *retained_rows, *withdrawn_rows)
    Warehouse(folder, SALT).update_silver(bronze_df, lookups, NOW, full=True)

    def withdraw(*load_times):
        changes_df = withdraw_loads(
            Warehouse(folder, SALT), bronze_df, lookups.country_codes, load_times, NOW
        )
        return dict(collect_sorted_rows(changes_df, "player_id", "outcome"))

    with stopping_at("silver/registrations"):
        withdraw(NOW, NOW + DAY)
    assert withdraw() == {
        "moved": "replaced",
        "hidden": "restored",
        "only here": "removed",
    }
    assert withdraw(NOW) == {}

    warehouse = Warehouse(folder, SALT)
    expected = collect_sorted_rows(
        build_silver(bronze(spark, *retained_rows), lookups.country_codes, NOW)
    )
    assert (collect_sorted_rows(warehouse.silver.read()), warehouse.silver.version) == (
        expected,
        2,
    )
    for full_refresh in (False, True):
        assert (
            collect_sorted_rows(
                warehouse.update_silver(bronze_df, lookups, NOW, full_refresh)
            )
            == expected
        )


def test_backfill_is_idempotent_and_preserves_watermark_and_lookback(
    warehouse, lookups
):
    source = InMemoryAccountSource(
        account("stays", platform="ipad"), account("late"), account("outside", NOW)
    )
    lookback_start = get_lookback_start(warehouse.silver.read())
    for _ in range(2):
        backfill(
            warehouse,
            source,
            lookups.country_codes,
            NOW - 2 * DAY,
            NOW,
            run_at=NOW + 9 * DAY,
        )
        players = collect_sorted_rows(
            warehouse.silver.read(), "player_id", "platform_code"
        )
        assert players == [("gone", "pc"), ("late", "pc"), ("stays", "ios")]
    assert warehouse.extract_from(source).watermark() == utc("2024-01-01")
    assert get_lookback_start(warehouse.silver.read()) == lookback_start


def test_replay_resumes_after_last_committed_merge(spark, folder, lookups):
    merge_times = [NOW, NOW + DAY]
    bronze_df = bronze(
        spark,
        delivered("a", loaded=NOW),
        delivered("b", loaded=NOW + DAY),
        delivered(None, loaded=NOW),
    )
    with stopping_at("0000000002.json"):
        replay_merges(
            silver_table(folder), bronze_df, lookups.country_codes, merge_times
        )
    replay_merges(silver_table(folder), bronze_df, lookups.country_codes, merge_times)
    assert collect_sorted_rows(read_merge_log(silver_table(folder))) == [
        (NOW, None, 2, 1, 0, 1),
        (NOW + DAY, NOW - 3 * DAY, 3, 1, 1, 2),
    ]


def test_new_oldest_age_band_caps_existing_bands_and_sorts_last(lookups):
    assert collect_sorted_rows(
        add_oldest_age_band(lookups.age_bands, "65+", 65, 120)
    ) == [
        ("65+", 65, 120, False, 10),
        ("Adult", 18, 64, False, 2),
        ("Minor", 0, 17, True, 1),
        ("Unknown", None, None, False, 9),
    ]


def test_samples_are_nested_and_include_all_rows_of_each_sampled_player(spark):
    bronze_df = bronze(
        spark, *(delivered(str(n % 200)) for n in range(600)), delivered(None)
    )
    small_sample, large_sample, full_sample = (
        values(sample_players(bronze_df, SALT, size), "player_id")
        for size in (1, 10, 16)
    )
    assert set() < set(small_sample) < set(large_sample) < set(full_sample)
    assert len(large_sample) == 3 * len(set(large_sample)) and len(full_sample) == 600
