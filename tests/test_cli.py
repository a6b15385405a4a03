import csv
import json

import pyarrow.parquet as pq
import pytest

from rollcall.cli import main, get_snapshot_queries
from rollcall.jobs.live import create_streaming_job
from rollcall.jobs.warehouse import Warehouse
from rollcall.schemas import LOOKUPS
from tests.support.compare import collect_sorted_rows, values
from tests.support.rows import LOOKUP_ROWS, SALT, account, accounts


@pytest.fixture
def export(spark, tmp_path):
    return lambda *rows: pq.write_table(
        accounts(spark, *rows).toArrow(), tmp_path / "accounts.parquet"
    )


@pytest.fixture
def rollcall(spark, tmp_path, monkeypatch):
    """Return a function that runs CLI commands against a warehouse with preloaded lookup tables."""
    monkeypatch.setenv("ROLLCALL_SALT", SALT)
    monkeypatch.setenv("ROLLCALL_SOURCE", str(tmp_path / "accounts.parquet"))
    for name, schema in LOOKUPS.items():
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows([schema.names, *LOOKUP_ROWS[name]])

    def run_command(command, *args):
        return main([command, str(tmp_path / "warehouse"), *map(str, args)])

    assert run_command("lookups", tmp_path) == 0
    return run_command


def test_backfill_fixes_failed_reconciliation_and_erase_removes_deleted_player(
    rollcall, export, tmp_path, capsys
):
    on_time_accounts = [account("a"), account("b", "2024-01-31 12:00")]
    late_arriving_accounts = [account("c"), account("d")]
    export(*on_time_accounts)
    assert (
        rollcall("extract", "--at", "2024-01-31T05:00")
        == rollcall("load", "--at", "2024-01-31T05:00")
        == 0
    )

    export(*on_time_accounts, *late_arriving_accounts)
    assert rollcall("daily", "--at", "2024-02-01T05:00") == 1
    rollcall("status")
    status = json.loads(capsys.readouterr().out)
    assert status["published"] is None
    assert [finding["check_name"] for finding in status["last_build"]["findings"]] == [
        "reconciliation"
    ]

    assert (
        rollcall("backfill", "2024-01-30", "2024-01-31", "--at", "2024-02-01T06:00")
        == 0
    )
    export(on_time_accounts[0], *late_arriving_accounts)
    (tmp_path / "settings.toml").write_text("min_cell_size = 3")
    assert (
        rollcall(
            "erase",
            "--at",
            "2024-02-01T07:00",
            "--settings",
            tmp_path / "settings.toml",
        )
        == 0
    )
    rollcall(
        "sql",
        "SELECT registration_count FROM aggregate",
        "--output",
        tmp_path / "result",
    )
    assert pq.read_table(tmp_path / "result").to_pydict() == {"registration_count": [3]}

    capsys.readouterr()
    rollcall("superseded")
    assert "registration_date=2024-01-31" in capsys.readouterr().out


def test_rebuilds_keep_backfilled_accounts_but_corrections_require_withdrawing_old_load(
    rollcall, export, folder
):
    silver = Warehouse(folder / "warehouse", SALT).silver

    def run_and_get_platforms(*command):
        assert rollcall(*command, "--at", "2024-01-31T06:00") == 0
        return dict(collect_sorted_rows(silver.read(), "player_id", "platform_code"))

    export(account("a"))
    rollcall("daily", "--at", "2024-01-31T05:00")
    export(account("a", platform="ipad"), account("late"))
    assert run_and_get_platforms("backfill", "2024-01-30", "2024-01-31") == {
        "a": "ios",
        "late": "pc",
    }
    assert run_and_get_platforms("build") == {"a": "pc", "late": "pc"}
    assert run_and_get_platforms("build", "--full", "--stop-at-failure") == {
        "a": "pc",
        "late": "pc",
    }
    assert run_and_get_platforms("withdraw", "2024-01-31T05:00") == {
        "a": "ios",
        "late": "pc",
    }


def test_erase_deletes_nothing_on_empty_source_or_dry_run(
    rollcall, export, folder, capsys
):
    export(account("a"), account("b"))
    assert (
        rollcall("extract", "--at", "2024-01-31T05:00")
        == rollcall("load", "--at", "2024-01-31T05:00")
        == 0
    )
    export()
    with pytest.raises(SystemExit, match="no accounts"):
        rollcall("erase")
    export(account("a"))
    assert rollcall("erase", "--dry-run") == 0
    assert "1 players would be erased" in capsys.readouterr().out
    assert values(
        Warehouse(folder / "warehouse", SALT).bronze().registrations, "player_id"
    ) == ["a", "b"]


def test_streaming_jobs_consume_landed_files_and_messages(
    rollcall, export, tmp_path, folder
):
    warehouse = Warehouse(folder / "warehouse", SALT)
    export(account("landed"))
    rollcall("extract", "--at", "2024-01-31T05:00")
    rollcall("stream", "reconciliation")
    assert values(
        create_streaming_job(warehouse, "reconciliation").read(), "warehouse_count"
    ) == [1]

    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/1.json").write_text(json.dumps(account("sent"), default=str))
    rollcall("intake", tmp_path / "inbox")
    rollcall("stream", "silver", "--from-messages")
    assert values(create_streaming_job(warehouse, "silver").read(), "player_id") == [
        "sent"
    ]


def test_lists_and_runs_example_queries(spark, data_root, capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_snapshot_queries()
    )
    main(["query", "dim_platform", str(data_root / "sf0.001")])
    assert "platform_key" in capsys.readouterr().out
