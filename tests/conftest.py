"""Shared fixtures: the Spark session and the snapshots used to check queries against reference SQL.

``TEST_DATA_DIR`` is the directory of generated snapshots; tests that need one are skipped if it is unset.
``TEST_SNAPSHOTS`` is an optional comma-separated list of snapshots to test: subdirectories of ``TEST_DATA_DIR``,
``empty``, or ``awkward-<seed>`` for edge-case data generated at test time.
``TEST_LARGE_SNAPSHOT`` optionally overrides the snapshot used to evaluate estimates and models.
"""

import os
from functools import cache
from pathlib import Path

import pytest

from rollcall.session import build_session
from rollcall.storage.location import Location
from rollcall.storage.table import Table
from tests.support import awkward, rows
from tests.support.compare import SnapshotCheck


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the generated snapshots")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_root() -> Path:
    return _data_root()


@pytest.fixture(scope="session")
def open_snapshot(spark, tmp_path_factory):
    @cache
    def load_snapshot(name: str) -> SnapshotCheck:
        kind, _, seed = name.partition("-")
        if kind not in ("awkward", "empty"):
            return SnapshotCheck(spark, _data_root() / name)
        snapshot_dir = tmp_path_factory.mktemp(name)
        awkward.write_snapshot(snapshot_dir, awkward.tables(int(seed)) if seed else {})
        return SnapshotCheck(spark, snapshot_dir)

    return load_snapshot


@pytest.fixture(
    scope="session",
    params=os.environ.get("TEST_SNAPSHOTS", "sf0.001,awkward-1").split(","),
)
def snapshot(request, open_snapshot) -> SnapshotCheck:
    return open_snapshot(request.param)


@pytest.fixture(scope="session")
def large_snapshot(open_snapshot) -> SnapshotCheck:
    """Return a snapshot with enough players to measure estimation and model error."""
    return open_snapshot(os.environ.get("TEST_LARGE_SNAPSHOT", "sf0.01"))


@pytest.fixture(scope="session")
def awkward_snapshot(open_snapshot) -> SnapshotCheck:
    return open_snapshot("awkward-1")


@pytest.fixture(scope="session")
def empty_snapshot(open_snapshot) -> SnapshotCheck:
    return open_snapshot("empty")


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture(scope="session")
def lookups(spark):
    return rows.lookups(spark)


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Treat every table as too large to broadcast."""
    monkeypatch.setattr("rollcall.operators.joins.MAX_BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["keys broadcast", "keys shuffled"])
def either_join(request):
    if request.param == "keys shuffled":
        request.getfixturevalue("no_broadcasts")


@pytest.fixture
def regrouped(monkeypatch) -> list[int]:
    """Record the number of rows shuffled by each call to ``Table.group_by_date``."""
    row_counts = []
    original_group_by_date = Table.group_by_date

    def spy_group_by_date(table, df):
        row_counts.append(df.count())
        return original_group_by_date(table, df)

    monkeypatch.setattr(Table, "group_by_date", spy_group_by_date)
    return row_counts
