import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from rollcall.operators.frames import create_literal_df
from rollcall.storage.changes import delete_from, upsert_into
from rollcall.storage.journal import Journal
from rollcall.storage.location import Location
from rollcall.storage.scratch import materialize, get_scratch_root, staged
from rollcall.storage.table import Table
from tests.support.compare import collect_sorted_rows, values
from tests.support.stops import stopping_at

MON, TUE, WED = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def rows(spark):
    return lambda *records: create_literal_df(
        spark, records, "key string, day date, value int"
    )


@pytest.fixture
def table(folder, rows):
    table = Table(folder / "a table", "day")
    table.replace(rows(("a", MON, 1), ("b", TUE, 1)))
    return table


def test_reopened_journal_returns_latest_entry(folder):
    assert Journal(folder).latest() is None
    for number in range(1, 12):
        assert Journal(folder).append({"number": number, "text": "é"}) == number
        assert Journal(folder).latest() == {"number": number, "text": "é"}


def test_create_text_does_not_overwrite_existing_file(folder):
    (folder / "state").create_text("first")
    with pytest.raises(FileExistsError):
        (folder / "state").create_text("second")
    assert (folder / "state").read_text() == "first"


def test_upsert_moves_keys_across_partitions_without_rewriting_other_partitions(
    table, rows, either_join
):
    original_files = table.read([MON]).inputFiles()
    upsert_into(table, rows(("b", WED, 2), ("c", WED, 2)), "key")

    assert collect_sorted_rows(table.read()) == [
        ("a", MON, 1),
        ("b", WED, 2),
        ("c", WED, 2),
    ]
    assert table.dates() == [str(MON), str(WED)]
    assert table.read([MON]).inputFiles() == original_files
    assert next(table.notes()) == {"inserted": 1, "replaced": 1, "total_rows": 3}


def test_upsert_appends_new_key_without_rewriting_partition(table, rows):
    original_files = set(table.read().inputFiles())
    upsert_into(table, rows(("c", MON, 2)), "key")
    assert original_files < set(table.read().inputFiles())


def test_random_upserts_match_reference_dict(table, rows, monkeypatch):
    monkeypatch.setattr("rollcall.storage.changes.MAX_FOLDERS_PER_DATE", 2)
    monkeypatch.setattr("rollcall.operators.joins.MAX_BROADCAST_BYTES", 1)
    rng = random.Random(1)
    expected = {row[0]: row for row in collect_sorted_rows(table.read())}
    for value in range(8):
        batch = {
            key: (key, rng.choice([MON, TUE, WED]), value)
            for key in rng.sample("abcdefghijkl", 3)
        }
        expected |= batch
        upsert_into(table, rows(*batch.values()), "key")
        assert collect_sorted_rows(table.read()) == sorted(expected.values())
        assert table.current_note("total_rows") == len(expected)


def test_interrupted_upsert_leaves_table_unchanged(table, rows):
    original_rows = collect_sorted_rows(table.read())
    with stopping_at("_versions"):
        upsert_into(table, rows(("a", TUE, 2)), "key")
    assert collect_sorted_rows(Table(table.location, "day").read()) == original_rows


def test_read_snapshot_is_isolated_from_later_writes(table, rows):
    snapshot_df = table.read()
    table.replace(rows())
    assert values(snapshot_df, "key") == ["a", "b"]
    assert table.read().count() == 0


def test_replace_dates_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(ValueError, match="2024-01-02"):
        table.replace_dates(rows(("c", TUE, 1)), [MON])
    assert table.version == 1


def test_delete_removes_all_matching_rows_and_keeps_null_keys(table, rows, either_join):
    table.append(rows(("a", MON, 1), ("a", WED, 2), (None, WED, 3), (None, WED, 3)))
    delete_from(table, rows(("a", MON, 0), (None, MON, 0)), "key")
    assert collect_sorted_rows(table.read()) == [
        (None, WED, 3),
        (None, WED, 3),
        ("b", TUE, 1),
    ]


def test_delete_above_broadcast_threshold_avoids_shuffling_unmatched_rows(
    spark, folder, regrouped, no_broadcasts
):
    table = Table(folder, "day")
    df = spark.range(5000).selectExpr("string(id) AS key", f"DATE '{MON}' AS day")
    table.replace(df, grouped=True)
    delete_from(table, df.filter("key < 100"), "key")
    assert values(table.read(), "key") == sorted(map(str, range(100, 5000)))
    assert sum(regrouped) < 250


def test_fragmented_partition_is_compacted_once_upsert_no_longer_targets_it(
    table, rows, monkeypatch
):
    monkeypatch.setattr("rollcall.storage.changes.MAX_FOLDERS_PER_DATE", 1)
    for key in "cd":
        upsert_into(table, rows((key, TUE, 1)), "key")
    assert table.dates().count(str(TUE)) == 3
    upsert_into(table, rows(("e", WED, 1)), "key")
    assert (table.dates(), values(table.read(), "key")) == (
        [str(MON), str(TUE), str(WED)],
        list("abcde"),
    )


def test_purge_removes_only_files_written_by_same_table_instance(table, rows):
    reopened = Table(table.location, "day")
    for value in (2, 3, 4):
        reopened.replace_dates(rows(("a", MON, value)), [MON])

    reopened.purge(keep_versions=[3])
    (remaining_path,) = reopened.superseded(keep_versions=[3])
    assert Path(remaining_path).exists()
    assert len(list(Path(table.location.path).glob("*/day=2024-01-01"))) == 3
    assert [
        values(reopened.read([MON], version), "value") for version in (1, 3, 4)
    ] == [[1], [3], [4]]


def test_uncommitted_write_is_superseded_only_after_later_commit(table, rows):
    (uncommitted_dir,) = table.write(rows(("c", WED, 1)))
    assert table.superseded() == []
    table.append(rows(("c", WED, 1)))
    assert table.superseded() == [(table.location / uncommitted_dir).path]


def test_staged_data_is_written_to_scratch_root_and_deleted_on_context_exit(
    spark, rows
):
    with staged(spark, rows(("a", MON, 1))) as staged_df:
        (file,) = staged_df.inputFiles()
        assert get_scratch_root(spark).removeprefix("file:") in file
    assert not Location(spark, file, is_uri=True).exists()


def test_materialized_data_is_marked_for_deletion_on_application_exit(rows):
    with patch.object(Location, "delete_on_exit", autospec=True) as delete_on_exit:
        (file,) = materialize(rows(("a", MON, 1))).inputFiles()
    assert Path(file).parent.name == Path(delete_on_exit.call_args.args[0].path).name


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///work"
    assert get_scratch_root(mock_spark) == "hdfs:///work"
