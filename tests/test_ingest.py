import os
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from shutil import copytree, ignore_patterns
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollcall.clock import utc
from rollcall.ingest.bronze import bronze_table, load_new_files
from rollcall.ingest.extract import IncrementalExtractor
from rollcall.plans.quarantine import quarantine_reason
from rollcall.schemas import ACCOUNTS, CONTROL_TOTALS
from rollcall.settings import DEFAULTS
from rollcall.sources.landing import write_landing_batch, read_landed
from rollcall.storage.location import Location
from tests.support.compare import collect_sorted_rows, values
from tests.support.rows import NOW, InMemoryAccountSource, account, accounts
from tests.support.stops import stopping_at

LATER = NOW + timedelta(days=1)


def test_extract_windows_overlap_by_one_hour(folder):
    source = InMemoryAccountSource(
        account("before the start", "2023-12-31 22:59:59.999999"),
        account("at the start", "2023-12-31 23:00"),
        account("in the overlap", NOW - timedelta(hours=1)),
        account("at the first run", NOW),
        account("undated", None),
    )
    for run_at in (NOW, LATER):
        IncrementalExtractor(source, folder).run(run_at)
    assert collect_sorted_rows(
        read_landed(folder / "registrations", ACCOUNTS), "run_at", "player_id"
    ) == [
        (NOW, "at the start"),
        (NOW, "in the overlap"),
        (LATER, "at the first run"),
        (LATER, "in the overlap"),
    ]


def test_empty_extract_writes_only_control_totals_and_advances_watermark(folder):
    extractor = IncrementalExtractor(InMemoryAccountSource(), folder)
    extractor.run(NOW)
    assert not extractor.registrations.exists()
    assert extractor.watermark() == NOW

    counts_table = bronze_table(folder / "bronze")
    load_new_files(extractor.source_counts, counts_table, NOW)
    assert counts_table.read().select(*CONTROL_TOTALS.names).count() == 0


def test_interrupted_extract_keeps_landed_files_and_previous_watermark(folder):
    extractor = IncrementalExtractor(InMemoryAccountSource(account("a")), folder)
    with stopping_at("_watermark"):
        extractor.run(NOW)
    assert extractor.watermark() == utc("2024-01-01")
    extractor.run(NOW)
    assert values(read_landed(extractor.registrations, ACCOUNTS), "player_id") == [
        "a",
        "a",
    ]


def test_watermark_does_not_advance_when_a_landing_write_fails(folder):
    extractor = IncrementalExtractor(InMemoryAccountSource(account("a")), folder)
    extractor.source_counts.create_text("a file in the folder's place")
    with pytest.raises(Exception, match="source_counts"):
        extractor.run(NOW)
    assert extractor.watermark() == utc("2024-01-01")


@pytest.mark.parametrize("after_saving", [False, True])
def test_interrupted_load_does_not_lose_or_duplicate_rows(spark, folder, after_saving):
    landing = folder / "landing"
    bronze = folder / "bronze"
    write_landing_batch(accounts(spark, account("a"), account("a")), landing, NOW)
    with stopping_at("_versions", after_saving):
        load_new_files(landing, bronze_table(bronze), NOW)

    write_landing_batch(accounts(spark, account("b")), landing, LATER)
    for _ in range(2):
        load_new_files(landing, bronze_table(bronze), LATER)
    assert values(bronze_table(bronze).read(), "player_id") == ["a", "a", "b"]


def test_batch_is_one_source_file_and_backdated_file_can_add_a_column(spark, folder):
    landing = folder / "landing"
    bronze = bronze_table(folder / "bronze")
    batch = write_landing_batch(
        accounts(spark, account("a"), account("b")), landing, NOW
    )
    assert len(batch.names("part-")) == 2
    load_new_files(landing, bronze, NOW)

    backdated_file = Path(landing.path, "ingest_date=2024-01-31", "by_hand.parquet")
    pq.write_table(
        pa.table({"player_id": ["c"], "referrer": ["friend"]}), backdated_file
    )
    os.utime(backdated_file, (1_000_000_000, 1_000_000_000))
    load_new_files(landing, bronze, LATER)

    loaded_df = bronze.read().selectExpr(
        "*", "substring_index(_source_file, '/', -1) AS file"
    )
    assert collect_sorted_rows(
        loaded_df, "player_id", "referrer", "ingest_date", "_ingested_at", "file"
    ) == [
        ("a", None, date(2024, 1, 31), NOW, "batch_20240131T060000_000.parquet"),
        ("b", None, date(2024, 1, 31), NOW, "batch_20240131T060000_000.parquet"),
        ("c", "friend", date(2024, 1, 31), LATER, "by_hand.parquet"),
    ]


def test_temporary_files_from_interrupted_landing_write_are_ignored(folder):
    temp_dir = Path(
        folder.path, "landing/ingest_date=2024-01-31/batch.parquet/_temporary"
    )
    temp_dir.mkdir(parents=True)
    (temp_dir / "part-0.parquet").write_text("cut off")
    load_new_files(folder / "landing", bronze_table(folder / "bronze"), NOW)
    assert not bronze_table(folder / "bronze").exists()


def test_load_fails_when_existing_table_has_no_checkpoint(spark, folder):
    write_landing_batch(accounts(spark, account("a")), folder / "landing", NOW)
    load_new_files(folder / "landing", bronze_table(folder / "bronze"), NOW)
    copytree(
        (folder / "bronze").path,
        (folder / "restored").path,
        ignore=ignore_patterns("_checkpoint"),
    )
    with pytest.raises(FileNotFoundError, match="_checkpoint"):
        load_new_files(folder / "landing", bronze_table(folder / "restored"), LATER)


def write_landing_file(landing, file_name, **columns):
    path = Path(landing.path, "ingest_date=2024-01-31", file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return path


def test_schema_evolves_for_file_renamed_after_upload(folder):
    landing = folder / "landing"
    bronze = bronze_table(folder / "bronze")
    write_landing_file(landing, "a [copy].parquet", player_id=["a"])
    upload_path = write_landing_file(
        landing, "_b.uploading", player_id=["b"], consent_analytics=[True]
    )
    load_new_files(landing, bronze, NOW)
    upload_path.rename(upload_path.with_name("b.parquet"))
    load_new_files(landing, bronze, LATER)
    assert collect_sorted_rows(bronze.read(), "player_id", "consent_analytics") == [
        ("a", None),
        ("b", True),
    ]


def test_schema_evolves_for_file_arriving_during_load(folder, monkeypatch):
    landing = folder / "landing"
    bronze = bronze_table(folder / "bronze")
    write_landing_file(landing, "a.parquet", player_id=["a"])
    original_append = bronze.append

    def write_file_then_append(*args, **kwargs):
        write_landing_file(landing, "b.parquet", player_id=["b"], referrer=["friend"])
        monkeypatch.undo()
        original_append(*args, **kwargs)

    monkeypatch.setattr(bronze, "append", write_file_then_append)
    for loaded_at in (NOW, LATER):
        load_new_files(landing, bronze, loaded_at)
    assert collect_sorted_rows(bronze.read(), "player_id", "referrer") == [
        ("a", None),
        ("b", "friend"),
    ]


def test_large_load_limits_batch_size_and_resumes_after_last_committed_batch(folder):
    landing = folder / "landing"
    bronze = folder / "bronze"
    max_file_bytes = max(
        write_landing_file(landing, f"{name}.parquet", player_id=[name]).stat().st_size
        for name in "abcdef"
    )
    settings = replace(DEFAULTS, max_batch_bytes=2 * max_file_bytes)
    with stopping_at("0000000002.json"):
        load_new_files(landing, bronze_table(bronze), NOW, settings=settings)
    assert bronze_table(bronze).read().count() == 2

    for loaded_at in (NOW, LATER):
        with patch.object(
            Location, "size", side_effect=AssertionError("no folder needs measuring")
        ):
            load_new_files(landing, bronze_table(bronze), loaded_at, settings=settings)
    assert collect_sorted_rows(
        bronze_table(bronze).read(), "player_id", "_ingested_at"
    ) == [(name, NOW) for name in "abcdef"]
    assert bronze_table(bronze).version == 3


def test_values_with_mismatched_types_are_cast_or_rescued(folder):
    landing = folder / "landing"
    bronze = bronze_table(folder / "bronze")
    write_landing_file(
        landing,
        "1.parquet",
        player_id=["a", "b", "c", "d"],
        birth_year=[1990.0, 1899.5, 3e9, float("nan")],
    )
    write_landing_file(
        landing,
        "2.parquet",
        player_id=[7, 8],
        birth_year=[2**40, None],
        created_at=[1706616000, None],
    )
    load_new_files(landing, bronze, NOW, ACCOUNTS)
    timestamps = [
        "2024-01-31T07:00:00.000000+01:00",
        "2024",
        "2024-01-31 06:00:00.0000001",
        "0000-00-00 00:00:00",
    ]
    write_landing_file(
        landing,
        "3.parquet",
        player_id=[*"efg", None],
        birth_year=["1990.0", "95?", "", "7"],
        created_at=timestamps,
    )
    load_new_files(landing, bronze, NOW, ACCOUNTS)

    loaded_df = bronze.read().withColumn("reason", quarantine_reason(bronze.read()))
    missing = "missing_created_at"
    malformed = "malformed_created_at"
    columns = (
        "player_id",
        "birth_year",
        "rescued_birth_year",
        "created_at",
        "rescued_created_at",
        "reason",
    )
    assert collect_sorted_rows(loaded_df, *columns) == [
        (None, 7, None, None, timestamps[3], "missing_player_id"),
        ("7", None, "1099511627776", None, "1706616000", malformed),
        ("8", None, None, None, None, missing),
        ("a", 1990, None, None, None, missing),
        ("b", None, "1899.5", None, None, missing),
        ("c", None, "3000000000.0", None, None, missing),
        ("d", None, "NaN", None, None, missing),
        ("e", 1990, None, NOW, None, None),
        ("f", None, "95?", None, timestamps[1], malformed),
        ("g", None, "", None, timestamps[2], malformed),
    ]
