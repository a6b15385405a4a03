from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import Mock

import duckdb
import pytest

from rollcall.clock import utc
from rollcall.ingest.extract import read_control_totals
from rollcall.schemas import ACCOUNTS
from rollcall.sources.accounts import (
    AccountDatabase,
    AccountFiles,
    read_accounts_in_range,
    source_from_environment,
)
from rollcall.sources.lookups import (
    InvalidLookup,
    read_lookup_files,
    store_lookups,
    read_stored_lookups,
)
from tests.support import rows
from tests.support.compare import collect_sorted_rows, values

SINCE = utc("2024-01-30 00:00")
UNTIL = utc("2024-01-31 00:00")

LOOKUP_FILES = {
    "country_codes": '\ufeffcountry_code,alpha3,country_name,region\r\nNA,NAN,"Côte, ""Free""",NA\r\nNU,,null,""\r\n',
    "platforms": "platform_code,platform_name,platform_family\npc, large|small ,None\n",
    "age_bands": "age_band_label,min_age,max_age,is_minor,sort_order\nYoung,0,17,true,1\nUnknown,,,false,9\n",
    "campaigns": 'campaign_id,channel,partner\nspring,"two\nlines",back\\slash\n',
}


def load(folder, **changed):
    for name, text in (LOOKUP_FILES | changed).items():
        Path(folder.path, f"{name}.csv").write_bytes(text.encode())
    return store_lookups(read_lookup_files(folder), folder / "stored")


def test_lookup_text_is_preserved_and_only_empty_fields_are_null(folder):
    lookups = load(folder)
    assert collect_sorted_rows(lookups.country_codes) == [
        ("NA", "NAN", 'Côte, "Free"', "NA"),
        ("NU", None, "null", None),
    ]
    assert collect_sorted_rows(lookups.platforms) == [("pc", " large|small ", "None")]
    assert collect_sorted_rows(lookups.age_bands) == [
        ("Unknown", None, None, False, 9),
        ("Young", 0, 17, True, 1),
    ]
    assert collect_sorted_rows(lookups.campaigns) == [
        ("spring", "two\nlines", "back\\slash")
    ]


def test_invalid_lookup_file_leaves_all_stored_lookups_unchanged(folder):
    checksum = load(folder).checksum()
    valid_update = {"platforms": LOOKUP_FILES["platforms"] + "ios,Phone,Phone\n"}
    for line in ("spring,again,x\n", ",no key,x\n"):
        with pytest.raises(InvalidLookup, match="campaigns has 1"):
            load(folder, campaigns=LOOKUP_FILES["campaigns"] + line, **valid_update)
    with pytest.raises(Exception, match="age_bands.csv"):
        load(
            folder,
            age_bands=LOOKUP_FILES["age_bands"] + "Old,sixty,99,false,2\n",
            **valid_update,
        )
    with pytest.raises(Exception, match="campaigns.csv"):
        load(
            folder,
            campaigns="campaign_id,partner,channel\nspring,x,y\n",
            **valid_update,
        )

    assert read_stored_lookups(folder / "stored").checksum() == checksum
    assert load(folder, **valid_update).checksum() != checksum


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_file_source_conforms_to_declared_schema(spark, folder, file_format):
    source_df = rows.accounts(spark, rows.account("7")).selectExpr(
        "7L AS player_id", *ACCOUNTS.names[1:], "1 AS extra"
    )
    source_df.write.save((folder / "accounts").path, file_format)
    accounts_df = read_accounts_in_range(
        spark, AccountFiles((folder / "accounts").path, file_format), SINCE, UNTIL
    )
    assert collect_sorted_rows(accounts_df) == [tuple(rows.account("7").values())]


def test_jdbc_read_is_partitioned_and_uses_credentials_from_environment(spark):
    # The URL and credentials are dummy values, and the JDBC reader is mocked.
    source = source_from_environment(
        {
            "ROLLCALL_SOURCE": "jdbc:postgresql://replica.invalid/game",
            "ROLLCALL_SOURCE_USER": "reader",
            "ROLLCALL_SOURCE_PASSWORD": "made-up",
            "ROLLCALL_SOURCE_CONNECTIONS": "4",
        }
    )
    mock_spark = Mock()
    mock_options = mock_spark.read.format.return_value.options
    mock_options.return_value.load.return_value = rows.accounts(
        spark, rows.account("in"), rows.account("out", UNTIL)
    )

    assert values(
        read_accounts_in_range(mock_spark, source, SINCE, UNTIL), "player_id"
    ) == ["in"]
    mock_spark.read.format.assert_called_once_with("jdbc")
    assert mock_options.call_args.kwargs == {
        "url": "jdbc:postgresql://replica.invalid/game",
        "dbtable": "accounts",
        "user": "reader",
        "password": "made-up",
        "partitionColumn": "created_at",
        "lowerBound": "2024-01-30 00:00:00",
        "upperBound": "2024-01-31 00:00:00",
        "numPartitions": 4,
        "fetchsize": 10_000,
    }
    assert "made-up" not in repr(source)


def test_control_totals_for_complete_utc_days_are_pushed_down_to_database(spark):
    # The URL is a dummy value and the JDBC reader is mocked; the captured query runs in DuckDB.
    mock_spark = Mock()
    run_at = datetime(2024, 1, 30, 22, tzinfo=timezone(timedelta(hours=-5)))
    read_control_totals(
        mock_spark,
        AccountDatabase("jdbc:postgresql://replica.invalid/game"),
        run_at,
        days=1,
    )
    options = mock_spark.read.format.return_value.options.call_args.kwargs
    assert options.keys() == {"url", "query"}

    microsecond = timedelta(microseconds=1)
    accounts = [
        rows.account(None, created_at)
        for created_at in (SINCE - microsecond, SINCE, UNTIL - microsecond, UNTIL, None)
    ]
    accounts += [
        rows.account("staff", is_internal=True),
        rows.account("unflagged", is_internal=None),
    ]
    connection = duckdb.connect()
    connection.register("accounts", rows.accounts(spark, *accounts).toPandas())
    spark_totals_df = read_control_totals(
        spark, rows.InMemoryAccountSource(*accounts), run_at, days=1
    )
    assert (
        connection.sql(options["query"]).fetchall()
        == collect_sorted_rows(spark_totals_df)
        == [(SINCE.date(), 2)]
    )


def test_missing_source_config_raises():
    with pytest.raises(ValueError, match="ROLLCALL_SOURCE"):
        source_from_environment({})
