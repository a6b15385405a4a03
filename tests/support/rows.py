"""Factories for small test inputs. All accounts, countries and campaigns are synthetic."""

from datetime import datetime

from rollcall import schemas
from rollcall.clock import utc
from rollcall.operators.frames import create_literal_df
from rollcall.sources.lookups import Lookups

NOW = utc("2024-01-31 06:00")
# Test-only value, not a real secret.
SALT = "test-salt"

LOOKUP_ROWS = {
    "country_codes": [
        ("AA", "AAA", "Aland", "North"),
        ("NA", "NAN", "Nanland", "NA"),
        ("XX", "XXX", "Not known", "Nowhere"),
    ],
    "platforms": [
        (code, code.upper(), "Phone" if code in ("ios", "android") else "Other")
        for code in ("pc", "ps5", "xbox", "switch", "ios", "android", "unknown")
    ],
    "age_bands": [
        ("Minor", 0, 17, True, 1),
        ("Adult", 18, 110, False, 2),
        ("Unknown", None, None, False, 9),
    ],
    "campaigns": [
        ("spring", "Social", "Agency"),
        ("summer", "Social", "Agency"),
        ("letter", "Mail", "None"),
    ],
}


def lookups(spark, **overrides) -> Lookups:
    tables = LOOKUP_ROWS | overrides
    return Lookups(
        **{
            name: create_literal_df(spark, tables[name], schema)
            for name, schema in schemas.LOOKUPS.items()
        }
    )


def account(
    player_id, created_at: datetime | str | None = "2024-01-30 12:00", **changes
) -> dict:
    """Build an account record with default values, overridden by ``changes``."""
    return {
        "player_id": player_id,
        "created_at": created_at and utc(created_at),
        "platform": "steam",
        "country_code": "AA",
        "country_source": "billing",
        "birth_year": 1990,
        "campaign_id": None,
        "app_version": "1.0.0",
        "is_internal": False,
        "consent_analytics": True,
    } | changes


def _lineage_columns(loaded, file) -> dict:
    return {
        "ingest_date": utc(loaded).date(),
        "_ingested_at": utc(loaded),
        "_source_file": file,
    }


def delivered(*args, loaded="2024-01-31 05:00", file="a", **changes) -> dict:
    """Build a bronze registration row: an ``account`` record with lineage columns."""
    return account(*args, **changes) | _lineage_columns(loaded, file)


def make_control_total(
    day: str, count: int, shard: int = 0, loaded="2024-01-31 05:00", file="a"
) -> dict:
    """Build a bronze control total row with lineage columns."""
    total = {
        "registration_date": utc(day).date(),
        "registration_count": count,
        "shard_id": shard,
    }
    return total | _lineage_columns(loaded, file)


def _make_df(spark, rows, schema):
    return create_literal_df(
        spark, [[row[name] for name in schema.names] for row in rows], schema
    )


def accounts(spark, *rows):
    return _make_df(spark, rows, schemas.ACCOUNTS)


def bronze(spark, *rows):
    return _make_df(spark, rows, schemas.BRONZE_REGISTRATIONS)


def source_counts(spark, *rows):
    return _make_df(spark, rows, schemas.BRONZE_SOURCE_COUNTS)


def make_edge_case_timestamp_rows(spark):
    """Build bronze rows with ``created_at`` in years 1 and 9999, in the Gregorian cutover gap, and after 9999."""
    timestamps = (
        "0001-01-01 00:00",
        "1582-10-10 12:00",
        "9999-12-31 23:59",
        "56000-01-01 00:00",
    )
    bronze_df = bronze(
        spark, *(delivered(timestamp, campaign_id="spring") for timestamp in timestamps)
    )
    return bronze_df.withColumn("created_at", bronze_df.player_id.cast("timestamp"))


class InMemoryAccountSource:
    """An account source backed by an in-memory list of rows."""

    def __init__(self, *rows):
        self.rows = list(rows)

    def scan(self, spark, busy):
        return accounts(spark, *self.rows)
