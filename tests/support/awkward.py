"""Generate a deliberately corrupt snapshot with ties, boundary timestamps, malformed text and incomplete lookups.

Values are synthetic and low-cardinality, so a player's duplicate records tie on many columns and
aggregate cells are well populated.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rollcall import schemas
from rollcall.clock import utc

SCHEMAS = {
    "accounts": schemas.ACCOUNTS,
    "raw_registrations": schemas.BRONZE_REGISTRATIONS,
    "source_daily_counts": schemas.BRONZE_SOURCE_COUNTS,
    **schemas.LOOKUPS,
}
TICK = timedelta(microseconds=1)

LOOKUPS = {
    "country_codes": [
        ("AA", "AAA", 'A, "the first"', "North"),
        ("AB", "AAA", " padded ", None),
        ("NA", "AB", None, None),
        ("ÖV", None, "two\r\nlines\nor three\r", "NA"),
        ("XX", "XXX", "", "None"),
    ],
    "platforms": [
        ("pc", "Desk|top", "Computer"),
        ("ios", "Phone", None),
        ("android", "Phone", None),
        ("cloud", "#unused", "\\"),
        ("unknown", None, '"'),
    ],
    "age_bands": [
        ("young", -5, 20, True, 1),
        ("overlapping", 18, 40, None, None),
        ("open-ended", 60, 2**31 - 1, False, 3),
        ("reversed", 59, 41, False, 4),
        ("half-bounded", None, 50, False, 5),
        ("65+", 100, 110, False, 6),
        ("Unknown", 0, 200, False, 7),
    ],
    "campaigns": [
        ("spring", "Social", "x"),
        ("Spring", "Social", None),
        ("été", None, "None"),
        ("__organic__", "Taken", "Taken"),
        ("unused", "Mail", "NA"),
        ("😀", "Organic", "y"),
        ("SPRING!", "Social\0 but another", '\0"'),
    ],
}

# Maps each column to (common values, edge-case values).
_VALUES = {
    "platform": (
        ["steam", "iPhone", "android"],
        [None, "", " PC ", "pc\t", "\xa0ios", "XSS", "pd", "x", "io😀", "unknown"],
    ),
    "country_code": (
        ["AA", "ab"],
        [None, "", "aaa", " na ", "öv", "XX", "AA\t", "nowhere"],
    ),
    "country_source": (["billing"], [None, "IP_GEO", " billing", ""]),
    "birth_year": (
        [2010, 1995],
        [None, 1899, 1900, 1920, 1959, 1960, 1975, 2005, 2024, 2025, -1, 2**31 - 1],
    ),
    "campaign_id": (
        [None, "spring"],
        [
            "",
            "  ",
            " spring ",
            "Spring",
            "SPRING",
            "SPRING!",
            "été",
            "😀",
            "__organic__",
            "__unknown__",
        ],
    ),
    "app_version": (
        ["1.9.2"],
        [
            None,
            "",
            "1.10.0",
            "01.10.00",
            "2.0.0\n",
            "1.2",
            "1.1.9999999999",
            "٣.0.0",
            'a"\\ ',
        ],
    ),
    "is_internal": ([False], [None, True]),
    "consent_analytics": ([True, False], [None]),
}
_CUTOFF_TIMES = """
    1970-01-01T00:00 2023-12-31T23:00 2024-01-01T00:00 2024-02-01T00:00 2024-03-13T00:00 2024-04-03T00:00
    2024-04-03T04:00 2024-04-03T05:00 2024-04-08T00:00 2024-04-09T04:00 2024-04-10T00:00 2024-04-10T05:00
    2024-04-10T05:10 2025-04-11T00:00
""".split()
_BUSY_PERIOD_STARTS = ("2024-02-29 23:20", "2024-03-31 23:30", "2024-04-05 12:00")
_LOAD_TIMES = """
    2024-02-29T23:00 2024-03-11T00:00 2024-03-31T06:00 2024-04-03T06:00 2024-04-09T00:00 2024-04-10T06:00
""".split()


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(seed)

    def sample_jittered_time(timestamps):
        return utc(rng.choice(timestamps)) + rng.choice([-1, 0, 0, 1]) * TICK

    def generate_player_id():
        if rng.random() < 0.15:
            return rng.choice([None, "", "shared", "shared", "P1", " p1"])
        return f"p{rng.randrange(3000)}"

    def generate_created_at():
        if rng.random() < 0.15:
            return rng.choice(
                [
                    None,
                    sample_jittered_time(_CUTOFF_TIMES),
                    sample_jittered_time(_CUTOFF_TIMES),
                ]
            )
        return sample_jittered_time(_BUSY_PERIOD_STARTS) + timedelta(
            minutes=rng.randrange(0, 70, 5)
        )

    def generate_account():
        attributes = (
            rng.choice(value_pools[rng.random() < 0.12])
            for value_pools in _VALUES.values()
        )
        return (generate_player_id(), generate_created_at(), *attributes)

    def perturb_row(row):
        return tuple(
            replacement if rng.random() < 0.08 else value
            for value, replacement in zip(row, generate_account())
        )

    def generate_lineage():
        loaded_at = sample_jittered_time(_LOAD_TIMES)
        return (
            loaded_at.date() - timedelta(days=rng.choice([0, 0, 2])),
            loaded_at,
            rng.choice("aBé"),
        )

    accounts = [generate_account() for _ in range(2500)]
    bronze_rows = [
        perturb_row(row) + generate_lineage()
        for row in accounts
        for _ in range(rng.choice([0, 1, 1, 1, 2, 4]))
    ]
    control_totals = {}
    for _ in range(120):
        day = sample_jittered_time([*_BUSY_PERIOD_STARTS, *_CUTOFF_TIMES]).date()
        shard = rng.randrange(3)
        lineage = generate_lineage()
        control_totals[day, shard, lineage[2]] = (
            day,
            rng.choice([0, 1, 2, 200]),
            shard,
            *lineage,
        )
    return {
        "accounts": [perturb_row(row) for row in accounts[200:]] + accounts[-50:],
        "raw_registrations": bronze_rows + bronze_rows[:100],
        "source_daily_counts": list(control_totals.values()),
        **LOOKUPS,
    }


def write_snapshot(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> None:
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
