"""The 36 data quality checks that a build must pass before it is published."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Container, Iterable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, when, xxhash64

from rollcall.operators import assertions
from rollcall.operators.frames import unpivot_values, union_with_label
from rollcall.operators.joins import is_small
from rollcall.plans.dimensions import DIMENSION_KEYS
from rollcall.plans.quarantine import count_newly_quarantined
from rollcall.quality.freshness import ERROR, PASS, WARN
from rollcall.quality.reconciliation import find_drifting_days
from rollcall.schemas import LOOKUPS
from rollcall.session import run_concurrently
from rollcall.settings import DEFAULTS, Settings
from rollcall.storage.scratch import staged

Tables = Mapping[str, DataFrame]


class Check(NamedTuple):
    """A column- or table-level check. For a relationship check, ``parent`` has a column of the same name."""

    table: str
    name: str
    column: str = "*"
    parent: str | None = None
    severity: str = ERROR

    @property
    def label(self) -> str:
        return f"{self.table} {self.name} {self.column}"


PRIMARY_KEYS = {
    **{name: schema.names[0] for name, schema in LOOKUPS.items()},
    "silver": "player_id",
    "fact": "player_key",
    **DIMENSION_KEYS,
}
# The grain of the aggregate table as dashboard users see it.
VISIBLE_GRAIN = (
    "registration_date",
    "country_name",
    "platform_name",
    "age_band_label",
    "channel",
)

UNIQUE = tuple(Check(table, "unique", key) for table, key in PRIMARY_KEYS.items())
NOT_NULL = (
    *(Check(table, "not_null", key) for table, key in PRIMARY_KEYS.items()),
    *(
        Check("silver", "not_null", column)
        for column in ("registered_at", "registration_date", "country_code")
    ),
)
RELATIONSHIPS = (
    Check("silver", "relationships", "platform_code", parent="platforms"),
    Check("silver", "relationships", "country_code", parent="country_codes"),
    *(
        Check("fact", "relationships", key, parent=dimension)
        for dimension, key in DIMENSION_KEYS.items()
    ),
)
COUNTRY_SOURCES = Check("silver", "accepted_values", "country_source")
DISTINCT_CELLS = Check("aggregate", "unique_combination")
RECONCILIATION = Check("fact", "reconciliation")
NEW_IN_QUARANTINE = Check("quarantine", "recent_records", severity=WARN)

SUITE = (
    *UNIQUE,
    *NOT_NULL,
    *RELATIONSHIPS,
    COUNTRY_SOURCES,
    DISTINCT_CELLS,
    RECONCILIATION,
    NEW_IN_QUARANTINE,
)


class CheckResult(NamedTuple):
    """The violation count and status of a check."""

    table_name: str
    check_name: str
    column_name: str
    violations: int
    status: str

    def __str__(self) -> str:
        return f"{self.check_name} on {self.table_name}.{self.column_name}: {self.violations} violations"


RESULT_SCHEMA = "table_name string, check_name string, column_name string, violations bigint, status string"


def get_checks_for_tables(table_names: Container[str]) -> list[Check]:
    """Return the checks defined for the given tables."""
    return [check for check in SUITE if check.table in table_names]


def run_suite(
    tables: Tables,
    run_at: datetime,
    settings: Settings = DEFAULTS,
    checks: Sequence[Check] = SUITE,
) -> list[CheckResult]:
    """Run checks (all by default) on the lookups, ``source_counts``, ``silver``, ``quarantine`` and the gold tables.

    Only one violation count per check is collected to the driver.
    """
    unique_checks = [check for check in checks if check in UNIQUE]
    row_checks = [check for check in checks if check in (*NOT_NULL, *RELATIONSHIPS)]
    other_checks = [
        check for check in checks if check not in (*unique_checks, *row_checks)
    ]
    partial_counts = run_concurrently(
        next(iter(tables.values())).sparkSession,
        lambda: _count_duplicate_keys(tables, unique_checks) if unique_checks else {},
        lambda: (
            _count_by_label(find_failing_rows(tables, row_checks)) if row_checks else {}
        ),
        lambda: (
            _count_by_label(
                _find_other_violations(tables, other_checks, run_at, settings)
            )
            if other_checks
            else {}
        ),
    )
    violation_counts = ChainMap(*partial_counts)
    results = []
    for check in checks:
        count = violation_counts.get(check.label, 0)
        results.append(
            CheckResult(
                check.table,
                check.name,
                check.column,
                count,
                check.severity if count else PASS,
            )
        )
    return results


def _count_by_label(violations: DataFrame) -> dict[str, int]:
    return dict(violations.groupBy("label").count().collect())


def _count_duplicate_keys(tables: Tables, checks: Iterable[Check]) -> dict[str, int]:
    """Return the number of duplicate keys for each failing uniqueness check, keyed by label.

    Keys are long and duplicates are rare, so 8-byte key hashes are shuffled first, for all tables at once.
    If there are few duplicate hashes, only the keys with those hashes are then compared in full.
    """
    keys = {
        check.label: tables[check.table]
        .select(col(check.column).cast("string"))
        .toDF("key")
        for check in checks
    }
    hashed_keys = union_with_label(keys, "label").withColumn(
        "hash", xxhash64("label", "key")
    )
    with staged(
        hashed_keys.sparkSession, assertions.find_duplicate_values(hashed_keys, "hash")
    ) as duplicate_hashes:
        if is_small(duplicate_hashes):
            hashed_keys = hashed_keys.join(
                broadcast(duplicate_hashes), "hash", "left_semi"
            )
        return _count_by_label(
            assertions.find_duplicate_values(hashed_keys, "key", within=["label"])
        )


def _find_other_violations(
    tables: Tables, checks: Iterable[Check], run_at: datetime, settings: Settings
) -> DataFrame:
    """Run the checks that need a dedicated query and return one row per violation, with the check's ``label``."""
    accepted = settings.country_sources
    queries = {
        COUNTRY_SOURCES: lambda: assertions.find_unaccepted_values(
            tables["silver"], "country_source", accepted
        ),
        DISTINCT_CELLS: lambda: assertions.find_duplicate_combinations(
            tables["aggregate"], VISIBLE_GRAIN
        ),
        RECONCILIATION: lambda: find_drifting_days(
            tables["source_counts"], tables["fact"], run_at, settings
        ),
        NEW_IN_QUARANTINE: lambda: count_newly_quarantined(
            tables["quarantine"], run_at, settings
        ),
    }
    return union_with_label(
        {check.label: queries[check]().select() for check in checks}, "label"
    )


def find_failing_rows(tables: Tables, checks: Iterable[Check]) -> DataFrame:
    """Return one row per not-null or relationship violation, scanning each table once.

    Each row has the ``table_name``, the check's ``label`` and ``column_name``, and the ``value`` as a string.
    """
    exprs_by_table: dict[str, dict] = {}
    for check in checks:
        value = col(check.column)
        is_violation = (
            assertions.is_orphan(check.column, tables[check.parent])
            if check.parent
            else value.isNull()
        )
        violation = struct(
            lit(check.column).alias("column_name"), value.cast("string").alias("value")
        )
        exprs_by_table.setdefault(check.table, {})[check.label] = when(
            is_violation, violation
        )

    def find_violations(table: str) -> DataFrame:
        checked = tables[table].select(
            *(expr.alias(label) for label, expr in exprs_by_table[table].items())
        )
        unpivot_expr = unpivot_values(
            {label: col(label) for label in exprs_by_table[table]}, "label", "finding"
        )
        return (
            checked.dropna("all")
            .select(unpivot_expr)
            .dropna()
            .select("label", "finding.*")
        )

    return union_with_label(
        {table: find_violations(table) for table in exprs_by_table}, "table_name"
    )


def list_orphans(tables: Tables, relationships: Iterable[Check]) -> DataFrame:
    """Return each value that fails one of the given relationship checks, as a string, with its ``records`` count."""
    orphans = find_failing_rows(tables, relationships).withColumnRenamed(
        "value", "orphan_value"
    )
    return orphans.groupBy("table_name", "column_name", "orphan_value").agg(
        F.count("*").alias("records")
    )
