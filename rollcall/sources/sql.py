"""Shared helpers for each package's ``sql`` module.

Those modules are DuckDB SQL reference implementations of the package's ``queries``, run against views named after
a snapshot's tables. They favor clarity over scalability, and the tests compare the Spark results against them.
"""


def statement(query: str, **tables: str) -> str:
    """Build a query with ``tables`` as materialized CTEs, each of which may reference earlier ones."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql.strip()}\n)" for name, sql in tables.items()
    )
    return f"WITH {ctes}\n{query.strip()}"


def _select_in_utc_sql(table: str, *columns: str) -> str:
    utc_columns = ", ".join(
        f"make_timestamp(epoch_us({column})) AS {column}" for column in columns
    )
    return f"SELECT * REPLACE ({utc_columns}) FROM {table}"


ACCOUNTS = _select_in_utc_sql("accounts", "created_at")
BRONZE = _select_in_utc_sql("raw_registrations", "created_at", "_ingested_at")
SOURCE_COUNTS = _select_in_utc_sql("source_daily_counts", "_ingested_at")


def bronze_as_of_sql(table_sql: str, as_of: str) -> str:
    """Return SQL for the rows of a bronze table ingested at or before ``as_of``."""
    return f"SELECT * FROM ({table_sql}) WHERE _ingested_at <= TIMESTAMP '{as_of}'"


def dates(start: str, end: str, step_days: int = 1) -> str:
    """Return SQL for an inclusive date series with a single ``day`` column."""
    return f"SELECT unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL {step_days} DAY))::DATE AS day"
