"""SQL equivalents of the extraction queries."""

from rollcall.sources.sql import ACCOUNTS


def accounts_between(since: str, until: str) -> str:
    return f"SELECT * FROM ({ACCOUNTS}) WHERE TIMESTAMP '{since}' <= created_at AND created_at < TIMESTAMP '{until}'"


def control_totals_on(run_date: str) -> str:
    return f"""
        SELECT created_at::DATE AS registration_date, count(*) AS registration_count, DATE '{run_date}' AS ingest_date
        FROM ({ACCOUNTS})
        WHERE is_internal = false AND DATE '{run_date}' - created_at::DATE BETWEEN 1 AND 7
        GROUP BY ALL
    """


ACCOUNTS_OF_FIRST_LOAD = accounts_between("2023-12-31 23:00", "2024-04-10 05:00")

ACCOUNTS_OF_THREE_RUNS = " UNION ALL ".join(
    f"""
    SELECT *, TIMESTAMP '{until}'::DATE AS ingest_date, TIMESTAMP '{until}' AS run_at
    FROM ({accounts_between(since, until)})
    """
    for since, until in (
        ("2023-12-31 23:00", "2024-04-03 05:00"),
        ("2024-04-03 04:00", "2024-04-09 05:00"),
        ("2024-04-09 04:00", "2024-04-10 05:00"),
    )
)

CONTROL_TOTALS = control_totals_on("2024-04-10")
