"""Batch SQL equivalents of the streaming queries, computing their final results over the full input."""

from rollcall.plans.sql import IS_VALID, SILVER, standardize_sql
from rollcall.quality.sql import DRIFT_CONDITION, daily_totals_sql
from rollcall.sources.sql import BRONZE, SOURCE_COUNTS, statement

_EVENTS = standardize_sql(
    f"FROM ({BRONZE}) WHERE {IS_VALID} AND is_internal IS NOT TRUE"
)

ROWS_BY_ROUTE = f"""
    SELECT ingest_date,
           if({IS_VALID}, 'valid', if(player_id IS NULL, 'missing_player_id', 'missing_created_at')) AS route,
           count(*) AS records
    FROM raw_registrations GROUP BY ALL
"""

HOURLY_COUNTS = statement(
    """
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, platform_code, count(*) AS registrations
    FROM memberships GROUP BY window_start, platform_code
    """,
    memberships=f"""
        SELECT platform_code,
               time_bucket(INTERVAL 15 MINUTE, registered_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM (SELECT DISTINCT player_id, registered_at, platform_code FROM ({_EVENTS}))
    """,
)

_PROFILE_COLUMNS = "campaign_id, country_code, platform_code, birth_year"
SIGNUP_BURSTS = statement(
    f"""
    SELECT {_PROFILE_COLUMNS}, first_at, max(registered_at) AS last_at, count(*) AS registrations
    FROM (SELECT *, max(opened_at) OVER (PARTITION BY {_PROFILE_COLUMNS} ORDER BY registered_at) AS first_at FROM signups)
    GROUP BY ALL HAVING registrations >= 10
    """,
    signups=f"""
        SELECT *, if(registered_at <= lag(registered_at) OVER timeline + INTERVAL 5 MINUTE, NULL, registered_at)
                  AS opened_at
        FROM (SELECT DISTINCT player_id, registered_at, {_PROFILE_COLUMNS} FROM ({_EVENTS}) WHERE campaign_id IS NOT NULL)
        WINDOW timeline AS (PARTITION BY {_PROFILE_COLUMNS} ORDER BY registered_at)
    """,
)

RECONCILED_DAYS = f"""
    SELECT registration_date, source_count, warehouse_count, {DRIFT_CONDITION} AS is_drifting
    FROM ({daily_totals_sql(SOURCE_COUNTS, SILVER)}) WHERE source_count IS NOT NULL
"""
