"""SQL implementations of the data quality checks and audit queries."""

from collections.abc import Iterable

from rollcall.plans import sql as plans
from rollcall.schemas import ACCOUNTS as ACCOUNT_SCHEMA
from rollcall.sources.sql import ACCOUNTS, BRONZE, SOURCE_COUNTS, statement

_ACCOUNT_TABLES = {"accounts": ACCOUNTS, "raw_registrations": BRONZE}
_BRONZE_TABLES = {"raw_registrations": BRONZE, "source_daily_counts": SOURCE_COUNTS}

COMPARED_COLUMNS = (
    "registered_at platform_code country_code country_source birth_year campaign_id app_version consent_analytics"
).split()
DRIFT_CONDITION = "abs(source_count - warehouse_count) > 1 AND abs(source_count - warehouse_count) * 200 > source_count"


def differing_columns_sql(
    left: str, right: str, columns: Iterable[str] = COMPARED_COLUMNS
) -> str:
    diff_exprs = (
        f"if({left}.{name} IS DISTINCT FROM {right}.{name}, '{name}', NULL)"
        for name in columns
    )
    return f"nullif(concat_ws(',', {', '.join(diff_exprs)}), '')"


def _freshness_status_sql(hours: str) -> str:
    return f"CASE WHEN {hours} > 48 THEN 'error' WHEN {hours} > 26 THEN 'warn' ELSE 'pass' END"


def daily_totals_sql(source_counts: str, players: str) -> str:
    return f"""
        SELECT registration_date, first_source_count, source_count, ifnull(players, 0) AS warehouse_count
        FROM (
            SELECT registration_date, sum(oldest)::BIGINT AS first_source_count, sum(newest)::BIGINT AS source_count
            FROM (
                SELECT registration_date,
                       first(registration_count ORDER BY _ingested_at, _source_file) AS oldest,
                       last(registration_count ORDER BY _ingested_at, _source_file) AS newest
                FROM ({source_counts}) GROUP BY registration_date, shard_id
            ) GROUP BY ALL
        )
        FULL JOIN (SELECT registration_date, count(*) AS players FROM ({players}) GROUP BY ALL)
        USING (registration_date)
    """


def drifting_days_sql(run_date: str, source_counts: str, players: str) -> str:
    return f"""
        SELECT registration_date, source_count, warehouse_count
        FROM ({daily_totals_sql(source_counts, players)})
        WHERE DATE '{run_date}' - registration_date BETWEEN 1 AND 7 AND {DRIFT_CONDITION}
    """


def newly_quarantined_sql(run_date: str, bronze: str) -> str:
    return f"""
        SELECT quarantine_reason, count(*) AS records FROM ({plans.quarantine_sql(bronze, run_date)})
        WHERE _ingested_at::DATE >= DATE '{run_date}' - 1 GROUP BY ALL
    """


def unaccepted_country_sources_sql(silver: str) -> str:
    return f"""
        SELECT country_source, count(*) AS records FROM ({silver})
        WHERE country_source NOT IN ('billing', 'ip_geo', 'unknown') GROUP BY ALL
    """


def _gold_ctes(silver: str, run_date: str) -> dict[str, str]:
    return {
        "silver": silver,
        "fact": plans.fact_sql("FROM silver"),
        "dim_date": plans.dim_date_sql(run_date),
        "dim_country": plans.DIM_COUNTRY,
        "dim_platform": plans.DIM_PLATFORM,
        "dim_age_band": plans.DIM_AGE_BAND,
        "dim_acquisition_channel": plans.DIM_ACQUISITION_CHANNEL,
    }


_FOREIGN_KEYS = (
    ("silver", "platform_code", "platforms"),
    ("silver", "country_code", "country_codes"),
    ("fact", "date_key", "dim_date"),
    ("fact", "platform_key", "dim_platform"),
    ("fact", "country_key", "dim_country"),
    ("fact", "age_band_key", "dim_age_band"),
    ("fact", "channel_key", "dim_acquisition_channel"),
)


def _duplicate_keys_sql(table: str, key: str) -> str:
    return f"SELECT {key} FROM {table} GROUP BY {key} HAVING count({key}) > 1"


def _orphans_sql(table: str, column: str, parent: str) -> str:
    return (
        f"FROM {table} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL"
    )


def check_results_sql(
    run_date: str, bronze: str, source_counts: str, silver: str
) -> str:
    primary_keys = [(parent, column) for _, column, parent in _FOREIGN_KEYS]
    primary_keys += [("age_bands", "age_band_label"), ("campaigns", "campaign_id")]
    primary_keys += [("silver", "player_id"), ("fact", "player_key")]
    required = primary_keys + [
        ("silver", column)
        for column in ("registered_at", "registration_date", "country_code")
    ]
    duplicate_grain_sql = f"""
        SELECT 1 FROM ({plans.aggregate_sql("FROM fact")})
        GROUP BY registration_date, country_name, platform_name, age_band_label, channel HAVING count(*) > 1
    """
    checks = [
        *(
            (table, "unique", key, _duplicate_keys_sql(table, key))
            for table, key in primary_keys
        ),
        *(
            (table, "not_null", column, f"FROM {table} WHERE {column} IS NULL")
            for table, column in required
        ),
        *(
            (table, "relationships", column, _orphans_sql(table, column, parent))
            for table, column, parent in _FOREIGN_KEYS
        ),
        (
            "silver",
            "accepted_values",
            "country_source",
            unaccepted_country_sources_sql("FROM silver"),
        ),
        ("aggregate", "unique_combination", "*", duplicate_grain_sql),
        (
            "fact",
            "reconciliation",
            "*",
            drifting_days_sql(run_date, source_counts, "FROM fact"),
        ),
        ("quarantine", "recent_records", "*", newly_quarantined_sql(run_date, bronze)),
    ]
    violation_counts_sql = " UNION ALL ".join(
        f"SELECT '{table}', '{check}', '{column}', count(*) FROM ({violations})"
        for table, check, column, violations in checks
    )
    return statement(
        f"""
        SELECT *, if(violations = 0, 'pass', if(check_name = 'recent_records', 'warn', 'error')) AS status
        FROM ({violation_counts_sql}) AS counted(table_name, check_name, column_name, violations)
        """,
        **_gold_ctes(silver, run_date),
    )


_LAST_LOADS = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, checked_at, (SELECT max(_ingested_at) FROM ({table})) AS last_loaded_at,
           (SELECT (epoch_us(checked_at) - epoch_us(max(_ingested_at))) / 3.6e9 FROM ({table})) AS age_hours
    FROM unnest(['2024-04-10 06:00', '2024-04-11 12:00', '2024-04-12 12:00']::TIMESTAMP[]) AS times(checked_at)
    """ for name, table in _BRONZE_TABLES.items())
FRESHNESS_GRADES = f"SELECT *, if(age_hours IS NULL, 'error', {_freshness_status_sql('age_hours')}) AS status FROM ({_LAST_LOADS})"

LOAD_HISTORY = statement(
    f"SELECT *, {_freshness_status_sql('gap_hours')} AS status FROM loads",
    loads=" UNION ALL ".join(f"""
        SELECT '{name}' AS table_name, _ingested_at AS loaded_at, count(DISTINCT _source_file) AS files,
               count(*) AS records,
               (epoch_us(_ingested_at) - epoch_us(lag(_ingested_at) OVER (ORDER BY _ingested_at))) / 3.6e9 AS gap_hours
        FROM ({table}) GROUP BY _ingested_at
        """ for name, table in _BRONZE_TABLES.items()),
)

DRIFTING_DAYS = drifting_days_sql("2024-04-10", SOURCE_COUNTS, plans.FACT)
NEWLY_QUARANTINED = newly_quarantined_sql("2024-04-10", BRONZE)
UNACCEPTED_COUNTRY_SOURCES = unaccepted_country_sources_sql(plans.SILVER)

NULL_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
           count(*) - count({column}) AS null_rows
    FROM {table}
    """ for table in _ACCOUNT_TABLES for column in ACCOUNT_SCHEMA.names)

DUPLICATE_IDS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, player_id, count(player_id) AS records
    FROM {table} GROUP BY player_id HAVING records > 1
    """ for table in _ACCOUNT_TABLES)

DUPLICATES_WITHIN_FILES = f"""
    SELECT player_id, created_at, _source_file, count(*) AS records FROM ({BRONZE}) GROUP BY ALL HAVING records > 1
"""

ORPHANS = statement(
    " UNION ALL ".join(
        f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::TEXT AS orphan_value, count(*) AS records
        {_orphans_sql(table, column, parent)} GROUP BY {column}
        """
        for table, column, parent in (
            *_FOREIGN_KEYS,
            ("silver", "campaign_id", "campaigns"),
        )
    ),
    **_gold_ctes(plans.SILVER, "2024-04-10"),
)

RECONCILIATION_HISTORY = f"""
    SELECT *, if(source_count IS NULL, 'no_source', if({DRIFT_CONDITION}, 'drift', 'ok')) AS status
    FROM ({daily_totals_sql(SOURCE_COUNTS, plans.SILVER)})
"""

DRIFT_CAUSES = statement(
    """
    SELECT registration_date,
           count(*) FILTER (side = 'source') AS source_count,
           count(*) FILTER (cause = 'null') AS null_ids,
           count(*) FILTER (cause = 'repeated') AS repeated_ids,
           count(*) FILTER (cause = 'other date') AS other_date,
           count(*) FILTER (cause = 'not loaded') AS not_loaded,
           count(*) FILTER (cause = 'deleted') AS deleted,
           count(*) FILTER (cause = 'uncounted') AS uncounted,
           count(*) FILTER (side = 'warehouse') AS warehouse_count
    FROM causes GROUP BY ALL
    """,
    silver=plans.SILVER,
    counted=f"""
        SELECT player_id, created_at::DATE AS registration_date,
               row_number() OVER (PARTITION BY player_id, created_at::DATE) AS nth
        FROM ({ACCOUNTS}) WHERE is_internal = false AND created_at IS NOT NULL
    """,
    causes="""
        SELECT c.registration_date, 'source' AS side,
               CASE WHEN c.player_id IS NULL THEN 'null' WHEN nth > 1 THEN 'repeated'
                    WHEN s.player_id IS NULL THEN 'not loaded'
                    WHEN s.registration_date <> c.registration_date THEN 'other date' END AS cause
        FROM counted c LEFT JOIN silver s ON s.player_id = c.player_id
        UNION ALL
        SELECT s.registration_date, 'warehouse',
               CASE WHEN NOT EXISTS (FROM accounts a WHERE a.player_id = s.player_id) THEN 'deleted'
                    WHEN c.nth IS NULL THEN 'uncounted' END
        FROM silver s LEFT JOIN (FROM counted WHERE nth = 1) c USING (player_id, registration_date)
    """,
)

ROW_OUTCOMES = statement(
    """
    SELECT _source_file, count(*) AS total_rows,
           count(*) FILTER (fate = 'no id') AS missing_player_id,
           count(*) FILTER (fate = 'no time') AS missing_created_at,
           count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
           count(*) FILTER (fate = 'internal') AS internal_rows,
           count(*) FILTER (fate = 'kept') AS kept_rows
    FROM fates GROUP BY ALL
    """,
    fates=f"""
        SELECT _source_file,
               CASE WHEN player_id IS NULL THEN 'no id' WHEN created_at IS NULL THEN 'no time'
                    WHEN row_number() OVER (PARTITION BY player_id, created_at IS NULL ORDER BY {plans.DEDUP_ORDER}) > 1
                    THEN 'duplicate' WHEN is_internal THEN 'internal' ELSE 'kept' END AS fate
        FROM ({BRONZE})
    """,
)

_CONFLICTING_COLUMN_EXPRS = (
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in ACCOUNT_SCHEMA.names[1:]
)
CONFLICTING_DUPLICATES = f"""
    SELECT player_id, count(*) AS copies, count(DISTINCT row({", ".join(ACCOUNT_SCHEMA.names)})) AS variants,
           concat_ws(',', {", ".join(_CONFLICTING_COLUMN_EXPRS)}) AS conflicting_columns
    FROM ({BRONZE}) WHERE {plans.IS_VALID} GROUP BY player_id HAVING variants > 1
"""

MISSED_ACCOUNTS = f"""
    SELECT player_id, min(created_at) AS created_at, count(*) AS source_rows
    FROM ({ACCOUNTS})
    WHERE is_internal IS NOT TRUE AND created_at >= '2023-12-31 23:00' AND created_at < '2024-04-10 05:00'
      AND player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM raw_registrations WHERE {plans.IS_VALID})
    GROUP BY player_id
"""

QUARANTINE_OUTCOMES = statement(
    """
    SELECT player_id, quarantined_rows,
           CASE WHEN delivered.at IS NOT NULL THEN 'delivered' WHEN source.at IS NOT NULL THEN 'repairable'
                ELSE 'lost' END AS outcome,
           ifnull(delivered.at, source.at) AS recovered_created_at
    FROM stranded LEFT JOIN delivered USING (player_id) LEFT JOIN source USING (player_id)
    """,
    stranded=f"""
        SELECT player_id, count(*) AS quarantined_rows FROM ({plans.QUARANTINE})
        WHERE quarantine_reason = 'missing_created_at' GROUP BY ALL
    """,
    delivered=f"SELECT player_id, min(created_at) AS at FROM ({BRONZE}) GROUP BY ALL",
    source=f"SELECT player_id, min(created_at) AS at FROM ({ACCOUNTS}) GROUP BY ALL",
)


def silver_from_accounts_sql(accounts: str) -> str:
    bronze = f"SELECT *, NULL::TIMESTAMP AS _ingested_at, 'delivery' AS _source_file FROM ({accounts})"
    return plans.silver_sql(bronze, "2024-04-10 06:00")


SOURCE_CHANGES = statement(
    f"""
    SELECT s.player_id, s.registration_date,
           CASE WHEN c.player_id IS NOT NULL THEN 'changed'
                WHEN s.player_id IN (SELECT player_id FROM accounts) THEN 'excluded' ELSE 'deleted' END AS change_type,
           if(c.player_id IS NULL, NULL, {differing_columns_sql("s", "c")}) AS changed_columns
    FROM silver s LEFT JOIN current_rows c ON c.player_id = s.player_id
    WHERE {differing_columns_sql("s", "c")} IS NOT NULL
    """,
    silver=plans.SILVER,
    current_rows=silver_from_accounts_sql(ACCOUNTS),
)

UNMAPPED_VALUES = statement(
    """
    SELECT field_name, unmapped_value, count(*) AS players, min(created_at)::DATE AS first_date,
           max(created_at)::DATE AS last_date
    FROM unmatched WHERE unmapped_value <> '' GROUP BY ALL
    """,
    kept=plans.SILVER_SOURCE_ROWS,
    unmatched=f"""
        SELECT 'platform' AS field_name, lower(trim(platform, ' ')) AS unmapped_value, created_at
        FROM kept ANTI JOIN ({plans.PLATFORM_ALIASES}) ON spelling = lower(trim(platform, ' '))
        UNION ALL
        SELECT 'country', upper(trim(k.country_code, ' ')), created_at
        FROM kept k ANTI JOIN country_codes c ON upper(trim(k.country_code, ' ')) IN (c.country_code, c.alpha3)
        UNION ALL
        SELECT 'campaign', trim(k.campaign_id, ' '), created_at
        FROM kept k ANTI JOIN campaigns c ON trim(k.campaign_id, ' ') = c.campaign_id
    """,
)

# DuckDB computes edit distance in bytes. All aliases are ASCII, so each non-ASCII character can be replaced by '?'.
ALIAS_SUGGESTIONS = statement(
    """
    SELECT DISTINCT ON (unmapped_value) unmapped_value, players, spelling AS nearest_alias, code AS suggested_code,
           levenshtein(ascii_value, spelling)::INT AS distance
    FROM unmapped LEFT JOIN aliases ON levenshtein(ascii_value, spelling) < least(3, length(ascii_value))
    ORDER BY unmapped_value, distance, spelling
    """,
    aliases=plans.PLATFORM_ALIASES,
    unmapped=f"""
        SELECT *, regexp_replace(unmapped_value, '[^[:ascii:]]', '?', 'g') AS ascii_value
        FROM ({UNMAPPED_VALUES}) WHERE field_name = 'platform'
    """,
)

LOSSES_BY_APP_VERSION = f"""
    SELECT s.app_version, count(*) AS players,
           count(*) FILTER (s.platform_code = 'unknown') AS unknown_platform,
           count(*) FILTER (s.country_code = 'XX') AS unknown_country,
           count(s.campaign_id) - count(c.campaign_id) AS unknown_campaign,
           count(*) - count(k.birth_year) AS missing_birth_year,
           count(k.birth_year) - count(s.birth_year) AS impossible_birth_year
    FROM ({plans.SILVER}) s JOIN ({plans.SILVER_SOURCE_ROWS}) k USING (player_id)
    LEFT JOIN campaigns c ON c.campaign_id = s.campaign_id
    GROUP BY ALL
"""

REVISIONS_BY_AGE = statement(
    """
    SELECT days_after, count(*) AS reports, count(*) FILTER (change <> 0) AS revisions,
           sum(if(change > 0, change, 0))::BIGINT AS accounts_added,
           sum(if(change < 0, -change, 0))::BIGINT AS accounts_removed
    FROM reports GROUP BY ALL
    """,
    reports="""
        SELECT (ingest_date - registration_date)::INT AS days_after,
               registration_count - lag(registration_count) OVER same_day_and_shard AS change
        FROM source_daily_counts
        WINDOW same_day_and_shard AS (PARTITION BY registration_date, shard_id ORDER BY _ingested_at, _source_file)
    """,
)

ID_VARIANTS = f"""
    SELECT lower(trim(player_id, ' ' || chr(9) || chr(160))) AS plain_id, count(*) AS silver_rows,
           min(registered_at) AS first_registered_at, max(registered_at) AS last_registered_at
    FROM ({plans.SILVER}) GROUP BY ALL HAVING silver_rows > 1
"""

OUT_OF_RANGE_TIMESTAMPS = f"""
    SELECT _source_file, if(registered_at < '2024-01-01', 'before_calendar', 'after_load') AS cause,
           count(*) AS players, min(registered_at) AS first_registered_at, max(registered_at) AS last_registered_at
    FROM ({plans.SILVER}) WHERE registered_at NOT BETWEEN '2024-01-01' AND _bronze_ingested_at GROUP BY ALL
"""
