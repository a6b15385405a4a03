"""SQL definitions of the warehouse tables."""

from rollcall.sources.sql import BRONZE, dates, bronze_as_of_sql, statement

DEDUP_ORDER = """
    created_at, _ingested_at, _source_file, platform NULLS FIRST, country_code NULLS FIRST,
    country_source NULLS FIRST, birth_year NULLS FIRST, campaign_id NULLS FIRST, app_version NULLS FIRST,
    is_internal NULLS FIRST, consent_analytics NULLS FIRST
"""
IS_VALID = "player_id IS NOT NULL AND created_at IS NOT NULL"

# The accepted aliases for each platform code.
PLATFORM_ALIASES = """
    SELECT code, unnest(spellings) AS spelling
    FROM (VALUES ('pc', ['pc', 'windows', 'steam', 'epic']),
                 ('ps5', ['ps5', 'playstation', 'playstation 5']),
                 ('xbox', ['xbox', 'xsx', 'xss', 'xbox series x']),
                 ('switch', ['switch', 'nintendo switch']),
                 ('ios', ['ios', 'iphone', 'ipad']),
                 ('android', ['android'])) AS listed(code, spellings)
"""


def silver_source_rows_sql(bronze: str) -> str:
    return f"""
        SELECT *
        FROM (SELECT DISTINCT ON (player_id) * FROM ({bronze}) WHERE {IS_VALID} ORDER BY player_id, {DEDUP_ORDER})
        WHERE is_internal IS NOT TRUE
    """


def standardize_sql(source: str) -> str:
    return f"""
        SELECT r.player_id,
               r.created_at AS registered_at,
               r.created_at::DATE AS registration_date,
               ifnull(alias.code, 'unknown') AS platform_code,
               ifnull((SELECT first(c.country_code ORDER BY c.country_code <> r.country, c.country_code)
                       FROM country_codes c WHERE r.country IN (c.country_code, c.alpha3)), 'XX') AS country_code,
               lower(ifnull(r.country_source, 'unknown')) AS country_source,
               if(r.birth_year < 1900 OR r.birth_year > year(r.created_at), NULL, r.birth_year) AS birth_year,
               if(r.campaign = '', NULL, r.campaign) AS campaign_id,
               r.app_version,
               r.is_internal IS TRUE AS is_internal,
               r.consent_analytics,
               r._ingested_at AS _bronze_ingested_at,
               r._source_file
        FROM (SELECT *, upper(trim(country_code, ' ')) AS country, trim(campaign_id, ' ') AS campaign FROM ({source})) r
        LEFT JOIN ({PLATFORM_ALIASES}) alias ON alias.spelling = lower(trim(r.platform, ' '))
    """


def silver_sql(bronze: str, run_at: str) -> str:
    return f"SELECT *, TIMESTAMP '{run_at}' AS _loaded_at FROM ({standardize_sql(silver_source_rows_sql(bronze))})"


def lookback_start_sql(silver: str) -> str:
    return f"(SELECT max(_bronze_ingested_at) - INTERVAL 72 HOUR FROM {silver})"


def incremental_batch_sql(silver: str, bronze: str) -> str:
    return f"SELECT * FROM ({bronze}) WHERE (_ingested_at < {lookback_start_sql(silver)}) IS NOT TRUE"


def upsert_sql(target: str, updates: str, key: str = "player_id") -> str:
    return f"SELECT * FROM {updates} UNION ALL SELECT * FROM {target} ANTI JOIN {updates} USING ({key})"


def age_band_sql(age_bands: str) -> str:
    return f"""
        ifnull((SELECT min(b.age_band_label) FROM {age_bands} b
                WHERE b.age_band_label <> 'Unknown'
                  AND year(s.registration_date) - s.birth_year BETWEEN b.min_age AND b.max_age), 'Unknown')
    """


def fact_sql(silver: str) -> str:
    return f"""
        SELECT sha256(s.player_id || 'fixture-salt') AS player_key,
               strftime(s.registration_date, '%Y%m%d')::INT AS date_key,
               md5(s.platform_code) AS platform_key,
               md5(s.country_code) AS country_key,
               md5({age_band_sql("age_bands")}) AS age_band_key,
               md5(ifnull(c.campaign_id, if(s.campaign_id IS NULL, '__organic__', '__unknown__'))) AS channel_key,
               s.registration_date,
               s.consent_analytics
        FROM ({silver}) s LEFT JOIN campaigns c ON c.campaign_id = s.campaign_id
    """


def dim_date_sql(today: str) -> str:
    return f"""
        SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS date_day
        FROM ({dates("2024-01-01", "2026-01-01")}) WHERE day <= DATE '{today}' + 365
    """


DIM_COUNTRY = (
    "SELECT md5(country_code) AS country_key, * EXCLUDE (alpha3) FROM country_codes"
)
DIM_PLATFORM = "SELECT md5(platform_code) AS platform_key, * FROM platforms"
DIM_AGE_BAND = "SELECT md5(age_band_label) AS age_band_key, * FROM age_bands"
DIM_ACQUISITION_CHANNEL = statement(
    f"SELECT md5(campaign_id) AS channel_key, * FROM ({upsert_sql('campaigns', 'catch_all', 'campaign_id')})",
    catch_all="""
        FROM (VALUES ('__organic__', 'Organic', 'None'), ('__unknown__', 'Unknown', 'Unknown'))
        AS members(campaign_id, channel, partner)
    """,
)


def details_sql(fact: str) -> str:
    return f"""
        SELECT player_key, registration_date, country_code, country_name, region, platform_code, platform_name,
               platform_family, age_band_label, sort_order AS age_band_sort, is_minor, campaign_id, channel,
               partner, consent_analytics
        FROM ({fact})
        JOIN ({DIM_COUNTRY}) USING (country_key)
        JOIN ({DIM_PLATFORM}) USING (platform_key)
        JOIN ({DIM_AGE_BAND}) USING (age_band_key)
        JOIN ({DIM_ACQUISITION_CHANNEL}) USING (channel_key)
    """


def aggregate_sql(fact: str) -> str:
    return f"""
        SELECT registration_date, region, country_name, platform_family, platform_name, age_band_label,
               age_band_sort, channel, if(count(*) < 10, NULL, count(*)) AS registration_count,
               count(*) < 10 AS is_suppressed
        FROM ({details_sql(fact)})
        GROUP BY ALL
    """


def quarantine_sql(bronze: str, today: str) -> str:
    return f"""
        SELECT if(player_id IS NULL, 'missing_player_id', 'missing_created_at') AS quarantine_reason, *
        FROM ({bronze})
        WHERE NOT ({IS_VALID}) AND _ingested_at::DATE >= DATE '{today}' - 30
    """


SILVER_SOURCE_ROWS = silver_source_rows_sql(BRONZE)
SILVER = silver_sql(BRONZE, "2024-04-10 06:00")
QUARANTINE = quarantine_sql(BRONZE, "2024-04-10")
FACT = fact_sql(SILVER)
DETAILS = details_sql(FACT)
AGGREGATE = aggregate_sql(FACT)
STATUS = f"""
    SELECT max(registration_date) AS data_as_of_date, max(registered_at) AS latest_registration_at,
           count(*) AS total_players, TIMESTAMP '2024-04-10 06:00' AS built_at
    FROM ({SILVER})
"""

# The initial silver load, the incremental batch upserted a week later, and the merged result.
INCREMENTAL_MERGE_CTES = {
    "stored": silver_sql(
        bronze_as_of_sql(BRONZE, "2024-04-03 06:00"), "2024-04-03 06:00"
    ),
    "written": silver_sql(
        incremental_batch_sql("stored", bronze_as_of_sql(BRONZE, "2024-04-10 06:00")),
        "2024-04-10 06:00",
    ),
    "merged": upsert_sql("stored", "written"),
}
MERGED_SILVER = statement("SELECT * FROM merged", **INCREMENTAL_MERGE_CTES)
