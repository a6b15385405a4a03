"""SQL equivalents of the maintenance job outputs."""

from rollcall.ingest.sql import accounts_between
from rollcall.jobs.sql import build_run_ctes, published_silver_sql
from rollcall.plans import sql as plans
from rollcall.quality.sql import differing_columns_sql, silver_from_accounts_sql
from rollcall.sources.sql import BRONZE, SOURCE_COUNTS, bronze_as_of_sql, statement

_CHANGES = f"""
    SELECT w.player_id,
           CASE WHEN s.player_id IS NULL THEN 'inserted' WHEN s.registration_date <> w.registration_date THEN 'moved'
                WHEN {differing_columns_sql("s", "w")} IS NOT NULL THEN 'updated' ELSE 'unchanged' END AS change_type,
           s.registration_date AS old_registration_date, w.registration_date AS new_registration_date
    FROM written w LEFT JOIN stored s ON s.player_id = w.player_id
"""
MERGE_CHANGES = statement(_CHANGES, **plans.INCREMENTAL_MERGE_CTES)

INCREMENTAL_DRIFT = statement(
    f"""
    SELECT ifnull(m.player_id, r.player_id) AS player_id,
           CASE WHEN r.player_id IS NULL THEN 'only_incremental' WHEN m.player_id IS NULL THEN 'only_full'
                ELSE 'values' END AS difference,
           if(difference = 'values', {differing_columns_sql("m", "r")}, NULL) AS differing_columns
    FROM merged m FULL JOIN rebuilt r ON r.player_id = m.player_id
    WHERE {differing_columns_sql("m", "r")} IS NOT NULL
    """,
    **plans.INCREMENTAL_MERGE_CTES,
    rebuilt=plans.SILVER,
)


def _build_replay_sql(days: range) -> str:
    ctes = {f"silver_{days[0] - 1}": f"FROM ({plans.SILVER}) WHERE false"}
    run_queries = []
    for day in days:
        run_at = f"2024-04-{day:02d} 06:00"
        prev_silver = f"silver_{day - 1}"
        ctes[f"batch_{day}"] = plans.incremental_batch_sql(
            prev_silver, bronze_as_of_sql(BRONZE, run_at)
        )
        ctes[f"written_{day}"] = plans.silver_sql(f"FROM batch_{day}", run_at)
        ctes[f"silver_{day}"] = plans.upsert_sql(prev_silver, f"written_{day}")
        run_queries.append(f"""
            SELECT TIMESTAMP '{run_at}' AS run_at, {plans.lookback_start_sql(prev_silver)} AS lookback_from,
                   (SELECT count(*) FROM batch_{day}) AS batch_rows,
                   (SELECT count(*) FROM written_{day} ANTI JOIN {prev_silver} USING (player_id)) AS inserted,
                   (SELECT count(*) FROM written_{day} SEMI JOIN {prev_silver} USING (player_id)) AS replaced,
                   (SELECT count(*) FROM silver_{day}) AS silver_rows
        """)
    return statement(" UNION ALL ".join(run_queries), **ctes)


REPLAY_LOG = _build_replay_sql(range(3, 11))

BACKFILLED_SILVER = statement(
    f"""
    SELECT * EXCLUDE (_bronze_ingested_at, _source_file, _loaded_at),
           player_id IN (SELECT player_id FROM written) AS backfilled
    FROM ({plans.upsert_sql("stored", "written")})
    """,
    stored=plans.SILVER,
    written=silver_from_accounts_sql(
        accounts_between("2024-04-03 00:00", "2024-04-10 00:00")
    ),
)

REFRESHED_AGGREGATE = statement(
    f"""
    SELECT *, EXISTS (FROM changed WHERE day = registration_date) AS refreshed
    FROM ({plans.aggregate_sql(plans.fact_sql("FROM merged"))})
    """,
    **plans.INCREMENTAL_MERGE_CTES,
    changed=f"""
        SELECT unnest([old_registration_date, new_registration_date]) AS day
        FROM ({_CHANGES}) WHERE change_type <> 'unchanged'
    """,
)

ATTRIBUTE_HISTORY = statement(
    """
    SELECT player_id, (row_number() OVER timeline)::INT AS version, country_code, birth_year, is_internal,
           consent_analytics, _bronze_ingested_at AS valid_from, lead(_bronze_ingested_at) OVER timeline AS valid_to
    FROM changes WINDOW timeline AS (PARTITION BY player_id ORDER BY _bronze_ingested_at)
    """,
    per_load=f"""
        SELECT DISTINCT ON (player_id, _ingested_at) * FROM ({BRONZE}) WHERE {plans.IS_VALID}
        ORDER BY {plans.DEDUP_ORDER}
    """,
    changes=f"""
        SELECT *, row(country_code, birth_year, is_internal, consent_analytics) AS state
        FROM ({plans.standardize_sql("FROM per_load")})
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY player_id ORDER BY _bronze_ingested_at)
    """,
)

ERASURE_LEDGER = statement(
    """
    SELECT table_name, row_date, count(*) AS rows_before,
           count(r.player_id) - count(a.player_id) AS rows_erased, rows_before - rows_erased AS rows_after
    FROM stored r LEFT JOIN (SELECT DISTINCT player_id FROM accounts) a ON a.player_id = r.player_id
    GROUP BY table_name, row_date
    """,
    stored=f"""
        SELECT 'bronze' AS table_name, ingest_date AS row_date, player_id FROM raw_registrations
        UNION ALL SELECT unnest(['silver', 'fact']), registration_date, player_id FROM ({plans.SILVER})
    """,
)

_RETAINED_PLAYER_FILTER = "(player_id IS NULL OR player_id IN (SELECT player_id FROM accounts WHERE player_id IS NOT NULL))"
_FIRST_BUILD = "2024-04-03 06:00"
RELEASE_AFTER_ERASURE = statement(
    """
    SELECT registration_date, players_before, players_erased,
           (SELECT errors = 0 AND NOT is_stale FROM second_outcome) AS republished,
           ifnull(players, 0) AS released_players, ifnull(cells, 0) AS released_cells,
           ifnull(visible, 0)::BIGINT AS released_visible
    FROM erased LEFT JOIN released_fact USING (registration_date) LEFT JOIN released_cells USING (registration_date)
    """,
    **build_run_ctes(
        "first",
        _FIRST_BUILD,
        bronze_as_of_sql(BRONZE, _FIRST_BUILD),
        bronze_as_of_sql(SOURCE_COUNTS, _FIRST_BUILD),
    ),
    **build_run_ctes(
        "second",
        "2024-04-03 07:00",
        f"FROM first_bronze WHERE {_RETAINED_PLAYER_FILTER}",
        "FROM first_counts",
    ),
    released=plans.fact_sql(published_silver_sql("first", "second")),
    erased=f"""
        SELECT registration_date, count(*) AS players_before, count(*) FILTER (NOT stays) AS players_erased
        FROM (SELECT registration_date, {_RETAINED_PLAYER_FILTER} AS stays FROM first_silver) GROUP BY ALL
    """,
    released_fact="SELECT registration_date, count(*) AS players FROM released GROUP BY ALL",
    released_cells=f"""
        SELECT registration_date, count(*) AS cells, sum(registration_count) AS visible
        FROM ({plans.aggregate_sql("FROM released")}) GROUP BY ALL
    """,
)

WITHDRAWAL_CHANGES = statement(
    """
    SELECT ifnull(s.player_id, r.player_id) AS player_id,
           CASE WHEN r.player_id IS NULL THEN 'removed' WHEN s.player_id IS NULL THEN 'restored'
                ELSE 'replaced' END AS outcome,
           s.registration_date AS old_registration_date, r.* EXCLUDE (player_id, _loaded_at)
    FROM stored s FULL JOIN repaired r ON r.player_id = s.player_id
    WHERE s IS DISTINCT FROM r
    """,
    stored=plans.SILVER,
    repaired=plans.silver_sql(
        f"FROM ({BRONZE}) WHERE _ingested_at NOT IN ('2024-04-06 11:00', '2024-04-09 15:00')",
        "2024-04-10 06:00",
    ),
)

BAND_TRANSITIONS = statement(
    "SELECT *, count(*) AS players FROM banded GROUP BY ALL",
    edited="""
        SELECT age_band_label, min_age, if(max_age > 64, 64, max_age) AS max_age
        FROM age_bands WHERE age_band_label <> '65+'
        UNION ALL SELECT '65+', 65, 120
    """,
    banded=f"""
        SELECT strftime(registration_date, '%Y-%m') AS year_month, {plans.age_band_sql("age_bands")} AS old_band,
               {plans.age_band_sql("edited")} AS new_band
        FROM ({plans.SILVER}) s
    """,
)

SAMPLED_BRONZE = f"""
    SELECT * REPLACE (sha256(player_id || 'sample-salt') AS player_id) FROM ({BRONZE}) b
    WHERE starts_with(sha256(b.player_id || 'sample-salt'), '0')
"""
