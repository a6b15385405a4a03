"""SQL equivalents of the end-to-end warehouse runs."""

from rollcall.ingest.sql import accounts_between, control_totals_on
from rollcall.plans import sql as plans
from rollcall.quality.sql import check_results_sql
from rollcall.schemas import LOOKUPS
from rollcall.sources.sql import BRONZE, SOURCE_COUNTS, bronze_as_of_sql, statement


def build_run_ctes(
    run: str, run_at: str, bronze_sql: str, counts_sql: str, previous: str | None = None
) -> dict[str, str]:
    """Return the CTEs for one build, including the resulting ``<run>_silver`` and the single-row ``<run>_outcome``."""
    is_fresh = " AND ".join(
        f"EXISTS (FROM {run}_{table} WHERE _ingested_at >= TIMESTAMP '{run_at}' - INTERVAL 48 HOUR)"
        for table in ("bronze", "counts")
    )
    batch_sql = f"FROM {run}_bronze WHERE {is_fresh}"
    checks_sql = check_results_sql(
        run_at[:10], f"FROM {run}_bronze", f"FROM {run}_counts", f"FROM {run}_silver"
    )
    return {
        f"{run}_bronze": bronze_sql,
        f"{run}_counts": counts_sql,
        f"{run}_written": plans.silver_sql(
            (
                plans.incremental_batch_sql(f"{previous}_silver", batch_sql)
                if previous
                else batch_sql
            ),
            run_at,
        ),
        f"{run}_silver": (
            plans.upsert_sql(f"{previous}_silver", f"{run}_written")
            if previous
            else f"FROM {run}_written"
        ),
        f"{run}_outcome": f"""
            SELECT TIMESTAMP '{run_at}' AS run_at, NOT ({is_fresh}) AS is_stale,
                   count(*) FILTER (status = 'error') AS errors, count(*) FILTER (status = 'warn') AS warnings
            FROM ({checks_sql})
        """,
    }


def published_silver_sql(*runs: str) -> str:
    """Return SQL for the silver table of the latest published run. It yields no rows if none was published."""
    outcomes_sql = " UNION ALL ".join(f"FROM {run}_outcome" for run in runs)
    last_published_at = (
        f"(SELECT max(run_at) FROM ({outcomes_sql}) WHERE errors = 0 AND NOT is_stale)"
    )
    return " UNION ALL ".join(
        f"FROM {run}_silver WHERE (SELECT run_at FROM {run}_outcome) = {last_published_at}"
        for run in runs
    )


def _bronze_tables_sql(*batches: tuple[str, str, str]) -> tuple[str, str]:
    """Return SQL for both bronze tables from ``(since, run_at, loaded_at)`` extract batches."""
    account_queries, count_queries = [], []
    for since, run_at, loaded_at in batches:
        lineage_columns = (
            f"TIMESTAMP '{loaded_at}' AS _ingested_at, '{run_at}' AS _source_file"
        )
        account_queries.append(
            f"SELECT *, {lineage_columns} FROM ({accounts_between(since, run_at)})"
        )
        count_queries.append(
            f"SELECT *, 0 AS shard_id, {lineage_columns} FROM ({control_totals_on(run_at[:10])})"
        )
    return " UNION ALL ".join(account_queries), " UNION ALL ".join(count_queries)


_FIRST_BATCH = ("2023-12-31 23:00", "2024-04-03 05:00", "2024-04-03 05:00")
_SECOND_BATCH = ("2024-04-03 04:00", "2024-04-10 05:00", "2024-04-10 05:00")
_INTERRUPTED_BATCH = ("2024-04-03 04:00", "2024-04-10 05:00", "2024-04-10 05:10")
_RETRIED_BATCH = ("2024-04-03 04:00", "2024-04-10 05:10", "2024-04-10 05:10")

AGGREGATE_AFTER_TWO_RUNS = statement(
    plans.aggregate_sql(plans.fact_sql(published_silver_sql("first", "second"))),
    **build_run_ctes("first", "2024-04-03 05:00", *_bronze_tables_sql(_FIRST_BATCH)),
    **build_run_ctes(
        "second",
        "2024-04-10 05:00",
        *_bronze_tables_sql(_FIRST_BATCH, _SECOND_BATCH),
        previous="first",
    ),
)

TABLE_SIZES_AFTER_RETRIES = statement(
    f"""
    SELECT 'bronze_registrations' AS table_name, count(*) AS row_count FROM final_bronze
    UNION ALL SELECT 'bronze_source_counts', count(*) FROM final_counts
    UNION ALL SELECT 'quarantine', if(is_stale,
        (SELECT count(*) FROM ({plans.quarantine_sql("FROM first_bronze", "2024-04-03")})
         WHERE NOT (SELECT is_stale FROM first_outcome)),
        (SELECT count(*) FROM ({plans.quarantine_sql("FROM final_bronze", "2024-04-10")}))) FROM final_outcome
    UNION ALL SELECT 'silver', count(*) FROM final_silver
    UNION ALL SELECT 'fact', count(*) FROM published
    UNION ALL SELECT 'aggregate', count(*) FROM ({plans.aggregate_sql("FROM published")})
    """,
    **build_run_ctes("first", "2024-04-03 05:00", *_bronze_tables_sql(_FIRST_BATCH)),
    **build_run_ctes(
        "retry",
        "2024-04-10 05:10",
        *_bronze_tables_sql(_FIRST_BATCH, _INTERRUPTED_BATCH, _RETRIED_BATCH),
        previous="first",
    ),
    **build_run_ctes(
        "final",
        "2024-04-10 05:20",
        "FROM retry_bronze",
        "FROM retry_counts",
        previous="retry",
    ),
    published=plans.fact_sql(published_silver_sql("first", "final")),
)

CHECK_RESULTS = check_results_sql("2024-04-10", BRONZE, SOURCE_COUNTS, plans.SILVER)


def _full_build_sql(run: str, run_at: str) -> str:
    return statement(
        f"""
        SELECT *, errors = 0 AND NOT is_stale AS published, (SELECT count(*) FROM {run}_silver) AS players,
               (SELECT count(*) FROM ({plans.aggregate_sql(plans.fact_sql(f"FROM {run}_silver"))})) AS cells
        FROM {run}_outcome
        """,
        **build_run_ctes(
            run,
            run_at,
            bronze_as_of_sql(BRONZE, run_at),
            bronze_as_of_sql(SOURCE_COUNTS, run_at),
        ),
    )


PUBLISHING_LOG = statement(
    """
    SELECT run.run_at, run.is_stale, if(run.is_stale, NULL, run.errors) AS failed_checks,
           if(run.is_stale, NULL, run.warnings) AS warned_checks, run.published, seen.run_at AS visible_built_at,
           seen.players AS visible_players, seen.cells AS visible_cells
    FROM builds run ASOF LEFT JOIN (FROM builds WHERE published) seen ON run.run_at >= seen.run_at
    """,
    builds=f"({_full_build_sql('first', '2024-04-03 06:00')}) UNION ALL ({_full_build_sql('second', '2024-04-10 06:00')})",
)


def _stepwise_build_sql(run_at: str) -> str:
    bronze_sql = bronze_as_of_sql(BRONZE, run_at)
    run_date = run_at[:10]
    fact_ancestors = [
        "country_codes",
        "silver",
        "age_bands",
        "dim_age_band",
        "campaigns",
    ]
    other_dimensions = [
        "dim_country",
        "platforms",
        "dim_platform",
        "dim_acquisition_channel",
    ]
    queries_and_ancestors = {
        **{lookup: (f"FROM {lookup}", []) for lookup in LOOKUPS},
        "silver": ("FROM players", ["country_codes"]),
        "quarantine": (plans.quarantine_sql(bronze_sql, run_date), []),
        "dim_date": (plans.dim_date_sql(run_date), []),
        "dim_country": (plans.DIM_COUNTRY, ["country_codes"]),
        "dim_platform": (plans.DIM_PLATFORM, ["platforms"]),
        "dim_age_band": (plans.DIM_AGE_BAND, ["age_bands"]),
        "dim_acquisition_channel": (plans.DIM_ACQUISITION_CHANNEL, ["campaigns"]),
        "fact": ("FROM players", fact_ancestors),
        "aggregate": (
            plans.aggregate_sql(plans.fact_sql("FROM players")),
            ["fact", *fact_ancestors, *other_dimensions],
        ),
        "status": ("SELECT 1", ["fact", *fact_ancestors]),
    }
    return statement(
        f"""
        SELECT TIMESTAMP '{run_at}' AS run_at, name AS table_name,
               CASE WHEN skipped THEN 'skipped' WHEN errors > 0 THEN 'error' WHEN warned THEN 'warn'
                    ELSE 'pass' END AS outcome,
               if(skipped, NULL, size) AS row_count, if(skipped, NULL, errors) AS failed_checks
        FROM judged
        """,
        players=plans.silver_sql(bronze_sql, run_at),
        results=check_results_sql(
            run_date,
            bronze_sql,
            bronze_as_of_sql(SOURCE_COUNTS, run_at),
            "FROM players",
        ),
        built=" UNION ALL ".join(
            f"SELECT '{name}' AS name, {ancestors}::TEXT[] AS ancestors, count(*) AS size FROM ({query})"
            for name, (query, ancestors) in queries_and_ancestors.items()
        ),
        judged="""
            SELECT name, size, bool_or(status = 'error' AND list_contains(ancestors, table_name)) AS skipped,
                   count(*) FILTER (status = 'error' AND table_name = name) AS errors,
                   bool_or(status = 'warn' AND table_name = name) AS warned
            FROM built, results GROUP BY name, size
        """,
    )


STEPWISE_OUTCOMES = " UNION ALL ".join(
    f"({_stepwise_build_sql(f'{day} 06:00')})"
    for day in ("2024-01-10", "2024-04-03", "2024-04-10")
)
