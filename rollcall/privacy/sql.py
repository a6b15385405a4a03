"""SQL versions of the disclosure control queries. Methods that iterate to convergence are tested by brute force."""

from rollcall.plans.sql import DETAILS, FACT, aggregate_sql
from rollcall.sources.sql import statement

_ATTRIBUTES = ("country_code", "platform_code", "age_band_label", "channel")
_CELL_KEY = ", ".join(("registration_date", *_ATTRIBUTES))

CELL_COUNTS = f"SELECT {_CELL_KEY}, count(*) AS players FROM ({DETAILS}) GROUP BY ALL"

CONSENTED_AGGREGATE = aggregate_sql(f"FROM ({FACT}) WHERE consent_analytics IS TRUE")

LOSS_BY_THRESHOLD = statement(
    """
    SELECT grain, min_cell_size, count(size) AS cells, ifnull(sum(size), 0)::BIGINT AS players,
           count(*) FILTER (size < min_cell_size) AS hidden_cells,
           ifnull(sum(size) FILTER (size < min_cell_size), 0)::BIGINT AS hidden_players
    FROM grains CROSS JOIN unnest([5, 10, 20, 50]) AS thresholds(min_cell_size) LEFT JOIN sizes USING (grain)
    GROUP BY ALL
    """,
    grains="SELECT unnest(['day', 'week', 'month']) AS grain",
    sizes=f"""
        SELECT grain, count(*) AS size FROM ({DETAILS}) CROSS JOIN grains
        GROUP BY grain, date_trunc(grain, registration_date), {", ".join(_ATTRIBUTES)}
    """,
)

EXPOSED_CELLS = statement(
    " UNION ALL ".join(f"""(
        SELECT {_CELL_KEY}, '{attribute}' AS exposed_along, (sum(players) OVER {attribute}_line)::BIGINT AS line_total,
               players AS recovered_count
        FROM cells WINDOW {attribute}_line AS (PARTITION BY {_CELL_KEY.replace(", " + attribute, "")})
        QUALIFY players < 10 AND count_if(players < 10) OVER {attribute}_line = 1 AND line_total > players
        )""" for attribute in _ATTRIBUTES),
    cells=CELL_COUNTS,
)

ANONYMITY_PROFILE = f"""
    SELECT class_size, count(*) AS classes, class_size * classes AS players,
           sum(players) OVER (ORDER BY class_size) / sum(players) OVER () AS cumulative_share
    FROM (SELECT count(*) AS class_size FROM ({FACT})
          GROUP BY date_key, platform_key, country_key, age_band_key, channel_key)
    GROUP BY class_size
"""


def _generalization_sql() -> str:
    published_cols = (
        "region, country_code, platform_family, platform_code, age_band_label, channel"
    )
    base_query = f"SELECT registration_date, 0 AS level, {published_cols}, count(*) AS players FROM ({DETAILS}) GROUP BY ALL"
    ctes = {"level_0": base_query}
    generalization_order = (
        "channel",
        "platform_code",
        "country_code",
        "age_band_label",
        "platform_family",
        "region",
    )
    for level, attribute in enumerate(generalization_order, start=1):
        ctes[f"level_{level}"] = f"""
            SELECT * REPLACE ({level} AS level, NULL::TEXT AS {attribute}, sum(players)::BIGINT AS players)
            FROM level_{level - 1} WHERE players < 10 GROUP BY ALL
        """
    return statement(
        f"""
        SELECT * EXCLUDE (players), if(players < 10, NULL, players) AS registration_count, players < 10 AS is_suppressed
        FROM ({" UNION ALL ".join(f"FROM {name}" for name in ctes)}) WHERE players >= 10 OR level = 6
        """,
        **ctes,
    )


GENERALIZED_CELLS = _generalization_sql()


def _proportional_fitting_sql(sweeps: int) -> str:
    ctes = {
        "step_0": f"SELECT *, 1::DOUBLE AS estimate FROM ({CELL_COUNTS}) WHERE players < 10"
    }
    for step, attribute in enumerate(_ATTRIBUTES * sweeps):
        marginal_window = f"OVER (PARTITION BY registration_date, {attribute})"
        scaled_estimate = f"estimate * (sum(players) {marginal_window} / sum(estimate) {marginal_window})"
        ctes[f"step_{step + 1}"] = (
            f"SELECT * REPLACE ({scaled_estimate} AS estimate) FROM step_{step}"
        )
    return statement(f"SELECT * EXCLUDE (players) FROM step_{len(ctes) - 1}", **ctes)


SUPPRESSED_CELL_ESTIMATES = _proportional_fitting_sql(sweeps=10)
