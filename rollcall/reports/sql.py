"""SQL equivalents of the reports."""

from rollcall.plans.sql import DETAILS, DIM_ACQUISITION_CHANNEL, SILVER
from rollcall.sources.sql import dates, statement

_WEEK = "date_trunc('week', registration_date)::DATE"
_MONTH = "strftime(registration_date, '%Y-%m')"
_REPORTING_DAYS = dates("2024-01-01", "2024-04-09")

PLATFORM_TREND = statement(
    """
    SELECT *, avg(registrations) OVER (timeline ROWS 6 PRECEDING) AS average_7d,
           (sum(registrations) OVER timeline)::BIGINT AS running_total,
           registrations - lag(registrations, 7) OVER timeline AS weekly_change
    FROM series WINDOW timeline AS (PARTITION BY platform_code ORDER BY registration_date)
    """,
    series=f"""
        SELECT day AS registration_date, p.platform_code, count(player_key) AS registrations
        FROM platforms p CROSS JOIN ({_REPORTING_DAYS})
        LEFT JOIN ({DETAILS}) d ON d.platform_code = p.platform_code AND d.registration_date = day
        GROUP BY ALL
    """,
)

WEEKLY_GROWTH = statement(
    """
    SELECT *,
           (registrations - lag(registrations) OVER timeline) / nullif(lag(registrations) OVER timeline, 0) AS growth,
           registrations / nullif(sum(registrations) OVER (PARTITION BY week_start, region), 0) AS region_share
    FROM series WINDOW timeline AS (PARTITION BY region, channel ORDER BY week_start)
    """,
    players=f"FROM ({DETAILS}) WHERE registration_date BETWEEN '2024-01-01' AND '2024-04-07'",
    series=f"""
        SELECT day AS week_start, pair.region, pair.channel, count(player_key) AS registrations
        FROM (SELECT DISTINCT region, channel FROM players) pair CROSS JOIN ({dates("2024-01-01", "2024-04-01", 7)})
        LEFT JOIN players p
          ON {_WEEK} = day AND p.region IS NOT DISTINCT FROM pair.region AND p.channel IS NOT DISTINCT FROM pair.channel
        GROUP BY ALL
    """,
)

CALENDAR_SUMMARY = statement(
    """
    SELECT year(day)::INT AS year, quarter(day)::INT AS quarter, strftime(day, '%Y-%m') AS year_month,
           count(*) AS days, sum(players)::BIGINT AS registrations,
           avg(players) FILTER (isodow(day) < 6) AS weekday_average,
           avg(players) FILTER (isodow(day) >= 6) AS weekend_average
    FROM daily GROUP BY ALL
    """,
    daily=f"""
        SELECT day, count(player_id) AS players
        FROM ({_REPORTING_DAYS}) LEFT JOIN ({SILVER}) ON registration_date = day GROUP BY day
    """,
)

HOUR_OF_WEEK_COUNTS = statement(
    """
    SELECT r.region, day_of_week::INT AS day_of_week, hour_utc::INT AS hour_utc, count(registered_at) AS registrations,
           count(registered_at) / any_value(total) AS share
    FROM (SELECT region, count(*) AS total FROM players GROUP BY region) r
    CROSS JOIN range(1, 8) AS weekdays(day_of_week) CROSS JOIN range(24) AS hours(hour_utc)
    LEFT JOIN players p
      ON p.region IS NOT DISTINCT FROM r.region
     AND isodow(registered_at) = day_of_week AND hour(registered_at) = hour_utc
    GROUP BY ALL
    """,
    players=f"SELECT region, registered_at FROM ({SILVER}) LEFT JOIN country_codes USING (country_code)",
)

ANOMALOUS_DAYS = statement(
    """
    SELECT registration_date, platform_code, registrations, baseline, median(abs(earlier - baseline)) AS spread,
           (registrations - baseline) / greatest(1, 1.4826::DOUBLE * spread) AS score, abs(score) > 3.5 AS is_anomaly
    FROM history GROUP BY registration_date, platform_code, registrations, baseline
    """,
    players=f"FROM ({SILVER}) WHERE registration_date BETWEEN '2024-01-01' AND '2024-04-09'",
    series=f"""
        SELECT day, used.platform_code, count(player_id) AS players
        FROM (SELECT DISTINCT platform_code FROM players) used CROSS JOIN ({_REPORTING_DAYS})
        LEFT JOIN players p ON p.platform_code = used.platform_code AND registration_date = day
        GROUP BY ALL
    """,
    history="""
        SELECT today.day AS registration_date, platform_code, today.players AS registrations, past.players AS earlier,
               median(past.players) OVER (PARTITION BY platform_code, today.day) AS baseline
        FROM series today JOIN series past USING (platform_code)
        WHERE today.day >= '2024-01-15' AND today.day - past.day BETWEEN 1 AND 14
    """,
)

CAMPAIGN_SCORECARD = statement(
    f"""
    SELECT campaign_id, c.channel, c.partner, count(player_key) AS registrations,
           count(DISTINCT country_code) AS countries, min(registration_date) AS first_date,
           max(registration_date) AS last_date,
           first(registration_date ORDER BY that_day DESC, registration_date) AS peak_date,
           count(*) FILTER (is_minor) / nullif(count(player_key), 0) AS minor_share,
           count(*) FILTER (consent_analytics) / nullif(count(player_key), 0) AS consent_share
    FROM ({DIM_ACQUISITION_CHANNEL}) c LEFT JOIN players USING (campaign_id)
    GROUP BY ALL
    """,
    players=f"SELECT *, count(*) OVER (PARTITION BY campaign_id, registration_date) AS that_day FROM ({DETAILS})",
)

WEEKLY_TOP_CAMPAIGNS = statement(
    """
    SELECT week_start, region, (row_number() OVER (field ORDER BY registrations DESC, campaign_id))::INT AS place,
           campaign_id, registrations, registrations / sum(registrations) OVER field AS share
    FROM counts WINDOW field AS (PARTITION BY week_start, region) QUALIFY place <= 3
    """,
    counts=f"""
        SELECT {_WEEK} AS week_start, region, campaign_id, count(*) AS registrations FROM ({DETAILS})
        WHERE campaign_id NOT IN ('__organic__', '__unknown__') GROUP BY ALL
    """,
)

MONTHLY_CUBE = f"""
    SELECT {_MONTH} AS year_month, grouping(region, platform_family, age_band_label, channel)::INT AS rolled_up,
           region, platform_family, age_band_label, channel,
           if(count(*) < 10, NULL, count(*)) AS registration_count, count(*) < 10 AS is_suppressed
    FROM ({DETAILS}) GROUP BY year_month, CUBE (region, platform_family, age_band_label, channel)
"""

_SHARES = (
    f"count(*) FILTER (platform_code = '{code}') / count(*) AS {code}_share"
    for code in ("pc", "ps5", "xbox", "switch", "ios", "android", "unknown")
)
PLATFORM_SHARES = f"SELECT country_code, count(*) AS registrations, {', '.join(_SHARES)} FROM ({SILVER}) GROUP BY ALL"

MINORS_AND_CONSENT = f"""
    SELECT {_MONTH} AS year_month, country_code, count(*) AS players, count(*) FILTER (is_minor) AS minors,
           count(*) FILTER (age_band_label = 'Unknown') AS age_unknown,
           count(*) FILTER (consent_analytics IS TRUE) AS consented,
           count(*) FILTER (consent_analytics IS FALSE) AS declined,
           count(*) FILTER (consent_analytics IS NULL) AS not_asked,
           count(*) FILTER (is_minor AND consent_analytics IS NOT TRUE) AS minors_without_consent
    FROM ({DETAILS}) GROUP BY ALL
"""

AGE_QUARTILES = f"""
    SELECT country_code, platform_code, count(*) AS players, count(age) AS with_age,
           sum(age) / nullif(count(age), 0) AS mean_age, quantile_disc(age, 0.25) AS age_p25,
           quantile_disc(age, 0.5) AS age_p50, quantile_disc(age, 0.75) AS age_p75
    FROM (SELECT *, (year(registered_at) - birth_year)::INT AS age FROM ({SILVER})) GROUP BY ALL
"""


def _mix_shift_sql(attribute: str) -> str:
    return f"""
        SELECT day AS week_start, '{attribute}' AS attribute, players, previous_players,
               sum(abs(current / nullif(players, 0) - previous / nullif(previous_players, 0))) / 2 AS distance
        FROM (
            SELECT day, count(*) FILTER (registration_date >= day) AS current,
                   count(*) FILTER (registration_date < day) AS previous,
                   (sum(current) OVER (PARTITION BY day))::BIGINT AS players,
                   (sum(previous) OVER (PARTITION BY day))::BIGINT AS previous_players
            FROM ({dates("2024-01-08", "2024-04-01", 7)}) LEFT JOIN details ON registration_date - day BETWEEN -7 AND 6
            GROUP BY day, {attribute}
        ) GROUP BY ALL
    """


MIX_SHIFT = statement(
    " UNION ALL ".join(
        map(
            _mix_shift_sql,
            ("country_code", "platform_code", "age_band_label", "channel"),
        )
    ),
    details=DETAILS,
)

VERSION_ADOPTION = statement(
    """
    SELECT * EXCLUDE (numbers),
           registrations / sum(registrations) OVER (PARTITION BY registration_date, platform_code) AS share,
           (numbers = max(numbers) OVER (PARTITION BY platform_code ORDER BY registration_date)) IS TRUE AS is_newest
    FROM counts
    """,
    counts=f"""
        SELECT registration_date, platform_code, app_version, count(*) AS registrations,
               if(regexp_full_match(app_version, '([0-9]{{1,9}}[.]){{2}}[0-9]{{1,9}}'),
                  TRY_CAST(split(app_version, '.') AS INT[]), NULL) AS numbers
        FROM ({SILVER}) GROUP BY registration_date, platform_code, app_version
    """,
)
