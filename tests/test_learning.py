"""Test model quality on held-out players and behaviour with insufficient training data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rollcall.learning import queries
from rollcall.learning.classifiers import predict_age_bands, predict_consent
from rollcall.learning.forecast import forecast_by_platform
from rollcall.learning.segments import segment_countries
from rollcall.operators.frames import create_literal_df
from rollcall.plans.sql import DETAILS, SILVER
from rollcall.settings import PLATFORM_ALIASES
from tests.support.compare import collect_sorted_rows, values

EARLY, LATE = date(2024, 1, 1), date(2024, 6, 1)


def players(spark, *rows):
    schema = (
        "player_key string, registration_date date, platform_code string, age_band_label string, "
        "consent_analytics boolean"
    )
    return create_literal_df(spark, rows, schema).withColumns(
        {"country_code": lit("AA"), "channel": lit(None)}
    )


def test_forecast_outperforms_training_mean_baseline(large_snapshot):
    training_means = dict(large_snapshot.sql(f"""
            SELECT platform_code, count(*) / 86 FROM ({SILVER})
            WHERE registration_date BETWEEN '2024-01-01' AND '2024-03-26' GROUP BY ALL
        """))
    actual_counts = dict(
        large_snapshot.sql(
            f"SELECT (platform_code, registration_date), count(*) FROM ({SILVER}) GROUP BY 1"
        )
    )
    rows = collect_sorted_rows(large_snapshot.run(queries.forecast_registrations))
    platform_dates = [
        (code, date(2024, 3, 27) + timedelta(days=offset))
        for code in sorted(training_means)
        for offset in range(14)
    ]

    assert [row[:3] for row in rows] == [
        (*key, actual_counts.get(key, 0)) for key in platform_dates
    ]
    total_abs_error = sum(abs(count - forecast) for _, _, count, forecast in rows)
    assert total_abs_error <= 0.8 * sum(
        abs(count - training_means[code]) for code, _, count, _ in rows
    )


def test_forecast_learns_weekly_seasonality_despite_outlier_and_ignores_future_data(
    spark,
):
    def get_daily_count(day):
        return 500 if day in (33, 45) else 30 if day % 7 >= 5 else 10

    rows = [
        ("pc", EARLY + timedelta(days=day))
        for day in range(49)
        for _ in range(get_daily_count(day))
    ]
    rows += [("ios", EARLY), ("xbox", EARLY + timedelta(days=43))]
    signups_df = create_literal_df(
        spark, rows, "platform_code string, registration_date date"
    )
    forecast = collect_sorted_rows(
        forecast_by_platform(
            signups_df, EARLY, EARLY + timedelta(days=41), horizon_days=7
        )
    )
    assert [row[-1] for row in forecast] == pytest.approx([0] * 7 + [10] * 5 + [30] * 2)


def test_age_band_predictions_outperform_majority_class_baseline(large_snapshot):
    is_training = "registration_date < '2024-03-13' AND age_band_label <> 'Unknown'"
    ((majority_band,),) = large_snapshot.sql(
        f"SELECT mode(age_band_label) FROM ({DETAILS}) WHERE {is_training}"
    )
    held_out_rows = large_snapshot.sql(
        f"SELECT player_key, age_band_label FROM ({DETAILS}) WHERE NOT ({is_training})"
    )
    rows = collect_sorted_rows(large_snapshot.run(queries.impute_age_band))

    assert [row[:2] for row in rows] == sorted(held_out_rows)
    assert {row[2] for row in rows}.isdisjoint({None, "Unknown"})
    accuracy_gains = [
        (band == predicted) - (band == majority_band)
        for _, band, predicted in rows
        if band != "Unknown"
    ]
    assert np.mean(accuracy_gains) >= 0.08


def test_consent_probabilities_outperform_base_rate_and_are_calibrated(large_snapshot):
    rows = collect_sorted_rows(large_snapshot.run(queries.consent_propensity))
    expected = large_snapshot.sql(f"""
        SELECT player_key, consent_analytics, registration_date < '2024-03-13' AND consent_analytics IS NOT NULL
        FROM ({DETAILS})
    """)
    assert [row[:3] for row in rows] == sorted(expected)

    base_rate = np.mean([consent for _, consent, is_training, _ in rows if is_training])
    labels, probabilities = np.array(
        [(row[1], row[3]) for row in rows if not row[2] and row[1] is not None]
    ).T

    def log_loss(probability):
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    assert log_loss(probabilities) <= 0.93 * log_loss(base_rate)
    assert abs(probabilities.mean() - labels.mean()) <= 0.03


def test_classifiers_handle_unseen_and_null_categories(spark):
    training_rows = [("t", EARLY, "ios", "Minor", False)] * 20 + [
        ("t", EARLY, "pc", "Adult", True)
    ] * 30
    players_df = players(
        spark,
        *training_rows,
        *((str(code), LATE, code, "Unknown", None) for code in ("ios", "new", None)),
    )
    assert collect_sorted_rows(
        predict_age_bands(players_df, LATE), "player_key", "predicted_band"
    ) == [
        ("None", "Adult"),
        ("ios", "Minor"),
        ("new", "Adult"),
    ]
    probabilities = dict(
        collect_sorted_rows(
            predict_consent(players_df, LATE), "player_key", "probability"
        )
    )
    assert 0 < probabilities["ios"] < probabilities["new"] == probabilities["None"] < 1


def test_classifiers_handle_single_class_and_empty_training_sets(spark):
    players_df = players(
        spark, ("t", EARLY, "pc", "Adult", False), ("new", LATE, "pc", "Minor", True)
    )
    assert values(predict_age_bands(players_df, LATE), "predicted_band") == ["Adult"]
    assert values(predict_age_bands(players_df, EARLY), "predicted_band") == [
        None,
        None,
    ]
    assert all(
        0 < probability < 0.5
        for probability in values(predict_consent(players_df, LATE), "probability")
    )
    assert values(predict_consent(players_df, EARLY), "probability") == [0.5, 0.5]


def test_segments_are_compact_and_assign_each_country_to_nearest_centroid(
    large_snapshot,
):
    share_exprs = ", ".join(
        f"avg((platform_code = '{code}')::INT)" for code in PLATFORM_ALIASES
    )
    profiles = large_snapshot.sql(f"""
        SELECT country_code, count(*), [{share_exprs}] FROM ({SILVER})
        WHERE country_code <> 'XX' AND platform_code <> 'unknown' GROUP BY 1 ORDER BY 1
    """)
    rows = collect_sorted_rows(large_snapshot.run(queries.country_segments))
    assert [row[:2] for row in rows] == [profile[:2] for profile in profiles]

    points = np.array([profile[2] for profile in profiles])
    segment_ids = np.array([row[2] for row in rows])
    assert list(dict.fromkeys(segment_ids)) == [1, 2, 3, 4]
    centroids = np.array(
        [points[segment_ids == segment_id].mean(axis=0) for segment_id in (1, 2, 3, 4)]
    )
    centroid_distances = np.linalg.norm(points - centroids[segment_ids - 1], axis=1)
    assert [row[3] for row in rows] == pytest.approx(centroid_distances)
    assert np.linalg.norm(points[:, None] - centroids, axis=2).min(
        axis=1
    ) == pytest.approx(centroid_distances)
    assert (
        np.square(centroid_distances).sum()
        <= 0.5 * np.square(points - points.mean(axis=0)).sum()
    )


def test_segment_count_does_not_exceed_distinct_profile_count(spark):
    platforms_by_country = {
        "AA": ["ios"],
        "BB": ["pc", "ios", "ps5"],
        "CC": ["ios"] * 2,
        "DD": ["pc", "ios", "ps5"] * 3,
        "XX": ["pc"],
    }
    rows = [
        (country, platform)
        for country, platforms in platforms_by_country.items()
        for platform in platforms
    ]
    silver_df = create_literal_df(
        spark, rows, "country_code string, platform_code string"
    )
    assert dict(
        collect_sorted_rows(segment_countries(silver_df), "country_code", "segment")
    ) == {"AA": 1, "BB": 2, "CC": 1, "DD": 2}
    assert collect_sorted_rows(segment_countries(silver_df.limit(0))) == []
