"""Market segments: clusters of countries whose players use similar platforms."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollcall.functions.cleaning import UNKNOWN_PLATFORM
from rollcall.plans.silver import UNKNOWN_COUNTRY
from rollcall.reports.demographics import compute_platform_shares
from rollcall.settings import DEFAULTS, Settings


def segment_countries(
    silver_df: DataFrame, num_segments: int = 4, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run k-means on platform shares and return each country's ``segment`` and ``distance`` to its centroid.

    Countries are weighted equally. Segments are numbered in order of their first country code, and there are fewer
    than ``num_segments`` only if there are fewer distinct profiles. Spark aggregates to one row per country, and those
    few rows are clustered in a single task. Each country seeds one run, and the run with the lowest inertia is kept.
    """
    share_columns = [f"{code}_share" for code in settings.platform_aliases]

    def run_kmeans(
        points: np.ndarray, seed_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        centroids, labels = points[[seed_index]], None
        while True:
            distances = np.linalg.norm(points[:, None] - centroids, axis=2)
            new_labels = pd.factorize(distances.argmin(axis=1))[0]
            min_distances = distances.min(axis=1)
            if new_labels.max() + 1 < num_segments and not np.allclose(
                min_distances, 0, atol=1e-12
            ):
                centroids = np.vstack([centroids, points[min_distances.argmax()]])
            elif np.array_equal(new_labels, labels):
                return labels, min_distances
            else:
                labels = new_labels
                centroids = np.array(
                    [
                        points[labels == segment].mean(axis=0)
                        for segment in range(labels.max() + 1)
                    ]
                )

    def cluster_countries(countries_pdf: pd.DataFrame) -> pd.DataFrame:
        countries_pdf = countries_pdf.sort_values("country_code")
        points = countries_pdf[share_columns].to_numpy()
        runs = (run_kmeans(points, seed_index) for seed_index in range(len(points)))
        labels, distances = min(runs, key=lambda run: np.square(run[1]).sum())
        return countries_pdf[["country_code", "players"]].assign(
            segment=labels + 1, distance=distances
        )

    known_df = silver_df.where(
        (col("country_code") != UNKNOWN_COUNTRY)
        & (col("platform_code") != UNKNOWN_PLATFORM)
    )
    profiles_df = compute_platform_shares(known_df, settings).withColumnRenamed(
        "registrations", "players"
    )
    schema = "country_code string, players bigint, segment int, distance double"
    return profiles_df.groupBy().applyInPandas(cluster_countries, schema)
