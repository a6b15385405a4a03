"""Profile bronze in a single scan using fixed-size sketches. Only the sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from rollcall.functions.cleaning import is_internal, is_valid, platform_code
from rollcall.functions.dates import (
    MICROS_PER_SECOND,
    floor_divide,
    micros_between,
    year_month,
)
from rollcall.settings import DEFAULTS, Settings

# 2**14 registers give a standard error of 0.8% in about 8 kB.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
LAG_PERCENTILES = (50, 95, 99)
# Merge table-wide sketches in two stages so that no single task receives every partial sketch.
SKETCH_MERGERS = 512


def sketch_players(bronze: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count valid external ``records`` and build a mergeable HLL ``sketch`` of IDs per ingest date and platform."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("player_id"), HLL_PRECISION)
    return (
        bronze.filter(is_valid() & ~is_internal())
        .groupBy(
            "ingest_date",
            platform_code("platform", settings.platform_by_spelling).alias(
                "platform_code"
            ),
        )
        .agg(count("*").alias("records"), sketch.alias("sketch"))
    )


def estimate_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct players per platform by day, by month and over ``all`` time from the daily sketches."""
    periods = array(
        col("ingest_date").cast("string"), year_month("ingest_date"), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period", "platform_code")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("players"),
        )
    )


def estimate_ingest_lag(bronze: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of ingestion lag per ingest date, in whole seconds."""
    lag_seconds = floor_divide(
        micros_between("created_at", "_ingested_at"), MICROS_PER_SECOND
    )
    quantiles = percentile_approx(
        "lag", [percentile / 100 for percentile in LAG_PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        bronze.filter(col("created_at").isNotNull())
        .select("ingest_date", lag_seconds.alias("lag"))
        .groupBy("ingest_date")
        .agg(
            count("*").alias("records"),
            *(
                quantiles[i].alias(f"lag_p{percentile}")
                for i, percentile in enumerate(LAG_PERCENTILES)
            ),
            F.max("lag").alias("max_lag"),
        )
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return every non-null value in at least ``min_share`` of the rows, and none below half that share.

    The sketch's relative error is at most 3.5 divided by the number of tracked items, here under a tenth of
    ``min_share``. A threshold halfway between the two bounds therefore satisfies both guarantees.
    """
    k = lit(math.ceil(2 / min_share))
    max_tracked = lit(math.ceil(40 / min_share))
    sketches = (
        call_function("approx_top_k_accumulate", col(name), max_tracked).alias(name)
        for name in columns
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_k = call_function("approx_top_k_estimate", merged_sketch, k)
    threshold = 0.75 * min_share * col("total_rows")
    return (
        df.withColumn("merger", spark_partition_id() % SKETCH_MERGERS)
        .groupBy("merger")
        .agg(count("*").alias("total_rows"), *sketches)
        .unpivot("total_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("total_rows").alias("total_rows"), top_k.alias("top"))
        .select(
            "total_rows",
            "column_name",
            inline("top").alias("frequent_value", "records"),
        )
        .filter(col("frequent_value").isNotNull() & (col("records") >= threshold))
        .drop("total_rows")
    )
