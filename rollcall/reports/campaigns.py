"""Marketing campaign performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    min_by,
    row_number,
    struct,
)

from rollcall.functions.compare import share_of_group
from rollcall.functions.dates import week_start
from rollcall.plans.dimensions import ORGANIC_CAMPAIGN, UNKNOWN_CAMPAIGN


def build_campaign_scorecard(
    details: DataFrame, dim_acquisition_channel: DataFrame
) -> DataFrame:
    """Summarize each campaign's registrations, reach, active period, peak day and audience, even with no players."""
    date_col = "registration_date"
    counts = details.groupBy("campaign_id", date_col, "country_code").agg(
        count("*").alias("players"),
        count_if("is_minor").alias("minors"),
        count_if("consent_analytics").alias("consenting"),
    )
    with_day_totals = counts.repartition("campaign_id").withColumn(
        "day_total", F.sum("players").over(Window.partitionBy("campaign_id", date_col))
    )
    metrics = with_day_totals.groupBy("campaign_id").agg(
        F.sum("players").alias("registrations"),
        count_distinct("country_code").alias("countries"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        min_by(date_col, struct(-col("day_total"), date_col)).alias("peak_date"),
        (F.sum("minors") / F.sum("players")).alias("minor_share"),
        (F.sum("consenting") / F.sum("players")).alias("consent_share"),
    )
    campaigns = dim_acquisition_channel.select("campaign_id", "channel", "partner")
    return campaigns.join(metrics, "campaign_id", "left").fillna(
        0, ["registrations", "countries"]
    )


def rank_weekly_campaigns(details: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` campaigns by registrations per week and region, with their share of the total.

    Organic and unknown campaigns are excluded from both the ranking and the total.
    """
    counts = (
        details.filter(~col("campaign_id").isin(ORGANIC_CAMPAIGN, UNKNOWN_CAMPAIGN))
        .groupBy(
            week_start("registration_date").alias("week_start"), "region", "campaign_id"
        )
        .agg(count("*").alias("registrations"))
    )
    rank_window = Window.partitionBy("week_start", "region").orderBy(
        desc("registrations"), "campaign_id"
    )
    return counts.select(
        "week_start",
        "region",
        row_number().over(rank_window).alias("place"),
        "campaign_id",
        "registrations",
        share_of_group("registrations", "week_start", "region").alias("share"),
    ).filter(col("place") <= top_n)
