"""Exact document length histogram, used to derive totals, quantiles and truncation loss at any context limit.

The corpus is scanned once. The histogram has one row per distinct length, which is at most about sqrt(2T) rows
for a corpus of T tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, floor, lit, when

from rollcall.llm.frames import lookup, staging
from rollcall.storage.scratch import materialize

# Suffix sums are computed in two stages: within length bands of this width, then across the band totals.
_BAND_WIDTH = 1024


def build_length_histogram(lengths: DataFrame) -> DataFrame:
    """Materialize a histogram with one row per ``n_tokens`` value. All rows are counted, with nulls treated as 0.

    * ``n_documents``: number of documents of exactly this length.
    * ``documents_longer``, ``tokens_longer``: number of longer documents and their total tokens.
    * ``total_documents``, ``total_tokens``: corpus totals, repeated on every row.
    * ``quantile``: fraction of documents that fit in a context of this length.
    * ``truncated_tokens``: tokens remaining if every document is truncated to this length.
    """
    length = coalesce(col("n_tokens").cast("long"), lit(0)).alias("n_tokens")
    metrics = {
        "documents": col("n_documents"),
        "tokens": col("n_documents") * col("n_tokens"),
    }
    with staging() as stage:
        counts = stage(lengths.groupBy(length).agg(count("*").alias("n_documents")))
        counts = counts.withColumns(
            {"band": floor(col("n_tokens") / _BAND_WIDTH), **metrics}
        )
        bands = counts.groupBy("band").agg(
            *(F.sum(name).alias(name) for name in metrics)
        )
        bands = bands.select(
            "band",
            *(
                _sum_over_greater(name, "band").alias(f"{name}_beyond")
                for name in metrics
            ),
            *(
                F.sum(name).over(Window.partitionBy()).alias(f"total_{name}")
                for name in metrics
            ),
        )
        suffix_sums = {
            name: col(f"{name}_beyond") + _sum_over_greater(name, "n_tokens", "band")
            for name in metrics
        }
        histogram = counts.join(lookup(stage(bands)), "band").select(
            "n_tokens",
            "n_documents",
            *(value.alias(f"{name}_longer") for name, value in suffix_sums.items()),
            *(f"total_{name}" for name in metrics),
        )
        derived_cols = {
            "quantile": _cumulative_share(col("documents_longer")),
            "truncated_tokens": _tokens_after_truncation(col("n_tokens")),
        }
        return materialize(histogram.withColumns(derived_cols))


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` that covers at least that fraction of documents."""
    exploded = histogram.withColumn(
        "share", explode(lit([float(share) for share in shares]))
    )
    return (
        exploded.filter(col("quantile") >= col("share"))
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``documents_cut``, ``truncated_tokens`` (tokens remaining) and ``tokens_lost`` per ``context_limit``."""
    limit = col("context_limit")
    exploded = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<long>"))
    )
    # Use the suffix sums of the largest length within the limit, or the corpus totals if there is none.
    over_limit = exploded.groupBy("context_limit", "total_tokens").agg(
        *(
            F.min(
                when(col("n_tokens") <= limit, col(longer_col)).otherwise(
                    col(total_col)
                )
            ).alias(longer_col)
            for longer_col, total_col in (
                ("documents_longer", "total_documents"),
                ("tokens_longer", "total_tokens"),
            )
        )
    )
    return over_limit.select(
        limit,
        col("documents_longer").alias("documents_cut"),
        _tokens_after_truncation(limit).alias("truncated_tokens"),
        (col("total_tokens") - _tokens_after_truncation(limit)).alias("tokens_lost"),
    )


def _sum_over_greater(value_col: str, order_col: str, *partition_cols: str) -> Column:
    return F.sum(value_col).over(
        Window.partitionBy(*partition_cols).orderBy(desc(order_col))
    ) - col(value_col)


def _cumulative_share(documents_longer: Column) -> Column:
    return (col("total_documents") - documents_longer) / col("total_documents")


def _tokens_after_truncation(limit: Column) -> Column:
    return col("total_tokens") - col("tokens_longer") + limit * col("documents_longer")
