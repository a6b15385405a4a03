"""Run each operator with production settings on a folder containing ``documents``, ``pages`` and ``benchmark``.

Rewritten texts are returned as SHA-256 digests, so that two runs are easy to compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from rollcall.llm.class_model import score_texts, train_class_model
from rollcall.llm.decontamination import find_contamination
from rollcall.llm.html_extraction import extract_main_text
from rollcall.llm.jaccard_join import find_similarity_groups
from rollcall.llm.line_dedup import deduplicate_lines
from rollcall.llm.piece_encoding import count_tokens, encode_texts
from rollcall.llm.quality_rules import apply_quality_rules
from rollcall.llm.secret_scan import PATTERN_KINDS, RANDOM_KIND, scan_secrets
from rollcall.llm.substring_dedup import deduplicate_substrings
from rollcall.llm.token_counts import build_length_histogram


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model_path(folder: str | None = None) -> Path:
    """Return the path of the 32,000-piece model in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its pattern-matched spans, and all its spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(RANDOM_KIND)).cast("long").alias("n_random"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail flags and amount of per-source boilerplate removed."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = apply_quality_rules(read_table(spark, folder, "documents"))
    return evaluated.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark, in matched words and benchmark items."""
    overlap = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model trained on an 80% split."""
    docs = read_table(spark, folder, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = train_class_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of exact and near duplicates."""
    return find_similarity_groups(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove long passages seen in earlier documents. Return per-document word counts and a digest of the rest."""
    single_spaced = trim(regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    deduplicated = deduplicate_substrings(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines, keeping the latest document's. Return per-document line counts and a digest of the rest."""
    deduplicated = deduplicate_lines(
        read_table(spark, folder, "documents"), keep="last"
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    encoded = encode_texts(read_table(spark, folder, "documents"), piece_model_path())
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token length's document count, quantile and tokens retained when truncating to that length."""
    return build_length_histogram(
        count_tokens(read_table(spark, folder, "documents"), piece_model_path())
    )
