"""Turn raw documents into training tokens: quality filtering, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the input directory. Every stage except the last
preserves the input columns, updating ``text`` and ``n_chars`` as needed.

Null and empty texts fail the quality rules. The near-duplicate stage also drops rows with a null ``doc_id`` and
keeps at most one row per ``doc_id``. Empty input produces empty output.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    length,
    max_by,
    struct,
    to_json,
    when,
)

from rollcall.llm.decontamination import find_contamination
from rollcall.llm.frames import lookup, staging
from rollcall.llm.jaccard_join import find_similarity_groups
from rollcall.llm.line_dedup import deduplicate_lines
from rollcall.llm.piece_encoding import encode_texts
from rollcall.llm.quality_rules import apply_quality_rules
from rollcall.llm.queries import piece_model_path, read_table
from rollcall.session import build_session
from rollcall.storage.scratch import materialize


def _wrap_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's inputs and nest the original row in a ``row`` struct to avoid column name collisions."""
    return docs.select("doc_id", "text", *extra_columns, struct("*").alias("row"))


def _apply_kept_text(results: DataFrame) -> DataFrame:
    row = col("row").withField("text", col("kept_text"))
    if "n_chars" in results.schema["row"].dataType.names:
        row = row.withField("n_chars", length("kept_text").cast("long"))
    text_changed = col("kept_text") != col("text")
    return results.select(inline(array(when(text_changed, row).otherwise(col("row")))))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and low-content documents, and strip per-source boilerplate from the rest."""
    return _apply_kept_text(
        apply_quality_rules(_wrap_rows(docs, "source")).filter("kept")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each frequently duplicated line only in the latest document containing it. No documents are dropped."""
    return _apply_kept_text(deduplicate_lines(_wrap_rows(docs), keep="last"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates."""
    clusters = find_similarity_groups(docs)
    id_counts = docs.groupBy("doc_id").count()
    is_canonical = col("doc_id") == col("component_id")
    # Most IDs are unique and canonical, so materialize only the rest and shuffle full rows only for duplicate IDs.
    duplicates = materialize(
        clusters.join(id_counts, "doc_id").filter(~is_canonical | (col("count") > 1))
    )
    wrapped_df = _wrap_rows(docs).filter(col("doc_id").isNotNull())
    unique_df = wrapped_df.join(lookup(duplicates), "doc_id", "left_anti")
    duplicate_id_df = wrapped_df.join(
        lookup(duplicates.filter(is_canonical)), "doc_id", "left_semi"
    )
    longest_row = max_by("row", struct(length("text"), to_json("row"))).alias("row")
    return unique_df.select("row.*").union(
        duplicate_id_df.groupBy("doc_id").agg(longest_row).select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    contamination_df = find_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.filter(~col("contaminated")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs, checked by round-trip decoding."""
    return encode_texts(docs, piece_model_path()).drop("text")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, staging intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_transform) = STAGES
    with staging() as stage:
        for _, transform in cleaning_stages:
            docs = stage(transform(spark, docs, sf_dir))
        return materialize(final_transform(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description="Turn raw documents into training tokens.")
    parser.add_argument(
        "input", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args(argv)
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
