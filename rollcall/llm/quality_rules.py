"""Quality rules: compute text metrics, remove per-host boilerplate lines and flag the documents to keep.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode_outer,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from rollcall.llm.frames import (
    join_skewed_annotations,
    let,
    lookup,
    staging,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from rollcall.storage.scratch import materialize


@dataclass(frozen=True)
class QualityLimits:
    """Quality thresholds. A line is boilerplate if its per-host document frequency exceeds both ``max_line_*`` limits."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.01
    max_removed_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, host_col: str = "source", limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Add quality metrics, the text without boilerplate, and pass/fail flags to each row.

    * ``n_words``, ``word_chars``: words delimited by ASCII whitespace, and their total code points.
    * ``n_symbols``: characters among ``#*$%&|<>``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by trigrams that occur more than once.
    * ``base_failed``: the text is too short or too repetitive.
    * ``kept_text``, ``n_removed_lines``, ``n_removed_words``: the text without boilerplate, and the amounts removed.
    * ``kept``: the text passed the base rules and did not lose too many words to boilerplate removal.

    Null text is treated as empty and fails. Rows with a null host are grouped as one host. Every row is evaluated,
    including duplicates and rows with a null id.
    """
    boilerplate = find_boilerplate_lines(docs, host_col, limits)
    cleaned = join_skewed_annotations(
        docs, boilerplate, {"host": col(host_col)}, _remove_boilerplate
    )
    with_metrics = with_struct_fields(
        cleaned, let(split_words(text_or_empty()), _compute_word_metrics)
    )
    n_words = col("n_words")
    failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeated_percent * n_words
    )
    exceeds_removal_limit = (
        100 * col("n_removed_words") > limits.max_removed_percent * n_words
    )
    return with_metrics.withColumns(
        {"base_failed": failed, "kept": ~failed & ~exceeds_removal_limit}
    )


def find_boilerplate_lines(
    docs: DataFrame, host_col: str, limits: QualityLimits
) -> DataFrame:
    """Return a materialized table of each ``host`` and the ``hashes`` of its boilerplate lines.

    Documents are counted by distinct text, so a heavily duplicated article is not treated as boilerplate.
    ``max_line_share`` bounds each list: at 1%, to 100 times the host's mean number of lines per document.
    """
    text = text_or_empty()
    # Add a null sentinel line to every document, so that its count is the host's document count.
    hashes = array_union(_hash_lines(text), array(lit(None).cast("long")))
    lines = docs.select(
        col(host_col).alias("host"),
        xxhash64(text).alias("document"),
        hashes.alias("hashes"),
    )
    lines = lines.select("host", "document", explode_outer("hashes").alias("line"))
    counts = lines.groupBy("host", "line").agg(
        count_distinct("document").alias("documents")
    )
    with staging() as stage:
        candidates = stage(counts.filter(col("documents") > limits.max_line_documents))
        host_counts = stage(
            candidates.filter(col("line").isNull())
            .drop("line")
            .toDF("counted_host", "host_documents")
        )
        boilerplate = candidates.join(
            lookup(host_counts), col("host").eqNullSafe(col("counted_host"))
        ).filter(
            col("line").isNotNull()
            & (col("documents") > limits.max_line_share * col("host_documents"))
        )
        return materialize(
            boilerplate.groupBy("host").agg(collect_list("line").alias("hashes"))
        )


def _hash_lines(text: Column) -> Column:
    """Hash each line after normalizing case, digits and whitespace. Lines that become empty map to null."""

    def hash_line(line: Column) -> Column:
        normalized = trim(regexp_replace(lower(line), r"[\s\d]{2,}|[\t-\r\d]", " "))
        return let(normalized, lambda value: when(value != "", xxhash64(value)))

    return transform(split(text, "\n"), hash_line)


def _remove_boilerplate(note: Column) -> Column:
    text = text_or_empty()

    def flag_boilerplate(hashes: Column) -> Column:
        matched_hashes = array_intersect(hashes, note["hashes"])
        return let(
            matched_hashes,
            lambda matched: transform(
                hashes, lambda line: array_contains(matched, line)
            ),
        )

    def summarize_removal(lines: Column) -> Column:
        removed = F.filter(lines, lambda line: line["removed"])["content"]
        return struct(
            array_join(
                F.filter(lines, lambda line: ~line["removed"])["content"], "\n"
            ).alias("kept_text"),
            size(removed).cast("long").alias("n_removed_lines"),
            size(split_words(array_join(removed, "\n")))
            .cast("long")
            .alias("n_removed_words"),
        )

    flagged_lines = zip_with(
        split(text, "\n"),
        when(note.isNotNull(), let(_hash_lines(text), flag_boilerplate)).otherwise(
            array()
        ),
        lambda line, flag: struct(
            line.alias("content"), coalesce(flag, lit(False)).alias("removed")
        ),
    )
    return let(flagged_lines, summarize_removal)


def _compute_word_metrics(words: Column) -> Column:
    text = text_or_empty()
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": let(
            non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return struct(*(value.cast("long").alias(name) for name, value in metrics.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting a text's trigrams makes duplicates adjacent, so even a very long text needs no shuffle.
    """

    def hash_trigram(third_word: Column, start: Column) -> Column:
        return struct(
            xxhash64(words[start], words[start + 1], third_word).alias("key"),
            start.alias("start"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(gram: Column, i: Column) -> Column:
            return (gram["key"] == get(trigrams, i - 1)["key"]) | (
                gram["key"] == get(trigrams, i + 1)["key"]
            )

        positions = transform(
            F.filter(trigrams, is_duplicate)["start"],
            lambda start: sequence(start, start + 2),
        )
        return size(array_distinct(flatten(positions)))

    return let(
        sort_array(transform(F.slice(words, 3, size(words)), hash_trigram)),
        count_covered_words,
    )
