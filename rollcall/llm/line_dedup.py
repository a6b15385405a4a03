"""Deduplicate lines shared by many documents, keeping them in only one document."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    xxhash64,
)

from rollcall.llm.frames import (
    join_annotations,
    select_keyed_texts,
    let,
    lookup,
    row_key,
    staging,
    text_or_empty,
)
from rollcall.llm.repeat_filter import MAX_FILTER_BYTES, build_duplicate_filter
from rollcall.llm.words import WHITE_SPACE
from rollcall.storage.scratch import materialize


def deduplicate_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Deduplicate lines across documents, adding ``n_lines``, ``n_dropped`` and ``kept_text`` to each row.

    Lines are normalized by trimming ASCII whitespace and lowercasing A to Z. A normalized line of at least
    ``min_length`` code points that occurs in at least ``min_documents`` documents is kept only in the first
    or last of them by ``doc_id``. Bloom filters prune lines that occur once, so only the remaining candidates
    are shuffled, as SHA-256 hashes of the normalized line, for an exact count.

    A null or empty text counts as one empty line. Rows that share a ``doc_id`` count as one document and each get a
    result. Rows with a null ``doc_id`` are not counted and keep all their lines.
    """
    if min_documents < 2:
        raise ValueError("a repeated line is in at least two documents")
    retained_doc_id = {"first": F.min, "last": F.max}[keep]("doc_id").alias("keeper")
    with staging() as stage:
        lines = stage(_extract_long_lines(docs, min_length))
        candidates = lines.filter(
            build_duplicate_filter(lines, xxhash64("key"), max_filter_bytes)
        )
        doc_counts = candidates.groupBy("key").agg(
            count_distinct("doc_id").alias("documents"), retained_doc_id
        )
        duplicate_keys = stage(
            doc_counts.filter(col("documents") >= min_documents).drop("documents")
        )
        duplicate_lines = candidates.join(lookup(duplicate_keys), "key").filter(
            col("doc_id") != col("keeper")
        )
        lines_to_drop = materialize(
            duplicate_lines.groupBy(*row_key()).agg(
                collect_set("number").alias("numbers")
            )
        )
    return join_annotations(docs, lines_to_drop, row_key(), _remove_duplicate_lines)


def _extract_long_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines = select_keyed_texts(docs).select(
        *row_key(), posexplode(split("text", "\n")).alias("number", "line")
    )
    stripped = btrim("line", lit(WHITE_SPACE.decode()))
    key = unhex(sha2(translate(stripped, ascii_uppercase, ascii_lowercase), 256))
    return lines.filter(length(stripped) >= min_length).select(
        *row_key(), "number", key.alias("key")
    )


def _remove_duplicate_lines(note: Column) -> Column:
    dropped_indices = coalesce(note["numbers"], array())

    def build_result(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), dropped_indices
        )
        return struct(
            size(lines).cast("long").alias("n_lines"),
            size(dropped_indices).cast("long").alias("n_dropped"),
            array_join(
                transform(retained_indices, lambda index: lines[index]), "\n"
            ).alias("kept_text"),
        )

    return let(split(text_or_empty(), "\n"), build_result)
