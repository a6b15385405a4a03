"""Exact substring deduplication: remove long passages that occur in an earlier document, using suffix automata.

The reference text (the text that later documents may duplicate) is partitioned into shards of bounded size, and
a suffix automaton is built for each shard. Documents are matched against the automata word by word, and maximal
matches that meet the length threshold are removed.

Matching every document against every shard would take quadratic time, so candidates are selected by hash first.
Minimizers (winnowing) filter out documents that share no long passage. Window hashes of the remaining documents
determine which sections form the reference, and which range of each document must probe which shard.
Hashes only select candidates: removal always requires an exact word match.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from rollcall.llm.batches import (
    apply_arrow_udf,
    find_run_starts,
    struct_array,
    to_utf8_bytes,
)
from rollcall.llm.frames import (
    Stage,
    join_annotations,
    select_keyed_texts,
    let,
    lookup,
    row_key,
    staging,
    text_or_empty,
    split_words,
)
from rollcall.llm.postings import (
    match_postings,
    find_duplicate_postings,
    count_shared_postings,
)
from rollcall.llm.suffix_automaton import SuffixAutomaton
from rollcall.llm.words import (
    SPANS_SCHEMA,
    TokenizedTexts,
    doubling_steps,
    merge_spans,
    mix,
    to_span_lists,
)
from rollcall.operators.joins import prefilter_by_keys
from rollcall.storage.scratch import materialize

SHARD_WORDS = 20_000

# Skewed shards are split across tasks, each probing roughly this multiple of the shard's word count.
_PROBES_PER_BLOCK = 8
_CANDIDATE_KEY = ["doc_id", "source_id", "section"]
_CANDIDATE_BOUNDS = {
    "first": "min",
    "last": "max",
    "source_first": "min",
    "source_last": "max",
}
_CANDIDATE_COLUMNS = [*_CANDIDATE_KEY, *_CANDIDATE_BOUNDS]
_MATCH_FIELDS = ("doc_id", "text_hash", "start", "end")


def deduplicate_substrings(
    docs: DataFrame, min_words: int = 50, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` (half-open word ranges) and ``kept_text`` to each row.

    Text is split on ASCII whitespace. A word is removed if it is part of ``min_words`` consecutive words that also
    occur in an input document with a smaller ``doc_id``. Duplicates within a single document are kept.

    Null text is treated as empty. Rows with the same ``doc_id`` each get a result and are not deduplicated against
    each other. Rows with a null ``doc_id`` are excluded from both sides of the match.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    with staging() as stage:
        candidate_texts = stage(
            _filter_candidate_texts(select_keyed_texts(docs), min_words, stage)
        )
        candidate_ranges = stage(
            _find_candidate_ranges(candidate_texts, min_words, max(1, shard_words // 4))
        )
        sections = stage(
            candidate_ranges.groupBy("source_id", "section").agg(
                *_aggregate_span("source_first", "source_last", min_words)
            )
        )
        num_shards = (sections.agg(F.sum("length")).first()[0] or 0) // shard_words + 1
        shard = pmod(xxhash64("source_id", "section"), lit(num_shards)).alias("shard")

        reference = sections.select(
            col("source_id").alias("doc_id"), shard, "start", "length"
        )
        automata = stage(
            _build_automata(_with_excerpts(candidate_texts, reference, stage))
        )
        probe_ranges = stage(
            candidate_ranges.groupBy("doc_id", shard).agg(
                *_aggregate_span("first", "last", min_words)
            )
        )
        probes = _with_excerpts(
            candidate_texts,
            _salt_skewed_shards(probe_ranges, _PROBES_PER_BLOCK * shard_words, stage),
            stage,
        )
        spans = collect_set(struct("start", "end")).alias("spans")
        matches = (
            _find_matches(probes, automata, min_words).groupBy(*row_key()).agg(spans)
        )
        removed_spans = materialize(
            matches.withColumn("spans", apply_arrow_udf(_merged, SPANS_SCHEMA, "spans"))
        )
    return join_annotations(docs, removed_spans, row_key(), _remove_spans)


def _compute_minimizers(
    texts: list[bytes], window: int, anchor_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the minimum n-gram hash in each window. Identical windows have the same minimizer."""
    words = TokenizedTexts(texts)
    min_hashes = words.run_hashes(anchor_words)
    for step in doubling_steps(window - anchor_words + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    starts = words.window_starts(window)
    starts = starts[find_run_starts(min_hashes[starts], words.text_of[starts])]
    return mix(min_hashes[starts]), words.text_of[starts]


def _filter_candidate_texts(texts: DataFrame, window: int, stage: Stage) -> DataFrame:
    """Keep the texts that may share a window with another text."""
    ngrams_per_window = window // 3 + 1
    minimizer_fn = partial(
        _compute_minimizers, window=window, anchor_words=window - ngrams_per_window + 1
    )
    candidate_ids = stage(
        count_shared_postings(
            texts, minimizer_fn, per_word=2 / (ngrams_per_window + 1)
        ).select("doc_id")
    )
    return prefilter_by_keys(texts, candidate_ids, "doc_id")


def _find_candidate_ranges(
    texts: DataFrame, window: int, section_words: int
) -> DataFrame:
    """Find the first and last hash-matched window on each side, per document and section of an earlier document."""

    def hash_windows(batch: list[bytes]) -> tuple[np.ndarray, ...]:
        words = TokenizedTexts(batch)
        starts, hashes = words.windows(window)
        text_indices = words.text_of[starts]
        return hashes, text_indices, starts - words.first[text_indices]

    def match_to_sources(
        keys: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
    ) -> list[np.ndarray]:
        duplicates, sources = find_duplicate_postings(keys, doc_ids)
        is_later = doc_ids[duplicates] > doc_ids[sources]
        duplicates = duplicates[is_later]
        sources = sources[is_later]
        pos = positions[duplicates]
        source_pos = positions[sources]
        ranges = merge_ranges(
            doc_ids[duplicates],
            doc_ids[sources],
            source_pos // section_words,
            pos,
            pos,
            source_pos,
            source_pos,
        )
        return [column.to_numpy() for column in ranges.sort_by("doc_id").columns]

    def merge_ranges(*columns: np.ndarray) -> pa.Table:
        grouped = pa.table(list(columns), _CANDIDATE_COLUMNS).group_by(
            _CANDIDATE_KEY, use_threads=False
        )
        return grouped.aggregate(list(_CANDIDATE_BOUNDS.items())).rename_columns(
            _CANDIDATE_COLUMNS
        )

    return match_postings(
        texts,
        hash_windows,
        match_to_sources,
        merge_ranges,
        ", ".join(f"{name} long" for name in _CANDIDATE_COLUMNS),
    )


def _aggregate_span(
    first_col: str, last_col: str, window: int
) -> tuple[Column, Column]:
    """Return aggregate expressions for the ``start`` and ``length`` of the span from the first window to the last."""
    return F.min(first_col).alias("start"), (
        F.max(last_col) + window - F.min(first_col)
    ).alias("length")


def _salt_skewed_shards(
    probe_ranges: DataFrame, block_words: int, stage: Stage
) -> DataFrame:
    block_counts = stage(
        probe_ranges.groupBy("shard").agg(
            ceil(F.sum("length") / block_words).alias("blocks")
        )
    )
    salt = pmod(xxhash64("doc_id"), col("blocks"))
    return (
        probe_ranges.join(lookup(block_counts), "shard")
        .withColumn("block", salt)
        .drop("blocks")
    )


def _with_excerpts(texts: DataFrame, ranges: DataFrame, stage: Stage) -> DataFrame:
    """Add each range's words as ``excerpt``. Each text is tokenized once, regardless of its number of ranges."""
    collected_ranges = collect_list(struct(*ranges.drop("doc_id").columns)).alias(
        "stretches"
    )

    def extract_excerpts(words: Column) -> Column:
        def add_excerpt(word_range: Column) -> Column:
            excerpt_words = F.slice(
                words,
                (word_range["start"] + 1).cast("int"),
                word_range["length"].cast("int"),
            )
            return word_range.withField(
                "excerpt", array_join(excerpt_words, " ").cast("binary")
            )

        return transform("stretches", add_excerpt)

    ranges_by_doc = stage(ranges.groupBy("doc_id").agg(collected_ranges))
    joined = prefilter_by_keys(texts, ranges_by_doc, "doc_id").join(
        ranges_by_doc, "doc_id"
    )
    return joined.select(
        *row_key(), inline(let(split_words(col("text")), extract_excerpts))
    )


def _build_automata(reference: DataFrame) -> DataFrame:
    def build_batch(shards: pa.Array) -> pa.Array:
        passages_by_shard = (
            [(row["doc_id"], row["excerpt"]) for row in shard.as_py()]
            for shard in shards
        )
        return pa.array(
            [
                SuffixAutomaton.build(passages).to_bytes()
                for passages in passages_by_shard
            ],
            pa.binary(),
        )

    shards = reference.groupBy("shard").agg(
        collect_set(struct("doc_id", "excerpt")).alias("passages")
    )
    return shards.select(
        "shard", apply_arrow_udf(build_batch, "binary", "passages").alias("automaton")
    )


def _find_matches(probes: DataFrame, automata: DataFrame, min_words: int) -> DataFrame:
    """Match each block of probes against its shard's automaton.

    The automata are broadcast if their combined size passes the size check. Otherwise, each is sent only to the
    tasks that process its blocks.
    """

    def match_block(serialized: pa.Scalar, block: pa.Scalar) -> list[tuple]:
        automaton = SuffixAutomaton.from_bytes(serialized.as_py())
        return [
            (
                probe["doc_id"],
                probe["text_hash"],
                probe["start"] + start,
                probe["start"] + end,
            )
            for probe in block.as_py()
            for start, end in automaton.long_matches(
                probe["excerpt"], probe["doc_id"], min_words
            )
        ]

    def match_batch(serialized: pa.Array, blocks: pa.Array) -> pa.Array:
        match_type = pa.struct(dict.fromkeys(_MATCH_FIELDS, pa.int64()))
        return pa.array(
            list(map(match_block, serialized, blocks)), pa.list_(match_type)
        )

    collected_probes = collect_set(struct(*row_key(), "start", "excerpt")).alias(
        "visits"
    )
    blocks = (
        probes.groupBy("shard", "block")
        .agg(collected_probes)
        .join(lookup(automata), "shard")
    )
    matches_schema = (
        "array<struct<" + ", ".join(f"{name}: long" for name in _MATCH_FIELDS) + ">>"
    )
    return blocks.select(
        inline(apply_arrow_udf(match_batch, matches_schema, "automaton", "visits"))
    )


def _merged(spans: pa.Array) -> pa.Array:
    return pa.array(
        [merge_spans(doc_spans) for doc_spans in to_span_lists(spans)], spans.type
    )


def _remove_spans(note: Column) -> Column:
    def remove_from_batch(texts: pa.Array, removed_spans: pa.Array) -> pa.Array:
        words = TokenizedTexts(to_utf8_bytes(texts))
        n_removed, kept_text = words.cut(to_span_lists(removed_spans))
        return struct_array(
            n_words=words.counts,
            n_removed=n_removed,
            removed_spans=removed_spans,
            kept_text=kept_text,
        )

    result_schema = (
        f"n_words long, n_removed long, removed_spans {SPANS_SCHEMA}, kept_text string"
    )
    return apply_arrow_udf(
        remove_from_batch,
        result_schema,
        text_or_empty(),
        coalesce(note["spans"], array()),
    )
