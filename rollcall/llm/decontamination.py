"""Detect evaluation benchmark contamination in training documents by n-gram overlap."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from rollcall.llm.batches import (
    BroadcastValue,
    apply_arrow_udf,
    struct_array,
    to_utf8_bytes,
)
from rollcall.llm.frames import (
    join_annotations,
    row_key,
    staging,
    text_or_empty,
    with_struct_fields,
)
from rollcall.llm.words import (
    SPANS_SCHEMA,
    Span,
    TokenizedTexts,
    merge_spans,
    to_span_lists,
)
from rollcall.operators.frames import union_all
from rollcall.storage.scratch import materialize

# A shard's index is about 5x the size of its text, or 11x if every word is a single letter.
MAX_SHARD_BYTES = 16 * 1024 * 1024

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_HIT_SCHEMA = f"hit_spans {SPANS_SCHEMA}, item_ids array<string>"
_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, {_HIT_SCHEMA}, kept_text string"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of ``item_id`` and ``text`` rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word is a hit if it is
    part of a sequence that matches ``window`` consecutive words of an item, or an entire shorter item.

    * ``n_words``, ``n_hit``, ``hit_spans``: the word count, the hit count, and the hits as half-open word ranges.
    * ``item_ids``: the IDs of the matched items, as sorted strings.
    * ``kept_text``: the text with the hits removed, for span-level decontamination.
    * ``contaminated``: whether hits exist and cover at least ``min_hit_percent`` of the words, for document filtering.

    The n-gram hashes are broadcast, and each hash match is verified word for word. A benchmark larger than
    ``max_shard_bytes`` is split into shards of about that size. The documents are then scanned once per shard, but
    only the hits are materialized, and only documents that are likely to have one can be shuffled.

    Null texts are treated as empty. Each row is evaluated independently. Benchmark rows that share an ID count as one
    item. Those with a null ID still produce hits but are omitted from ``item_ids``.
    """
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    n_shards = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // max_shard_bytes + 1

    def build_shard_index(shard_id: int) -> BroadcastValue[WindowIndex]:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id
        )
        return BroadcastValue(
            docs.sparkSession, WindowIndex(shard_items.toArrow(), window)
        )

    if n_shards == 1:
        annotated_docs = with_struct_fields(docs, _match_shard(build_shard_index(0)))
    else:
        earlier_hits = _materialize_hits(
            docs, map(build_shard_index, range(1, n_shards))
        )
        annotated_docs = join_annotations(
            docs, earlier_hits, row_key(), partial(_match_shard, build_shard_index(0))
        )
    n_hit = col("n_hit")
    return annotated_docs.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    )


class WindowIndex:
    """An n-gram index of benchmark items: one hash set per n-gram size, plus the item text for verifying matches."""

    def __init__(self, items: pa.Table, window: int):
        words = TokenizedTexts(
            to_utf8_bytes(items["text"]), _SEPARATORS, fold_case=True
        )
        self._item_ids = items["item_id"].combine_chunks()
        self._first_words = words.first
        self._text, self._offsets = words.single_spaced()
        self._sets: dict[int, _WindowSet] = {}
        window_sizes = np.minimum(words.counts, window)
        for size in set(window_sizes.tolist()) - {0}:
            starts, hashes = words.windows(size)
            size_mask = window_sizes[words.text_of[starts]] == size
            self._sets[size] = _WindowSet(starts[size_mask], hashes[size_mask])

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, Span, list[str | None]]]:
        """Yield the text index, word span and item IDs of each n-gram match."""
        lookup_item_ids = cache(self._holders)
        for size, window_set in self._sets.items():
            starts, hashes = words.windows(size)
            match_indices = window_set.find(hashes)
            hit_starts = starts[match_indices]
            text_indices = words.text_of[starts[match_indices]]
            columns = (
                hit_starts,
                hashes[match_indices],
                text_indices,
                hit_starts - words.first[text_indices],
            )
            for hit_start, window_hash, text_index, span_start in zip(
                *(column.tolist() for column in columns)
            ):
                if item_ids := lookup_item_ids(
                    size, window_hash, words.phrase(hit_start, size)
                ):
                    yield text_index, (span_start, span_start + size), item_ids

    def _holders(self, size: int, window_hash: int, phrase: bytes) -> list[str | None]:
        """Return the IDs of the items with an n-gram that has this hash and exactly matches ``phrase``."""
        starts = self._sets[size].starts_of(window_hash)
        bounds = zip(
            self._offsets[starts].tolist(), self._offsets[starts + size].tolist()
        )
        verified_starts = starts[
            [self._text[left : right - 1] == phrase for left, right in bounds]
        ]
        return self._item_ids.take(
            np.unique(self._first_words.searchsorted(verified_starts, "right") - 1)
        ).to_pylist()


class _WindowSet:
    """N-gram start positions sorted by hash, with a bitmap prefilter that rejects most absent hashes."""

    def __init__(self, starts: np.ndarray, hashes: np.ndarray):
        order = np.argsort(hashes)
        self._starts = starts[order].astype(np.int32)
        self._hashes = hashes[order]
        self._shift = 64 - (len(hashes).bit_length() + 4)
        bitmap = np.zeros(1 << (64 - self._shift), bool)
        bitmap[hashes >> self._shift] = True
        self._present = np.packbits(bitmap, bitorder="little")

    def find(self, probes: np.ndarray) -> np.ndarray:
        """Return the indices of the probe hashes that are in the set."""
        bit_indices = (probes >> self._shift).view(np.int64)
        candidates = np.flatnonzero(
            (self._present[bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7)) & 1
        )
        candidate_hashes = probes[candidates]
        return candidates[
            self._hashes.take(self._hashes.searchsorted(candidate_hashes), mode="clip")
            == candidate_hashes
        ]

    def starts_of(self, window_hash: int) -> np.ndarray:
        left, right = (
            self._hashes.searchsorted(np.uint64(window_hash), side)
            for side in ("left", "right")
        )
        return self._starts[left:right]


def _materialize_hits(
    docs: DataFrame, indexes: Iterable[BroadcastValue[WindowIndex]]
) -> DataFrame:
    """Materialize the ``row_key``, hit spans and item IDs of the rows that match any of the shard indexes."""
    texts = docs.select(
        *(column.alias(name) for name, column in row_key().items()), "text"
    )
    array_cols = ("hit_spans", "item_ids")
    shard_hits = []
    with staging() as stage:
        for index in indexes:
            matched_docs = with_struct_fields(texts, _match_shard(index)).filter(
                col("n_hit") > 0
            )
            shard_hits.append(stage(matched_docs.select(*row_key(), *array_cols)))
            index.release()
        agg_exprs = (flatten(collect_set(name)).alias(name) for name in array_cols)
        return materialize(union_all(shard_hits).groupBy(*row_key()).agg(*agg_exprs))


def _match_shard(
    index: BroadcastValue[WindowIndex], earlier: Column | None = None
) -> Column:
    """Return a struct of contamination results, merging one shard's hits with ``earlier`` hits from other shards."""

    def match_batch(
        texts: pa.Array, earlier_spans: pa.Array, earlier_item_ids: pa.Array
    ) -> pa.Array:
        words = TokenizedTexts(to_utf8_bytes(texts), _SEPARATORS, fold_case=True)
        spans = to_span_lists(earlier_spans)
        item_ids = [set(ids) for ids in earlier_item_ids.to_pylist()]
        for text_index, span, matched_ids in index.value.occurrences(words):
            spans[text_index].append(span)
            item_ids[text_index].update(matched_ids)
        spans = [merge_spans(text_spans) for text_spans in spans]
        n_hit, kept_text = words.cut(spans)
        return struct_array(
            n_words=words.counts,
            n_hit=n_hit,
            hit_spans=pa.array(spans, earlier_spans.type),
            item_ids=pa.array(
                [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
            kept_text=kept_text,
        )

    earlier = lit(None).cast(f"struct<{_HIT_SCHEMA}>") if earlier is None else earlier
    earlier_hit_cols = (
        coalesce(earlier[name], array()) for name in ("hit_spans", "item_ids")
    )
    return apply_arrow_udf(
        match_batch, _CONTAMINATION_SCHEMA, text_or_empty(), *earlier_hit_cols
    )
