"""Detect possible duplicate hashes with a pair of Bloom filters, without shuffling the table.

The first filter holds the bits set at least once, the second those set at least twice. Filter pairs are mergeable,
so tasks build them independently. A duplicate hash always has all its bits set in the second filter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from rollcall.llm.batches import BroadcastValue, apply_arrow_udf
from rollcall.llm.words import mix

MAX_FILTER_BYTES = 64 * 1024 * 1024

# Gives a false positive rate of about 1%.
_BITS_PER_HASH = 10
_PROBES = 4
# Merge filters by segment so that no task has to collect entire filters.
_SEGMENT_BYTES = 8 * 1024


def build_duplicate_filter(
    df: DataFrame, hashes: Column, max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Return a predicate that is true for every row of a materialized table whose 64-bit hash is duplicated.

    The filter grows with the row count, up to ``max_bytes``. Beyond that, false positives increase, but there are
    no false negatives.
    """
    spark = df.sparkSession
    n_segments = max(
        1, min(df.count() * _BITS_PER_HASH // 8, max_bytes) // _SEGMENT_BYTES
    )
    size = n_segments * _SEGMENT_BYTES

    def build_partial_filters(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, size), np.uint8)
        for batch in batches:
            bits, counts = np.unique(
                _get_bit_positions(batch[0], size), return_counts=True
            )
            offsets, masks = _get_byte_offsets_and_masks(bits)
            is_repeated = (counts > 1) | (once[offsets] & masks != 0)
            np.bitwise_or.at(twice, offsets[is_repeated], masks[is_repeated])
            np.bitwise_or.at(once, offsets, masks)
        segments = (
            [segment.tobytes() for segment in np.split(bitmap, n_segments)]
            for bitmap in (once, twice)
        )
        yield pa.record_batch(
            [np.arange(n_segments), *segments], ["segment", "once", "twice"]
        )

    partials = df.select(hashes.alias("hash")).coalesce(
        spark.sparkContext.defaultParallelism
    )
    partials = partials.mapInArrow(
        build_partial_filters, "segment long, once binary, twice binary"
    )
    merged = partials.groupBy("segment").applyInArrow(
        _merge_filter_segment, "segment long, twice binary"
    )
    seen_twice = BroadcastValue(
        spark,
        np.frombuffer(
            b"".join(row.twice for row in sorted(merged.collect())), np.uint8
        ),
    )

    def is_possible_duplicate(values: pa.Array) -> pa.Array:
        offsets, masks = _get_byte_offsets_and_masks(_get_bit_positions(values, size))
        return pa.array((seen_twice.value[offsets] & masks).all(axis=0))

    return apply_arrow_udf(is_possible_duplicate, "boolean", hashes)


def _get_bit_positions(hashes: pa.Array, size: int) -> np.ndarray:
    base_hashes = hashes.to_numpy().view(np.uint64)
    return (
        base_hashes + np.arange(_PROBES, dtype=np.uint64)[:, None] * mix(base_hashes)
    ) % (8 * size)


def _get_byte_offsets_and_masks(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bits >> 3, (1 << (bits & 7)).astype(np.uint8)


def _merge_filter_segment(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    once, twice = np.zeros((2, _SEGMENT_BYTES), np.uint8)
    for batch in batches:
        for row in batch.to_pylist():
            other_once = np.frombuffer(row["once"], np.uint8)
            twice |= np.frombuffer(row["twice"], np.uint8) | (once & other_once)
            once |= other_once
    yield pa.record_batch({"segment": [key[0].as_py()], "twice": [twice.tobytes()]})
