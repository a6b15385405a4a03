"""Shuffle small integer records by packing hundreds of them into each row.

Each task packs its records into one packet per destination. With millions of buckets that would degrade to one packet
per record, so fan-out is capped at ``MAX_FAN_OUT`` destinations per task. Above that, the shuffle takes multiple hops:
each bucket range has as many shuffle keys (``station``) as buckets, a sender writes to one key per range, and each
key's records are repartitioned into narrower ranges. Each key therefore receives about as much data as one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollcall.llm.batches import pack, find_run_starts, unpack

MAX_FAN_OUT = 4096
PACKET_SCHEMA = "station long, columns array<binary>"

# Parallel arrays. Unsigned arrays hold hashes and are sent uncompressed; signed arrays are compressed.
Records = Sequence[np.ndarray]


class ShuffleRouter:
    """Routes records to buckets. ``_spans`` holds the bucket range width at each hop, ending with 1."""

    def __init__(self, buckets: int):
        num_hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= buckets)
        self._buckets = buckets
        self._spans = [
            ceil(buckets ** (1 / num_hops)) ** hop for hop in reversed(range(num_hops))
        ]

    def send(self, hashes: np.ndarray, records: Records) -> pa.RecordBatch:
        """Build packets that route records to buckets by the high bits of their 64-bit hashes. Runs inside a task."""
        high_bits = (hashes >> 32).view(np.int64)
        return _build_packets(
            high_bits % self._buckets,
            records,
            self._spans[0],
            lane=int(high_bits.sum()),
        )

    def deliver(
        self, packets: DataFrame, reducer: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle packets to their buckets and apply ``reducer`` to each bucket's record columns."""

        def reduce_bucket(bucket: pa.Table) -> pa.Table:
            return reducer(*_unpack_packets(bucket)[1:])

        for span, next_span in zip(self._spans, self._spans[1:]):
            packets = _shuffle_packets(packets, span, next_span)
        return packets.groupBy("station").applyInArrow(reduce_bucket, schema)


def _shuffle_packets(packets: DataFrame, span: int, next_span: int) -> DataFrame:
    def forward_packets(group: pa.Table) -> pa.Table:
        shuffle_key, (offsets, *records) = group["station"][0].as_py(), _unpack_packets(
            group
        )
        return pa.table(
            _build_packets(
                shuffle_key - shuffle_key % span + offsets,
                records,
                next_span,
                lane=shuffle_key,
            )
        )

    return packets.groupBy("station").applyInArrow(forward_packets, PACKET_SCHEMA)


def _build_packets(
    buckets: np.ndarray, records: Records, span: int, lane: int
) -> pa.RecordBatch:
    """Build one packet per range of ``span`` buckets. Its first column holds each record's offset within the range."""
    range_ids, offsets = np.divmod(buckets, span)
    # A sender's range ids are few and consecutive, so their low 16 bits are unique and can be sorted in linear time.
    order = np.argsort(range_ids.astype(np.uint16), kind="stable")
    run_starts = find_run_starts(range_ids[order])
    chunks = (
        map(_encode_column, np.split(column[order], run_starts)[1:])
        for column in (offsets, *records)
    )
    columns = pa.array(zip(*chunks), pa.list_(pa.binary()))
    return pa.record_batch(
        [range_ids[order[run_starts]] * span + lane % span, columns],
        ["station", "columns"],
    )


def _unpack_packets(packets: pa.Table) -> list[np.ndarray]:
    return [
        np.concatenate(list(map(_decode_column, chunks)))
        for chunks in zip(*packets["columns"].to_pylist())
    ]


def _encode_column(column: np.ndarray) -> bytes:
    return column.dtype.char.encode() + (
        column.tobytes() if column.dtype.kind == "u" else pack(column)
    )


def _decode_column(encoded: bytes) -> np.ndarray:
    dtype = np.dtype(chr(encoded[0]))
    return (
        np.frombuffer(encoded[1:], dtype) if dtype.kind == "u" else unpack(encoded[1:])
    )
