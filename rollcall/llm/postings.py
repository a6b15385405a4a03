"""Group equal hashes across a corpus, shuffling only a few bytes per posting.

A posting is a hash, a document id and optional extra integers. There is about one per word, too many for a
row each, so they are packed into packets and shuffled to hash buckets.

Hashes can be arbitrarily skewed. If a hash repeats within a batch, its postings go to a bucket salted with their
smallest document id. Only that document's first and last postings also go to the unsalted bucket. Each document is
thus still colocated with an earlier one containing the hash, if any exists, and no hot key fills a bucket.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from rollcall.llm.batches import map_batches, find_run_starts, to_utf8_bytes
from rollcall.llm.parcels import PACKET_SCHEMA, Records, ShuffleRouter
from rollcall.llm.words import mix

POSTINGS_PER_BUCKET = 750_000
_BYTES_PER_WORD = 6

# Maps texts to postings, as parallel arrays: hashes, text indexes and any extra integer columns.
Extractor = Callable[[list[bytes]], tuple[np.ndarray, ...]]


def find_duplicate_postings(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of postings with duplicate keys and, for each, its key's posting with the smallest doc id."""
    order = np.argsort(keys)
    equals_next = np.diff(keys[order]) == 0
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[1:] = equals_next
    is_duplicate[:-1] |= equals_next
    duplicates = order[is_duplicate]
    starts = find_run_starts(keys[duplicates])
    sizes = np.diff(starts, append=len(duplicates))
    ids = doc_ids[duplicates]
    is_earliest = ids == np.repeat(np.minimum.reduceat(ids, starts), sizes)
    return duplicates, np.repeat(
        np.minimum.reduceat(np.where(is_earliest, duplicates, len(keys)), starts), sizes
    )


def address(
    keys: np.ndarray, doc_ids: np.ndarray, *extra_columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posting indexes to shuffle and their partition keys. Some are sent both salted and unsalted."""
    duplicates, earliest = find_duplicate_postings(keys, doc_ids)
    candidates = duplicates[doc_ids[duplicates] == doc_ids[earliest]]
    candidates = candidates[
        np.lexsort([column[candidates] for column in (*extra_columns, keys)])
    ]
    run_starts = find_run_starts(keys[candidates])
    representatives = np.union1d(candidates[run_starts], candidates[run_starts - 1])
    indexes = np.concatenate((np.arange(len(keys)), representatives))
    partition_keys = keys[indexes]
    partition_keys[duplicates] = mix(
        keys[duplicates] ^ mix(doc_ids[earliest].view(np.uint64))
    )
    return indexes, partition_keys


def _estimate_bucket_count(docs: DataFrame, per_word: float) -> int:
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        n_partitions,
        round(total_bytes / _BYTES_PER_WORD * per_word / POSTINGS_PER_BUCKET),
    )


def match_postings(
    docs: DataFrame,
    extract: Extractor,
    match: Callable[..., Records],
    aggregate: Callable[..., pa.Table],
    schema: str,
    per_word: float = 1.0,
    key_type: type = np.uint64,
) -> DataFrame:
    """Partition postings by hash to find matches, then aggregate the matches by document.

    ``match`` takes a bucket's keys, document ids and extra columns, and returns matches as integer columns, the
    first being the document id. ``aggregate`` takes all matches for a set of documents and returns output rows.

    ``per_word`` is the estimated number of postings per word and determines the bucket count. A narrower
    ``key_type`` shuffles only the low bits of each hash, which can cause collisions.
    """
    router = ShuffleRouter(_estimate_bucket_count(docs, per_word))

    def partition_by_hash(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, text_indexes, *extra_columns = extract(to_utf8_bytes(batch["text"]))
        columns = (batch["doc_id"].to_numpy()[text_indexes], *extra_columns)
        indexes, partition_keys = address(keys, *columns)
        return router.send(
            partition_keys,
            [column[indexes] for column in (keys.astype(key_type), *columns)],
        )

    def partition_by_document(*postings: np.ndarray) -> pa.Table:
        matches = match(*postings)
        return pa.table(router.send(mix(matches[0].view(np.uint64)), matches))

    packets = map_batches(
        docs.select("doc_id", "text"), partition_by_hash, PACKET_SCHEMA
    )
    return router.deliver(
        router.deliver(packets, partition_by_document, PACKET_SCHEMA), aggregate, schema
    )


def count_shared_postings(
    docs: DataFrame, extract: Extractor, per_word: float = 1.0
) -> DataFrame:
    """Return ``doc_id`` and ``n_shared``, an upper bound on the document's postings whose hash also occurs elsewhere.

    Documents that definitely have no shared postings are omitted.
    """

    def find_shared_doc_ids(keys: np.ndarray, doc_ids: np.ndarray) -> list[np.ndarray]:
        return [np.sort(doc_ids[find_duplicate_postings(keys, doc_ids)[0]])]

    def count(doc_ids: np.ndarray) -> pa.Table:
        return pa.table(
            list(np.unique(doc_ids, return_counts=True)), ["doc_id", "n_shared"]
        )

    return match_postings(
        docs,
        extract,
        find_shared_doc_ids,
        count,
        "doc_id long, n_shared long",
        per_word,
        np.uint32,
    )
