"""Dealing words into classes so that a class bigram model fits a corpus as well as possible.

The exchange algorithm takes a word out of its class and puts it where the likelihood gains most. It is distributed
as by Uszkoreit and Brants (2008): words are stored in shards, with their neighbours, and in each round half of the
shards move their words against the last round's classes. Only each word's class, which takes a byte for up to 256
classes, and the class bigram counts are collected and broadcast. The shards follow from the vocabulary alone, so the
classes do not depend on the cluster.

Words are numbers. The first ``FIXED`` of them keep a class of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit

from rollcall.llm.batches import (
    BroadcastValue,
    map_batches,
    sizes_to_offsets,
    pack,
    find_run_starts,
    unpack,
)
from rollcall.llm.frames import staging
from rollcall.operators.frames import union_all

FIXED = 2

# There are two shards for so many neighbours that the words can have between them, which bounds a task's memory.
_CELLS_PER_SHARD = 4_000_000
_TOKENS_PER_SALT = 100_000
_MAX_BANDS = 256
# Infrequent words move side by side, in blocks that hold too few of all tokens to shift the class counts much.
_BLOCK_WORDS = 32
_BLOCK_SHARE = 1e-4

BigramExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


class _Shard(NamedTuple):
    """Some words, how often each follows itself, and for each a run of the others after it and one of those before."""

    words: np.ndarray
    doubled: np.ndarray
    offsets: np.ndarray
    neighbours: np.ndarray
    counts: np.ndarray


def cluster_words(
    sources: Sequence[tuple[DataFrame, BigramExtractor]],
    frequencies: DataFrame,
    n_classes: int,
    rounds: int,
) -> tuple[np.ndarray, np.ndarray]:
    """The class of each word, and how often each class follows each other one, for the best round.

    A source is a table with a function that gives the first and second words of the bigrams in a batch of it.
    ``frequencies`` has the ``number`` of every word, from 0 on, and its ``count``. Words start out dealt in turn.
    """
    n_words = frequencies.count()
    cells = 2 * frequencies.agg(F.sum(least("count", lit(n_words)))).first()[0]
    shards = 2 * (cells // _CELLS_PER_SHARD + 1)
    labels = np.arange(n_classes, dtype=np.min_scalar_type(n_classes - 1))
    classes = np.concatenate(
        (labels[:FIXED], np.tile(labels[FIXED:], ceil(n_words / (n_classes - FIXED))))
    )[:n_words]
    with staging() as stage:
        neighbours = stage(
            _build_adjacency_shards(sources, frequencies, n_words, shards)
        )
        bigrams = _count_class_bigrams(neighbours, classes, n_classes)
        best = classes, bigrams
        for turn in range(rounds):
            classes = _run_exchange_step(
                neighbours.filter(col("shard") % 2 == turn % 2), classes, bigrams
            )
            bigrams = _count_class_bigrams(neighbours, classes, n_classes)
            best = max(
                best, (classes, bigrams), key=lambda result: log_likelihood(result[1])
            )
    return best


def log_likelihood(bigrams: np.ndarray) -> float:
    """The part of the corpus's log likelihood that depends on the classes."""
    return (
        _x_log_x(bigrams).sum()
        - _x_log_x(bigrams.sum(axis=0)).sum()
        - _x_log_x(bigrams.sum(axis=1)).sum()
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _build_adjacency_shards(
    sources: Sequence[tuple[DataFrame, BigramExtractor]],
    frequencies: DataFrame,
    n_words: int,
    shards: int,
) -> DataFrame:
    """A row for each ``shard``, with the packed fields of a ``_Shard``.

    A cell stands for a word, a side and a neighbour. Each batch sends a packed row of cell counts to each band of
    shards. They are added up in two steps, the first of which is spread over more tasks the more tokens a band has.
    """
    shard_cells = ceil(n_words / shards) * 2 * n_words
    span = ceil(shards / _MAX_BANDS)
    salts = np.ones(_MAX_BANDS, np.int64)
    for band, tokens in (
        frequencies.groupBy(floor(col("number") % shards / span)).sum("count").collect()
    ):
        salts[band] = span * (1 + int(np.sqrt(tokens / span / _TOKENS_PER_SALT)))

    def row_start(words: np.ndarray) -> np.ndarray:
        rows, owners = np.divmod(words, shards)
        return owners * shard_cells + rows * 2 * n_words

    def count(bigrams_of: BigramExtractor, batch: pa.RecordBatch) -> pa.RecordBatch:
        first, second = bigrams_of(batch)
        cells = np.concatenate(
            (row_start(first) + second, row_start(second) + n_words + first)
        )
        bands, *packed = _pack_cell_counts(
            *np.unique(cells, return_counts=True), span * shard_cells
        )
        return pa.record_batch(
            [bands, first.sum() % salts[bands], *packed],
            ["band", "salt", "cells", "counts"],
        )

    def combine(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            _pack_cell_counts(*_sum_cell_counts(batches), shard_cells),
            ["shard", "cells", "counts"],
        )

    def by_word(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        cells, counts = _sum_cell_counts(batches)
        words = np.arange(key[0].as_py(), n_words, shards)
        runs, neighbours = np.divmod(cells % shard_cells, n_words)
        is_other = neighbours != words[runs // 2]
        doubled = np.zeros_like(words)
        doubled[runs[~is_other] // 2] = counts[~is_other]
        offsets = sizes_to_offsets(
            np.bincount(runs[is_other], minlength=2 * len(words))
        )
        shard = _Shard(words, doubled, offsets, neighbours[is_other], counts[is_other])
        yield pa.record_batch(
            [[key[0].as_py()], *([pack(field)] for field in shard)],
            ["shard", *shard._fields],
        )

    schema = "band long, salt long, cells binary, counts binary"
    return (
        union_all(
            [
                map_batches(rows, partial(count, bigrams_of), schema)
                for rows, bigrams_of in sources
            ]
        )
        .groupBy("band", "salt")
        .applyInArrow(combine, "shard long, cells binary, counts binary")
        .groupBy("shard")
        .applyInArrow(
            by_word,
            ", ".join(["shard long", *(f"{field} binary" for field in _Shard._fields)]),
        )
    )


def _pack_cell_counts(
    cells: np.ndarray, counts: np.ndarray, size: int
) -> list[np.ndarray | pa.Array]:
    """The ranges of ``size`` cells that ordered cells fall into, and the packed cells and counts of each."""
    heads = find_run_starts(cells // size)
    columns = (
        pa.array(map(pack, np.split(column, heads)[1:]), pa.binary())
        for column in (cells, counts)
    )
    return [cells[heads] // size, *columns]


def _sum_cell_counts(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells of packed rows, in order, and their total counts."""
    cells = counts = np.empty(0, np.int64)
    for batch in batches:
        cells = np.concatenate([cells, *map(unpack, batch["cells"].to_pylist())])
        counts = np.concatenate([counts, *map(unpack, batch["counts"].to_pylist())])
        order = np.argsort(cells, kind="stable")
        heads = find_run_starts(cells[order])
        cells = cells[order[heads]]
        counts = np.add.reduceat(counts[order], heads)
    return cells, counts


def _unpack_shards(batch: pa.RecordBatch) -> Iterator[_Shard]:
    return (
        _Shard(*(unpack(row[field]) for field in _Shard._fields))
        for row in batch.to_pylist()
    )


def _count_context_classes(
    shard: _Shard, start: int, end: int, classes: np.ndarray, n_classes: int
) -> tuple[np.ndarray, ...]:
    """Per word of a block: how often others of each class come after and before it, and how often it follows itself."""
    offsets = shard.offsets[2 * start : 2 * end + 1]
    n_runs = 2 * (end - start)
    own = slice(offsets[0], offsets[-1])
    cells = (
        np.repeat(np.arange(n_runs) * n_classes, np.diff(offsets))
        + classes[shard.neighbours[own]]
    )
    by_class = np.bincount(cells, shard.counts[own], n_runs * n_classes).reshape(
        -1, 2, n_classes
    )
    return by_class[:, 0], by_class[:, 1], shard.doubled[start:end]


def _count_word_class_bigrams(
    targets: np.ndarray, after: np.ndarray, before: np.ndarray, doubled: np.ndarray
) -> np.ndarray:
    """Per word, the class bigrams that it takes part in as a member of its target class."""
    words = np.arange(len(targets))
    bigrams = np.zeros((*after.shape, after.shape[1]))
    bigrams[words, targets] = after
    bigrams[words, :, targets] += before
    bigrams[words, targets, targets] += doubled
    return bigrams


def _count_class_bigrams(
    neighbours: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    shared = BroadcastValue(neighbours.sparkSession, classes)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        sums = np.zeros((n_classes, n_classes))
        for shard in _unpack_shards(batch):
            own = shared.value[shard.words].astype(np.int64)
            runs = (2 * own[:, None] + np.arange(2)).ravel()
            cells = (
                np.repeat(runs * n_classes, np.diff(shard.offsets))
                + shared.value[shard.neighbours]
            )
            sums += np.bincount(cells, shard.counts, 2 * sums.size).reshape(
                -1, 2, n_classes
            )[:, 0]
            sums += np.diag(np.bincount(own, shard.doubled, n_classes))
        return pa.record_batch(
            [*np.nonzero(sums), sums[sums != 0]], ["first", "second", "count"]
        )

    partial_counts = map_batches(
        neighbours, count, "first long, second long, count double"
    )
    bigrams = np.zeros((n_classes, n_classes))
    for first, second, total in (
        partial_counts.groupBy("first", "second").sum("count").collect()
    ):
        bigrams[first, second] = total
    shared.release()
    return bigrams


def exchange_gains(
    bigrams: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    doubled: np.ndarray | int,
) -> np.ndarray:
    """By how much ``log_likelihood`` rises if a word that is in no class joins each class, up to a constant.

    With a leading axis on all arguments, the gains are those of several words, each on its own.
    """
    present = _x_log_x(bigrams)
    each = np.arange(after.shape[-1])
    doubled = np.asarray(doubled)[..., None]
    changes = (
        _x_log_x(bigrams + after[..., None, :])
        - present
        + (_x_log_x(bigrams + before[..., None]) - present).mT
    )
    changes[..., each, each] = (
        _x_log_x(bigrams[..., each, each] + after + before + doubled)
        - present[..., each, each]
    )
    sizes = bigrams.sum(axis=-1) + before
    own_size = after.sum(axis=-1, keepdims=True) + doubled
    return changes.sum(axis=-1) - 2 * (_x_log_x(sizes + own_size) - _x_log_x(sizes))


def _find_best_classes(
    shard: _Shard, classes: np.ndarray, bigrams: np.ndarray
) -> np.ndarray:
    """The best class of each word, given the moves of the blocks before its own."""
    classes = classes.copy()
    rows = np.arange(len(shard.words))
    tokens_before = (
        sizes_to_offsets(shard.counts)[shard.offsets[2 * rows]] / 2
        + sizes_to_offsets(shard.doubled)[rows]
    )
    starts = find_run_starts(
        shard.words < FIXED,
        rows // _BLOCK_WORDS,
        tokens_before // (_BLOCK_SHARE * bigrams.sum()),
    )
    for start, end in pairwise([*starts, len(rows)]):
        if (words := shard.words[start:end])[0] >= FIXED:
            profiles = _count_context_classes(shard, start, end, classes, len(bigrams))
            leaving = _count_word_class_bigrams(classes[words], *profiles)
            classes[words] = FIXED + exchange_gains(bigrams - leaving, *profiles)[
                :, FIXED:
            ].argmax(axis=1)
            bigrams = (
                bigrams
                - leaving.sum(axis=0)
                + _count_word_class_bigrams(classes[words], *profiles).sum(axis=0)
            )
    return classes[shard.words]


def _run_exchange_step(
    neighbours: DataFrame, classes: np.ndarray, bigrams: np.ndarray
) -> np.ndarray:
    """The classes after each of these shards has moved its words, unaware of the other shards' moves."""
    shared = BroadcastValue(neighbours.sparkSession, classes)

    def move(batch: pa.RecordBatch) -> pa.RecordBatch:
        targets = [
            pack(_find_best_classes(shard, shared.value, bigrams))
            for shard in _unpack_shards(batch)
        ]
        return pa.record_batch({"words": batch["words"], "targets": targets})

    moved = classes.copy()
    for words, targets in map_batches(
        neighbours, move, "words binary, targets binary"
    ).collect():
        moved[unpack(words)] = unpack(targets)
    shared.release()
    return moved
