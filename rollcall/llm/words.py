"""Vectorized word tokenization, hashing and span removal for batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from rollcall.llm.batches import sizes_to_offsets

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONGEST_VECTORIZED_WORD = 32

# Half-open ranges of word indices, as a Python type and a Spark schema.
Span = tuple[int, int]
SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def doubling_steps(size: int) -> Iterable[int]:
    """Yield the offsets that grow a window from 1 to ``size`` elements by combining it with a shifted window."""
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        yield step
        covered += step


def to_span_lists(column: pa.Array) -> list[list[Span]]:
    return [
        [(span["start"], span["end"]) for span in text_spans]
        for text_spans in column.to_pylist()
    ]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


class TokenizedTexts:
    """A batch of UTF-8 texts split into words, which are indexed consecutively across the batch.

    Text ``i`` has ``counts[i]`` words, starting at index ``first[i]``. ``fold_case`` lowercases ASCII letters only.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        separators: bytes = WHITE_SPACE,
        fold_case: bool = False,
    ):
        self._texts = texts
        self._text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        data = b" ".join([b"", *texts, b" " * 8])
        self._data = data.lower() if fold_case else data
        is_word_byte = np.frombuffer(
            self._data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._starts = boundaries[0::2] + 1
        self._ends = boundaries[1::2] + 1
        self.first = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def _hashes(self) -> np.ndarray:
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        starts = self._starts
        lengths = self._ends - self._starts
        hashes = mix(
            uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONGEST_VECTORIZED_WORD, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix(mix(hashes[pending]) ^ chunk)
            pending = pending[remaining_bytes > 8]
        hashes[pending] = np.array(
            [xxh3_64_intdigest(self.phrase(index, 1)) for index in pending], np.uint64
        )
        return hashes

    def run_hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of every n-gram of ``size`` words, including those that cross text boundaries."""
        hashes = self._hashes
        for step in doubling_steps(size):
            hashes = mix(hashes[:-step] * 0x9E3779B97F4A7C15 + hashes[step:])
        return hashes

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that lies within a single text."""
        return np.flatnonzero(
            np.arange(size, size + len(self._starts))
            <= np.repeat(self.first[1:], self.counts)
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every window of ``size`` words."""
        starts = self.window_starts(size)
        return starts, self.run_hashes(size)[starts]

    def phrase(self, start: int, size: int) -> bytes:
        """Return ``size`` consecutive words from index ``start``, joined by single spaces."""
        bounds = zip(
            self._starts[start : start + size].tolist(),
            self._ends[start : start + size].tolist(),
        )
        return b" ".join(self._data[left:right] for left, right in bounds)

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words, each followed by a space, and their byte offsets (see ``sizes_to_offsets``)."""
        data = np.frombuffer(self._data, np.uint8).copy()
        data[self._ends] = ord(" ")
        deltas = np.zeros(len(data), np.int8)
        deltas[self._starts] = 1
        deltas[self._ends + 1] -= 1
        keep_mask = np.cumsum(deltas, dtype=np.int8).view(bool)
        return data[keep_mask].tobytes(), sizes_to_offsets(
            self._ends - self._starts + 1
        ).astype(np.uint32)

    def cut(self, spans: Sequence[Sequence[Span]]) -> tuple[pa.Array, pa.Array]:
        """Remove already merged spans from each text. Return the removed word counts and the remaining texts."""
        removed_counts = pa.array(
            [sum(end - start for start, end in text_spans) for text_spans in spans],
            pa.int64(),
        )
        return removed_counts, pa.array(
            [self.without(index, text_spans) for index, text_spans in enumerate(spans)]
        ).view(pa.string())

    def without(self, index: int, spans: Sequence[Span]) -> bytes:
        """Return text ``index`` with the already merged word spans and their trailing separators removed."""
        text = self._texts[index]
        if not spans:
            return text
        starts = (
            self._starts[self.first[index] : self.first[index + 1]]
            - self._text_starts[index]
        )
        bounds = [0, *np.append(starts, len(text))[np.ravel(spans)].tolist(), len(text)]
        return b"".join(
            text[left:right] for left, right in zip(bounds[0::2], bounds[1::2])
        )


class KeySet:
    """Sorted 64-bit hashes with a bitmap prefilter that rejects most misses before the binary search."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._shift = 64 - (len(keys).bit_length() + 4)
        self._present = np.zeros(1 << (64 - self._shift), bool)
        self._present[keys >> self._shift] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching probes and the index of each match in the original keys."""
        candidate_indices = np.flatnonzero(
            self._present[(probes >> self._shift).view(np.int64)]
        )
        candidates = probes[candidate_indices]
        slots = np.minimum(np.searchsorted(self._keys, candidates), len(self._keys) - 1)
        is_match = self._keys[slots] == candidates
        return candidate_indices[is_match], self._order[slots[is_match]]
