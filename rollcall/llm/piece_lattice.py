"""Vectorized Viterbi segmentation of equal-length words into SentencePiece pieces.

In a unigram model, the transition score is the piece's score. BPE scores are merge ranks, so maximizing their sum
does not reproduce BPE. However, a sequence of pieces is the BPE encoding of its text if and only if every adjacent
pair is unchanged when encoded in isolation. A BPE transition therefore scores 0 if its piece can follow the previous
one and -inf otherwise, and the only remaining path is the encoding that the model was trained with.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from rollcall.llm.piece_model import PieceModel
from rollcall.llm.words import KeySet, mix

# Sentinel for output positions at which no piece ends.
INSIDE = -1

_HASH_BASE = 0x9E3779B97F4A7C15
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1_048_573
_CHUNK_LENGTH = 240
# After this many distinct chunks, the rest of a word is searched in one batch, from frontiers predicted by a warm-up.
_MAX_SEQUENTIAL_CHUNKS = 8
_RUN_UP = 80


class _Frontier(NamedTuple):
    """Viterbi state per candidate start position: the best path's score and last piece, and the suffix hash."""

    score: np.ndarray
    piece: np.ndarray
    hashes: np.ndarray

    def of(self, word_slice: slice) -> _Frontier:
        return _Frontier(*(array[:, word_slice] for array in self))

    def key_with(self, char_hashes: np.ndarray) -> tuple[bytes, ...]:
        """Return the cache key for searching these characters from this frontier."""
        return tuple(array.tobytes() for array in (char_hashes, *self))


# The frontier after a chunk, plus the id and length of the best piece ending at each of its characters.
_SearchResult = tuple[_Frontier, np.ndarray, np.ndarray]


def hash_code_points(text: str) -> np.ndarray:
    """Return a 64-bit hash of each code point in the text."""
    return mix(np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + 1)


def _backtrack(size: np.ndarray) -> np.ndarray:
    """Return a mask of the positions reached by backtracking from the end of each word, using pointer doubling."""
    n_words = size.shape[1]
    backpointers = np.append(
        np.maximum(np.arange(size.size) - size.ravel() * n_words, -1), -1
    )
    ends = np.arange(size.size - n_words, size.size)
    while (prev_ends := backpointers[ends]).max() >= 0:
        ends = np.concatenate((ends, prev_ends[prev_ends >= 0]))
        backpointers = backpointers[backpointers]
    on_path = np.zeros(size.size, bool)
    on_path[ends] = True
    return on_path.reshape(size.shape)


class Lattice:
    """Viterbi lattice over a model's pieces, indexed by polynomial hash. ``missing`` is the out-of-vocabulary id."""

    def __init__(self, model: PieceModel):
        self.missing = len(model.surfaces)
        self._longest = max(len(text) for text, _ in model.pieces.values())
        powers = np.array(
            [pow(_HASH_BASE, size, 1 << 64) for size in range(self._longest + 1)],
            np.uint64,
        )
        self._ids = np.array(list(model.pieces), np.int32)
        texts, scores = zip(*model.pieces.values())
        sizes = np.array([len(text) for text in texts])
        ends = np.cumsum(sizes)
        terms = (
            hash_code_points("".join(texts))
            * powers[np.repeat(ends, sizes) - 1 - np.arange(ends[-1])]
        )
        self._hashes, self._shifts = np.zeros((2, self.missing + 1), np.uint64)
        self._hashes[self._ids], self._shifts[self._ids] = (
            np.add.reduceat(terms, ends - sizes),
            powers[sizes],
        )
        self._keys = KeySet(self._hashes[self._ids])
        self._scores = np.full(self.missing + 1, -np.inf, np.float32)
        self._scores[self._ids] = scores
        self._unknown_score = min(scores) - _UNKNOWN_PENALTY

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        ids = np.full(hashes.size, self.missing, np.int32)
        match_indexes, key_indexes = self._keys.find(hashes.ravel())
        ids[match_indexes] = self._ids[key_indexes]
        return ids.reshape(hashes.shape)

    def _step_scores(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self._scores[pieces]

    def best_paths(self, char_hashes: np.ndarray) -> np.ndarray:
        """Return the piece ending at each character on the best path, given a matrix with one word per column.

        Results are cached by frontier and chunk, which speeds up very long repetitive words. Other long words
        use speculative search.
        """
        word_length, n_words = char_hashes.shape
        frontier = self._start(n_words)
        piece, size = np.empty((2, word_length, n_words), np.int32)
        cache = {}
        for offset in range(0, word_length, _CHUNK_LENGTH):
            chunk = slice(offset, offset + _CHUNK_LENGTH)
            key = frontier.key_with(char_hashes[chunk])
            if key not in cache:
                cache[key] = self._advance(frontier, char_hashes[chunk])
                if len(cache) == _MAX_SEQUENTIAL_CHUNKS:
                    cache |= self._search_ahead(char_hashes[offset:])
            frontier, piece[chunk], size[chunk] = cache[key]
        return np.where(_backtrack(size), piece, INSIDE)

    def _start(self, n_words: int) -> _Frontier:
        zeros = np.zeros((1, n_words), np.int32)
        return _Frontier(
            zeros.astype(np.float32), zeros + self.missing, zeros.astype(np.uint64)
        )

    def _search_ahead(
        self, char_hashes: np.ndarray
    ) -> dict[tuple[bytes, ...], _SearchResult]:
        """Speculatively search all full chunks after the first in one batch, predicting frontiers from a warm-up.

        Frontiers depend mostly on recent characters, so most predictions are correct. Wrong ones are never looked up.
        """
        n_chunks = len(char_hashes) // _CHUNK_LENGTH
        n_words = char_hashes.shape[1]
        if n_chunks < 3:
            return {}
        stacked = np.hstack(np.split(char_hashes[: n_chunks * _CHUNK_LENGTH], n_chunks))
        warmup = stacked[-_RUN_UP:, :-n_words]
        chunks = stacked[:, n_words:]
        predicted = self._advance(self._start(chunks.shape[1]), warmup)[0]
        final, piece, size = self._advance(predicted, chunks)
        slices = (
            slice(offset, offset + n_words)
            for offset in range(0, chunks.shape[1], n_words)
        )
        return {
            predicted.of(s).key_with(chunks[:, s]): (
                final.of(s),
                piece[:, s],
                size[:, s],
            )
            for s in slices
        }

    def _advance(self, frontier: _Frontier, char_hashes: np.ndarray) -> _SearchResult:
        offset = len(frontier.score)
        words = np.arange(char_hashes.shape[1])
        score, piece, hashes = (
            np.vstack((array, np.zeros(char_hashes.shape, array.dtype)))
            for array in frontier
        )
        size = np.empty_like(piece)
        for end, char_hash in enumerate(char_hashes, offset):
            starts = slice(max(0, end - self._longest), end)
            hashes[starts] *= _HASH_BASE
            hashes[starts] += char_hash
            candidates = self._find(hashes[starts])
            scores = self._step_scores(piece[starts], candidates)
            scores[-1, candidates[-1] == self.missing] = self._unknown_score
            scores += score[starts]
            best = scores.argmax(axis=0)
            score[end], piece[end], size[end] = (
                scores[best, words],
                candidates[best, words],
                len(scores) - best,
            )
        tail = slice(-self._longest, None)
        return (
            _Frontier(score[tail] - score[-1], piece[tail], hashes[tail]),
            piece[offset:],
            size[offset:],
        )


class MergeLattice(Lattice):
    """Lattice for a BPE model, with the precomputed merge sequence of each piece.

    Before its k-th merge, which has score ``_merges[piece, k]``, a piece starts with the symbol ``_firsts[piece, k]``
    and ends with ``_lasts[piece, k]``.
    """

    def __init__(self, model: PieceModel):
        super().__init__(model)
        ids = {text: piece_id for piece_id, (text, _) in model.pieces.items()}
        scores = dict(model.pieces.values())
        self._merges = np.full((self.missing + 1, self._longest), -np.inf, np.float32)
        self._firsts, self._lasts = np.full(
            (2, self.missing + 1, self._longest), self.missing, np.int32
        )
        self._is_reachable = np.zeros(self.missing + 1, bool)
        for text, piece_id in ids.items():
            symbols = list(text)
            for step in range(len(text)):
                self._firsts[piece_id, step] = ids.get(symbols[0], self.missing)
                self._lasts[piece_id, step] = ids.get(symbols[-1], self.missing)
                pair_scores = [
                    scores.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                if (best_score := max(pair_scores, default=-np.inf)) == -np.inf:
                    break
                self._merges[piece_id, step], pos = best_score, pair_scores.index(
                    best_score
                )
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._is_reachable[piece_id] = len(symbols) == 1
        self._verdicts: np.ndarray | None = None

    def _step_scores(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(self._is_reachable[pieces])
        is_valid = self._can_follow(
            prev_pieces.ravel()[candidates], pieces.ravel()[candidates]
        )
        scores = np.full(pieces.size, -np.inf, np.float32)
        scores[candidates[is_valid]] = 0
        return scores.reshape(pieces.shape)

    def _can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Memoize ``_stay_apart`` in a fixed-size cache whose entries pack a pair id and a result bit."""
        if self._verdicts is None:
            self._verdicts = np.full(_PAIR_CACHE_SIZE, -1, np.int64)
        pair_ids = left.astype(np.int64) * self.missing + right
        entries = self._verdicts[pair_ids % _PAIR_CACHE_SIZE]
        if (misses := np.flatnonzero(entries >> 1 != pair_ids)).size:
            new_ids, inverse = np.unique(pair_ids[misses], return_inverse=True)
            new_entries = new_ids << 1 | self._stay_apart(
                *np.divmod(new_ids, self.missing)
            )
            self._verdicts[new_ids % _PAIR_CACHE_SIZE], entries[misses] = (
                new_entries,
                new_entries[inverse],
            )
        return (entries & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check that no merge crosses each pair's boundary by replaying merges by score, leftmost first on ties."""
        is_valid = np.ones(len(left), bool)
        pairs = np.flatnonzero(left != self.missing)
        state = np.stack(
            [
                pairs,
                left[pairs],
                right[pairs],
                np.zeros_like(pairs),
                np.zeros_like(pairs),
            ]
        )
        while state.size:
            pairs, left, right, left_step, right_step = state
            last = self._lasts[left, left_step]
            first = self._firsts[right, right_step]
            boundary_score = self._scores[
                self._find(
                    self._hashes[last] * self._shifts[first] + self._hashes[first]
                )
            ]
            left_score = self._merges[left, left_step]
            right_score = self._merges[right, right_step]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_valid[pairs[crosses_boundary]] = False
            left_step += left_score >= right_score
            right_step += left_score < right_score
            state = state[
                :, ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return is_valid
