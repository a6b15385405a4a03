"""Word-level suffix automaton over multiple passages that tracks the earliest document containing each match."""

from __future__ import annotations

import marshal
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import zstandard

from rollcall.llm.words import Span, merge_spans

# Sentinel between passages. Words are never empty, so a match cannot cross it.
_BOUNDARY = b""


class SuffixAutomaton(NamedTuple):
    """Per-state transitions, suffix link, longest substring length, and smallest doc ID containing the substrings."""

    edges: list[dict[bytes, int]]
    link: list[int]
    length: list[int]
    earliest: list[int]

    @classmethod
    def build(cls, passages: Iterable[tuple[int, bytes]]) -> SuffixAutomaton:
        """Build an automaton from ``(doc_id, text)`` passages, in time and space linear in the word count."""
        automaton = cls([{}], [-1], [0], [0])
        interned_words: dict[bytes, bytes] = {}
        last = 0
        for doc_id, text in sorted(passages):
            for word in (*text.split(), _BOUNDARY):
                last = automaton._extend(
                    last, interned_words.setdefault(word, word), doc_id
                )
        return automaton

    def _extend(self, state: int, word: bytes, doc_id: int) -> int:
        edges, link, length, earliest = self
        new_state = self._add_state({}, 0, length[state] + 1, doc_id)
        while state >= 0 and word not in edges[state]:
            edges[state][word] = new_state
            state = link[state]
        if state >= 0:
            link[new_state] = target = edges[state][word]
            if length[target] > length[state] + 1:
                clone = self._add_state(
                    edges[target].copy(),
                    link[target],
                    length[state] + 1,
                    earliest[target],
                )
                link[new_state] = link[target] = clone
                while state >= 0 and edges[state][word] == target:
                    edges[state][word] = clone
                    state = link[state]
        return new_state

    def _add_state(
        self, edges: dict[bytes, int], link: int, length: int, earliest: int
    ) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.earliest.append(earliest)
        return len(self.link) - 1

    def matching_statistics(self, text: bytes, doc_id: int) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, against documents earlier than ``doc_id``."""
        edges, link, length, earliest = self
        state = match_len = 0
        for word in text.split():
            while True:
                target = edges[state].get(word)
                if target is not None and earliest[target] < doc_id:
                    state, match_len = target, match_len + 1
                    break
                if state == 0:
                    break
                state = link[state]
                match_len = length[state]
            yield match_len

    def long_matches(self, text: bytes, doc_id: int, min_words: int) -> list[Span]:
        """Return the merged spans covered by matches of at least ``min_words`` words."""
        statistics = enumerate(self.matching_statistics(text, doc_id), 1)
        return merge_spans(
            {
                end - match_len: end
                for end, match_len in statistics
                if match_len >= min_words
            }.items()
        )

    def to_bytes(self) -> bytes:
        return zstandard.compress(marshal.dumps(tuple(self)), 1)

    @classmethod
    def from_bytes(cls, serialized: bytes) -> SuffixAutomaton:
        return cls(*marshal.loads(zstandard.decompress(serialized)))
