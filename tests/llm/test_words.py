import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from rollcall.llm.words import KeySet, TokenizedTexts, merge_spans, mix

TEXTS = st.lists(
    st.text("aAé\x00 \n", max_size=12) | st.text("ab", max_size=70),
    min_size=1,
    max_size=5,
)


@given(TEXTS, st.integers(1, 4))
def test_window_hashes_are_equal_iff_words_are_equal(texts, window_size):
    encoded_texts = [text.encode() for text in texts]
    words_per_doc = [text.lower().split() for text in encoded_texts]
    expected = [
        b" ".join(doc_words[start : start + window_size])
        for doc_words in words_per_doc
        for start in range(len(doc_words) - window_size + 1)
    ]
    tokenized = TokenizedTexts(encoded_texts, fold_case=True)
    starts, hashes = tokenized.windows(window_size)
    assert [tokenized.phrase(start, window_size) for start in starts] == expected
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_removing_spans_preserves_remaining_whitespace():
    tokenized = TokenizedTexts([b"skip me", b" a b\nc  d e\n"])
    assert merge_spans([(4, 5), (1, 2), (2, 3), (1, 2)]) == [(1, 3), (4, 5)]
    assert tokenized.without(1, [(1, 3), (4, 5)]) == b" a d "
    assert tokenized.without(1, [(0, 1)]) == b" b\nc  d e\n"


@given(st.sets(st.integers(0, 50)), st.lists(st.integers(0, 50)))
def test_key_set_lookup_returns_exact_matches(keys, probes):
    keys = list(keys)
    probe_indexes, key_indexes = KeySet(mix(np.array(keys, np.uint64))).find(
        mix(np.array(probes, np.uint64))
    )
    assert list(zip(probe_indexes, key_indexes)) == [
        (index, keys.index(probe))
        for index, probe in enumerate(probes)
        if probe in keys
    ]
