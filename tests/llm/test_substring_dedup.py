import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcall.llm.substring_dedup import deduplicate_substrings
from rollcall.llm.suffix_automaton import SuffixAutomaton
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
    words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

LETTERS = st.text("abc", max_size=15)


def by_hand(rows, size):
    def get_ngrams(doc_words):
        return [
            tuple(doc_words[start : start + size])
            for start in range(len(doc_words) - size + 1)
        ]

    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id_by_ngram |= dict.fromkeys(get_ngrams(words(text)), doc_id)
    for doc_id, text in rows:
        doc_words = words(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(doc_words))
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(size)
        }
        yield doc_id, len(doc_words), len(removed_positions), [
            word
            for position, word in enumerate(doc_words)
            if position not in removed_positions
        ]


@given(
    st.lists(st.tuples(st.integers(-2, 2), LETTERS), max_size=5),
    LETTERS,
    st.integers(-2, 3),
)
def test_matching_statistics_return_longest_match_lengths_in_earlier_documents(
    passages, text, doc_id
):
    original_automaton = SuffixAutomaton.build(
        (passage_doc_id, " ".join(passage).encode())
        for passage_doc_id, passage in passages
    )
    earlier_text = "|".join(
        passage for passage_doc_id, passage in passages if passage_doc_id < doc_id
    )
    ends = range(1, len(text) + 1)
    expected = [
        max(size for size in range(end + 1) if text[end - size : end] in earlier_text)
        for end in ends
    ]
    automaton = SuffixAutomaton.from_bytes(original_automaton.to_bytes())
    assert (
        list(automaton.matching_statistics(" ".join(text).encode(), doc_id)) == expected
    )


@pytest.mark.parametrize(("size", "large"), [(1, False), (7, True), (50, False)])
def test_documents_with_overlapping_passages_match_brute_force(
    spark, request, size, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(size)
    source_words = prose(0, 20 * size, vocabulary=30).split()

    def sample_passage():
        start = rng.randrange(len(source_words))
        separator = rng.choice([" ", "\n"])
        passage = source_words[start : start + rng.randrange(2 * size)]
        return separator.join([*passage, str(rng.random())])

    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            " ".join(sample_passage() for _ in range(rng.randrange(6)))
            for _ in range(90)
        ),
    ]
    texts += [prose(1, 3 * size)] * 40 + [prose(1, 3 * size).upper()]
    rows = [(rng.choice([None, *range(-60, 60)]), text) for text in texts] + [
        (None, texts[-2])
    ]
    rows += rows[-50:-30]
    docs_df = with_clashing_columns(documents(spark, rows), "n_removed", "kept_text")
    result_df = deduplicate_substrings(docs_df, min_words=size, shard_words=8 * size)
    actual = [
        (*row[:-1], words(row[-1]))
        for row in collect_sorted_rows(
            result_df, "doc_id", "n_words", "n_removed", "kept_text"
        )
    ]
    assert_same_rows(actual, by_hand(rows, size))
    assert_other_columns_preserved(result_df)


def test_removes_fifty_word_duplicate_from_end_of_long_text(spark):
    long_text = prose(1, 120_000)
    below_threshold = prose(2, 49)
    at_threshold = prose(3, 50)
    rows = [
        (1, f"{long_text} {below_threshold} x {at_threshold}"),
        (2, f"{below_threshold} y\n{at_threshold}\nz"),
        (3, f"w {long_text}"),
    ]
    result_df = deduplicate_substrings(documents(spark, rows)).filter("n_removed > 0")
    assert collect_sorted_rows(result_df, "doc_id", "removed_spans", "kept_text") == [
        (2, [{"start": 50, "end": 100}], f"{below_threshold} y\nz"),
        (3, [{"start": 1, "end": 120_001}], "w "),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).count() == 0
