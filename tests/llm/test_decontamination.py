import pickle
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm.decontamination import WindowIndex, find_contamination
from rollcall.llm.words import TokenizedTexts
from rollcall.operators.frames import create_literal_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    lowercase_ascii,
    prose,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated", "kept_text")


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def by_hand(text, items):
    doc_tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_tokens = tokenize(item_text)
        size = min(13, len(item_tokens))
        ngrams = {
            tuple(item_tokens[start : start + size])
            for start in range(len(item_tokens) - size + 1)
        } - {()}
        for start in range(len(doc_tokens)):
            if tuple(doc_tokens[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    clean_tokens = [
        token
        for position, token in enumerate(doc_tokens)
        if position not in hit_positions
    ]
    return (
        len(doc_tokens),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        0 < len(hit_positions) >= len(doc_tokens) / 20,
        clean_tokens,
    )


@pytest.mark.parametrize(
    "max_shard_bytes",
    [10**6, 300, 150],
    ids=["one shard", "two shards", "several shards"],
)
def test_edge_case_and_random_rows_match_brute_force(
    spark, either_plan, max_shard_bytes
):
    rng = random.Random(1)
    items = [
        (9, prose(1, 30)),
        (10, prose(1, 13)),
        (11, prose(2, 12)),
        (11, "One"),
        (None, prose(3, 20)),
    ]
    items += [
        (12, "é É"),
        (13, None),
        (14, "?!"),
        (9, prose(1, 30)),
        (15, "😀 漢字"),
        (16, "la " * 14),
    ]
    fragments = [
        prose(1, 20),
        prose(1, 12),
        prose(2, 12).upper().replace(" ", "-_\n"),
        prose(3, 15),
        "é É",
        "É é",
    ]
    texts = [*EDGE_CASE_TEXTS, f"{prose(4, 50_000)} {prose(1, 13)}"]
    texts += [
        ", ".join([*rng.choices(fragments, k=2), prose(seed, rng.randrange(600))])
        for seed in range(5, 60)
    ]
    rows = [*enumerate(texts), (None, fragments[0]), (4, "one")]

    docs_df = with_clashing_columns(
        documents(spark, rows), "hit_spans", *RESULT_COLUMNS
    )
    result_df = find_contamination(
        docs_df, benchmark(spark, items), max_shard_bytes=max_shard_bytes
    )
    actual = [
        (*row[:-1], tokenize(row[-1]))
        for row in collect_sorted_rows(result_df, "doc_id", *RESULT_COLUMNS)
    ]
    assert_same_rows(actual, [(doc_id, *by_hand(text, items)) for doc_id, text in rows])
    assert_other_columns_preserved(result_df)


def test_five_percent_contamination_threshold_is_inclusive(spark):
    docs_df = documents(
        spark,
        [
            (n_words, f"{prose(1, 13)}. {prose(2, n_words - 13)}")
            for n_words in (260, 261)
        ],
    )
    result_df = find_contamination(docs_df, benchmark(spark, [(1, prose(1, 13))]))
    assert collect_sorted_rows(
        result_df, "doc_id", "contaminated", "hit_spans", "kept_text"
    ) == [
        (n_words, n_words == 260, [{"start": 0, "end": 13}], prose(2, n_words - 13))
        for n_words in (260, 261)
    ]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr("rollcall.llm.words.mix", np.zeros_like)
    index = WindowIndex(pa.table({"item_id": ["1"], "text": ["to be"]}), window=13)
    assert list(index.occurrences(TokenizedTexts([b"or not to be so"]))) == [
        (0, (2, 4), ["1"])
    ]


def test_additional_shards_materialize_hits_without_text(spark):
    docs_df = documents(spark, [(i, prose(i, 40)) for i in range(50)])
    result_df = find_contamination(
        docs_df, benchmark(spark, [(i, prose(i, 20)) for i in range(6)]), 13, 5, 300
    )
    materialized_df = spark.read.parquet(*result_df.inputFiles())
    assert (
        materialized_df.columns == ["doc_id", "text_hash", "hit_spans", "item_ids"]
        and 0 < materialized_df.count() <= 6
    )
    assert collect_sorted_rows(
        result_df.filter("contaminated"), "doc_id", "item_ids"
    ) == [(i, [str(i)]) for i in range(6)]


@pytest.mark.parametrize(
    ("text", "factor"),
    [(prose(1, 70_000), 5), ("a b " * 35_000, 11)],
    ids=["prose", "letters"],
)
def test_serialized_index_size_is_small_multiple_of_text_size(text, factor):
    index = WindowIndex(pa.table({"item_id": ["1"], "text": [text]}), window=13)
    assert len(pickle.dumps(index)) < factor * len(text)


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = documents(spark, [(1, "a b")])
    benchmark_df = benchmark(spark, [(1, "a b")])
    assert collect_sorted_rows(
        find_contamination(docs_df, benchmark_df.limit(0)), *RESULT_COLUMNS
    ) == [(2, 0, [], False, "a b")]
    assert find_contamination(docs_df.limit(0), benchmark_df).count() == 0
