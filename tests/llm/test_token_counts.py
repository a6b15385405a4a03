import random

from sentencepiece import SentencePieceProcessor

from rollcall.llm.piece_encoding import count_tokens
from rollcall.llm.queries import token_length_histogram
from rollcall.llm.token_counts import (
    build_length_histogram,
    length_quantiles,
    truncated_totals,
)
from rollcall.operators.frames import create_literal_df
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support.compare import assert_same_rows, collect_sorted_rows


def by_hand(lengths):
    for limit in set(lengths):
        lengths_over_limit = [length for length in lengths if length > limit]
        totals = (
            lengths.count(limit),
            len(lengths_over_limit),
            sum(lengths_over_limit),
            len(lengths),
            sum(lengths),
        )
        yield limit, *totals, 1 - len(lengths_over_limit) / len(lengths), sum(
            min(length, limit) for length in lengths
        )


def test_histogram_quantiles_and_truncated_totals_match_brute_force(spark):
    rng = random.Random(1)
    raw_lengths = [
        None,
        3 * 10**9,
        *[1024] * 98,
        *(int(rng.lognormvariate(7, 1.5)) for _ in range(900)),
    ]
    lengths = sorted(length or 0 for length in raw_lengths)
    lengths_df = create_literal_df(
        spark, [(length,) for length in raw_lengths], "n_tokens long"
    )
    histogram_df = build_length_histogram(
        with_clashing_columns(lengths_df, "band", "n_documents", "tokens")
    )
    assert_same_rows(collect_sorted_rows(histogram_df), by_hand(lengths))

    assert dict(
        collect_sorted_rows(length_quantiles(histogram_df, [0, 0.25, 0.5, 0.999, 1]))
    ) == {
        quantile: lengths[index]
        for quantile, index in {0: 0, 0.25: 249, 0.5: 499, 0.999: 998, 1: 999}.items()
    }
    limits = [0, 1, 1023, 1024, 1025, 8192, 10**10]
    retained_tokens = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    assert collect_sorted_rows(truncated_totals(histogram_df, limits)) == [
        (
            limit,
            sum(length > limit for length in lengths),
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
        )
        for limit in limits
    ]


def test_limit_below_min_length_truncates_all_documents_and_empty_input_returns_no_rows(
    spark,
):
    lengths_df = create_literal_df(spark, [(5,), (9,)], "n_tokens long")
    assert collect_sorted_rows(
        truncated_totals(build_length_histogram(lengths_df), [2])
    ) == [(2, 2, 4, 10)]
    assert build_length_histogram(lengths_df.limit(0)).count() == 0


def test_counts_edge_case_and_duplicate_rows(spark, model_path):
    tokenizer = SentencePieceProcessor(model_file=str(model_path))
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(1, 100_000)]
    docs_df = with_clashing_columns(
        documents(spark, [(None, text) for text in texts]), "n_tokens"
    )
    lengths = [len(tokenizer.encode(text or "")) for text in texts]
    assert_same_rows(
        collect_sorted_rows(build_length_histogram(count_tokens(docs_df, model_path))),
        by_hand(lengths),
    )


def test_generated_corpus_token_lengths_match_sentencepiece(corpus, model_path):
    tokenizer = SentencePieceProcessor(model_file=str(model_path))
    lengths = [
        len(tokenizer.encode(text or ""))
        for (text,) in corpus.sql("SELECT text FROM documents")
    ]
    assert_same_rows(
        collect_sorted_rows(corpus.run(token_length_histogram)), by_hand(lengths)
    )
