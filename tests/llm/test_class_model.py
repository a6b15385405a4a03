import random
import zlib
from collections import Counter
from itertools import pairwise
from math import log10

import numpy as np
import pytest

from rollcall.llm.class_model import score_texts, train_class_model
from rollcall.llm.exchange_clustering import exchange_gains, log_likelihood
from rollcall.llm.queries import class_model_scores
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    prose,
    with_clashing_columns,
    words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

END, UNSEEN = "\n", " "
GRAMMAR = [
    ["the", "a", "some"],
    ["cat", "dog", "fox", "owl"],
    ["sees", "likes", "chases"],
]


def tokens(text):
    return [*words(lowercase_ascii(text)), END]


def generate_sentences(seed, count):
    rng = random.Random(seed)
    return [
        " ".join(rng.choice(word_group) for word_group in GRAMMAR * rng.randrange(1, 9))
        for _ in range(count)
    ]


def unigram_score(counts, total, text):
    return sum(
        log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
        for token in tokens(text)
    )


def get_word_classes(model):
    return dict(model.vocabulary.select("word", "class").collect())


class ReferenceModel:
    """Reference class-based bigram model, computed from the training texts and word class assignments."""

    def __init__(self, texts, model):
        self.counts = Counter(token for text in texts for token in tokens(text))
        self.classes = dict.fromkeys([*self.counts, UNSEEN], 1) | {END: 0}
        self.classes |= get_word_classes(model)
        self.steps = Counter(
            pair
            for text in texts
            for pair in pairwise(map(self.class_of, [END, *tokens(text)]))
        )
        self.masses = Counter()
        for token, class_id in self.classes.items():
            self.masses[class_id] += self.counts[token] + 0.5

    def class_of(self, token):
        return self.classes.get(token, 1)

    def probability(self, prev_token, token):
        prev_class = self.class_of(prev_token)
        token_class = self.class_of(token)
        transition = (self.steps[prev_class, token_class] + 0.5) / sum(
            self.steps[prev_class, class_id] + 0.5 for class_id in self.masses
        )
        return transition * (self.counts[token] + 0.5) / self.masses[token_class]

    def scores(self, text):
        doc_tokens = tokens(text)
        score = sum(
            log10(self.probability(*pair)) for pair in pairwise([END, *doc_tokens])
        )
        n_known = sum(self.counts[token] > 0 for token in doc_tokens)
        return (
            len(doc_tokens),
            n_known,
            unigram_score(self.counts, self.counts.total(), text),
            score,
            10 ** (-score / len(doc_tokens)),
        )


def test_edge_case_scores_match_normalized_reference_model(spark, either_plan):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *generate_sentences(1, 30),
        *(prose(seed, 40, vocabulary=300) for seed in range(20)),
        "one",
        "one",
    ]
    model = train_class_model(
        documents(spark, enumerate(train_texts)), 6, 2, broadcast_words=50
    )
    reference = ReferenceModel(train_texts, model)
    for prev_token in (END, "cat", UNSEEN):
        assert sum(
            reference.probability(prev_token, token) for token in reference.classes
        ) == pytest.approx(1)

    rows = [
        *enumerate([*train_texts, prose(99, 50_000, vocabulary=400)]),
        (None, "The CAT"),
        (4, "one"),
    ]
    scored_df = score_texts(
        with_clashing_columns(documents(spark, rows), "score", "tail"), model
    )
    assert_same_rows(
        collect_sorted_rows(scored_df),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
    )


def test_exchange_clustering_learns_parts_of_speech_and_prefers_grammatical_text(spark):
    model = train_class_model(
        documents(spark, enumerate(generate_sentences(1, 200))), n_classes=5
    )
    classes = dict(zip(model.head["word"].to_pylist(), model.classes.tolist()))
    assert sorted(
        sorted({classes[word] for word in word_group}) for word_group in GRAMMAR
    ) == [[2], [3], [4]]

    scored_df = score_texts(
        documents(
            spark, [(1, "a fox sees the owl likes"), (2, "fox a the sees likes owl")]
        ),
        model,
    )
    (_, ordered_unigram, ordered_score), (_, scrambled_unigram, scrambled_score) = (
        collect_sorted_rows(scored_df, "doc_id", "unigram_score", "score")
    )
    assert (
        scrambled_score < scrambled_unigram == pytest.approx(ordered_unigram)
        and ordered_unigram < ordered_score
    )


def test_clusters_all_words_meeting_min_count_in_large_vocabulary(spark):
    texts = [f"the noun{n} will verb{n}" for n in range(11_000)] * 3
    model = train_class_model(
        documents(spark, enumerate([*texts, "seldom seldom"])), n_classes=8
    )
    assert model.bigrams[1].sum() == 2

    classes = get_word_classes(model)
    noun_classes, verb_classes = (
        {classes[f"{prefix}{n}"] for n in range(11_000)} for prefix in ("noun", "verb")
    )
    assert not noun_classes & verb_classes and [
        word for word in classes if classes[word] < 2
    ] == ["seldom"]


def test_joined_and_broadcast_vocabularies_give_same_classes_and_scores(
    spark, monkeypatch
):
    monkeypatch.setattr("rollcall.llm.exchange_clustering._CELLS_PER_SHARD", 1000)
    monkeypatch.setattr("rollcall.llm.exchange_clustering._MAX_BANDS", 3)
    texts = [
        *EDGE_CASE_TEXTS * 3,
        *generate_sentences(1, 30),
        *(prose(seed, 40, vocabulary=300) for seed in range(20)),
    ]
    docs_df = documents(spark, enumerate(texts))
    broadcast_model, joined_model = (
        train_class_model(docs_df, 6, 2, broadcast_words=size) for size in (1000, 0)
    )
    assert (
        get_word_classes(joined_model) == get_word_classes(broadcast_model)
        and get_word_classes(joined_model)["x" * 3000] >= 2
    )

    reference = ReferenceModel(texts, joined_model)
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(texts)]
    for model in (broadcast_model, joined_model):
        assert_same_rows(collect_sorted_rows(score_texts(docs_df, model)), expected)


def test_classes_are_independent_of_partitioning_and_batch_size(
    spark, request, monkeypatch
):
    monkeypatch.setattr("rollcall.llm.exchange_clustering._CELLS_PER_SHARD", 2000)
    docs_df = documents(
        spark, [(seed, prose(seed, 50, vocabulary=100)) for seed in range(60)]
    )
    single_batch_model = train_class_model(docs_df.coalesce(1), n_classes=8, rounds=2)
    request.getfixturevalue("as_if_large")
    assert (
        train_class_model(docs_df, n_classes=8, rounds=2).classes.tolist()
        == single_batch_model.classes.tolist()
    )


def test_exchange_gain_equals_log_likelihood_delta():
    rng = np.random.default_rng(1)
    word_ids = rng.integers(0, 8, 300)
    classes = rng.integers(0, 4, 8)

    def count_bigrams_after_move(target_class):
        counts = np.zeros((5, 5))
        class_ids = np.append(target_class, classes[1:])[word_ids]
        np.add.at(counts, (np.roll(class_ids, 1), class_ids), 1)
        return counts

    isolated_counts = count_bigrams_after_move(4)
    gains = exchange_gains(
        isolated_counts[:4, :4],
        isolated_counts[4, :4],
        isolated_counts[:4, 4],
        isolated_counts[4, 4],
    )
    likelihoods = np.array(
        [
            log_likelihood(count_bigrams_after_move(target_class))
            for target_class in range(4)
        ]
    )
    assert gains - gains[0] == pytest.approx(likelihoods - likelihoods[0])


def test_batched_exchange_gains_match_per_word_gains():
    rng = np.random.default_rng(1)
    batch_counts = [
        rng.integers(0, 9, shape) for shape in ((5, 4, 4), (5, 4), (5, 4), 5)
    ]
    assert exchange_gains(*batch_counts) == pytest.approx(
        np.array([exchange_gains(*word_counts) for word_counts in zip(*batch_counts)])
    )


def test_handles_empty_training_and_scoring_input(spark):
    docs_df = documents(spark, [(1, "two words")])
    model = train_class_model(docs_df.limit(0))
    assert_same_rows(
        collect_sorted_rows(score_texts(docs_df, model)),
        [(1, 3, 0, 0.0, 3 * log10(0.5), 2.0)],
    )
    assert score_texts(docs_df.limit(0), model).count() == 0


def test_class_model_beats_unigram_baseline_on_held_out_documents(corpus):
    texts = dict(corpus.sql("SELECT doc_id, text FROM documents"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    total = counts.total()
    scores = collect_sorted_rows(corpus.run(class_model_scores))
    expected = [
        (
            doc_id,
            doc_id in held_out_ids,
            len(tokens(text)),
            sum(counts[token] > 0 for token in tokens(text)),
            total,
        )
        + (unigram_score(counts, total, text),)
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:6] for row in scores], expected)
    gain_per_token = sum(row[6] - row[5] for row in scores if row[1]) / sum(
        row[2] for row in scores if row[1]
    )
    assert gain_per_token > 0.1
