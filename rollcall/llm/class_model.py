"""Score texts with a class-based bigram language model (Brown et al., 1992).

A token's probability is P(class | previous class) * P(token | class). Texts are split on ASCII whitespace, with A-Z
lowercased, and terminated by an end marker, which also serves as the context of a text's first word. Additive
smoothing adds 0.5 to the count of every class transition, every observed token and a single unknown token that
represents all out-of-vocabulary words.

Every word that meets a minimum count is clustered. Rarer words have too little context to cluster, so they share one
class but keep their exact counts. The vocabulary size is unbounded: in both training and scoring, its head (the most
frequent words) is broadcast and its tail is joined, so looking up frequent words never requires a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from rollcall.llm.batches import (
    BroadcastValue,
    apply_arrow_udf,
    map_batches,
    sizes_to_offsets,
    struct_array,
)
from rollcall.llm.exchange_clustering import FIXED, BigramExtractor, cluster_words
from rollcall.llm.frames import (
    Stage,
    lookup,
    staging,
    text_or_empty,
    with_struct_fields,
)
from rollcall.operators.frames import create_literal_df
from rollcall.storage.scratch import materialize

_ADDITIVE_SMOOTHING = 0.5
# Longer words stay in the tail regardless of frequency, which bounds the size of the broadcast head.
_MAX_HEAD_WORD_BYTES = 64
# The two word IDs reserved by the clustering, which are also their class IDs.
_END, _RARE = range(FIXED)
# Placeholder for the ID or class of a tail word until the join resolves it.
_UNRESOLVED = -1
# A text's tail words, and the first and second tokens of every bigram that contains one.
_TAIL_FIELDS = "tail array<string>, first array<int>, second array<int>"


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    * ``vocabulary``: a materialized table of every ``word`` with its ``count`` and ``class``.
    * ``head``: the most frequent words in the vocabulary.
    * ``classes``: the class of each head word.
    * ``members``: the number of vocabulary words in each class.
    * ``bigrams``: the class bigram count matrix.
    """

    vocabulary: DataFrame
    head: pa.Table
    classes: np.ndarray
    members: np.ndarray
    bigrams: np.ndarray

    @property
    def n_words(self) -> int:
        return int(self.members.sum())

    @property
    def n_tokens(self) -> int:
        return int(self.bigrams.sum())

    @property
    def n_texts(self) -> int:
        return int(self.bigrams[_END].sum())

    def class_masses(self) -> np.ndarray:
        """Return the smoothed token count of each class."""
        class_sizes = self.members.copy()
        class_sizes[[_END, _RARE]] += 1
        return self.bigrams.sum(axis=0) + _ADDITIVE_SMOOTHING * class_sizes

    def step_scores(self) -> np.ndarray:
        """Return the transition score for each pair of classes.

        The score is the second token's log10 probability minus the log10 of its smoothed count.
        """
        class_totals = self.class_masses()
        smoothed = self.bigrams + _ADDITIVE_SMOOTHING
        transition_probs = smoothed / smoothed[:, class_totals > 0].sum(
            axis=1, keepdims=True
        )
        return np.log10(
            transition_probs / np.maximum(class_totals, _ADDITIVE_SMOOTHING)
        )


def train_class_model(
    docs: DataFrame,
    n_classes: int = 32,
    rounds: int = 8,
    min_count: int = 3,
    broadcast_words: int = 250_000,
) -> ClassModel:
    """Train a model by counting all tokens and clustering the words that occur at least ``min_count`` times.

    ``broadcast_words`` affects only the query plan, not the classes or scores. Null texts are treated as empty, and
    rows are not deduplicated.
    """
    if n_classes <= FIXED:
        raise ValueError(f"a model needs more than {FIXED} classes")
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text"))
    with staging() as stage:
        word_counts = map_batches(texts, _count_words, "word string, count long")
        word_counts = stage(
            word_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        frequent_words = _assign_word_ids(
            word_counts.filter(col("count") >= min_count), stage
        )
        rare_words = word_counts.filter(col("count") < min_count).withColumn(
            "number", lit(_RARE)
        )
        indexed_words = frequent_words.unionByName(rare_words)
        head = _get_top_words(
            indexed_words.filter(octet_length("word") <= _MAX_HEAD_WORD_BYTES),
            broadcast_words,
        )

        reserved_counts = [
            (_END, docs.count()),
            (_RARE, rare_words.agg(F.sum("count")).first()[0] or 0),
        ]
        frequencies = frequent_words.select("number", "count").union(
            create_literal_df(spark, reserved_counts, "number long, count long")
        )
        classes, bigram_counts = cluster_words(
            _build_bigram_sources(texts, head, frequent_words, stage),
            frequencies,
            n_classes,
            rounds,
        )

        broadcast_classes = BroadcastValue(spark, classes)
        word_class = apply_arrow_udf(
            lambda word_ids: pa.array(
                broadcast_classes.value[word_ids.to_numpy()], pa.int32()
            ),
            "int",
            "number",
        )
        vocabulary = materialize(
            indexed_words.select("word", "count", word_class.alias("class"))
        )
        broadcast_classes.release()
    size_by_class = dict(vocabulary.groupBy("class").count().collect())
    class_sizes = np.array(
        [size_by_class.get(class_id, 0) for class_id in range(n_classes)]
    )
    return ClassModel(
        vocabulary,
        head.drop_columns("number"),
        classes[head["number"].to_numpy()],
        class_sizes,
        bigram_counts,
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and likelihood scores for each row.

    ``score`` is the text's log10 probability, ``perplexity`` is the inverse geometric mean of its token probabilities,
    and ``unigram_score`` is its log10 probability ignoring context. A null text contains only the end marker. Every
    row is scored, including duplicates and rows with a null ID, even if the model was trained on an empty corpus.
    """
    transition_scores = model.step_scores()

    def score_tail_transitions(
        first_lists: pa.Array, second_lists: pa.Array, matches: pa.Array
    ) -> pa.Array:
        bigram_scores = transition_scores[
            _resolve_tail_bigrams(first_lists, second_lists, matches)
        ]
        return pa.array(
            _sum_by_text(
                pc.list_parent_indices(first_lists).to_numpy(),
                bigram_scores,
                len(first_lists),
            )
        )

    with staging() as stage:
        head_scores = stage(
            _score_with_head(docs, model).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        # Cast to decimal so the sum does not depend on aggregation order.
        gain = F.log10((col("count") + _ADDITIVE_SMOOTHING) / _ADDITIVE_SMOOTHING).cast(
            "decimal(18, 15)"
        )
        tail_aggs = count("*").alias("tail_known"), F.sum(gain).cast("double").alias(
            "gain"
        )
        scored_df = _join_tail(
            head_scores, model.vocabulary, "class", *tail_aggs
        ).fillna(0, ["tail_known", "gain"])
        scored_df = with_struct_fields(
            scored_df,
            struct(
                apply_arrow_udf(
                    score_tail_transitions, "double", "first", "second", "found"
                ).alias("rest")
            ),
        )

        log_counts = col("log_counts") + col("gain")
        n_tokens = col("n_tokens")
        score = log_counts + col("steps") + col("rest")
        distinct_tokens = model.n_words + (model.n_texts > 0)
        return materialize(
            scored_df.select(
                "doc_id",
                n_tokens,
                (col("n_known") + col("tail_known")).alias("n_known"),
                (
                    log_counts
                    - n_tokens
                    * log10(
                        model.n_tokens + _ADDITIVE_SMOOTHING * (distinct_tokens + 1)
                    )
                ).alias("unigram_score"),
                score.alias("score"),
                F.pow(10.0, -score / n_tokens).alias("perplexity"),
            )
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of a batch and the text index of each word."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(words, "")
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        _tokenize(batch["text"])[0].value_counts().flatten(), ["word", "count"]
    )


def _assign_word_ids(word_counts: DataFrame, stage: Stage) -> DataFrame:
    """Assign consecutive IDs (``number``) starting at ``FIXED``, and stage the result.

    IDs are ordered by descending count, then by word. Each partition is assigned its own contiguous ID range.
    """
    position_cols = {
        "part": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    sorted_words = stage(
        word_counts.orderBy(desc("count"), "word").withColumns(position_cols)
    )
    partition_stats = sorted(
        sorted_words.groupBy("part").agg(F.min("place"), count("*")).collect()
    )
    start_ids = FIXED + sizes_to_offsets([size for _, _, size in partition_stats])
    id_offsets = [
        (partition_id, int(start_id) - min_row_id)
        for (partition_id, min_row_id, _), start_id in zip(partition_stats, start_ids)
    ]
    with_offsets = sorted_words.join(
        broadcast(
            create_literal_df(
                word_counts.sparkSession, id_offsets, "part int, shift long"
            )
        ),
        "part",
    )
    return stage(
        with_offsets.select(
            "word", "count", (col("place") + col("shift")).alias("number")
        )
    )


def _get_top_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the most frequent words, breaking ties by word. A count histogram avoids sorting the long tail."""
    n_selected, min_bucket = 0, 0
    for min_bucket, bucket_size in sorted(
        vocabulary.groupBy(floor(log2("count"))).count().collect(), reverse=True
    ):
        if (n_selected := n_selected + bucket_size) >= limit:
            break
    return (
        vocabulary.filter(floor(log2("count")) >= min_bucket)
        .orderBy(desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _lookup_ranks(words: pa.Array, head_words: pa.Array) -> np.ndarray:
    return pc.index_in(words, head_words.cast(words.type)).fill_null(-1).to_numpy()


def _insert_end_markers(
    values: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the per-word values with an end marker inserted after each text."""
    tokens = np.full(len(values) + n_texts, _END)
    tokens[np.arange(len(values)) + text_indices] = values
    return tokens


def _sum_by_text(
    text_indices: np.ndarray, values: np.ndarray, n_texts: int
) -> np.ndarray:
    return np.bincount(text_indices, values, n_texts).astype(float)


def _split_bigrams(
    words: pa.Array, values: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray, dict[str, pa.Array]]:
    """Given each word's ID or class, return the resolved bigrams, their text indices and the ``_TAIL_FIELDS``."""

    def group_by_text(items: pa.Array, parent_indices: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(parent_indices, minlength=n_texts)), items
        )

    second = _insert_end_markers(values, text_indices, n_texts)
    first = np.roll(second, 1)
    bigram_text_indices = np.cumsum(first == _END) - 1
    is_unresolved = (first == _UNRESOLVED) | (second == _UNRESOLVED)
    tail_fields = {
        "tail": group_by_text(
            words.filter(values == _UNRESOLVED), text_indices[values == _UNRESOLVED]
        ),
        "first": group_by_text(
            pa.array(first[is_unresolved], pa.int32()),
            bigram_text_indices[is_unresolved],
        ),
        "second": group_by_text(
            pa.array(second[is_unresolved], pa.int32()),
            bigram_text_indices[is_unresolved],
        ),
    }
    return (
        (first[~is_unresolved], second[~is_unresolved]),
        bigram_text_indices[~is_unresolved],
        tail_fields,
    )


def _join_tail(
    df: DataFrame, vocabulary: DataFrame, value_col: str, *agg_exprs: Column
) -> DataFrame:
    """Join tail words to the vocabulary, replacing ``tail`` with ``found`` and the given aggregates.

    ``df`` must be materialized and keyed by ``row``. ``found`` lists the position and value of each clustered word.
    """
    matched_words = df.select("row", posexplode("tail").alias("place", "word")).join(
        lookup(vocabulary), "word"
    )
    entry = when(
        col(value_col) != _RARE, struct("place", col(value_col).alias("value"))
    )
    matches_by_row = matched_words.groupBy("row").agg(
        collect_list(entry).alias("found"), *agg_exprs
    )
    return (
        df.drop("tail")
        .join(matches_by_row, "row", "left")
        .withColumn("found", coalesce("found", array()))
    )


def _resolve_tail_bigrams(
    first_lists: pa.Array, second_lists: pa.Array, matches: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Fill in the unresolved bigram tokens. Each tail word appears exactly once on each side, in tail order."""
    first, second = (
        side.flatten().to_numpy().astype(np.int64)
        for side in (first_lists, second_lists)
    )
    text_indices = pc.list_parent_indices(second_lists).to_numpy()[
        second == _UNRESOLVED
    ]
    positions, values = (field.to_numpy() for field in matches.flatten().flatten())
    resolved = np.full(len(text_indices), _RARE)
    resolved[
        np.searchsorted(text_indices, pc.list_parent_indices(matches).to_numpy())
        + positions
    ] = values
    first[first == _UNRESOLVED] = second[second == _UNRESOLVED] = resolved
    return first, second


def _build_bigram_sources(
    texts: DataFrame, head: pa.Table, frequent_words: DataFrame, stage: Stage
) -> list[tuple[DataFrame, BigramExtractor]]:
    """Return two sources of word ID bigrams: head-only bigrams read from the texts, and the rest resolved by a join."""
    word_ids = np.append(head["number"].to_numpy(), _UNRESOLVED)
    broadcast_head = BroadcastValue(
        texts.sparkSession, (head["word"].combine_chunks(), word_ids)
    )

    def split_batch(batch: pa.RecordBatch) -> tuple:
        head_words, id_by_rank = broadcast_head.value
        words, text_indices = _tokenize(batch["text"])
        return _split_bigrams(
            words,
            id_by_rank[_lookup_ranks(words, head_words)],
            text_indices,
            len(batch),
        )

    tails = map_batches(
        texts, lambda batch: pa.record_batch(split_batch(batch)[-1]), _TAIL_FIELDS
    )
    tails = stage(
        tails.filter(F.size("tail") > 0).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    joined = _join_tail(tails, frequent_words, "number").select(
        "first", "second", "found"
    )
    return [
        (texts, lambda batch: split_batch(batch)[0]),
        (joined, lambda batch: _resolve_tail_bigrams(*batch.columns)),
    ]


def _score_with_head(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute partial scores for each text using only the broadcast head.

    Counts treat tail words as unseen, and ``steps`` covers head-only bigrams. The tail is returned for a later join.
    """
    # Tail words have rank -1, which indexes the appended last entries.
    log_counts = np.log10(
        np.append(model.head["count"].to_numpy(), 0) + _ADDITIVE_SMOOTHING
    )
    broadcast_head = BroadcastValue(
        docs.sparkSession,
        (
            model.head["word"].combine_chunks(),
            log_counts,
            np.append(model.classes, _UNRESOLVED),
        ),
    )
    transition_scores = model.step_scores()
    end_count = model.n_texts

    def score_batch(texts: pa.Array) -> pa.Array:
        head_words, log_count_by_rank, class_by_rank = broadcast_head.value
        words, text_indices = _tokenize(texts)
        ranks = _lookup_ranks(words, head_words)
        bigrams, bigram_text_indices, tail_fields = _split_bigrams(
            words, class_by_rank[ranks], text_indices, len(texts)
        )
        n_words, n_tail = (
            np.bincount(indices, minlength=len(texts))
            for indices in (text_indices, text_indices[ranks < 0])
        )
        return struct_array(
            n_tokens=n_words + 1,
            n_known=n_words - n_tail + (end_count > 0),
            log_counts=_sum_by_text(text_indices, log_count_by_rank[ranks], len(texts))
            + log10(end_count + _ADDITIVE_SMOOTHING),
            steps=_sum_by_text(
                bigram_text_indices, transition_scores[bigrams], len(texts)
            ),
            **tail_fields,
        )

    schema = (
        f"n_tokens long, n_known long, log_counts double, steps double, {_TAIL_FIELDS}"
    )
    return with_struct_fields(
        docs.select("doc_id", "text"),
        apply_arrow_udf(score_batch, schema, text_or_empty()),
    ).drop("text")
