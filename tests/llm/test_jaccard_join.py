import random
from itertools import combinations

import pytest

from rollcall.llm import jaccard_join
from rollcall.llm.components import connected_components
from rollcall.llm.frames import staging
from rollcall.llm.jaccard_join import find_similar_pairs, find_similarity_groups
from rollcall.operators.frames import create_literal_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    prose,
    with_clashing_columns,
    words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


def get_shingles(text):
    tokens = words(lowercase_ascii(text))
    return frozenset(
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
        if tokens
    )


def similarities(shingle_sets, threshold_percent=80):
    pairs = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return [
        (a, b, intersection / union)
        for a, b, intersection, union in pairs
        if intersection and 100 * intersection >= threshold_percent * union
    ]


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def edited(text, rng):
    tokens = text.split()
    position = rng.randrange(len(tokens))
    tokens[position : position + rng.randrange(3)] = [
        f"new{rng.random()}"
    ] * rng.randrange(2)
    return " ".join(tokens)


def generate_near_duplicates(seed):
    """Return rows with random IDs: edge-case texts and successively edited copies above and below the threshold."""
    rng = random.Random(seed)
    shared_prefix = prose(0, 60)
    texts = [prose(i, rng.randrange(20, 120)) for i in range(1, 9)]
    texts += [f"{shared_prefix} {prose(i, i)}" for i in range(1, 25)]
    for _ in range(200):
        texts.append(edited(rng.choice(texts), rng))
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        texts[0].upper(),
        texts[0].replace(" ", "\n\t"),
    ]
    texts += ["la " * 5, "a b c d", "a b c d e"]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(("seed", "large"), [(1, False), (2, True)])
def test_groups_match_brute_force(spark, request, seed, large):
    if large:
        request.getfixturevalue("as_if_large")
    rows = generate_near_duplicates(seed)
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in rows}
    labels = label_connected_components(shingle_sets, similarities(shingle_sets))
    groups_df = find_similarity_groups(
        with_clashing_columns(documents(spark, rows), "component_id", "n_shingles")
    )
    assert collect_sorted_rows(groups_df) == sorted(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, monkeypatch, percent):
    monkeypatch.setattr(jaccard_join, "_SETS_PER_BLOCK", 4)
    rows = generate_near_duplicates(3)
    min_id_by_shingles = {
        get_shingles(text): doc_id
        for doc_id, text in sorted(rows, reverse=True)
        if words(text)
    }
    result = find_similar_pairs(documents(spark, rows), threshold=percent / 100)
    assert_same_rows(
        collect_sorted_rows(result.links),
        similarities(
            {doc_id: shingles for shingles, doc_id in min_id_by_shingles.items()},
            percent,
        ),
    )
    assert collect_sorted_rows(result.members, "doc_id", "set_id") == [
        (doc_id, min_id_by_shingles.get(get_shingles(text), doc_id))
        for doc_id, text in sorted(rows)
    ]


def test_threshold_is_inclusive_and_edge_case_ids_are_handled(spark):
    long_text = prose(3, 100_000)
    rows = [
        (1, prose(1, 104)),
        (2, prose(1, 84)),
        (3, prose(2, 104)),
        (4, prose(2, 83)),
        (None, prose(1, 104)),
    ]
    rows += [(2, prose(1, 84)), (4, "a shorter text"), (5, "a shorter text")]
    rows += [(6, long_text), (2**63 - 1, long_text[99:])]
    groups_df = find_similarity_groups(documents(spark, rows))
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 6),
        (2**63 - 1, 6),
    ]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs compared by each call to ``_JaccardJoin.links``."""
    original_links = jaccard_join._JaccardJoin.links
    pair_counts = []

    def spy_links(join, candidates_df):
        pair_counts.append(candidates_df.count())
        return original_links(join, candidates_df)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "links", spy_links)
    return pair_counts


def test_large_clusters_need_few_comparisons_per_document_above_or_below_threshold(
    spark, compared
):
    rng = random.Random(1)
    original = prose(1, 200)
    template = prose(2, 200).split()

    def fill_template():
        field_positions = {
            rng.randrange(offset + 5, offset + 45) for offset in range(0, 200, 50)
        }
        return " ".join(
            str(rng.random()) if position in field_positions else word
            for position, word in enumerate(template)
        )

    texts = [edited(original, rng) for _ in range(1500)] + [original] * 1500
    templated_texts = {doc_id: fill_template() for doc_id in range(3000, 3600)}
    labels = label_connected_components(
        templated_texts,
        similarities(
            {doc_id: get_shingles(text) for doc_id, text in templated_texts.items()}
        ),
    )
    groups_df = find_similarity_groups(
        documents(spark, [*enumerate(texts), *templated_texts.items()])
    )
    assert (
        dict(collect_sorted_rows(groups_df, "doc_id", "component_id"))
        == dict.fromkeys(range(3000), 0) | labels
    )
    assert sum(compared) < 15 * (1500 + len(templated_texts))


def test_empty_input_returns_no_groups(spark):
    assert find_similarity_groups(documents(spark, [])).count() == 0


def test_finds_connected_components_with_few_edges_per_task(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(1000), 150)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[61], leaf) for leaf in nodes[62:100]),
    ]
    edges += [tuple(rng.sample(nodes[100:], 2)) for _ in range(30)]
    rng.shuffle(edges)
    with staging() as stage:
        actual = collect_sorted_rows(
            connected_components(
                create_literal_df(spark, edges, "a long, b long"),
                stage,
                edges_per_task=8,
            )
        )
    assert actual == sorted(
        (node, label)
        for node, label in label_connected_components(nodes, edges).items()
        if node != label
    )
