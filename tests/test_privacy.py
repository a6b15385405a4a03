"""Test iterative cell suppression against brute force, linear reconstruction and an attack using nonzero counts."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, product

import numpy as np
import pytest

from rollcall.operators.frames import create_literal_df
from rollcall.privacy import queries
from rollcall.privacy.cells import CELL_SCHEMA
from rollcall.privacy.iterative import apply_complementary_suppression
from rollcall.privacy.linked_totals import protect_linked_totals
from rollcall.privacy.sql import CELL_COUNTS
from tests.support.compare import assert_same_rows, collect_sorted_rows

MIN_CELL_SIZE = 10
DAYS = (
    date(2024, 1, 1),
    date(2024, 1, 2),
    date(2024, 1, 3),
    date(2024, 2, 1),
    date(2024, 2, 2),
    date(2024, 3, 1),
)


def counts_to_df(spark, counts):
    return create_literal_df(
        spark,
        [(*cell, n) for cell, n in counts.items()],
        f"{CELL_SCHEMA}, players bigint",
    )


def get_cell_counts(snapshot):
    return {row[:-1]: row[-1] for row in snapshot.sql(CELL_COUNTS)}


def generate_random_counts(seed, dimension_values, small_share):
    rng = random.Random(seed)
    return {
        cell: (
            rng.randrange(1, 10)
            if rng.random() < small_share
            else rng.randrange(10, 16)
        )
        for cell in product(DAYS, *dimension_values)
        if rng.random() < 0.7
    }


def compute_reference_suppression(counts):
    groups = defaultdict(list)
    for cell in sorted(
        counts,
        key=lambda cell: (counts[cell], [(value is not None, value) for value in cell]),
    ):
        for axis in range(1, 5):
            groups[axis, cell[:axis] + cell[axis + 1 :]].append(cell)
    suppressed, iteration = {}, 0
    newly_suppressed = {cell for cell, count in counts.items() if count < MIN_CELL_SIZE}
    while newly_suppressed:
        suppressed, iteration = (
            suppressed | dict.fromkeys(newly_suppressed, iteration),
            iteration + 1,
        )
        unsafe_groups = (
            group
            for group in groups.values()
            if len(group) > 1 and sum(cell in suppressed for cell in group) == 1
        )
        newly_suppressed = {
            next(cell for cell in group if cell not in suppressed)
            for group in unsafe_groups
        }
    return [
        (*cell, None if cell in suppressed else count, suppressed.get(cell))
        for cell, count in counts.items()
    ]


def test_complementary_suppression_matches_brute_force_with_ties_and_nulls(spark):
    counts = generate_random_counts(
        1,
        [(None, "", "B", "a", "😀", "Ａ")] * 2 + [(None, "x", "x\0y")] * 2,
        small_share=0.01,
    )
    expected = compute_reference_suppression(counts)
    assert max(row[-1] or 0 for row in expected) > 3
    assert_same_rows(
        collect_sorted_rows(
            apply_complementary_suppression(counts_to_df(spark, counts), MIN_CELL_SIZE)
        ),
        expected,
    )


def test_complementary_suppression_matches_brute_force_on_snapshot(snapshot):
    assert_same_rows(
        collect_sorted_rows(snapshot.run(queries.complementary_suppression)),
        compute_reference_suppression(get_cell_counts(snapshot)),
    )


def published_under(cell):
    """Return the keys of the six published counts that include a cell."""
    periods = (str(cell[0]), str(cell[0])[:7], "all")
    return [
        (period, *group_key)
        for period in periods
        for group_key in ((False, *cell[1:]), (True, None, None, None, None))
    ]


def compute_true_totals(counts):
    totals = Counter()
    for cell, count in counts.items():
        totals.update(dict.fromkeys(published_under(cell), count))
    return totals


def hidden_in(protected_df, counts):
    """Return the suppressed entries, after checking that all entries are listed and no small count is disclosed."""
    assert protected_df.columns[6:] == ["registration_count", "is_suppressed"]
    published = {row[:6]: row[6] for row in collect_sorted_rows(protected_df)}
    totals = compute_true_totals(counts)
    assert published.keys() == totals.keys()
    assert all(
        count is None or count == totals[entry] >= MIN_CELL_SIZE
        for entry, count in published.items()
    )
    return {entry for entry, count in published.items() if count is None}


def has_recoverable_count(counts, suppressed):
    """Return whether any suppressed count is a linear combination of the unsuppressed counts."""
    entries = list(compute_true_totals(counts))
    incidence = np.array(
        [
            [entry in cell_entries for entry in entries]
            for cell_entries in map(published_under, counts)
        ],
        dtype=float,
    )
    mask = np.array([entry in suppressed for entry in entries])
    weights = np.linalg.lstsq(incidence[:, ~mask], incidence[:, mask], rcond=1e-9)[0]
    return bool(
        (
            np.abs(incidence[:, ~mask] @ weights - incidence[:, mask]).max(axis=0)
            < 1e-6
        ).any()
    )


def find_reachable_nodes(start, adjacency, allowed_nodes):
    queue = [start]
    visited = {start}
    for node in queue:
        new_nodes = (adjacency[node] & allowed_nodes) - visited
        visited |= new_nodes
        queue += new_nodes
    return visited


def find_uniquely_determined_cells(counts, suppressed):
    """Return the suppressed entries that the published rows determine uniquely, given that no listed count is 0.

    Each count is modelled as a flow on an edge between two sum constraints. Any other feasible table differs from
    the true one by flow around cycles of suppressed counts, where a count of 1 can only increase. A count lies on
    such a cycle if and only if its endpoints share a strongly connected component and its edge is not a bridge in it.
    """
    totals, edges = compute_true_totals(counts), {}
    successors = defaultdict(set)
    predecessors = defaultdict(set)
    for entry in suppressed:
        period, group_key = entry[0], entry[1:]
        month_node = (group_key, period[:7])
        tail, head = (
            (group_key, "all")
            if period == "all"
            else (month_node, group_key) if len(period) == 7 else (period, month_node)
        )
        tail, head = edges[entry] = (head, tail) if group_key[0] else (tail, head)
        for start, end in [(tail, head), (head, tail)][: min(totals[entry], 2)]:
            successors[start].add(end)
            predecessors[end].add(start)

    component_by_node, unassigned = {}, {
        node for edge in edges.values() for node in edge
    }
    while unassigned:
        start = unassigned.pop()
        component = find_reachable_nodes(
            start, predecessors, find_reachable_nodes(start, successors, unassigned)
        )
        component_by_node |= dict.fromkeys(component, start)
        unassigned -= component

    paths, on_cycle = {}, set()
    for root in set(component_by_node.values()):
        paths[root], queue = [root], [root]
        for node in queue:
            for neighbor in (successors[node] | predecessors[node]).difference(
                paths[node][-2:]
            ):
                if component_by_node[neighbor] == root and neighbor in paths:
                    on_cycle |= set(paths[node]) ^ set(paths[neighbor])
                elif component_by_node[neighbor] == root:
                    paths[neighbor] = [*paths[node], neighbor]
                    queue.append(neighbor)
    bridges = {
        frozenset(path[-2:]) for node, path in paths.items() if node not in on_cycle
    }
    return {
        entry
        for entry, (a, b) in edges.items()
        if component_by_node[a] != component_by_node[b] or frozenset((a, b)) in bridges
    }


def test_reconstruction_attack_matches_exhaustive_search():
    rng, result_sizes = random.Random(1), set()
    for _ in range(25):
        cells = [
            (day, country, "pc", "Adult", "Mail")
            for day in DAYS[1:4]
            for country in ("AA", "BB")
        ]
        counts = {cell: rng.choice([1, 1, 2]) for cell in cells}
        totals = compute_true_totals(counts)
        suppressed = {entry for entry in totals if rng.random() < 0.75}
        tables = (
            compute_true_totals(dict(zip(cells, values)))
            for values in product((1, 2, 3), repeat=len(cells))
        )
        feasible = [
            table
            for table in tables
            if all(
                table[entry] == totals[entry] for entry in totals.keys() - suppressed
            )
        ]
        expected = {
            entry
            for entry in suppressed
            if len({table[entry] for table in feasible}) == 1
        }
        assert find_uniquely_determined_cells(counts, suppressed) == expected
        result_sizes.add(len(expected))
    assert len(result_sizes) > 3


@pytest.mark.parametrize(
    ("seed", "sizes"),
    [
        (1, [1]),
        (2, [1, 1, 1, 1, 2]),
        (3, [1, 1, 1, 12]),
        (4, [1, 2, 30, 30, 30, 30, 30, 30]),
    ],
)
def test_nonzero_lower_bound_does_not_disclose_suppressed_counts(spark, seed, sizes):
    rng = random.Random(seed)
    density_by_day = {
        date(2024, month, day): 0.85 for month in (1, 2) for day in range(1, 14)
    }
    density_by_day |= {
        date(1970, 1, 1): 0.3,
        date(2024, 2, 20): 0.2,
        date(2038, 1, 1): 0.1,
        date(2038, 1, 2): 0.1,
    }
    cells = product(density_by_day, "ABCDEFGHIJKLM", ["pc"], ["Adult"], [None])
    counts = {
        cell: rng.choice(sizes)
        for cell in cells
        if rng.random() < density_by_day[cell[0]]
    }
    suppressed = hidden_in(
        protect_linked_totals(counts_to_df(spark, counts), MIN_CELL_SIZE), counts
    )
    assert not find_uniquely_determined_cells(counts, suppressed)


@pytest.mark.parametrize(
    ("seed", "small_share"), [(1, 0.03), (2, 0.05), (3, 0.1), (4, 0.3), (5, 0.8)]
)
def test_suppressed_counts_cannot_be_recovered_from_totals(spark, seed, small_share):
    counts = generate_random_counts(
        seed,
        [(None, "AA", "BB"), ("pc", "ios"), ("Adult",), (None, "Mail")],
        small_share,
    )
    suppressed = hidden_in(
        protect_linked_totals(counts_to_df(spark, counts), MIN_CELL_SIZE), counts
    )
    assert (
        suppressed
        and not has_recoverable_count(counts, suppressed)
        and not find_uniquely_determined_cells(counts, suppressed)
    )


@pytest.mark.parametrize(
    "table",
    [
        {"AA": (3, 20, 50), "BB": (40, 12, 30), "CC": (11, 15, 90)},
        {"AA": (3, 4, 50), "BB": (40, 2, 6), "CC": (7, 15, 1)},
        {"AA": (3, 20, None, 2), "BB": (4, 12, None, 5)},
    ],
    ids=["a rectangle is closed", "a ring needs nothing", "small months"],
)
def test_suppression_cost_is_minimal_for_example_tables(spark, table):
    counts = {
        (day, country, "pc", "Adult", "Mail"): n
        for country, row in table.items()
        for day, n in zip(DAYS, row)
        if n
    }
    totals = compute_true_totals(counts)
    primary_suppressed = {
        entry for entry, count in totals.items() if count < MIN_CELL_SIZE
    }
    suppressed = hidden_in(
        protect_linked_totals(counts_to_df(spark, counts), MIN_CELL_SIZE), counts
    )
    cost = sum(totals[entry] for entry in suppressed - primary_suppressed)

    assert not has_recoverable_count(counts, suppressed)
    candidates = [
        entry for entry in totals.keys() - primary_suppressed if totals[entry] < cost
    ]
    for size in range(cost // MIN_CELL_SIZE + 1):
        for complements in combinations(candidates, size):
            assert sum(
                totals[entry] for entry in complements
            ) >= cost or has_recoverable_count(
                counts, primary_suppressed.union(complements)
            )


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "awkward-1", "empty"])
def test_no_suppressed_count_in_snapshot_is_uniquely_determined(open_snapshot, name):
    snapshot = open_snapshot(name)
    counts = get_cell_counts(snapshot)
    assert (
        len(
            find_uniquely_determined_cells(
                counts,
                hidden_in(snapshot.run(queries.optimal_cell_suppression), counts),
            )
        )
        == 0
    )
