"""Complementary suppression and iterative proportional fitting over each day's cells.

Days are independent, so after one shuffle by day, each day's iterations run on arrays within a single task
instead of as dozens of Spark jobs. The per-day functions are closures, which Spark serializes by value:
executors need numpy and pyarrow, but not this package.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rollcall.privacy.cells import ATTRIBUTES, CELL_KEY, CELL_SCHEMA
from rollcall.schemas import DAY

_VISIBLE = -1


def _apply_per_day(
    cells: DataFrame,
    func: Callable[[np.ndarray, np.ndarray], np.ndarray],
    column_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each day's cells and append the result as the column ``column_ddl`` (name and type).

    ``func`` receives the player counts and a matrix with one row per attribute, holding the dense rank of
    each cell's value (zero-based, nulls first).
    """

    def append_result(day_cells: pa.Table) -> pa.Table:
        ranks = np.array(
            [
                pc.rank(day_cells[name], null_placement="at_start", tiebreaker="dense")
                for name in ATTRIBUTES
            ]
        )
        result = func(day_cells["players"].to_numpy(), ranks.astype(np.int64) - 1)
        return day_cells.append_column(column_ddl.split()[0], pa.array(result))

    return cells.groupBy(DAY).applyInArrow(
        append_result, f"{CELL_SCHEMA}, players bigint, {column_ddl}"
    )


def apply_complementary_suppression(cells: DataFrame, min_cell_size: int) -> DataFrame:
    """Suppress small cells, then complementary cells until no single daily subtotal reveals a suppressed count.

    In each iteration, every subtotal with exactly one suppressed cell also has its smallest visible cell
    suppressed. ``hidden_in_round`` records the iteration, with 0 for primary suppression.
    """

    def assign_suppression_rounds(counts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        sorted_indices = np.lexsort([*ranks[::-1], counts])
        other_ranks = (np.delete(ranks, dim, axis=0) for dim in range(len(ranks)))
        subtotal_ids_by_dim = [
            np.ravel_multi_index(coords, coords.max(axis=1) + 1)
            for coords in other_ranks
        ]
        suppression_round = np.where(counts < min_cell_size, 0, _VISIBLE).astype(
            np.int32
        )
        iteration = 0
        while (suppression_round == iteration).any():
            is_suppressed = suppression_round != _VISIBLE
            iteration = iteration + 1
            for subtotal_ids in subtotal_ids_by_dim:
                is_candidate = ~is_suppressed & (
                    np.bincount(subtotal_ids, is_suppressed)[subtotal_ids] == 1
                )
                candidates = sorted_indices[is_candidate[sorted_indices]]
                _, first_per_subtotal = np.unique(
                    subtotal_ids[candidates], return_index=True
                )
                suppression_round[candidates[first_per_subtotal]] = iteration
        return suppression_round

    is_visible = col("hidden_in") == _VISIBLE
    return _apply_per_day(cells, assign_suppression_rounds, "hidden_in int").select(
        *CELL_KEY,
        when(is_visible, col("players")).alias("registration_count"),
        when(~is_visible, col("hidden_in")).alias("hidden_in_round"),
    )


def estimate_suppressed_counts(
    cells: DataFrame, min_cell_size: int, iterations: int = 10
) -> DataFrame:
    """Return an ``estimate`` for each suppressed cell so that dashboard totals are approximately correct.

    Iterative proportional fitting scales a uniform seed to the day's marginal totals of suppressed players by
    country, platform, age band and channel in turn. Only the marginals are used, not the cell's own count.
    """

    def fit_marginals(counts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        marginals = [np.bincount(attribute_ranks, counts) for attribute_ranks in ranks]
        estimate = np.ones(len(counts))
        for _ in range(iterations):
            for attribute_ranks, marginal in zip(ranks, marginals):
                estimate *= (marginal / np.bincount(attribute_ranks, estimate))[
                    attribute_ranks
                ]
        return estimate

    return _apply_per_day(
        cells.filter(col("players") < min_cell_size), fit_marginals, "estimate double"
    ).drop("players")
