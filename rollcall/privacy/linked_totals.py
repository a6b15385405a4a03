"""Cell suppression that resists differencing across any combination of daily, monthly and overall totals.

A *series* is one combination of country, platform, age band and channel. Its counts are published per day, per
month and overall, as are the *population totals* across all series. Only nonzero counts are listed, so an attacker
also knows that each suppressed count is at least 1.

A suppressed count is protected if moving players could change it without changing any visible count. Within a
series, a player can move between two *endpoints* (days or the overall period) if every count on the path is
suppressed. Endpoints connected this way form a *group*. A day can be a *donor* only if it has at least two players.
The move is undetectable if another group, or a chain of groups, provides a return path, or if the population
totals are suppressed along the same path.

1. Within each series, suppress the lowest-cost counts that leave every group with two endpoints, one of them a
   donor. Any protected table must do at least this, so it is a lower bound on the number of suppressed players.
2. For each move with no known return path, suppress the lowest-cost complement in another series or in the
   population totals. Also suppress, within the totals, one move across each total that is itself small.

The result is optimal if step 2 adds nothing. Otherwise it is a heuristic, as the general problem is NP-hard.
This prevents exact disclosure, but an attacker may still narrow a count to a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    grouping,
    inline,
    least,
    lit,
    struct,
    to_json,
    when,
)

from rollcall.functions.dates import year_month
from rollcall.operators.joins import broadcast_if_small
from rollcall.privacy.cells import ATTRIBUTES
from rollcall.schemas import DAY
from rollcall.storage.scratch import materialize

OVERALL = "all"
# Periods that stay mutually reachable after removing any one group are contracted into a single node.
# String sort order matters: every day < OVERALL < _CORE.
_CORE = "core"
# Maximum depth per side of the return path search. Stopping early over-suppresses but is never unsafe.
_SEARCH_STEPS = 2


def protect_linked_totals(cells: DataFrame, min_cell_size: int) -> DataFrame:
    """Return every cell and total, with a null count where ``is_suppressed``. The reason is not disclosed.

    ``period`` is a day, a month or ``all``. Rows flagged ``for_everyone`` are the totals over all attributes.
    """
    counts = materialize(_suppress_within_series(_with_totals(cells), min_cell_size))
    core = broadcast_if_small(_find_core_periods(counts).withColumn("node", lit(_CORE)))
    endpoints = (
        counts.filter("is_end")
        .join(core, "period", "left")
        .withColumn("node", coalesce("node", "period"))
    )
    moves = materialize(_build_moves(endpoints))
    candidates = _find_suppression_candidates(
        endpoints, moves.select("series", "giver", "taker").distinct()
    )

    best_candidate = F.min(struct("price", "helper", "periods")).alias("offer")
    move_complements = (
        _find_exposed_moves(moves)
        .join(candidates, ["series", "giver", "taker"])
        .groupBy("group", "end")
        .agg(best_candidate)
    )
    small_totals = counts.filter("for_everyone AND hidden").select(
        col("series").alias("helper"), "period"
    )
    totals_candidates = candidates.withColumn("period", explode("periods")).join(
        small_totals, ["helper", "period"]
    )
    selected = move_complements.select("offer.*").union(
        totals_candidates.groupBy("period").agg(best_candidate).select("offer.*")
    )
    complements = selected.select(
        col("helper").alias("series"), explode("periods").alias("period")
    ).distinct()

    flagged = counts.join(
        complements.withColumn("is_counterpart", lit(True)),
        ["series", "period"],
        "left",
    )
    is_suppressed = col("hidden") | col("is_counterpart").isNotNull()
    published_count = when(~is_suppressed, col("players")).alias("registration_count")
    return flagged.select(
        "period",
        "for_everyone",
        *ATTRIBUTES,
        published_count,
        is_suppressed.alias("is_suppressed"),
    )


def _with_totals(cells: DataFrame) -> DataFrame:
    """Roll up cells to every published grain. ``is_end`` flags endpoints: days and the overall period, not months."""
    time_grains = [("month", "day"), ("month",), ()]
    grouping_sets = [
        [*time_cols, *attribute_cols]
        for time_cols in time_grains
        for attribute_cols in (ATTRIBUTES, ())
    ]
    return (
        cells.withColumns({"month": year_month(DAY), "day": col(DAY).cast("string")})
        .groupingSets(grouping_sets, "month", "day", *ATTRIBUTES)
        .agg(
            (grouping(ATTRIBUTES[0]) == 1).alias("for_everyone"),
            F.sum("players").alias("players"),
        )
        .select(
            to_json(struct("for_everyone", *ATTRIBUTES)).alias("series"),
            coalesce("month", lit(OVERALL)).alias("month"),
            coalesce("day", "month", lit(OVERALL)).alias("period"),
            (col("day").isNotNull() | col("month").isNull()).alias("is_end"),
            (
                col("month").isNull() | (col("day").isNotNull() & (col("players") > 1))
            ).alias("gives"),
            "for_everyone",
            *ATTRIBUTES,
            "players",
        )
    )


def _suppress_within_series(counts: DataFrame, min_cell_size: int) -> DataFrame:
    """Flag as ``hidden`` the small counts and the lowest-cost complements that protect them within their series.

    A month ``is_open`` if its total is suppressed. The open months of a series form one group, and every other
    month forms its own. ``spare`` is the month's candidate complement: its smallest day that meets the threshold.
    """
    series_window = Window.partitionBy("series")
    month_window = Window.partitionBy("series", "month")
    is_small = col("players") < min_cell_size
    is_endpoint = col("is_end")
    with_stats = counts.repartition("series").withColumns(
        {
            "small_ends": count_if(is_endpoint & is_small).over(month_window),
            "has_giver": F.max(is_small & col("gives")).over(month_window),
            "spare": F.min(
                when(is_endpoint & ~is_small, struct("players", "period"))
            ).over(month_window),
            "month_total": F.max(when(~is_endpoint, col("players"))).over(month_window),
        }
    )
    small_endpoint_count = col("small_ends")
    has_donor = col("has_giver")
    only_singletons = ~has_donor & col("spare").isNull()
    must_suppress_month = (
        coalesce(col("month_total") < min_cell_size, is_small) | only_singletons
    )
    with_stats = with_stats.withColumns(
        {
            "open_months": count_if(
                must_suppress_month & (col("period") == col("month"))
            ).over(series_window),
            "open_giver": F.max(must_suppress_month & has_donor).over(series_window),
        }
    )

    # Suppressing one more month is always enough: any month that does not require suppression has a donor day.
    needs_extra_month = (col("open_months") == 1) | (
        (col("open_months") > 1) & ~col("open_giver")
    )
    complement_if_suppressed = (small_endpoint_count == 0) | ~(
        has_donor | col("open_giver")
    )
    complement_if_published = (small_endpoint_count == 1) | (
        (small_endpoint_count > 1) & ~has_donor
    )
    cost_delta = (
        complement_if_suppressed.cast("int") - complement_if_published.cast("int")
    ) * coalesce("spare.players", lit(0))
    month_cost = struct(coalesce("month_total", lit(0)) + cost_delta, "month")
    min_cost_month = F.min(when(~must_suppress_month, month_cost)).over(series_window)[
        "month"
    ]
    is_month_suppressed = must_suppress_month | (
        needs_extra_month & col("month").eqNullSafe(min_cost_month)
    )
    is_small_month = coalesce(col("month_total") < min_cell_size, is_small)
    flagged = with_stats.withColumn(
        "is_open",
        when(col("for_everyone"), is_small_month).otherwise(is_month_suppressed),
    )

    needs_complement = when(col("is_open"), complement_if_suppressed).otherwise(
        complement_if_published
    ) & ~col("for_everyone")
    is_complement = when(
        is_endpoint, needs_complement & col("period").eqNullSafe(col("spare.period"))
    )
    group_key = concat_ws(" ", "series", when(~col("is_open"), col("month")))
    suppression_cols = {
        "hidden": is_small | is_complement.otherwise(col("is_open")),
        "group": group_key,
    }
    return flagged.withColumns(suppression_cols).select(
        *counts.columns, "month_total", "is_open", *suppression_cols
    )


def _find_core_periods(counts: DataFrame) -> DataFrame:
    """Grow the core from the best-connected period, adding periods linked to it by at least two groups each way."""
    small_totals = counts.filter("for_everyone AND hidden").select("period")
    endpoints = counts.filter("hidden AND is_end").join(
        small_totals, "period", "left_anti"
    )
    donor_counts = endpoints.groupBy("period").agg(count_if("gives").alias("groups"))
    core = materialize(
        donor_counts.agg(F.max(struct("groups", "period"))["period"].alias("period"))
    )
    core_size = 1
    group_window = Window.partitionBy("group")
    in_core = col("inside").isNotNull()
    while True:
        flagged = endpoints.join(
            broadcast_if_small(core.withColumn("inside", lit(True))), "period", "left"
        )
        core_links = flagged.select(
            "period",
            (col("gives") & F.max(in_core).over(group_window)).alias("leaves"),
            F.max(in_core & col("gives")).over(group_window).alias("enters"),
        )
        link_counts = core_links.groupBy("period").agg(
            least(count_if("leaves"), count_if("enters")).alias("groups")
        )
        core = materialize(
            link_counts.filter(col("groups") > 1)
            .select("period")
            .union(core)
            .distinct()
        )
        if (new_size := core.count()) == core_size:
            return core
        core_size = new_size


def _build_moves(endpoints: DataFrame) -> DataFrame:
    """Build moves between each endpoint and its group's best-connected donor. One per endpoint needs a return path."""
    anchor = F.max(when(col("gives"), col("node"))).over(Window.partitionBy("group"))
    non_anchors = (
        endpoints.filter("hidden AND NOT for_everyone")
        .withColumn("anchor", anchor)
        .filter("node != anchor")
    )

    def build_move(donor_col: str, recipient_col: str) -> Column:
        return struct(col(donor_col).alias("giver"), col(recipient_col).alias("taker"))

    possible_moves = array_compact(
        array(
            build_move("anchor", "node"),
            when(col("gives"), build_move("node", "anchor")),
        )
    )
    return non_anchors.select(
        "series", "group", col("node").alias("end"), inline(possible_moves)
    ).distinct()


def _find_exposed_moves(moves: DataFrame) -> DataFrame:
    """Return the moves of endpoints for which a bidirectional search finds no return path through other groups."""
    sole_group = when(F.min("group") == F.max("group"), F.min("group")).alias("owner")
    edges = moves.groupBy("giver", "taker").agg(sole_group)
    move_key = ["group", "end", "giver"]

    def find_reachable(start_col: str, opposite_col: str) -> DataFrame:
        adjacency = edges.select(
            col(opposite_col).alias("node"), col(start_col).alias("next"), "owner"
        )
        visited = moves.select(*move_key, col(start_col).alias("node"))
        for _ in range(_SEARCH_STEPS):
            # These two hub nodes connect to nearly every period. Searches can meet at them but do not expand them.
            neighbors = visited.filter(~col("node").isin(_CORE, OVERALL)).join(
                adjacency, "node"
            )
            via_other_groups = neighbors.filter(~col("owner").eqNullSafe(col("group")))
            visited = visited.union(
                via_other_groups.select(*move_key, "next")
            ).distinct()
        return visited

    protected_moves = find_reachable("taker", "giver").join(
        find_reachable("giver", "taker"), [*move_key, "node"], "left_semi"
    )
    return moves.join(protected_moves, ["group", "end"], "left_anti")


def _find_suppression_candidates(endpoints: DataFrame, moves: DataFrame) -> DataFrame:
    """Return each ``helper`` series that could offset a move, with the ``periods`` to suppress and their cost."""
    cell_cost = when(col("hidden"), 0).otherwise(col("players"))
    month_cost = when(col("is_open"), 0).otherwise(coalesce("month_total", lit(0)))
    # Two endpoints connect either within their month, or across months through both monthly totals.
    paths = array(
        struct(col("month").alias("meet_in"), cell_cost.alias("price")),
        struct(lit("").alias("meet_in"), (cell_cost + month_cost).alias("price")),
    )
    endpoint_costs = endpoints.select(col("series").alias("helper"), "*", inline(paths))

    def select_min_cost(candidates: DataFrame, node_col: str) -> DataFrame:
        grouped = candidates.groupBy("helper", "meet_in", col("node").alias(node_col))
        return grouped.agg(
            F.min(struct("price", "period", "month")).alias(f"at_{node_col}")
        )

    # Another series must have a donor at the move's recipient. Population totals just change with the move.
    donor_side = select_min_cost(endpoint_costs, "giver")
    recipient_side = select_min_cost(
        endpoint_costs.filter("gives OR for_everyone"), "taker"
    )
    # Every series has the core and the overall period, so join on the move's other, more selective node first.
    donor_first = (
        moves.filter("giver < taker")
        .join(donor_side, "giver")
        .join(recipient_side, ["helper", "meet_in", "taker"])
    )
    recipient_first = (
        moves.filter("taker < giver")
        .join(recipient_side, "taker")
        .join(donor_side, ["helper", "meet_in", "giver"])
    )
    days, months = (
        array(f"at_giver.{field}", f"at_taker.{field}") for field in ("period", "month")
    )
    return (
        donor_first.unionByName(recipient_first)
        .filter("helper != series")
        .select(
            *moves.columns,
            "helper",
            (col("at_giver.price") + col("at_taker.price")).alias("price"),
            when(months[0] == months[1], days)
            .otherwise(concat(days, months))
            .alias("periods"),
        )
    )
