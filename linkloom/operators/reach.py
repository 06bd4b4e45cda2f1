"""Reachability and click depth from a set of source pages.

BFS covers most of a web graph in a few iterations, then slows down on low-degree chains, such as
paginated lists and calendars, that can be thousands of pages long. Visited pages are therefore pruned
as the search proceeds, and any remaining long tail is finished using shortcut edges.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linkloom.graph import IndexedGraph
from linkloom.operators.degrees import compute_degrees
from linkloom.plans.iteration import (
    MessageRouter,
    routed,
    iterate_until_inactive,
    with_self_loops,
)
from linkloom.plans.scratch import MaterializedFrame, checkpoint, store
from linkloom.plans.skew import skew_join, join_endpoints

# Below this many edges, iterations are too cheap for pruning visited pages to pay off.
MIN_EDGES_TO_PRUNE = 2_000_000
STEPS_BEFORE_SHORTCUTS = 30
# Shortcuts only bypass low-degree pages, whose in-degree * out-degree is at most this value.
MAX_SHORTCUTS_PER_PAGE = 4


def click_depth(graph: IndexedGraph, entry_pages: DataFrame) -> DataFrame:
    """Return each page's `depth` in clicks from the nearest entry page, and its BFS parent as `reached_from`."""
    sources = checkpoint(
        graph.with_ids(entry_pages.select("page").distinct()).select("id")
    ).frame
    reached = breadth_first_search(
        graph.ids, graph.edges.frame, sources, graph.pages.rows, graph.edges.rows
    )
    with_parent_names = skew_join(
        reached, graph.pages.select(parent="id", reached_from="page"), "parent", "left"
    )
    return graph.per_page(with_parent_names).select("page", "depth", "reached_from")


def breadth_first_search(
    ids: DataFrame,
    edges: DataFrame,
    sources: DataFrame,
    pages: int,
    rows: int,
    prune_above: int = MIN_EDGES_TO_PRUNE,
) -> DataFrame:
    """Return `id`, `depth` and smallest `parent` for every page reachable from `sources`, at any depth.

    `sources` must be distinct. `pages` is the number of ids and `rows` the number of edges.
    """
    frontier = sources.selectExpr(
        "id", "0L AS depth", "bigint(NULL) AS parent", "true AS active"
    )
    return _run_bfs(ids, edges, frontier, pages, rows, prune_above)


def propagate_min_values(
    state: DataFrame, edges: MaterializedFrame, cost_per_edge: int
) -> MaterializedFrame:
    """Relax each `value` to the minimum of upstream value plus path cost, starting from the `active` rows.

    Low-degree chains first get shortcuts spanning 2, 4, 8 and more edges (path doubling), so the
    number of iterations is logarithmic in the chain length.
    """
    levels = [edges]
    while levels[-1].rows and 2 ** len(levels) <= edges.rows:
        levels.append(_build_shortcut_edges(levels[-1].frame))
    ids = state.select("id").union(edges.frame.select("dst")).distinct()
    self_loops = store(ids.selectExpr("id AS src", "id AS dst", "0L AS cost"))
    weighted_edges = (
        level.frame.selectExpr("src", "dst", f"{cost_per_edge << power}L")
        for power, level in enumerate(levels)
    )

    min_expr = "min(value + cost)"
    aggregates = [
        expr(f"{min_expr} AS value"),
        expr(f"NOT {min_expr} <=> min(if(own, value, NULL)) AS active"),
    ]
    with routed(
        reduce(DataFrame.union, weighted_edges, self_loops.frame),
        sum(table.rows for table in [self_loops, *levels]),
    ) as routes:
        return iterate_until_inactive(
            state, lambda rows: routes.relay(rows).agg(*aggregates)
        )


def _run_bfs(
    ids: DataFrame,
    edges: DataFrame,
    frontier: DataFrame,
    pages: int,
    rows: int,
    prune_above: int,
) -> DataFrame:
    max_reached = pages // 2 if rows > prune_above else pages
    with routed(with_self_loops(edges, ids), pages + rows) as routes:
        reached = iterate_until_inactive(
            frontier,
            partial(_expand_frontier, routes),
            STEPS_BEFORE_SHORTCUTS,
            max_rows=max_reached,
        )
    if not reached.totals["active"]:
        return reached.frame.drop("active")

    frontier = reached.frame.filter("active")
    settled = reached.frame.filter("NOT active").drop("active")
    remaining_edges = store(
        skew_join(edges, reached.select(dst="id"), "dst", "left_anti")
    )
    if reached.rows > max_reached:
        remaining_ids = store(ids.join(settled, "id", "left_anti"))
        return settled.union(
            _run_bfs(
                remaining_ids.frame,
                remaining_edges.frame,
                frontier,
                remaining_ids.rows,
                remaining_edges.rows,
                prune_above,
            )
        )

    depths = propagate_min_values(
        frontier.selectExpr("id", "depth AS value", "active"),
        remaining_edges,
        cost_per_edge=1,
    )
    parent_edges = join_endpoints(
        remaining_edges.frame, depths.select("id", "value")
    ).filter("dst_value = src_value + 1")
    return reached.frame.drop("active").union(
        parent_edges.groupBy("dst", "dst_value").agg(F.min("src"))
    )


def _expand_frontier(routes: MessageRouter, reached: DataFrame) -> DataFrame:
    return routes.relay(reached).agg(
        expr("min(if(own, depth, depth + 1)) AS depth"),
        expr("if(bool_or(own), min(if(own, parent, NULL)), min(id)) AS parent"),
        expr("NOT bool_or(own) AS active"),
    )


def _build_shortcut_edges(edges: DataFrame) -> MaterializedFrame:
    """Build a shortcut edge for each two-hop path through a low-degree page."""
    low_degree = compute_degrees(edges).filter(
        f"double(in_degree) * out_degree BETWEEN 1 AND {MAX_SHORTCUTS_PER_PAGE}"
    )
    out_edges = checkpoint(
        skew_join(edges, checkpoint(low_degree).select(src="id"), "src", "left_semi")
    )
    two_hop_paths = skew_join(edges, out_edges.select(dst="src", beyond="dst"), "dst")
    return store(
        two_hop_paths.selectExpr("src", "beyond AS dst").filter("src <> dst").distinct()
    )
