"""Weakly and strongly connected components, and bow-tie decomposition."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from linkloom.graph import (
    IndexedGraph,
    symmetrize_edges,
    to_undirected_edges,
    union_with_reversed_graph,
)
from linkloom.operators.degrees import compute_degrees
from linkloom.operators.pagerank import pagerank_by_id
from linkloom.operators.reach import (
    STEPS_BEFORE_SHORTCUTS,
    breadth_first_search,
    propagate_min_values,
)
from linkloom.plans.iteration import (
    STEPS_PER_CHECKPOINT,
    advance,
    routed,
    iterate_until_inactive,
    with_self_loops,
)
from linkloom.plans.scratch import MaterializedFrame, checkpoint, store
from linkloom.plans.skew import skew_join, join_endpoints

PIVOT_ID_EXPR = "max_by(id, double(in_degree) * out_degree)"
MIN_PRIORITY = "shiftleft(1L, 63)"
# Pages within this many hops of the pivot are contracted into it first. Directed searches use twice as many.
CORE_SEARCH_STEPS = STEPS_PER_CHECKPOINT


def weak_components(graph: IndexedGraph) -> DataFrame:
    """Return each page's weakly connected `component` (its smallest page name) and `component_size`."""
    contracted, pivot = graph, _select_pivot(graph)
    if pivot is not None:
        num_rows = graph.size + graph.edges.rows
        contracted = _contract_into_pivot(
            graph,
            pivot,
            _reachable_within(
                graph.ids,
                symmetrize_edges(graph.edges.frame),
                [pivot],
                num_rows,
                CORE_SEARCH_STEPS,
            ),
        )
    labels = store(weak_component_labels(contracted.pages, contracted.edges)).frame
    return name_components(
        graph, _restore_contracted_nodes(graph, labels, pivot), "component"
    )


def strong_components(graph: IndexedGraph) -> DataFrame:
    """Return each page's strongly connected `component` and its size.

    `is_trap` flags components with more than one page and no outgoing edges.
    """
    pivot = _select_pivot(graph)
    contracted = _contract_core(graph, pivot)
    labels = store(strong_component_labels(contracted))
    non_sink_labels = (
        relabel_edges(contracted.edges.frame, labels)
        .selectExpr("src AS label", "true AS leaks")
        .distinct()
    )
    components = name_components(
        graph,
        _restore_contracted_nodes(graph, labels.frame, pivot),
        "component",
        non_sink_labels,
    )
    return components.withColumn(
        "is_trap", expr("component_size > 1 AND leaks IS NULL")
    ).drop("leaks")


def bow_tie_regions(graph: IndexedGraph) -> DataFrame:
    """Return the `num_pages` and `total_rank` of each bow-tie `region`.

    The regions are core (the largest strongly connected component), in (reaches the core), out (reachable
    from it), fringe (otherwise weakly connected to it) and apart (disconnected from it).
    """
    regions, remaining_edges = _label_regions_around_core(graph)
    unassigned = store(regions.frame.filter("region IS NULL").select("id"))
    # Contract all assigned pages into a supernode with id -1, so only a small graph is left to search.
    joined_edges = join_endpoints(
        remaining_edges.frame, unassigned.select("id", kept="id"), how="left"
    )
    edges = to_undirected_edges(
        joined_edges.selectExpr(
            "nvl(src_kept, -1) AS src", "nvl(dst_kept, -1) AS dst"
        ).filter("src <> dst")
    )
    supernode = graph.ids.sparkSession.range(-1, 0, numPartitions=1)
    labels = checkpoint(
        weak_component_labels(
            checkpoint(unassigned.frame.union(supernode)), store(edges)
        ),
        centre="min_by(label, id)",
    )
    region_expr = f"nvl(region, if(label = {labels.totals['centre']}L, 'fringe', 'apart')) AS region"
    uncontracted_regions = regions.frame.join(labels.frame, "id", "left").selectExpr(
        "id", region_expr
    )
    ranks_with_region = (
        pagerank_by_id(graph)
        .join(uncontracted_regions, "id", "left")
        .fillna("core", "region")
    )
    return ranks_with_region.groupBy("region").agg(
        count("*").alias("num_pages"), F.sum("rank").alias("total_rank")
    )


def name_components(
    graph: IndexedGraph,
    labels: DataFrame,
    output_col: str,
    attributes: DataFrame | None = None,
) -> DataFrame:
    """Map (id, label) to `page`, its component's smallest page name, the component size and any `attributes`."""
    components = labels.groupBy("label").agg(
        F.min("id").alias("first_id"), count("*").alias(f"{output_col}_size")
    )
    components = components.join(
        graph.pages.select(**{"first_id": "id", output_col: "page"}).frame, "first_id"
    )
    components = components.select("label", output_col, f"{output_col}_size")
    components = (
        components
        if attributes is None
        else components.join(attributes, "label", "left")
    )
    return graph.per_page(skew_join(labels, components, "label"), "inner").drop(
        "id", "label"
    )


def weak_component_labels(
    pages: MaterializedFrame, edges: MaterializedFrame, salt: int = 0
) -> DataFrame:
    """Return each `id` of `pages` with a `label`: the representative id of its weakly connected component.

    Each page adopts the id with the lowest hash within a few hops. Pages with the same label are contracted,
    and the algorithm recurses on the contracted graph. Long paths shrink by a constant factor each time,
    so the number of passes is logarithmic in the diameter.
    """
    min_hash_label = f"min_by(label, xxhash64({salt}, label))"
    aggregates = [
        expr(f"{min_hash_label} AS label"),
        expr(f"{min_hash_label} <> min(if(own, label, NULL)) AS active"),
    ]
    with routed(
        with_self_loops(symmetrize_edges(edges.frame), pages.frame),
        pages.rows + 2 * edges.rows,
    ) as router:
        initial_state = pages.frame.selectExpr("id", "id AS label", "true AS active")
        propagated = advance(
            initial_state, lambda state: router.relay(state).agg(*aggregates)
        )
    labels = propagated.select("id", "label")
    if not propagated.totals["active"]:
        return labels.frame

    contracted_edges = store(to_undirected_edges(relabel_edges(edges.frame, labels)))
    contracted_nodes = checkpoint(
        symmetrize_edges(contracted_edges.frame).selectExpr("src AS id").distinct()
    )
    representatives = checkpoint(
        weak_component_labels(contracted_nodes, contracted_edges, salt + 1)
    ).select(label="id", leader="label")
    return skew_join(labels.frame, representatives, "label", "left").selectExpr(
        "id", "nvl(leader, label) AS label"
    )


def relabel_edges(edges: DataFrame, labels: MaterializedFrame) -> DataFrame:
    """Replace each edge endpoint with its `label` and drop the resulting self-loops."""
    joined_edges = join_endpoints(edges, labels.select("id", "label"))
    return (
        joined_edges.drop("src", "dst")
        .withColumnsRenamed({"src_label": "src", "dst_label": "dst"})
        .filter("src <> dst")
    )


def strong_component_labels(graph: IndexedGraph) -> DataFrame:
    """Return each `id` with a `label` that identifies its strongly connected component.

    Each pass computes, for every page, the minimum priority among its ancestors and among its descendants.
    If the two are equal, that value is its label. Otherwise it can only share a component with pages that
    have the same pair of values, so all other edges are pruned before the next pass. The pivot has the
    lowest priority, which resolves the giant component in the first pass; other priorities are pseudorandom.
    """
    pages, edges = graph.pages, graph.edges
    resolved_dfs, priority_expr = [], None
    while True:
        degree_counts = (
            pages.frame.select("id")
            .join(compute_degrees(edges.frame), "id", "left")
            .fillna(0)
        )
        degrees = checkpoint(degree_counts, pivot=PIVOT_ID_EXPR)
        priority_expr = (
            priority_expr
            or f"xxhash64(id) ^ xxhash64({degrees.totals['pivot'] or 0}L) ^ {MIN_PRIORITY}"
        )
        propagated = checkpoint(
            _propagate_priorities(degrees, edges, priority_expr),
            open="count_if(label IS NULL)",
        )
        resolved_dfs.append(
            propagated.frame.filter("label IS NOT NULL").select("id", "label")
        )
        if not propagated.totals["open"]:
            return reduce(DataFrame.union, resolved_dfs)
        pages = store(
            propagated.frame.filter("label IS NULL").select(
                "id", "upstream", "downstream"
            )
        )
        candidate_edges = join_endpoints(edges.frame, pages).filter(
            "src_upstream = dst_upstream AND src_downstream = dst_downstream"
        )
        edges = store(candidate_edges.select("src", "dst"))


def _propagate_priorities(
    degrees: MaterializedFrame, edges: MaterializedFrame, priority_expr: str
) -> DataFrame:
    """Propagate priorities in both directions and return `upstream`, `downstream` and, where resolved, `label`.

    The same loop trims pages that are unreachable from any cycle: a page is trimmed (`falls`) when its
    remaining in-degree (`feeders`) reaches zero. Each trimmed page is a singleton component.
    """
    mirrored_nodes = degrees.frame.selectExpr(
        "stack(2, id, in_degree, ~id, out_degree) AS (side, feeders)",
        f"{priority_expr} AS label",
    )
    initial_state = mirrored_nodes.selectExpr(
        "side AS id", "label", "feeders", "feeders = 0 AS falls", "true AS active"
    )
    num_trimmed = "count_if(falls AND NOT own)"
    remaining_in_degree = f"max(if(own, feeders, 0)) - {num_trimmed}"
    should_trim = f"({remaining_in_degree} = 0 AND {num_trimmed} > 0)"
    aggregates = [
        expr("min(label) AS label"),
        expr(f"{remaining_in_degree} AS feeders"),
        expr(f"{should_trim} AS falls"),
        expr(f"min(label) < min(if(own, label, NULL)) OR {should_trim} AS active"),
    ]
    mirrored_edges = union_with_reversed_graph(edges.frame)
    with routed(
        with_self_loops(mirrored_edges, initial_state), 2 * (degrees.rows + edges.rows)
    ) as router:
        propagated = iterate_until_inactive(
            initial_state,
            lambda state: router.relay(state).agg(*aggregates),
            STEPS_BEFORE_SHORTCUTS,
        )
    final_state = (
        _propagate_with_shortcuts(propagated, mirrored_edges)
        if propagated.totals["active"]
        else propagated.frame
    )
    priorities = final_state.groupBy(expr("if(id < 0, ~id, id) AS id")).agg(
        expr("max_by(label, id) AS upstream"),
        expr("min_by(label, id) AS downstream"),
        expr("min(feeders) = 0 AS is_alone"),
    )
    label_expr = f"CASE WHEN is_alone THEN {priority_expr} WHEN upstream = downstream THEN upstream END AS label"
    return priorities.selectExpr("id", "upstream", "downstream", label_expr)


def _propagate_with_shortcuts(state: MaterializedFrame, edges: DataFrame) -> DataFrame:
    """Finish propagating labels along long paths. Trimming only saves passes, so it is skipped here."""
    updatable_nodes = store(
        state.frame.filter(f"label > {MIN_PRIORITY}").selectExpr("id AS dst")
    )
    remaining_edges = store(skew_join(edges, updatable_nodes, "dst", "left_semi"))
    min_labels = propagate_min_values(
        state.select("id", "active", value="label").frame,
        remaining_edges,
        cost_per_edge=0,
    )
    return state.frame.drop("label").join(
        min_labels.select("id", label="value").frame, "id"
    )


def _select_pivot(graph: IndexedGraph) -> int | None:
    return compute_degrees(graph.edges.frame).selectExpr(PIVOT_ID_EXPR).first()[0]


def _contract_core(graph: IndexedGraph, pivot: int | None) -> IndexedGraph:
    """Contract into `pivot` the pages that both reach it and are reachable from it within a few hops.

    This covers most of a web graph. The search needs no message payload, and contraction preserves components.
    """
    if pivot is None:
        return graph
    mirrored_ids = graph.ids.selectExpr("explode(array(id, ~id)) AS id")
    edges = union_with_reversed_graph(graph.edges.frame)
    reachable = _reachable_within(
        mirrored_ids, edges, [pivot, ~pivot], 2 * graph.size, 2 * CORE_SEARCH_STEPS
    )
    return _contract_into_pivot(
        graph,
        pivot,
        reachable.groupBy(expr("if(id < 0, ~id, id) AS id"))
        .count()
        .filter("count = 2"),
    )


def _reachable_within(
    ids: DataFrame, edges: DataFrame, sources: list[int], num_rows: int, max_steps: int
) -> DataFrame:
    """Return the ids reachable from `sources` within `max_steps` hops."""
    initial_state = ids.filter(col("id").isin(sources)).withColumn("active", lit(True))
    is_new = expr("NOT bool_or(own) AS active")
    with routed(with_self_loops(edges, ids), num_rows) as router:
        return iterate_until_inactive(
            initial_state, lambda state: router.relay(state).agg(is_new), max_steps
        ).frame.select("id")


def _contract_into_pivot(
    graph: IndexedGraph, pivot: int, ids_to_merge: DataFrame
) -> IndexedGraph:
    """Return the graph, without page names, with `ids_to_merge` contracted into `pivot`."""
    pages = store(
        graph.ids.join(ids_to_merge.filter(f"id <> {pivot}L"), "id", "left_anti")
    )
    joined_edges = join_endpoints(
        graph.edges.frame, pages.select("id", kept="id"), how="left"
    )
    edges = joined_edges.selectExpr(
        f"nvl(src_kept, {pivot}L) AS src", f"nvl(dst_kept, {pivot}L) AS dst"
    )
    return IndexedGraph(pages, store(edges.filter("src <> dst").distinct()))


def _restore_contracted_nodes(
    graph: IndexedGraph, labels: DataFrame, pivot: int | None
) -> DataFrame:
    """Add the pages contracted into `pivot` back to (id, label), using the pivot's label."""
    if pivot is None:
        return labels
    pivot_label = labels.filter(f"id = {pivot}L").first().label
    return store(
        graph.ids.join(labels, "id", "left").selectExpr(
            "id", f"nvl(label, {pivot_label}L) AS label"
        )
    ).frame


def _label_regions_around_core(
    graph: IndexedGraph,
) -> tuple[MaterializedFrame, MaterializedFrame]:
    """Contract most of the core and return each remaining `id` with its `region` (core, in, out or null), and the edges.

    The pivot is nearly always in the core. Any other strongly connected component lies entirely within
    one of the other regions, so the region sizes usually confirm this without computing all components.
    """
    regions, edges = _label_regions_around_pivot(graph, _select_pivot(graph))
    if regions.totals["core"] > max(
        regions.totals[name] for name in ("leading_in", "leading_out", "others")
    ):
        return regions, edges
    component_sizes = (
        strong_component_labels(graph)
        .groupBy("label")
        .agg(F.min("id").alias("id"), count("*").alias("size"))
    )
    return _label_regions_around_pivot(
        graph, component_sizes.selectExpr("min_by(id, struct(-size, id))").first()[0]
    )


def _label_regions_around_pivot(
    graph: IndexedGraph, pivot: int | None
) -> tuple[MaterializedFrame, MaterializedFrame]:
    contracted = _contract_core(graph, pivot)
    mirrored_ids = contracted.ids.selectExpr("explode(array(id, ~id)) AS id")
    sources = mirrored_ids.filter(
        col("id").isin([] if pivot is None else [pivot, ~pivot])
    )
    edges = union_with_reversed_graph(contracted.edges.frame)
    reachable = breadth_first_search(
        mirrored_ids,
        edges,
        sources,
        2 * contracted.pages.rows,
        2 * contracted.edges.rows,
    )
    region_expr = "CASE WHEN count(*) = 2 THEN 'core' WHEN min(id) < 0 THEN 'in' ELSE 'out' END AS region"
    regions = reachable.groupBy(expr("if(id < 0, ~id, id) AS id")).agg(
        expr(region_expr)
    )
    labeled_nodes = checkpoint(
        contracted.ids.join(regions, "id", "left"),
        core=f"count_if(region = 'core') + {graph.pages.rows - contracted.pages.rows}",
        leading_in="count_if(region = 'in')",
        leading_out="count_if(region = 'out')",
        others="count_if(region IS NULL)",
    )
    return labeled_nodes, contracted.edges
