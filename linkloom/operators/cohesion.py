"""Triangle counts, clustering coefficients and k-cores. Pages are neighbours if linked in either direction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from linkloom.graph import IndexedGraph, symmetrize_edges, to_undirected_edges
from linkloom.plans.frontier import propagate_frontier
from linkloom.plans.scratch import store
from linkloom.plans.skew import skew_join, join_endpoints


def count_neighbours(undirected_edges: DataFrame) -> DataFrame:
    """Count the `neighbours` of each `id` in the output of `to_undirected_edges`."""
    return (
        symmetrize_edges(undirected_edges)
        .groupBy(expr("src AS id"))
        .agg(count("*").alias("neighbours"))
    )


def triangle_clustering(graph: IndexedGraph) -> DataFrame:
    """Compute each page's number of `neighbours` and `triangles`, and its local `clustering` coefficient.

    Each edge is oriented from its lower-degree to its higher-degree endpoint. With M edges, no adjacency
    list then has more than sqrt(2M) entries, and a hub's is nearly empty. Each triangle is found once, by
    intersecting two lists. Lists are sorted in the same degree order, so only the entries after a page
    need to be intersected with that page's list.
    """
    edges = store(to_undirected_edges(graph.edges.frame)).frame
    degrees = store(count_neighbours(edges))
    oriented_edges = join_endpoints(
        edges, degrees.select("id", degree="neighbours")
    ).selectExpr(
        "if(src_degree <= dst_degree, src, dst) AS id",
        f"{graph.narrowest_id_type()}(if(src_degree <= dst_degree, dst, src)) AS higher",
        "greatest(src_degree, dst_degree) AS degree",
    )
    sorted_neighbours = (
        oriented_edges.repartition("id")
        .groupBy("id")
        .agg(expr("sort_array(collect_list((degree, higher))) AS pages"))
    )
    adjacency = store(sorted_neighbours.selectExpr("id", "pages.higher AS above"))

    wedges = adjacency.frame.selectExpr(
        "*", "posexplode(above) AS (place, middle)"
    ).filter("place + 1 < size(above)")
    wedges = wedges.selectExpr(
        "id",
        "bigint(middle) AS middle",
        "slice(above, place + 2, size(above)) AS above",
    )
    joined_wedges = skew_join(
        wedges, adjacency.select(middle="id", above_middle="above"), "middle"
    )
    triangles = joined_wedges.selectExpr(
        "id", "middle", "explode(array_intersect(above, above_middle)) AS top"
    )
    triangle_vertices = triangles.selectExpr("explode(array(id, middle, top)) AS id")
    counts = degrees.frame.join(
        triangle_vertices.groupBy("id").agg(count("*").alias("triangles")), "id", "left"
    )
    clustering = expr(
        "if(neighbours < 2, 0D, 2D * triangles / (double(neighbours) * (neighbours - 1)))"
    )
    return (
        graph.per_page(counts).drop("id").fillna(0).withColumn("clustering", clustering)
    )


def k_core(graph: IndexedGraph, k: int = 8) -> DataFrame:
    """Return the pages in the `k`-core, with their degree in the graph (`neighbours`) and core (`core_neighbours`).

    Pages with fewer than `k` remaining neighbours are peeled off iteratively until none are left to remove.
    Each removed page sends one message to its neighbours to decrement their degree.
    """
    edges = store(to_undirected_edges(graph.edges.frame))
    initial_state = count_neighbours(edges.frame).selectExpr(
        "*", "neighbours AS remaining", f"neighbours < {k} AS active"
    )

    def update_state(state: DataFrame, hop: int) -> DataFrame:
        newly_removed = f"remaining >= {k} AND remaining - lost < {k} AS active"
        return state.selectExpr(
            "id", "neighbours", "remaining - lost AS remaining", newly_removed
        )

    final_state = propagate_frontier(
        symmetrize_edges(edges.frame),
        2 * edges.rows,
        initial_state,
        [expr("count_if(NOT own) AS lost")],
        update_state,
    )
    core = graph.per_page(final_state.filter(f"remaining >= {k}"), "inner")
    return core.selectExpr("page", "neighbours", "remaining AS core_neighbours")
