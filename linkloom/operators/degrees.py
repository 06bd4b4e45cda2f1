"""Page degrees, degree distributions and graph summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from linkloom.graph import IndexedGraph


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return the `in_degree` and `out_degree` of each `id` with at least one edge."""
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (id, is_source)")
    return endpoints.groupBy("id").agg(
        expr("count_if(NOT is_source) AS in_degree"),
        expr("count_if(is_source) AS out_degree"),
    )


def neighbour_link_directions(edges: DataFrame) -> DataFrame:
    """Return one row per (`id`, `neighbour`), flagging links to (`links_out`) and from (`links_in`) the neighbour."""
    pairs = edges.groupBy(
        expr("least(src, dst) AS low"), expr("greatest(src, dst) AS high")
    ).agg(expr("bool_or(src < dst) AS up"), expr("bool_or(src > dst) AS down"))
    symmetrize_expr = "stack(2, low, high, up, down, high, low, down, up)"
    return pairs.selectExpr(
        f"{symmetrize_expr} AS (id, neighbour, links_out, links_in)"
    )


def page_degrees(graph: IndexedGraph) -> DataFrame:
    """Return each page's `in_degree`, `out_degree`, `mutual_degree` and `kind`."""
    degrees = (
        neighbour_link_directions(graph.edges.frame)
        .groupBy("id")
        .agg(
            expr("count_if(links_in) AS in_degree"),
            expr("count_if(links_out) AS out_degree"),
            expr("count_if(links_in AND links_out) AS mutual_degree"),
        )
    )
    kind_expr = """CASE WHEN in_degree + out_degree = 0 THEN 'isolated' WHEN in_degree = 0 THEN 'orphan'
                   WHEN out_degree = 0 THEN 'dead_end' ELSE 'linked' END"""
    return (
        graph.per_page(degrees).drop("id").fillna(0).withColumn("kind", expr(kind_expr))
    )


def degree_distribution(graph: IndexedGraph) -> DataFrame:
    """Return `num_pages` per `direction` and `degree`, with the complementary CDF as `share_at_least`."""
    degrees = graph.ids.join(compute_degrees(graph.edges.frame), "id", "left").fillna(0)
    histogram = (
        degrees.selectExpr(
            "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(count("*").alias("num_pages"))
    )
    # A graph with E edges has at most sqrt(2E) + 1 distinct degrees, so the window partitions stay small.
    cumulative_count = (
        "sum(num_pages) OVER (PARTITION BY direction ORDER BY degree DESC)"
    )
    return histogram.withColumn(
        "share_at_least", expr(f"{cumulative_count} / {graph.pages.rows}")
    )


def graph_summary(graph: IndexedGraph) -> DataFrame:
    """Return one row with the graph size, dangling/unlinked/isolated page counts, maximum degrees and `reciprocity`."""
    return page_degrees(graph).selectExpr(
        "count(*) AS num_pages",
        "nvl(sum(out_degree), 0) AS num_edges",
        "count_if(out_degree = 0) AS dangling_pages",
        "count_if(in_degree = 0) AS unlinked_pages",
        "count_if(kind = 'isolated') AS isolated_pages",
        "nvl(max(in_degree), 0) AS max_in_degree",
        "nvl(max(out_degree), 0) AS max_out_degree",
        "try_divide(sum(mutual_degree), sum(out_degree)) AS reciprocity",
    )
