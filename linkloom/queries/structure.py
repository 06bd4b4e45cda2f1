"""Structural queries on the crawl graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linkloom.operators import (
    cocitation,
    cohesion,
    communities,
    components,
    degrees,
    indexes,
    reach,
    redirects,
)
from linkloom.plans.scratch import new_scratch_path
from linkloom.queries.common_sql import (
    CRAWL_GRAPH,
    CRAWL_PAGES,
    DEGREES,
    NEIGHBOURS,
    REDIRECTS,
)
from linkloom.queries.inputs import load_crawl_graph
from linkloom.sources.folders import publish_table
from linkloom.sources.tables import read_table

PAGE_DEGREES_SQL = f"""
WITH {CRAWL_GRAPH}, {DEGREES}, mutual AS (FROM edges INTERSECT SELECT dst, src FROM edges)
SELECT *, (SELECT count(*) FROM mutual WHERE src = page) AS mutual_degree,
       CASE WHEN in_degree > 0 AND out_degree > 0 THEN 'linked' WHEN in_degree > 0 THEN 'dead_end'
            WHEN out_degree > 0 THEN 'orphan' ELSE 'isolated' END AS kind
FROM degrees"""


def page_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each page's in-degree, out-degree and mutual degree, and flag orphans and dead ends."""
    return degrees.page_degrees(load_crawl_graph(spark, tables))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {CRAWL_GRAPH}, {DEGREES}
SELECT DISTINCT direction, degree, count(*) OVER (PARTITION BY direction, degree) AS num_pages,
       cume_dist() OVER (PARTITION BY direction ORDER BY degree DESC) AS share_at_least
FROM (SELECT 'in' AS direction, in_degree AS degree FROM degrees UNION ALL SELECT 'out', out_degree FROM degrees)"""


def degree_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions."""
    return degrees.degree_distribution(load_crawl_graph(spark, tables))


GRAPH_SUMMARY_SQL = f"""
WITH {CRAWL_GRAPH}, {DEGREES}
SELECT count(*) AS num_pages, (SELECT count(*) FROM edges) AS num_edges,
       count(*) FILTER (out_degree = 0) AS dangling_pages, count(*) FILTER (in_degree = 0) AS unlinked_pages,
       count(*) FILTER (in_degree + out_degree = 0) AS isolated_pages,
       coalesce(max(in_degree), 0) AS max_in_degree, coalesce(max(out_degree), 0) AS max_out_degree,
       (SELECT avg(((dst, src) IN (FROM edges))::INT) FROM edges) AS reciprocity
FROM degrees"""


def graph_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row of summary statistics for the cleaned graph."""
    return degrees.graph_summary(load_crawl_graph(spark, tables))


BACKLINK_INDEX_SQL = f"""
WITH {CRAWL_GRAPH}
SELECT dst AS page, block, string_agg(src, '~~' ORDER BY src) AS sources, count(*) AS source_count
FROM (SELECT *, (row_number() OVER (PARTITION BY dst ORDER BY src) - 1) // 1000 AS block FROM edges) GROUP BY ALL"""


def backlink_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return an index of each page's backlinks, in blocks of 1,000 sources."""
    index = publish_table(
        indexes.backlink_index(load_crawl_graph(spark, tables)),
        new_scratch_path(spark, "backlinks"),
    )
    return index.selectExpr(
        "page",
        "block",
        "array_join(sources, '~~') AS sources",
        "bigint(size(sources)) AS source_count",
    )


EXPORT_NUMBERED_GRAPH_SQL = f"""
WITH {CRAWL_GRAPH}, numbers AS (SELECT page, row_number() OVER (ORDER BY page) - 1 AS n FROM nodes)
SELECT s.page, s.n AS page_number, coalesce(string_agg(d.n, ',' ORDER BY d.n), '') AS targets
FROM numbers s LEFT JOIN edges ON src = s.page LEFT JOIN numbers d ON d.page = dst GROUP BY s.page, s.n"""


def export_numbered_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Export the graph as a page-to-ID mapping and a numeric edge list, and return each page's target IDs."""
    folder = new_scratch_path(spark, "export")
    page_ids, edges = indexes.assign_dense_ids(load_crawl_graph(spark, tables))
    page_ids = publish_table(page_ids, f"{folder}/dictionary")
    edges = publish_table(edges, f"{folder}/edges")
    targets = edges.groupBy(expr("src AS page_number")).agg(
        expr(
            "array_join(cast(sort_array(collect_list(dst)) AS array<string>), ',') AS targets"
        )
    )
    return (
        page_ids.join(targets, "page_number", "left")
        .select("page", "page_number", "targets")
        .fillna("")
    )


CO_CITED_PAGES_SQL = f"""
WITH {CRAWL_GRAPH}
SELECT a.dst AS page, row_number() OVER (PARTITION BY a.dst ORDER BY count(*) DESC, b.dst) AS position,
       b.dst AS related, count(*) AS shared_sources
FROM edges a JOIN edges b ON a.src = b.src AND a.dst <> b.dst GROUP BY a.dst, b.dst QUALIFY position <= 5"""


def co_cited_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five co-cited pages for each page, ranked by number of shared sources."""
    return cocitation.co_cited_pages(load_crawl_graph(spark, tables))


TRIANGLE_CLUSTERING_SQL = f"""
WITH {CRAWL_GRAPH}, {NEIGHBOURS},
corners AS (
    SELECT a.src FROM ties a JOIN ties b ON a.src = b.src AND a.dst < b.dst
    SEMI JOIN ties c ON c.src = a.dst AND c.dst = b.dst)
SELECT *, if(neighbours < 2, 0, 2 * triangles / (neighbours * (neighbours - 1))) AS clustering
FROM (SELECT page, (SELECT count(*) FROM ties WHERE src = page) AS neighbours,
             (SELECT count(*) FROM corners WHERE src = page) AS triangles FROM nodes)"""


def triangle_clustering(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each page's triangle count and local clustering coefficient."""
    return cohesion.triangle_clustering(load_crawl_graph(spark, tables))


def dense_core(spark: SparkSession, tables: str) -> DataFrame:
    """Return the k-core for k=8: the largest subgraph in which every page has at least eight neighbours."""
    return cohesion.k_core(load_crawl_graph(spark, tables))


RESOLVE_REDIRECTS_SQL = f"""
WITH RECURSIVE {CRAWL_PAGES}, {REDIRECTS}
SELECT page,
       CASE WHEN hops IS NULL THEN 'loop' WHEN e.target IN (FROM nodes) THEN 'resolved' ELSE 'broken' END AS status,
       e.target AS final_target, hops
FROM redirects LEFT JOIN chain_ends e USING (page)"""


def resolve_redirects(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each redirect to its final target, flagging broken redirects and loops."""
    return redirects.resolve_redirects(read_table(spark, tables, "crawl_pages"))


def weak_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find the weakly connected components of the graph."""
    return components.weak_components(load_crawl_graph(spark, tables))


def strong_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find the strongly connected components, flagging closed ones that act as rank sinks."""
    return components.strong_components(load_crawl_graph(spark, tables))


def bow_tie_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize pages and rank by bow-tie region: core, in, out and other."""
    return components.bow_tie_regions(load_crawl_graph(spark, tables))


def click_depth(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each page's click depth from the trusted seed pages, along with a shortest path."""
    return reach.click_depth(
        load_crawl_graph(spark, tables), read_table(spark, tables, "trusted_pages")
    )


def link_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Detect communities of pages that link mostly to each other."""
    return communities.link_communities(load_crawl_graph(spark, tables))
