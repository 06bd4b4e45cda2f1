"""Clean raw pages and links and build a simple directed graph from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, count, expr

from linkloom.functions.names import is_page_name
from linkloom.graph import (
    Graph,
    SnapshotGraph,
    IndexedGraph,
    index_graph,
    index_snapshot_graph,
)
from linkloom.operators.extraction import extract_page_targets
from linkloom.plans.scratch import MaterializedFrame, store
from linkloom.plans.skew import skew_join, join_endpoints


def distinct_pages(df: DataFrame) -> DataFrame:
    """Return the distinct article names in the `page` column."""
    return df.filter(is_page_name("page")).select("page").distinct()


def drop_self_links(links: DataFrame) -> DataFrame:
    """Drop self-links and links with a null endpoint."""
    return links.filter("src <> dst")


def distinct_links(links: DataFrame) -> DataFrame:
    """Deduplicate links by (`src`, `dst`); repeated links add no weight."""
    return links.select("src", "dst").distinct()


def drop_missing_targets(
    links: DataFrame, pages: MaterializedFrame | DataFrame
) -> DataFrame:
    """Keep the links whose `dst` is one of the distinct `pages`."""
    return _filter_by_known_endpoint(links, pages, "dst")


def drop_missing_sources(
    links: DataFrame, pages: MaterializedFrame | DataFrame
) -> DataFrame:
    """Keep the links whose `src` is one of the distinct `pages`."""
    return _filter_by_known_endpoint(links, pages, "src")


def filter_valid_links(links: DataFrame, pages: MaterializedFrame) -> DataFrame:
    """Keep the links whose endpoints differ and are both among the distinct `pages`."""
    return join_endpoints(
        drop_self_links(links), pages.select("page"), "page", "left_semi"
    )


def explode_target_links(records: DataFrame) -> DataFrame:
    """Explode records (`page`, `targets`) into links, dropping self-links but not checking that targets exist."""
    return drop_self_links(records.selectExpr("page AS src", "explode(targets) AS dst"))


def add_missing_targets(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return (`page`, `is_known`) for `pages` and every other article that `links` point to."""
    targets = links.filter(is_page_name("dst")).selectExpr(
        "dst AS page", "false AS is_known"
    )
    all_pages = pages.selectExpr("page", "true AS is_known").union(targets)
    return all_pages.groupBy("page").agg(bool_or("is_known").alias("is_known"))


def build_graph_from_targets(
    records: DataFrame, keep_missing_targets: bool = False
) -> Graph:
    """Build a graph from materialized records (`page`, `targets`), merging records for the same page.

    Links to targets without a record are dropped. With `keep_missing_targets`, those targets are instead
    added as pages with no outgoing links and `is_known` set to false.
    """
    links = explode_target_links(records)
    if keep_missing_targets:
        return Graph(add_missing_targets(records, links), distinct_links(links))
    pages = store(distinct_pages(records))
    return Graph(pages.frame, distinct_links(drop_missing_targets(links, pages)))


def build_link_graph(records: DataFrame, keep_missing_targets: bool = False) -> Graph:
    """Build a graph from page records, parsing the HTML once. Malformed pages are kept without outgoing links."""
    return build_graph_from_targets(_store_targets(records), keep_missing_targets)


def index_dump(records: DataFrame) -> IndexedGraph:
    """Build the same graph as `build_link_graph`, indexed by numeric id."""
    return index_targets(_store_targets(records))


def index_targets(records: DataFrame) -> IndexedGraph:
    """Build the same graph as `build_graph_from_targets`, indexed by numeric id."""
    return index_graph(distinct_pages(records), explode_target_links(records))


def index_dump_for_snapshots(
    records: DataFrame, keep_missing_targets: bool = False
) -> SnapshotGraph:
    """Build the same graph as `build_link_graph`, indexed by numeric id and ready for writing snapshots."""
    parsed = _store_targets(records)
    links = explode_target_links(parsed)
    pages = (
        add_missing_targets(parsed, links)
        if keep_missing_targets
        else distinct_pages(parsed)
    )
    return index_snapshot_graph(pages, links, keep_unknown_targets=False)


def clean_links(page_list: DataFrame, raw_links: DataFrame) -> Graph:
    """Build a graph from a crawl, deduplicating pages and links and dropping self-links and unknown endpoints."""
    pages = store(distinct_pages(page_list))
    return Graph(
        pages.frame,
        distinct_links(filter_valid_links(raw_links.select("src", "dst"), pages)),
    )


def index_crawl(
    page_list: DataFrame, raw_links: DataFrame, weighted: bool = False
) -> IndexedGraph:
    """Build the same graph as `clean_links`, indexed by numeric id. The id lookup joins also drop invalid links."""
    return index_graph(distinct_pages(page_list), drop_self_links(raw_links), weighted)


def build_adjacency(graph: Graph) -> DataFrame:
    """Add each page's sorted adjacency list as `links`, as required by the line-based formats."""
    adjacency = graph.links.groupBy(expr("src AS page")).agg(
        expr("sort_array(collect_set(dst)) AS links")
    )
    return graph.pages.join(adjacency, "page", "left").withColumn(
        "links", expr("nvl(links, array())")
    )


def with_out_degrees(graph: Graph) -> DataFrame:
    """Add each page's `out_degree` and an `is_dangling` flag that is true when the out-degree is 0."""
    out_degrees = graph.links.groupBy(expr("src AS page")).count()
    joined = graph.pages.join(out_degrees, "page", "left")
    return joined.selectExpr(
        *graph.pages.columns,
        "nvl(count, 0) AS out_degree",
        "count IS NULL AS is_dangling",
    )


def count_pages(graph: Graph) -> DataFrame:
    """Return a single row with the page count as `num_pages`."""
    return graph.pages.agg(count("*").alias("num_pages"))


def _store_targets(records: DataFrame) -> DataFrame:
    return store(
        extract_page_targets(records.select("page", "html")).select("page", "targets")
    ).frame


def _filter_by_known_endpoint(
    links: DataFrame, pages: MaterializedFrame | DataFrame, endpoint_col: str
) -> DataFrame:
    pages = (
        pages if isinstance(pages, MaterializedFrame) else store(pages.select("page"))
    )
    return skew_join(
        links, pages.select(**{endpoint_col: "page"}), endpoint_col, "left_semi"
    ).select(*links.columns)
