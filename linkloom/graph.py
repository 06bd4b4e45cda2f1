"""Link graph representations, keyed by page name or by numeric id.

Both use edge lists, so a high-degree page is distributed across many tasks. Adjacency lists are
only built for the text formats that require them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkloom.plans.ordering import dense_numbering, sort_with_monotonic_ids
from linkloom.plans.scratch import MaterializedFrame, store
from linkloom.plans.skew import skew_join, join_endpoints, join_endpoints_distinct


@dataclass(frozen=True)
class Graph:
    """A graph keyed by page name: `pages` has one row per `page`, `links` one per distinct (`src`, `dst`).

    Every source exists in `pages`, but a target may not. For snapshots, `pages` also has a `rank` column.
    """

    pages: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class IndexedGraph:
    """A materialized graph keyed by 64-bit ids instead of names, for iterative algorithms.

    `pages` has `id`, `page` and any other input columns. Ids are assigned in name order, so the
    minimum id in a group corresponds to its minimum name. `edges` has `src` and `dst`.
    """

    pages: MaterializedFrame
    edges: MaterializedFrame

    @property
    def ids(self) -> DataFrame:
        return self.pages.frame.select("id")

    @property
    def size(self) -> int:
        """Total number of pages and edges."""
        return self.pages.rows + self.edges.rows

    def narrowest_id_type(self) -> str:
        """Return the narrowest SQL type that fits every id, to keep large id arrays compact."""
        return "int" if self.ids.filter(f"id >= {2**31}L").isEmpty() else "bigint"

    def per_page(self, values_df: DataFrame, how: str = "left") -> DataFrame:
        """Join `values_df` to the page names. It should have at most a few rows per `id`."""
        return self.pages.frame.select("id", "page").join(values_df, "id", how)

    def with_names(self, df: DataFrame, **id_columns: str) -> DataFrame:
        """Replace id columns with page names. For example, `source="src"` replaces `src` with `source`."""
        named_df = df
        for name, id_column in id_columns.items():
            lookup = self.pages.select(**{id_column: "id", "_name": "page"})
            named_df = (
                skew_join(named_df, lookup, id_column, keys_like=df)
                .drop(id_column)
                .withColumnRenamed("_name", name)
            )
        return named_df

    def with_ids(self, df: DataFrame) -> DataFrame:
        """Add each row's page `id`, dropping rows whose `page` is not in the graph."""
        return skew_join(df, self.pages.select("page", "id"), "page")


@dataclass(frozen=True)
class SnapshotGraph(IndexedGraph):
    """An indexed graph that supports writing snapshots. `targets` holds the target name of each edge."""

    targets: DataFrame

    @property
    def adjacency(self) -> DataFrame:
        """Pages with a sorted `links` array of target names. Only writers need this; ranking uses the edges."""
        links_df = self.targets.groupBy(expr("src AS id")).agg(
            expr("sort_array(collect_list(target)) AS links")
        )
        return self.pages.frame.join(links_df, "id", "left").withColumn(
            "links", expr("nvl(links, array())")
        )


def index_pages(pages: DataFrame) -> MaterializedFrame:
    """Assign distinct `pages` a consecutive zero-based `id` in name order. Dense ids reduce shuffle size."""
    ordered = sort_with_monotonic_ids(pages, ["page"])
    return replace(
        ordered,
        frame=ordered.frame.withColumn("id", dense_numbering(ordered.frame)("id")),
    )


def index_graph(
    pages: DataFrame, links: DataFrame, weighted: bool = False
) -> IndexedGraph:
    """Assign ids to distinct `pages` and map `links` to them, dropping links with an unknown endpoint.

    Links are deduplicated. With `weighted`, each edge's `weight` is its number of occurrences.
    """
    indexed_pages = index_pages(pages)
    aggs = {"weight": "sum"} if weighted else {}
    weighted_links = links.selectExpr("src", "dst", "1L AS weight")
    edges = join_endpoints_distinct(
        weighted_links,
        indexed_pages.select("page", "id"),
        "page",
        ["src_id", "dst_id"],
        **aggs,
    )
    return IndexedGraph(indexed_pages, store(edges.toDF("src", "dst", *aggs)))


def index_stored_graph(graph: Graph) -> IndexedGraph:
    """Index a graph for ranking. Links to unknown targets get a null `dst` and still count toward out-degree."""
    indexed_pages = sort_with_monotonic_ids(graph.pages, ["page"])
    return IndexedGraph(
        indexed_pages, store(index_links(graph.links, indexed_pages, "left"))
    )


def index_snapshot_graph(
    pages: DataFrame, links: DataFrame, keep_unknown_targets: bool
) -> SnapshotGraph:
    """Index a graph like `index_graph` (`index_stored_graph` with `keep_unknown_targets`), retaining target names."""
    indexed_pages = sort_with_monotonic_ids(pages, ["page"])
    how = "left" if keep_unknown_targets else "inner"
    joined_df = join_endpoints(
        links.select("src", "dst"), indexed_pages.select("page", "id"), "page", how
    )
    edges = store(
        joined_df.selectExpr(
            "src_id AS src", "dst_id AS dst", "dst AS target"
        ).distinct()
    )
    return SnapshotGraph(
        indexed_pages, edges.select("src", "dst"), edges.frame.select("src", "target")
    )


def index_links(
    links: DataFrame, pages: MaterializedFrame, how: str = "inner"
) -> DataFrame:
    """Map link endpoints from names to the ids in the indexed `pages`."""
    joined_df = join_endpoints(
        links.select("src", "dst"), pages.select("page", "id"), "page", how
    )
    return joined_df.selectExpr("src_id AS src", "dst_id AS dst")


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse the direction of each edge."""
    return edges.selectExpr("dst AS src", "src AS dst")


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return one row (src < dst) per pair of pages connected in either direction."""
    return edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge and its reverse in a single pass."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def union_with_reversed_graph(edges: DataFrame) -> DataFrame:
    """Union the graph with a reversed copy whose ids are bitwise complemented (`~id`, always negative).

    This lets a single loop traverse links forward and backward at the same time.
    """
    return edges.selectExpr("stack(2, src, dst, ~dst, ~src) AS (src, dst)")
