"""Build backlink indexes and dense id mappings for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array

from linkloom.graph import IndexedGraph
from linkloom.plans.iteration import choose_num_partitions
from linkloom.plans.lists import with_block_number
from linkloom.plans.ordering import dense_numbering
from linkloom.plans.scratch import store

BACKLINK_BLOCK_SIZE = 1000


def backlink_index(
    graph: IndexedGraph, block_size: int = BACKLINK_BLOCK_SIZE
) -> DataFrame:
    """Return the sorted `sources` linking to each `page`, split into numbered blocks of `block_size`.

    To avoid skew, the in-links of hubs are numbered in one range-partitioned sort rather than in a single task.
    """
    edges = graph.edges.frame.select("src", "dst")
    hubs = store(edges.groupBy("dst").count().filter(f"count > {block_size}"))
    sources = graph.with_names(
        with_block_number(edges, "dst", "src", block_size, hubs), source="src"
    )
    # Union the page name into each block as an extra row, so the source names are shuffled only once.
    header_rows = graph.pages.select("page", dst="id").frame.join(
        hubs.frame, "dst", "left"
    )
    header_rows = header_rows.selectExpr(
        "dst",
        "page",
        f"explode(sequence(0L, nvl(count - 1, 0) DIV {block_size})) AS block",
    )
    blocks = (
        sources.unionByName(header_rows, allowMissingColumns=True)
        .repartition(
            choose_num_partitions(edges.sparkSession, 2 * graph.size), "dst", "block"
        )
        .groupBy("dst", "block")
        .agg(
            F.max("page").alias("page"),
            sort_array(collect_list("source")).alias("sources"),
        )
    )
    return blocks.filter("size(sources) > 0").select("page", "block", "sources")


def assign_dense_ids(graph: IndexedGraph) -> tuple[DataFrame, DataFrame]:
    """Return the (`page`, `page_number`) mapping, numbered from 0 in name order, and the edges encoded with it."""
    to_dense_id = dense_numbering(graph.pages.frame)
    id_mapping = graph.pages.frame.select(
        "page", to_dense_id("id").alias("page_number")
    )
    return id_mapping, graph.edges.frame.select(
        to_dense_id("src").alias("src"), to_dense_id("dst").alias("dst")
    )
