"""Compare two editions of a site and warm-start PageRank from an earlier edition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from linkloom.graph import Graph, IndexedGraph
from linkloom.operators.pagerank import (
    DEFAULT_STEPS,
    RankSpec,
    pagerank,
    pagerank_by_id,
)
from linkloom.plans.scratch import store


def graph_edition_diff(old: Graph, new: Graph) -> DataFrame:
    """Return each page's added, removed and kept link counts, and its `status`: added, removed, changed or same."""

    def to_diff_rows(graph: Graph, is_new: bool) -> DataFrame:
        """Return one row per link and one row with a null `dst` per page, flagged with `is_new`."""
        rows = graph.links.selectExpr("src AS page", "dst").union(
            graph.pages.selectExpr("page", "string(NULL)")
        )
        return rows.withColumn("is_new", lit(is_new))

    presence_flags = (
        to_diff_rows(old, False)
        .union(to_diff_rows(new, True))
        .groupBy("page", "dst")
        .agg(expr("bool_or(is_new) AS in_new"), expr("bool_or(NOT is_new) AS in_old"))
    )
    status_expr = """CASE WHEN NOT bool_or(in_old) THEN 'added' WHEN NOT bool_or(in_new) THEN 'removed'
                     WHEN bool_and(in_old AND in_new) THEN 'same' ELSE 'changed' END"""
    return presence_flags.groupBy("page").agg(
        expr(status_expr).alias("status"),
        expr("count(dst) FILTER (WHERE NOT in_old) AS links_added"),
        expr("count(dst) FILTER (WHERE NOT in_new) AS links_removed"),
        expr("count(dst) FILTER (WHERE in_old AND in_new) AS links_kept"),
    )


def rank_movers(old: IndexedGraph, new: IndexedGraph) -> DataFrame:
    """Return each page's `old_rank`, `new_rank` and `growth` ratio, normalized for the change in page count."""
    old_ranks = pagerank(old).selectExpr("page", "rank AS old_rank")
    new_ranks = pagerank(new).selectExpr("page", "rank AS new_rank")
    growth = expr(
        f"try_divide(new_rank * {new.pages.rows}, old_rank * {old.pages.rows})"
    )
    return old_ranks.join(new_ranks, "page", "full").withColumn("growth", growth)


def pagerank_warm_start(
    graph: IndexedGraph, previous_ranks: DataFrame, steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Run PageRank initialized from `previous_ranks`, with 1/N for new pages, normalized to sum to 1."""
    uniform_rank = f"{1 / max(graph.pages.rows, 1)!r}D"
    joined = graph.pages.frame.select("id", "page").join(
        previous_ranks.select("page", "rank"), "page", "left"
    )
    seeds = store(
        joined.selectExpr("id", "page", f"nvl(rank, {uniform_rank}) AS seed"),
        total="sum(seed)",
    )
    start_rank_expr = (
        f"seed / {seeds.totals['total']!r}D" if seeds.totals["total"] else uniform_rank
    )
    pages = seeds.frame.withColumn("start_rank", expr(start_rank_expr))
    ranks = pagerank_by_id(graph, steps, [RankSpec(start="start_rank")], pages)
    return pages.join(ranks, "id").select("page", "start_rank", "rank")
