"""PageRank reports grouped by editor-assigned topic labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from linkloom.graph import IndexedGraph
from linkloom.operators.pagerank import pagerank
from linkloom.operators.snapshots import DEFAULT_TOP_K
from linkloom.plans.scratch import store
from linkloom.plans.skew import skew_join, join_endpoints, top_k_per_group


def unambiguous_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return (`page`, `label`) for the pages with exactly one distinct non-null value of `column`."""
    by_page = labels.filter(f"{column} IS NOT NULL").groupBy("page")
    bounds = by_page.agg(F.min(column).alias("label"), F.max(column).alias("highest"))
    return bounds.filter("label = highest").select("page", "label")


def top_pages_per_topic(
    ranks: DataFrame, labels: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each topic's top `k` pages with their `topic_share` of its rank. A page may have multiple topics."""
    memberships = labels.select("topic", "page").dropna().distinct()
    topic_pages = skew_join(memberships, ranks.select("page", "rank"), "page")
    totals = topic_pages.groupBy("topic").agg(F.sum("rank").alias("topic_rank"))
    top_k = top_k_per_group(topic_pages, ["topic"], [desc("rank"), "page"], k)
    return top_k.join(totals, "topic").selectExpr(
        "topic", "page", "rank", "rank / topic_rank AS topic_share"
    )


def topic_rank_flow(graph: IndexedGraph, labels: DataFrame) -> DataFrame:
    """Compute the number of `edges` and the undamped rank `flow` for each ordered pair of topics.

    Pages with a missing or ambiguous topic are grouped under the empty string.
    """
    labelled = pagerank(graph).join(unambiguous_labels(labels, "topic"), "page", "left")
    pages = store(
        labelled.selectExpr(
            "id", "nvl(label, '') AS topic", "try_divide(rank, out_weight) AS share"
        )
    )
    by_topic_pair = join_endpoints(graph.edges.frame, pages).groupBy(
        "src_topic", "dst_topic"
    )
    return by_topic_pair.agg(
        count("*").alias("edges"), F.sum("src_share").alias("flow")
    )
