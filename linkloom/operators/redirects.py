"""Resolve redirect chains and remove redirects from the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.names import is_page_name
from linkloom.graph import IndexedGraph, index_graph
from linkloom.operators.cleaning import distinct_pages, drop_self_links
from linkloom.plans.scratch import store
from linkloom.plans.skew import skew_join


def resolve_redirects(page_list: DataFrame) -> DataFrame:
    """Return each redirect's `status` (resolved, broken or loop), `final_target` and number of `hops`.

    If a page has conflicting rows, the smallest `redirect_to` is used. Each iteration doubles the chain
    length followed (pointer jumping). Once an iteration terminates no more chains, the rest are loops.
    """
    pages = store(
        page_list.filter(is_page_name("page"))
        .groupBy("page")
        .agg(F.min("redirect_to").alias("target"))
    )
    redirects = pages.frame.filter("target IS NOT NULL")
    first_hops = skew_join(
        redirects,
        pages.select(target="page", found="page", onward="target"),
        "target",
        "left",
    )
    status_expr = "CASE WHEN found IS NULL THEN 'broken' WHEN onward IS NULL THEN 'resolved' END AS status"
    pending_count_expr = "count_if(status IS NULL)"
    chains = store(
        first_hops.selectExpr("page", "target", "1L AS hops", status_expr),
        open=pending_count_expr,
    )

    previous_pending_count = None
    while chains.totals["open"] not in (0, previous_pending_count):
        previous_pending_count = chains.totals["open"]
        successors = chains.select(
            target="page", next_target="target", next_hops="hops", next_status="status"
        )
        extended = skew_join(
            chains.frame.filter("status IS NULL"), successors, "target"
        )
        extended = extended.selectExpr(
            "page", "next_target", "hops + next_hops", "next_status"
        )
        chains = store(
            chains.frame.filter("status IS NOT NULL").union(extended),
            open=pending_count_expr,
        )
    return chains.frame.selectExpr(
        "page",
        "nvl(status, 'loop') AS status",
        "nvl2(status, target, NULL) AS final_target",
        "nvl2(status, hops, NULL) AS hops",
    )


def article_graph(page_list: DataFrame, raw_links: DataFrame) -> IndexedGraph:
    """Build the crawl graph without redirect pages, rewriting links to them to their final targets."""
    redirects = resolve_redirects(page_list)
    articles = distinct_pages(page_list).join(redirects, "page", "left_anti")
    redirect_lookup = redirects.filter("status = 'resolved'").selectExpr(
        "page AS dst", "final_target"
    )
    links = skew_join(
        raw_links.select("src", "dst").dropna(), redirect_lookup, "dst", "left"
    )
    return index_graph(
        articles,
        drop_self_links(links.selectExpr("src", "nvl(final_target, dst) AS dst")),
    )
