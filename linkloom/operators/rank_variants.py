"""PageRank variants and related rankings: sensitivity analyses, TrustRank, topic-sensitive PageRank and HITS."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkloom.graph import IndexedGraph, index_pages
from linkloom.operators.cleaning import (
    add_missing_targets,
    distinct_pages,
    drop_self_links,
)
from linkloom.operators.link_reports import links_to_missing_pages
from linkloom.operators.pagerank import DEFAULT_STEPS, RankSpec, pagerank_by_id
from linkloom.plans.iteration import STEPS_PER_CHECKPOINT, iterate_fixed_steps, routed
from linkloom.plans.lanes import score_per_key
from linkloom.plans.scratch import checkpoint, store
from linkloom.plans.skew import join_endpoints_distinct


def teleport_sweep(
    graph: IndexedGraph, percents: Sequence[int] = (5, 15, 30, 50), baseline: int = 15
) -> DataFrame:
    """Return each page's `rank` at each `teleport_percent`, and its `ratio` to the baseline rank."""
    specs = [
        RankSpec(f"rank_{percent}", percent / 100)
        for percent in sorted({*percents, baseline})
    ]
    stack_args = ", ".join(f"{percent}, rank_{percent}" for percent in percents)
    ranks = graph.per_page(pagerank_by_id(graph, surfers=specs), "inner")
    stacked = ranks.selectExpr(
        "*", f"stack({len(percents)}, {stack_args}) AS (teleport_percent, rank)"
    )
    return stacked.selectExpr(
        "teleport_percent", "page", "rank", f"rank / rank_{baseline} AS ratio"
    )


def trust_rank(graph: IndexedGraph, trusted: DataFrame) -> DataFrame:
    """Return each page's `rank`, `trust` (PageRank personalised to the `trusted` pages) and `trust_ratio`.

    Link farms have high rank and low trust.
    """
    seeds = checkpoint(
        graph.with_ids(trusted.select("page").distinct()).selectExpr(
            "id", "true AS is_trusted"
        )
    )
    specs = [RankSpec("rank"), RankSpec("trust", jumps_to="is_trusted")]
    scores = pagerank_by_id(
        graph, surfers=specs, pages=graph.ids.join(seeds.frame, "id", "left")
    )
    return graph.per_page(scores, "inner").selectExpr(
        "page", "rank", "trust", "trust / rank AS trust_ratio"
    )


def topic_pagerank(
    graph: IndexedGraph, trusted: DataFrame, steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Compute PageRank per `topic` in `trusted`, teleporting to that topic's pages. Zero ranks are omitted."""
    seeds = graph.with_ids(trusted.filter("topic IS NOT NULL").select("topic", "page"))

    def score_topics(seed_bits: DataFrame, columns: list[str]) -> DataFrame:
        specs = [
            RankSpec(column, jumps_to=f"getbit(seed_bits, {index}) = 1")
            for index, column in enumerate(columns)
        ]
        return pagerank_by_id(
            graph, steps, specs, graph.ids.join(seed_bits, "id", "left")
        )

    ranks = score_per_key(
        checkpoint(seeds.select("topic", "id")).frame, "topic", score_topics
    )
    return graph.with_names(ranks, page="id").selectExpr(
        "topic", "page", "score AS rank"
    )


def hubs_and_authorities(
    graph: IndexedGraph, iterations: int = DEFAULT_STEPS
) -> DataFrame:
    """Compute Kleinberg's HITS `hub` and `authority` scores, each summing to 1, from uniform hub scores.

    Hubs are keyed by page id and authorities by its bitwise complement, so both halves of an iteration
    use the same update. The update is linear, so scores only need normalising at each checkpoint.
    """
    bipartite = graph.edges.frame.selectExpr(
        "stack(2, src, ~dst, ~dst, src) AS (src, dst)"
    )
    with routed(bipartite, 2 * graph.size) as router:

        def propagate_scores(scores: DataFrame) -> DataFrame:
            return (
                router.send(scores)
                .groupBy(expr("dst AS id"))
                .agg(expr("sum(score) AS score"))
            )

        def iterate_and_normalise(scores: DataFrame, steps: int) -> DataFrame:
            raw = iterate_fixed_steps(
                scores, propagate_scores, steps, total="sum(score)"
            )
            return raw.frame.selectExpr(
                "id", f"score / {raw.totals['total'] or 1.0!r}D AS score"
            )

        authorities = graph.ids.selectExpr("id", "1D AS score")
        for steps_left in range(2 * iterations - 1, 0, -STEPS_PER_CHECKPOINT):
            authorities = iterate_and_normalise(
                authorities, min(steps_left, STEPS_PER_CHECKPOINT)
            )
        hubs = iterate_and_normalise(authorities, 1)
    scores = graph.per_page(hubs.selectExpr("id", "score AS hub"))
    scores = scores.join(
        authorities.selectExpr("~id AS id", "score AS authority"), "id", "left"
    )
    return scores.select("page", "hub", "authority").fillna(0.0)


def missing_target_effect(page_list: DataFrame, raw_links: DataFrame) -> DataFrame:
    """Compare each page's rank with missing targets dropped (`closed_rank`) and kept (`open_rank`).

    Open ranks are normalised to sum to 1 over the known pages, so that `ratio` compares the same scale.
    """
    pages = store(distinct_pages(page_list))
    links = drop_self_links(raw_links.select("src", "dst"))
    indexed_pages = index_pages(
        add_missing_targets(pages.frame, links_to_missing_pages(pages, links))
    )
    endpoints = join_endpoints_distinct(
        links,
        indexed_pages,
        "page",
        ["src_id", "dst_id", "src_is_known", "dst_is_known"],
    )
    edges = store(
        endpoints.filter("src_is_known").selectExpr(
            "src_id AS src", "dst_id AS dst", "dst_is_known AS is_known"
        )
    )
    # Compute both in one run: the closed spec gives missing pages zero teleport probability and edge weight.
    specs = [
        RankSpec("closed_rank", jumps_to="is_known", weight="int(is_known)"),
        RankSpec("rank"),
    ]
    ranks = indexed_pages.frame.filter("is_known").join(
        pagerank_by_id(IndexedGraph(indexed_pages, edges), surfers=specs), "id"
    )
    saved = checkpoint(ranks.select("page", "closed_rank", "rank"), total="sum(rank)")
    normalised = saved.frame.selectExpr(
        "page", "closed_rank", f"rank / {saved.totals['total'] or 1.0!r}D AS open_rank"
    )
    return normalised.withColumn("ratio", expr("open_rank / closed_rank"))
