"""Tests for approximation error bounds and scalability on adversarial graphs."""

from __future__ import annotations

import random
from itertools import pairwise, permutations, product

import pytest
from pyspark.sql import functions as F

from linkloom.learning.suggestions import (
    WALKS_PER_EDGE,
    LinkPredictionModel,
    suggest_links,
)
from linkloom.operators.betweenness import estimate_betweenness
from linkloom.operators.cocitation import co_cited_pages
from linkloom.operators.cohesion import k_core
from linkloom.operators.local_rank import local_pagerank
from linkloom.plans import scratch
from linkloom.plans.iteration import session_settings
from linkloom.queries import estimates
from tests import brute_force as brute
from tests.support import (
    InputTables,
    assert_rows_equal,
    get_edge_endpoints,
    frame,
    build_graph,
    names,
    generate_random_edges,
    collect_rows,
)

CORE_PAGES = names("core", 200)
CORE_EDGES = set(permutations(CORE_PAGES, 2))
TAIL_PAGES = names("tail", 9)


@pytest.fixture
def stored_rows(monkeypatch) -> list[int]:
    """Record the row count of every table and checkpoint written during the test."""
    row_counts = []
    original_measure = scratch._measure

    def measure_spy(*args):
        table = original_measure(*args)
        row_counts.append(table.rows)
        return table

    monkeypatch.setattr(scratch, "_measure", measure_spy)
    return row_counts


@pytest.fixture
def scanned_rows(spark, monkeypatch):
    """Record the number of rows scanned by the plan of each checkpoint written during the test."""
    row_counts = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        metrics = (
            leaves.apply(index).metrics().get("numOutputRows")
            for index in range(leaves.size())
        )
        row_counts.append(
            sum(metric.get().value() for metric in metrics if metric.isDefined())
        )
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    with session_settings(spark, {"spark.sql.inMemoryColumnarStorage.batchSize": 16}):
        yield row_counts


def assert_betweenness_close(
    result_df, pages: set[str], edges: set[brute.Edge]
) -> None:
    exact = brute.betweenness(pages, edges)
    estimated = dict(collect_rows(result_df))
    assert estimated.keys() == exact.keys()
    assert sum(estimated.values()) == pytest.approx(sum(exact.values()), rel=0.1, abs=0)
    assert all(
        abs(estimated[page] - value) <= (0.02 + 0.1 * value if value else 0)
        for page, value in exact.items()
    )


@pytest.mark.parametrize("separate_edges", [2_000, 20_000])
def test_betweenness_samples_rare_contributing_sources(spark, separate_edges):
    edges = {
        *pairwise(names("path", 8)),
        *zip(names("a", separate_edges), names("b", separate_edges)),
    }
    assert_rows_equal(
        estimate_betweenness(build_graph(spark, edges)),
        brute.betweenness(get_edge_endpoints(edges), edges).items(),
    )


def test_betweenness_samples_more_sources_until_error_bound_is_met(spark):
    # The only pair at distance two is masked by error in its source's sketch, and many other sources look alike.
    leaves = names("leaf", 400)
    edges = {
        *product(names("index", 100), leaves),
        (leaves[0], leaves[1]),
        ("index0007", "door"),
        ("door", "beyond"),
    }
    assert_betweenness_close(
        estimate_betweenness(build_graph(spark, edges), source_words=1),
        get_edge_endpoints(edges),
        edges,
    )


def test_centrality_estimates_when_page_count_exceeds_source_batch_size(
    spark, data_folder
):
    tables = InputTables(data_folder / "sf0.01")
    pages, edges = brute.crawl_graph(tables)
    assert_betweenness_close(
        estimates.approx_betweenness(spark, str(tables)), pages, edges
    )

    backlinks = brute.group_by_key(brute.reverse_edges(edges))
    sampled_rows = [
        row
        for row in collect_rows(
            estimates.approx_harmonic_centrality(spark, str(tables))
        )
        if row[1]
    ][::5]
    exact = (
        sum(
            1 / hops for hops in brute.bfs_distances(backlinks, row[0]).values() if hops
        )
        for row in sampled_rows
    )
    assert sum(
        row[2] == pytest.approx(value, rel=0.1)
        for row, value in zip(sampled_rows, exact)
    ) >= 0.95 * len(sampled_rows)


def test_final_k_core_iterations_do_not_scan_core_edges(spark, scanned_rows):
    core_df = k_core(
        build_graph(spark, CORE_EDGES | set(pairwise([CORE_PAGES[0], *TAIL_PAGES]))),
        k=2,
    )
    assert_rows_equal(
        core_df,
        [
            (page, len(CORE_PAGES) - (page != CORE_PAGES[0]), len(CORE_PAGES) - 1)
            for page in CORE_PAGES
        ],
    )
    assert (
        len(scanned_rows) > len(TAIL_PAGES)
        and max(scanned_rows[-5:]) < len(CORE_EDGES) / 40
    )


def test_local_pagerank_does_not_scan_unreachable_core_edges(spark, scanned_rows):
    tail_edges = set(pairwise(TAIL_PAGES))
    graph = build_graph(
        spark, CORE_EDGES | tail_edges | {(CORE_PAGES[0], TAIL_PAGES[0])}
    )
    scores_df = local_pagerank(graph, frame(spark, [(TAIL_PAGES[0],)], "page string"))
    assert_rows_equal(
        scores_df.drop("origin"),
        brute.pagerank(
            set(TAIL_PAGES), tail_edges, steps=300, home=TAIL_PAGES[0]
        ).items(),
    )
    assert (
        len(scanned_rows) >= len(TAIL_PAGES)
        and max(scanned_rows) < len(CORE_EDGES) / 40
    )


def test_co_citation_materialized_rows_scale_linearly_with_overlapping_lists(
    spark, stored_rows
):
    rng, totals = random.Random(0), []
    for num_pages in (300, 1200):
        pages = names("page", num_pages)
        edges = {
            (source, page)
            for source in names("list", 20)
            for page in rng.sample(pages, num_pages // 2)
        }
        stored_rows.clear()
        assert_rows_equal(
            co_cited_pages(build_graph(spark, edges)), brute.co_cited_pages(edges, 5)
        )
        assert max(stored_rows) <= len(edges)
        totals.append(sum(stored_rows))
    assert totals[1] < 4.5 * totals[0]


def test_suggestion_materialized_rows_are_linear_in_edges_with_high_degree_hub(
    spark, stored_rows
):
    pages = names("page", 2000)
    edges = {*product(["hub"], pages), *product(pages, ["hub"])}
    assert suggest_links(build_graph(spark, edges)).count() == 5 * len(pages)
    assert max(stored_rows) <= (WALKS_PER_EDGE + 1) * len(edges)


def test_pruning_candidates_by_popularity_does_not_change_suggestions(
    spark, large_scale_plans
):
    pages = names("page", 60)
    graph = build_graph(
        spark,
        generate_random_edges(pages, 150)
        | {*product(["hub"], pages[:50]), *product(pages[::2], ["hub"])},
    )
    model = LinkPredictionModel(graph)
    edges = set(collect_rows(graph.edges.frame))
    all_pairs_df = model.chances_from_evidence().union(
        model.most_popular_targets(k=graph.pages.rows)
    )
    scored_pairs = collect_rows(all_pairs_df.groupBy("src", "dst").agg(F.max("chance")))
    assert len(scored_pairs) == graph.pages.rows**2

    unlinked_pairs = (
        row for row in scored_pairs if row[0] != row[1] and row[:2] not in edges
    )
    candidates_by_src = brute.group_by_key(
        (src, (-probability, dst)) for src, dst, probability in unlinked_pairs
    )
    expected = [
        (src, dst, position)
        for src in candidates_by_src
        for position, (_, dst) in enumerate(sorted(candidates_by_src[src])[:5], 1)
    ]
    assert_rows_equal(suggest_links(graph), expected)
