"""Test operators on edge-case graphs: long paths, very large adjacency lists, ties and empty edge sets."""

from __future__ import annotations

import random
from itertools import combinations, pairwise, product

import pytest

from linkloom.operators import cocitation, components
from linkloom.operators.betweenness import estimate_betweenness
from linkloom.operators.cocitation import co_cited_pages
from linkloom.operators.communities import link_communities
from linkloom.operators.extraction import resolve_link_targets
from linkloom.operators.indexes import backlink_index
from linkloom.operators.pagerank import RankSpec, pagerank, rank_walk
from linkloom.operators.reach import breadth_first_search, click_depth
from linkloom.operators.redirects import resolve_redirects
from linkloom.operators.sketches import find_heavy_hitters
from tests import brute_force as brute
from tests.odd_rows import HREF_TARGETS
from tests.support import (
    assert_rows_equal,
    get_edge_endpoints,
    frame,
    build_graph,
    names,
    generate_random_edges,
    collect_rows,
)


def build_ring_edges(pages: list[str]) -> set[brute.Edge]:
    return set(pairwise([*pages, pages[0]]))


def test_hrefs_resolve_to_expected_targets(spark):
    resolved_df = resolve_link_targets(
        frame(spark, [(href,) for href in HREF_TARGETS], "href string")
    )
    assert_rows_equal(
        resolved_df, [(href, target) for href, target in HREF_TARGETS.items() if target]
    )


def test_linear_time_link_regex_matches_reference(spark):
    tokens = ["/", "a", "~", ".html", "\n", "\r"]
    hrefs = [
        "." + "".join(parts)
        for length in range(7)
        for parts in product(tokens, repeat=length)
    ]
    df = frame(
        spark, [(href,) for href in [*hrefs, "./" * 200_000 + "~.html"]], "href string"
    )
    assert_rows_equal(
        resolve_link_targets(df),
        [(href, target) for href in hrefs if (target := brute.resolve_target(href))],
    )


@pytest.mark.parametrize(
    ("pages", "edges"),
    [("A", set()), ("ABC", set()), ("ABC", build_ring_edges(list("ABC")))],
)
def test_symmetric_graphs_have_uniform_ranks(spark, pages, edges):
    ranks_df = pagerank(build_graph(spark, edges, pages), steps=2)
    assert_rows_equal(
        ranks_df.select("page", "rank"), [(page, 1 / len(pages)) for page in pages]
    )


def test_teleport_must_be_a_probability():
    with pytest.raises(ValueError, match="probability"):
        RankSpec(teleport=15)


def test_pagerank_is_unaffected_by_hub_salting(spark, large_scale_plans):
    pages = names("page", 300)
    edges = generate_random_edges(pages, 300) | {
        *product(["hub"], pages),
        *product(pages[::2], ["hub"]),
    }
    ranks_df = pagerank(build_graph(spark, edges), steps=3)
    assert_rows_equal(
        ranks_df.select("page", "rank"),
        brute.pagerank(get_edge_endpoints(edges), edges, 3).items(),
    )


def test_pagerank_recovers_from_executor_cache_loss(spark):
    edges = generate_random_edges(names("page", 30), 60)
    graph = build_graph(spark, edges)
    with rank_walk(graph) as walk:
        for _ in range(3):
            walk.step()
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
    assert_rows_equal(
        graph.per_page(walk.ranks).select("page", "rank"),
        brute.pagerank(get_edge_endpoints(edges), edges, 3).items(),
    )


def test_weak_components_of_long_paths(spark):
    edges = {*pairwise(names("a", 600)), *pairwise(names("b", 30)), ("c", "d")}
    assert_rows_equal(
        components.weak_components(build_graph(spark, edges)),
        brute.weak_components(get_edge_endpoints(edges), edges),
    )


def test_strong_components_of_chained_cycles(spark):
    cycles = [names(prefix, 3) for prefix in "abcdef"]
    edges = {edge for cycle in cycles for edge in build_ring_edges(cycle)} | set(
        pairwise(cycle[1] for cycle in cycles)
    )
    edges |= generate_random_edges(names("r", 40), 55)
    assert_rows_equal(
        components.strong_components(build_graph(spark, edges)),
        brute.strong_components(get_edge_endpoints(edges), edges),
    )


def test_bow_tie_core_can_exclude_highest_degree_page_and_breaks_ties_by_name(spark):
    edges = (
        build_ring_edges(names("b", 3))
        | build_ring_edges(names("a", 3))
        | {("b0000", "a0001"), ("a0001", "hub"), ("y", "z")}
    )
    edges |= {*product(names("in", 3), ["hub"]), *product(["hub"], names("out", 3))}
    assert_rows_equal(
        components.bow_tie_regions(build_graph(spark, edges)),
        brute.bow_tie_regions(get_edge_endpoints(edges), edges),
    )


def test_pruning_visited_pages_does_not_change_bfs_result(spark):
    edges = [
        *((0, page) for page in range(1, 40)),
        *pairwise(range(39, 54)),
        (50, 3),
        (47, 46),
    ]
    edges_df = frame(spark, edges, "src bigint, dst bigint")
    reached_df = breadth_first_search(
        spark.range(55),
        edges_df,
        spark.range(1),
        pages=55,
        rows=len(edges),
        prune_above=0,
    )
    expected = [
        (page, max(1, page - 38), page - 1 if page > 39 else 0) for page in range(1, 54)
    ]
    assert_rows_equal(reached_df, [(0, 0, None), *expected])


@pytest.fixture(scope="module")
def long_paths() -> set[brute.Edge]:
    """Build a path into a cycle, which connects to a bidirectional path by two routes of equal length."""
    entry_path = names("lead", 150)
    cycle = names("ring", 301)
    pager = names("pager", 200)
    edges = {
        *pairwise([*entry_path, cycle[0]]),
        *build_ring_edges(cycle),
        *pairwise(pager),
        *pairwise(pager[::-1]),
    }
    return edges | {(cycle[100], pager[0]), (cycle[99], "detour"), ("detour", pager[0])}


def test_click_depth_along_long_paths(spark, long_paths):
    depths_df = click_depth(
        build_graph(spark, long_paths), frame(spark, [("lead0005",)], "page string")
    )
    assert_rows_equal(
        depths_df,
        brute.click_depth(get_edge_endpoints(long_paths), long_paths, {"lead0005"}),
    )


def test_strong_components_along_long_paths(spark, long_paths):
    expected = brute.strong_components(get_edge_endpoints(long_paths), long_paths)
    assert_rows_equal(
        components.strong_components(build_graph(spark, long_paths)), expected
    )


def test_long_redirect_chains_and_loops(spark):
    chain, loop = names("chain", 70), names("loop", 9)
    rows = [*pairwise([*chain, "end", None]), *build_ring_edges(loop)]
    expected = [
        (page, "resolved", "end", 70 - index) for index, page in enumerate(chain)
    ]
    expected += [(page, "loop", None, None) for page in loop]
    assert_rows_equal(
        resolve_redirects(frame(spark, rows, "page string, redirect_to string")),
        expected,
    )


def test_backlink_blocks_span_partitions(spark, large_scale_plans):
    sources = names("source", 100)
    index_df = backlink_index(
        build_graph(spark, [*product(sources, ["hub"]), ("hub", "a"), ("hub", "z")]),
        block_size=30,
    )
    blocks = [
        ("hub", block, sources[30 * block : 30 * block + 30]) for block in range(4)
    ]
    assert_rows_equal(index_df, [*blocks, ("a", 0, ["hub"]), ("z", 0, ["hub"])])


@pytest.mark.parametrize("lists", [0, 6, 64])
def test_co_citation_is_exact_for_any_number_of_list_sources(spark, monkeypatch, lists):
    for constant_name in ("PAGES_PER_BLOCK", "SEGMENTS_PER_TASK", "TRIAL_MEMBERS"):
        monkeypatch.setattr(cocitation, constant_name, 4)
    rng, pages = random.Random(1), names("page", 80)
    out_degrees = [70, 40, 40, 25, 12, 12, 9, 7, *[1, 2, 3, 4, 5, 6] * 12]
    edges = {
        (f"source{index}", dst)
        for index, degree in enumerate(out_degrees)
        for dst in rng.sample(pages, degree)
    }
    edges |= set(product(names("copy", 3), names("twin", 9) + pages[:2]))
    assert_rows_equal(
        co_cited_pages(build_graph(spark, edges), 3, lists),
        brute.co_cited_pages(edges, 3),
    )


@pytest.mark.parametrize("clique_count", [4, 40])
def test_cliques_sharing_a_hub_remain_separate_communities(spark, clique_count):
    cliques = [names(prefix, 6) for prefix in names("clique", clique_count)]
    edges = {edge for clique in cliques for edge in combinations([*clique, "hub"], 2)}
    actual = dict(
        collect_rows(
            link_communities(build_graph(spark, edges)).select("page", "community")
        )
    )
    candidates = (
        {"hub": hub_label}
        | {
            page: max(index, hub_label)
            for index, clique in enumerate(cliques)
            for page in clique
        }
        for hub_label in range(clique_count)
    )
    assert brute.modularity(edges, actual) == pytest.approx(
        max(brute.modularity(edges, labels) for labels in candidates)
    )


def test_detects_weak_community_next_to_hub(spark):
    edges = {("a", "b"), *product("abde", "c")}
    communities_df = link_communities(build_graph(spark, edges)).select(
        "page", "community"
    )
    assert_rows_equal(communities_df, zip("abcde", "aaccc"))


def test_betweenness_is_exact_when_all_sources_are_sampled(spark):
    edges = generate_random_edges(names("page", 25), 70)
    assert_rows_equal(
        estimate_betweenness(build_graph(spark, edges), source_words=1),
        brute.betweenness(get_edge_endpoints(edges), edges).items(),
    )


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    dst_expr = "CASE WHEN id % 50 = 0 THEN 'steady' WHEN id < 700 THEN 'early' ELSE string(id) END AS dst"
    links_df = spark.range(60_000, numPartitions=2).selectExpr(dst_expr)
    heavy_hitters = {
        row[0]: row[1:]
        for row in collect_rows(find_heavy_hitters(links_df, share=0.01))
    }
    assert heavy_hitters == {
        "steady": (pytest.approx(1200, abs=150), 60_000),
        "early": (pytest.approx(686, abs=150), 60_000),
    }
