"""Check that each approximate query stays within its documented error bound."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from linkloom.queries import estimates
from tests import brute_force as brute
from tests.support import assert_rows_equal, get_latest_output_dir, collect_rows


@pytest.fixture(scope="module")
def pairs_by_distance(tables) -> Counter:
    """Count the source pages for each (target page, shortest-path distance) pair."""
    pages, edges = brute.crawl_graph(tables)
    adjacency = brute.group_by_key(edges)
    return Counter(
        item
        for source in pages
        for item in brute.bfs_distances(adjacency, source).items()
    )


def test_referrer_counts(spark, tables):
    links = (
        (dst, src)
        for src, dst, _ in tables.rows("raw_links")
        if None not in (src, dst) and src != dst
    )
    sources = brute.group_by_key(links)
    rows = collect_rows(estimates.approx_referrer_counts(spark, str(tables)))
    assert sorted(target for target, _, _ in rows) == sorted(sources)
    for target, link_count, referrers in rows:
        assert link_count == len(sources[target])
        assert referrers == pytest.approx(len(set(sources[target])), rel=0.03)

    valid_links = (
        row
        for row in tables.rows("raw_links")
        if None not in row[:2] and row[0] != row[1]
    )
    daily_sources = brute.group_by_key(
        ((dst, seen_at and seen_at.date()), src) for src, dst, seen_at in valid_links
    )
    daily_df = spark.read.parquet(
        str(get_latest_output_dir(spark, "referrer-sketches"))
    )
    assert_rows_equal(
        daily_df.drop("sketch"),
        [(*key, len(src_pages)) for key, src_pages in daily_sources.items()],
    )
    for target, day, referrers in collect_rows(
        daily_df.selectExpr("target", "seen_day", "hll_sketch_estimate(sketch)")
    ):
        assert referrers == pytest.approx(
            len(set(daily_sources[target, day])), rel=0.03
        )


def test_heavy_targets(spark, tables):
    counts = Counter(dst for _, dst, _ in tables.rows("raw_links") if dst is not None)
    total = counts.total()
    rows = collect_rows(estimates.approx_heavy_targets(spark, str(tables)))
    assert {target for target, count in counts.items() if count >= 0.001 * total} <= {
        row[0] for row in rows
    }
    for target, estimated_count, total_links in rows:
        assert total_links == total
        assert counts[target] >= 0.0005 * total
        assert 0 <= counts[target] - estimated_count <= 0.00025 * total


def test_rank_quantiles(spark, tables):
    ranks = sorted(brute.stored_ranks(tables).values())
    rows = sorted(collect_rows(estimates.approx_rank_quantiles(spark, str(tables))))
    assert [row[0] for row in rows] == (list(range(1, 100)) if ranks else [])
    for percentile, rank, num_pages in rows:
        assert num_pages == len(ranks) and rank in ranks
        tol = 0.001 * num_pages + 1
        assert (
            bisect_left(ranks, rank) + 1 - tol
            <= percentile * num_pages / 100
            <= bisect_right(ranks, rank) + tol
        )


def test_local_pagerank(spark, tables):
    pages, edges = brute.crawl_graph(tables)
    scores = {
        row[:2]: row[2]
        for row in collect_rows(estimates.approx_local_pagerank(spark, str(tables)))
    }
    exact = {
        (origin, page): score
        for origin in pages & {page for _, page in tables.rows("trusted_pages")}
        for page, score in brute.pagerank(pages, edges, steps=80, home=origin).items()
    }
    assert {pair for pair, score in exact.items() if score >= 0.002} <= scores.keys()
    for pair, score in scores.items():
        assert exact[pair] >= 0.0005
        assert score == pytest.approx(exact[pair], abs=0.0005)


def test_distance_profile(spark, tables, pairs_by_distance):
    pages, _ = brute.crawl_graph(tables)
    rows = sorted(collect_rows(estimates.approx_distance_profile(spark, str(tables))))
    assert [(hops, count) for hops, _, count in rows] == [
        (hops, len(pages)) for hops in range(1, 11) if pages
    ]
    assert [row[1] for row in rows] == sorted(row[1] for row in rows)
    for hops, estimated_pairs, _ in rows:
        exact = sum(
            count
            for (_, distance), count in pairs_by_distance.items()
            if distance <= hops
        )
        assert estimated_pairs == pytest.approx(exact, rel=0.1)


def test_harmonic_centrality(spark, tables, pairs_by_distance):
    exact = Counter()
    for (page, distance), count in pairs_by_distance.items():
        exact[page] += count / distance if distance else 0
    rows = collect_rows(estimates.approx_harmonic_centrality(spark, str(tables)))
    assert sorted(row[:2] for row in rows) == sorted(
        (page, pairs_by_distance[page, 1]) for page in exact
    )
    assert all(centrality == 0 for _, in_degree, centrality in rows if not in_degree)
    is_close = [
        centrality == pytest.approx(exact[page], rel=0.1)
        for page, in_degree, centrality in rows
        if in_degree
    ]
    assert sum(is_close) >= 0.95 * len(is_close)


def test_betweenness(spark, tables):
    exact = brute.betweenness(*brute.crawl_graph(tables))
    rows = collect_rows(estimates.approx_betweenness(spark, str(tables)))
    assert sorted(page for page, _ in rows) == sorted(exact)
    assert sum(value for _, value in rows) == pytest.approx(
        sum(exact.values()), rel=0.05
    )
    for page, value in rows:
        assert value >= 0
        assert abs(value - exact[page]) <= (
            0.01 + 0.1 * exact[page] if exact[page] else 0
        )
