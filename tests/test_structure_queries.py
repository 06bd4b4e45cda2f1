"""Tests for the iterative graph structure queries against brute-force reference implementations."""

from __future__ import annotations

from linkloom.queries import structure
from tests import brute_force as brute
from tests.support import assert_rows_equal, collect_rows


def test_weak_components(spark, tables):
    assert_rows_equal(
        structure.weak_components(spark, str(tables)),
        brute.weak_components(*brute.crawl_graph(tables)),
    )


def test_strong_components(spark, tables):
    assert_rows_equal(
        structure.strong_components(spark, str(tables)),
        brute.strong_components(*brute.crawl_graph(tables)),
    )


def test_bow_tie_regions(spark, tables):
    assert_rows_equal(
        structure.bow_tie_regions(spark, str(tables)),
        brute.bow_tie_regions(*brute.crawl_graph(tables)),
    )


def test_click_depth(spark, tables):
    expected = brute.click_depth(
        *brute.crawl_graph(tables), {page for _, page in tables.rows("trusted_pages")}
    )
    assert_rows_equal(structure.click_depth(spark, str(tables)), expected)


def test_dense_core(spark, tables):
    core, edges = brute.crawl_graph(tables)
    neighbours = brute.group_by_key(edges | brute.reverse_edges(edges))
    while low_degree_pages := {
        page for page in core if len(core.intersection(neighbours[page])) < 8
    }:
        core -= low_degree_pages
    expected = [
        (page, len(neighbours[page]), len(core.intersection(neighbours[page])))
        for page in core
    ]
    assert_rows_equal(structure.dense_core(spark, str(tables)), expected)


def test_link_communities(spark, tables):
    pages, edges = brute.crawl_graph(tables)
    component_by_page = {
        page: component for page, component, _ in brute.weak_components(pages, edges)
    }
    rows = collect_rows(structure.link_communities(spark, str(tables)))
    assert sorted(page for page, _, _ in rows) == sorted(pages)
    for (community, size), members in brute.group_by_key(
        (row[1:], row[0]) for row in rows
    ).items():
        assert (community, size) == (min(members), len(members))
        assert len({component_by_page[page] for page in members}) == 1
    assert (
        not edges
        or brute.modularity(edges, {page: community for page, community, _ in rows})
        >= 0.35
    )
