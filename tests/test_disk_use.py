"""Tests that graph jobs return correct results with low shuffle volume and disk usage per link."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Callable
from itertools import combinations, pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from linkloom.learning import suggestions
from linkloom.learning.diffusion import diffuse
from linkloom.learning.topics import classify_topics
from linkloom.operators import communities, components, link_reports
from linkloom.operators.betweenness import _order_sources_by_priority
from linkloom.operators.cocitation import co_cited_pages
from linkloom.operators.cohesion import triangle_clustering
from linkloom.operators.indexes import backlink_index
from linkloom.operators.rank_variants import missing_target_effect
from linkloom.plans.frontier import propagate_frontier
from linkloom.plans.iteration import iterate_fixed_steps, routed, session_settings
from linkloom.plans.scratch import get_scratch_folder, store
from linkloom.plans.skew import HOT_KEY_ROWS_SETTING, join_endpoints_distinct
from linkloom.streaming.links import LinkRegistry, StreamingPageRank
from tests import brute_force as brute
from tests.support import (
    assert_rows_equal,
    get_edge_endpoints,
    frame,
    build_graph,
    names,
    generate_random_edges,
    collect_rows,
)

PAGES = names("page", 2000)
# Synthetic names that compress poorly, so any shuffle of them shows up in the byte counts.
LONG_NAMES = [hashlib.sha512(page.encode()).hexdigest() for page in PAGES]
LINKS_SCHEMA = "src string, dst string"


@pytest.fixture
def shuffled(spark):
    """Yield a function that returns the (bytes, rows) shuffled since its last call. Only tiny tables are broadcast."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    seen_stage_ids = [-1]
    empty_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)

    def get_shuffle_delta(measure: bool = True) -> tuple[int, int]:
        context.listenerBus().waitUntilEmpty()
        stages_newest_first = (
            context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        shuffle_bytes = 0
        shuffle_rows = 0
        last_stage_id = max(seen_stage_ids)
        while (
            stages_newest_first.hasNext()
            and (stage := stages_newest_first.next()).stageId() > last_stage_id
        ):
            seen_stage_ids.append(stage.stageId())
            if not measure:
                break
            shuffle_bytes = shuffle_bytes + stage.shuffleWriteBytes()
            shuffle_rows = shuffle_rows + stage.shuffleWriteRecords()
        return shuffle_bytes, shuffle_rows

    get_shuffle_delta(measure=False)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        yield get_shuffle_delta


@pytest.fixture(scope="module")
def large_web() -> set[brute.Edge]:
    """Return the edges of a random core with a hub, plus one path into the core and one out of it."""
    core = names("core", 17_000)
    path_edges = {
        *pairwise([*names("in", 4), core[1]]),
        *pairwise([core[2], *names("out", 3)]),
    }
    return (
        generate_random_edges(core, 120_000)
        | path_edges
        | {(page, core[0]) for page in core[1::4]}
    )


def find_added_files(
    folders: list[Path], pattern: str, action: Callable[[], object]
) -> set[Path]:
    existing_files = {path for folder in folders for path in folder.rglob(pattern)}
    action()
    return {
        path for folder in folders for path in folder.rglob(pattern)
    } - existing_files


def compute_expected_diffusion(
    edges: np.ndarray, values: np.ndarray, steps: int
) -> np.ndarray:
    """Return `values` after diffusion over `edges`, which are given as pairs of row indices."""
    senders, receivers = np.concatenate([edges, edges[:, ::-1]]).T
    for _ in range(steps):
        sums = np.zeros_like(values)
        np.add.at(sums, receivers, values[senders])
        values = (values + sums / np.bincount(receivers)[:, None]) / 2
    return values


def test_frontier_search_retains_only_latest_checkpoint(spark):
    def run_search():
        edges_df = spark.range(6).selectExpr("id src", "id + 1 dst")
        start_df = spark.range(1).selectExpr("*", "0 AS hop")
        hops_df = propagate_frontier(
            edges_df,
            6,
            start_df.withColumn("active", lit(True)),
            [],
            lambda pages_df, hop: pages_df.selectExpr(
                "id", f"nvl(hop, {hop}) AS hop", "has_mail AS active"
            ),
        )
        assert_rows_equal(hops_df, [(page, page) for page in range(7)])

    assert (
        len(
            find_added_files(
                [Path(urlparse(get_scratch_folder(spark)).path)], "rdd-*", run_search
            )
        )
        <= 1
    )


def test_multi_column_diffusion_cleans_up_message_shuffle_files(spark):
    graph = build_graph(spark, generate_random_edges(PAGES, 20_000))
    columns = [f"value_{index}" for index in range(12)]
    values_df = graph.ids.selectExpr(
        "id",
        *(f"sin(id * {index + 1}) AS {name}" for index, name in enumerate(columns)),
    )
    local_dirs = [
        Path(path)
        for path in spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    ]
    results = []
    leftover_files = find_added_files(
        local_dirs,
        "shuffle_*.data",
        lambda: results.append(diffuse(graph, values_df, columns, 5)),
    )

    initial = np.array(sorted(collect_rows(values_df)))
    adjacency = np.zeros((len(PAGES), len(PAGES)))
    adjacency[
        tuple(np.searchsorted(initial[:, 0], collect_rows(graph.edges.frame)).T)
    ] = 1
    adjacency = adjacency + adjacency.T
    expected = initial[:, 1:]
    for _ in range(5):
        expected = (
            expected + adjacency @ expected / adjacency.sum(axis=1, keepdims=True)
        ) / 2
    assert np.array(sorted(collect_rows(results[0].frame)))[:, 1:] == pytest.approx(
        expected, abs=1e-12
    )
    assert [results[0].totals[name] for name in columns] == pytest.approx(
        expected.mean(axis=0), abs=1e-12
    )
    assert (
        sum(path.stat().st_size for path in leftover_files if path.exists())
        < 5 * expected.nbytes
    )


def test_topic_classification_limits_shuffle_bytes_on_large_graph(
    spark, large_web, shuffled
):
    pages = sorted(get_edge_endpoints(large_web))
    topics = names("topic", 8)
    rng = random.Random(0)
    labels = {page: rng.choice(topics) for page in pages[::3]}
    graph = build_graph(spark, large_web)
    shuffled()
    predictions_df, _ = classify_topics(
        graph, frame(spark, labels.items(), "page string, topic string")
    )
    shuffle_bytes, _ = shuffled()

    train_labels = {
        page: topic
        for page, topic in labels.items()
        if hashlib.md5(page.encode()).hexdigest() >= "4"
    }
    seeds = np.array(
        [[float(train_labels.get(page) == topic) for topic in topics] for page in pages]
    )
    scores = compute_expected_diffusion(
        np.searchsorted(pages, list(large_web)), seeds, 5
    ).astype(np.float32)
    assert_rows_equal(
        predictions_df.select("page", "predicted_topic"),
        zip(pages, (topics[index] for index in scores.argmax(1))),
    )
    assert shuffle_bytes < 130 * len(large_web)


@pytest.mark.parametrize("steps", [1, 7])
def test_diffusion_preserves_double_precision_with_hubs_and_disconnected_components(
    spark, steps
):
    hub_edges = {("hub", page) for page in PAGES[:200]} | {
        (page, "hub") for page in PAGES[150:300]
    }
    edges = generate_random_edges(PAGES[:300], 400) | hub_edges | {("island", "islet")}
    graph = build_graph(spark, edges, names("lonely", 5))
    columns = {"dense": "sin(id)", "sparse": "if(id % 9 = 0, 1e-200, 0D)", "zero": "0D"}
    values_df = graph.ids.selectExpr(
        "id", *(f"{sql} AS {name}" for name, sql in columns.items())
    )
    actual = np.array(
        sorted(collect_rows(diffuse(graph, values_df, list(columns), steps).frame))
    )

    endpoint_ids = np.array(collect_rows(graph.edges.frame))
    initial = np.array(
        [row for row in sorted(collect_rows(values_df)) if row[0] in endpoint_ids]
    )
    expected = compute_expected_diffusion(
        np.searchsorted(initial[:, 0], endpoint_ids), initial[:, 1:], steps
    )
    assert list(actual[:, 0]) == list(initial[:, 0])
    assert (abs(actual[:, 1:] - expected) <= 1e-14 * abs(expected).max(axis=0)).all()


def test_iteration_with_hot_source_key_shuffles_edges_once(spark, shuffled):
    edges = store(
        spark.range(40_000).selectExpr(
            "if(id % 2 = 0, 0, id % 101) AS src", "id DIV 2 % 101 AS dst"
        )
    )
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: 100}), routed(
        edges.frame, edges.rows
    ) as routes:

        def step(state):
            return (
                routes.send(state)
                .groupBy(expr("dst AS id"))
                .agg(expr("max(hops) + 1 AS hops"))
            )

        assert routes.hot_senders
        final_state = iterate_fixed_steps(
            spark.range(101).selectExpr("id", "0 AS hops"), step, 4
        )
    assert_rows_equal(final_state.frame, [(page, 4) for page in range(101)])
    assert shuffled()[1] < 1.5 * edges.rows


def test_suggestions_avoid_shuffling_one_row_per_walk(spark, shuffled):
    graph = build_graph(spark, generate_random_edges(PAGES, 20_000))
    shuffled()
    assert suggestions.suggest_links(graph).count() == 5 * len(PAGES)
    assert shuffled()[1] < 12 * graph.edges.rows


def test_suggestions_are_independent_of_adjacency_block_size(spark, monkeypatch):
    graph = build_graph(
        spark,
        generate_random_edges(PAGES[:100], 900)
        | {("hub", page) for page in PAGES[:80]},
    )
    expected = collect_rows(suggestions.suggest_links(graph))
    monkeypatch.setattr(suggestions, "LINKS_PER_BLOCK", 4)
    assert_rows_equal(suggestions.suggest_links(graph), expected)


def test_page_ids_are_contiguous(spark, large_scale_plans):
    graph = build_graph(spark, pairwise(PAGES))
    assert_rows_equal(graph.pages.frame.select("id", "page"), enumerate(PAGES))


def test_co_citation_avoids_shuffling_one_row_per_pair_for_sparse_targets(
    spark, shuffled
):
    rng = random.Random(0)
    targets = names("target", 30_000)
    edges = {
        (source, target)
        for source in PAGES[:1000]
        for target in rng.sample(targets, 20)
    }
    graph = build_graph(spark, edges)
    shuffled()
    assert sorted(collect_rows(co_cited_pages(graph, k=1))) == sorted(
        brute.co_cited_pages(edges, 1)
    )
    assert shuffled()[1] < 12 * len(edges)


def test_streaming_pagerank_does_not_reshuffle_page_names_from_earlier_batches(
    spark, tmp_path, shuffled
):
    edges = sorted(generate_random_edges(LONG_NAMES, 30_000))
    pages_df = frame(spark, zip(LONG_NAMES), "page string")
    job = StreamingPageRank(spark, str(tmp_path), pages_df, k=len(PAGES))
    job.apply(frame(spark, edges[1:], LINKS_SCHEMA), 0)
    shuffled()
    job.apply(frame(spark, edges[:2], LINKS_SCHEMA), 1)
    assert shuffled()[0] < 128 * len(edges)
    assert dict(collect_rows(job.read())) == pytest.approx(
        brute.pagerank(set(LONG_NAMES), set(edges))
    )

    # Adding a page that sorts first shifts every page ID.
    job = StreamingPageRank(
        spark,
        str(tmp_path),
        pages_df.union(frame(spark, [("!",)], "page string")),
        k=len(PAGES) + 1,
    )
    job.apply(frame(spark, edges[:2], LINKS_SCHEMA), 2)
    assert dict(collect_rows(job.read())) == pytest.approx(
        brute.pagerank({"!", *LONG_NAMES}, set(edges))
    )


def test_duplicate_links_between_hubs_merge_into_one_row(spark, large_scale_plans):
    links = (
        [("a", "b")] * 300
        + [("a", page) for page in PAGES[:50]] * 2
        + [(page, "b") for page in PAGES[:50]] * 3
    )
    links_df = frame(
        spark, [*links, ("a", None), (None, "b"), ("a", "gone")], LINKS_SCHEMA
    ).repartition(5)
    pages = build_graph(spark, links).pages
    merged_df = join_endpoints_distinct(
        links_df.withColumn("copies", lit(1)),
        pages,
        "page",
        ["src", "dst"],
        copies="sum",
    )
    assert_rows_equal(merged_df, [(*link, links.count(link)) for link in set(links)])


def test_source_weights_are_estimated_without_sketching_large_graph_core(
    spark, large_web, shuffled
):
    graph = build_graph(spark, large_web)
    shuffled()
    sources = _order_sources_by_priority(graph)
    assert shuffled()[0] < 140 * len(large_web)
    weights = dict(
        collect_rows(graph.per_page(sources.frame, "inner").select("page", "weight"))
    )
    adjacency = brute.group_by_key(large_web)
    for page in [
        *random.Random(0).sample(sorted(adjacency), 20),
        "in0000",
        "out0000",
        "out0001",
    ]:
        exact_weight = sum(
            hops - 1 for hops in brute.bfs_distances(adjacency, page).values() if hops
        )
        assert weights.get(page, 0) == pytest.approx(exact_weight, rel=0.2)


def test_strong_components_do_not_reshuffle_core_while_traversing_tail(spark, shuffled):
    edges = generate_random_edges(PAGES, 10_000) | set(
        pairwise([PAGES[0], *names("tail", 20)])
    )
    graph = build_graph(spark, edges)
    shuffled()
    assert_rows_equal(
        components.strong_components(graph),
        brute.strong_components(get_edge_endpoints(edges), edges),
    )
    assert shuffled()[0] < 130 * len(edges)


@pytest.fixture
def mostly_sound_crawl(spark):
    """Return pages and links: about 30,000 valid links, three to a misspelled target and one from an unknown source."""
    broken_links = [
        (source, LONG_NAMES[0].upper())
        for source in (LONG_NAMES[1], LONG_NAMES[1], LONG_NAMES[2], "gone")
    ]
    links = [*generate_random_edges(LONG_NAMES[:400], 30_000), *broken_links]
    return frame(spark, zip(LONG_NAMES[:400]), "page string"), frame(
        spark, links, LINKS_SCHEMA
    )


def test_broken_link_repairs_do_not_shuffle_valid_links(mostly_sound_crawl, shuffled):
    assert_rows_equal(
        link_reports.broken_link_repairs(*mostly_sound_crawl),
        [(LONG_NAMES[0].upper(), LONG_NAMES[0], 1, 2)],
    )
    assert shuffled()[1] < 10_000


def test_communities_store_each_undirected_edge_once(spark, monkeypatch):
    stored_tables = []
    edges = {
        *combinations(PAGES[:6], 2),
        *combinations(PAGES[6:12], 2),
        (PAGES[0], PAGES[6]),
    }

    def spy_store(rows, **totals):
        stored_tables.append(store(rows, **totals))
        return stored_tables[-1]

    monkeypatch.setattr(communities, "store", spy_store)
    result = communities.link_communities(build_graph(spark, edges))
    assert_rows_equal(
        result,
        [(page, PAGES[index // 6 * 6], 6) for index, page in enumerate(PAGES[:12])],
    )
    assert max(table.rows for table in stored_tables) == len(edges)


def test_graph_indexing_deduplicates_links_in_first_shuffle(spark, shuffled):
    edges = sorted(generate_random_edges(LONG_NAMES[:400], 10_000))
    assert build_graph(spark, edges * 3).edges.rows == len(edges)
    assert shuffled()[1] < 5 * len(edges)


def test_missing_target_effect_cleans_links_once(mostly_sound_crawl, shuffled):
    totals_df = missing_target_effect(*mostly_sound_crawl).selectExpr(
        "count(*)", "sum(closed_rank)", "sum(open_rank)"
    )
    assert_rows_equal(totals_df, [(400, 1.0, 1.0)])
    assert shuffled()[1] < 4.5 * 30_000


def test_triangle_count_shuffles_only_neighbors_that_can_close_a_triangle(
    spark, shuffled
):
    edges = generate_random_edges(PAGES, 40_000)
    graph, adjacency = build_graph(spark, edges), brute.group_by_key(
        edges | brute.reverse_edges(edges)
    )
    adjacency = {page: set(neighbors) for page, neighbors in adjacency.items()}
    expected = [
        (page, sum(len(neighbors & adjacency[neighbor]) for neighbor in neighbors) // 2)
        for page, neighbors in adjacency.items()
    ]
    shuffled()
    with session_settings(spark, {"spark.sql.shuffle.partitions": 32}):
        assert_rows_equal(
            triangle_clustering(graph).select("page", "triangles"), expected
        )
    assert shuffled()[0] < 100 * len(edges)


def test_backlink_index_shuffles_source_names_once(spark, shuffled):
    edges = generate_random_edges(LONG_NAMES, 20_000)
    graph = build_graph(spark, edges)
    backlinks = brute.group_by_key(sorted(brute.reverse_edges(edges)))
    expected = [
        (page, offset // 15, sources[offset : offset + 15])
        for page, sources in backlinks.items()
        for offset in range(0, len(sources), 15)
    ]
    shuffled()
    assert_rows_equal(backlink_index(graph, block_size=15), expected)
    assert shuffled()[0] < 1.8 * 128 * len(edges)


def test_bow_tie_does_not_reshuffle_core_while_traversing_tail(spark, shuffled):
    edges = generate_random_edges(PAGES, 10_000) | {
        *pairwise([PAGES[0], *names("tail", 20)]),
        ("side", "tail0005"),
        ("a", "b"),
    }
    graph = build_graph(spark, edges)
    shuffled()
    assert_rows_equal(
        components.bow_tie_regions(graph),
        brute.bow_tie_regions(get_edge_endpoints(edges), edges),
    )
    assert shuffled()[0] < 170 * len(edges)


def test_link_registry_aggregates_duplicates_during_cleaning(spark, tmp_path, shuffled):
    edges = sorted(generate_random_edges(LONG_NAMES[:400], 10_000))
    job = LinkRegistry(
        spark, str(tmp_path), frame(spark, zip(LONG_NAMES[:400]), "page string")
    )
    job.apply(
        frame(
            spark,
            [(*edge, None) for edge in edges * 3],
            f"{LINKS_SCHEMA}, seen_at timestamp",
        ),
        0,
    )
    assert shuffled()[1] < 5 * len(edges)
    assert_rows_equal(job.read(), [(*edge, 3, None, None) for edge in edges])


def test_wanted_pages_do_not_shuffle_valid_links(mostly_sound_crawl, shuffled):
    assert_rows_equal(
        link_reports.wanted_pages(*mostly_sound_crawl),
        [(LONG_NAMES[0].upper(), 2, 3, min(LONG_NAMES[1:3]))],
    )
    assert shuffled()[1] < 10_000


def test_weak_components_skip_label_propagation_in_core(spark, shuffled):
    edges = generate_random_edges(PAGES, 10_000) | {("a", "b")}
    graph = build_graph(spark, edges, ["alone"])
    shuffled()
    assert_rows_equal(
        components.weak_components(graph),
        brute.weak_components(get_edge_endpoints(edges) | {"alone"}, edges),
    )
    assert shuffled()[0] < 42 * len(edges)
