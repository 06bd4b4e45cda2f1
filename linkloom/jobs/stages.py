"""Individual PageRank stages, each reading and writing a directory of text files.

Output directories must not already exist. `pipeline` chains the stages and adds restart support.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from linkloom.graph import SnapshotGraph, index_snapshot_graph
from linkloom.operators.cleaning import build_adjacency, build_link_graph
from linkloom.operators.pagerank import (
    DEFAULT_STEPS,
    TELEPORT_PROBABILITY,
    RankSpec,
    pagerank_by_id,
    rank_walk,
)
from linkloom.operators.records import extract_page_records
from linkloom.operators.snapshots import (
    DEFAULT_TOP_K,
    init_ranks,
    pagerank_step,
    top_pages,
    with_report_positions,
)
from linkloom.plans.scratch import checkpoint, temporary_tables
from linkloom.sources import text

# Callback that takes the step number, a DataFrame for `text.write_ranked_graph` and metrics as keyword arguments.
PublishFn = Callable[..., None]


def clean_dump(
    spark: SparkSession, dump: str, output: str, keep_missing_targets: bool = False
) -> DataFrame:
    """Build and write the link graph of a page dump and report its page count. Returns (page, links)."""
    with temporary_tables(spark):
        graph = build_link_graph(
            extract_page_records(text.read_page_dump(spark, dump)), keep_missing_targets
        )
        return publish_graph(build_adjacency(graph), output)


def seed_ranks(spark: SparkSession, graph: str, output: str) -> DataFrame:
    """Write the initial snapshot of a stored graph, with uniform ranks. Returns (page, links, rank)."""
    ranked_df = init_ranks(text.read_adjacency(spark, graph))
    text.write_ranked_graph(ranked_df, output)
    return ranked_df


def step_snapshot(
    spark: SparkSession,
    snapshot: str,
    output: str,
    teleport: float = TELEPORT_PROBABILITY,
) -> DataFrame:
    """Run one PageRank iteration on a stored snapshot and write the result. Returns (page, links, rank)."""
    ranked_df = pagerank_step(
        text.read_snapshot_rows(spark, snapshot, text.RANK_OF_ANY_SIZE), teleport
    )
    text.write_ranked_graph(ranked_df, output)
    return ranked_df


def rank_graph(
    spark: SparkSession,
    graph: str,
    output: str,
    steps: int = DEFAULT_STEPS,
    teleport: float = TELEPORT_PROBABILITY,
) -> DataFrame:
    """Run PageRank on a stored graph, writing snapshots `<output>0`, `<output>1` and so on. Returns the final ranks."""
    indexed_graph = load_for_ranking(text.read_graph_rows(spark, graph))

    def publish(step: int, ranked_df: DataFrame, **metrics: float) -> None:
        text.write_ranked_graph(ranked_df, f"{output}{step}", **metrics)

    return indexed_graph.per_page(
        run_pagerank_with_snapshots(
            indexed_graph, RankSpec(teleport=teleport), 0, steps, publish
        ),
        "inner",
    )


def continue_ranking(
    spark: SparkSession,
    snapshot: str,
    output: str,
    steps: int = DEFAULT_STEPS,
    teleport: float = TELEPORT_PROBABILITY,
) -> DataFrame:
    """Resume PageRank from a stored snapshot and write the final snapshot. Returns (page, links, start_rank, rank)."""
    graph = load_for_ranking(text.read_snapshot_rows(spark, snapshot))
    ranks = pagerank_by_id(graph, steps, [RankSpec(teleport=teleport, start="rank")])
    pages = graph.adjacency.withColumnRenamed("rank", "start_rank")
    ranked_df = pages.join(ranks, "id").select("page", "links", "start_rank", "rank")
    text.write_ranked_graph(ranked_df, output)
    return ranked_df


def report_top_pages(
    spark: SparkSession, snapshot: str, output: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Write the top `k` pages of a snapshot to a single sorted file. Returns (position, page, rank)."""
    top_df = checkpoint(
        with_report_positions(top_pages(text.read_ranks(spark, snapshot), k))
    ).frame
    text.write_top_pages(top_df, output)
    return top_df


def load_for_ranking(df: DataFrame) -> SnapshotGraph:
    """Index the rows of a stored graph or snapshot, retaining all links for subsequent snapshots."""
    graph = text.rows_to_graph(df)
    return index_snapshot_graph(graph.pages, graph.links, keep_unknown_targets=True)


def publish_graph(adjacency: DataFrame, output: str) -> DataFrame:
    """Write a graph's adjacency lists and report its page count. Returns (page, links) read back from the output."""
    text.write_adjacency(adjacency, output)
    return text.read_graph_rows(adjacency.sparkSession, output)


def run_pagerank_with_snapshots(
    graph: SnapshotGraph,
    rank_spec: RankSpec,
    start_step: int,
    end_step: int,
    publish: PublishFn,
) -> DataFrame:
    """Run PageRank, calling `publish` for each snapshot from `start_step` (the initial state) through `end_step`.

    Snapshots are published in order on a background thread while the next step is computed, each with the
    `total_change` observed in its step. Returns the final ranks by `id`.
    """
    publish = inheritable_thread_target(graph.ids.sparkSession)(publish)
    metrics = {}
    with rank_walk(graph, [rank_spec]) as walk, cached_lines(
        graph
    ) as lines, ThreadPoolExecutor(max_workers=1) as pool:
        for step in range(start_step, end_step + 1):
            future = pool.submit(
                publish,
                step,
                lines.join(walk.ranks.hint("shuffle_hash"), "id"),
                **metrics,
            )
            if step < end_step:
                walk.step("total_change")
                metrics = {"total_change": walk.total("total_change")}
            future.result()
    return walk.ranks


@contextmanager
def cached_lines(graph: SnapshotGraph, *kept: str) -> Iterator[DataFrame]:
    """Cache and yield each `id` with its `graph_line` and the `kept` columns.

    Inside `rank_walk`, the result is co-partitioned with the ranks, so writing a snapshot needs no shuffle.
    """
    lines = (
        text.with_graph_line(graph.adjacency)
        .select("id", "graph_line", *kept)
        .repartition("id")
        .persist()
    )
    try:
        yield lines
    finally:
        lines.unpersist()
