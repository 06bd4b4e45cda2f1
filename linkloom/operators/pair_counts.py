"""Estimate the number of page pairs within each distance, using exact BFS from a weighted sample of sources.

Counting walks gives an upper bound on each page's reachable set, using only one number per message.
Sources are sampled in proportion to those bounds (priority sampling; Duffield et al., 2007). Pages that
could dominate a total are therefore always sampled, which limits the contribution of any unsampled page.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from linkloom.functions.draws import uniform_hash_sql
from linkloom.graph import IndexedGraph, reverse_edges
from linkloom.operators.bit_search import Bitmap, multi_source_bfs
from linkloom.plans.iteration import routed, with_self_loops
from linkloom.plans.scratch import checkpoint

SOURCE_BITMAP = Bitmap(8)
MAX_SOURCES = 8 * SOURCE_BITMAP.bits
STANDARD_ERRORS = 3


def estimate_pair_counts(
    graph: IndexedGraph, max_hops: int, relative_error: float
) -> list[float] | None:
    """Estimate the number of ordered pairs within each distance from 1 to `max_hops`.

    Return None if sampling cannot meet `relative_error` at every distance.
    The graph must have more than `MAX_SOURCES` pages.
    """
    if max_hops < 2:
        return [float(graph.size)] * max_hops
    weighted_ids, bounds = _compute_sampling_weights(graph, max_hops)
    priorities = graph.per_page(weighted_ids, "inner").selectExpr(
        "id", "weight", f"{uniform_hash_sql('page')} / weight AS ticket"
    )
    sample = priorities.orderBy("ticket", "id").limit(MAX_SOURCES + 1)
    sources = checkpoint(
        sample.selectExpr("*", "row_number() OVER (ORDER BY ticket, id) - 1 AS draw")
    ).frame
    _, weights, thresholds = np.array(
        sorted(sources.select("draw", "weight", "ticket").collect())
    ).T

    reach_counts = np.zeros((0, max_hops))
    for sample_size in range(SOURCE_BITMAP.bits, MAX_SOURCES + 1, SOURCE_BITMAP.bits):
        batch = sources.selectExpr("id", f"draw - {len(reach_counts)} AS bit").filter(
            f"bit >= 0 AND bit < {SOURCE_BITMAP.bits}"
        )
        reach_counts = np.vstack(
            [reach_counts, _count_indirectly_reachable(graph, batch, max_hops)]
        )
        inclusion_probs = np.minimum(
            1, weights[:sample_size, None] * thresholds[sample_size]
        )
        pair_counts = graph.size + (reach_counts / inclusion_probs).sum(axis=0)
        # The second term allows for the largest contributor being absent from the sample.
        variances = ((1 - inclusion_probs) * (reach_counts / inclusion_probs) ** 2).sum(
            axis=0
        ) + (bounds / thresholds[sample_size]) ** 2
        error_ratio = (
            STANDARD_ERRORS * np.sqrt(variances) / (relative_error * pair_counts)
        )[1:].max()
        if error_ratio <= 1:
            return pair_counts.tolist()
        if error_ratio > MAX_SOURCES / sample_size:
            break
    return None


def _compute_sampling_weights(
    graph: IndexedGraph, max_hops: int
) -> tuple[DataFrame, np.ndarray]:
    """Return each id's sampling `weight` and the sum of the upper bounds at each distance.

    The weight is the id's largest share of that sum at any distance of 2 or more.
    """
    aggregates = [
        expr(f"least(sum(if(own, 1D, bound)), {graph.pages.rows}) AS bound"),
        expr("max(if(own, weight, 0D)) AS weight"),
    ]
    state = graph.ids.selectExpr("id", "1D AS bound", "0D AS weight")
    totals = []
    with routed(
        with_self_loops(reverse_edges(graph.edges.frame), graph.ids), graph.size
    ) as router:
        for hops in range(1, max_hops + 1):
            bounds = checkpoint(
                router.relay(state, senders="true").agg(*aggregates), total="sum(bound)"
            )
            totals.append(bounds.totals["total"])
            share = col("bound") / totals[-1] if hops > 1 else lit(0.0)
            state = bounds.frame.withColumn("weight", greatest("weight", share))
    return state, np.array(totals)


def _count_indirectly_reachable(
    graph: IndexedGraph, sources: DataFrame, max_hops: int
) -> np.ndarray:
    """Count the pages at distance 2 to `h` from each source (rows), for `h` from 1 to `max_hops` (columns)."""
    counts = np.zeros((SOURCE_BITMAP.bits, max_hops))
    levels = multi_source_bfs(graph, sources, SOURCE_BITMAP, max_hops)
    if frontiers := [
        level.selectExpr("*", f"{hops} AS hops")
        for hops, level in enumerate(levels)
        if hops > 1
    ]:
        pairs = SOURCE_BITMAP.set_bits(reduce(DataFrame.union, frontiers), "hops")
        for bit, hops, page_count in pairs.groupBy("bit", "hops").count().collect():
            counts[bit, hops - 1] = page_count
    return counts.cumsum(axis=1)
