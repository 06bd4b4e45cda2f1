"""Estimate the number of pages within each distance of every page (its "ball").

Each page holds a HyperLogLog sketch of the pages that reach it and propagates it whenever it grows
(HyperBall; Boldi and Vigna, 2013). A sketch is exact for small balls and has a constant relative error
for larger ones, so near and far pages are counted equally accurately, regardless of graph size.

Sending full sketches along every edge is expensive. A ball that covers a sizeable fraction of a large graph
can be estimated as accurately from sampled sources, at one bit each, so only the other pages need sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg

from linkloom.graph import IndexedGraph, reverse_edges
from linkloom.operators.bit_search import Bitmap
from linkloom.plans.frontier import propagate_frontier
from linkloom.plans.iteration import session_settings
from linkloom.plans.scratch import FIELD_BYTES, store
from linkloom.plans.skew import skew_join

# Above this many bytes of in-memory sketches, a task falls back to sort-based aggregation.
SKETCH_BYTES_PER_TASK = 32 * 2**20
# Below this graph size, a BFS from sampled sources costs more than it saves.
MIN_PAGES_TO_SAMPLE = 16_384
# Balls that contain a smaller fraction of the sampled sources are estimated with sketches instead.
MIN_SAMPLE_FRACTION = 1 / 8


def run_hyperball(
    graph: IndexedGraph, precision: int, outward: bool = False
) -> DataFrame:
    """Estimate statistics for each `id` over the pages that reach it or, with `outward`, the pages it reaches.

    `ball` counts those pages, including the page itself. `closeness` sums 1 / distance and `passed` sums
    distance - 1. `last_hop` is the last hop in which the page received a sketch. With 2^`precision`
    registers, the relative error is about 1.04 / sqrt(2^`precision`).
    """
    sketches = graph.pages.frame.groupBy("id").agg(
        hll_sketch_agg("page", precision).alias("sketch")
    )
    initial_state = sketches.selectExpr(
        "*", "1L ball", "0D closeness", "0D passed", "0 last_hop", "true active"
    )
    message_aggs = [expr("hll_union_agg(if(own, NULL, sketch), true) AS heard")]

    def update_state(state: DataFrame, hop: int) -> DataFrame:
        merged = state.withColumn(
            "sketch", expr("if(has_mail, hll_union(sketch, heard, true), sketch)")
        )
        # Codegen passes array literals as data rather than inlining them, so the code compiles once for all hops.
        distance_expr = f"array(1, {hop})[int(has_mail)] AS distance"
        with_growth = merged.selectExpr(
            "*",
            "if(has_mail, hll_sketch_estimate(sketch) - ball, 0) AS growth",
            distance_expr,
        )
        return with_growth.selectExpr(
            "id",
            "sketch",
            "ball + growth AS ball",
            "closeness + growth / distance AS closeness",
            "passed + growth * (distance - 1) AS passed",
            "if(has_mail, distance, last_hop) AS last_hop",
            "growth <> 0 AS active",
        )

    edges = reverse_edges(graph.edges.frame) if outward else graph.edges.frame
    hash_agg_conf = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": SKETCH_BYTES_PER_TASK
        >> precision
    }
    with session_settings(edges.sparkSession, hash_agg_conf):
        return propagate_frontier(
            edges,
            graph.size,
            initial_state,
            message_aggs,
            update_state,
            2**precision // FIELD_BYTES,
        ).drop("sketch")


def estimate_balls_by_sampling(
    graph: IndexedGraph, bitmap: Bitmap, outward: bool = False
) -> DataFrame:
    """Estimate ball statistics like `run_hyperball`, using one randomly sampled source per bit.

    Returns a row for each `id` whose ball contains a sampled source; `hits` counts those sources.
    `far_closeness` sums 1 / distance over the pages at least two hops away. Its standard `error` comes
    from the variance across sources, plus a term for one source at distance 2 that the sample may have missed.
    """
    num_sources = min(bitmap.bits, graph.pages.rows)
    sample = (
        graph.pages.frame.selectExpr("id", "xxhash64(page) AS ticket")
        .orderBy("ticket", "id")
        .limit(num_sources)
    )
    source_bits = sample.selectExpr(
        "id", "row_number() OVER (ORDER BY ticket, id) - 1 AS bit"
    )
    terms = {
        "closeness": "1 / distance",
        "squares": "pow(distance, -2)",
        "passed": "distance - 1",
    }
    initial_state = source_bits.selectExpr(
        "id",
        *bitmap.from_bit(),
        "1 AS hits",
        *(f"0D AS {name}" for name in terms),
        "true active",
    )
    message_aggs = [
        expr(sql) for sql in bitmap.each("bit_or(if(own, 0L, {word})) AS heard_{word}")
    ]
    new_bit_count = " + ".join(
        bitmap.each("bit_count(heard_{word} & ~nvl({word}, 0L))")
    )

    def update_state(state: DataFrame, hop: int) -> DataFrame:
        return state.selectExpr(
            "*",
            f"{new_bit_count} AS growth",
            f"array(1, {hop})[int(has_mail)] AS distance",
        ).selectExpr(
            "id",
            *bitmap.each("heard_{word} | nvl({word}, 0L) AS {word}"),
            "nvl(hits, 0) + growth AS hits",
            *(
                f"nvl({name}, 0D) + if(distance > 1, growth * ({term}), 0D) AS {name}"
                for name, term in terms.items()
            ),
            "growth > 0 AS active",
        )

    edges = reverse_edges(graph.edges.frame) if outward else graph.edges.frame
    scale = f"{graph.pages.rows / num_sources!r}D"
    return propagate_frontier(
        edges,
        graph.size,
        initial_state,
        message_aggs,
        update_state,
        3 * bitmap.word_count,
    ).selectExpr(
        "id",
        "hits",
        f"{scale} * hits AS ball",
        f"{scale} * passed AS passed",
        f"{scale} * closeness AS far_closeness",
        f"{scale} * sqrt(squares - closeness * closeness / {num_sources} + 0.25D) AS error",
    )


def drop_large_balls(
    graph: IndexedGraph, large_balls: DataFrame, outward: bool = False
) -> IndexedGraph:
    """Remove the ids in `large_balls`, which must hold every page whose hit count reaches some threshold.

    No page in a ball has more hits than its centre, so the balls of the remaining pages are unaffected.
    """
    pages = store(graph.pages.frame.join(large_balls, "id", "left_anti"))
    join_key = "src" if outward else "dst"
    return IndexedGraph(
        pages,
        store(
            skew_join(
                graph.edges.frame,
                pages.select(**{join_key: "id"}),
                join_key,
                "left_semi",
            )
        ),
    )
