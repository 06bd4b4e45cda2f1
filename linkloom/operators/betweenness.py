"""Estimate betweenness centrality from a weighted sample of sources that grows until the error is small enough.

1. Sketches estimate, for every page, how many intermediate pages lie on its shortest paths; pages that
   reach much of a large graph use sampled targets instead. Sources are sampled in proportion to that weight
   (priority sampling; Duffield et al., 2007), so the few that may dominate the total are always
   included, and those known to contribute nothing never are.
2. One bit-parallel BFS gives the distances from a batch of sources, and therefore each source's exact
   total. Brandes' algorithm distributes that total over the shortest paths to a sample of its targets.
3. Batches are added until the standard errors of the total and of every page are within a third of
   the tolerance, or all sources have been used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from linkloom.functions.draws import uniform_hash_sql
from linkloom.graph import IndexedGraph, reverse_edges
from linkloom.operators.balls import (
    MIN_PAGES_TO_SAMPLE,
    MIN_SAMPLE_FRACTION,
    run_hyperball,
    estimate_balls_by_sampling,
    drop_large_balls,
)
from linkloom.operators.bit_search import Bitmap, multi_source_bfs
from linkloom.plans.frontier import SendFn, sending
from linkloom.plans.ordering import with_row_number
from linkloom.plans.scratch import MaterializedFrame, checkpoint, store
from linkloom.plans.skew import skew_join

SOURCE_WORDS = 8
PAIRS_PER_BATCH = 20_000
STANDARD_ERRORS = 3
WEIGHT_PRECISION = 8
WEIGHT_TARGETS = Bitmap(2)
# A sketch with WEIGHT_PRECISION is exact for up to 24 pages. In a larger ball it may miss about 1% of them.
EXACT_BALL, OVERLOOKED_SHARE = 24, 0.01


def estimate_betweenness(
    graph: IndexedGraph,
    source_words: int = SOURCE_WORDS,
    pairs_per_batch: int = PAIRS_PER_BATCH,
    relative_error: float = 0.1,
    absolute_error: float = 0.02,
) -> DataFrame:
    """Estimate each page's `betweenness`: the fraction of shortest paths between other pages that pass through it.

    The tolerance is `relative_error` for the total, and that plus `absolute_error` for a single page.
    A page that lies on no shortest path gets exactly 0. Each batch has 64 * `source_words` sources and
    about `pairs_per_batch` source-target pairs.
    """
    bitmap = Bitmap(source_words)
    num_pages = graph.pages.rows
    sources = _order_sources_by_priority(graph)
    if not sources.rows:
        return graph.pages.frame.selectExpr("page", "0D AS betweenness")

    total_pairs = float(max(1, (num_pages - 1) * (num_pages - 2)))
    batch_results = []
    for offset in range(0, sources.rows, bitmap.bits):
        sample_size = min(sources.rows, offset + bitmap.bits)
        batch = sources.frame.filter(
            f"draw >= {offset} AND draw < {sample_size}"
        ).selectExpr("id", f"int(draw - {offset}) bit")
        dependencies = _compute_dependencies(
            graph, batch, bitmap, pairs_per_batch / (sample_size - offset)
        )
        batch_results.append(
            dependencies.selectExpr(f"bit + {offset}L AS draw", "id", "credit")
        )
        all_dependencies = reduce(DataFrame.union, batch_results)
        estimates, converged = _estimate_from_sample(
            sources,
            sample_size,
            all_dependencies,
            relative_error,
            absolute_error * total_pairs,
        )
        if converged:
            break
    return graph.per_page(estimates).selectExpr(
        "page", f"nvl(estimate / {total_pairs!r}D, 0D) AS betweenness"
    )


def _order_sources_by_priority(graph: IndexedGraph) -> MaterializedFrame:
    """Return (id, weight, ticket, draw) for pages that may have an indirect shortest path, ranked by lowest `ticket`."""
    weighted_sources = graph.per_page(_estimate_source_weights(graph), "inner").filter(
        "weight > 0"
    )
    priorities = weighted_sources.selectExpr(
        "id", "weight", f"{uniform_hash_sql('page')} / weight AS ticket"
    )
    return store(with_row_number(store(priorities).frame, ["ticket", "id"], "draw"))


def _estimate_source_weights(graph: IndexedGraph) -> DataFrame:
    """Return (id, weight): the estimated number of intermediate pages on each page's shortest paths, positive if any."""

    def estimate_with_sketches(subgraph: IndexedGraph) -> DataFrame:
        undercount_margin = (
            f"if(last_hop > 1 AND ball > {EXACT_BALL}, {OVERLOOKED_SHARE}D * ball, 0D)"
        )
        balls = run_hyperball(subgraph, WEIGHT_PRECISION, outward=True)
        return balls.selectExpr(
            "id", f"greatest(passed, 0D) + {undercount_margin} AS weight"
        )

    if graph.pages.rows < MIN_PAGES_TO_SAMPLE:
        return estimate_with_sketches(graph)
    sampled_balls = estimate_balls_by_sampling(graph, WEIGHT_TARGETS, outward=True)
    large_balls = sampled_balls.filter(
        f"hits >= {MIN_SAMPLE_FRACTION * WEIGHT_TARGETS.bits}"
    )
    large_balls = store(
        large_balls.selectExpr("id", f"passed + {OVERLOOKED_SHARE}D * ball AS weight")
    ).frame
    return large_balls.union(
        estimate_with_sketches(drop_large_balls(graph, large_balls, outward=True))
    )


def _estimate_from_sample(
    sources: MaterializedFrame,
    sample_size: int,
    dependencies: DataFrame,
    relative_error: float,
    absolute_error: float,
) -> tuple[DataFrame, bool]:
    """Return each page's `estimate` from the first `sample_size` sources, and whether all estimates have converged.

    A source with inclusion probability 1 contributes its dependencies unscaled. Every other source, scaled by
    its weight, estimates the total over all such sources; the variance of these gives the standard error.
    """
    threshold = sources.frame.selectExpr(
        f"nvl(min(if(draw >= {sample_size}, ticket, NULL)), double('inf'))"
    ).first()[0]
    flagged_sources = sources.frame.withColumn(
        "is_certain", col("weight") * threshold >= 1
    )
    sample = checkpoint(
        flagged_sources.filter(f"draw < {sample_size}").drop("id"),
        lucky="count_if(NOT is_certain)",
    )
    residual_weight = flagged_sources.selectExpr(
        "sum(if(is_certain, 0D, weight))"
    ).first()[0]
    num_random = max(1, sample.totals["lucky"])

    # Aggregate the grand total as an extra page with a null id.
    with_total = dependencies.selectExpr(
        "draw", "explode(array(id, NULL)) AS id", "credit"
    )
    per_source = with_total.groupBy("draw", "id").agg(F.sum("credit").alias("credit"))
    scaled_expr = f"if(is_certain, 0D, credit * {residual_weight!r}D / weight)"
    sum_of_squares = (
        f"sum(pow({scaled_expr}, 2)) - pow(sum({scaled_expr}), 2) / {num_random}"
    )
    estimates = (
        skew_join(per_source, sample, "draw")
        .groupBy("id")
        .agg(
            expr(
                f"sum(if(is_certain, credit, {scaled_expr} / {num_random})) AS estimate"
            ),
            expr(
                f"sqrt(greatest({sum_of_squares}, 0D) / {num_random * max(1, num_random - 1)}) AS error"
            ),
        )
    )
    exceeds_tolerance = f"{STANDARD_ERRORS} * error > {absolute_error!r}D + {relative_error!r}D * estimate"
    total_aggs = {
        name: f"nvl(max(if(id IS NULL, {name}, NULL)), 0D)"
        for name in ("estimate", "error")
    }
    result = checkpoint(
        estimates, unsure=f"count_if({exceeds_tolerance})", **total_aggs
    )
    # Put a floor on the error: a sample with zero variance, or no contributions at all, may still have missed a source.
    total_error = max(result.totals["error"], residual_weight / num_random)
    converged = (
        not result.totals["unsure"]
        and STANDARD_ERRORS * total_error <= relative_error * result.totals["estimate"]
    )
    return result.frame.select("id", "estimate"), converged


def _compute_dependencies(
    graph: IndexedGraph, sources: DataFrame, bitmap: Bitmap, targets_per_source: float
) -> DataFrame:
    """Return (bit, id, credit): how many of a source's shortest paths pass through a page, counting one per target."""
    levels = multi_source_bfs(graph, sources, bitmap)
    targets = _sample_targets(levels, bitmap, targets_per_source)
    with sending(
        reverse_edges(graph.edges.frame), graph.size, bitmap.word_count
    ) as send_backward:
        layers = _find_shortest_path_edges(send_backward, levels, targets, bitmap)
        return checkpoint(
            _accumulate_dependencies(
                layers, _count_shortest_paths(sources, layers), targets
            )
        ).frame


def _sample_targets(
    levels: list[DataFrame], bitmap: Bitmap, targets_per_source: float
) -> DataFrame:
    """Sample about `targets_per_source` pages at least two hops from each source, as (id, bit, distance, worth).

    A shortest path of length d has d - 1 intermediate pages. `worth` is the sampling weight that scales
    this count, summed over a source's sampled targets, up to the sum over all of its targets.
    """
    distances = reduce(
        DataFrame.union,
        (
            level.selectExpr("*", f"{hops} distance")
            for hops, level in enumerate(levels)
        ),
    )
    pairs = bitmap.set_bits(
        store(distances.filter("distance > 1").hint("rebalance")).frame,
        "id",
        "distance",
    )
    totals = checkpoint(
        pairs.groupBy("bit").agg(
            expr("count(*) AS pairs"), expr("sum(distance - 1) AS passed")
        )
    )
    sample = skew_join(pairs, totals, "bit").filter(
        f"{uniform_hash_sql('id, bit')} * pairs <= {targets_per_source!r}D"
    )
    weight_expr = "passed / sum(distance - 1) OVER (PARTITION BY bit) AS worth"
    return checkpoint(sample.selectExpr("id", "bit", "distance", weight_expr)).frame


def _find_shortest_path_edges(
    send_backward: SendFn, levels: list[DataFrame], targets: DataFrame, bitmap: Bitmap
) -> list[DataFrame]:
    """Return, for each distance from 1, the edges (src, dst, bit) ending at that distance on a shortest path to a target."""
    target_counts = dict(targets.groupBy("distance").count().collect())
    layers: list[MaterializedFrame] = []
    for distance in range(max(target_counts, default=0), 0, -1):
        frontier = targets.filter(f"distance = {distance}").selectExpr(
            "id", *bitmap.from_bit()
        )
        frontier_size = target_counts.get(distance, 0)
        if layers:
            frontier = frontier.union(layers[-1].frame.select("src", *bitmap.words))
            frontier_size = frontier_size + layers[-1].rows
        messages = send_backward(
            frontier.groupBy("id").agg(*bitmap.united()), frontier_size
        )
        previous_level = levels[distance - 1].selectExpr(
            "id AS dst", *bitmap.each("{word} AS has_{word}")
        )
        layer = messages.join(previous_level.hint("shuffle_hash"), "dst").selectExpr(
            "dst AS src", "id AS dst", *bitmap.each("{word} & has_{word} AS {word}")
        )
        layers.append(checkpoint(layer.filter(bitmap.any())))
    return [bitmap.set_bits(layer.frame, "src", "dst") for layer in reversed(layers)]


def _count_shortest_paths(
    sources: DataFrame, layers: list[DataFrame]
) -> list[MaterializedFrame]:
    """Count the shortest paths from each source, returning one frame of (id, bit, paths) per distance from 0."""
    path_counts = [checkpoint(sources.selectExpr("id", "bit", "1D AS paths"))]
    for layer in layers:
        incoming = skew_join(
            layer, path_counts[-1].select("bit", "paths", src="id"), ["src", "bit"]
        )
        path_counts.append(
            checkpoint(
                incoming.groupBy(expr("dst AS id"), "bit").agg(
                    F.sum("paths").alias("paths")
                )
            )
        )
    return path_counts


def _accumulate_dependencies(
    layers: list[DataFrame], path_counts: list[MaterializedFrame], targets: DataFrame
) -> DataFrame:
    """Propagate each target's weight backward along its shortest paths, farthest first. Return (bit, id, credit)."""
    dependencies = [targets.limit(0).selectExpr("bit", "id", "worth AS credit")]
    successors = None
    for distance in range(len(layers), 0, -1):
        frames = [
            path_counts[distance].frame,
            targets.filter(f"distance = {distance}").selectExpr("*", "0D AS onward"),
        ]
        if successors:
            outgoing = skew_join(
                layers[distance],
                successors.select("bit", "per_path", dst="id"),
                ["dst", "bit"],
            )
            frames.append(outgoing.selectExpr("src AS id", "bit", "per_path AS onward"))
        combined = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            frames,
        )
        successors = checkpoint(
            combined.groupBy("id", "bit").agg(
                expr("nvl(sum(worth), 0D) / sum(paths) + sum(onward) AS per_path"),
                expr("sum(paths) * sum(onward) AS credit"),
            )
        )
        dependencies.append(
            successors.frame.filter("credit > 0").select("bit", "id", "credit")
        )
    return reduce(DataFrame.union, dependencies).repartition("id")
