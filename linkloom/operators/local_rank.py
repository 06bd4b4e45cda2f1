"""Approximate personalized PageRank for individual origin pages, using forward push.

The state is a sparse set of (origin, id, residual) rows. Each page keeps a fraction of its residual, equal
to the teleport probability, as score and pushes the rest along its out-links. Residuals below `min_residual`
are stochastically rounded to `min_residual` or zero, which is unbiased. Each origin therefore has at most
about 1 / min_residual rows regardless of graph size, and all origins are processed together in each step.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linkloom.functions.draws import uniform_hash_sql
from linkloom.graph import IndexedGraph
from linkloom.operators.pagerank import TELEPORT_PROBABILITY
from linkloom.plans.frontier import sending
from linkloom.plans.scratch import checkpoint, store
from linkloom.plans.skew import skew_join

# Rounding gives a score s a standard error of at most about sqrt(s * min_residual / 2). With this ratio
# of error to min_residual, that is under a sixth of the error plus a tenth of s.
WALKS_PER_INVERSE_ERROR = 50


def local_pagerank(
    graph: IndexedGraph,
    origins: DataFrame,
    error: float = 0.0005,
    min_score: float = 0.00125,
) -> DataFrame:
    """Return, for each `origin`, the pages with a personalized PageRank `score` of at least `min_score`.

    With high probability, each score's absolute error is at most `error` plus a tenth of the true score.
    """
    damping = 1 - TELEPORT_PROBABILITY
    min_residual = error / WALKS_PER_INVERSE_ERROR
    edges = graph.edges.frame
    transition_weights = edges.groupBy("src").agg(
        expr(f"{damping!r}D / count(*) AS share")
    )
    seeds = graph.with_ids(origins.select("page").distinct()).selectExpr(
        "id", "id AS origin", "1D AS residual"
    )
    frontiers = [checkpoint(seeds, left="nvl(sum(residual), 0D)")]

    # Either stopping condition ensures that the remaining residual changes no score by more than half the error.
    max_steps = math.log(error / 2, damping)
    with sending(skew_join(edges, transition_weights, "src"), graph.size) as send:
        while (
            len(frontiers) <= max_steps
            and frontiers[-1].totals["left"] > TELEPORT_PROBABILITY * error / 2
        ):
            messages = send(frontiers[-1].frame, frontiers[-1].rows).groupBy(
                expr("dst AS id"), "origin"
            )
            incoming = messages.agg(expr("sum(residual * share) AS residual"))
            sampled = incoming.filter(
                f"residual >= {min_residual!r}D * {uniform_hash_sql(f'id, origin, array({len(frontiers)})')}"
            )
            rounded = sampled.withColumn(
                "residual", expr(f"greatest(residual, {min_residual!r}D)")
            )
            frontiers.append(checkpoint(rounded, left="nvl(sum(residual), 0D)"))

    # A walk restarts at dangling pages, so normalizing one walk's expected visits gives the stationary distribution.
    residuals = reduce(DataFrame.union, (frontier.frame for frontier in frontiers))
    expected_visits = store(
        residuals.groupBy("id", "origin").agg(F.sum("residual").alias("stays"))
    ).frame
    total_visits = expected_visits.groupBy("origin").agg(
        F.sum("stays").alias("all_stays")
    )
    scores = skew_join(expected_visits, total_visits, "origin").selectExpr(
        "origin AS origin_id", "id", "stays / all_stays AS score"
    )
    filtered_scores = store(scores.filter(f"score >= {min_score!r}D")).frame
    return graph.with_names(filtered_scores, origin="origin_id", page="id").select(
        "origin", "page", "score"
    )
