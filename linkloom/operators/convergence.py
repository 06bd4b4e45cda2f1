"""Per-iteration convergence diagnostics for PageRank."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from linkloom.graph import IndexedGraph
from linkloom.operators.pagerank import CONVERGENCE_METRICS, DEFAULT_STEPS, rank_walk
from linkloom.plans.skew import skew_join

SAMPLE_FRACTION = 0.002


def rank_deltas(
    previous: DataFrame, current: DataFrame, join_key: str = "page"
) -> DataFrame:
    """Return each page's `previous_rank`, `rank` and signed `delta` between two rankings."""
    joined = previous.selectExpr(join_key, "rank AS previous_rank").join(
        current.select(join_key, "rank"), join_key
    )
    return joined.withColumn("delta", expr("rank - previous_rank"))


def last_step_deltas(graph: IndexedGraph, steps: int = DEFAULT_STEPS) -> DataFrame:
    """Run `steps` PageRank iterations and return the `rank_deltas` of the final one."""
    with rank_walk(graph) as runner:
        runner.run(steps - 1)
        previous_ranks = runner.ranks
        runner.step()
    return graph.per_page(
        rank_deltas(previous_ranks, runner.ranks, "id"), "inner"
    ).drop("id")


def is_sampled(salt: str, fraction: float = SAMPLE_FRACTION) -> Column:
    """Return a predicate that deterministically samples about `fraction` of the pages.

    `fraction` is rounded to the nearest 0.001. A different `salt` selects a different sample.
    """
    return expr(
        f"bigint(conv(left(md5(concat(page, {salt})), 8), 16, 10)) % 1000 < {round(fraction * 1000)}"
    )


def sample_rank_deltas(
    graph: IndexedGraph, steps: int = DEFAULT_STEPS, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Return `rank` and `delta` for a different deterministic sample of pages at each `step`."""
    with rank_walk(graph) as runner:
        history = [runner.ranks.selectExpr("id", "0 AS after_step", "rank")]
        for step in range(1, steps + 1):
            runner.step()
            history.append(
                runner.ranks.selectExpr("id", f"{step} AS after_step", "rank")
            )
    page_steps = graph.pages.frame.selectExpr(
        "id", "page", f"explode(sequence(1, {steps})) AS step"
    )
    sample = page_steps.filter(is_sampled("string(step)", fraction))
    lookup_keys = sample.selectExpr("*", "explode(array(step - 1, step)) AS after_step")
    sampled_ranks = skew_join(
        reduce(DataFrame.union, history), lookup_keys, ["id", "after_step"]
    )
    return sampled_ranks.groupBy("step", "page").agg(
        expr("max_by(rank, after_step) AS rank"),
        expr("sum(if(after_step = step, rank, -rank)) AS delta"),
    )


def convergence_trace(graph: IndexedGraph, steps: int = DEFAULT_STEPS) -> DataFrame:
    """Return one row per `step` with the `CONVERGENCE_METRICS`, collected as observed metrics during that step."""
    trace = []
    with rank_walk(graph) as runner:
        while graph.pages.rows and runner.steps_run < steps:
            runner.step(*CONVERGENCE_METRICS)
            trace.append(
                {
                    "step": runner.steps_run,
                    **{metric: runner.total(metric) for metric in CONVERGENCE_METRICS},
                }
            )
    schema = pa.schema(
        {"step": pa.int32(), **dict.fromkeys(CONVERGENCE_METRICS, pa.float64())}
    )
    return graph.ids.sparkSession.createDataFrame(pa.Table.from_pylist(trace, schema))
