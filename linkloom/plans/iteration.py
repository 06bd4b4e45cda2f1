"""Iterative message passing over the edges of a graph.

The edges are shuffled once and cached, partitioned by sender. The state, keyed by `id`, keeps the
same partitioning across steps, so each step shuffles only its pre-aggregated messages.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import expr

from linkloom.plans.scratch import MaterializedFrame, checkpoint
from linkloom.plans.skew import SLICE_COLUMN, HotKeys, get_hot_key_threshold

MIN_ROWS_PER_TASK = 40_000
MAX_ROWS_PER_TASK = 5_000_000
STEPS_PER_CHECKPOINT = 6
SLICES_PER_PARTITION = 16
# A graph of at most this many slices would fit in one task, so hot sender detection is skipped.
SLICES_IN_SMALL_GRAPH = 50

StepFn = Callable[[DataFrame], DataFrame]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def choose_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that bounds task size and uses as many cores as the row count justifies."""
    usable_cores = min(spark.sparkContext.defaultParallelism, rows // MIN_ROWS_PER_TASK)
    return max(2, usable_cores, math.ceil(rows / MAX_ROWS_PER_TASK))


def iteration_settings(num_partitions: int) -> dict[str, object]:
    """Return the SQL settings that keep every step of a loop at `num_partitions` partitions."""
    return {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": num_partitions,
        # Lets chained steps reuse one generated class.
        "spark.sql.codegen.useIdInClassName": False,
        # Constraint propagation is exponential in the number of state columns and has no benefit here.
        "spark.sql.constraintPropagation.enabled": False,
        # Otherwise every step's shuffle files stay on disk until the next JVM garbage collection.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    }


@dataclass(frozen=True)
class MessageRouter:
    """Routes messages over cached edges from `id` to `dst`. Hot senders are salted across several slices."""

    edges: DataFrame
    hot_senders: HotKeys | None

    def send(self, state: DataFrame) -> DataFrame:
        """Join the state to the edges, returning one row per state row and out-edge with the columns of both."""
        return self._join(self.edges, state)

    def attach(self, rows: DataFrame, state: DataFrame) -> DataFrame:
        """Join the state to `rows`, which may have as many rows per page as the page has out-edges."""
        return self._join(
            self.hot_senders.scatter(rows) if self.hot_senders else rows, state
        )

    def relay(
        self, state: DataFrame, *keys: str, senders: str = "active"
    ) -> GroupedData:
        """Group the states of sending in-neighbours by receiver, along with the receiver's own state.

        Aggregates see the sender as `id`. `own` flags the receiver's own row, which arrives over the
        self-loops added by `with_self_loops`. The state is read only once, so steps can be chained
        without doubling the size of the query plan.
        """
        messages = (
            self.send(state)
            .filter(f"id = dst OR {senders}")
            .selectExpr("*", "id = dst AS own")
        )
        return messages.groupBy(expr("dst AS id"), *keys)

    def _join(self, rows: DataFrame, state: DataFrame) -> DataFrame:
        if self.hot_senders:
            return rows.join(
                self.hot_senders.replicate(state).hint("shuffle_hash"),
                ["id", SLICE_COLUMN],
            )
        return rows.join(state.hint("shuffle_hash"), "id")


@contextmanager
def routed(
    edges: DataFrame, rows: int, state_columns: int = 1, ordered: bool = False
) -> Iterator[MessageRouter]:
    """Cache about `rows` edges (src, dst, ...) and yield a router. Materialise results before exiting.

    Adaptive query execution is disabled inside the block: it would lose the state's partitioning at
    each checkpoint, and the partition count and skew are already handled here. With `ordered`, a
    filter on the sender prunes whole cached batches.
    """
    spark = edges.sparkSession
    num_partitions = choose_num_partitions(spark, rows * math.ceil(state_columns / 8))
    edges = edges.withColumnRenamed("src", "id")
    with session_settings(spark, iteration_settings(num_partitions)):
        hot_senders = _find_hot_senders(edges, rows, num_partitions)
        partitioned = (
            hot_senders.scatter(edges).repartition("id", SLICE_COLUMN)
            if hot_senders
            else edges.repartition("id")
        )
        cached = (
            partitioned.sortWithinPartitions("id") if ordered else partitioned
        ).persist()
        try:
            yield MessageRouter(cached, hot_senders)
        finally:
            cached.unpersist()


def with_self_loops(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Add a self-loop for each id, which `MessageRouter.relay` uses to carry its state forward."""
    return edges.select("src", "dst").union(ids.selectExpr("id AS src", "id AS dst"))


def iterate_fixed_steps(
    state: DataFrame, step: StepFn, num_steps: int, **totals: str
) -> MaterializedFrame:
    """Apply `step` `num_steps` times, checkpointing periodically and at the end to truncate the lineage."""
    for completed_steps in range(num_steps):
        if completed_steps and completed_steps % STEPS_PER_CHECKPOINT == 0:
            state = checkpoint(state).frame
        state = step(state)
    return checkpoint(state, **totals)


def advance(state: DataFrame, step: StepFn) -> MaterializedFrame:
    """Apply `step` up to the next checkpoint. The `active` total counts the rows that are still active."""
    return iterate_fixed_steps(
        state, step, STEPS_PER_CHECKPOINT, active="count_if(active)"
    )


def iterate_until_inactive(
    state: DataFrame,
    step: StepFn,
    max_steps: float = math.inf,
    max_rows: float = math.inf,
) -> MaterializedFrame:
    """Iterate until no row is `active`. `step` must leave a fully inactive state unchanged.

    To switch to a better strategy, a caller can stop early: after `max_steps`, or once the state has
    more than `max_rows` rows. A non-zero `active` total then means the iteration has not converged.
    """
    for completed_steps in count(STEPS_PER_CHECKPOINT, STEPS_PER_CHECKPOINT):
        result = advance(state, step)
        if (
            not result.totals["active"]
            or completed_steps >= max_steps
            or result.rows > max_rows
        ):
            return result
        state = result.frame


def _find_hot_senders(
    edges: DataFrame, rows: int, num_partitions: int
) -> HotKeys | None:
    """Find senders whose edges would fill half a partition. Salting adds a state shuffle to every step."""
    min_rows_per_slice = get_hot_key_threshold(edges.sparkSession)
    if rows <= SLICES_IN_SMALL_GRAPH * min_rows_per_slice:
        return None
    rows_per_slice = max(
        min_rows_per_slice, rows // (SLICES_PER_PARTITION * num_partitions)
    )
    return HotKeys(edges, ["id"], rows_per_slice, min_slices=SLICES_PER_PARTITION // 2)
