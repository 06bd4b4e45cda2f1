"""Graph diffusion: smooth numeric columns so that pages with similar neighbourhoods get similar values."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linkloom.graph import IndexedGraph
from linkloom.learning.blocks import (
    MESSAGE_SCHEMA,
    Block,
    deal_values,
    list_values,
    send_values,
    share_edges,
)
from linkloom.plans.iteration import (
    iteration_settings,
    choose_num_partitions,
    session_settings,
)
from linkloom.plans.scratch import MaterializedFrame, checkpoint

# Together these limit the amount of shuffle data on disk at any time.
COLUMNS_PER_PASS = 8
MAX_STEPS_ON_DISK = 6

SPARK_CONF = {
    # Preserve partitioning across the union with each step's messages, so the cached routing table is not reshuffled.
    "spark.sql.unionOutputPartitioning": True,
    # Keep batches small: a task holds several copies of each one outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
CANDIDATE_KEYS_PER_BLOCK = 32


def diffuse(
    graph: IndexedGraph, values: DataFrame, columns: Sequence[str], steps: int
) -> MaterializedFrame:
    """Average each page's `columns` with the mean of its neighbours, for `steps` iterations.

    `values` must have one row per `id`; pages without edges are dropped. Edge direction is ignored, and
    a reciprocal link counts twice. The result's `totals` hold the mean of each column.

    Pages are hash-partitioned into blocks of bounded size whose edges are cached, and each step is one
    shuffle of arrays between blocks. Columns are independent, so they are processed in small batches.
    """
    spark = values.sparkSession
    num_partitions = choose_num_partitions(spark, graph.size)
    with session_settings(spark, iteration_settings(num_partitions) | SPARK_CONF):
        block_sql = _make_block_partitioner(spark, num_partitions)
        routing_table = (
            _build_routing_table(graph.edges.frame, block_sql)
            .repartition("block")
            .persist()
        )
        try:
            column_batches = (
                columns[start : start + COLUMNS_PER_PASS]
                for start in range(0, len(columns), COLUMNS_PER_PASS)
            )
            results = [
                _diffuse_column_batch(routing_table, block_sql, values, batch, steps)
                for batch in column_batches
            ]
        finally:
            routing_table.unpersist()
        if len(results) == 1:
            return results[0]
        joined = reduce(
            lambda left, right: left.join(right.hint("shuffle_hash"), "id"),
            (result.frame for result in results),
        )
        return checkpoint(joined, **{name: f"avg({name})" for name in columns})


def _make_block_partitioner(
    spark: SparkSession, num_partitions: int
) -> Callable[[str], str]:
    """Return a function that builds the SQL for an id's block key. No two keys hash to the same partition."""
    candidate_keys = spark.range(
        CANDIDATE_KEYS_PER_BLOCK * num_partitions, numPartitions=1
    )
    partition_keys = (
        candidate_keys.groupBy(expr(f"pmod(hash(id), {num_partitions})"))
        .min("id")
        .collect()
    )
    keys_sql = ", ".join(f"{key}L" for _, key in sorted(partition_keys))
    return (
        lambda column: f"array({keys_sql})[pmod(hash(bigint({column})), {len(partition_keys)})]"
    )


def _build_routing_table(
    edges: DataFrame, block_sql: Callable[[str], str]
) -> DataFrame:
    endpoints = edges.selectExpr(
        "src", "dst", f"{block_sql('src')} <= {block_sql('dst')} AS in_order"
    ).dropna()
    ordered = endpoints.selectExpr(
        "if(in_order, src, dst) AS left", "if(in_order, dst, src) AS right"
    )
    left_block = expr(block_sql("left"))
    right_block = expr(block_sql("right"))
    # Repartition before projecting the block keys so that they are not written to the shuffle.
    block_pairs = ordered.repartition(left_block, right_block).groupBy(
        left_block.alias("first"), right_block.alias("second")
    )
    return block_pairs.applyInArrow(share_edges, MESSAGE_SCHEMA)


def _diffuse_column_batch(
    routing_table: DataFrame,
    block_sql: Callable[[str], str],
    values: DataFrame,
    columns: Sequence[str],
    steps: int,
) -> MaterializedFrame:
    schema = ", ".join(["id bigint", *(f"{name} double" for name in columns)])
    value_exprs = [f"nvl(double({name}), 0D) AS {name}" for name in columns]

    def shuffle_messages(messages: DataFrame) -> DataFrame:
        # Both sides are already partitioned by block, so Spark skips the second shuffle.
        combined = routing_table.union(messages.repartition("block")).repartition(
            "block"
        )
        return combined.sortWithinPartitions("block", "lane", "peer")

    def run_steps(state: DataFrame, num_steps: int) -> MaterializedFrame:
        rows = state.selectExpr(
            f"{block_sql('id')} AS _block", "bigint(id) AS id", *value_exprs
        )
        messages = rows.sortWithinPartitions("_block").mapInArrow(
            deal_values, MESSAGE_SCHEMA
        )
        read = Block.start
        for _ in range(num_steps):
            messages = shuffle_messages(messages).mapInArrow(
                partial(send_values, read=read), MESSAGE_SCHEMA
            )
            read = Block.step
        next_state = shuffle_messages(messages).mapInArrow(
            partial(list_values, read=read, columns=columns), schema
        )
        return checkpoint(next_state, **{name: f"avg({name})" for name in columns})

    diffused = run_steps(values, min(steps, MAX_STEPS_ON_DISK))
    for remaining_steps in range(steps - MAX_STEPS_ON_DISK, 0, -MAX_STEPS_ON_DISK):
        previous = diffused
        diffused = run_steps(diffused.frame, min(remaining_steps, MAX_STEPS_ON_DISK))
        previous.discard()
    return diffused
