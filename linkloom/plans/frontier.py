"""Frontier-based graph iteration whose cost scales with the active pages, not the whole graph.

Only active pages are joined to the edges. Pages that receive no messages are moved to an inactive
table that later iterations neither shuffle nor checkpoint again. That table and the edges are cached
sorted by id, so an iteration with a small frontier prunes every cached batch with no active page.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from linkloom.plans.iteration import MessageRouter, routed, session_settings
from linkloom.plans.scratch import MaterializedFrame, checkpoint

# Maximum size of the IN list pushed down to a scan.
MAX_LISTED_IDS = 200
# Processing this many cached batches of inactive rows costs about as much as one extra job.
SKIPPED_BATCHES_PER_JOB = 4

SendFn = Callable[[DataFrame, int], DataFrame]


@contextmanager
def sending(edges: DataFrame, rows: int, state_columns: int = 1) -> Iterator[SendFn]:
    """Like `routed`, but optimised for few senders.

    Yields `send(senders, max_senders)`, where `max_senders` is an upper bound on the sender count.
    """
    # Cached batch pruning only works with a plain IN list, so prevent the conversion to InSet.
    in_list_settings = {"spark.sql.optimizer.inSetConversionThreshold": MAX_LISTED_IDS}
    with session_settings(edges.sparkSession, in_list_settings), routed(
        edges, rows, state_columns, ordered=True
    ) as router:

        def send(senders: DataFrame, max_senders: int) -> DataFrame:
            return MessageRouter(
                _prune_cached_batches(router.edges, rows, senders, max_senders),
                router.hot_senders,
            ).send(senders)

        yield send


def propagate_frontier(
    edges: DataFrame,
    rows: int,
    initial_state: DataFrame,
    message_aggregates: Sequence[Column],
    update: Callable[[DataFrame, int], DataFrame],
    state_columns: int = 1,
    on_hop: Callable[[DataFrame], None] | None = None,
    max_hops: float = math.inf,
) -> DataFrame:
    """Propagate state from `active` pages until none remain active, and return the final states.

    `rows` is the approximate edge count. `initial_state` has `id`, `active` and the non-null state
    columns. `message_aggregates` are evaluated over the states sent to a page, plus its own state
    (flagged `own`) when present. `update(pages, hop)` receives their results alongside each page's
    state, which is null if it has none yet, and returns the columns of `initial_state`. A page whose
    `has_mail` is false must keep its state and become inactive. `on_hop` is called with each hop's
    senders. Pages still active after `max_hops` are also passed to it, but send no messages.
    """
    columns = initial_state.drop("id", "active").columns
    own_state_aggregates = [
        expr(f"max(if(own, {name}, NULL)) AS {name}") for name in ("active", *columns)
    ]
    aggregates = [
        *own_state_aggregates,
        expr("max(NOT own) AS has_mail"),
        *message_aggregates,
    ]
    with sending(edges, rows, state_columns) as send, ExitStack() as cache_cleanup:
        current = checkpoint(initial_state, active="count_if(active)")
        state, max_senders = current.frame, current.totals["active"]
        inactive, idle_row_count = None, 0
        for hop in count(1):
            active = state.filter("active" if hop <= max_hops else "false")
            messages = send(active, max_senders).selectExpr(
                "dst AS id", "false AS own", "active", *columns
            )
            messages_and_state = messages.union(
                state.selectExpr("id", "true", "active", *columns)
            )
            previous = current
            current = checkpoint(
                messages_and_state.groupBy("id").agg(*aggregates),
                receivers="count_if(has_mail)",
            )
            if on_hop:
                on_hop(current.frame.filter("active").select("id", *columns))
            else:
                previous.discard()
            pages, max_senders = (
                current.frame.drop("active"),
                current.totals["receivers"],
            )
            if not max_senders:
                return _upsert_states(inactive, pages.select("id", *columns))

            idle_row_count += current.rows - max_senders
            if idle_row_count > (
                inactive.rows if inactive else 0
            ) + SKIPPED_BATCHES_PER_JOB * _rows_per_batch(pages):
                inactive = checkpoint(
                    _upsert_states(
                        inactive, pages.filter("NOT has_mail").select("id", *columns)
                    )
                )
                cache_cleanup.close()
                cached = (
                    inactive.frame.repartition("id")
                    .sortWithinPartitions("id")
                    .persist()
                )
                cache_cleanup.callback(cached.unpersist)
                pages, idle_row_count = pages.filter("has_mail"), 0
            if inactive:
                pages = _restore_inactive_states(
                    pages,
                    _prune_cached_batches(
                        cached, inactive.rows, pages.filter("has_mail"), max_senders
                    ),
                )
            state = update(pages, hop)


def _upsert_states(existing: MaterializedFrame | None, updates: DataFrame) -> DataFrame:
    return (
        existing.frame.join(updates.hint("shuffle_hash"), "id", "left_anti").union(
            updates
        )
        if existing
        else updates
    )


def _restore_inactive_states(pages: DataFrame, inactive: DataFrame) -> DataFrame:
    """Fill each page's null state columns from the inactive table."""
    columns = inactive.drop("id").columns
    saved_states = inactive.withColumnsRenamed(
        {name: f"rested_{name}" for name in columns}
    )
    joined = pages.join(saved_states.hint("shuffle_hash"), "id", "left")
    return joined.selectExpr(
        *pages.drop(*columns).columns,
        *(f"nvl({name}, rested_{name}) {name}" for name in columns),
    )


def _prune_cached_batches(
    cached: DataFrame, cached_row_count: int, lookup_ids: DataFrame, max_id_count: int
) -> DataFrame:
    """Filter `cached` to `lookup_ids` (at most `max_id_count` rows) if there are few enough to prune batches."""
    if max_id_count > min(MAX_LISTED_IDS, cached_row_count // _rows_per_batch(cached)):
        return cached
    return cached.filter(
        col("id").isin([row.id for row in lookup_ids.select("id").collect()])
    )


def _rows_per_batch(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.inMemoryColumnarStorage.batchSize"))
