"""Resume PageRank from a snapshot, logging and checkpointing every step so a failure loses at most one.

    input/      the initial snapshot
    log5/ ...   per-step table of sampled pages with their links, rank and delta
    output5/ .. per-step snapshot, with the sum of absolute rank changes in `_figures.json`

A step is complete once its snapshot is fully written. An interrupted run can safely be restarted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.stages import cached_lines, load_for_ranking
from linkloom.operators.convergence import SAMPLE_FRACTION, is_sampled, rank_deltas
from linkloom.operators.pagerank import (
    DEFAULT_STEPS,
    TELEPORT_PROBABILITY,
    RankSpec,
    rank_walk,
)
from linkloom.plans.scratch import temporary_tables
from linkloom.sources import text
from linkloom.sources.folders import (
    is_write_complete,
    record_or_verify_settings,
    publish_table,
    write_once,
)

LOG_SCHEMA = "step int, page string, links array<string>, rank double, delta double"


@dataclass(frozen=True)
class JournaledRun:
    """A resumable PageRank run from the input snapshot, taken at `start_step`, through `last_step`."""

    spark: SparkSession
    folder: str
    start_step: int = 0
    last_step: int = DEFAULT_STEPS
    teleport: float = TELEPORT_PROBABILITY
    logged_share: float = SAMPLE_FRACTION

    def __post_init__(self) -> None:
        if self.last_step <= self.start_step:
            raise ValueError("last_step must come after start_step")

    def snapshot_folder(self, step: int) -> str:
        return (
            f"{self.folder}/input"
            if step == self.start_step
            else f"{self.folder}/output{step}"
        )

    def log_folder(self, step: int) -> str:
        return f"{self.folder}/log{step}"

    def last_finished_step(self) -> int:
        """Return the latest step with a fully written snapshot, or `start_step` if there is none."""
        steps = range(self.last_step, self.start_step, -1)
        return next(
            (
                step
                for step in steps
                if is_write_complete(self.spark, self.snapshot_folder(step))
            ),
            self.start_step,
        )

    def advance(self, stop_after: int | None = None) -> None:
        """Run the remaining steps, stopping after step `stop_after` if given."""
        settings = {
            name: getattr(self, name)
            for name in ("start_step", "teleport", "logged_share")
        }
        record_or_verify_settings(self.spark, self.folder, **settings)
        completed_step = self.last_finished_step()
        end_step = (
            self.last_step if stop_after is None else min(stop_after, self.last_step)
        )
        if completed_step >= end_step:
            return
        with temporary_tables(self.spark):
            graph = load_for_ranking(
                text.read_snapshot_rows(
                    self.spark, self.snapshot_folder(completed_step)
                )
            )
            rank_spec = RankSpec(teleport=self.teleport, start="rank")
            with rank_walk(graph, [rank_spec]) as walk, cached_lines(
                graph, "page", "links"
            ) as lines:
                for step in range(completed_step + 1, end_step + 1):
                    previous_ranks = walk.ranks
                    walk.step("total_change")
                    deltas_df = lines.join(
                        rank_deltas(previous_ranks, walk.ranks, "id").hint(
                            "shuffle_hash"
                        ),
                        "id",
                    )
                    self._record(step, deltas_df, walk.total("total_change"))

    def log(self) -> DataFrame:
        """Read the sampled pages logged for all completed steps."""
        steps = range(self.start_step + 1, self.last_finished_step() + 1)
        return self.spark.read.schema(LOG_SCHEMA).parquet(*map(self.log_folder, steps))

    def history(self) -> DataFrame:
        """Rebuild each page's `rank`, `delta` and `is_logged` flag per completed `step` from the stored output."""
        snapshots = (
            text.read_ranks(self.spark, self.snapshot_folder(step)).selectExpr(
                f"{step} AS step", "page", "rank"
            )
            for step in range(self.start_step, self.last_finished_step() + 1)
        )
        delta_expr = "rank - lag(rank) OVER (PARTITION BY page ORDER BY step) AS delta"
        deltas_df = (
            reduce(DataFrame.union, snapshots)
            .selectExpr("*", delta_expr)
            .filter(f"step > {self.start_step}")
        )
        logged_df = self.log().selectExpr("step", "page", "true AS is_logged")
        return deltas_df.join(logged_df, ["step", "page"], "left").fillna(False)

    def _record(self, step: int, deltas_df: DataFrame, total_change: float) -> None:
        sample_df = deltas_df.filter(is_sampled(f"'{step}'", self.logged_share))
        publish_table(
            sample_df.selectExpr(f"{step} AS step", "page", "links", "rank", "delta"),
            self.log_folder(step),
        )
        write_snapshot = partial(
            text.write_ranked_graph,
            deltas_df.select("graph_line", "rank"),
            total_change=total_change,
        )
        write_once(self.spark, self.snapshot_folder(step), write_snapshot)


def continue_with_journal(
    spark: SparkSession,
    folder: str,
    start_step: int = 0,
    last_step: int = DEFAULT_STEPS,
    teleport: float = TELEPORT_PROBABILITY,
) -> DataFrame:
    """Resume from the snapshot in `<folder>/input`, writing a snapshot and log per step. Returns the rank history."""
    run = JournaledRun(spark, folder, start_step, last_step, teleport)
    run.advance()
    return run.history()
