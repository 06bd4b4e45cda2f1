"""End-to-end PageRank pipeline, from a page dump to the top pages report, in one working directory.

    input/          the dump, plain or compressed
    output/         the stored graph
    added_pages/    link targets missing from the dump, if they are kept
    output0/ ...    per-step snapshot, with the sum of absolute rank changes in `_figures.json`
    top100_Pages/   the report

An interrupted run can safely be restarted: it resumes from the last completed stage.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linkloom.graph import SnapshotGraph
from linkloom.jobs.stages import load_for_ranking, run_pagerank_with_snapshots
from linkloom.operators.cleaning import index_dump_for_snapshots
from linkloom.operators.pagerank import DEFAULT_STEPS, TELEPORT_PROBABILITY, RankSpec
from linkloom.operators.records import extract_page_records
from linkloom.operators.snapshots import top_pages
from linkloom.plans.scratch import temporary_tables
from linkloom.sources import text
from linkloom.sources.folders import (
    is_write_complete,
    record_or_verify_settings,
    publish_table,
    write_once,
)

# The top 100 pages plus the first page below the cutoff.
NUM_REPORTED_PAGES = 101

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RankingRun:
    """A resumable pipeline run. Its working directory is tied to the dump and settings of the first attempt.

    With `keep_missing_targets`, link targets missing from the dump become pages with no outlinks. Each
    snapshot contains the full graph, so `snapshot_every` can reduce their frequency; the last is always written.
    """

    spark: SparkSession
    folder: str
    steps: int = DEFAULT_STEPS
    teleport: float = TELEPORT_PROBABILITY
    k: int = NUM_REPORTED_PAGES
    keep_missing_targets: bool = False
    snapshot_every: int = 1

    def __post_init__(self) -> None:
        if self.steps < 0 or self.k < 1 or self.snapshot_every < 1:
            raise ValueError(
                "steps cannot be negative, and k and snapshot_every must be at least 1"
            )

    @property
    def dump_folder(self) -> str:
        return f"{self.folder}/input"

    @property
    def graph_folder(self) -> str:
        return f"{self.folder}/output"

    @property
    def added_pages_folder(self) -> str:
        return f"{self.folder}/added_pages"

    @property
    def report_folder(self) -> str:
        return f"{self.folder}/top100_Pages"

    def snapshot_folder(self, step: int) -> str:
        return f"{self.folder}/output{step}"

    def last_finished_step(self) -> int | None:
        """Return the latest step with a fully written snapshot, or None if there is none."""
        steps = range(self.steps, -1, -1)
        return next(
            (
                step
                for step in steps
                if is_write_complete(self.spark, self.snapshot_folder(step))
            ),
            None,
        )

    def rank(self, stop_after: int | None = None) -> DataFrame:
        """Write the graph and any remaining snapshots, stopping after step `stop_after` if given.

        Returns each `page` with its latest `rank` and, if missing targets are kept, an `is_known`
        flag indicating whether the page appears in the dump.
        """
        settings = {
            name: getattr(self, name)
            for name in ("steps", "teleport", "k", "keep_missing_targets")
        }
        record_or_verify_settings(self.spark, self.folder, **settings)
        ranks = self._ranks_after(
            self.steps if stop_after is None else min(stop_after, self.steps)
        )
        if not self.keep_missing_targets:
            return ranks
        added_pages = self.spark.read.schema("page string").parquet(
            self.added_pages_folder
        )
        return ranks.join(
            added_pages.selectExpr("page", "false AS is_known"), "page", "left"
        ).fillna(True)

    def report(self, ranks: DataFrame) -> DataFrame:
        """Write the report from the final `ranks` unless it already exists. Returns its rows (page, rank)."""
        write_once(
            self.spark,
            self.report_folder,
            partial(text.write_top_pages, top_pages(ranks, self.k)),
        )
        return text.read_top_pages(self.spark, self.report_folder)

    def _ranks_after(self, end_step: int) -> DataFrame:
        rank_spec = RankSpec(teleport=self.teleport)
        completed_step = self.last_finished_step()
        if completed_step is None:
            graph = self._graph()
        elif completed_step < end_step:
            graph = load_for_ranking(
                text.read_snapshot_rows(
                    self.spark, self.snapshot_folder(completed_step)
                )
            )
            rank_spec = replace(rank_spec, start="rank")
        else:
            return text.read_ranks(self.spark, self.snapshot_folder(completed_step))
        ranks = run_pagerank_with_snapshots(
            graph, rank_spec, completed_step or 0, end_step, self._publish_snapshot
        )
        return graph.per_page(ranks, "inner").select("page", "rank")

    def _graph(self) -> SnapshotGraph:
        if is_write_complete(self.spark, self.graph_folder):
            return load_for_ranking(text.read_graph_rows(self.spark, self.graph_folder))
        records = extract_page_records(
            text.read_page_dump(self.spark, self.dump_folder)
        )
        graph = index_dump_for_snapshots(records, self.keep_missing_targets)
        if self.keep_missing_targets:
            publish_table(
                graph.pages.frame.filter("NOT is_known").select("page"),
                self.added_pages_folder,
            )
        write_once(
            self.spark,
            self.graph_folder,
            partial(text.write_adjacency, graph.adjacency),
        )
        return graph

    def _publish_snapshot(
        self, step: int, ranked_df: DataFrame, **metrics: float
    ) -> None:
        if step % self.snapshot_every == 0 or step == self.steps:
            write_once(
                self.spark,
                self.snapshot_folder(step),
                partial(text.write_ranked_graph, ranked_df, **metrics),
            )
        else:
            log.info("Step %d: %s", step, metrics)


def rank_pages(
    spark: SparkSession,
    folder: str,
    steps: int = DEFAULT_STEPS,
    teleport: float = TELEPORT_PROBABILITY,
    k: int = NUM_REPORTED_PAGES,
    keep_missing_targets: bool = False,
    snapshot_every: int = 1,
) -> DataFrame:
    """Run PageRank on the dump in `<folder>/input`, or resume an interrupted run. Returns the report rows.

    A failed stage raises an exception, and the report is only written once all stages have succeeded.
    """
    run = RankingRun(
        spark, folder, steps, teleport, k, keep_missing_targets, snapshot_every
    )
    with temporary_tables(spark):
        return run.report(run.rank())
