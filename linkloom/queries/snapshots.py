"""Queries that load a stored snapshot, resume PageRank from it and report on its ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import loading, stages
from linkloom.jobs.pipeline import NUM_REPORTED_PAGES
from linkloom.operators import snapshots
from linkloom.operators.cleaning import build_adjacency
from linkloom.plans.scratch import new_scratch_path
from linkloom.queries import inputs
from linkloom.queries.common_sql import (
    ADJACENCY,
    CONTRIBUTIONS,
    SNAPSHOT,
    SNAPSHOT_OF_ANY_RANKS,
    pagerank_cte,
)
from linkloom.sources import text
from linkloom.sources.tables import read_table

# The stored snapshot was taken after iteration 4 of 10.
REMAINING_STEPS = 6
_FROM_STORED_RANKS = "SELECT 0, page, 0.15, 1 / count(*) OVER (), rank FROM nodes"

READ_RANKED_GRAPH_SQL = f"""
WITH {SNAPSHOT}
SELECT line_id, status, page, coalesce(array_to_string(r.links, '~~'), '') AS links, len(r.links) AS link_count,
       try_cast(last_field AS DOUBLE) AS rank
FROM snapshot_rows r WHERE status = 'ok'
UNION ALL SELECT line_id, status, page, NULL, NULL, NULL FROM snapshot_rows WHERE status <> 'ok'"""


def read_ranked_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Load the snapshot's lines into a typed table and quarantine the malformed ones."""
    rows = loading.load_snapshot(
        read_table(spark, tables, "rank_lines"), new_scratch_path(spark, "snapshot")
    )
    link_count_expr = f"{inputs.LINK_COUNT_EXPR} AS link_count"
    return rows.selectExpr(
        "line_id", "status", "page", inputs.JOINED_LINKS_EXPR, link_count_expr, "rank"
    )


WRITE_RANKED_GRAPH_SQL = f"WITH {SNAPSHOT}, {ADJACENCY} SELECT page, links, rank FROM adjacency JOIN nodes USING (page)"


def write_ranked_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Rewrite the snapshot with one cleaned line per page and read it back."""
    output_dir = new_scratch_path(spark, "snapshot")
    text.write_ranked_graph(
        build_adjacency(inputs.load_stored_snapshot(spark, tables)), output_dir
    )
    return text.read_snapshot_rows(spark, output_dir).selectExpr(
        "page", inputs.JOINED_LINKS_EXPR, "rank"
    )


PAGERANK_STEP_SQL = f"""
WITH RECURSIVE {SNAPSHOT_OF_ANY_RANKS}, {ADJACENCY}, {pagerank_cte(surfers=_FROM_STORED_RANKS, goes_on="step < 1")}
SELECT page, links, rank FROM walk JOIN adjacency USING (page) WHERE step = 1"""


def pagerank_step(spark: SparkSession, tables: str) -> DataFrame:
    """Run the iteration job, which advances the snapshot by one PageRank iteration."""
    work_dir = inputs.stage_input_folder(spark, tables, "rank_lines")
    ranked = stages.step_snapshot(spark, f"{work_dir}/input", f"{work_dir}/output")
    return ranked.selectExpr("page", inputs.JOINED_LINKS_EXPR, "rank")


PAGERANK_FROM_SNAPSHOT_SQL = f"""
WITH RECURSIVE {SNAPSHOT}, {pagerank_cte(surfers=_FROM_STORED_RANKS, goes_on=f"step < {REMAINING_STEPS}")}
SELECT page, nodes.rank AS start_rank, walk.rank FROM walk JOIN nodes USING (page) WHERE step = {REMAINING_STEPS}"""


def pagerank_from_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Run the remaining iterations of an earlier run using only its snapshot."""
    work_dir = inputs.stage_input_folder(spark, tables, "rank_lines")
    return stages.continue_ranking(
        spark, f"{work_dir}/input", f"{work_dir}/output", REMAINING_STEPS
    ).drop("links")


TOP_PAGES_SQL = f"""
WITH {SNAPSHOT}
SELECT row_number() OVER (ORDER BY rank DESC, page) AS position, page, rank FROM nodes QUALIFY position <= 100"""


def top_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Run the report job, which writes the snapshot's top 100 pages to a single sorted file."""
    work_dir = inputs.stage_input_folder(spark, tables, "rank_lines")
    return stages.report_top_pages(spark, f"{work_dir}/input", f"{work_dir}/report")


WRITE_TOP_PAGES_SQL = (
    f"WITH {SNAPSHOT} FROM nodes ORDER BY rank DESC, page LIMIT {NUM_REPORTED_PAGES}"
)


def write_top_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write the top-pages report that the full pipeline would produce for the snapshot, and read it back."""
    output_dir = new_scratch_path(spark, "report")
    text.write_top_pages(
        snapshots.top_pages(
            inputs.load_stored_snapshot(spark, tables).pages, NUM_REPORTED_PAGES
        ),
        output_dir,
    )
    return text.read_top_pages(spark, output_dir)


RANK_CONTRIBUTIONS_SQL = f"""
WITH {SNAPSHOT}, {CONTRIBUTIONS}
SELECT *, sum(contribution) OVER (PARTITION BY dst) AS inflow, contribution / nullif(inflow, 0) AS share
FROM contributions"""


def rank_contributions(spark: SparkSession, tables: str) -> DataFrame:
    """Return each link's rank contribution and its share of the target's total inflow."""
    return snapshots.contribution_shares(inputs.load_stored_snapshot(spark, tables))


SUM_CONTRIBUTIONS_SQL = f"""
WITH {SNAPSHOT}, {CONTRIBUTIONS} SELECT dst AS page, sum(contribution) AS inflow FROM contributions GROUP BY dst"""


def sum_contributions(spark: SparkSession, tables: str) -> DataFrame:
    """Sum the rank contributions per link target."""
    return snapshots.sum_contributions(
        snapshots.rank_contributions(inputs.load_stored_snapshot(spark, tables))
    )


DANGLING_MASS_SQL = f"""
WITH {SNAPSHOT}
SELECT count(*) AS num_pages, count(*) FILTER (is_dangling) AS dangling_pages, coalesce(sum(rank), 0) AS total_rank,
       coalesce(sum(rank) FILTER (is_dangling), 0) AS dangling_mass
FROM (SELECT rank, page NOT IN (SELECT src FROM edges) AS is_dangling FROM nodes)"""


def dangling_mass(spark: SparkSession, tables: str) -> DataFrame:
    """Return the snapshot's page count, total rank and dangling mass (the rank of pages with no out-links)."""
    return snapshots.dangling_mass(
        text.snapshot_rows(read_table(spark, tables, "rank_lines"))
    )


RANK_POSITIONS_SQL = f"""
WITH {SNAPSHOT}
SELECT page, rank, rank() OVER down AS position, cume_dist() OVER down AS page_share,
       sum(rank) OVER down / nullif(sum(rank) OVER (), 0) AS rank_share
FROM nodes WINDOW down AS (ORDER BY rank DESC)"""


def rank_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Return each page's position by descending rank and the cumulative share of total rank."""
    return snapshots.rank_positions(inputs.load_stored_snapshot(spark, tables).pages)


TOP_RANK_SOURCES_SQL = f"""
WITH {SNAPSHOT}, {CONTRIBUTIONS}
SELECT dst AS page, row_number() OVER (PARTITION BY dst ORDER BY contribution DESC, src) AS position,
       src AS source, contribution, count(*) OVER (PARTITION BY dst) AS in_links
FROM contributions WHERE dst IN (SELECT page FROM nodes ORDER BY rank DESC, page LIMIT 100) QUALIFY position <= 10"""


def top_rank_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten in-links by rank contribution for each of the top 100 pages."""
    return snapshots.top_rank_sources(inputs.load_stored_snapshot(spark, tables))
