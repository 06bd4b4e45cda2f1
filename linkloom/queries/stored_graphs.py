"""Queries that load a stored graph, initialise its ranks and run PageRank iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import stages
from linkloom.operators import audits, cleaning, convergence
from linkloom.queries import inputs
from linkloom.queries.common_sql import ADJACENCY, STORED_GRAPH, pagerank_cte
from linkloom.sources import text
from linkloom.sources.tables import read_table

READ_ADJACENCY_SQL = f"WITH {STORED_GRAPH}, {ADJACENCY} FROM adjacency"


def read_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """Read the stored graph from text files, merging each page's lines into one adjacency list."""
    work_dir = inputs.stage_input_folder(spark, tables, "graph_lines")
    return inputs.flatten_adjacency(text.read_adjacency(spark, f"{work_dir}/input"))


COUNT_PAGES_SQL = f"WITH {STORED_GRAPH} SELECT count(*) AS num_pages FROM nodes"


def count_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Count the pages in the stored graph."""
    return cleaning.count_pages(inputs.load_stored_graph(spark, tables))


OUT_DEGREES_SQL = f"""
WITH {STORED_GRAPH}, {ADJACENCY} SELECT page, out_degree, out_degree = 0 AS is_dangling FROM adjacency"""


def out_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Return each stored page's out-degree and whether it is dangling."""
    return cleaning.with_out_degrees(inputs.load_stored_graph(spark, tables))


VALIDATE_STORED_GRAPH_SQL = f"""
WITH {STORED_GRAPH}, listed AS (SELECT line_id, page, unnest(links) AS name FROM graph_rows WHERE page <> '')
SELECT line_id, 'empty_page' AS problem, '' AS name FROM graph_rows WHERE page = ''
UNION SELECT line_id, 'repeated_page', page FROM graph_rows WHERE page <> ''
      QUALIFY count(*) OVER (PARTITION BY page) > 1
UNION SELECT line_id, 'empty_link', name FROM listed WHERE name = ''
UNION SELECT line_id, 'self_link', name FROM listed WHERE name = page
UNION SELECT line_id, 'repeated_link', name FROM listed WHERE name <> '' GROUP BY ALL HAVING count(*) > 1
UNION SELECT line_id, 'unknown_target', name FROM listed WHERE name <> '' AND name NOT IN (FROM nodes)"""


def validate_stored_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Return every violation of the graph constraints that PageRank relies on."""
    return audits.validate_stored_graph(read_table(spark, tables, "graph_lines"))


INIT_RANKS_SQL = f"WITH {STORED_GRAPH}, {ADJACENCY} SELECT page, links, 1 / count(*) OVER () AS rank FROM adjacency"


def init_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Run the initialisation job, which writes snapshot 0 with uniform ranks."""
    work_dir = inputs.stage_input_folder(spark, tables, "graph_lines")
    ranked = stages.seed_ranks(spark, f"{work_dir}/input", f"{work_dir}/output0")
    return ranked.selectExpr("page", inputs.JOINED_LINKS_EXPR, "rank")


PAGERANK_SQL = f"WITH RECURSIVE {STORED_GRAPH}, {pagerank_cte()} SELECT page, out_degree, rank FROM walk WHERE step = 10"


def pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """Run the ranking job: ten PageRank iterations on the stored graph, with a snapshot after each."""
    work_dir = inputs.stage_input_folder(spark, tables, "graph_lines")
    ranks = stages.rank_graph(spark, f"{work_dir}/input", f"{work_dir}/output")
    return ranks.selectExpr("page", "out_weight AS out_degree", "rank")


RANK_DELTAS_SQL = f"""
WITH RECURSIVE {STORED_GRAPH}, {pagerank_cte()}
SELECT page, rank - change AS previous_rank, rank, change AS delta FROM walk WHERE step = 10"""


def rank_deltas(spark: SparkSession, tables: str) -> DataFrame:
    """Return each page's signed rank delta in the last of the ten iterations."""
    return convergence.last_step_deltas(
        inputs.load_numbered_stored_graph(spark, tables)
    )


SAMPLE_RANK_DELTAS_SQL = f"""
WITH RECURSIVE {STORED_GRAPH}, {pagerank_cte()}
SELECT step, page, rank, change AS delta FROM walk
WHERE step > 0 AND ('0x' || left(md5(page || step), 8))::BIGINT % 1000 < 2"""


def sample_rank_deltas(spark: SparkSession, tables: str) -> DataFrame:
    """Return rank deltas for a deterministic 0.2% sample of pages at each iteration."""
    return convergence.sample_rank_deltas(
        inputs.load_numbered_stored_graph(spark, tables)
    )
