"""Helpers that load the input tables in the formats expected by operators and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.graph import Graph, IndexedGraph, index_stored_graph
from linkloom.operators.cleaning import index_crawl, index_dump
from linkloom.operators.records import extract_page_records
from linkloom.plans.scratch import new_scratch_path
from linkloom.plans.skew import ensure_min_partitions
from linkloom.sources.tables import read_table
from linkloom.sources.text import (
    FIELD_SEPARATOR,
    rows_to_graph,
    graph_rows,
    snapshot_rows,
    write_lines,
)

JOINED_LINKS_EXPR = f"array_join(links, '{FIELD_SEPARATOR}') AS links"
LINK_COUNT_EXPR = "bigint(array_size(links))"


def dump_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Load the dump lines with enough partitions to parse them in parallel."""
    return ensure_min_partitions(read_table(spark, tables, "dump_lines"))


def load_dump_records(spark: SparkSession, tables: str) -> DataFrame:
    """Load the dump's page records (line_id, page, html)."""
    return extract_page_records(dump_lines(spark, tables).drop("dump_file"))


def load_dump_graph(spark: SparkSession, tables: str) -> IndexedGraph:
    """Load the dump as a cleaned, indexed graph."""
    return index_dump(load_dump_records(spark, tables))


def load_crawl(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Load the crawl's page list and raw links."""
    return read_table(spark, tables, "crawl_pages"), read_table(
        spark, tables, "raw_links"
    )


def load_crawl_graph(spark: SparkSession, tables: str) -> IndexedGraph:
    """Load the crawl as a cleaned, indexed graph."""
    return index_crawl(*load_crawl(spark, tables))


def load_stored_graph(spark: SparkSession, tables: str) -> Graph:
    """Load the stored graph of an earlier edition."""
    return rows_to_graph(graph_rows(read_table(spark, tables, "graph_lines")))


def load_numbered_stored_graph(spark: SparkSession, tables: str) -> IndexedGraph:
    """Load the stored graph and index it for ranking."""
    return index_stored_graph(load_stored_graph(spark, tables))


def load_stored_snapshot(spark: SparkSession, tables: str) -> Graph:
    """Load the stored rank snapshot of an earlier edition."""
    return rows_to_graph(snapshot_rows(read_table(spark, tables, "rank_lines")))


def stage_input_folder(spark: SparkSession, tables: str, table_name: str) -> str:
    """Write a table's lines as text files under `input` in a new working directory, and return that directory."""
    work_dir = new_scratch_path(spark, "run")
    write_lines(
        read_table(spark, tables, table_name).select("line"),
        "line",
        f"{work_dir}/input",
    )
    return work_dir


def flatten_adjacency(adjacency: DataFrame) -> DataFrame:
    """Flatten adjacency lists into rows of `page`, delimited `links` and `out_degree`."""
    return adjacency.selectExpr(
        "page", JOINED_LINKS_EXPR, f"{LINK_COUNT_EXPR} AS out_degree"
    )
