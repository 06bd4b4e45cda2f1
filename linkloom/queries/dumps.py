"""Queries that read and parse a page dump, build its link graph and compute PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import loading, pipeline, stages
from linkloom.operators import (
    agreement,
    audits,
    cleaning,
    editions,
    extraction,
    link_reports,
    records,
    search,
)
from linkloom.operators.pagerank import pagerank
from linkloom.plans.scratch import new_scratch_path
from linkloom.queries import inputs
from linkloom.sources.archives import read_unpacked_lines, unpack_archives
from linkloom.sources.folders import publish_table
from linkloom.sources.tables import read_table


def rank_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Run the full pipeline: build the graph from the dump, write ten snapshots and report the top pages."""
    return pipeline.rank_pages(
        spark, inputs.stage_input_folder(spark, tables, "dump_lines")
    )


def rank_pages_open_world(spark: SparkSession, tables: str) -> DataFrame:
    """Run the full pipeline with missing link targets kept as dangling pages, and return every page's rank."""
    run = pipeline.RankingRun(
        spark,
        inputs.stage_input_folder(spark, tables, "dump_lines"),
        keep_missing_targets=True,
    )
    ranks = run.rank()
    run.report(ranks)
    return ranks.selectExpr("page", "is_known AS in_dump", "rank")


def build_link_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Run the cleaning job, which stores the dump's link graph as adjacency lists."""
    work_dir = inputs.stage_input_folder(spark, tables, "dump_lines")
    return inputs.flatten_adjacency(
        stages.clean_dump(spark, f"{work_dir}/input", f"{work_dir}/output")
    )


def read_page_dump(spark: SparkSession, tables: str) -> DataFrame:
    """Read the lines of a dump delivered as plain and compressed files."""
    dump_dir = new_scratch_path(spark, "dump")
    unpack_archives(read_table(spark, tables, "dump_archives"), dump_dir)
    return read_unpacked_lines(spark, dump_dir)


SPLIT_PAGE_RECORDS_SQL = """
SELECT line_id, split_part(line, ':', 1) AS page, substr(line, instr(line, ':') + 1) AS html
FROM dump_lines WHERE contains(line, ':')"""


def split_page_records(spark: SparkSession, tables: str) -> DataFrame:
    """Split each dump line that contains a colon into a page name and its HTML."""
    return records.split_page_records(
        read_table(spark, tables, "dump_lines").drop("dump_file")
    )


FILTER_PAGE_NAMES_SQL = (
    f"FROM ({SPLIT_PAGE_RECORDS_SQL}) WHERE page <> '' AND NOT contains(page, '~')"
)


def filter_page_names(spark: SparkSession, tables: str) -> DataFrame:
    """Return the dump records that have a valid article name."""
    return records.filter_page_names(split_page_records(spark, tables))


INGEST_PAGE_RECORDS_SQL = f"""
SELECT line_id,
       CASE WHEN line = '' THEN 'empty' WHEN page IS NULL THEN 'no_colon' WHEN page = '' THEN 'empty_name'
            WHEN contains(page, '~') THEN 'tilde_name' ELSE 'accepted' END AS status,
       page, length(html) AS markup_chars
FROM dump_lines LEFT JOIN ({SPLIT_PAGE_RECORDS_SQL}) USING (line_id)"""


def ingest_page_records(spark: SparkSession, tables: str) -> DataFrame:
    """Write the dump's valid records, quarantine the rest, and return the status of each line."""
    return loading.ingest_page_records(
        read_table(spark, tables, "dump_lines"), new_scratch_path(spark, "ingest")
    )


def parse_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each record is well-formed XML and count the anchors in its main content."""
    parsed = extraction.parse_pages(inputs.load_dump_records(spark, tables))
    return parsed.selectExpr(
        "line_id", "page", "well_formed", "bigint(size(hrefs)) AS href_count"
    )


def extract_body_links(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the hrefs from each record's main content, in document order."""
    return extraction.extract_body_links(inputs.load_dump_records(spark, tables))


def recover_malformed_links(spark: SparkSession, tables: str) -> DataFrame:
    """Recover article links from records that fail strict parsing."""
    return extraction.recover_malformed_links(inputs.load_dump_records(spark, tables))


def dump_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the lines rejected by each validation check, per dump file."""
    return audits.dump_quality_report(inputs.dump_lines(spark, tables))


def link_loss_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the content hrefs that become edges and those dropped by each cleaning rule."""
    return audits.link_loss_report(inputs.load_dump_records(spark, tables))


def page_record_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Report the pages with duplicate records in the dump and how much those records differ."""
    return audits.page_record_conflicts(inputs.load_dump_records(spark, tables))


def anchor_text_index(spark: SparkSession, tables: str) -> DataFrame:
    """Index the anchor text of each page's inbound links."""
    return link_reports.anchor_text_index(inputs.load_dump_records(spark, tables))


def graph_edition_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Diff the dump's graph against the stored graph of an earlier edition, page by page."""
    new_graph = cleaning.build_link_graph(inputs.load_dump_records(spark, tables))
    return editions.graph_edition_diff(
        inputs.load_stored_graph(spark, tables), new_graph
    )


def rank_movers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the pages that moved up or down, or were added or removed, between the stored graph and the dump."""
    return editions.rank_movers(
        inputs.load_numbered_stored_graph(spark, tables),
        inputs.load_dump_graph(spark, tables),
    )


def pagerank_warm_start(spark: SparkSession, tables: str) -> DataFrame:
    """Compute PageRank on the dump, initialised from an earlier edition's snapshot."""
    return editions.pagerank_warm_start(
        inputs.load_dump_graph(spark, tables),
        inputs.load_stored_snapshot(spark, tables).pages,
    )


def ranking_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Measure rank-order agreement between the dump's ranking and the stored snapshot it will replace."""
    stored_ranks = inputs.load_stored_snapshot(spark, tables).pages
    return agreement.compare_rankings(
        stored_ranks, pagerank(inputs.load_dump_graph(spark, tables))
    )


def ranked_search_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write an inverted index of the pages' main content and return the ten highest-ranked pages per word."""
    index = search.build_search_index(inputs.load_dump_records(spark, tables))
    return search.top_pages_per_word(
        publish_table(index, new_scratch_path(spark, "search-index"))
    )
