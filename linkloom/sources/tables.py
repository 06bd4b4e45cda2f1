"""Input tables and their schemas. Each table is stored at `<folder>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Page dump, one `name:markup` line per row.
    "dump_lines": "line_id bigint, dump_file string, line string",
    # Raw dump files, one plain or compressed file per row.
    "dump_archives": "file_name string, file_bytes binary",
    # Change feed of page updates made after a dump.
    "page_updates": (
        "update_id bigint, page string, change_kind string, changed_at timestamp, received_at timestamp, html string"
    ),
    # Stored graph and rank snapshot, one text line per row.
    "graph_lines": "line_id bigint, line string",
    "rank_lines": "line_id bigint, line string",
    # Crawl output: decoded links, undecoded hrefs and the list of existing pages.
    "raw_links": "src string, dst string, seen_at timestamp",
    "raw_hrefs": "src string, href string",
    "crawl_pages": "page string, redirect_to string",
    # Editorial labels for the crawled pages.
    "page_labels": "page string, topic string, is_spam boolean",
    "trusted_pages": "topic string, page string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
