"""Queries that decode and clean a crawl's raw hrefs and links, and report on the dropped links."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linkloom.operators import cleaning, extraction, link_reports
from linkloom.plans.scratch import new_scratch_path
from linkloom.queries import inputs
from linkloom.queries.common_sql import ADJACENCY, CRAWL_GRAPH, CRAWL_PAGES
from linkloom.sources import text
from linkloom.sources.tables import read_table


def decode_links(spark: SparkSession, tables: str) -> DataFrame:
    """URL-decode each href, leaving it unchanged if it contains an invalid escape sequence."""
    return extraction.decode_links(read_table(spark, tables, "raw_hrefs"))


def resolve_link_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each relative article link to its target page name."""
    return extraction.resolve_link_targets(
        read_table(spark, tables, "raw_hrefs")
    ).select("src", "dst")


DISTINCT_PAGES_SQL = f"WITH {CRAWL_PAGES} FROM nodes"


def distinct_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct article names in the page list."""
    return cleaning.distinct_pages(read_table(spark, tables, "crawl_pages"))


DROP_SELF_LINKS_SQL = "SELECT src, dst FROM raw_links WHERE src <> dst"


def drop_self_links(spark: SparkSession, tables: str) -> DataFrame:
    """Drop self-links and links with a null source or target."""
    return cleaning.drop_self_links(
        read_table(spark, tables, "raw_links").select("src", "dst")
    )


DISTINCT_LINKS_SQL = "SELECT DISTINCT src, dst FROM raw_links"


def distinct_links(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the raw links on (src, dst)."""
    return cleaning.distinct_links(read_table(spark, tables, "raw_links"))


DROP_MISSING_TARGETS_SQL = (
    f"WITH {CRAWL_PAGES} SELECT src, dst FROM raw_links WHERE dst IN (FROM nodes)"
)


def drop_missing_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw links whose target is in the page list."""
    page_list, raw_links = inputs.load_crawl(spark, tables)
    return cleaning.drop_missing_targets(
        raw_links.select("src", "dst"), cleaning.distinct_pages(page_list)
    )


BUILD_ADJACENCY_SQL = f"WITH {CRAWL_GRAPH}, {ADJACENCY} SELECT *, out_degree = 0 AS is_dangling FROM adjacency"


def build_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """Build one adjacency list per page from the cleaned crawl graph."""
    adjacency = cleaning.build_adjacency(
        cleaning.clean_links(*inputs.load_crawl(spark, tables))
    )
    return inputs.flatten_adjacency(adjacency).withColumn(
        "is_dangling", expr("out_degree = 0")
    )


WRITE_ADJACENCY_SQL = f"""
WITH {CRAWL_GRAPH}, {ADJACENCY} SELECT concat_ws('~~', page, nullif(links, '')) AS line FROM adjacency"""


def write_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """Write the cleaned crawl graph as adjacency lists and return the lines written."""
    output_dir = new_scratch_path(spark, "graph")
    text.write_adjacency(
        cleaning.build_adjacency(
            cleaning.clean_links(*inputs.load_crawl(spark, tables))
        ),
        output_dir,
    )
    return text.read_lines(spark, output_dir).select("line")


WANTED_PAGES_SQL = f"""
WITH {CRAWL_PAGES}
SELECT dst AS target, count(DISTINCT src) AS referrers, count(*) AS mentions, min(src) AS first_referrer
FROM raw_links WHERE src IN (FROM nodes) AND dst NOT IN (FROM nodes) AND dst <> '' AND NOT contains(dst, '~')
GROUP BY dst"""


def wanted_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Return the link targets missing from the crawl, with their referrer counts."""
    return link_reports.wanted_pages(*inputs.load_crawl(spark, tables))


_FOLDED = f"trim(translate({{}}, '{ascii_uppercase} ', '{ascii_lowercase}_'), '_')"
BROKEN_LINK_REPAIRS_SQL = f"""
WITH {CRAWL_PAGES}
SELECT dst AS target, min(page) AS suggestion, count(DISTINCT page) AS candidates, count(DISTINCT src) AS referrers
FROM raw_links JOIN nodes ON {_FOLDED.format("page")} = {_FOLDED.format("dst")}
WHERE src IN (FROM nodes) AND dst NOT IN (FROM nodes) GROUP BY dst"""


def broken_link_repairs(spark: SparkSession, tables: str) -> DataFrame:
    """Match missing targets to existing pages by normalising case, spaces and underscores."""
    return link_reports.broken_link_repairs(*inputs.load_crawl(spark, tables))


EXTERNAL_LINK_HOSTS_SQL = f"""
WITH authorities AS (SELECT src, regexp_extract(href, '^[hH][tT][tT][pP][sS]?://([^/?#]*)', 1) AS a FROM raw_hrefs),
hosts AS (SELECT src, regexp_replace(string_split(a, '@')[-1], ':[0-9]*$', '') AS h FROM authorities)
SELECT translate(h, '{ascii_uppercase}', '{ascii_lowercase}') AS host,
       count(*) AS links, count(DISTINCT src) AS source_pages
FROM hosts WHERE h <> '' GROUP BY host"""


def external_link_hosts(spark: SparkSession, tables: str) -> DataFrame:
    """Count links and distinct source pages per external host."""
    return link_reports.external_link_hosts(read_table(spark, tables, "raw_hrefs"))
