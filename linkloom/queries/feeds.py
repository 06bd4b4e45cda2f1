"""Incremental queries over batches of page updates and over tables replayed as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.maintenance import PageTable, TargetTable
from linkloom.operators import updates
from linkloom.plans.scratch import new_scratch_path
from linkloom.queries import inputs
from linkloom.queries.common_sql import CRAWL_GRAPH, pagerank_cte
from linkloom.queries.dumps import FILTER_PAGE_NAMES_SQL
from linkloom.sources.folders import publish_table
from linkloom.sources.tables import read_table
from linkloom.streaming.job import StreamJob
from linkloom.streaming.links import (
    IncrementalLinkGraph,
    LinkRegistry,
    StreamingPageRank,
    TrendingTargets,
)
from linkloom.streaming.pages import (
    LateUpdates,
    LinkChangeLog,
    PageStore,
    UpdateHealthMetrics,
)
from linkloom.streaming.replay import replay, split_by_arrival

# Arrival-order expression for each recorded stream. Links are stored in arrival order, so they use the row index.
ARRIVAL = {
    "dump_lines": "line_id",
    "page_updates": "unix_micros(received_at)",
    "raw_links": "_metadata.row_index",
}

_LATEST_UPDATES = """latest AS (
    FROM page_updates
    WHERE change_kind IN ('put', 'delete') AND changed_at IS NOT NULL AND page <> '' AND NOT contains(page, '~')
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY changed_at DESC, update_id DESC) = 1)"""

MERGE_PAGE_UPDATES_SQL = f"""
WITH {_LATEST_UPDATES}
SELECT page, md5(coalesce(html, '')) AS html_md5, update_id FROM latest WHERE change_kind = 'put'
UNION SELECT page, md5(html), NULL FROM ({FILTER_PAGE_NAMES_SQL}) WHERE page NOT IN (SELECT page FROM latest)"""


def merge_page_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the change feed into the dump's page table, batch by batch, and return the result."""
    table = PageTable(spark, new_scratch_path(spark, "pages"))
    table.load_dump(inputs.load_dump_records(spark, tables))
    for batch in split_by_arrival(
        read_table(spark, tables, "page_updates"), ARRIVAL["page_updates"]
    ):
        table.merge_updates(batch)
    return table.read().drop("html")


def refresh_link_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh the dump's stored graph from the change feed without reparsing the dump."""
    work_dir = new_scratch_path(spark, "refresh")
    table = TargetTable(spark, f"{work_dir}/targets")
    table.load_dump(inputs.load_dump_records(spark, tables))
    table.write_graph(f"{work_dir}/dump_graph")
    table.merge_updates(read_table(spark, tables, "page_updates"))
    return inputs.flatten_adjacency(table.write_graph(f"{work_dir}/refreshed_graph"))


def link_history(spark: SparkSession, tables: str) -> DataFrame:
    """Write a history table of when each link in the change feed was added and removed."""
    return publish_table(
        updates.link_history(read_table(spark, tables, "page_updates")),
        new_scratch_path(spark, "history"),
    )


def stream_link_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Build the link graph incrementally from a stream of dump lines."""
    return inputs.flatten_adjacency(
        _replay_and_read(
            tables,
            "dump_lines",
            IncrementalLinkGraph(spark, new_scratch_path(spark, "graph")),
        )
    )


STREAM_PAGE_STORE_SQL = f"""
WITH {_LATEST_UPDATES}
SELECT page, update_id, changed_at, change_kind = 'delete' AS is_deleted, if(is_deleted, NULL, md5(html)) AS html_md5
FROM latest"""


def stream_page_store(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain the latest version of each page from the update stream."""
    pages = _replay_and_read(
        tables, "page_updates", PageStore(spark, new_scratch_path(spark, "page-store"))
    )
    return pages.selectExpr(
        "page", "update_id", "changed_at", "is_deleted", "md5(html) AS html_md5"
    )


def stream_update_health(spark: SparkSession, tables: str) -> DataFrame:
    """Compute hourly counts of updates, deletes and malformed markup, routing late updates to a separate sink."""
    work_dir = new_scratch_path(spark, "health")
    health_job = UpdateHealthMetrics(spark, f"{work_dir}/hourly")
    late_updates_job = LateUpdates(spark, f"{work_dir}/late")
    return _replay_and_read(tables, "page_updates", health_job, late_updates_job)


def stream_link_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the links added and removed by each page version in the update stream."""
    return _replay_and_read(
        tables,
        "page_updates",
        LinkChangeLog(spark, new_scratch_path(spark, "link-changes")),
    )


STREAM_LINK_REGISTRY_SQL = f"""
WITH {CRAWL_GRAPH}
SELECT src, dst, count(*) AS sightings, min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM sightings GROUP BY ALL"""


def stream_link_registry(spark: SparkSession, tables: str) -> DataFrame:
    """Return each edge in the link stream with its first-seen and last-seen timestamps."""
    job = LinkRegistry(
        spark,
        new_scratch_path(spark, "registry"),
        read_table(spark, tables, "crawl_pages"),
    )
    return _replay_and_read(tables, "raw_links", job)


STREAM_TRENDING_TARGETS_SQL = """
SELECT seen_day, row_number() OVER (PARTITION BY seen_day ORDER BY referrers DESC, target) AS position,
       target, referrers
FROM (SELECT make_timestamp(epoch_us(seen_at))::DATE AS seen_day, dst AS target, count(DISTINCT src) AS referrers
      FROM raw_links
      WHERE seen_at IS NOT NULL AND src <> dst AND src <> '' AND dst <> '' AND NOT contains(src || dst, '~')
      GROUP BY ALL)
QUALIFY position <= 10"""


def stream_trending_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten targets per day by distinct referrer count."""
    return _replay_and_read(
        tables, "raw_links", TrendingTargets(spark, new_scratch_path(spark, "trending"))
    )


STREAM_RANK_REFRESH_SQL = f"""
WITH RECURSIVE {CRAWL_GRAPH}, {pagerank_cte()} SELECT page, rank FROM walk WHERE step = 10 ORDER BY rank DESC, page LIMIT 100"""


def stream_rank_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh the top-pages report as links stream in, and return its final version."""
    job = StreamingPageRank(
        spark,
        new_scratch_path(spark, "live-ranking"),
        read_table(spark, tables, "crawl_pages"),
    )
    return _replay_and_read(tables, "raw_links", job)


def _replay_and_read(
    tables: str, name: str, job: StreamJob, *extra_jobs: StreamJob
) -> DataFrame:
    replay(
        read_table(job.spark, tables, name),
        ARRIVAL[name],
        new_scratch_path(job.spark, "inbox"),
        job,
        *extra_jobs,
    )
    return job.read()
