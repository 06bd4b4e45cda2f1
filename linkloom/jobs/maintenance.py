"""Incrementally update tables built from a dump by applying the page change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5

from linkloom.jobs.stages import publish_graph
from linkloom.operators.cleaning import build_adjacency, build_graph_from_targets
from linkloom.operators.extraction import extract_page_targets
from linkloom.operators.updates import (
    filter_valid_updates,
    current_records,
    latest_updates,
)
from linkloom.plans.scratch import store, temporary_tables
from linkloom.plans.skew import skew_join
from linkloom.sources.upserts import UpsertTable

VERSION_SCHEMA = (
    "page string, update_id bigint, changed_at timestamp, is_deleted boolean"
)
INITIAL_BATCH_ID = 0


class PageTable:
    """Upsert table of each page's current markup. Tolerates out-of-order and duplicate updates."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(
            spark,
            folder,
            f"{VERSION_SCHEMA}, html string, html_md5 string",
            current_records,
        )

    def load_dump(self, records: DataFrame) -> None:
        """Initialize the table with deduplicated dump records. Markup is shuffled only for duplicate records."""
        hashed_df = records.select("page", "html", md5("html").alias("html_md5"))
        keys = ["page", "html_md5"]
        duplicate_keys = store(
            hashed_df.groupBy(*keys).count().filter("count > 1").drop("count")
        )
        deduped_df = skew_join(
            hashed_df, duplicate_keys, keys, "left_semi"
        ).dropDuplicates(keys)
        self._table.upsert(
            skew_join(hashed_df, duplicate_keys, keys, "left_anti").unionByName(
                deduped_df
            ),
            INITIAL_BATCH_ID,
        )

    def merge_updates(self, feed: DataFrame) -> None:
        """Merge a change feed batch: a put replaces all of a page's records, and a delete removes them."""
        updates = (
            latest_updates(filter_valid_updates(feed))
            .drop("received_at")
            .fillna({"html": ""})
        )
        self._table.upsert(updates.withColumn("html_md5", md5("html")))

    def read(self) -> DataFrame:
        """Read the distinct active records: `page`, `html`, `html_md5` and, for puts, `update_id`."""
        return _read_active_rows(self._table).select(
            "page", "html", "html_md5", "update_id"
        )


class TargetTable:
    """Upsert table of each page's link targets, including missing ones, for incremental graph updates.

    Only changed pages are parsed. Links to deleted or new pages are resolved when the graph is written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(
            spark, folder, f"{VERSION_SCHEMA}, targets array<string>", current_records
        )

    def load_dump(self, records: DataFrame) -> None:
        """Initialize the table from dump records. Their markup is not needed after this load."""
        self._table.upsert(
            extract_page_targets(records.select("page", "html")).drop("well_formed"),
            INITIAL_BATCH_ID,
        )

    def merge_updates(self, feed: DataFrame) -> None:
        """Merge a change feed batch."""
        updates = extract_page_targets(filter_valid_updates(feed).drop("received_at"))
        self._table.upsert(latest_updates(updates.drop("well_formed")))

    def write_graph(self, output: str) -> DataFrame:
        """Write the link graph of the current pages as adjacency lists. Returns (page, links)."""
        with temporary_tables(self._table.spark):
            records = store(
                _read_active_rows(self._table).select("page", "targets")
            ).frame
            return publish_graph(
                build_adjacency(build_graph_from_targets(records)), output
            )


def _read_active_rows(table: UpsertTable) -> DataFrame:
    return table.read().filter("is_deleted IS NOT TRUE")
