"""Streaming jobs over page updates, which may be late, duplicated or invalid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linkloom.functions.times import utc_hour
from linkloom.operators.extraction import parse_pages
from linkloom.operators.updates import (
    incremental_link_changes,
    filter_valid_updates,
    latest_updates,
    rejection_reason,
    extract_version_targets,
)
from linkloom.plans.scratch import store
from linkloom.plans.skew import deduplicate_within_batches
from linkloom.sources.tables import SCHEMAS
from linkloom.sources.upserts import UpsertTable
from linkloom.streaming.job import StreamJob

FEED_SCHEMA = SCHEMAS["page_updates"]
MAX_DELAY_HOURS = 24
IS_ON_TIME = f"abs(unix_micros(received_at) - unix_micros(changed_at)) <= {MAX_DELAY_HOURS * 3_600_000_000}"


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    return updates.dropDuplicates(["update_id"])


class PageStore(StreamJob):
    """Maintain the latest update for each page, including its HTML. Invalid rows go to `quarantine`."""

    SCHEMA = "page string, update_id bigint, changed_at timestamp, is_deleted boolean, html string"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self._pages = UpsertTable(
            spark, f"{base_dir}/pages", self.SCHEMA, latest_updates
        )
        self.quarantine = UpsertTable(
            spark,
            f"{base_dir}/quarantine",
            f"{FEED_SCHEMA}, reason string",
            _deduplicate_updates,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.upsert(
            batch_df.withColumn("reason", rejection_reason()).filter(
                "reason IS NOT NULL"
            ),
            batch_id,
        )
        self._pages.upsert(
            latest_updates(filter_valid_updates(batch_df).drop("received_at")), batch_id
        )

    def read(self) -> DataFrame:
        return self._pages.read()


class UpdateHealthMetrics(StreamJob):
    """Count on-time `puts`, `deletes`, `malformed` puts and `distinct_pages` per UTC hour of `changed_at`.

    The feed must arrive in `received_at` order. Two on-time updates are then never more than twice the
    allowed delay out of order, so the watermark evicts old state without dropping any of them.
    """

    output_mode = "update"
    FIGURES = ("puts", "deletes", "malformed", "distinct_pages")

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        schema = "hour_start timestamp, " + ", ".join(
            f"{name} bigint" for name in self.FIGURES
        )
        self._hours = UpsertTable(spark, f"{base_dir}/hours", schema, self._newest)

    def prepare(self, stream: DataFrame) -> DataFrame:
        updates = parse_pages(
            filter_valid_updates(stream).filter(IS_ON_TIME)
        ).withColumn("hour_start", utc_hour("changed_at"))
        # Emit two rows per update, keyed by update ID and by page, so one deduplication covers both.
        kind_expr = "CASE WHEN is_deleted THEN 'delete' WHEN well_formed THEN 'put' ELSE 'malformed' END"
        metric_keys = updates.selectExpr(
            "hour_start",
            f"stack(2, {kind_expr}, string(update_id), 'page', page) AS (kind, key)",
        )
        return (
            deduplicate_within_batches(metric_keys)
            .withWatermark("hour_start", f"{2 * MAX_DELAY_HOURS + 1} hours")
            .dropDuplicates()
            .groupBy("hour_start")
            .agg(
                expr("count_if(kind IN ('put', 'malformed')) AS puts"),
                expr("count_if(kind = 'delete') AS deletes"),
                expr("count_if(kind = 'malformed') AS malformed"),
                expr("count_if(kind = 'page') AS distinct_pages"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._hours.read()

    def _newest(self, hourly_metrics: DataFrame) -> DataFrame:
        """Return the latest metrics for each hour. Counts never decrease, so the maximum is the latest."""
        return hourly_metrics.groupBy("hour_start").agg(
            *(F.max(name).alias(name) for name in self.FIGURES)
        )


class LateUpdates(StreamJob):
    """Store the updates that `UpdateHealthMetrics` excludes as received too long before or after `changed_at`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self._updates = UpsertTable(
            spark, f"{base_dir}/updates", FEED_SCHEMA, _deduplicate_updates
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(rejection_reason().isNull()).filter(f"NOT {IS_ON_TIME}")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._updates.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._updates.read()


class LinkChangeLog(StreamJob):
    """Log the links that each page version adds and removes. Stale versions are ignored.

    Each page's current links are stored in a table rather than in per-key state, so a hot page that
    dominates a batch is still processed by many tasks.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self._log = UpsertTable(
            spark,
            f"{base_dir}/log",
            "update_id bigint, src string, dst string, action string",
        )
        schema = (
            "page string, update_id bigint, changed_at timestamp, targets array<string>"
        )
        self._current = UpsertTable(
            spark, f"{base_dir}/current_links", schema, latest_updates
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        versions = store(extract_version_targets(filter_valid_updates(batch_df))).frame
        self._log.upsert(
            incremental_link_changes(versions, self._current.read(before=batch_id)),
            batch_id,
        )
        self._current.upsert(latest_updates(versions.drop("received_at")), batch_id)

    def read(self) -> DataFrame:
        return self._log.read()
