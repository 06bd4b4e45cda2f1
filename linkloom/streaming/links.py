"""Streaming jobs over dump lines and crawled links."""

from __future__ import annotations

import uuid
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_distinct,
    desc,
    expr,
    isnotnull,
    lit,
    unix_date,
)

from linkloom.functions.names import is_page_name
from linkloom.functions.times import utc_day
from linkloom.graph import Graph, IndexedGraph, index_links, index_pages
from linkloom.operators.cleaning import (
    build_adjacency,
    distinct_links,
    distinct_pages,
    drop_self_links,
    explode_target_links,
)
from linkloom.operators.extraction import extract_page_targets
from linkloom.operators.pagerank import pagerank
from linkloom.operators.records import extract_page_records
from linkloom.operators.snapshots import DEFAULT_TOP_K, top_pages
from linkloom.plans.scratch import store
from linkloom.plans.skew import (
    skew_join,
    join_endpoints_distinct,
    ensure_min_partitions,
    top_k_per_group,
)
from linkloom.sources.folders import is_write_complete, list_subfolders, write_once
from linkloom.sources.text import read_top_pages, write_top_pages
from linkloom.sources.upserts import COMPACTION_THRESHOLD, DailySetTable, UpsertTable
from linkloom.streaming.job import StreamJob


class IncrementalLinkGraph(StreamJob):
    """Build the link graph incrementally from a stream of dump lines.

    Each line is parsed once. A link becomes an edge immediately if its target page has a record;
    otherwise it is buffered in a pending table until that record arrives. Each micro-batch scans the
    stored page names and pending links, but never the edges.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        compact_every: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, folder)
        link_schema = "src string, dst string"
        self._pages = UpsertTable(
            spark, f"{folder}/pages", "page string", None, compact_every
        )
        self._edges = UpsertTable(
            spark, f"{folder}/edges", link_schema, distinct_links, compact_every
        )
        self._waiting = UpsertTable(
            spark, f"{folder}/waiting", link_schema, self._still_waiting, compact_every
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records = store(
            extract_page_targets(
                extract_page_records(ensure_min_partitions(batch_df.select("line")))
            )
        ).frame
        links = explode_target_links(records)
        page_refs = records.selectExpr("page", "true AS has_record").union(
            links.selectExpr("dst", "false")
        )
        distinct_refs = store(page_refs.distinct())
        existing_pages = skew_join(
            self._pages.scan(before=batch_id),
            distinct_refs.select("page"),
            "page",
            "left_semi",
        )
        page_flags = distinct_refs.frame.filter("has_record").union(
            existing_pages.selectExpr("page", "false")
        )
        known_pages = store(
            page_flags.groupBy(expr("page AS dst")).agg(
                bool_and("has_record").alias("is_new")
            )
        )

        joined_links = store(
            skew_join(links, known_pages, "dst", "left").distinct()
        ).frame
        resolved_links = skew_join(
            self._waiting.scan(before=batch_id), known_pages, "dst"
        ).filter("is_new")
        self._edges.upsert(
            joined_links.filter("is_new IS NOT NULL")
            .unionByName(resolved_links)
            .select("src", "dst"),
            batch_id,
        )
        self._pages.upsert(
            known_pages.frame.filter("is_new").selectExpr("dst AS page"), batch_id
        )
        self._waiting.upsert(
            joined_links.filter("is_new IS NULL").select("src", "dst"), batch_id
        )

    def read(self) -> DataFrame:
        """Return each `page` with its sorted `links`, built directly from the stored pages and edges."""
        return build_adjacency(Graph(self._pages.scan(), self._edges.scan()))

    def _still_waiting(self, links: DataFrame) -> DataFrame:
        return distinct_links(
            skew_join(
                links, self._pages.scan().selectExpr("page AS dst"), "dst", "left_anti"
            )
        )


class LinkRegistry(StreamJob):
    """Track the `sightings` count, `first_seen` and `last_seen` of each edge between pages in `page_list`."""

    SCHEMA = "src string, dst string, sightings bigint, first_seen timestamp, last_seen timestamp"
    TOTALS = MappingProxyType(
        {"sightings": "sum", "first_seen": "min", "last_seen": "max"}
    )

    def __init__(self, spark: SparkSession, folder: str, page_list: DataFrame):
        super().__init__(spark, folder)
        self._pages = store(distinct_pages(page_list))
        self._edges = UpsertTable(spark, f"{folder}/edges", self.SCHEMA, self._merge)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        links = drop_self_links(batch_df)
        link_events = links.selectExpr(
            "src",
            "dst",
            "1L AS sightings",
            "seen_at AS first_seen",
            "seen_at AS last_seen",
        )
        self._edges.upsert(
            join_endpoints_distinct(
                link_events, self._pages, "page", ["src", "dst"], **self.TOTALS
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._edges.read()

    def _merge(self, edges: DataFrame) -> DataFrame:
        aggregates = (
            expr(f"{agg_func}({col_name}) AS {col_name}")
            for col_name, agg_func in self.TOTALS.items()
        )
        return edges.groupBy("src", "dst").agg(*aggregates)


class TrendingTargets(StreamJob):
    """Track the top `k` targets by distinct `referrers` for each UTC day.

    Late data is never dropped, so link events are kept in a day-partitioned table instead of Spark's
    state store, and each micro-batch touches only its own days. Counts never decrease, so a day's top
    `k` can always be computed from its previous top `k` and the counts that the batch updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = 10,
        compact_every: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self._k = k
        self._sightings = DailySetTable(
            spark, f"{folder}/sightings", "target string, src string", compact_every
        )
        schema = "seen_day date, target string, referrers bigint"
        self._lists = UpsertTable(
            spark, f"{folder}/daily_lists", schema, self._merge, compact_every
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        links = drop_self_links(stream).filter(
            is_page_name("src") & is_page_name("dst") & isnotnull("seen_at")
        )
        return links.select(
            unix_date(utc_day("seen_at")).alias("day"), expr("dst AS target"), "src"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = store(batch_df.distinct(), days="collect_set(day)")
        keys = ["day", "target"]
        same_day_events = self._sightings.scan(
            new_events.totals["days"], before=batch_id
        )
        prior_events = skew_join(
            same_day_events,
            new_events.frame.select(*keys).distinct(),
            keys,
            "left_semi",
        )
        counts = (
            new_events.frame.unionByName(prior_events)
            .groupBy(*keys)
            .agg(count_distinct("src").alias("referrers"))
        )
        self._lists.upsert(
            self._best(
                counts.selectExpr("date_from_unix_date(day) seen_day", "* EXCEPT (day)")
            ),
            batch_id,
        )
        self._sightings.add(new_events.frame, new_events.totals["days"], batch_id)

    def read(self) -> DataFrame:
        return self._lists.read().select("seen_day", "position", "target", "referrers")

    def _best(self, counts: DataFrame) -> DataFrame:
        return top_k_per_group(
            counts, ["seen_day"], [desc("referrers"), "target"], self._k
        )

    def _merge(self, counts: DataFrame) -> DataFrame:
        return self._best(
            counts.groupBy("seen_day", "target").agg(
                F.max("referrers").alias("referrers")
            )
        )


class StreamingPageRank(StreamJob):
    """Add streamed links to a stored graph and write a new top pages report after each micro-batch.

    PageRank restarts from uniform ranks for every report, so results do not depend on batch boundaries.
    """

    SCHEMA = "src string, dst string, src_id bigint, dst_id bigint, numbering string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        page_list: DataFrame,
        k: int = DEFAULT_TOP_K,
    ):
        super().__init__(spark, folder)
        self._k = k
        self._pages = index_pages(distinct_pages(page_list))
        # Page IDs are only valid for this instance, so edges also store page names and this instance's UUID.
        self._numbering = uuid.uuid4().hex
        self._edges = UpsertTable(
            spark, f"{folder}/edges", self.SCHEMA, lambda edges: edges.distinct()
        )
        self._reports = f"{folder}/reports"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        edges = join_endpoints_distinct(
            drop_self_links(batch_df),
            self._pages,
            "page",
            ["src", "dst", "src_id", "dst_id"],
        )
        self._edges.upsert(
            edges.withColumn("numbering", lit(self._numbering)), batch_id
        )
        write_once(
            self.spark,
            f"{self._reports}/{batch_id:010d}",
            partial(self._write_report, batch_id),
        )

    def read(self) -> DataFrame:
        """Return the latest complete report as (page, rank) rows."""
        report_paths = (
            f"{self._reports}/{name}"
            for name in reversed(list_subfolders(self.spark, self._reports))
        )
        latest_path = next(
            (path for path in report_paths if is_write_complete(self.spark, path)), None
        )
        if latest_path is None:
            raise FileNotFoundError(
                f"No report has been published in {self._reports} yet."
            )
        return read_top_pages(self.spark, latest_path)

    def _write_report(self, batch_id: int, folder: str) -> None:
        stored_edges = self._edges.scan(before=batch_id + 1)
        has_current_ids = col("numbering").eqNullSafe(self._numbering)
        edges = stored_edges.filter(has_current_ids).selectExpr(
            "src_id src", "dst_id dst"
        )
        stale_id_edges = stored_edges.filter(~has_current_ids)
        if not stale_id_edges.isEmpty():
            edges = edges.union(index_links(stale_id_edges, self._pages))
        graph = IndexedGraph(self._pages, store(edges.distinct()))
        write_top_pages(top_pages(pagerank(graph), self._k), folder)
