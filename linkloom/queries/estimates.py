"""Approximate queries for metrics that are too expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import distances, sketches
from linkloom.operators.betweenness import estimate_betweenness
from linkloom.operators.local_rank import local_pagerank
from linkloom.plans.scratch import new_scratch_path
from linkloom.queries.inputs import load_crawl_graph, load_stored_snapshot
from linkloom.sources.folders import publish_table
from linkloom.sources.tables import read_table


def approx_referrer_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct referrers per target by merging stored daily sketches."""
    daily_sketches = sketches.daily_referrer_sketches(
        read_table(spark, tables, "raw_links")
    )
    return sketches.estimate_referrer_counts(
        publish_table(daily_sketches, new_scratch_path(spark, "referrer-sketches"))
    )


def approx_heavy_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Find the heavy hitters: targets that receive at least 0.1% of all links."""
    return sketches.find_heavy_hitters(read_table(spark, tables, "raw_links"))


def approx_rank_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the percentiles of the snapshot's ranks."""
    return sketches.rank_quantiles(load_stored_snapshot(spark, tables).pages)


def approx_local_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top pages by approximate personalised PageRank, using each trusted page as a separate seed."""
    return local_pagerank(
        load_crawl_graph(spark, tables), read_table(spark, tables, "trusted_pages")
    )


def approx_distance_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of page pairs within k hops, for k from 1 to 10."""
    return distances.distance_profile(load_crawl_graph(spark, tables))


def approx_harmonic_centrality(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the harmonic centrality of each page."""
    return distances.harmonic_centrality(load_crawl_graph(spark, tables))


def approx_betweenness(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate betweenness centrality: the fraction of shortest paths that pass through each page."""
    return estimate_betweenness(load_crawl_graph(spark, tables))
