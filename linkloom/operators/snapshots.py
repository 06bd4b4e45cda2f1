"""Operators on a single snapshot.

Each takes either snapshot rows of (page, links, rank), possibly several per page, or a `Graph` whose
pages have a `rank`. Adjacency lists are only built when they are needed for output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit

from linkloom.graph import Graph
from linkloom.operators.cleaning import with_out_degrees
from linkloom.operators.pagerank import TELEPORT_PROBABILITY
from linkloom.plans.ordering import running_sum, sort_with_monotonic_ids
from linkloom.plans.scratch import checkpoint, store
from linkloom.plans.skew import skew_join, top_k_per_group

DEFAULT_TOP_K = 100


def init_ranks(adjacency: DataFrame) -> DataFrame:
    """Initialise the `rank` of each of the N pages to 1/N."""
    pages = store(adjacency)
    return pages.frame.withColumn("rank", lit(1 / max(pages.rows, 1)))


def pagerank_step(
    snapshot_rows: DataFrame, teleport: float = TELEPORT_PROBABILITY
) -> DataFrame:
    """Run one PageRank iteration. For many iterations, `pagerank.rank_walk` avoids reshuffling the links."""
    exploded = snapshot_rows.selectExpr(
        "page AS src", "rank", "explode_outer(links) AS dst"
    )
    links = store(exploded.groupBy("src", "dst").agg(F.max("rank").alias("rank"))).frame
    page_stats = links.groupBy("src").agg(
        F.max("rank").alias("rank"), count("dst").alias("out_degree")
    )
    pages = checkpoint(
        page_stats, dangling_mass="nvl(sum(if(out_degree = 0, rank, 0D)), 0D)"
    )
    ranked_links = skew_join(links.select("src", "dst").dropna(), pages, "src")
    contributions = ranked_links.selectExpr("dst", "rank / out_degree AS contribution")

    damping = 1.0 - teleport
    base_rank = (teleport + damping * pages.totals["dangling_mass"]) / max(
        pages.rows, 1
    )
    rank = (base_rank + damping * expr("nvl(inflow, 0D)")).alias("rank")
    adjacency = links.groupBy(expr("src AS page")).agg(
        expr("sort_array(collect_list(dst)) AS links")
    )
    return adjacency.join(sum_contributions(contributions), "page", "left").select(
        "page", "links", rank
    )


def rank_contributions(snapshot: Graph, links: DataFrame | None = None) -> DataFrame:
    """Compute the `contribution` (rank / out-degree) of each link in the snapshot, or in `links` if given."""
    source_pages = with_out_degrees(snapshot).filter("NOT is_dangling")
    contributions = source_pages.selectExpr(
        "page AS src", "rank / out_degree AS contribution"
    )
    return skew_join(snapshot.links if links is None else links, contributions, "src")


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """Sum the contributions into an `inflow` per link target (`page`)."""
    return contributions.groupBy(expr("dst AS page")).agg(
        F.sum("contribution").alias("inflow")
    )


def contribution_shares(snapshot: Graph) -> DataFrame:
    """Return each link's `contribution`, its target's `inflow`, and their ratio as `share`."""
    contributions = store(rank_contributions(snapshot)).frame
    inflows = sum_contributions(contributions).withColumnRenamed("page", "dst")
    joined = skew_join(contributions, inflows, "dst")
    return joined.selectExpr(
        "src",
        "dst",
        "contribution",
        "inflow",
        "try_divide(contribution, inflow) AS share",
    )


def dangling_mass(snapshot_rows: DataFrame) -> DataFrame:
    """Compute one row of `num_pages`, `dangling_pages`, `total_rank` and `dangling_mass` in a single scan."""
    pages = snapshot_rows.groupBy("page").agg(
        F.max("rank").alias("rank"), expr("max(size(links)) = 0 AS is_dangling")
    )
    return pages.selectExpr(
        "count(*) AS num_pages",
        "count_if(is_dangling) AS dangling_pages",
        "nvl(sum(rank), 0D) AS total_rank",
        "nvl(sum(rank) FILTER (WHERE is_dangling), 0D) AS dangling_mass",
    )


def top_pages(ranks: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` pages by rank, with ties broken by name. Each task keeps only its local top `k`."""
    return ranks.select("page", "rank").orderBy(desc("rank"), "page").limit(k)


def with_report_positions(top_k: DataFrame) -> DataFrame:
    """Add a 1-based `position` to a small top-k result."""
    return top_k.selectExpr(
        "bigint(row_number() OVER (ORDER BY rank DESC, page)) AS position",
        "page",
        "rank",
    )


def rank_positions(ranks: DataFrame) -> DataFrame:
    """Return each page's `position` (equal for ties) and the cumulative share of pages and rank up to it."""
    ranks = store(ranks.select("page", "rank"), total="sum(rank)")
    rank_counts = sort_with_monotonic_ids(
        ranks.frame.groupBy("rank").agg(count("*").alias("tied")), [desc("rank")]
    ).frame
    cumulative = rank_counts.withColumns(
        {
            "pages": running_sum(rank_counts, "tied"),
            "mass": running_sum(rank_counts, "rank * tied"),
        }
    )
    positions = cumulative.selectExpr(
        "rank",
        "pages - tied + 1 AS position",
        f"pages / {ranks.rows} AS page_share",
        f"try_divide(mass, {ranks.totals['total'] or 0.0!r}D) AS rank_share",
    )
    return skew_join(ranks.frame, positions, "rank").select(
        "page", "rank", "position", "page_share", "rank_share"
    )


def top_rank_sources(
    snapshot: Graph, num_pages: int = DEFAULT_TOP_K, num_sources: int = 10
) -> DataFrame:
    """For each top page, return the in-links that contribute the most rank and its total `in_links`."""
    top_targets = checkpoint(
        top_pages(snapshot.pages, num_pages).selectExpr("page AS dst")
    )
    incoming = rank_contributions(
        snapshot, skew_join(snapshot.links, top_targets, "dst", "left_semi")
    )
    top_sources = top_k_per_group(
        incoming, ["dst"], [desc("contribution"), "src"], num_sources
    )
    with_counts = top_sources.join(
        incoming.groupBy("dst").agg(count("*").alias("in_links")), "dst"
    )
    return with_counts.selectExpr(
        "dst AS page", "position", "src AS source", "contribution", "in_links"
    )
