"""Queries that rank the crawl's pages with PageRank and related algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import convergence, pagerank, rank_variants, redirects, topics
from linkloom.operators.cleaning import index_crawl
from linkloom.queries.common_sql import (
    CRAWL_GRAPH,
    CRAWL_PAGES,
    REDIRECTS,
    pagerank_cte,
)
from linkloom.queries.inputs import load_crawl, load_crawl_graph
from linkloom.sources.tables import read_table

CONVERGENCE_TRACE_SQL = f"""
WITH RECURSIVE {CRAWL_GRAPH}, {pagerank_cte()}
SELECT step, sum(abs(change)) AS total_change, max(abs(change)) AS max_change,
       sum(if(out_degree = 0, rank, 0)) AS dangling_mass, sum(rank) AS total_rank
FROM walk WHERE step > 0 GROUP BY step"""


def convergence_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Return convergence metrics for each of the ten PageRank iterations."""
    return convergence.convergence_trace(load_crawl_graph(spark, tables))


PAGERANK_UNTIL_CONVERGED_SQL = f"""
WITH RECURSIVE {CRAWL_GRAPH}, {pagerank_cte(goes_on="sum(abs(change)) OVER () >= 0.0001")}
SELECT page, rank, step AS steps_run FROM walk QUALIFY step = max(step) OVER ()"""


def pagerank_until_converged(spark: SparkSession, tables: str) -> DataFrame:
    """Run PageRank to convergence and return the ranks with the iteration count."""
    return pagerank.pagerank_until_converged(load_crawl_graph(spark, tables))


_PER_TELEPORT = """
    SELECT p, page, p / 100, 1 / count(*) OVER (PARTITION BY p) AS jump, jump
    FROM nodes, unnest([5, 15, 30, 50]) AS t(p)"""
PAGERANK_TELEPORT_SWEEP_SQL = f"""
WITH RECURSIVE {CRAWL_GRAPH}, {pagerank_cte(surfers=_PER_TELEPORT)}
SELECT surfer AS teleport_percent, page, rank, rank / max(rank) FILTER (surfer = 15) OVER (PARTITION BY page) AS ratio
FROM walk WHERE step = 10"""


def pagerank_teleport_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compute PageRank at four teleport probabilities and compare each with the 15% baseline."""
    return rank_variants.teleport_sweep(load_crawl_graph(spark, tables))


WEIGHTED_PAGERANK_SQL = f"""
WITH RECURSIVE {CRAWL_GRAPH}, {pagerank_cte(edges="sightings")}
SELECT page, out_degree AS out_weight, rank FROM walk WHERE step = 10"""


def weighted_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """Compute PageRank with each edge weighted by its number of occurrences."""
    return pagerank.pagerank(
        index_crawl(*load_crawl(spark, tables), weighted=True), weight="weight"
    ).drop("id")


_PER_TOPIC = """
    SELECT topic, page, 0.15, list_contains(homes, page)::INT / len(homes) AS jump, jump
    FROM nodes, (SELECT topic, list(DISTINCT page) AS homes FROM trusted_pages SEMI JOIN nodes USING (page)
                 WHERE topic IS NOT NULL GROUP BY topic)"""
TOPIC_PAGERANK_SQL = f"""
WITH RECURSIVE {CRAWL_GRAPH}, {pagerank_cte(surfers=_PER_TOPIC)}
SELECT surfer AS topic, page, rank FROM walk WHERE step = 10 AND rank > 0"""


def topic_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """Compute personalised PageRank per topic, seeded with that topic's trusted pages."""
    return rank_variants.topic_pagerank(
        load_crawl_graph(spark, tables), read_table(spark, tables, "trusted_pages")
    )


_FROM_TRUSTED = """
    SELECT 0, page, 0.15, is_trusted / greatest(sum(is_trusted) OVER (), 1) AS jump, jump
    FROM (SELECT page, (EXISTS (FROM trusted_pages t WHERE t.page = nodes.page))::INT AS is_trusted FROM nodes)"""
TRUST_RANK_SQL = f"""
WITH RECURSIVE {CRAWL_GRAPH}, {pagerank_cte()}, {pagerank_cte("trusting", surfers=_FROM_TRUSTED)}
SELECT page, walk.rank, trusting.rank AS trust, trusting.rank / walk.rank AS trust_ratio
FROM walk JOIN trusting USING (step, page) WHERE step = 10"""


def trust_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each page's PageRank with its TrustRank to detect link farms."""
    return rank_variants.trust_rank(
        load_crawl_graph(spark, tables), read_table(spark, tables, "trusted_pages")
    )


HUBS_AND_AUTHORITIES_SQL = f"""
WITH RECURSIVE {CRAWL_GRAPH},
moves AS (SELECT 0 AS parity, src, dst FROM edges UNION ALL SELECT 1, dst, src FROM edges),
scores AS (
    SELECT 0 AS half, page, 1::DOUBLE AS score FROM nodes
    UNION ALL
    SELECT half + 1, dst, sum(score) / sum(sum(score)) OVER ()
    FROM scores JOIN moves ON src = page AND parity = half % 2 WHERE half < 20 GROUP BY half, dst)
SELECT page, sum(if(half = 20, score, 0)) AS hub, sum(if(half = 19, score, 0)) AS authority FROM scores GROUP BY page"""


def hubs_and_authorities(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each page's HITS hub and authority scores."""
    return rank_variants.hubs_and_authorities(load_crawl_graph(spark, tables))


MISSING_TARGET_EFFECT_SQL = f"""
WITH RECURSIVE {CRAWL_GRAPH},
open_edges AS (
    SELECT DISTINCT src, dst FROM raw_links
    WHERE src IN (FROM nodes) AND src <> dst AND dst <> '' AND NOT contains(dst, '~')),
open_nodes AS (FROM nodes UNION SELECT dst FROM open_edges),
{pagerank_cte("c")}, {pagerank_cte("o", "open_nodes", "open_edges")}
SELECT page, c.rank AS closed_rank, o.rank / sum(o.rank) OVER () AS open_rank, open_rank / closed_rank AS ratio
FROM c JOIN o USING (step, page) WHERE step = 10"""


def missing_target_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each page's rank with missing link targets dropped versus kept."""
    return rank_variants.missing_target_effect(*load_crawl(spark, tables))


PAGERANK_THROUGH_REDIRECTS_SQL = f"""
WITH RECURSIVE {CRAWL_PAGES}, {REDIRECTS},
articles AS (FROM nodes ANTI JOIN redirects USING (page)),
followed AS (SELECT src, coalesce(target, l.dst) AS dst FROM raw_links l LEFT JOIN chain_ends ON page = l.dst),
edges AS (SELECT DISTINCT * FROM followed WHERE src <> dst AND src IN (FROM articles) AND dst IN (FROM articles)),
{pagerank_cte(nodes="articles")}
SELECT page, out_degree, rank FROM walk WHERE step = 10"""


def pagerank_through_redirects(spark: SparkSession, tables: str) -> DataFrame:
    """Compute PageRank over the articles after resolving redirects to their final targets."""
    ranks = pagerank.pagerank(redirects.article_graph(*load_crawl(spark, tables)))
    return ranks.selectExpr("page", "out_weight AS out_degree", "rank")


TOP_PAGES_PER_TOPIC_SQL = f"""
WITH RECURSIVE {CRAWL_GRAPH}, {pagerank_cte()}
SELECT topic, page, rank, rank / sum(rank) OVER (PARTITION BY topic) AS topic_share
FROM walk JOIN (SELECT DISTINCT topic, page FROM page_labels WHERE topic IS NOT NULL) USING (page) WHERE step = 10
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY rank DESC, page) <= 100"""


def top_pages_per_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 100 highest-ranked pages for each editorial topic."""
    ranks = pagerank.pagerank(load_crawl_graph(spark, tables))
    return topics.top_pages_per_topic(ranks, read_table(spark, tables, "page_labels"))


TOPIC_RANK_FLOW_SQL = f"""
WITH RECURSIVE {CRAWL_GRAPH}, {pagerank_cte()},
agreed AS (SELECT page, min(topic) AS only_topic FROM page_labels GROUP BY page HAVING count(DISTINCT topic) = 1)
SELECT coalesce(s.only_topic, '') AS src_topic, coalesce(d.only_topic, '') AS dst_topic,
       count(*) AS edges, sum(rank / out_degree) AS flow
FROM edges JOIN walk ON walk.page = src AND step = 10
LEFT JOIN agreed s ON s.page = src LEFT JOIN agreed d ON d.page = dst GROUP BY ALL"""


def topic_rank_flow(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate edge counts and rank flow by source and destination topic."""
    return topics.topic_rank_flow(
        load_crawl_graph(spark, tables), read_table(spark, tables, "page_labels")
    )
