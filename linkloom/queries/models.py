"""Queries that train models on the crawl graph. Model metrics are logged and written as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.learning import embeddings
from linkloom.learning.degree_model import fit_rank_from_degree
from linkloom.learning.spam import classify_spam
from linkloom.learning.suggestions import evaluate_suggestions
from linkloom.learning.topics import classify_topics
from linkloom.plans.scratch import new_scratch_path
from linkloom.queries.common_sql import CRAWL_GRAPH, DEGREES, pagerank_cte
from linkloom.queries.inputs import load_crawl_graph
from linkloom.sources.folders import publish_table, report_figures
from linkloom.sources.tables import read_table


def link_spam_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Train a spam classifier on the labelled pages and score every page."""
    scores, auc = classify_spam(
        load_crawl_graph(spark, tables), read_table(spark, tables, "page_labels")
    )
    report_figures(
        spark, new_scratch_path(spark, "spam-model"), held_out_area_under_roc=auc
    )
    return scores


def page_topic_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Predict a topic for every page by propagating topics from the labelled pages."""
    predictions, accuracy = classify_topics(
        load_crawl_graph(spark, tables), read_table(spark, tables, "page_labels")
    )
    report_figures(
        spark, new_scratch_path(spark, "topic-model"), held_out_accuracy=accuracy
    )
    return predictions


def suggest_missing_links(spark: SparkSession, tables: str) -> DataFrame:
    """Predict up to five missing links per page and evaluate them against held-out edges."""
    suggestions, recall = evaluate_suggestions(load_crawl_graph(spark, tables))
    report_figures(
        spark, new_scratch_path(spark, "link-model"), hidden_edges_found=recall
    )
    return suggestions


RANK_FROM_DEGREE_MODEL_SQL = f"""
WITH RECURSIVE {CRAWL_GRAPH}, {DEGREES}, {pagerank_cte()},
points AS (
    SELECT page, in_degree, rank, ln(1 + in_degree) AS x, ln(rank) AS y
    FROM walk JOIN degrees USING (page) WHERE step = 10),
fit AS (SELECT if(min(x) < max(x), regr_slope(y, x), 0) AS slope, avg(x) AS mean_x, avg(y) AS mean_y FROM points)
SELECT page, in_degree, rank, exp(mean_y + slope * (x - mean_x)) AS expected_rank, rank / expected_rank AS ratio
FROM points, fit"""


def rank_from_degree_model(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each page's rank with the rank predicted from its in-degree."""
    predictions, intercept, slope = fit_rank_from_degree(
        load_crawl_graph(spark, tables)
    )
    report_figures(
        spark, new_scratch_path(spark, "degree-model"), intercept=intercept, slope=slope
    )
    return predictions


def page_link_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Write an embedding for every linked page. Pages with similar neighbourhoods get similar vectors."""
    return publish_table(
        embeddings.compute_link_embeddings(load_crawl_graph(spark, tables)),
        new_scratch_path(spark, "embeddings"),
    )
