"""Propagate editor-assigned topic labels to all pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from linkloom.graph import IndexedGraph
from linkloom.learning.diffusion import diffuse
from linkloom.learning.labels import join_page_labels
from linkloom.plans.lanes import score_per_key
from linkloom.plans.scratch import store
from linkloom.plans.skew import top_k_per_group


def classify_topics(
    graph: IndexedGraph, labels: DataFrame, steps: int = 5
) -> tuple[DataFrame, float | None]:
    """Return each page's `predicted_topic` and the accuracy on held-out pages (None if there are none).

    Training labels are diffused over the graph and each page gets its highest-scoring topic. A page
    that no label reaches falls back to its own training label, then to the most frequent one.
    """
    pages = join_page_labels(graph, labels, "topic")
    seeds = pages.filter("known IS NOT NULL").selectExpr("known AS topic", "id")

    def propagate_labels(seed_bits: DataFrame, score_columns: list[str]) -> DataFrame:
        indicators = (
            f"double(nvl(getbit(seed_bits, {index}), 0)) AS {name}"
            for index, name in enumerate(score_columns)
        )
        return diffuse(
            graph,
            graph.ids.join(seed_bits, "id", "left").selectExpr("id", *indicators),
            score_columns,
            steps,
        ).frame

    # Compare scores in single precision so that ties break deterministically regardless of summation order.
    top_topics = top_k_per_group(
        score_per_key(seeds, "topic", propagate_labels),
        ["id"],
        [expr("-float(score)"), "topic"],
        1,
    )
    most_frequent_topic = (
        seeds.groupBy("topic")
        .count()
        .selectExpr("min_by(topic, struct(-count, topic))")
    )
    predicted_topic = coalesce("topic", "known", most_frequent_topic.scalar()).alias(
        "predicted_topic"
    )
    predictions = store(
        pages.join(top_topics, "id", "left").select(
            "page", "label", "held_out", predicted_topic
        ),
        accuracy="avg(if(held_out, double(predicted_topic = label), NULL))",
    )
    return predictions.frame, predictions.totals["accuracy"]
