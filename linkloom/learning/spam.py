"""Link spam classification based on graph structure and the labels of nearby pages."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linkloom.graph import IndexedGraph
from linkloom.learning.labels import join_page_labels
from linkloom.operators.degrees import neighbour_link_directions
from linkloom.plans.iteration import routed
from linkloom.plans.scratch import checkpoint, store

# Summed over a page's neighbours. `is_target` and `is_source` give the neighbour's role in its links with the page.
NEIGHBOUR_SUM_FEATURES = {
    "neighbours": "1",
    "in_degree": "int(is_source)",
    "out_degree": "int(is_target)",
    "spam_sources": "spam * int(is_source)",
    "spam_targets": "spam * int(is_target)",
    "clean_sources": "clean * int(is_source)",
    "clean_targets": "clean * int(is_target)",
    "spam_neighbours": "spam",
    "clean_neighbours": "clean",
}

# Computed from each neighbour's one-hop features and averaged over a page's neighbours.
TWO_HOP_MEAN_FEATURES = {
    "mean_log_degree": "ln(neighbours)",
    "mean_mutual_share": "(in_degree + out_degree) / neighbours - 1",
    "mean_spam_share": "spam_neighbours / neighbours",
    "mean_clean_share": "clean_neighbours / neighbours",
    "own_share": "1 / neighbours",
}

# A page's own label leaks into its two-hop features; `own_share` is used to subtract that contribution.
FEATURES = (
    *(f"ln(1 + {name})" for name in NEIGHBOUR_SUM_FEATURES),
    "(in_degree + out_degree - neighbours) / (neighbours + 1)",
    "spam_neighbours / (spam_neighbours + clean_neighbours + 0.5)",
    "mean_log_degree",
    "mean_mutual_share",
    "own_share",
    "mean_spam_share - spam * own_share",
    "mean_clean_share - clean * own_share",
)


def classify_spam(
    graph: IndexedGraph, labels: DataFrame
) -> tuple[DataFrame, float | None]:
    """Return each page's `spam_score` in [0, 1] and the ROC AUC on the held-out pages.

    The AUC is None unless the held-out set contains both classes. If the training set lacks either
    class, all pages get the same score.
    """
    pages = _with_features(graph, join_page_labels(graph, labels, "is_spam"))
    scored = store(
        pages.select(
            "page", "label", "held_out", _fit_score_column(pages).alias("spam_score")
        ),
        rarer_class="least(count_if(held_out AND label), count_if(held_out AND NOT label))",
    )
    if not scored.totals["rarer_class"]:
        return scored.frame, None
    held_out = scored.frame.filter("held_out AND label IS NOT NULL").selectExpr(
        "spam_score", "double(label) AS label"
    )
    return scored.frame, BinaryClassificationEvaluator(
        rawPredictionCol="spam_score"
    ).evaluate(held_out)


def _fit_score_column(pages: DataFrame) -> Column:
    """Fit a logistic regression on the training labels and return it as a column expression over `features`."""
    examples = pages.filter("known IS NOT NULL").selectExpr(
        "features", "double(known) AS label"
    )
    training = checkpoint(examples, spam="count_if(label = 1)")
    if training.totals["spam"] in (0, training.rows):
        return lit((training.totals["spam"] + 1) / (training.rows + 2))
    estimator = LogisticRegression(regParam=0.003, maxIter=25, tol=1e-4)
    model = estimator.fit(
        training.frame.withColumn("features", array_to_vector(col("features")))
    )
    # Round to six decimals so that scores are reproducible regardless of the order in which Spark sums gradients.
    terms = (
        f"{weight:.6f}D * features[{index}]"
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)})))")


def _with_features(graph: IndexedGraph, pages: DataFrame) -> DataFrame:
    pages = pages.selectExpr(
        "*", "int(known <=> true) AS spam", "int(known <=> false) AS clean"
    )
    neighbour_edges = store(
        neighbour_link_directions(graph.edges.frame)
    ).frame.selectExpr(
        "neighbour AS src",
        "id AS dst",
        "links_out AS is_target",
        "links_in AS is_source",
    )
    receiver_id = F.expr("dst AS id")
    with routed(neighbour_edges, graph.size + graph.edges.rows) as routes:
        sums = (
            F.expr(f"sum({expr}) AS {name}")
            for name, expr in NEIGHBOUR_SUM_FEATURES.items()
        )
        one_hop = checkpoint(
            routes.send(pages.select("id", "spam", "clean"))
            .groupBy(receiver_id)
            .agg(*sums)
        ).frame
        means = (
            F.expr(f"avg({expr}) AS {name}")
            for name, expr in TWO_HOP_MEAN_FEATURES.items()
        )
        neighbour_stats = one_hop.join(
            routes.send(one_hop).groupBy(receiver_id).agg(*means), "id"
        )
        features_sql = (
            "array("
            + ", ".join(f"nvl(float({feature}), 0D)" for feature in FEATURES)
            + ") AS features"
        )
        return store(
            pages.join(neighbour_stats, "id", "left").selectExpr(
                "page", "label", "held_out", "known", features_sql
            )
        ).frame
