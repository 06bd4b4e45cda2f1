"""A quality classifier trained with positive-unlabelled (PU) learning, without any negative labels.

Unlabelled text is a mixture of positives and negatives. Given the positive class `prior`, the negative
risk is the risk on the mixture minus `prior` times the risk on the positives. This estimate is unbiased,
but overfitting can make it negative, so it is clipped at zero (Kiryo et al., 2017). The prior comes from
the top scores of a positive-vs-unlabelled classifier (best-bin estimation; Garg et al., 2021).

Training uses every unlabelled text. The texts are hash-partitioned into shards of bounded size; each task
minimises the risk on its shard, and the weights are averaged (Mann et al., 2009). Only the positives,
which every shard needs, are sampled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    xxhash64,
)

from linkloom.functions.draws import uniform_hash_sql
from linkloom.llm import arrays
from linkloom.llm.batches import limit_arrow_batches
from linkloom.llm.columns import unique_column_name, valid_text
from linkloom.llm.text_features import FEATURES, extract_feature_batches
from linkloom.plans.scratch import MaterializedFrame, store
from linkloom.plans.skew import skew_join

MAX_POSITIVES = 20_000
ROWS_PER_SHARD = 20_000
SCORE_THRESHOLD = 0.7
TRAINING_STEPS = 300
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-3
SCORE_BINS = 1000
# Features contribute only beyond this many standard deviations from the positives' mean; MIN_STDDEV floors the stddev.
NORMAL_RANGE_STDDEVS = 2.0
MIN_STDDEV = 0.005
# Ratios are noisy for texts of about this many words or fewer, so they are down-weighted.
SHORT_TEXT_WORDS = 50
PRIOR_ERROR_RATE = 0.1

Gradient = Callable[[np.ndarray], np.ndarray]
Objective = Callable[[np.ndarray, np.ndarray], Gradient]


@dataclass(frozen=True)
class QualityModel:
    """A linear model over how far each feature lies above or below the normal range of the positives."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        word_counts = np.expm1(features[:, [FEATURES.index("log_words")]])
        z_scores = (
            (features - self.mean)
            / self.deviation
            * np.sqrt(word_counts / (word_counts + SHORT_TEXT_WORDS))
        )
        excess = np.log1p(
            np.maximum(np.hstack([z_scores, -z_scores]) - NORMAL_RANGE_STDDEVS, 0)
        )
        return np.column_stack([excess, np.ones(len(features))])

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.inputs(features) @ self.weights) * (
            features[:, FEATURES.index("log_words")] > 0
        )


def fit_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    max_positives: int = MAX_POSITIVES,
    rows_per_shard: int = ROWS_PER_SHARD,
    prior: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a quality model on unlabelled `documents`, using those with an id in `trusted` as positives.

    Features come from the text only. The weights are fitted on all documents and a hash-based sample of
    at most `max_positives` positives. Unless given, the prior is estimated on all documents and positives.

    Null texts are treated as empty and long texts are not truncated. Texts are deduplicated, so a large
    duplicate group cannot bias the model; null, unknown and duplicate trusted ids have no effect. If there
    are no positives, the model gives a score of 1 to every text that contains a word.
    """

    @arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for matrix in extract_feature_batches(batches):
            yield arrays.list_array(
                matrix.ravel(), len(FEATURES) * np.arange(len(matrix) + 1)
            )

    limit_arrow_batches(documents.sparkSession)
    doc_id = col(id_column).alias("id")
    text = valid_text(text_column)
    features_df = store(
        documents.select(
            doc_id,
            xxhash64(text).alias("key"),
            extract_features(text).alias("features"),
        )
    ).frame
    labelled_df = skew_join(
        features_df,
        trusted.select(doc_id, lit(True).alias("is_trusted")).distinct(),
        "id",
        "left",
    )
    deduplicated_df = labelled_df.groupBy("key", "features").agg(
        expr("count(is_trusted) > 0 AS is_trusted")
    )
    examples = store(deduplicated_df, positives="count_if(is_trusted)")
    if not examples.totals["positives"]:
        accept_all_weights = np.append(np.zeros(2 * len(FEATURES)), np.inf)
        return QualityModel(
            np.zeros(len(FEATURES)), np.ones(len(FEATURES)), accept_all_weights, 1.0
        )

    positives = _sample_positives(examples, max_positives)
    model = QualityModel(
        positives.mean(axis=0),
        np.maximum(positives.std(axis=0), MIN_STDDEV),
        np.zeros(0),
        1.0,
    )
    shards = examples.frame.selectExpr(
        f"pmod(key, {math.ceil(examples.rows / rows_per_shard)}) AS shard", "features"
    )
    if prior is None:
        prior = _estimate_prior(
            *_compute_score_histograms(
                examples.frame,
                _fit_weights(model, positives, shards, _logistic_loss_gradient),
            )
        )
    return _fit_weights(
        replace(model, prior=prior),
        positives,
        shards,
        partial(_nnpu_risk_gradient, prior=prior),
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = SCORE_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add a `score` column in [0, 1] and a `predicted` column: 1 if the score is at least `threshold`, else 0.

    The score depends only on the full text. A null text or a text without words scores 0.
    """

    @arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(model.scores(matrix))
            for matrix in extract_feature_batches(batches)
        )

    limit_arrow_batches(documents.sparkSession)
    # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it a second time.
    scored_df = documents.withColumn(
        "score", score_texts.asNondeterministic()(valid_text(text_column))
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = SCORE_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `score_quality` classifies as positive, unchanged."""
    row_column = unique_column_name(documents, "row")
    scored_df = score_quality(
        documents.withColumn(row_column, struct("*")), model, threshold, text_column
    )
    return scored_df.filter("predicted = 1").select(f"{row_column}.*")


def _sample_positives(examples: MaterializedFrame, sample_size: int) -> np.ndarray:
    """Sample at most `sample_size` positives. Pre-filtering keeps each task from sending that many rows."""
    uniform_hash = expr(uniform_hash_sql("key"))
    fraction = (sample_size + 10 * math.sqrt(sample_size)) / examples.totals[
        "positives"
    ]
    candidates_df = examples.frame.filter(col("is_trusted") & (uniform_hash < fraction))
    return _to_feature_matrix(
        candidates_df.orderBy(uniform_hash)
        .limit(sample_size)
        .toArrow()["features"]
        .combine_chunks()
    )


def _fit_weights(
    model: QualityModel, good: np.ndarray, shards: DataFrame, objective: Objective
) -> QualityModel:
    """Minimise `objective` on each shard and return the model with the weights averaged by shard size."""
    broadcast_positives = shards.sparkSession.sparkContext.broadcast(model.inputs(good))

    def fit_shard(shard: pa.Table) -> pa.Table:
        features = _to_feature_matrix(shard["features"].combine_chunks())
        unlabelled = model.inputs(features[np.lexsort(features.T)])
        weights = _minimize_with_adam(
            objective(broadcast_positives.value, unlabelled), unlabelled.shape[1]
        )
        return pa.table(
            {
                "input": np.arange(len(weights)),
                "weight": weights,
                "size": [len(shard)] * len(weights),
            }
        )

    shard_weights_df = shards.groupBy("shard").applyInArrow(
        fit_shard, "input bigint, weight double, size bigint"
    )
    mean_weights = (
        shard_weights_df.groupBy("input")
        .agg(expr("sum(weight * size) / sum(size)"))
        .collect()
    )
    return replace(
        model, weights=np.array([weight for _, weight in sorted(mean_weights)])
    )


def _compute_score_histograms(
    examples: DataFrame, model: QualityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score histograms of the positives and of all texts, with the highest-scoring bin first."""

    @arrow_udf("int")
    def assign_score_bin(features: pa.Array) -> pa.Array:
        return pa.array(
            ((1 - model.scores(_to_feature_matrix(features))) * SCORE_BINS).astype(
                np.int32
            )
        )

    bins = examples.select(
        assign_score_bin("features").alias("bin"), "is_trusted"
    ).groupBy("bin")
    positive_counts, unlabelled_counts = np.zeros((2, SCORE_BINS + 1))
    for index, trusted_count, total_count in bins.agg(
        count_if("is_trusted"), count("*")
    ).collect():
        positive_counts[index], unlabelled_counts[index] = trusted_count, total_count
    return positive_counts, unlabelled_counts


def _estimate_prior(
    positive_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> float:
    """Return the unlabelled-to-positive tail ratio at the score that minimises its upper confidence bound."""
    positive_tail, unlabelled_tail = (
        np.cumsum(counts) / counts.sum()
        for counts in (positive_counts, unlabelled_counts)
    )
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    sample_sizes = (positive_counts.sum(), unlabelled_counts.sum())
    margin = sum(
        math.sqrt(math.log(4 / PRIOR_ERROR_RATE) / (2 * size)) for size in sample_sizes
    )
    best_bin = np.argmin((unlabelled_tail + margin) / positive_tail)
    return float(min(1.0, unlabelled_tail[best_bin] / positive_tail[best_bin]))


def _logistic_loss_gradient(good: np.ndarray, mixed: np.ndarray) -> Gradient:
    """Return the gradient of the logistic loss for classifying positive (`good`) vs unlabelled (`mixed`) rows."""
    return lambda weights: _sigmoid(mixed @ weights) @ mixed / len(mixed) - _sigmoid(
        -good @ weights
    ) @ good / len(good)


def _nnpu_risk_gradient(good: np.ndarray, mixed: np.ndarray, prior: float) -> Gradient:
    """Return the gradient of prior * R+(good) + max(0, R-(mixed) - prior * R-(good)) under the sigmoid loss."""

    def mean_score_and_grad(
        inputs: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = _sigmoid(inputs @ weights)
        return scores.mean(), scores * (1 - scores) @ inputs / len(inputs)

    def gradient(weights: np.ndarray) -> np.ndarray:
        (positive_mean, positive_grad), (unlabelled_mean, unlabelled_grad) = (
            mean_score_and_grad(good, weights),
            mean_score_and_grad(mixed, weights),
        )
        negative_risk = unlabelled_mean - prior * positive_mean
        return (negative_risk > 0) * (
            unlabelled_grad - prior * positive_grad
        ) - prior * positive_grad

    return gradient


def _minimize_with_adam(gradient: Gradient, num_weights: int) -> np.ndarray:
    """Minimise with Adam. All weights except the last (the intercept) are decayed and constrained to be non-positive."""
    weights, first_moment, second_moment = np.zeros((3, num_weights))
    for step in range(1, TRAINING_STEPS + 1):
        grad = gradient(weights) + WEIGHT_DECAY * np.append(weights[:-1], 0)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        weights -= (
            LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights[:-1] = np.minimum(weights[:-1], 0)
    return weights


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
