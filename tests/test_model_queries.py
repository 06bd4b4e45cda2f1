"""Evaluate the trained models on held-out data."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import islice

import numpy as np
import pytest

from linkloom.learning.spam import classify_spam
from linkloom.learning.topics import classify_topics
from linkloom.queries import models
from linkloom.queries.inputs import load_crawl_graph
from linkloom.sources.tables import SCHEMAS
from tests import brute_force as brute
from tests.support import (
    InputTables,
    assert_rows_equal,
    read_metrics,
    frame,
    get_latest_output_dir,
    collect_rows,
)

# Quality metrics are unreliable below this sample size.
MIN_SAMPLE_SIZE = 100


@pytest.fixture(scope="module")
def tables(request, tables) -> InputTables:
    """Replace the default tables with a dataset large enough for model evaluation."""
    is_default = request.config.getoption("--tables") == "mixed"
    return (
        InputTables(request.getfixturevalue("data_folder") / "sf0.01")
        if is_default
        else tables
    )


def get_first_md5_digit(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()[0]


def compute_auc(positives: list[float], negatives: list[float]) -> float:
    negatives = np.sort(negatives)
    return (
        np.searchsorted(negatives, positives, "left")
        + np.searchsorted(negatives, positives, "right")
    ).mean() / (2 * len(negatives))


def compute_expected_labels(tables: InputTables, column: int) -> list[tuple]:
    labels = brute.group_by_key(
        {
            (row[0], row[column])
            for row in tables.rows("page_labels")
            if row[column] is not None
        }
    )
    pages, _ = brute.crawl_graph(tables)
    return [
        (
            page,
            labels[page][0] if len(labels[page]) == 1 else None,
            get_first_md5_digit(page) < "4",
        )
        for page in pages
    ]


def load_graph_with_training_labels(spark, tables: InputTables):
    training_rows = [
        row
        for row in tables.rows("page_labels")
        if get_first_md5_digit(row[0] or "") >= "4"
    ]
    return load_crawl_graph(spark, str(tables)), frame(
        spark, training_rows, SCHEMAS["page_labels"]
    )


def test_spam_classifier_separates_held_out_pages_without_label_leakage(spark, tables):
    scored_df = models.link_spam_classifier(spark, str(tables))
    assert_rows_equal(scored_df.drop("spam_score"), compute_expected_labels(tables, 2))
    rows = collect_rows(scored_df)
    assert all(0 <= row[3] <= 1 for row in rows)
    scores = brute.group_by_key(
        (label, score) for _, label, held_out, score in rows if held_out
    )
    if len(scores[False]) >= MIN_SAMPLE_SIZE:
        auc = compute_auc(scores[True], scores[False])
        assert auc >= 0.85
        assert read_metrics(get_latest_output_dir(spark, "spam-model")) == {
            "held_out_area_under_roc": pytest.approx(auc)
        }

    train_only_df, auc = classify_spam(*load_graph_with_training_labels(spark, tables))
    assert auc is None
    assert dict(
        collect_rows(train_only_df.select("page", "spam_score"))
    ) == pytest.approx({row[0]: row[3] for row in rows})


def test_topic_classifier_predicts_held_out_pages_without_label_leakage(spark, tables):
    predictions_df = models.page_topic_classifier(spark, str(tables))
    assert_rows_equal(
        predictions_df.drop("predicted_topic"), compute_expected_labels(tables, 1)
    )
    rows = collect_rows(predictions_df)
    training_topics = {label for _, label, held_out, _ in rows if not held_out} - {None}
    assert {row[3] for row in rows} <= (training_topics or {None})
    hits = [
        label == topic
        for _, label, held_out, topic in rows
        if held_out and label is not None
    ]
    assert len(hits) < MIN_SAMPLE_SIZE or np.mean(hits) >= 0.75
    metrics = read_metrics(get_latest_output_dir(spark, "topic-model"))
    assert metrics == {
        "held_out_accuracy": pytest.approx(np.mean(hits)) if hits else None
    }

    train_only_df, accuracy = classify_topics(
        *load_graph_with_training_labels(spark, tables)
    )
    assert accuracy is None
    assert_rows_equal(
        train_only_df.select("page", "predicted_topic"),
        [(row[0], row[3]) for row in rows],
    )


def test_link_suggestions_outperform_popularity_baseline(spark, tables):
    pages, edges = brute.crawl_graph(tables)
    held_out_edges = {
        edge for edge in edges if get_first_md5_digit("~~".join(edge)) == "0"
    }
    training_edges = edges - held_out_edges
    rows = collect_rows(models.suggest_missing_links(spark, str(tables)))
    assert len({row[:2] for row in rows}) == len(rows)
    for src, dst, _, is_held_out in rows:
        assert src != dst and {src, dst} <= pages and (src, dst) not in training_edges
        assert is_held_out == ((src, dst) in held_out_edges)
    for positions in brute.group_by_key((row[0], row[2]) for row in rows).values():
        assert sorted(positions) == [1, 2, 3, 4, 5][: len(positions)]

    in_degree = Counter(dst for _, dst in training_edges)
    pages_by_popularity = sorted(pages, key=lambda page: (-in_degree[page], page))
    baseline_hits = 0
    for src in pages:
        candidates = (
            (src, dst)
            for dst in pages_by_popularity
            if dst != src and (src, dst) not in training_edges
        )
        baseline_hits += len(held_out_edges.intersection(islice(candidates, 5)))
    assert (
        len(held_out_edges) < MIN_SAMPLE_SIZE
        or sum(row[3] for row in rows) >= 1.7 * baseline_hits
    )
    recall = (
        pytest.approx(sum(row[3] for row in rows) / len(held_out_edges))
        if held_out_edges
        else None
    )
    assert read_metrics(get_latest_output_dir(spark, "link-model")) == {
        "hidden_edges_found": recall
    }


def test_degree_model_reports_least_squares_coefficients(spark, tables):
    points = collect_rows(
        models.rank_from_degree_model(spark, str(tables)).select("in_degree", "rank")
    )
    if len(points) >= MIN_SAMPLE_SIZE:
        degrees, ranks = zip(*points)
        slope, intercept = np.polyfit(np.log1p(degrees), np.log(ranks), 1)
        metrics = read_metrics(get_latest_output_dir(spark, "degree-model"))
        assert metrics == pytest.approx({"intercept": intercept, "slope": slope})


def test_embeddings_of_linked_pages_are_more_similar_than_random_pairs(spark, tables):
    _, edges = brute.crawl_graph(tables)
    rows = collect_rows(models.page_link_embeddings(spark, str(tables)))
    linked_pages = sorted({page for edge in edges for page in edge})
    assert sorted(page for page, _ in rows) == linked_pages
    vectors = {page: np.array(vector) for page, vector in rows}
    assert all(
        len(vector) == 32 and np.linalg.norm(vector) == pytest.approx(1)
        for vector in vectors.values()
    )
    if len(linked_pages) >= MIN_SAMPLE_SIZE:
        rng = random.Random(0)
        random_pairs = [rng.sample(linked_pages, 2) for _ in range(20_000)]
        edge_scores, random_scores = (
            [vectors[a] @ vectors[b] for a, b in pairs]
            for pairs in (edges, random_pairs)
        )
        assert compute_auc(edge_scores, random_scores) >= 0.85
