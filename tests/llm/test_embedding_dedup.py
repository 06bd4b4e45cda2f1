"""Tests for near-duplicate embedding detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import numpy as np

from linkloom.llm import queries
from linkloom.llm.embedding_dedup import cluster_embeddings
from tests.llm.corpus import (
    find_connected_components,
    make_dataframe,
    read_rows,
    with_extra_columns,
    write_table,
)
from tests.support import assert_rows_equal, collect_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_dedup(rows: list[tuple], threshold: float = 0.98) -> list[tuple]:
    """Return the expected (vec_id, n_links, component_id, kept) rows by comparing all pairs."""
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = np.argwhere(
        np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
        & (labels[:, None] == labels)
    )
    components = find_connected_components(
        ids.tolist(), set(map(tuple, pairs.tolist()))
    )
    return [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, (component_id, n_links) in zip(ids.tolist(), components)
    ]


def test_embedding_clusters_match_brute_force(spark, data_folder):
    expected = brute_force_dedup(read_rows(data_folder / "sf0.1", "embeddings"))
    assert_rows_equal(
        queries.similar_embeddings(spark, str(data_folder / "sf0.1")), expected
    )


def test_deep_trees_find_near_threshold_pairs_with_dense_cluster(
    spark, large_scale_plans
):
    rng = np.random.default_rng(0)
    bases = np.linalg.qr(rng.standard_normal((1000, 32, 2)))[0]
    cosines = rng.choice([0.9801, 0.9799], 1000)
    neighbors = (
        bases[:, :, 0] * cosines[:, None]
        + bases[:, :, 1] * np.sqrt(1 - cosines**2)[:, None]
    )
    cluster = 1 + 0.01 * rng.standard_normal((100, 32))
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(
            np.vstack([cluster, bases[:, :, 0], neighbors]).tolist()
        )
    ]

    actual = sorted(
        collect_rows(
            cluster_embeddings(
                make_dataframe(spark, rows, VECTORS_SCHEMA), leaf_size=32
            )
        )
    )
    expected = brute_force_dedup(rows)
    assert actual[:100] == expected[:100]
    assert all(
        row[1] <= expected_row[1] and row[2] in (row[0], expected_row[2])
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual[100:]) >= 0.99 * sum(
        row[1] for row in expected[100:]
    )


def test_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        (100 + index, vector, 0) for index, vector in enumerate(invalid_vectors * 2)
    ]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 1),
        (23, [1.0, 0.0, 0.0], 0),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (3, [1.0, 0.0], 0),
        (3, [1.0, 0.0], 0),
        (2, [1e300, 0.0], 0),
        (None, [1e-300, 0.0], 0),
        (4, [4.0, 3.0], 0),
    ]
    expected_cluster = [(vec_id, 4, 2, vec_id == 2) for vec_id in (3, 3, 2, None, 4)]
    vectors_df = with_extra_columns(
        make_dataframe(spark, rows, VECTORS_SCHEMA), "id", "vector", "node", "kept"
    )
    assert_rows_equal(
        cluster_embeddings(vectors_df, threshold=0.8),
        expected_singletons + expected_cluster,
    )


def test_empty_input(spark, tmp_path):
    assert (
        queries.similar_embeddings(
            spark, write_table(tmp_path, "embeddings", [], VECTORS_SCHEMA)
        ).collect()
        == []
    )
