"""Tests for the n-gram Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import arrays, jaccard_join, queries, tiles
from linkloom.llm.jaccard_join import cluster_by_jaccard
from tests.llm.corpus import (
    find_connected_components,
    replace_words,
    make_dataframe,
    random_text,
    build_shingles,
    find_similar_pairs,
    with_extra_columns,
    write_table,
)
from tests.support import assert_rows_equal


def brute_force_jaccard_join(
    documents: list[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    """Return the expected (doc_id, n_shingles, component_id, n_links) rows by comparing all pairs."""
    ids = [doc_id for doc_id, _ in documents]
    shingle_sets = [build_shingles(text, shingle_size) for _, text in documents]
    components = find_connected_components(
        ids, find_similar_pairs(shingle_sets, threshold)
    )
    return [
        (doc_id, len(shingles), *component)
        for doc_id, shingles, component in zip(ids, shingle_sets, components)
    ]


def test_document_clusters_match_brute_force(spark, corpus, documents):
    expected = [row[:3] for row in brute_force_jaccard_join(documents, 3, "0.9")]
    assert sum(row[0] != row[2] for row in expected) > 5
    assert_rows_equal(queries.similar_texts(spark, str(corpus)), expected)


def test_near_threshold_pairs_with_shared_boilerplate(spark, large_scale_plans):
    rng = random.Random(0)
    boilerplate = random_text(1, 60)
    words = random_text(2, 140).split()
    texts = [
        replace_words(
            random_text(seed % 4 + 3, 90), *rng.sample(range(90), rng.randrange(3))
        )
        for seed in range(120)
    ]
    texts += [
        f"{boilerplate} {random_text(seed, seed % 20)}" for seed in range(100, 160)
    ]
    sliding_windows = [" ".join(words[start : start + 49]) for start in range(0, 90, 5)]
    texts += [
        *sliding_windows,
        "a b",
        "A\tB ",
        "a b c",
        "b a",
        "a a a a a",
        "a a a a a a a",
        "a\xa0b",
        None,
        "",
        " ",
    ]
    documents = list(enumerate(rng.sample(texts, len(texts))))
    df = with_extra_columns(
        make_dataframe(spark, documents),
        "id",
        "node",
        "size",
        "digest",
        "content",
        "n_links",
    )
    assert_rows_equal(
        cluster_by_jaccard(df, count_links=True, max_block_weight=2000),
        brute_force_jaccard_join(documents, 5, "0.8"),
    )


def test_large_near_duplicate_cluster_needs_few_tiles_per_document(spark, monkeypatch):
    base_text = random_text(1, 100)
    tile_counts = []
    original_multiply = jaccard_join._SelfJoin._multiply
    texts = [replace_words(base_text, 50, mark=f"copy{index}-") for index in range(600)]
    # The first two are each connected to the cluster by a single edge; the last is below the threshold.
    texts += [
        replace_words(texts[7], 10, 20),
        replace_words(texts[7], 10, 20, 30, 40),
        replace_words(base_text, 10, 60, 70, 80, mark="far"),
    ]

    def multiply_spy(self_join, df):
        tile_counts.append(df.selectExpr("sum(size(tiles))").first()[0] or 0)
        return original_multiply(self_join, df)

    monkeypatch.setattr(jaccard_join._SelfJoin, "_multiply", multiply_spy)
    result = cluster_by_jaccard(
        make_dataframe(spark, enumerate(texts)), max_block_weight=3000
    )
    assert_rows_equal(
        result, [(doc_id, 96, 0 if doc_id < 602 else doc_id) for doc_id in range(603)]
    )
    assert sum(tile_counts) < 6 * len(texts)


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.sets(st.integers(0, 30)), min_size=1, max_size=25))
def test_sparse_product_matches_intersection_sizes(sets):
    items = np.array([item for item_set in sets for item in item_set], np.int64)
    row_indices = np.arange(len(sets))
    chunks = tiles.compute_overlap_counts(
        items,
        arrays.lengths_to_offsets([len(item_set) for item_set in sets]),
        row_indices,
        row_indices[::2],
    )
    assert np.vstack([counts for _, counts in chunks]).tolist() == [
        [len(a & b) for b in sets[::2]] for a in sets
    ]


def test_empty_input_and_invalid_threshold(spark, tmp_path):
    assert (
        queries.similar_texts(spark, write_table(tmp_path, "documents", [])).collect()
        == []
    )
    with pytest.raises(ValueError, match="threshold"):
        cluster_by_jaccard(make_dataframe(spark, []), threshold=0)
