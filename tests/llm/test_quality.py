"""Tests for the quality model, evaluated on held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from linkloom.llm import queries
from linkloom.llm.quality import fit_quality_model, filter_by_quality, score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns,
    make_dataframe,
    random_text,
    read_rows,
    with_extra_columns,
    write_table,
)
from tests.support import assert_rows_equal, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_classifies_held_out_documents_using_only_positive_labels(
    spark, data_folder, tmp_path
):
    tables_dir = data_folder / "sf0.01"
    labels = dict(read_rows(tables_dir, "labels", "doc_id", "quality"))
    rows = collect_rows(queries.quality_scores(spark, str(tables_dir)))
    assert all(
        0 <= score <= 1
        and (held_out, prediction) == (is_held_out(doc_id), score >= 0.7)
        for doc_id, held_out, score, prediction in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    prediction == label
                    for doc_id, held_out, _, prediction in rows
                    if held_out and labels.get(doc_id) == label
                ]
            )
            >= 0.9
        )

    write_table(
        tmp_path, "documents", read_rows(tables_dir, "documents", "doc_id", "text")
    )
    corrupted_labels = [
        (doc_id, 1 - label if is_held_out(doc_id) else label or None)
        for doc_id, label in labels.items()
    ]
    assert_rows_equal(
        queries.quality_scores(
            spark, write_table(tmp_path, "labels", corrupted_labels, LABELS_SCHEMA)
        ),
        rows,
    )


@pytest.mark.parametrize("good_share", [0.3, 0.8])
def test_estimates_class_prior_across_shards(spark, good_share):
    num_good = int(1500 * good_share)
    # The low-quality texts are deliberately garbled.
    texts = [
        (
            random_text(doc_id, 150)
            if doc_id < num_good
            else random_text(doc_id, 150).upper().replace(" ", "$$ ")
        )
        for doc_id in range(1500)
    ]
    documents_df = make_dataframe(
        spark, [*enumerate(texts), *[(None, texts[-1])] * 700]
    )
    trusted_df = make_dataframe(
        spark,
        [(doc_id,) for doc_id in [*range(0, num_good, 2), 0, None, 10**6]],
        "doc_id bigint",
    )
    model = fit_quality_model(
        documents_df, trusted_df, max_positives=200, rows_per_shard=400
    )
    assert model.prior == pytest.approx(good_share, abs=0.05)
    retained_ids = {
        doc_id for doc_id, _ in collect_rows(filter_by_quality(documents_df, model))
    }
    assert retained_ids <= set(range(num_good)) and len(retained_ids) >= 0.98 * num_good


def test_edge_case_scores_depend_only_on_text(spark, documents):
    extra_columns = ("id", "features", "row", "is_trusted", "a.b")
    documents_df = with_extra_columns(
        make_dataframe(spark, documents), *extra_columns, "score"
    )
    model = fit_quality_model(documents_df, documents_df.filter("doc_id % 2 = 0"))
    scored_df = score_quality(documents_df, model)
    scores = dict(collect_rows(scored_df.select("text", "score")))
    assert_rows_equal(
        scored_df.select("doc_id", "score"),
        [(doc_id, scores[text]) for doc_id, text in documents],
    )
    assert [scores[text] for _, text in EDGE_CASE_TEXTS[:3]] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in scores.values())
    assert_extra_columns(
        filter_by_quality(documents_df, model), *extra_columns, "score"
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_handles_empty_labels_and_documents(spark, tmp_path, rows):
    write_table(tmp_path, "labels", [], LABELS_SCHEMA)
    scored_df = queries.quality_scores(spark, write_table(tmp_path, "documents", rows))
    assert_rows_equal(
        scored_df.select("doc_id", "score"),
        [(doc_id, float(bool(text))) for doc_id, text in rows],
    )
