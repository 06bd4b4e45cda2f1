"""Per-stage and end-to-end tests for the corpus pipeline. All personal data here is synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from linkloom.llm.byte_bpe import resolve_tokenizer_path
from tests import brute_force as brute
from tests.llm.corpus import (
    LONG_TEXT,
    replace_words,
    make_dataframe,
    random_text,
    read_rows,
    build_shingles,
    find_similar_pairs,
    with_extra_columns,
    write_table,
)
from tests.support import assert_rows_equal, get_latest_output_dir, collect_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EXTRA_COLUMNS = (
    "row",
    "id",
    "digest",
    "stays",
    "score",
    "predicted",
    "n_lines",
    "n_replaced",
    "a.b",
)


@pytest.fixture
def assert_stage(spark, data_folder):
    """Return a function that runs a stage on (doc_id, text) rows and checks its output.

    The input also gets null columns and extra columns whose names could collide with the stage's own.
    """

    def to_document_rows(rows: list[tuple]) -> list[tuple]:
        return [
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in rows
        ]

    def check_stage(
        stage,
        input_rows: list[tuple],
        expected: list[tuple],
        tables_dir: str = str(data_folder / "sf0.001"),
    ) -> None:
        documents_df = with_extra_columns(
            make_dataframe(spark, to_document_rows(input_rows), DOCUMENTS_SCHEMA),
            *EXTRA_COLUMNS,
        )
        result = stage(spark, documents_df, tables_dir)
        assert result.dtypes == documents_df.dtypes
        assert_rows_equal(
            result, [(*row, *EXTRA_COLUMNS) for row in to_document_rows(expected)]
        )

    return check_stage


def test_each_stage_transforms_previous_stage_output(spark, data_folder):
    tables_dir = data_folder / "sf0.01"
    sequences = collect_rows(
        corpus_pipeline.run(spark, str(tables_dir)).select("token_ids", "pieces")
    )
    stage_dfs = [
        spark.read.parquet(str(get_latest_output_dir(spark, name)))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs
    )
    assert all(df.filter("n_chars <> length(text)").isEmpty() for df in stage_dfs)
    filtered, cleaned, deduplicated, redacted = (
        dict(collect_rows(df.select("doc_id", "text"))) for df in stage_dfs
    )

    retained_by_label = brute.group_by_key(
        (quality, doc_id in filtered)
        for doc_id, quality, _ in read_rows(tables_dir, "labels")
    )
    assert (
        np.mean(retained_by_label[1]) >= 0.98 and np.mean(retained_by_label[0]) <= 0.1
    )
    doc_ids_by_line = brute.group_by_key(
        {
            (line.strip().lower(), doc_id)
            for doc_id in cleaned
            for line in cleaned[doc_id].split("\n")
        }
    )
    assert cleaned.keys() == filtered.keys() and cleaned != filtered
    assert all(
        len(doc_ids) < 5 for line, doc_ids in doc_ids_by_line.items() if len(line) >= 40
    )
    assert deduplicated.items() < cleaned.items()
    assert not find_similar_pairs(
        [build_shingles(text, 5) for text in deduplicated.values()], "0.8"
    )
    assert redacted.keys() == deduplicated.keys()
    assert any("@mail" in text for text in deduplicated.values()) and not any(
        "@mail" in text for text in redacted.values()
    )

    pieces_by_doc = brute.group_by_key(
        (
            piece["example_id"],
            (piece["start"], ids[piece["offset"] :][: piece["length"]]),
        )
        for ids, pieces in sequences
        for piece in pieces
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokens_by_doc = {
        doc_id: [token for _, ids in sorted(pieces) for token in ids]
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == redacted


def test_quality_stage_handles_edge_cases(spark, assert_stage, tmp_path):
    valid_rows = [
        (1, LONG_TEXT),
        (2, "the same row"),
        (2, "the same row"),
        (None, "no id"),
    ]
    labels = [(1, 1), (2, 1), (2, 1), (None, 1), (3, None)]
    tables_dir = write_table(tmp_path, "labels", labels, "doc_id bigint, quality int")
    assert_stage(
        corpus_pipeline.filter_quality,
        [*valid_rows, (3, None), (4, ""), (5, " ")],
        valid_rows,
        tables_dir,
    )


def test_line_deduplication_stage_handles_edge_cases(assert_stage):
    unchanged = [(9, f"own\n{LONG_TEXT}"), (10, None), (11, "")]
    shared_line_ids = (1, 2, 3, 3, None)
    input_rows = [(doc_id, f"{LONG_TEXT}\nown") for doc_id in shared_line_ids]
    assert_stage(
        corpus_pipeline.remove_shared_lines,
        input_rows + unchanged,
        [(doc_id, "own") for doc_id in shared_line_ids] + unchanged,
    )


def test_near_duplicate_stage_handles_edge_cases(assert_stage, large_scale_plans):
    text = random_text(1, 200)
    expected = [
        (1, text),
        (1, "another text"),
        (5, None),
        (6, ""),
        (7, ""),
        (None, "no id"),
        (8, LONG_TEXT),
    ]
    duplicates = [
        (1, text),
        (2, replace_words(text, 50)),
        (None, text),
        (9, f"{LONG_TEXT} more"),
    ]
    assert_stage(corpus_pipeline.remove_near_copies, expected + duplicates, expected)


def test_pii_redaction_stage_handles_edge_cases(assert_stage):
    rows = [
        (1, LONG_TEXT),
        (2, "the same row"),
        (2, "the same row"),
        (None, None),
        (3, ""),
    ]
    assert_stage(corpus_pipeline.replace_personal_data, rows, rows)


def test_packing_stage_handles_edge_cases(spark):
    documents_df = with_extra_columns(
        make_dataframe(
            spark, [(1, None), (2, ""), (3, "a b"), (3, "a b"), (None, "c")]
        ),
        *EXTRA_COLUMNS,
    )
    pieces_df = corpus_pipeline.pack_sequences(spark, documents_df, "").selectExpr(
        "inline(pieces)"
    )
    assert_rows_equal(
        pieces_df.select("example_id", "length"),
        [(1, 1), (2, 1), (3, 3), (3, 3), (None, 2)],
    )


def test_handles_empty_input(spark, tmp_path):
    write_table(tmp_path, "labels", [], "doc_id bigint, quality int")
    assert (
        corpus_pipeline.run(
            spark, write_table(tmp_path, "documents", [], DOCUMENTS_SCHEMA)
        ).collect()
        == []
    )
