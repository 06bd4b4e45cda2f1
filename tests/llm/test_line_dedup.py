"""Tests for line-level deduplication across documents."""

from __future__ import annotations

from linkloom.llm import queries
from linkloom.llm.line_dedup import OPEN_RANGE_END, dedup_lines, build_keep_bitmaps
from linkloom.plans.iteration import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns,
    assert_matches_sql,
    make_dataframe,
    random_text,
    read_rows,
    with_extra_columns,
    write_table,
)
from tests.support import assert_rows_equal, collect_rows

SHARED = "é" * 39 + "x"
TOO_SHORT = "é" * 39
TOO_RARE = "r" * 40


def test_deduplicated_lines_match_sql(spark, data_folder, tmp_path):
    documents = (
        read_rows(data_folder / "sf0.01", "documents", "doc_id", "text")
        + EDGE_CASE_TEXTS
    )
    result = queries.deduplicated_lines(
        spark, write_table(tmp_path, "documents", documents)
    )
    assert result.filter("n_dropped > 0").count() > 20
    assert_matches_sql(result, queries.DEDUPLICATED_LINES_SQL, tmp_path)


def test_deduplicates_lines_across_batches_and_tasks(
    spark, large_scale_plans, tmp_path
):
    lines = [random_text(seed, 12) for seed in range(60)]
    documents = [
        (doc_id, "\n".join(lines[seed] for seed in range(1, 60) if doc_id % seed == 0))
        for doc_id in range(1, 200)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        result = queries.deduplicated_lines(
            spark, write_table(tmp_path, "documents", documents + documents[::7])
        )
        assert_matches_sql(result, queries.DEDUPLICATED_LINES_SQL, tmp_path)


def test_edge_case_rows_and_threshold_boundaries(spark):
    retained_text = f"{TOO_SHORT}\n{TOO_RARE}"
    cases = [
        (
            9,
            f"{SHARED}\n{TOO_SHORT}\n{SHARED}",
            f"{SHARED}\n{TOO_SHORT}\n{SHARED}",
            3,
            0,
        ),
        (1, f"\t{SHARED[:-1]}X \r\n{retained_text}\n", f"{retained_text}\n", 4, 1),
        *[(2, f"{retained_text}\n{SHARED}\n{SHARED}", retained_text, 4, 2)] * 2,
        (3, f"{SHARED}\n{retained_text}", retained_text, 3, 1),
        (3, SHARED, "", 1, 1),
        (None, f"{TOO_SHORT}\n{SHARED}\n{TOO_RARE}", retained_text, 3, 1),
        (4, f"\xa0{SHARED}\n{SHARED.upper()}", f"\xa0{SHARED}\n{SHARED.upper()}", 2, 0),
        (5, None, None, 1, 0),
        (6, "", "", 1, 0),
    ]
    extra_columns = ("id", "version", "keep_runs", "kept_lines", "key", "a.b")
    result = dedup_lines(
        with_extra_columns(
            make_dataframe(spark, [case[:2] for case in cases]),
            *extra_columns,
            "n_lines",
        )
    )
    assert_rows_equal(
        result.select("doc_id", "text", "n_lines", "n_dropped"),
        [(case[0], *case[2:]) for case in cases],
    )
    assert_extra_columns(result, *extra_columns)


def test_bitmaps_are_run_length_encoded_and_exclude_text(spark):
    documents = make_dataframe(
        spark,
        [(1, "\n".join(["a"] * 500 + [SHARED] * 500 + ["b"])), (2, SHARED), (3, "c")],
    )
    bitmaps = build_keep_bitmaps(documents, min_documents=2).drop("version")
    assert collect_rows(bitmaps) == [
        (1, [{"first": 0, "stop": 500}, {"first": 1000, "stop": OPEN_RANGE_END}])
    ]


def test_empty_input(spark, tmp_path):
    assert (
        queries.deduplicated_lines(
            spark, write_table(tmp_path, "documents", [])
        ).collect()
        == []
    )
