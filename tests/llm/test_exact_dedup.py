"""Tests for exact deduplication with two Bloom filter passes."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from linkloom.llm import queries
from linkloom.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    build_duplicate_filter,
    with_text_digest,
)
from tests.llm.corpus import (
    assert_extra_columns,
    assert_matches_sql,
    make_dataframe,
    has_no_python_udfs,
    with_extra_columns,
    write_table,
)
from tests.support import assert_rows_equal

ROWS = [
    (1, None),
    (2, ""),
    (3, "Aé"),
    (4, "aé"),
    (4, "aé"),
    (5, "aÉ"),
    (6, "aé "),
    (None, "AÉ"),
    (None, "alone"),
]


def test_exact_duplicates_match_sql(spark, corpus):
    result = queries.exact_duplicates(spark, str(corpus))
    assert has_no_python_udfs(result)
    assert_matches_sql(result, queries.EXACT_COPIES_SQL, corpus)


@pytest.mark.parametrize("counting_words", [1, 2**40])
def test_marks_edge_case_rows_regardless_of_bloom_filter_size(
    spark, large_scale_plans, counting_words
):
    extra_columns = ("word", "bits", "row", "group", "a.b")
    hashed_df = with_text_digest(
        with_extra_columns(
            make_dataframe(spark, ROWS),
            *extra_columns,
            "kept",
            "keep_id",
            "text_sha256",
        )
    )
    marked_df = mark_exact_duplicates(hashed_df, counting_words=counting_words)
    expected_duplicates = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 4, 3, False),
        (4, 4, 3, True),
        (4, 4, 3, True),
    ]
    expected_others = [
        (5, 5, 2, True),
        (None, 5, 2, False),
        (6, 6, 1, True),
        (None, None, 1, True),
    ]
    assert_rows_equal(
        marked_df.select("doc_id", "keep_id", "group_size", "kept"),
        expected_duplicates + expected_others,
    )
    assert_extra_columns(marked_df, *extra_columns)


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    result = drop_exact_duplicates(
        with_extra_columns(make_dataframe(spark, ROWS), "row", "id")
    )
    assert_rows_equal(
        result,
        [
            (*row, "row", "id")
            for row in [(2, ""), (4, "aé"), (5, "aÉ"), (6, "aé "), (None, "alone")]
        ],
    )


def test_false_positive_rate_stays_low_with_hot_key(spark):
    text_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id < 3000 THEN string(-1 - id DIV 3) ELSE string(id) END AS text"
    hashed_df = with_text_digest(
        spark.range(30_000).selectExpr(
            "id % 3 = 0 OR id < 3000 AS is_repeated", text_expr
        )
    )
    candidates_df = hashed_df.filter(
        build_duplicate_filter(hashed_df).might_contain(col("text_sha256"))
    )
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(is_repeated)", "count_if(NOT is_repeated)"
    ).first()
    assert true_positives == 12_000 and false_positives < 0.01 * 18_000


def test_empty_input(spark, tmp_path):
    assert (
        queries.exact_duplicates(spark, write_table(tmp_path, "documents", [])).count()
        == 0
    )
