"""Tests for the search index and ranking comparison against brute-force reference implementations."""

from __future__ import annotations

import random
import unicodedata
from itertools import combinations, groupby
from xml.dom import Node

import numpy as np
import pandas as pd
import pytest

from linkloom.operators.agreement import compare_rankings
from linkloom.operators.search import build_search_index
from linkloom.plans.inversions import count_inversions
from linkloom.queries import dumps
from tests import brute_force as brute
from tests.odd_rows import DTD
from tests.support import assert_rows_equal, frame


def extract_content_text(node: Node, in_content: bool = False) -> str:
    if node.nodeType in (Node.TEXT_NODE, Node.CDATA_SECTION_NODE):
        return node.data if in_content else ""
    return f" {''.join(extract_content_text(child, in_content or brute.is_content(node)) for child in node.childNodes)} "


def extract_words(markup: str) -> set[str]:
    if not brute.elements(markup):
        return set()
    known_entities = ("amp;", "lt;", "gt;", "quot;", "apos;", "#")
    first, *rest = markup.split("&")
    spaced_markup = first + "".join(
        f"&{segment}" if segment.startswith(known_entities) else f" &{segment}"
        for segment in rest
    )
    char_groups = groupby(
        extract_content_text(brute.elements(spaced_markup)[0]),
        lambda char: unicodedata.category(char)[0] in "LMN",
    )
    return {"".join(chars).lower() for is_word, chars in char_groups if is_word}


def compute_rank_agreement(
    old_ranks: dict[str, float], new_ranks: dict[str, float], top: int = 100
) -> tuple:
    old_ranks, new_ranks = (
        {page: float(f"{rank:.8e}") for page, rank in ranks.items()}
        for ranks in (old_ranks, new_ranks)
    )
    old_top, new_top = (
        set(sorted(ranks, key=lambda page: (-ranks[page], page))[:top])
        for ranks in (old_ranks, new_ranks)
    )
    common_pdf = pd.DataFrame(
        [
            (old_ranks[page], new_ranks[page])
            for page in old_ranks.keys() & new_ranks.keys()
        ],
        columns=["old", "new"],
    )
    if common_pdf.nunique().min() < 2:
        return len(common_pdf), len(old_top & new_top), None, None
    x, y = (
        np.sign(
            np.subtract.outer(
                common_pdf[column].to_numpy(), common_pdf[column].to_numpy()
            )
        )
        for column in common_pdf
    )
    kendall_tau = (x * y).sum() / np.sqrt((x * x).sum() * (y * y).sum())
    return (
        len(common_pdf),
        len(old_top & new_top),
        float(common_pdf.rank().corr().iloc[0, 1]),
        float(kendall_tau),
    )


def test_ranked_search_index(spark, tables):
    records = brute.dump_records(tables)
    ranks = brute.pagerank(*brute.graph_from_records(records))
    postings = {
        (word, page) for _, page, markup in records for word in extract_words(markup)
    }
    expected = [
        (word, page, ranks[page], len(pages))
        for word, pages in brute.group_by_key(postings).items()
        for page in sorted(pages, key=lambda page: (-round(ranks[page], 14), page))[:10]
    ]
    result_df = dumps.ranked_search_index(spark, str(tables))
    assert_rows_equal(result_df, expected)
    assert_rows_equal(
        spark.read.parquet(*result_df.inputFiles()).drop("rank"), postings
    )


def test_tokenizer_splits_words_at_non_text_nodes(spark):
    body = "a<b>c</b>d e<!-- no -->f g&nbsp;h i<![CDATA[j]]>&#107; ΟΔΟΣ.Α é_42 a"
    valid_html = f'{DTD}<p>menu<div id="bodyContent">{body}</div>footer</p>'
    malformed_html = '<div id="bodyContent">broken'
    words = ["a", "c", "d", "e", "f", "g", "h", "ijk", "οδος", "α", "é", "42"]
    records_df = frame(
        spark,
        [("A", valid_html), ("B", malformed_html)] * 2,
        "page string, html string",
    )
    assert_rows_equal(
        build_search_index(records_df), [(word, "A", 0.5) for word in words]
    )


def test_ranking_agreement(spark, tables):
    new_ranks = brute.pagerank(*brute.graph_from_records(brute.dump_records(tables)))
    assert_rows_equal(
        dumps.ranking_agreement(spark, str(tables)),
        [compute_rank_agreement(brute.stored_ranks(tables), new_ranks)],
    )


@pytest.mark.parametrize(("pages", "old_values"), [(0, 1), (30, 1), (200, 6)])
def test_compare_rankings_with_many_ties(spark, large_scale_plans, pages, old_values):
    rng = random.Random(0)
    old_ranks = {
        f"page{index}": 1 + rng.randrange(old_values) + 1e-12 * rng.random()
        for index in range(pages)
    }
    new_ranks = {page: rank + rng.randrange(9) for page, rank in old_ranks.items()} | {
        "other": 3.0
    }
    ranking_dfs = (
        frame(spark, ranks.items(), "page string, rank double")
        for ranks in (old_ranks, new_ranks)
    )
    assert_rows_equal(
        compare_rankings(*ranking_dfs, top=20),
        [compute_rank_agreement(old_ranks, new_ranks, top=20)],
    )


@pytest.mark.parametrize("bands", [1, 7])
def test_counts_inversions_within_and_across_bands(spark, bands):
    permutation = random.Random(0).sample(range(150), 150)
    df = frame(spark, enumerate(permutation), "a bigint, b bigint")
    assert count_inversions(df, "a", "b", len(permutation), bands) == sum(
        a > b for a, b in combinations(permutation, 2)
    )
