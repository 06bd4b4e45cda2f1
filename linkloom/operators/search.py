"""Inverted index over each page's main content, with PageRank for ordering search results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    count,
    desc,
    lit,
    lower,
    regexp_extract_all,
    split,
)

from linkloom.functions.hrefs import extract_link_targets
from linkloom.operators.cleaning import index_targets
from linkloom.operators.extraction import parse_pages
from linkloom.operators.pagerank import pagerank
from linkloom.plans.scratch import store
from linkloom.plans.skew import skew_join, top_k_per_group

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def build_search_index(records: DataFrame) -> DataFrame:
    """Build an inverted index with one row per (`word`, `page`) and the page's `rank` in the full graph.

    The HTML is parsed once for both links and words. Malformed records yield neither.
    """
    parsed = parse_pages(records.select("page", "html"), with_content=True)
    extracted_columns = [
        extract_link_targets("hrefs").alias("targets"),
        distinct_words("content").alias("words"),
    ]
    documents = store(parsed.select("page", *extracted_columns))
    ranks = pagerank(index_targets(documents.frame)).select("page", "rank")
    ranked = skew_join(documents.frame.select("page", "words"), ranks, "page")
    return (
        ranked.selectExpr("explode(words) AS word", "page", "rank")
        .distinct()
        .sortWithinPartitions("word")
    )


def top_pages_per_word(index: DataFrame, k: int = 10) -> DataFrame:
    """Return each word's top `k` pages by rank, with ties broken by name, and its total `matching_pages`."""
    top_k = top_k_per_group(index, ["word"], [desc("rank"), "page"], k).drop("position")
    return top_k.join(
        index.groupBy("word").agg(count("*").alias("matching_pages")), "word"
    )


def distinct_words(text_col: str) -> Column:
    """Tokenise a text column into distinct lowercase runs of Unicode letters, marks and numbers."""
    # Join with spaces so context-sensitive lowercasing (e.g. final sigma) does not depend on adjacent tokens.
    lowercased = lower(
        array_join(regexp_extract_all(text_col, lit(WORD_PATTERN), 0), " ")
    )
    return array_distinct(array_remove(split(lowercased, " "), ""))
