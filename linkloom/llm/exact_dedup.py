"""Two-pass exact deduplication that shuffles only candidate duplicates.

The first pass inserts every digest into a Bloom filter that counts the hits per word. That filter is
large and sparse, and stays distributed across the cluster. Bits that were set more than once are folded
into a second filter, whose size scales with the number of duplicates rather than the number of rows. In
the second pass, rows absent from this filter are guaranteed to be unique and skip the shuffle. The rest
are grouped by their full digest, so false positives cost time but never change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, sha2, struct

from linkloom.llm.bloom import (
    MAX_FILTER_BYTES,
    BloomFilter,
    key_bit_mask,
    build_filter_from_words,
    optimal_num_words,
    key_word_index,
)
from linkloom.llm.columns import ascii_lower, text_or_empty
from linkloom.plans.scratch import store
from linkloom.plans.skew import fits_broadcast, choose_join_hint

# Sized for about 30 billion documents. The filter is sparse, so only words that are hit use space.
COUNTING_FILTER_WORDS = 2**40


def with_text_digest(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add `text_sha256`, the hex digest of the full ASCII-lowercased text. Null is treated as empty."""
    return documents.withColumn(
        "text_sha256", sha2(ascii_lower(text_or_empty(text_column)), 256)
    )


def mark_exact_duplicates(
    hashed_df: DataFrame,
    id_column: str = "doc_id",
    counting_words: int = COUNTING_FILTER_WORDS,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to the output of `with_text_digest`.

    For each digest, the row with the largest id is kept. Every row counts toward `group_size`, and
    rows that tie for the largest id are all marked as kept. Null ids rank lowest. Empty input yields
    empty output. The input is scanned several times, so materialize it if it is expensive to compute.
    """
    is_candidate = build_duplicate_filter(
        hashed_df, counting_words, max_filter_bytes
    ).might_contain(col("text_sha256"))
    input_df = hashed_df.drop("keep_id", "group_size", "kept")
    row_id = col(id_column)
    unique_df = input_df.filter(~is_candidate).withColumns(
        {"keep_id": row_id, "group_size": expr("1L")}
    )

    candidates_df = input_df.filter(is_candidate)
    groups = store(
        candidates_df.groupBy("text_sha256").agg(
            F.max(row_id).alias("keep_id"), expr("count(*) group_size")
        )
    )
    # Both sides of the shuffle join are plain exchanges, so AQE can split the skewed partition of a large group.
    hinted_groups = (
        broadcast(groups.frame)
        if fits_broadcast(groups)
        else groups.frame.hint(choose_join_hint(groups))
    )
    joined_df = candidates_df.alias("row").join(
        hinted_groups.alias("group"),
        expr("row.text_sha256 = group.text_sha256"),
        "left",
    )
    marked_df = unique_df.union(
        joined_df.select("row.*", "group.keep_id", "group.group_size")
    )
    return marked_df.withColumn("kept", row_id.eqNullSafe(col("keep_id")))


def drop_exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Keep exactly one full row per text, using the rules of `mark_exact_duplicates`. Ties are broken arbitrarily."""
    input_df = documents.select(
        struct("*").alias("row"),
        col(id_column).alias("id"),
        col(text_column).alias("text"),
    )
    hashed_df = with_text_digest(input_df)
    is_candidate = build_duplicate_filter(hashed_df).might_contain(col("text_sha256"))
    deduplicated_df = (
        hashed_df.filter(is_candidate)
        .groupBy("text_sha256")
        .agg(expr("max_by(row, struct(id)) AS row"))
    )
    return (
        hashed_df.filter(~is_candidate)
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def build_duplicate_filter(
    hashed_df: DataFrame,
    counting_words: int = COUNTING_FILTER_WORDS,
    max_bytes: int = MAX_FILTER_BYTES,
) -> BloomFilter:
    """Build a Bloom filter containing every `text_sha256` that occurs in two or more rows (the first pass)."""
    key = col("text_sha256")
    hits = hashed_df.select(
        key_word_index(key, counting_words).alias("word"),
        key_bit_mask(key).alias("bits"),
    )
    # If a word has more than two hits, any of its set bits may have been set twice.
    words = hits.groupBy("word").agg(
        expr("count(*) AS hits"),
        expr("if(count(*) = 2, bit_and(bits), bit_or(bits)) AS bits"),
    )
    repeated_words = store(
        words.filter("hits > 1 AND bits <> 0").select("word", "bits")
    )
    return build_filter_from_words(
        repeated_words.frame,
        min(counting_words, optimal_num_words(repeated_words.rows, max_bytes)),
    )
