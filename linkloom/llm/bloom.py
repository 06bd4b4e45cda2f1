"""Bloom filters that are built and probed with SQL functions alone.

The filters are blocked: all bits of a key lie in one 64-bit word. Adding a key is then one row of a
`bit_or` aggregate, and a probe is one array access. The words reach the tasks as a scalar subquery.
Their size is capped; a filter that is too small for its keys only gives more false positives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    shiftright,
    xxhash64,
)

from linkloom.llm.columns import unique_column_name
from linkloom.plans.scratch import MaterializedFrame, checkpoint
from linkloom.plans.skew import fits_broadcast, choose_join_hint

MAX_FILTER_BYTES = 64 * 2**20
WORD_BYTES = 8
# Six bits for each of at most four keys per word give under 0.5% false positives.
BITS_PER_KEY = 6
KEYS_PER_WORD = 4
WORDS_PER_CHUNK = 4096


@dataclass(frozen=True)
class BloomFilter:
    """`words` is an array of `size` 64-bit words. Filters with different salts err independently."""

    words: Column
    size: int
    salt: int = 0

    def might_contain(self, key: Column) -> Column:
        """True for every key that was added, and for a few others."""
        word = get(self.words, key_word_index(key, self.size, self.salt).cast("int"))
        return key_bit_mask(key, self.salt).bitwiseAND(bitwise_not(word)) == 0


def key_word_index(key: Column, size: int, salt: int = 0) -> Column:
    """Which of `size` words, a power of two, holds the key."""
    return xxhash64(lit(2 * salt), key).bitwiseAND(size - 1)


def key_bit_mask(key: Column, salt: int = 0) -> Column:
    """The bits that the key sets in its word."""
    choices = xxhash64(lit(2 * salt + 1), key)
    places = (
        shiftright(choices, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_KEY)
    )
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", expr("1L"), place) for place in places),
    )


def optimal_num_words(keys: int, max_bytes: float = MAX_FILTER_BYTES) -> int:
    """The power of two of words that suits so many keys, as far as `max_bytes` allows."""
    size = 1
    while size * KEYS_PER_WORD < keys and 2 * size * WORD_BYTES <= max_bytes:
        size *= 2
    return size


def build_filter_from_keys(keys: DataFrame, size: int, salt: int = 0) -> BloomFilter:
    """A filter of `size` words that holds the column `key`."""
    key = col("key")
    placed = keys.select(
        key_word_index(key, size, salt).alias("word"),
        key_bit_mask(key, salt).alias("bits"),
    )
    return build_filter_from_words(placed, size, salt)


def build_filter_from_words(words: DataFrame, size: int, salt: int = 0) -> BloomFilter:
    """Assemble rows (word, bits) into a filter. Words of a larger filter are folded onto `size` words."""
    blank = words.sparkSession.range(size, numPartitions=1).selectExpr(
        "id AS word", "0L AS bits"
    )
    folded = words.selectExpr(f"word & {size - 1} AS word", "bits").union(blank)
    merged = folded.groupBy("word").agg(expr("bit_or(bits) AS bits"))
    chunks = merged.groupBy(expr(f"word div {WORDS_PER_CHUNK} AS chunk")).agg(
        expr("sort_array(collect_list(struct(word, bits))).bits AS bits")
    )
    whole = chunks.selectExpr(
        "flatten(sort_array(collect_list(struct(chunk, bits))).bits) AS words"
    )
    return BloomFilter(checkpoint(whole).frame.scalar(), size, salt)


def attach(
    rows: DataFrame, key: Column, table: MaterializedFrame, name: str
) -> DataFrame:
    """Add a new column `name`: the `value` that a table with unique `key`s has for each row, else null.

    For wide rows of which only some have a value. A small table is broadcast. Otherwise a filter of
    its keys lets the other rows pass without a shuffle, and the rest take a plain two-sided join,
    whose hot keys adaptive execution splits.
    """
    key_name = unique_column_name(rows, f"{name}_key")
    values = table.frame.select(col("key").alias(key_name), col("value").alias(name))
    same_key = key == col(key_name)
    if fits_broadcast(table):
        return rows.join(broadcast(values), same_key, "left").drop(key_name)
    listed = build_filter_from_keys(
        table.frame, optimal_num_words(table.rows)
    ).might_contain(key)
    joined = (
        rows.filter(listed)
        .join(values.hint(choose_join_hint(table)), same_key, "left")
        .drop(key_name)
    )
    return joined.union(rows.filter(~listed).withColumn(name, lit(None)))
