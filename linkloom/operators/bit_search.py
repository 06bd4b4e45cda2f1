"""Bit-parallel breadth-first search (BFS) from hundreds of sources at once, with one bit per source.

Each page's state is a bitmap of a few 64-bit words that records which sources have reached it. Each step
ORs the bitmaps along the edges inside Spark's generated code (Then et al., 2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64

from linkloom.graph import IndexedGraph
from linkloom.plans.frontier import propagate_frontier
from linkloom.plans.ordering import with_row_number

WORD_BITS = 64


def assign_random_order(pages: DataFrame) -> DataFrame:
    """Return each `id` with `draw`, its zero-based position in a deterministic pseudorandom order.

    The order is based on a hash of the page name, so it does not depend on partitioning.
    """
    return with_row_number(
        pages.select("id", "page"), [xxhash64("page"), "id"], "draw"
    ).drop("page")


@dataclass(frozen=True)
class Bitmap:
    """SQL helpers for a bitmap stored in the 64-bit columns `word_0`, `word_1` and so on."""

    word_count: int

    @property
    def bits(self) -> int:
        return WORD_BITS * self.word_count

    @property
    def words(self) -> list[str]:
        return [f"word_{index}" for index in range(self.word_count)]

    def each(self, template: str) -> list[str]:
        """Render a SQL template once per word column, substituting the column name for `{word}`."""
        return [template.format(word=word) for word in self.words]

    def any(self, template: str = "{word}") -> str:
        """Return a SQL predicate that is true if the template expression has a bit set for any word."""
        return f"({' | '.join(self.each(f'({template})'))}) <> 0"

    def from_bit(self) -> list[str]:
        """Return SQL expressions for a one-hot bitmap with the position given by the `bit` column set."""
        bit_mask = f"shiftleft(1L, int(bit % {WORD_BITS}))"
        return [
            f"if(bit DIV {WORD_BITS} = {index}, {bit_mask}, 0L) AS {word}"
            for index, word in enumerate(self.words)
        ]

    def united(self) -> list[Column]:
        """Return aggregate expressions for the bitwise OR of a group's bitmaps."""
        return [expr(sql) for sql in self.each("bit_or({word}) AS {word}")]

    def set_bits(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Explode each bitmap into one row per set `bit`, retaining `keep_cols`."""
        words = df.selectExpr(
            *keep_cols, f"posexplode(array({', '.join(self.words)})) AS (index, word)"
        )
        offsets = words.filter("word <> 0").selectExpr(
            "*", f"explode(sequence(0, {WORD_BITS - 1})) AS offset"
        )
        return offsets.filter("getbit(word, offset) = 1").selectExpr(
            *keep_cols, f"index * {WORD_BITS} + offset AS bit"
        )


def multi_source_bfs(
    graph: IndexedGraph, sources: DataFrame, bitmap: Bitmap, max_hops: float = math.inf
) -> list[DataFrame]:
    """Run a BFS from `sources` (id, bit) and return one DataFrame per distance, starting at 0.

    Each row holds an `id` and a bitmap of the sources that reach it at exactly that distance.
    """
    source_bitmaps = sources.selectExpr("id", *bitmap.from_bit())
    initial_state = source_bitmaps.selectExpr(
        "*", *bitmap.each("{word} AS new_{word}"), "true AS active"
    )
    message_aggs = [
        expr(sql) for sql in bitmap.each("bit_or(if(own, 0L, {word})) AS heard_{word}")
    ]
    new_bits = "heard_{word} & ~nvl({word}, 0L)"
    update_exprs = [
        *bitmap.each("heard_{word} | nvl({word}, 0L) AS {word}"),
        *bitmap.each(new_bits + " AS new_{word}"),
    ]

    def update_state(state: DataFrame, hop: int) -> DataFrame:
        return state.selectExpr(
            "id", *update_exprs, f"{bitmap.any(new_bits)} AS active"
        )

    levels: list[DataFrame] = []
    propagate_frontier(
        graph.edges.frame,
        graph.size,
        initial_state,
        message_aggs,
        update_state,
        3 * bitmap.word_count,
        levels.append,
        max_hops,
    )
    return [
        level.selectExpr("id", *bitmap.each("new_{word} AS {word}")) for level in levels
    ]
