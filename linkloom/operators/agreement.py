"""Rank correlation and top-k overlap between two rankings."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from linkloom.operators.snapshots import DEFAULT_TOP_K, top_pages
from linkloom.plans.inversions import count_inversions
from linkloom.plans.ordering import with_row_number
from linkloom.plans.scratch import MaterializedFrame, store
from linkloom.plans.skew import skew_join

SCHEMA = pa.schema(
    {
        "common_pages": pa.int64(),
        "top_overlap": pa.int64(),
        "spearman": pa.float64(),
        "kendall": pa.float64(),
    }
)
TIED_PAIRS_SQL = "nvl(sum(cast(tied AS decimal(19)) * (tied - 1)), 0) / 2"


def compare_rankings(
    old: DataFrame, new: DataFrame, top: int = DEFAULT_TOP_K, digits: int = 9
) -> DataFrame:
    """Compare two (page, rank) tables and return one row of metrics. Ranks equal to `digits` significant digits tie.

    `common_pages` counts the pages in both tables, and `top_overlap` those among the `top` pages of both. Over
    all common pages, `spearman` is the rank correlation, with ties assigned their average position, and `kendall`
    is the exact tau-b. Both are null unless each side has at least two distinct ranks.
    """
    rounded_rank_sql = f"double(format_string('%.{digits - 1}e', rank)) AS rank"
    old, new = (
        store(ranks.selectExpr("page", rounded_rank_sql)).frame for ranks in (old, new)
    )
    common_pages = store(
        old.withColumnRenamed("rank", "old").join(
            new.withColumnRenamed("rank", "new"), "page"
        )
    )
    metrics = {
        "common_pages": common_pages.rows,
        "top_overlap": top_pages(old, top).join(top_pages(new, top), "page").count(),
    }
    if common_pages.rows:
        metrics |= _compute_rank_correlations(common_pages)
    return old.sparkSession.createDataFrame(pa.Table.from_pylist([metrics], SCHEMA))


def _compute_rank_correlations(common_pages: MaterializedFrame) -> dict[str, float]:
    # Both orderings break ties consistently, so the inversions between them are exactly the discordant pairs.
    old_order_df = with_row_number(
        common_pages.frame, ["old", "new", "page"], "old_place"
    ).drop("page")
    numbered_df = with_row_number(old_order_df, ["new", "old_place"], "new_place")
    old_ties, new_ties = (
        _compute_tie_stats(numbered_df, side) for side in ("old", "new")
    )
    total_pairs = math.comb(common_pages.rows, 2)
    old_untied_pairs, new_untied_pairs = (
        total_pairs - int(ties.totals["pairs"]) for ties in (old_ties, new_ties)
    )
    if not old_untied_pairs or not new_untied_pairs:
        return {}

    positions_df = skew_join(
        numbered_df, old_ties.select("old", old_position="position"), "old"
    )
    positions_df = skew_join(
        positions_df,
        new_ties.select("new", new_position="position"),
        "new",
        keys_like=numbered_df,
    )
    joint_ties_df = common_pages.frame.groupBy("old", "new").agg(
        count("*").alias("tied")
    )
    joint_tied_pairs = int(joint_ties_df.selectExpr(TIED_PAIRS_SQL).first()[0])
    untied_pairs = old_untied_pairs + new_untied_pairs - total_pairs + joint_tied_pairs
    discordant_pairs = count_inversions(
        numbered_df, "old_place", "new_place", common_pages.rows
    )
    return {
        "spearman": positions_df.corr("old_position", "new_position"),
        "kendall": (untied_pairs - 2 * discordant_pairs)
        / math.sqrt(old_untied_pairs * new_untied_pairs),
    }


def _compute_tie_stats(numbered_df: DataFrame, side: str) -> MaterializedFrame:
    """Return the average `position` of each distinct rank on one side, with the total number of tied `pairs`."""
    tie_groups_df = numbered_df.groupBy(side).agg(
        expr("count(*) AS tied"), expr(f"avg({side}_place) AS position")
    )
    return store(tie_groups_df, pairs=TIED_PAIRS_SQL)
