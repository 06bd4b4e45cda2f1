"""Compact, mergeable sketches of link tables and snapshots."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from linkloom.functions.times import utc_day
from linkloom.operators.cleaning import drop_self_links
from linkloom.plans.scratch import checkpoint

# 2^14 registers: at most about 8 KB per sketch, for a standard error of 0.8%.
SKETCH_LOG_REGISTERS = 14


def daily_referrer_sketches(raw_links: DataFrame) -> DataFrame:
    """Compute exact `mentions` and a HyperLogLog `sketch` of the sources per `target` and UTC `seen_day`."""
    grouped = drop_self_links(raw_links).groupBy(
        expr("dst AS target"), utc_day("seen_at").alias("seen_day")
    )
    # Hash the source first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("src"), SKETCH_LOG_REGISTERS)
    return grouped.agg(count("*").alias("mentions"), sketch.alias("sketch"))


def estimate_referrer_counts(sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches of any period into each target's `mentions` and estimated distinct `referrers`."""
    referrers = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy("target").agg(
        F.sum("mentions").alias("mentions"), referrers.alias("referrers")
    )


def find_heavy_hitters(raw_links: DataFrame, share: float = 0.001) -> DataFrame:
    """Return every `target` with at least `share` of `total_links`, and none with less than half that share.

    Each task keeps a fixed number of Misra-Gries counters, so the long tail of rare targets is never
    shuffled. Regardless of row order, `links` undercounts by at most `share` / 4 of the total.
    """
    max_counters = math.ceil(4 / share)

    def summarise_partition(batches):
        summary_tables, row_count = [], 0
        for batch in batches:
            row_count += batch.num_rows
            batch_counts = pa.table(
                pc.value_counts(batch.column(0)).flatten(), names=["target", "links"]
            )
            by_target = pa.concat_tables([*summary_tables, batch_counts]).group_by(
                "target", use_threads=False
            )
            merged = by_target.aggregate([("links", "sum")])
            link_counts = merged["links_sum"].to_numpy()
            if len(link_counts) > max_counters:
                link_counts = (
                    link_counts
                    - np.partition(link_counts, -max_counters - 1)[-max_counters - 1]
                )
            summary_tables = [
                pa.table({"target": merged["target"], "links": link_counts}).filter(
                    link_counts > 0
                )
            ]
        for summary in summary_tables:
            yield from summary.to_batches()
            residual_count = row_count - int(summary["links"].to_numpy().sum())
            yield pa.record_batch([[None], [residual_count]], summary.schema)

    summaries = (
        raw_links.select("dst")
        .dropna()
        .mapInArrow(summarise_partition, "target string, links bigint")
    )
    merged = checkpoint(
        summaries.groupBy("target").agg(F.sum("links").alias("links")),
        total="sum(links)",
    )
    total = merged.totals["total"] or 0
    heavy_hitters = merged.frame.filter(
        f"target IS NOT NULL AND links >= {0.7 * share * total!r}D"
    )
    return heavy_hitters.selectExpr("target", "links", f"{total}L AS total_links")


def rank_quantiles(ranks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return the `rank` at each `percentile` from 1 to 99, within N / `accuracy` positions, and `num_pages`."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in range(1, 100))
    quantiles_expr = f"percentile_approx(rank, array({fractions}), {accuracy})"
    summary = ranks.selectExpr(f"{quantiles_expr} AS cuts", "count(*) AS num_pages")
    quantiles = summary.selectExpr("posexplode(cuts) AS (index, rank)", "num_pages")
    return quantiles.selectExpr("index + 1 AS percentile", "rank", "num_pages")
