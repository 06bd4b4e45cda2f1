"""Vectorise one computation over many keys, such as topics, using one column ("lane") per key.

One message with 32 values is far cheaper than 32 messages. Lanes are processed in sequential
batches, so any number of keys is supported, and the keys are never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkloom.plans.ordering import dense_numbering, sort_with_monotonic_ids
from linkloom.plans.scratch import checkpoint
from linkloom.plans.skew import skew_join

LANES_PER_BATCH = 32


def score_per_key(
    seeds: DataFrame,
    key: str,
    score_fn: Callable[[DataFrame, list[str]], DataFrame],
    batch_size: int = LANES_PER_BATCH,
) -> DataFrame:
    """Compute (key, id, score) rows from `seeds` (key, id), keeping only positive scores.

    `score_fn` receives rows (id, seed_bits), where bit `i` flags the seeds of lane `i`, and the
    lane column names. It returns `id` and one column per lane.
    """
    keys = sort_with_monotonic_ids(seeds.select(key).distinct(), [key], "number").frame
    keys = checkpoint(
        keys.withColumn("number", dense_numbering(keys, "number")("number"))
    )
    numbered_seeds = skew_join(seeds, keys, key)
    batches = []
    for offset in range(0, keys.rows, batch_size):
        lanes = [
            f"lane_{index}" for index in range(min(batch_size, keys.rows - offset))
        ]
        batch_seeds = numbered_seeds.filter(
            f"number BETWEEN {offset} AND {offset + len(lanes) - 1}"
        )
        seed_bits = batch_seeds.groupBy("id").agg(
            expr(f"bit_or(shiftleft(1L, int(number - {offset}))) AS seed_bits")
        )
        scores = score_fn(checkpoint(seed_bits).frame, lanes)
        unpivoted = scores.selectExpr(
            "id", f"posexplode(array({', '.join(lanes)})) AS (lane, score)"
        )
        batches.append(
            unpivoted.filter("score > 0").selectExpr(
                f"lane + {offset}L AS number", "id", "score"
            )
        )
    if not batches:
        return seeds.selectExpr(key, "id", "0D AS score")
    return skew_join(reduce(DataFrame.union, batches), keys, "number").select(
        key, "id", "score"
    )
