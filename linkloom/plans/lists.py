"""Helpers for packing page pairs into rows of short arrays, which greatly reduces shuffle size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from linkloom.plans.iteration import choose_num_partitions
from linkloom.plans.ordering import with_row_number
from linkloom.plans.scratch import MaterializedFrame, store
from linkloom.plans.skew import SLICE_COLUMN, get_hot_key_threshold, skew_join

# A task that groups and ranks exploded rows holds up to this many copies of each row in memory.
COPIES_IN_MEMORY = 3


def with_block_number(
    df: DataFrame,
    key: str,
    order_by: str,
    block_size: int,
    oversized_keys: MaterializedFrame,
) -> DataFrame:
    """Add a zero-based `block` column that splits each key's rows, sorted by `order_by`, into blocks.

    `oversized_keys` holds the keys with more than `block_size` rows. Only their rows are sorted,
    using range partitioning so that no single task has to process a whole key.
    """
    oversized_keys = oversized_keys.select(key)
    single_block_rows = skew_join(df, oversized_keys, key, "left_anti").selectExpr(
        *df.columns, "0L AS block"
    )
    if not oversized_keys.rows:
        return single_block_rows
    numbered = with_row_number(
        skew_join(df, oversized_keys, key, "left_semi"), [key, order_by], "number"
    )
    with_offsets = skew_join(
        numbered, numbered.groupBy(key).agg(F.min("number").alias("first_number")), key
    )
    return single_block_rows.union(
        with_offsets.selectExpr(
            *df.columns, f"(number - first_number) DIV {block_size}"
        )
    )


def explode_by_key(
    df: DataFrame, key: str, array_columns: Sequence[str], key_loads: DataFrame
) -> DataFrame:
    """Repartition by `key` first, then explode the parallel `array_columns` into one row per element.

    `key_loads` has each key with its `load`, the approximate element count. Hot keys are salted by the
    elements of the first array, which must not be empty. Grouping the result by the key, `SLICE_COLUMN`
    and any other columns needs no further shuffle.
    """
    spark, (first_array, *other_arrays) = df.sparkSession, array_columns
    stored_loads = store(key_loads.select(key, "load"), total="nvl(sum(load), 0)")
    num_partitions = choose_num_partitions(
        spark, COPIES_IN_MEMORY * stored_loads.totals["total"]
    )
    max_load = max(
        get_hot_key_threshold(spark),
        stored_loads.totals["total"] // (2 * num_partitions),
    )
    hot_keys = stored_loads.frame.filter(f"load > {max_load}").selectExpr(
        key, f"int(ceil(2 * load / {max_load})) AS _slices"
    )

    passthrough_columns = df.drop(*array_columns).columns
    positions_expr = f"explode(if(_slices IS NULL, array(0), sequence(1, size({first_array})))) AS _place"
    salted = (
        df.join(broadcast(hot_keys), key, "left")
        .selectExpr("*", positions_expr)
        .selectExpr(
            *passthrough_columns,
            f"if(_place = 0, 0, pmod(hash({first_array}[_place - 1]), _slices)) AS {SLICE_COLUMN}",
            *(
                f"if(_place = 0, {name}, slice({name}, _place, 1)) AS {name}"
                for name in array_columns
            ),
        )
    )
    exploded = salted.repartition(num_partitions, key, SLICE_COLUMN).selectExpr(
        "*", f"posexplode_outer({first_array}) AS (_place, _item)"
    )
    return exploded.selectExpr(
        *passthrough_columns,
        SLICE_COLUMN,
        f"_item AS {first_array}",
        *(f"{name}[_place] AS {name}" for name in other_arrays),
    )
