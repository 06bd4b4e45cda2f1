"""Global row numbers and running aggregates without a single-partition window.

Rows are range-partitioned and sorted, so one aggregate per partition is enough to compute each
partition's offset. The sort key must be unique, which also keeps the partitions balanced.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from linkloom.plans.scratch import MaterializedFrame, store

# monotonically_increasing_id() stores the row index in this many low bits and the partition id above them.
ROW_BITS = 33


def sort_with_monotonic_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_column: str = "id",
    **totals: str,
) -> MaterializedFrame:
    """Sort and store the rows with unique, non-negative ids that increase in sort order but have gaps."""
    return store(
        df.orderBy(*order_by).withColumn(id_column, monotonically_increasing_id()),
        **totals,
    )


def dense_numbering(df: DataFrame, id_column: str = "id") -> Callable[[str], Column]:
    """Return a function that maps any column of these ids to consecutive numbers from 0, without a join."""
    offsets = _partition_prefix_aggregates(df, id_column, "count(*)", operator.add, 0)
    return lambda column: expr(
        f"{offsets}[{_partition_id_expr(column)}] + ({column} & {2**ROW_BITS - 1})"
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a zero-based global row number, ordered by `order_by`."""
    sorted_df = sort_with_monotonic_ids(df, order_by, output_column).frame
    return sorted_df.withColumn(
        output_column, dense_numbering(sorted_df, output_column)(output_column)
    )


def running_sum(df: DataFrame, value: str, id_column: str = "id") -> Column:
    """Return the inclusive cumulative sum of `value`. `df` must come from `sort_with_monotonic_ids`."""
    prefix_sums = _partition_prefix_aggregates(
        df, id_column, f"sum({value})", operator.add, 0
    )
    return expr(
        f"{prefix_sums}[{_partition_id_expr(id_column)}] + sum({value}) {_partition_window_clause(id_column, 'CURRENT ROW')}"
    )


def previous_max(df: DataFrame, value: str, id_column: str = "id") -> Column:
    """Return the maximum non-negative `value` over all preceding rows, or -1 if there is none.

    `df` must come from `sort_with_monotonic_ids`.
    """
    prefix_maxima = _partition_prefix_aggregates(
        df, id_column, f"max({value})", max, -1
    )
    return expr(
        f"greatest({prefix_maxima}[{_partition_id_expr(id_column)}], max({value}) {_partition_window_clause(id_column, '1 PRECEDING')})"
    )


def _partition_id_expr(id_column: str) -> str:
    return f"int(shiftright({id_column}, {ROW_BITS}))"


def _partition_window_clause(id_column: str, frame_end: str) -> str:
    window_frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    return f"OVER (PARTITION BY {_partition_id_expr(id_column)} ORDER BY {id_column} {window_frame})"


def _partition_prefix_aggregates(
    df: DataFrame, id_column: str, aggregate: str, combine: Callable, identity: int
) -> str:
    """Return a SQL array literal holding, for each partition, `aggregate` combined over all preceding ones."""
    totals = dict(
        df.groupBy(expr(_partition_id_expr(id_column))).agg(expr(aggregate)).collect()
    )
    preceding_totals = (
        totals.get(index, identity) for index in range(max(totals, default=0))
    )
    prefixes = accumulate(preceding_totals, combine, initial=identity)
    return f"array({', '.join(f'{value!r}D' if isinstance(value, float) else f'{value}L' for value in prefixes)})"
