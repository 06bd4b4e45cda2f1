"""Count inversions (discordant pairs) between two orderings without materialising the pairs.

Each ordering is split into equal-sized bands, forming a grid. Pairs within a band are counted by a
merge sort in that band's task. All other pairs are counted from the row count of each grid cell.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.plans.iteration import choose_num_partitions


def count_inversions(
    df: DataFrame,
    x_column: str,
    y_column: str,
    row_count: int,
    num_bands: int | None = None,
) -> int:
    """Count the row pairs that two columns order differently. Both must number the `row_count` rows from 0."""
    num_bands = num_bands or choose_num_partitions(df.sparkSession, row_count)
    band_width = max(1, math.ceil(row_count / num_bands))
    points = df.selectExpr(
        f"{x_column} x",
        f"{y_column} y",
        f"{x_column} DIV {band_width} x_band",
        f"{y_column} DIV {band_width} y_band",
    )

    def count_band_inversions(band: pa.Table) -> pa.Table:
        values = np.unique(
            band.sort_by("place")["value"].to_numpy(), return_inverse=True
        )[1]
        positions = np.arange(len(values))
        inversions = 0
        run_length = 2
        while run_length < 2 * len(values):
            order = np.argsort(
                positions // run_length * len(values) + values, kind="stable"
            )
            # Merging two sorted runs moves a value forward by one for each larger value that it passes.
            inversions += int(np.maximum(order - positions, 0).sum())
            values, run_length = values[order], 2 * run_length
        return pa.table({"pairs": [inversions]})

    # Within a y band, treat rows in the same x band as ties, since that x band already counts their pairs.
    banded_points = points.selectExpr(
        "stack(2, x_band, x, y, ~y_band, y, x_band) AS (band, place, value)"
    )
    within_band_counts = banded_points.groupBy("band").applyInArrow(
        count_band_inversions, "pairs bigint"
    )

    empty_grid = df.sparkSession.range(num_bands**2).selectExpr(
        f"id DIV {num_bands} x_band", f"id % {num_bands} y_band", "0 weight"
    )
    cells = empty_grid.union(points.selectExpr("x_band", "y_band", "1")).groupBy(
        "x_band", "y_band"
    )
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    cross_band_counts = (
        cells.agg(F.sum("weight").alias("held"))
        .selectExpr(
            "*",
            f"sum(held) OVER (PARTITION BY x_band ORDER BY y_band DESC {window_frame}) AS above",
        )
        .selectExpr(
            f"cast(held AS decimal(17)) * sum(above) OVER (PARTITION BY y_band ORDER BY x_band {window_frame})"
        )
    )
    return int(
        within_band_counts.union(cross_band_counts)
        .selectExpr("nvl(sum(pairs), 0)")
        .first()[0]
    )
