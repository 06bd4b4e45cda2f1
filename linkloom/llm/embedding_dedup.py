"""Near-duplicate embedding detection using a forest of random-projection spill trees.

Each tree recursively splits its cells along random directions. A vector close to a split point is
assigned to both sides. Vectors in the same leaf are compared exactly, and a pair is counted only in the
first leaf it shares, so links can be counted without materializing the pairs. Split points are computed
from all vectors rather than a sample. A cell too dense to split remains a large leaf and is compared in tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    percentile_approx,
)

from linkloom.llm import arrays, tiles
from linkloom.llm.classes import group_exact_duplicates, assign_components
from linkloom.plans.scratch import store
from linkloom.plans.skew import skew_join

MIN_TREES = 4
LEVELS_PER_PASS = 4
# Candidate split points lie between these quantiles of a cell's projections.
QUANTILES = (0.15, 0.25, 0.35, 0.45, 0.55, 0.65, 0.75, 0.85)
MAX_SPILL_FRACTION = 0.3
IS_VALID_EMBEDDING = "forall(vector, x -> nvl(abs(x) < double('inf'), false)) AND exists(vector, x -> x <> 0) AND label IS NOT NULL"


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    miss_rate: float = 0.001,
    leaf_size: int = 1024,
    spill: float = 0.4,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Return each row's id, `n_links`, `component_id` (the smallest id in its connected component) and `kept`.

    Vectors with the same label are linked if their double-precision cosine similarity is at least `threshold`
    (inclusive). There are no false positives. `spill` is the margin on each side of a split, as a fraction of
    the maximum distance between linked unit vectors. A pair is missed only if every tree separates it. The
    tree count keeps that probability below `miss_rate` for well-distributed vectors at the threshold.

    Rows with a null label, or with a vector that is null, empty, zero or has a null or non-finite element, are
    never linked; nor are vectors of different dimensions. Duplicate rows link to each other. `component_id` is
    null only if all ids in the component are null. Other columns are ignored, and empty input yields empty output.
    """
    input_df = embeddings.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector_column).alias("vector"),
        (col(label_column) if label_column else lit(0)).alias("label"),
    )
    is_valid = coalesce(expr(IS_VALID_EMBEDDING), lit(False))
    digest_expr = "struct(xxhash64(label, vector) AS high, xxhash64(size(vector), vector, label) AS low) AS digest"
    contents = input_df.filter(is_valid).selectExpr(
        "id", digest_expr, "size(vector) AS size", "struct(label, vector) AS content"
    )
    groups = group_exact_duplicates(contents)
    vectors = groups.contents.select(
        "node", "copies", "content.label", "content.vector"
    )

    balanced_depth = math.log2(max(2, groups.table.rows / leaf_size))
    max_distance = math.sqrt(2 - 2 * threshold)
    # Splits are rarely even, so allow more levels than a balanced tree would need.
    depth = LEVELS_PER_PASS * math.ceil(1.5 * balanced_depth / LEVELS_PER_PASS)
    roots = _project_to_roots(
        vectors,
        _required_tree_count(miss_rate, balanced_depth, max_distance, spill),
        depth,
        seed,
    )
    leaves = _build_forest(roots, leaf_size, margin=spill * max_distance)

    def compare_tile(tile: pa.Table) -> pa.Table:
        return tiles.summarise_links(tile, _links(tile, threshold))

    by_tile = _assign_tiles(vectors, leaves, leaf_size).groupBy(
        "label", "width", "leaf", "first_part", "second_part"
    )
    components = assign_components(
        groups, by_tile.applyInArrow(compare_tile, tiles.SUMMARY_SCHEMA)
    )
    clustered_df = skew_join(
        groups.members, components.select("digest", "n_links", "component_id"), "digest"
    )
    result_df = clustered_df.select("id", "n_links", "component_id").union(
        input_df.filter(~is_valid).selectExpr("id", "0L", "id")
    )
    return result_df.withColumn("kept", expr("id <=> component_id")).withColumnRenamed(
        "id", id_column
    )


def _required_tree_count(
    miss_rate: float, num_splits: float, distance: float, spill: float
) -> int:
    """Estimate the number of trees needed to keep the probability of missing a pair below `miss_rate`.

    Projections of unit vectors are standard normal, and those of a pair are about `distance` apart.
    A split separates the pair if it falls in the part of that gap not covered by the two margins.
    """
    normal = NormalDist()
    uncovered_gap = (
        2 * distance * (normal.pdf(2 * spill) - 2 * spill * normal.cdf(-2 * spill))
    )
    tree_miss_rate = 1 - (1 - normal.pdf(0) * uncovered_gap) ** num_splits
    return (
        max(MIN_TREES, math.ceil(math.log(miss_rate, tree_miss_rate)))
        if tree_miss_rate
        else MIN_TREES
    )


def _project_to_roots(
    vectors: DataFrame, num_trees: int, depth: int, seed: int
) -> DataFrame:
    """Return (node, cell, projections) for each unit vector in each tree's root, with one projection per level."""

    @arrow_udf("array<float>")
    def project(batch: pa.Array) -> pa.Array:
        dims = batch.value_lengths().to_numpy()
        projections = np.empty((len(batch), num_trees * depth), np.float32)
        for dim in np.unique(dims):
            matrix, norms = _to_matrix_and_norms(batch.filter(dims == dim))
            directions = np.random.default_rng(seed).standard_normal(
                (dim, num_trees * depth)
            )
            projections[dims == dim] = matrix @ directions / norms[:, None]
        return arrays.list_array(
            projections.ravel(), num_trees * depth * np.arange(len(batch) + 1)
        )

    projected_df = vectors.select(
        "node",
        expr("xxhash64(label, size(vector)) family"),
        project("vector").alias("all"),
    )
    return projected_df.selectExpr(
        "*", f"explode(sequence(0, {num_trees - 1})) AS tree"
    ).selectExpr(
        "node",
        "xxhash64(family, tree) AS cell",
        f"slice(all, tree * {depth} + 1, {depth}) AS projections",
    )


def _build_forest(roots: DataFrame, leaf_size: int, margin: float) -> DataFrame:
    """Return (node, leaf, members) rows. Each pass computes quantiles per active cell and splits several levels."""
    levels = range(LEVELS_PER_PASS)
    quantile_aggs = []
    split_exprs = []
    for level in levels:
        quantile_aggs.append(
            percentile_approx(get("projections", level), QUANTILES, 200).alias(
                f"q{level}"
            )
        )
        split_exprs.append(
            f"if(members > {leaf_size * 2**level}, {_best_split_sql(f'q{level}', margin)}, NULL) AS cut{level}"
        )
    is_leaf = " AND ".join(f"cut{level} IS NULL" for level in levels)

    active_df, leaves = store(roots).frame, []
    while True:
        cell_stats = active_df.groupBy("cell").agg(
            count("*").alias("members"), *quantile_aggs
        )
        cells = store(
            cell_stats.selectExpr("cell", "members", *split_exprs),
            to_split=f"count_if(NOT ({is_leaf}))",
        )
        joined_df = skew_join(active_df, cells, "cell")
        leaves.append(
            joined_df.filter(is_leaf).selectExpr("node", "cell AS leaf", "members")
        )
        if not cells.totals["to_split"]:
            return reduce(DataFrame.union, leaves)
        active_df = store(
            _assign_child_cells(joined_df.filter(f"NOT ({is_leaf})"), margin)
        ).frame


def _assign_child_cells(df: DataFrame, margin: float) -> DataFrame:
    """Assign rows to child cells, indexed by one bit per level. Rows within `margin` of a split go to both sides."""

    def build_bitmask_sql(condition: str) -> str:
        predicates = (
            condition.format(f"projections[{level}] - cut{level}")
            for level in range(LEVELS_PER_PASS)
        )
        return " + ".join(
            f"if({predicate}, {2**level}, 0)"
            for level, predicate in enumerate(predicates)
        )

    bitmask_df = df.withColumns(
        {
            "sides": expr(build_bitmask_sql("{} > 0")),
            "spills": expr(build_bitmask_sql(f"abs({{}}) <= {margin!r}D")),
        }
    )
    matching_children = expr(
        f"explode(filter(sequence(0, {2**LEVELS_PER_PASS - 1}), child -> (child ^ sides) & ~spills = 0))"
    )
    remaining_projections = (
        f"slice(projections, {LEVELS_PER_PASS + 1}, size(projections)) AS projections"
    )
    return bitmask_df.withColumn("child", matching_children).selectExpr(
        "node", "xxhash64(cell, child) AS cell", remaining_projections
    )


def _best_split_sql(quantiles_column: str, margin: float) -> str:
    """Build SQL for the midpoint of the best gap between quantiles, or null if all gaps are too narrow to split.

    Weighting a gap's width by its balance selects the median for smooth data but avoids splitting clusters.
    """
    candidates = []
    for index, (lower, upper) in enumerate(zip(QUANTILES, QUANTILES[1:])):
        low = f"{quantiles_column}[{index}]"
        high = f"{quantiles_column}[{index + 1}]"
        left_fraction = (lower + upper) / 2
        min_gap = 2 * margin * (upper - lower) / MAX_SPILL_FRACTION
        candidate = f"named_struct('merit', ({high} - {low}) * {left_fraction * (1 - left_fraction)!r}D, 'cut', ({high} + {low}) / 2)"
        candidates.append(f"if({high} - {low} > {min_gap!r}D, {candidate}, NULL)")
    return f"array_max(array({', '.join(candidates)})).cut"


def _assign_tiles(vectors: DataFrame, leaves: DataFrame, leaf_size: int) -> DataFrame:
    """Replicate each vector to its tiles in each of its leaves, along with its `earlier_leaves`."""
    leaves_by_node = leaves.groupBy("node").agg(
        expr(f"collect_set(struct(leaf, ceil(members / {leaf_size}) parts)) own")
    )
    leaf_rows = vectors.join(leaves_by_node, "node").selectExpr(
        "*", "own.leaf AS leaves", "inline(own)"
    )
    tile_rows = leaf_rows.selectExpr(
        "*",
        "pmod(xxhash64(node), parts) AS part",
        "explode(sequence(0, parts - 1)) AS other",
    )
    return tile_rows.selectExpr(
        *vectors.columns,
        "size(vector) AS width",
        "leaf",
        "part",
        "least(part, other) AS first_part",
        "greatest(part, other) AS second_part",
        "filter(leaves, earlier -> earlier < leaf) AS earlier_leaves",
    )


def _links(tile: pa.Table, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    matrix, norms = _to_matrix_and_norms(tile["vector"].combine_chunks())
    parts = tile["part"].to_numpy()
    left_rows, right_rows = (
        np.flatnonzero(parts == tile[name][0].as_py())
        for name in ("first_part", "second_part")
    )
    is_similar = (
        matrix[left_rows]
        @ matrix[right_rows].T
        / np.outer(norms[left_rows], norms[right_rows])
        >= threshold
    )
    is_similar &= (parts[left_rows, None] != parts[right_rows]) | (
        left_rows[:, None] < right_rows
    )
    if not is_similar.any():
        return
    leaves, offsets = arrays.values_and_offsets(tile["earlier_leaves"].combine_chunks())
    for row_chunk, shared_leaf_counts in tiles.compute_overlap_counts(
        leaves.to_numpy(), offsets, left_rows[is_similar.any(axis=1)], right_rows
    ):
        left, right = np.nonzero(
            is_similar[np.searchsorted(left_rows, row_chunk)]
            & (shared_leaf_counts == 0)
        )
        yield row_chunk[left], right_rows[right]


def _to_matrix_and_norms(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert equal-length vectors to a float64 matrix and row norms, scaling by powers of two to avoid overflow."""
    matrix = (
        vectors.flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy()
        .reshape(len(vectors), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)
