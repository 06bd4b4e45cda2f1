"""Task-local operations on one tile of a similarity matrix: sparse multiplication and connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from linkloom.llm import arrays

SUMMARY_SCHEMA = "node bigint, root bigint, n_links bigint"
CELLS_PER_STRIP = 2**20
# Dense multiplication is cheaper for a column that is non-zero in more than this fraction of the rows.
DENSITY_THRESHOLD = 1 / 16
MIN_DENSE_ROWS = 4


def compute_overlap_counts(
    items: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Multiply the `left` rows of a sparse binary matrix by the transpose of its `right` rows.

    Row i contains the distinct items `items[offsets[i]:offsets[i + 1]]`. Yields strips of bounded size, each
    with a subset of the left rows and the number of items each of them shares with each right row.
    """
    unique_items, columns = np.unique(items, return_inverse=True)
    lengths = np.diff(offsets)

    def to_coo_indices(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.repeat(np.arange(len(rows)), lengths[rows]),
            columns[arrays.concat_ranges(offsets[rows], lengths[rows])],
        )

    right_rows, right_columns = to_coo_indices(right)
    column_nnz = np.bincount(right_columns, minlength=len(unique_items))
    postings = right_rows[np.argsort(right_columns)]
    posting_starts = arrays.lengths_to_offsets(column_nnz)
    is_dense = column_nnz > max(MIN_DENSE_ROWS, DENSITY_THRESHOLD * len(right))
    dense_index = arrays.lengths_to_offsets(is_dense)
    sparse_nnz = np.where(is_dense, 0, column_nnz)

    def build_dense_matrix(
        num_rows: int, rows: np.ndarray, row_columns: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((num_rows, dense_index[-1]), np.float32)
        dense_mask = is_dense[row_columns]
        matrix[rows[dense_mask], dense_index[row_columns[dense_mask]]] = 1
        return matrix

    dense_right = build_dense_matrix(len(right), right_rows, right_columns).T
    postings_per_row = np.diff(arrays.lengths_to_offsets(sparse_nnz[columns])[offsets])
    for span in arrays.spans(
        postings_per_row[left] + len(right) + dense_index[-1], CELLS_PER_STRIP
    ):
        strip = left[span]
        rows, row_columns = to_coo_indices(strip)
        matched_rows = postings[
            arrays.concat_ranges(posting_starts[row_columns], sparse_nnz[row_columns])
        ]
        flat_indices = (
            np.repeat(rows * len(right), sparse_nnz[row_columns]) + matched_rows
        )
        sparse_counts = np.bincount(
            flat_indices, minlength=len(strip) * len(right)
        ).reshape(len(strip), len(right))
        yield strip, sparse_counts + (
            build_dense_matrix(len(strip), rows, row_columns) @ dense_right
        ).astype(np.int64)


def summarise_links(
    tile: pa.Table, links: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Aggregate the links between a tile's (node, copies) rows into one row per linked node.

    `root` is the smallest node in its connected component within the tile, which preserves connectivity, and
    `n_links` is the sum of its neighbours' `copies`. The links themselves are never shuffled.
    """
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes))
    for left, right in links:
        link_counts += np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        roots = _union_roots(roots, left, right)
    component_min = nodes.copy()
    has_links = link_counts > 0
    np.minimum.at(component_min, roots, nodes)
    summary = {
        "node": nodes,
        "root": component_min[roots],
        "n_links": link_counts.astype(np.int64),
    }
    return pa.table(summary).filter(has_links)


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
