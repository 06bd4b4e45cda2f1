"""Low-dimensional page embeddings computed from the link structure alone.

Random signs are diffused over the graph, which yields a random projection of each page's random-walk
neighbourhood (as in FastRP, Chen et al., 2019).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkloom.graph import IndexedGraph
from linkloom.learning.diffusion import diffuse


def compute_link_embeddings(
    graph: IndexedGraph, dimensions: int = 32, steps: int = 6
) -> DataFrame:
    """Return an L2-normalized `vector` for each `page` that has at least one edge."""
    axes = [f"axis_{index}" for index in range(dimensions)]
    sign_exprs = (
        f"if(xxhash64({index}, page) < 0, -1D, 1D) AS {axis}"
        for index, axis in enumerate(axes)
    )
    diffused = diffuse(
        graph, graph.pages.frame.selectExpr("id", *sign_exprs), axes, steps
    )
    # Diffusion biases all vectors towards the hubs; mean-centring removes that shared component.
    centred_sql = ", ".join(
        f"{axis} - ({diffused.totals[axis] or 0.0!r}D)" for axis in axes
    )
    vectors = graph.per_page(diffused.frame, "inner").selectExpr(
        "page", f"array({centred_sql}) AS vector"
    )
    with_norms = vectors.selectExpr(
        "*", "sqrt(aggregate(vector, 0D, (total, x) -> total + x * x)) AS length"
    )
    normalized_sql = (
        f"transform(vector, x -> if(length > 1e-12, x / length, {dimensions**-0.5!r}D))"
    )
    return with_norms.selectExpr("page", f"{normalized_sql} AS vector")
