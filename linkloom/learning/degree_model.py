"""Log-log regression of PageRank on in-degree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, expr, log1p

from linkloom.graph import IndexedGraph
from linkloom.operators.degrees import compute_degrees
from linkloom.operators.pagerank import pagerank
from linkloom.plans.scratch import store


def fit_rank_from_degree(graph: IndexedGraph) -> tuple[DataFrame, float, float]:
    """Fit ln(rank) = intercept + slope * ln(1 + in_degree) by least squares.

    Returns a DataFrame with each page's `expected_rank` and actual-to-expected `ratio`, the intercept and the slope.
    """
    ranks_with_degrees = pagerank(graph).join(
        compute_degrees(graph.edges.frame), "id", "left"
    )
    pages = store(
        ranks_with_degrees.selectExpr("page", "nvl(in_degree, 0) AS in_degree", "rank"),
        slope="if(min(in_degree) < max(in_degree), regr_slope(ln(rank), ln(1 + in_degree)), 0D)",
        mean_x="nvl(avg(ln(1 + in_degree)), 0D)",
        mean_y="nvl(avg(ln(rank)), 0D)",
    )
    slope = pages.totals["slope"]
    intercept = pages.totals["mean_y"] - slope * pages.totals["mean_x"]
    fitted = pages.frame.withColumn(
        "expected_rank", exp(intercept + slope * log1p("in_degree"))
    )
    return fitted.withColumn("ratio", expr("rank / expected_rank")), intercept, slope
