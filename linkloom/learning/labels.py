"""Split editor-assigned labels into training and held-out sets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkloom.graph import IndexedGraph
from linkloom.operators.topics import unambiguous_labels
from linkloom.plans.scratch import store

# Deterministically hold out 25% of pages by hashing the page name.
IS_HELD_OUT = "md5(page) < '4'"


def join_page_labels(graph: IndexedGraph, labels: DataFrame, column: str) -> DataFrame:
    """Return each page's `id`, unambiguous `label`, `held_out` flag and `known` training label (null if held out)."""
    pages = graph.pages.frame.select("id", "page").join(
        unambiguous_labels(labels, column), "page", "left"
    )
    training_label_sql = f"if({IS_HELD_OUT}, NULL, label) AS known"
    return store(
        pages.selectExpr(
            "id", "page", "label", f"{IS_HELD_OUT} AS held_out", training_label_sql
        )
    ).frame
