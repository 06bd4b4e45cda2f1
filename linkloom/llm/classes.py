"""First and last stages of near-duplicate detection: grouping exact duplicates and labeling components.

Rows with identical content form a group, which is compared once as a single node. The comparison cost
is therefore independent of the number of exact duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, isnull, struct

from linkloom.graph import symmetrize_edges
from linkloom.llm.bloom import build_filter_from_keys, optimal_num_words
from linkloom.operators.components import weak_component_labels
from linkloom.plans.scratch import MaterializedFrame, checkpoint, store
from linkloom.plans.skew import skew_join


@dataclass(frozen=True)
class DuplicateGroups:
    """Rows grouped by identical content.

    `members` has (id, digest) for each row. `table` has (digest, node, first_id, copies) for each
    group, and the total `size` of their contents. `contents` has (node, copies, content) for each group.
    """

    members: DataFrame
    table: MaterializedFrame
    contents: DataFrame


def group_exact_duplicates(rows: DataFrame) -> DuplicateGroups:
    """Group (id, digest, size, content) rows by digest, shuffling content only for candidate duplicates."""
    members = store(rows.select("id", "digest", "size")).frame
    groups = members.groupBy("digest").agg(
        *map(expr, ["min(id) first_id", "count(*) copies", "max(size) size"])
    )
    # Use first_id as the node id, so unique rows need no join. Hash the digest if that id is null or ambiguous.
    ambiguous_ids = (
        groups.groupBy("first_id").agg(expr("count(*) AS uses")).filter("uses > 1")
    )
    node_expr = (
        "if(first_id IS NULL OR uses IS NOT NULL, xxhash64(digest), first_id) AS node"
    )
    nodes = skew_join(groups, ambiguous_ids, "first_id", "left").selectExpr(
        "digest", node_expr, "first_id", "copies", "size"
    )
    needs_lookup = "copies > 1 OR NOT node <=> first_id"
    table = store(nodes, size="nvl(sum(size), 0)", special=f"count_if({needs_lookup})")

    lookup_keys = table.frame.filter(needs_lookup).selectExpr("digest AS key")
    is_candidate = build_filter_from_keys(
        lookup_keys, optimal_num_words(table.totals["special"])
    ).might_contain(col("digest"))
    deduplicated_df = (
        rows.filter(is_candidate)
        .groupBy("digest")
        .agg(first("content").alias("content"))
    )
    candidate_contents = store(
        deduplicated_df.join(table.frame.filter(is_candidate), "digest").select(
            "node", "copies", "content"
        )
    )
    contents = (
        rows.filter(~is_candidate)
        .selectExpr("id AS node", "1L AS copies", "content")
        .union(candidate_contents.frame)
    )
    return DuplicateGroups(
        members.drop("size"),
        table.select("digest", "node", "first_id", "copies"),
        contents,
    )


def label_connected_nodes(summaries: DataFrame) -> DataFrame:
    """Return (node, outside_links, label) for each linked node in the tile summaries (node, root, n_links).

    Nodes in the same connected component share a label. The connected components algorithm runs only on
    roots that are connected across tiles, so its cost does not depend on the size of a near-duplicate cluster.
    """
    roots_agg = expr("sort_array(collect_set(root)) AS roots")
    nodes = store(
        summaries.groupBy("node").agg(
            F.sum("n_links").alias("outside_links"), roots_agg
        )
    ).frame
    labeled_df = nodes.selectExpr("node", "outside_links", "roots[0] AS label")
    root_edges = store(
        nodes.selectExpr("roots[0] AS src", "explode(roots) AS dst")
        .filter("src <> dst")
        .distinct()
    )
    if not root_edges.rows:
        return labeled_df
    root_vertices = checkpoint(
        symmetrize_edges(root_edges.frame).selectExpr("src AS id").distinct()
    )
    root_labels = checkpoint(weak_component_labels(root_vertices, root_edges)).select(
        label="id", leader="label"
    )
    return skew_join(labeled_df, root_labels, "label", "left").selectExpr(
        "node", "outside_links", "nvl(leader, label) AS label"
    )


def assign_components(groups: DuplicateGroups, summaries: DataFrame) -> DataFrame:
    """Compute `n_links` and the connected component of each duplicate group from the tile summaries.

    `n_links` is the number of other rows that each row in the group links to. `component_id` is the
    smallest id in the component, and `first_node` is the node containing that id.
    """
    labeled_df = store(
        groups.table.frame.join(label_connected_nodes(summaries), "node", "left")
    ).frame
    first_member = F.min(struct(isnull("first_id"), "first_id", "node")).alias("first")
    connected_df = labeled_df.filter("label IS NOT NULL")
    isolated_df = labeled_df.filter("label IS NULL")
    assigned_df = skew_join(
        connected_df, connected_df.groupBy("label").agg(first_member), "label"
    )
    return assigned_df.unionByName(isolated_df, allowMissingColumns=True).selectExpr(
        "digest",
        "node",
        "copies - 1 + nvl(outside_links, 0) AS n_links",
        "nvl(first.first_id, first_id) AS component_id",
        "nvl(first.node, node) AS first_node",
    )
