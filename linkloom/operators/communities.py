"""Modularity-based community detection, based on the Louvain method (Blondel et al., 2008).

Each page moves to the neighbouring community with the highest modularity gain. Each community is then
contracted into one node, and the process repeats on the much smaller graph. Modularity penalizes a
community's total degree, which prevents a hub's community from absorbing the whole graph.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from linkloom.graph import IndexedGraph, to_undirected_edges
from linkloom.operators.components import name_components, relabel_edges
from linkloom.plans.iteration import MessageRouter, routed
from linkloom.plans.scratch import MaterializedFrame, checkpoint, store
from linkloom.plans.skew import skew_join

MOVES_PER_LEVEL = 4
MIN_GAIN = 0.1
# Moves are randomized, so a level with no modularity gain is retried before assuming convergence.
RETRIES = 3


def link_communities(
    graph: IndexedGraph,
    moves_per_level: int = MOVES_PER_LEVEL,
    min_gain: float = MIN_GAIN,
) -> DataFrame:
    """Return each page's `community` (its smallest page name) and `community_size`, ignoring edge direction.

    The algorithm converges when a level's relative modularity gain is below `min_gain`.
    Increasing `moves_per_level` finds better communities but takes longer.
    """
    edges = _materialize_weighted_edges(
        to_undirected_edges(graph.edges.frame).withColumn("weight", lit(1.0))
    )
    labels, modularity, max_volume = _run_louvain_levels(
        graph.ids, edges, moves_per_level, min_gain, prefer_large=True
    )
    if max_volume > edges.rows / 2:
        # Preferring high-volume nodes is fastest, but one community absorbed most of the graph, so retry without it.
        alt_labels, alt_modularity, _ = _run_louvain_levels(
            graph.ids, edges, moves_per_level, min_gain, prefer_large=False
        )
        labels = alt_labels if alt_modularity > modularity else labels
    return name_components(graph, labels, "community")


def _run_louvain_levels(
    ids: DataFrame,
    edges: MaterializedFrame,
    moves_per_level: int,
    min_gain: float,
    prefer_large: bool,
) -> tuple[DataFrame, float, float]:
    """Return the community `label` of each `id`, the final modularity and the largest community's volume."""
    total_volume = edges.rows
    nodes = _materialize_nodes(
        edges.frame.groupBy(expr("src AS id")).agg(F.sum("weight").alias("volume"))
    )
    labels = ids.withColumn("label", col("id"))
    modularity = _modularity(nodes, total_volume, total_volume) if total_volume else 0.0

    seeds = count()
    failed_attempts = 0
    has_converged = False
    while edges.rows and not has_converged:
        assignments = _run_local_moving(
            nodes,
            edges,
            total_volume,
            list(islice(seeds, moves_per_level)),
            prefer_large,
        )
        cut_edges = relabel_edges(edges.frame.filter("src < dst"), assignments)
        pairs = cut_edges.groupBy(
            expr("least(src, dst) AS src"), expr("greatest(src, dst) AS dst")
        )
        merged_edges = _materialize_weighted_edges(
            pairs.agg(F.sum("weight").alias("weight"))
        )
        merged_nodes = _materialize_nodes(
            assignments.frame.groupBy(expr("label AS id")).agg(
                F.sum("volume").alias("volume")
            )
        )
        gain = (
            _modularity(merged_nodes, merged_edges.totals["weight"], total_volume)
            - modularity
        )
        failed_attempts += gain <= 0
        has_converged = failed_attempts > RETRIES or 0 < gain < min_gain * modularity
        if gain > 0:
            relabeled = skew_join(
                labels,
                assignments.select(label="id", new_label="label"),
                "label",
                "left",
            )
            labels = checkpoint(
                relabeled.selectExpr("id", "nvl(new_label, label) AS label")
            ).frame
            nodes = merged_nodes
            edges = merged_edges
            modularity = modularity + gain
    return labels, modularity, nodes.totals["largest"]


def _materialize_weighted_edges(pairs: DataFrame) -> MaterializedFrame:
    """Store each undirected edge once and return a view, with statistics, covering both directions."""
    stored = store(pairs, weight="2 * nvl(sum(weight), 0D)")
    symmetric_edges = stored.frame.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "weight"
    )
    column_bytes = {name: 2 * size for name, size in stored.column_bytes.items()}
    return replace(
        stored, frame=symmetric_edges, rows=2 * stored.rows, column_bytes=column_bytes
    )


def _materialize_nodes(nodes: DataFrame) -> MaterializedFrame:
    return store(nodes, squares="sum(volume * volume)", largest="nvl(max(volume), 0D)")


def _modularity(
    nodes: MaterializedFrame, cut_weight: float, total_volume: int
) -> float:
    return 1 - cut_weight / total_volume - nodes.totals["squares"] / total_volume**2


def _run_local_moving(
    nodes: MaterializedFrame,
    edges: MaterializedFrame,
    total_volume: int,
    seeds: list[int],
    prefer_large: bool,
) -> MaterializedFrame:
    """Run one round of moves per seed, starting from singleton communities. Return (id, volume, label).

    Nodes move synchronously. To prevent oscillation, the first round only allows moves to a higher sort
    key (volume if `prefer_large`, otherwise random), and each later round skips a random quarter of the nodes.
    """
    with routed(edges.frame, nodes.rows + edges.rows) as router:
        state = nodes.frame.selectExpr(
            "id", "volume", "id AS label", "volume AS label_volume"
        )
        sort_key = f"(if({prefer_large}, {{0}}_volume, 0), xxhash64({seeds[0]}, {{0}}))"
        assignments = _move_nodes(
            router,
            state,
            total_volume,
            f"{sort_key.format('offer')} > {sort_key.format('label')}",
        )
        for seed in seeds[1:]:
            volumes = assignments.frame.groupBy("label").agg(
                F.sum("volume").alias("label_volume")
            )
            state = skew_join(assignments.frame, checkpoint(volumes), "label")
            assignments = _move_nodes(
                router, state, total_volume, f"pmod(xxhash64({seed}, id), 4) > 0"
            )
    return assignments


def _move_nodes(
    router: MessageRouter, state: DataFrame, total_volume: int, move_condition: str
) -> MaterializedFrame:
    """Move each node to the allowed candidate community (`offer`) with the highest gain, if better than staying.

    Too many nodes may join a hub's community in the same round, so a node reverts to a singleton
    community when that improves modularity.
    """
    candidates = (
        router.send(state.drop("volume"))
        .groupBy(
            expr("dst AS id"),
            expr("label AS offer"),
            expr("label_volume AS offer_volume"),
        )
        .agg(expr("sum(weight) AS pull"))
    )
    move_gain = f"if(offer <> label AND {move_condition}, pull - volume * offer_volume / {total_volume}, NULL)"
    # Break ties with a tiny hash-based jitter that varies by node and is deterministic across runs.
    jitter = "(1 + pmod(xxhash64(id, offer), 1000000) * 1e-15)"
    stay_gain = f"sum(if(offer = label, pull, 0)) - max(volume * (label_volume - volume)) / {total_volume}"
    best_label = f"""CASE WHEN max({move_gain}) > greatest({stay_gain}, 0) THEN max_by(offer, {move_gain} * {jitter})
                    WHEN {stay_gain} < 0 AND bool_or({move_condition}) THEN id ELSE max(label) END"""
    candidates_by_node = router.attach(candidates, state).groupBy("id")
    return checkpoint(
        candidates_by_node.agg(
            expr("max(volume) AS volume"), expr(f"{best_label} AS label")
        )
    )
