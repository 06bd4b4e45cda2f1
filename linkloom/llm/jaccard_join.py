"""Exact Jaccard self-join on word n-grams, implemented as a blocked sparse matrix product.

Pairwise overlaps are the product of the document-by-n-gram matrix and its transpose. Size and prefix
filtering prune nearly all of that product: similar documents have similar sizes and share one of their
rarest n-grams. The remaining candidates are partitioned into row blocks, with near-duplicates
co-located. Each block pair that passes the filters is multiplied in a tile of bounded size, which
discards document pairs below the minimum overlap for their sizes.

A tile returns one row per linked document and never emits the pairs. Exact duplicates are compared
once. Unless all links must be counted, very large near-duplicate groups are first connected using two
tiles per document, and tiles within the resulting components are skipped as redundant.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    octet_length,
    struct,
)

from linkloom.llm import arrays, tiles
from linkloom.llm.batches import limit_arrow_batches
from linkloom.llm.bloom import attach
from linkloom.llm.classes import (
    label_connected_nodes,
    group_exact_duplicates,
    assign_components,
)
from linkloom.llm.columns import digest, text_or_empty, valid_text
from linkloom.llm.prefixes import compute_rare_prefixes, shingle_hashes
from linkloom.plans.scratch import MaterializedFrame, store
from linkloom.plans.skew import skew_join

# Fixed overhead added to each row's n-gram count, so a block's weight also bounds its row count.
ROW_WEIGHT = 128
MIN_BLOCK_WEIGHT = 2**13
MAX_BLOCK_WEIGHT = 2**19
# A group is considered huge if it would fill more than this many maximum-weight blocks.
HUGE_GROUP_BLOCKS = 8


def cluster_by_jaccard(
    documents: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_block_weight: int = MAX_BLOCK_WEIGHT,
) -> DataFrame:
    """Return each row's id, `n_shingles` and `component_id` (the smallest id in its connected component).

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingle set contains the distinct n-grams
    of `shingle_size` words, or a single shingle of all its words if it is shorter. Two rows are linked
    if their Jaccard similarity is greater than or equal to `threshold`. Texts are never truncated.
    `count_links` adds `n_links`, at a cost that grows with the number of links between distinct texts.

    Null or blank texts have an empty shingle set and are never linked. Rows are compared by text, so
    duplicate rows are linked, while rows that share an id may not be. `component_id` is null only if all
    ids in the component are null. Other columns are ignored, and empty input returns no rows.
    """
    self_join = _SelfJoin(documents, shingle_size, threshold, id_column, text_column)
    components = self_join.components(count_links, max_block_weight).select(
        "digest", "size", "n_links", "component_id"
    )
    return skew_join(self_join.classes.members, components, "digest").select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        expr("if(size > 0, component_id, id) AS component_id"),
        *([expr("if(size > 0, n_links, 0) AS n_links")] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one full row per `cluster_by_jaccard` component, choosing one with the smallest id."""
    components = _SelfJoin(
        documents, shingle_size, threshold, id_column, text_column
    ).components()
    keep_flags = store(
        components.filter("size > 0 AND n_links > 0").selectExpr(
            "digest AS key", "node = first_node AS value"
        )
    )
    rows = documents.select(
        struct("*").alias("row"),
        col(id_column).alias("id"),
        digest(text_or_empty(text_column)).alias("digest"),
    )
    flagged = attach(rows, col("digest"), keep_flags, "stays")
    representatives = (
        flagged.filter("stays")
        .groupBy("digest")
        .agg(expr("min_by(row, struct(id IS NULL, id)) AS row"))
    )
    return (
        flagged.filter("stays IS NULL")
        .select("row.*")
        .union(representatives.select("row.*"))
    )


class _SelfJoin:
    """Similarity self-join over the exact-duplicate groups in `classes`."""

    def __init__(
        self,
        documents: DataFrame,
        shingle_size: int,
        threshold: float,
        id_column: str,
        text_column: str,
    ):
        if shingle_size < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "The shingle size must be at least 1, and the threshold above 0 and at most 1."
            )
        self._shingle_size = shingle_size
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        limit_arrow_batches(documents.sparkSession)
        text = text_or_empty(text_column)
        self.classes = group_exact_duplicates(
            documents.select(
                col(id_column).cast("bigint").alias("id"),
                digest(text).alias("digest"),
                octet_length(text).alias("size"),
                valid_text(text_column).alias("content"),
            )
        )

    def components(
        self, count_links: bool = False, max_block_weight: int = MAX_BLOCK_WEIGHT
    ) -> DataFrame:
        """Return each exact-duplicate group with its n-gram count (`size`) and connected component.

        Without `count_links`, `n_links` is only meaningful as zero or nonzero.
        """
        prefixes = store(
            compute_rare_prefixes(self.classes, self._shingle_size, self._threshold)
        ).frame
        candidates = _group_candidates(prefixes)
        partition_weight = candidates.totals["weight"] // int(
            prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        capacity = min(max_block_weight, max(MIN_BLOCK_WEIGHT, partition_weight))
        row_blocks = _assign_row_blocks(candidates.frame, capacity)
        diagonal_summaries = None

        max_group_weight = HUGE_GROUP_BLOCKS * max_block_weight
        if row_blocks.totals["heaviest_group"] > max_group_weight and not count_links:
            diagonal_summaries = store(
                self._multiply(
                    _assign_diagonal_tiles(
                        row_blocks.frame.filter(f"group_weight > {max_group_weight}")
                    )
                )
            ).frame
            labelled = candidates.frame.join(
                label_connected_nodes(diagonal_summaries), "node", "left"
            )
            component_columns = {
                "group": expr("nvl2(label, xxhash64(label), group)"),
                "is_joined": isnotnull("label"),
            }
            row_blocks = _assign_row_blocks(
                store(labelled.withColumns(component_columns)).frame, capacity
            )

        summaries = self._multiply(
            row_blocks.frame.join(
                _plan_block_tiles(row_blocks.frame, capacity, self._threshold), "block"
            )
        )
        components = assign_components(
            self.classes,
            (
                summaries
                if diagonal_summaries is None
                else summaries.union(diagonal_summaries)
            ),
        )
        return components.join(prefixes.select("node", "size"), "node")

    def _multiply(self, tile_assignments: DataFrame) -> DataFrame:
        """Shuffle each `node`'s matrix row to its `tiles` and summarise the links found in each tile."""
        threshold = self._threshold

        def multiply_tile(tile: pa.Table) -> pa.Table:
            return tiles.summarise_links(tile, _links(tile, threshold))

        tile_lookup = store(
            tile_assignments.selectExpr("node AS key", "tiles AS value")
        )
        assigned_texts = attach(
            self.classes.contents, col("node"), tile_lookup, "tiles"
        ).filter("tiles IS NOT NULL")
        matrix = assigned_texts.withColumn(
            "shingles", shingle_hashes("content", self._shingle_size)
        )
        by_tile = matrix.select("node", "copies", "shingles", inline("tiles")).groupBy(
            "host", "part"
        )
        return by_tile.applyInArrow(multiply_tile, tiles.SUMMARY_SCHEMA)


def _group_candidates(prefixes: DataFrame) -> MaterializedFrame:
    """Return (node, size, tokens, group, is_joined) for nodes that share a prefix token, and their total `weight`.

    Nodes are grouped by their most frequent prefix token, which co-locates near-duplicates.
    """
    postings = prefixes.select("node", "size", explode("prefix").alias("token"))
    shared_postings = skew_join(
        postings,
        postings.groupBy("token").agg(expr("count(*) holders")).filter("holders > 1"),
        "token",
    )
    nodes = shared_postings.groupBy("node", "size").agg(
        expr("collect_list(token) AS tokens"),
        expr("max_by(token, struct(holders, token)) AS group"),
    )
    return store(
        nodes.withColumn("is_joined", lit(False)),
        weight=f"nvl(sum(size + {ROW_WEIGHT}), 0)",
    )


def _assign_row_blocks(candidates: DataFrame, capacity: int) -> MaterializedFrame:
    """Hash-partition each group's nodes into `blocks` whose weight is roughly bounded by `capacity`."""
    weight_sql = f"sum(size + {ROW_WEIGHT})"
    aggregations = [
        expr(f"{weight_sql} AS group_weight"),
        expr(f"ceil({weight_sql} / {capacity}) AS blocks"),
    ]
    groups = candidates.groupBy("group").agg(*aggregations)
    row_blocks = skew_join(candidates, groups, "group").selectExpr(
        "*", f"{_block_key_sql(0)} AS block"
    )
    return store(row_blocks, heaviest_group="nvl(max(group_weight), 0)")


def _block_key_sql(salt: int) -> str:
    return f"xxhash64(group, pmod(xxhash64({salt}, node), blocks))"


def _assign_diagonal_tiles(row_blocks: DataFrame) -> DataFrame:
    """Pair each block only with itself, in two independent partitionings whose overlaps connect the blocks."""
    tile_exprs = (
        f"struct({_block_key_sql(salt)} host, {salt}L part, true is_host, true is_guest)"
        for salt in range(2)
    )
    return row_blocks.selectExpr("node", f"array({', '.join(tile_exprs)}) AS tiles")


def _plan_block_tiles(
    row_blocks: DataFrame, capacity: int, threshold: Fraction
) -> DataFrame:
    """Return the `tiles` (host, part, is_host, is_guest) assigned to each `block`.

    Two blocks are paired if they share a prefix token and pass the size filter. The block with the larger
    weight is the host and the other is the guest. A tile contains one host and as many guests as the
    capacity allows; a block is also paired with itself. Blocks within an already connected group
    (`is_joined`) are never paired with each other.
    """
    side_sql = "struct(group_weight div blocks AS weight, block) AS side"
    postings = row_blocks.selectExpr(
        "explode(tokens) AS token", "group", "is_joined", side_sql, "size"
    )
    by_block = postings.groupBy("token", "group", "is_joined", "side")
    size_ranges = store(
        by_block.agg(F.min("size").alias("least"), F.max("size").alias("most"))
    )
    guests = size_ranges.select(
        "token",
        guest_group="group",
        guest="side",
        guest_least="least",
        guest_most="most",
    )

    group_matches = skew_join(
        size_ranges.frame,
        guests.frame.select("token", "guest_group").distinct(),
        "token",
    )
    candidate_pairs = group_matches.filter(
        "group <> guest_group OR NOT is_joined"
    ).join(guests.frame, ["token", "guest_group"])
    numerator = threshold.numerator
    denominator = threshold.denominator
    size_filter = f"{numerator} * least <= {denominator} * guest_most AND {numerator} * guest_least <= {denominator} * most"
    filtered_pairs = candidate_pairs.filter(f"guest <= side AND {size_filter}")
    block_pairs = filtered_pairs.selectExpr(
        "side.block AS host", "guest.block AS guest", "guest.weight"
    ).distinct()

    part_sql = f"(sum(weight) OVER (PARTITION BY host ORDER BY guest) - weight) div {capacity} AS part"
    roles = block_pairs.selectExpr("host", "guest", part_sql).selectExpr(
        "host", "part", "stack(2, host, false, guest, true) AS (block, is_guest)"
    )
    assignments = roles.groupBy("host", "part", "block").agg(
        expr("max(is_guest) AS is_guest")
    )
    return assignments.groupBy("block").agg(
        expr("collect_list(struct(host, part, block = host is_host, is_guest)) tiles")
    )


def _links(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    shingles, offsets = arrays.values_and_offsets(tile["shingles"].combine_chunks())
    sizes = np.diff(offsets)
    is_host = tile["is_host"].to_numpy()
    host_rows = np.flatnonzero(is_host)
    guest_rows = np.flatnonzero(tile["is_guest"].to_numpy())
    numerator = threshold.numerator
    denominator = threshold.denominator
    for guest_chunk, overlaps in tiles.compute_overlap_counts(
        shingles.to_numpy(), offsets, guest_rows, host_rows
    ):
        meets_threshold = (numerator + denominator) * overlaps >= numerator * (
            sizes[guest_chunk, None] + sizes[host_rows]
        )
        is_unique_pair = ~is_host[guest_chunk, None] | (
            guest_chunk[:, None] < host_rows
        )
        left, right = np.nonzero(meets_threshold & is_unique_pair)
        yield guest_chunk[left], host_rows[right]
