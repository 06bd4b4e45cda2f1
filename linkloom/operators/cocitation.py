"""Exact top-k co-citation: find the pages that are most often linked from the same sources.

The full table of page pairs is never materialized or shuffled. Each page receives its sources' links as
arrays, its co-cited partners are counted within one task (several for a hub), and only the top k are emitted.

The sources with the highest out-degree ("lists") are excluded from pair generation. Each page has a bitmask
of the lists that link to it, so one bitwise AND counts the lists that two pages share. Pages that share only
lists are found by a search pruned with a lower bound, over the first few pages of each distinct bitmask.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    sort_array,
    struct,
)

from linkloom.graph import IndexedGraph
from linkloom.plans.iteration import choose_num_partitions
from linkloom.plans.lists import explode_by_key
from linkloom.plans.scratch import MaterializedFrame, checkpoint, store
from linkloom.plans.skew import SLICE_COLUMN, HotKeys, skew_join, top_k_per_group

MAX_LISTS = 64
PAGES_PER_BLOCK = 512
SEGMENTS_PER_TASK = 256
# Each page is first compared with this many members of each of its lists to compute its lower bound.
TRIAL_MEMBERS = 32

COMMON_LISTS = "(a.lists & b.lists)"
# A pair is generated once per shared list, so deduplicate by counting it only on the shortest one.
IS_FIRST_MEETING = f"shiftleft(shiftrightunsigned({COMMON_LISTS}, int(src)), int(src)) = {COMMON_LISTS}"


def co_cited_pages(
    graph: IndexedGraph, k: int = 5, num_lists: int = MAX_LISTS
) -> DataFrame:
    """Return the top `k` `related` pages for each `page` by `shared_sources`, breaking ties by name.

    Every source is counted in full. `num_lists` sets how many sources are counted with bitmasks rather
    than by pair generation, and does not affect the result.
    """
    if not 0 <= num_lists <= MAX_LISTS:
        raise ValueError(f"A page has room for 0 to {MAX_LISTS} lists, not {num_lists}")
    edges = graph.edges.frame
    out_degrees = store(edges.groupBy("src").count(), links="nvl(sum(count), 0)")
    list_sources = out_degrees.frame.orderBy(desc("count"), "src").limit(num_lists)
    list_bits = checkpoint(
        list_sources.selectExpr(
            "src", "row_number() OVER (ORDER BY count, src) - 1 AS bit"
        )
    )
    tagged_edges = edges.join(broadcast(list_bits.frame), "src", "left")
    list_masks = store(
        tagged_edges.filter("bit >= 0")
        .groupBy("dst")
        .agg(expr("bit_or(shiftleft(1L, bit)) AS lists"))
    )

    non_list_edges = skew_join(
        tagged_edges.filter("bit IS NULL"), list_masks, "dst", "left", keys_like=edges
    ).fillna(0)
    non_list_edges = non_list_edges.withColumn(
        "dst", col("dst").cast(graph.narrowest_id_type())
    )
    candidates = _top_partners_by_non_list_sources(
        non_list_edges, out_degrees, k
    ).union(_top_partners_by_lists_only(list_masks.frame, k))
    top_partners = store(
        _best(
            candidates.repartition("a")
            .groupBy("a", "b")
            .agg(F.max("shared").alias("shared")),
            k,
        )
    ).frame
    named = graph.with_names(top_partners, page="a", related="b")
    return named.selectExpr("page", "position", "related", "shared AS shared_sources")


def _top_partners_by_non_list_sources(
    edges: DataFrame, lengths: MaterializedFrame, k: int
) -> DataFrame:
    """Return each page's top partners among the pages that share at least one non-list source with it."""
    block_counts = lengths.frame.selectExpr(
        "src", f"ceil(count / {PAGES_PER_BLOCK}) AS blocks"
    ).filter("blocks > 1")
    segments = store(
        skew_join(edges, block_counts, "src", "left")
        .withColumn("block", expr("pmod(hash(dst), blocks)"))
        .repartition(
            choose_num_partitions(edges.sparkSession, 2 * lengths.totals["links"]),
            "src",
            "block",
        )
        .groupBy("src", "block")
        .agg(expr("sort_array(collect_list(struct(dst AS id, lists))) AS pages"))
    ).frame
    # An unsplit source has a single segment with a null block, which is paired only with itself.
    unsplit = segments.filter("block IS NULL")
    split = segments.filter("block IS NOT NULL")
    segment_pairs = (
        _join_segments(split, split)
        .select("pages_a", "pages_b")
        .union(unsplit.select("pages", "pages"))
    )
    partner_arrays = segment_pairs.selectExpr(
        "pages_b.id AS b", "pages_b.lists AS b_lists", "inline(pages_a) AS (a, a_lists)"
    )
    partner_arrays = partner_arrays.withColumn(
        "b_lists", expr("if(a_lists = 0, NULL, b_lists)")
    )

    loads = partner_arrays.groupBy("a").agg(expr("sum(size(b)) AS load"))
    grouped_pairs = (
        explode_by_key(partner_arrays, "a", ["b", "b_lists"], loads)
        .filter("a <> b")
        .groupBy("a", SLICE_COLUMN, "b")
    )
    pair_counts = grouped_pairs.agg(
        expr("count(*) + max(bit_count(a_lists & nvl(b_lists, 0L))) AS shared")
    )
    return top_k_per_group(
        pair_counts, ["a", SLICE_COLUMN], [desc("shared"), "b"], k
    ).select("a", "b", "shared")


def _top_partners_by_lists_only(list_masks: DataFrame, k: int) -> DataFrame:
    """Return each page's top partners, counting only shared lists.

    Pages with the same bitmask are interchangeable: only the first k + 1 of them can be in any page's
    top k, and the last of those representatives has the same partners as all later pages.
    """
    representatives = store(
        top_k_per_group(list_masks, ["lists"], ["dst"], k + 1)
    ).frame
    bit_positions = representatives.selectExpr(
        "dst", "lists", f"explode(sequence(0, {MAX_LISTS - 1})) AS src"
    )
    members = bit_positions.filter("getbit(lists, src) = 1")

    top_members = top_k_per_group(
        members, ["src"], [desc(bit_count("lists")), "dst"], TRIAL_MEMBERS
    )
    trial_members = checkpoint(
        top_members.selectExpr("src", "struct(dst AS id, lists) AS b")
    )
    trial_pairs = members.selectExpr("src", "struct(dst AS id, lists) AS a").join(
        broadcast(trial_members.frame), "src"
    )
    kth_partners = _best(
        _count_shared_lists(trial_pairs.filter("a.id <> b.id")), k
    ).filter(f"position = {k}")
    bounds = store(
        kth_partners.selectExpr("a AS dst", "shared AS bound", "b AS holder")
    ).frame

    # Prefix filtering: probe lists shortest first, as long as the remaining lists could still reach the bound.
    members_with_bounds = members.join(bounds, "dst", "left").fillna(0)
    probes = members_with_bounds.filter(
        "bit_count(shiftrightunsigned(lists, src)) >= bound"
    )
    pairs = _explode_page_pairs(
        _join_segments(
            _build_segments(probes, "bound", "holder"), _build_segments(members)
        ),
        members,
    )
    candidates = pairs.filter(
        f"bit_count({COMMON_LISTS}) + int(b.id <= a.holder) > a.bound"
    )
    top_partners = _best(_count_shared_lists(candidates), k).selectExpr(
        "a AS stand_in", "b", "shared"
    )

    last_representatives = representatives.groupBy("lists").agg(
        F.max("dst").alias("last_head")
    )
    page_to_representative = skew_join(
        list_masks, last_representatives, "lists"
    ).selectExpr("dst AS a", "least(dst, last_head) AS stand_in")
    return skew_join(page_to_representative, top_partners, "stand_in").select(
        "a", "b", "shared"
    )


def _build_segments(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect the targets of each `src` into one sorted `pages` array per `block` of ids."""
    pages_agg = sort_array(
        collect_list(struct(expr("dst AS id"), "lists", *extra_cols))
    ).alias("pages")
    return store(
        edges.groupBy("src", expr(f"dst DIV {PAGES_PER_BLOCK} AS block")).agg(pages_agg)
    ).frame


def _join_segments(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join segments on `src`, spreading sources with many segments across several tasks to limit skew."""
    hot_keys = HotKeys(left, ["src"], SEGMENTS_PER_TASK)
    left = left.toDF("src", "block_a", "pages_a")
    right = right.toDF("src", "block_b", "pages_b")
    return hot_keys.join(left, right)


def _explode_page_pairs(segment_pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Explode segment pairs into page pairs (`a`, `b`), repartitioning first to bound the pairs per task."""
    estimated_pairs = (
        edges.groupBy("src")
        .count()
        .selectExpr("bigint(nvl(sum(pow(count, 2)), 0))")
        .first()[0]
    )
    partitioned = segment_pairs.repartition(
        choose_num_partitions(edges.sparkSession, estimated_pairs), "block_a", "block_b"
    )
    return (
        partitioned.selectExpr("*", "explode(pages_a) AS a")
        .selectExpr("*", "explode(pages_b) AS b")
        .filter("a.id <> b.id")
    )


def _count_shared_lists(pairs: DataFrame) -> DataFrame:
    return pairs.filter(IS_FIRST_MEETING).selectExpr(
        "a.id a", "b.id b", f"bigint(bit_count({COMMON_LISTS})) shared"
    )


def _best(pair_counts: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(pair_counts, ["a"], [desc("shared"), "b"], k)
