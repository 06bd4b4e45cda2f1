"""Link prediction: suggest the links that a page is most likely missing.

A candidate link from a source to a target is scored on three signals:

    backlink     the target links to the source
    two_step     two-step random walks lead from the source to the target
    popularity   the target has a high in-degree

Each edge is extended by up to eight seeded walks, each following a different out-link of its target.
Out-links are sampled uniformly, so the same rule applies to pages of any degree and the cost is linear
in the number of edges. Candidate pairs are bucketed by their signals (the `*_grade` columns), and a
bucket's probability (`chance`) is the fraction of its pairs that are observed edges. The target's
popularity is a lower bound on a pair's probability.

The endpoints of an edge's walks are sent to its source in a single row, along with everything needed
to bucket them, so the pairs are shuffled only once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

from linkloom.functions.draws import uniform_hash_sql
from linkloom.graph import IndexedGraph
from linkloom.operators.degrees import compute_degrees
from linkloom.plans.iteration import choose_num_partitions, session_settings
from linkloom.plans.lists import explode_by_key, with_block_number
from linkloom.plans.ordering import with_row_number
from linkloom.plans.scratch import store
from linkloom.plans.skew import SLICE_COLUMN, skew_join, join_endpoints, top_k_per_group

# Deterministically hold out 1/16 of all pairs by hashing the page names.
IS_HIDDEN = "md5(concat(src_page, '~~', dst_page)) < '1'"
WALKS_PER_EDGE = 8
# Additive smoothing: a pseudo-count of non-edges per bucket, which prevents overconfidence in rare buckets.
DOUBT = 20
LINKS_PER_BLOCK = 1024
# Use small input splits: bucketed pairs take only about three bytes each on disk, and a task sorts all its input.
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "16m"}

# A reciprocal link is more likely if the source has mostly out-links and the target mostly in-links.
_LINKS_OUT = "(src_out_degree + 1) / (src_in_degree + src_out_degree + 1)"
_IS_LINKED = "(dst_in_degree + 1) / (dst_in_degree + dst_out_degree + 1)"
GRADES = {
    "backlink_grade": f"ceil(8 * backlink * {_LINKS_OUT} * {_IS_LINKED})",
    "two_step_grade": "ceil(log2(1 + 64 * two_step / sqrt(src_out_degree + 1)))",
    "popularity_grade": "floor(log2(1 + dst_in_degree))",
}


def suggest_links(
    graph: IndexedGraph, k: int = 5, walks_per_edge: int = WALKS_PER_EDGE
) -> DataFrame:
    """Return, for each `src` id, the top `k` `dst` ids that it does not link to yet, ranked by `position`."""
    model = LinkPredictionModel(graph, walks_per_edge)
    candidates = model.chances_from_evidence(only_lacking=True).union(
        model.most_popular_targets(k, only_lacking=True)
    )
    sort_order = [desc("chance"), "dst"]
    # Each pair appears at most twice, so the top 2k rows contain the top k distinct pairs.
    top_candidates = top_k_per_group(candidates, ["src"], sort_order, 2 * k)
    deduplicated = top_candidates.groupBy("src", "dst").agg(
        F.max("chance").alias("chance")
    )
    with session_settings(deduplicated.sparkSession, SMALL_SPLITS):
        return store(
            top_k_per_group(deduplicated, ["src"], sort_order, k).drop("chance")
        ).frame


def evaluate_suggestions(
    graph: IndexedGraph, k: int = 5
) -> tuple[DataFrame, float | None]:
    """Hold out some edges, suggest links from the rest, and measure recall on the held-out edges.

    Returns the suggestions (`src`, `dst`, `position`, `is_hidden`) and the recall, which is None if no edge was held out.
    """
    named_edges = join_endpoints(graph.edges.frame, graph.pages.select("id", "page"))
    edges = store(
        named_edges.selectExpr("src", "dst", f"{IS_HIDDEN} AS is_hidden"),
        hidden="count_if(is_hidden)",
    )
    train_df = edges.frame.filter("NOT is_hidden").drop("is_hidden")
    train_edges = replace(
        edges.select("src", "dst"),
        frame=train_df,
        rows=edges.rows - edges.totals["hidden"],
    )
    predictions = suggest_links(IndexedGraph(graph.pages, train_edges), k)
    labelled = predictions.join(
        edges.frame.filter("is_hidden"), ["src", "dst"], "left"
    ).fillna(False)
    suggestions = store(labelled, found="count_if(is_hidden)")
    result = graph.with_names(suggestions.frame, src="src", dst="dst").select(
        "src", "dst", "position", "is_hidden"
    )
    return result, (
        suggestions.totals["found"] / edges.totals["hidden"]
        if edges.totals["hidden"]
        else None
    )


class LinkPredictionModel:
    """Estimates link probabilities for (src, dst) pairs. A pair's probability is the maximum from either method."""

    def __init__(self, graph: IndexedGraph, walks_per_edge: int = WALKS_PER_EDGE):
        self._walks_per_edge = walks_per_edge
        pages = (
            graph.per_page(compute_degrees(graph.edges.frame))
            .fillna(0)
            .withColumn("seed", xxhash64("page"))
        )
        self._pages = store(pages.drop("page"), most_links="nvl(max(out_degree), 0)")
        self._long_pages = store(
            self._pages.frame.filter(f"out_degree > {LINKS_PER_BLOCK}")
        )
        self._lists = self._link_lists(graph)

    def chances_from_evidence(self, only_lacking: bool = False) -> DataFrame:
        """Return the fitted `chance` of each pair supported by a backlink or a walk.

        If `only_lacking` is set, existing edges are excluded.
        """
        popularity_sql = (
            f"array(tinyint({GRADES['popularity_grade']})) AS popularity_grade"
        )
        reversed_edges = self._lists.frame.selectExpr(
            "own_id AS dst",
            "in_degree AS dst_in_degree",
            "out_degree AS dst_out_degree",
            "1D AS backlink",
            "inline(arrays_zip(targets, in_degrees, out_degrees)) AS (src, src_in_degree, src_out_degree)",
        )
        backlinks = reversed_edges.selectExpr(
            "src",
            "array(dst) dst",
            popularity_sql,
            f"{GRADES['backlink_grade']} backlink_grade",
        )
        links = self._lists.frame.selectExpr(
            "id AS src", "targets AS dst", "true AS is_edge"
        )
        signals = self._walks().unionByName(backlinks, True).unionByName(links, True)

        key_sizes = self._pages.frame.selectExpr(
            "id src", f"in_degree + {self._walks_per_edge + 1} * out_degree AS load"
        )
        pairs = (
            explode_by_key(signals, "src", ["dst", "popularity_grade"], key_sizes)
            .groupBy("src", SLICE_COLUMN, "dst")
            .agg(
                expr("float(nvl(sum(1 / sqrt(middle_degree)), 0D)) AS two_step"),
                expr("count(is_edge) AS is_edge"),
                *(
                    expr(f"nvl(max({name}), 0) AS {name}")
                    for name in ("src_out_degree", "backlink_grade")
                ),
                expr("max(popularity_grade) AS popularity_grade"),
            )
        )
        supported = pairs.filter("src <> dst AND two_step + backlink_grade > 0")
        bucketed = supported.withColumn(
            "two_step_grade", expr(GRADES["two_step_grade"])
        )
        bucketed = store(bucketed.select("src", "dst", "is_edge", *GRADES)).frame
        probabilities = store(
            bucketed.groupBy(*GRADES).agg(
                expr(f"sum(is_edge) / (count(*) + {DOUBT}) AS chance")
            )
        )
        candidates = bucketed.filter("is_edge = 0") if only_lacking else bucketed
        # Safe to broadcast: signals are bucketed into eighths or on a log scale, so any graph has few buckets.
        return candidates.join(broadcast(probabilities.frame), list(GRADES)).selectExpr(
            "src", "bigint(dst) AS dst", "chance"
        )

    def most_popular_targets(self, k: int, only_lacking: bool = False) -> DataFrame:
        """Return, for each source, enough top pages by in-degree to include `k` new targets, with their `chance`.

        These pairs are not used for fitting, and a less popular page cannot reach the top `k` on popularity alone.
        """
        ranking = with_row_number(
            self._pages.frame.select("id", "in_degree"),
            [desc("in_degree"), "id"],
            "rank",
        )
        ranking = ranking.selectExpr(
            "rank", "id AS dst", f"in_degree / {max(1, self._pages.rows)} AS chance"
        )
        ranking = store(
            ranking.filter(f"rank <= {k + self._pages.totals['most_links']}")
        )
        # Each source needs k ranks, plus one for itself and one per existing link that could displace a candidate.
        links = self._links().selectExpr("src", "middle AS dst", "src_out_degree")
        ranked_links = skew_join(links, ranking.select("dst", "rank"), "dst")
        existing_links = store(
            ranked_links.filter(f"rank <= {k} + src_out_degree").select("src", "dst")
        )
        link_counts = self._pages.frame.selectExpr("id AS src").join(
            existing_links.frame.groupBy("src").count(), "src", "left"
        )
        max_ranks = store(
            link_counts.selectExpr("src", f"{k} + nvl(count, 0) AS last")
        ).frame
        rank_ranges = max_ranks.selectExpr(
            "*", f"explode(sequence(0L, last, {LINKS_PER_BLOCK})) AS first"
        )
        ranks = rank_ranges.selectExpr(
            "src",
            f"explode(sequence(first, least(last, first + {LINKS_PER_BLOCK - 1}))) AS rank",
        )
        pairs = skew_join(ranks, ranking, "rank").select("src", "dst", "chance")
        return (
            pairs.filter("src <> dst").join(
                existing_links.frame, ["src", "dst"], "left_anti"
            )
            if only_lacking
            else pairs
        )

    def _link_lists(self, graph: IndexedGraph) -> Measured:
        """Build adjacency lists: one row per page and `block`, with sorted `targets`, their degrees and `grades`."""
        id_type = graph.narrowest_id_type()
        edges = graph.edges.frame.select("src", "dst")
        links = with_block_number(
            edges, "src", "dst", LINKS_PER_BLOCK, self._long_pages.select(src="id")
        )
        degrees = self._pages.select(
            dst="id", dst_in_degree="in_degree", dst_out_degree="out_degree"
        )
        link_sql = f"struct({id_type}(dst) dst, dst_in_degree, dst_out_degree, tinyint({GRADES['popularity_grade']}) grade)"
        blocks = (
            skew_join(links, degrees, "dst")
            .repartition(
                choose_num_partitions(edges.sparkSession, 2 * graph.edges.rows),
                "src",
                "block",
            )
            .groupBy("src", "block")
            .agg(expr(f"sort_array(collect_list({link_sql})) AS links"))
            .selectExpr(
                "src AS id",
                f"{id_type}(src) AS own_id",
                "block",
                "links.dst AS targets",
                "links.grade AS grades",
                "links.dst_in_degree AS in_degrees",
                "links.dst_out_degree AS out_degrees",
            )
        )
        return store(blocks.join(self._pages.frame.hint("shuffle_hash"), "id"))

    def _links(self) -> DataFrame:
        """Return one row per edge from `src` to `middle`, with the source's seed and out-degree."""
        links = self._lists.frame.selectExpr("*", "explode(targets) AS middle")
        return links.selectExpr(
            "id src",
            "seed src_seed",
            "out_degree src_out_degree",
            "bigint(middle) AS middle",
        )

    def _walks(self) -> DataFrame:
        """Return each edge's walk endpoints, sampled at even intervals from its target's links with a random offset."""
        num_walks_sql = f"least(out_degree, {self._walks_per_edge})"
        start_sql = f"{uniform_hash_sql('src_seed, seed')} AS start"
        indices_sql = f"transform(sequence(0, {num_walks_sql} - 1), walk -> floor((walk + start) * out_degree / {num_walks_sql}))"

        links = self._links()
        multi_block_pages = self._long_pages.select("seed", "out_degree", middle="id")
        blocks_sql = f"if(seed IS NULL, array(0L), array_distinct(transform({indices_sql}, at -> at DIV {LINKS_PER_BLOCK})))"
        block_lookups = skew_join(
            links, multi_block_pages, "middle", "left"
        ).selectExpr("*", start_sql)
        block_lookups = block_lookups.selectExpr(
            *links.columns, f"explode_outer({blocks_sql}) AS block"
        )

        adjacency = self._lists.select(
            "block", "seed", "in_degree", "out_degree", "targets", "grades", middle="id"
        )
        block_indices_sql = (
            f"filter({indices_sql}, at -> at DIV {LINKS_PER_BLOCK} = block) AS places"
        )
        return (
            skew_join(block_lookups, adjacency, ["middle", "block"])
            .selectExpr("*", start_sql)
            .selectExpr("*", block_indices_sql)
            .selectExpr(
                "src",
                "src_out_degree",
                "in_degree + out_degree AS middle_degree",
                f"transform(places, at -> targets[int(at % {LINKS_PER_BLOCK})]) AS dst",
                f"transform(places, at -> grades[int(at % {LINKS_PER_BLOCK})]) AS popularity_grade",
            )
        )
