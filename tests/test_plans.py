"""Tests for skew handling, global ordering, fault-tolerant materialization and physical plans."""

from __future__ import annotations

from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, getbit, lit, spark_partition_id

from linkloom.operators.cleaning import build_adjacency, index_dump_for_snapshots
from linkloom.operators.extraction import extract_body_links
from linkloom.operators.pagerank import rank_walk
from linkloom.operators.snapshots import top_pages
from linkloom.plans.iteration import routed, session_settings
from linkloom.plans.lanes import score_per_key
from linkloom.plans.ordering import (
    previous_max,
    running_sum,
    sort_with_monotonic_ids,
    with_row_number,
)
from linkloom.plans.scratch import (
    checkpoint,
    get_scratch_folder,
    store,
    temporary_tables,
)
from linkloom.plans.skew import (
    SLICE_COLUMN,
    HotKeys,
    fits_broadcast,
    skew_join,
    top_k_per_group,
)
from linkloom.queries import inputs, snapshots
from tests.support import assert_rows_equal, frame, build_graph, collect_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 0 THEN id END AS key"
    return spark.range(1200, numPartitions=6).selectExpr(key_expr, "id AS value")


def test_store_writes_to_scratch_folder_and_records_statistics(spark):
    df = frame(
        spark, [("é", ["ab", "c"]), (None, None)], "name string, links array<string>"
    )
    table = store(df, named="count(name)")
    assert (table.rows, table.totals, table.column_bytes) == (
        2,
        {"named": 1},
        {"name": 18, "links": 35},
    )
    assert table.select(page="name").size_bytes == 34
    assert all(
        urlparse(get_scratch_folder(spark)).path in path
        for path in table.frame.inputFiles()
    )


def test_only_temporary_tables_are_removed(spark):
    persistent_table = store(spark.range(3))
    with temporary_tables(spark):
        temp_files = [
            Path(urlparse(path).path)
            for path in store(persistent_table.frame).frame.inputFiles()
        ]
        assert temp_files and all(path.exists() for path in temp_files)
    assert not any(path.exists() for path in temp_files)
    assert persistent_table.frame.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(cluster)


def test_session_settings_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), routed(
        spark.range(1).selectExpr("id AS src", "id AS dst"), 1
    ):
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("threshold", "fits"),
    [("10MB", True), ("2000b", True), ("1k", False), ("-1", False)],
)
def test_fits_broadcast_compares_measured_size_to_threshold(spark, threshold, fits):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert fits_broadcast(checkpoint(spark.range(1000))) is fits


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, large_scale_plans, skewed, plan_of, how):
    lookup_df = spark.range(0, 1200, 2).selectExpr("id AS key", "-id AS found")
    salted_df = skew_join(skewed, lookup_df, "key", how)
    assert SLICE_COLUMN in plan_of(salted_df)
    assert_rows_equal(salted_df, collect_rows(skewed.join(lookup_df, "key", how)))


def test_salting_splits_hot_keys_into_small_buckets(skewed):
    bucket_sizes = (
        HotKeys(skewed, ["key"], 40)
        .scatter(skewed)
        .groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert bucket_sizes.agg(F.max("count")).first()[0] < 80


def test_salting_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(1200, numPartitions=12).selectExpr("id % 1 AS key")
    assert (
        HotKeys(duplicates_df, ["key"], 40).scatter(duplicates_df).distinct().count()
        > 6
    )


def test_hot_source_is_split_across_partitions_and_reaches_all_destinations(
    spark, large_scale_plans
):
    with routed(
        spark.range(2000).selectExpr("id % 1 AS src", "id AS dst"), 2000
    ) as routes:
        partition_sizes = routes.edges.groupBy(spark_partition_id()).count()
        assert partition_sizes.agg(F.max("count")).first()[0] < 2000
        assert_rows_equal(
            routes.send(spark.range(1)).select("dst"), [(dst,) for dst in range(2000)]
        )
        joined_df = routes.attach(routes.edges.select("id", "dst"), spark.range(1))
        assert (
            joined_df.count() == 2000
            and joined_df.select(spark_partition_id()).distinct().count() > 1
        )


@pytest.mark.parametrize("threshold", [1000, -1])
def test_top_k_per_group_applies_partial_limit_before_final_shuffle(
    spark, skewed, plan_of, threshold
):
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        top_df = top_k_per_group(skewed, ["key"], [desc("value")], 2)
        assert "Partial" in plan_of(top_df) or plan_of(top_df).count("Exchange") == 2
        assert_rows_equal(top_df.filter("key = 0"), [(0, 1197, 1), (0, 1194, 2)])


def test_row_numbers_and_running_totals_span_range_partitions(
    spark, large_scale_plans, plan_of
):
    df = spark.range(500).selectExpr("id AS key", "id * 37 % 101 AS value")
    values = [key * 37 % 101 for key in range(500)]
    numbered = with_row_number(df, [desc("key")], "number")
    assert_rows_equal(numbered.drop("value"), [(key, 499 - key) for key in range(500)])

    ordered = sort_with_monotonic_ids(df, ["key"]).frame
    totals = ordered.select(
        "key",
        running_sum(ordered, "value").alias("a"),
        previous_max(ordered, "value").alias("b"),
    )
    assert len(ordered.inputFiles()) > 1 and "SinglePartition" not in plan_of(totals)
    assert_rows_equal(
        totals, zip(range(500), accumulate(values), accumulate(values, max, initial=-1))
    )


def test_score_per_key_handles_more_keys_than_batch_size(spark):
    seeds = [(f"key {index}", page) for index in range(5) for page in (index, 9)]

    def unpack_seed_bits(seed_bits, lanes):
        return seed_bits.withColumns(
            {lane: getbit("seed_bits", lit(index)) for index, lane in enumerate(lanes)}
        )

    scores = score_per_key(
        frame(spark, seeds, "key string, id bigint"),
        "key",
        unpack_seed_bits,
        batch_size=2,
    )
    assert_rows_equal(scores, [(*seed, 1) for seed in seeds])


def test_iteration_shuffles_only_messages(spark, plan_of):
    with routed(
        spark.range(100).selectExpr("id AS src", "id % 7 AS dst"), 100
    ) as routes:

        def step(state):
            return routes.send(state).groupBy(expr("dst AS id")).count()

        plan = plan_of(step(checkpoint(step(spark.range(100))).frame))
    assert plan.count("ENSURE_REQUIREMENTS") == 1 and "partial_count" in plan


def test_ranks_preserve_partitioning_across_iterations(spark, plan_of):
    with rank_walk(build_graph(spark, [("A", "B")])) as walk:
        for _ in range(3):
            assert "Exchange" not in plan_of(walk.ranks.groupBy("id").count())
            walk.step()


def test_link_extraction_parses_markup_once_and_prunes_columns(spark, tables, plan_of):
    plan = plan_of(extract_body_links(inputs.load_dump_records(spark, str(tables))))
    assert plan.count("MapInArrow") == 1 and "dump_file" not in plan


def test_top_pages_avoids_global_sort(spark, tables, plan_of):
    plan = plan_of(top_pages(inputs.load_stored_snapshot(spark, str(tables)).pages))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_build_adjacency_shuffles_links_once(spark, tables, plan_of):
    plan = plan_of(build_adjacency(inputs.load_stored_graph(spark, str(tables))))
    assert plan.count("Exchange hashpartitioning(src") == 1


def test_dangling_mass_scans_once_without_shuffling_links(spark, tables, plan_of):
    plan = plan_of(snapshots.dangling_mass(spark, str(tables)))
    assert (
        plan.count("FileScan")
        == plan.count("hashpartitioning")
        == plan.count("hashpartitioning(page")
        == 1
    )


def test_ranking_edges_are_built_without_exploding_link_arrays(spark, tables, plan_of):
    plan = plan_of(
        index_dump_for_snapshots(
            inputs.load_dump_records(spark, str(tables))
        ).edges.frame
    )
    assert "Generate" not in plan and "array" not in plan


def test_hot_key_detection_is_cached_for_same_key_columns(skewed):
    assert HotKeys.of(skewed, ["key"]) is HotKeys.of(
        skewed.withColumn("other", lit(1)), ["key"]
    )
    assert HotKeys.of(skewed, ["key"]) is not HotKeys.of(
        skewed.filter("value > 5"), ["key"]
    )
