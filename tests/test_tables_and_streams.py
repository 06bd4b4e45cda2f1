"""Tests for exactly-once semantics of loads, upserts and streams under reruns, late data and crashes."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from linkloom.jobs import loading
from linkloom.jobs.maintenance import PageTable, TargetTable
from linkloom.sources.tables import SCHEMAS
from linkloom.sources.upserts import DailySetTable, UpsertTable
from linkloom.streaming.links import (
    IncrementalLinkGraph,
    LinkRegistry,
    StreamingPageRank,
    TrendingTargets,
)
from linkloom.streaming.pages import (
    LateUpdates,
    LinkChangeLog,
    PageStore,
    UpdateHealthMetrics,
)
from tests import brute_force as brute
from tests.odd_rows import timestamp_at, build_html_with_links
from tests.support import (
    build_arrow_table,
    assert_rows_equal,
    get_file_mtimes,
    frame,
    read_part_lines,
)


def make_put_update(
    update_id: int, page: str, hour: float, *targets: str, delay: float = 0
) -> tuple:
    return (
        update_id,
        page,
        "put",
        timestamp_at(hour),
        timestamp_at(hour + delay),
        build_html_with_links(*targets),
    )


def delete(update_id: int, page: str, hour: float) -> tuple:
    return update_id, page, "delete", timestamp_at(hour), timestamp_at(hour), None


def create_updates_df(spark, *rows: tuple):
    return frame(spark, rows, SCHEMAS["page_updates"])


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Feed rows to a streaming job. With `crash`, fail once between the batch write and Spark's commit, then restart."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def run_stream(job, table: str) -> None:
        job.start(
            spark.readStream.schema(SCHEMAS[table]).parquet(str(source_dir)),
            partitions=2,
        ).awaitTermination()

    def process_rows(job, table: str, rows: list[tuple], crash: bool = False) -> None:
        pq.write_table(
            build_arrow_table(rows, SCHEMAS[table]),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        original_apply = job.apply

        def apply_and_crash(*args):
            original_apply(*args)
            raise RuntimeError("staged crash")

        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="staged crash"
            ):
                patch.setattr(job, "apply", apply_and_crash)
                run_stream(job, table)
        run_stream(job, table)

    return process_rows


def test_ingestion_is_idempotent(spark, tmp_path):
    lines_df = frame(
        spark,
        enumerate(["A:B:x", "", " ", ":x", "A~:x"]),
        "line_id bigint, line string",
    )
    loading.ingest_page_records(lines_df, str(tmp_path))
    mtimes_before_rerun = get_file_mtimes(tmp_path)
    loading.ingest_page_records(lines_df, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun
    assert_rows_equal(
        loading.read_accepted_records(spark, str(tmp_path)), [(0, "A", "B:x")]
    )
    expected_quarantined = [
        (2, "no_colon", " "),
        (3, "empty_name", ":x"),
        (4, "tilde_name", "A~:x"),
    ]
    assert_rows_equal(
        loading.read_quarantined_lines(spark, str(tmp_path)), expected_quarantined
    )


def test_upsert_table_handles_replays_uncommitted_batches_and_compaction(
    spark, tmp_path
):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint", lambda df: df.agg(F.sum("id").alias("id")), 2
    )
    (tmp_path / "0000000001-batch").mkdir()
    pq.write_table(
        build_arrow_table([(1000,)], "id bigint"),
        tmp_path / "0000000001-batch/part.parquet",
    )
    totals = []
    for batch_id in (0, 0, 1, 2, 2, 3):
        table.upsert(frame(spark, [(2**batch_id,)], "id bigint"), batch_id)
        totals.append(table.read().first()[0])
    assert totals == [1, 1, 3, 7, 7, 15]
    assert table.read(before=2).first()[0] == 3
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "0000000002-merged",
        "0000000003-batch",
    }


def test_append_only_log_is_compacted_incrementally(spark, tmp_path):
    log = UpsertTable(spark, str(tmp_path), "id bigint", compact_every=3)
    for batch_id in range(10):
        log.upsert(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert_rows_equal(log.read(), [(batch_id,) for batch_id in range(10)])
    assert_rows_equal(log.read(before=9), [(batch_id,) for batch_id in range(9)])
    scanned_dirs = {path.split("/")[-2] for path in log.read().inputFiles()}
    assert scanned_dirs == {"0000000006-merged", "0000000009-merged-0000000007"}


def test_daily_set_scan_prunes_day_partitions(spark, tmp_path):
    table = DailySetTable(spark, str(tmp_path), "id bigint", compact_every=2)
    for batch_id, day in [(0, 1), (1, 2), (1, 2), (2, 2), (3, 2), (4, 2)]:
        table.add(
            spark.range(batch_id, batch_id + 1, numPartitions=1).withColumn(
                "day", lit(day)
            ),
            [day],
            batch_id,
        )
    assert_rows_equal(table.scan([1, 2, 3], before=2).distinct(), [(0, 1), (1, 2)])
    assert_rows_equal(
        table.scan([2], before=5), [(batch_id, 2) for batch_id in range(1, 5)]
    )
    scanned_partitions = {
        tuple(path.split("/")[-3:-1]) for path in table.scan([2], before=5).inputFiles()
    }
    assert scanned_partitions == {
        ("day=2", "part=0000000003-merged"),
        ("day=2", "part=0000000004-batch"),
    }


def test_late_and_duplicate_updates_do_not_overwrite_newer_versions(spark, tmp_path):
    table = PageTable(spark, str(tmp_path))
    records = [("A", "1"), ("A", "2"), ("B", "3"), ("C", "4"), ("C", "4")]
    table.load_dump(frame(spark, records, "page string, html string"))
    newer_df = create_updates_df(
        spark, make_put_update(1, "A", 5, "X"), delete(2, "B", 5)
    )
    for batch_df in (
        newer_df,
        create_updates_df(spark, delete(3, "A", 1), make_put_update(4, "B", 1, "Y")),
        newer_df,
    ):
        table.merge_updates(batch_df)
        assert_rows_equal(
            table.read().drop("html_md5"),
            [("A", build_html_with_links("X"), 1), ("C", "4", None)],
        )


def test_links_of_unchanged_pages_reflect_target_deletes_and_inserts(spark, tmp_path):
    table = TargetTable(spark, str(tmp_path / "targets"))
    table.load_dump(
        frame(
            spark,
            [("A", build_html_with_links("B", "C")), ("B", "")],
            "page string, html string",
        )
    )
    for name in ("once", "twice"):
        table.merge_updates(
            create_updates_df(
                spark, delete(1, "B", 1), make_put_update(2, "C", 1, "A", "B")
            )
        )
        table.write_graph(str(tmp_path / name))
        assert sorted(read_part_lines(tmp_path / name)) == ["A~~C", "C~~A"]


def test_pending_link_resolves_when_target_arrives(spark, tmp_path, deliver):
    job = IncrementalLinkGraph(spark, str(tmp_path / "job"))
    deliver(job, "dump_lines", [(1, "file", f"A:{build_html_with_links('B')}")])
    assert_rows_equal(job.read(), [("A", [])])
    deliver(
        job, "dump_lines", [(2, "file", f"B:{build_html_with_links('A')}")], crash=True
    )
    assert_rows_equal(job.read(), [("A", ["B"]), ("B", ["A"])])


def test_long_running_streams_compact_and_resume_after_restart(spark, tmp_path):
    num_batches, links = 34, set()
    for start, stop in [(0, 33), (33, num_batches)]:
        for batch_id in range(start, stop):
            targets = [f"P{(batch_id + offset) % num_batches}" for offset in (5, 33)]
            links |= {(f"P{batch_id}", target) for target in targets}
            rows_by_table = {
                "dump_lines": [
                    (
                        batch_id,
                        "file",
                        f"P{batch_id}:{build_html_with_links(*targets, 'Missing')}",
                    )
                ],
                "raw_links": [
                    (f"P{batch_id % 30}", "X", timestamp_at(1)),
                    ("A", f"P{batch_id}", timestamp_at(24 * (batch_id + 1))),
                ],
            }
            for table, rows in rows_by_table.items():
                (tmp_path / table).mkdir(exist_ok=True)
                pq.write_table(
                    build_arrow_table(rows, SCHEMAS[table]),
                    tmp_path / table / f"{batch_id:02}.parquet",
                )
        graph_job, trends_job = IncrementalLinkGraph(
            spark, str(tmp_path / "graph")
        ), TrendingTargets(spark, str(tmp_path / "trends"))
        reader = spark.readStream.option("maxFilesPerTrigger", 1)
        queries = [
            job.start(
                reader.schema(SCHEMAS[table]).parquet(str(tmp_path / table)),
                partitions=1,
            )
            for job, table in [(graph_job, "dump_lines"), (trends_job, "raw_links")]
        ]
        for query in queries:
            query.awaitTermination()
            assert (
                query.lastProgress["batchId"] == stop - 1
                and not query.lastProgress["stateOperators"]
            )

    assert_rows_equal(
        graph_job.read(),
        [
            (page, sorted(targets))
            for page, targets in brute.group_by_key(links).items()
        ],
    )
    assert {path.split("/")[-2] for path in graph_job.read().inputFiles()} == {
        "0000000032-merged",
        "0000000033-batch",
    }
    assert set(
        pq.read_table(tmp_path / "graph/waiting/0000000032-merged")["dst"].to_pylist()
    ) == {"Missing", "P33"}
    later_day_rows = [
        (timestamp_at(24 * (batch_id + 1)).date(), 1, f"P{batch_id}", 1)
        for batch_id in range(num_batches)
    ]
    assert_rows_equal(
        trends_job.read(), [(timestamp_at(1).date(), 1, "X", 30), *later_day_rows]
    )
    assert len(list(tmp_path.glob("trends/sightings/day=*/part=*-merged"))) == 1


def test_link_events_are_not_double_counted_after_crash(spark, tmp_path, deliver):
    job = LinkRegistry(
        spark, str(tmp_path / "job"), frame(spark, [("A",), ("B",)], "page string")
    )
    deliver(
        job,
        "raw_links",
        [
            ("A", "B", timestamp_at(5)),
            ("A", "B", timestamp_at(5)),
            ("A", "C", timestamp_at(5)),
        ],
        crash=True,
    )
    deliver(job, "raw_links", [("A", "B", timestamp_at(1)), ("B", "A", None)])
    assert_rows_equal(
        job.read(),
        [("A", "B", 3, timestamp_at(1), timestamp_at(5)), ("B", "A", 1, None, None)],
    )


def test_late_rows_update_top_targets_for_earlier_day(spark, tmp_path, deliver):
    job = TrendingTargets(spark, str(tmp_path / "job"), k=1)
    deliver(
        job,
        "raw_links",
        [
            ("A", "X", timestamp_at(1)),
            ("A", "Y", timestamp_at(1)),
            ("A", "Z", timestamp_at(500)),
        ],
        crash=True,
    )
    deliver(
        job, "raw_links", [("A", "X", timestamp_at(2)), ("B", "Y", timestamp_at(23.9))]
    )
    assert_rows_equal(
        job.read(),
        [(timestamp_at(1).date(), 1, "Y", 2), (timestamp_at(500).date(), 1, "Z", 1)],
    )


def test_streaming_pagerank_publishes_report_after_each_batch(spark, tmp_path, deliver):
    pages_df = frame(spark, [("A",), ("B",), ("C",)], "page string")
    for edge in [("A", "B"), ("B", "C")]:
        job = StreamingPageRank(spark, str(tmp_path / "job"), pages_df)
        deliver(job, "raw_links", [(*edge, None)], crash=True)
    assert [
        read_part_lines(report)[0][0]
        for report in sorted(tmp_path.glob("job/reports/*"))
    ] == ["B", "C"]
    assert_rows_equal(
        job.read(), brute.pagerank(set("ABC"), {("A", "B"), ("B", "C")}).items()
    )


def test_invalid_updates_are_quarantined_exactly_once(spark, tmp_path, deliver):
    job = PageStore(spark, str(tmp_path / "job"))
    invalid_updates = [
        make_put_update(2, "A~", 1),
        (3, "A", "touch", timestamp_at(9), timestamp_at(9), None),
        (4, "A", "put", None, timestamp_at(9), None),
    ]
    deliver(job, "page_updates", [delete(1, "A", 5), *invalid_updates], crash=True)
    deliver(
        job, "page_updates", [make_put_update(5, "A", 1, delay=99), *invalid_updates]
    )
    assert_rows_equal(job.read(), [("A", 1, timestamp_at(5), True, None)])
    reasons_df = job.quarantine.read().select("update_id", "reason")
    assert_rows_equal(
        reasons_df, [(2, "bad_page"), (3, "unknown_kind"), (4, "no_time")]
    )


def test_watermark_keeps_updates_within_allowed_lateness(spark, tmp_path, deliver):
    metrics_job = UpdateHealthMetrics(spark, str(tmp_path / "job"))
    late_updates_job = LateUpdates(spark, str(tmp_path / "late"))
    max_delay_update = make_put_update(2, "A", 0.99, delay=24)
    deliver(
        metrics_job,
        "page_updates",
        [make_put_update(1, "A", 48.99, delay=-24), max_delay_update],
        crash=True,
    )
    deliver(metrics_job, "page_updates", [make_put_update(3, "A", 0.98, delay=24.01)])
    deliver(
        metrics_job,
        "page_updates",
        [max_delay_update, make_put_update(4, "A", 0.99, delay=24)],
    )
    deliver(late_updates_job, "page_updates", [])
    assert_rows_equal(
        metrics_job.read(),
        [(timestamp_at(0), 2, 0, 0, 1), (timestamp_at(48), 1, 0, 0, 1)],
    )
    assert_rows_equal(late_updates_job.read().select("update_id"), [(3,)])


def test_link_change_log_deduplicates_updates_and_ignores_stale_versions(
    spark, large_scale_plans, tmp_path, deliver
):
    job = LinkChangeLog(spark, str(tmp_path / "job"))
    first_update = make_put_update(1, "A", 5, "X", "Y")
    deliver(job, "page_updates", [first_update], crash=True)
    deliver(
        job,
        "page_updates",
        [
            first_update,
            make_put_update(2, "A", 4, "Z", delay=2),
            make_put_update(3, "A", 7, "Y", "Z"),
            delete(4, "A", 8),
        ],
    )
    changes = {
        "added": [(1, "X"), (1, "Y"), (3, "Z")],
        "removed": [(3, "X"), (4, "Y"), (4, "Z")],
    }
    assert_rows_equal(
        job.read(),
        [
            (update_id, "A", dst, action)
            for action in changes
            for update_id, dst in changes[action]
        ],
    )
