"""Tests for the ranking stages and end-to-end pipeline: output files, restarts and failure handling."""

from __future__ import annotations

import bz2
import gzip
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from linkloom import cli
from linkloom.jobs import stages
from linkloom.jobs.journal import JournaledRun
from linkloom.jobs.pipeline import RankingRun, rank_pages
from linkloom.sources import text
from tests import brute_force as brute
from tests.odd_rows import SIX_PAGE_DUMP, build_html_with_links
from tests.support import (
    assert_rows_equal,
    read_metrics,
    get_file_mtimes,
    frame,
    read_part_lines,
    write_text,
)

GRAPH_LINES = ["A~~B~~C", "B~~C", "C~~A~~D", "D", "E~~C", "F"]
EDGES = {(line[0], link) for line in GRAPH_LINES for link in line.split("~~")[1:]}
# Expected values computed with exact rational arithmetic.
RANKS_AFTER_TEN_STEPS = {
    "C": 0.326345668281,
    "A": 0.200903076273,
    "D": 0.200903076273,
    "B": 0.147393099373,
    "E": 0.062227539899,
    "F": 0.062227539899,
}


def assert_snapshot(snapshot_dir, step: int) -> None:
    rank_by_line = dict(line.rsplit("~~", 1) for line in read_part_lines(snapshot_dir))
    assert sorted(rank_by_line) == GRAPH_LINES
    ranks = {line[0]: float(rank) for line, rank in rank_by_line.items()}
    assert ranks == pytest.approx(brute.pagerank(set("ABCDEF"), EDGES, step), rel=1e-12)


def compute_rank_deltas(step: int) -> dict[str, float]:
    before, after = (
        brute.pagerank(set("ABCDEF"), EDGES, steps) for steps in (step - 1, step)
    )
    return {page: after[page] - before[page] for page in after}


def assert_total_change(snapshot_dir, step: int) -> None:
    assert read_metrics(snapshot_dir) == {
        "total_change": pytest.approx(sum(map(abs, compute_rank_deltas(step).values())))
    }


def test_pipeline_writes_output_for_every_stage(spark, tmp_path):
    write_text(tmp_path / "input", SIX_PAGE_DUMP[:2])
    (tmp_path / "input/more.bz2").write_bytes(
        bz2.compress("\r\n".join(SIX_PAGE_DUMP[2:5]).encode())
    )
    (tmp_path / "input/rest.gz").write_bytes(
        gzip.compress("\n".join(SIX_PAGE_DUMP[5:]).encode())
    )

    assert_rows_equal(rank_pages(spark, str(tmp_path)), RANKS_AFTER_TEN_STEPS.items())
    assert sorted(read_part_lines(tmp_path / "output")) == GRAPH_LINES
    assert read_metrics(tmp_path / "output") == {"page_count": 6}
    for step in range(11):
        assert_snapshot(tmp_path / f"output{step}", step)
    for step in range(1, 11):
        assert_total_change(tmp_path / f"output{step}", step)
    assert [
        line.split("   ")[0] for line in read_part_lines(tmp_path / "top100_Pages")
    ] == list(RANKS_AFTER_TEN_STEPS)


def test_pipeline_resumes_from_last_completed_stage(spark, tmp_path):
    write_text(tmp_path / "input", SIX_PAGE_DUMP)
    RankingRun(spark, str(tmp_path), steps=4).rank(stop_after=1)
    (tmp_path / "input/lines.txt").write_text("Other:<p/>")
    mtimes_before_resume = get_file_mtimes(tmp_path)
    # Simulate a partially written snapshot.
    write_text(tmp_path / "output2", ["A~~B~~C~~0.9", "B~"])

    assert_rows_equal(
        rank_pages(spark, str(tmp_path), steps=4),
        brute.pagerank(set("ABCDEF"), EDGES, 4).items(),
    )
    assert mtimes_before_resume.items() <= get_file_mtimes(tmp_path).items()
    assert_snapshot(tmp_path / "output2", 2)
    assert len(list(tmp_path.glob("_unfinished-output2-*/lines.txt"))) == 1

    mtimes_after_resume = get_file_mtimes(tmp_path)
    assert rank_pages(spark, str(tmp_path), steps=4).count() == 6
    with pytest.raises(ValueError, match="use a new folder"):
        rank_pages(spark, str(tmp_path), steps=5)
    assert get_file_mtimes(tmp_path) == mtimes_after_resume


def test_ranks_existing_graph_without_input_dump(spark, tmp_path):
    write_text(tmp_path / "output", GRAPH_LINES)
    (tmp_path / "output/_SUCCESS").touch()
    assert_rows_equal(
        rank_pages(spark, str(tmp_path), steps=1, k=2),
        [("C", 0.426388888889), ("A", 0.143055555556)],
    )


def test_snapshot_interval_skips_intermediate_snapshots(spark, tmp_path):
    write_text(tmp_path / "input", SIX_PAGE_DUMP)
    rank_pages(spark, str(tmp_path), steps=3, snapshot_every=2)
    assert sorted(path.name for path in tmp_path.glob("output?")) == [
        "output0",
        "output2",
        "output3",
    ]
    assert_snapshot(tmp_path / "output3", 3)


def test_stage_failure_aborts_pipeline_without_report(spark, tmp_path):
    write_text(tmp_path / "input", SIX_PAGE_DUMP)
    # Simulate a corrupt archive.
    (tmp_path / "input/corrupt.gz").write_bytes(b"not gzip")
    with pytest.raises((Py4JJavaError, PySparkException)):
        rank_pages(spark, str(tmp_path))
    assert (
        not list(tmp_path.glob("output*")) and not (tmp_path / "top100_Pages").exists()
    )


def test_cli_chains_stages(spark, tmp_path):
    write_text(tmp_path / "dump", SIX_PAGE_DUMP)
    for command, source, target, *options in [
        ("clean", "dump", "graph"),
        ("seed", "graph", "step0"),
        ("step", "step0", "step1"),
        ("step", "step1", "step2"),
        ("continue", "step2", "step5", "--steps", "3"),
        ("rank", "graph", "walk", "--steps", "2"),
    ]:
        cli.main(
            [command, str(tmp_path / source), str(tmp_path / target), *options], spark
        )
    for name in ("step0", "step1", "step2", "step5", "walk0", "walk1", "walk2"):
        assert_snapshot(tmp_path / name, int(name[-1]))


def test_cli_runs_query(spark, tables, tmp_path):
    cli.main(["query", "count_pages", str(tables), str(tmp_path / "count")], spark)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "count")),
        [(len(brute.stored_graph(tables)[0]),)],
    )


def test_report_is_single_sorted_file_and_never_overwritten(spark, tmp_path):
    snapshot_path = write_text(
        tmp_path / "snapshot",
        ["B~~A~~5.0E-4", "1999~~0.2495", "C~~0.0005", "A~~1999~~B~~0.75"],
    )
    stages.report_top_pages(spark, snapshot_path, str(tmp_path / "report"), k=3)
    with pytest.raises(AnalysisException, match="already exists"):
        stages.report_top_pages(spark, snapshot_path, str(tmp_path / "report"), k=1)
    assert len(list(tmp_path.glob("report/part-*"))) == 1
    assert read_part_lines(tmp_path / "report") == [
        "A   0.75",
        "1999   0.2495",
        "B   5.0E-4",
    ]


def test_text_format_round_trips_names_and_ranks_exactly(spark, tmp_path):
    ranks = {"\ufeffmark": 1 / 3, "0042": 5e-324, "NaN": 0.1 + 0.2, " é ": 1.0}
    ranked_df = frame(spark, ranks.items(), "page string, rank double").selectExpr(
        "*", "array('10412E2') AS links"
    )
    text.write_ranked_graph(ranked_df, str(tmp_path / "snapshot"))
    snapshot_df = text.read_ranked_graph(spark, str(tmp_path / "snapshot"))
    assert sorted(snapshot_df.collect()) == sorted(
        (page, ["10412E2"], rank) for page, rank in ranks.items()
    )


def test_line_breaks_in_page_names_are_escaped(spark, tmp_path):
    adjacency_df = frame(
        spark, [("A", ["two\r\nlines"])], "page string, links array<string>"
    )
    text.write_adjacency(adjacency_df, str(tmp_path / "graph"))
    assert read_part_lines(tmp_path / "graph") == ["A~~two~%0D~%0Alines"]


def test_text_format_round_trips_special_characters_and_large_ranks(spark, tmp_path):
    tokens = ["~", "\n", "\r", "%", "%0A", "%7E", "a"]
    pages = sorted(
        {
            "".join(parts)
            for length in range(1, 5)
            for parts in product(tokens, repeat=length)
        }
    )
    ranks = [10.0, 15.35, 100.0, 1234567.875, 1e7, 1.5e300, 0.25]
    expected = [
        (page, sorted({page, "z~"}), ranks[index % len(ranks)])
        for index, page in enumerate(pages)
    ]
    ranked_df = frame(spark, expected, "page string, links array<string>, rank double")
    text.write_ranked_graph(ranked_df, str(tmp_path / "s"))
    assert (
        sorted(text.read_ranked_graph(spark, str(tmp_path / "s")).collect()) == expected
    )


def test_names_in_external_files_are_not_unescaped(spark, tmp_path):
    graph_path = write_text(tmp_path / "graph", ["A~~B~", "x~%0Ay~~Talk~A"])
    stages.seed_ranks(spark, graph_path, str(tmp_path / "seeded"))
    assert sorted(read_part_lines(tmp_path / "seeded")) == [
        "A~~B~%7E~~0.5",
        "x~%7E%0Ay~~Talk~A~~0.5",
    ]
    seeded_df = text.read_ranked_graph(spark, str(tmp_path / "seeded"))
    assert_rows_equal(seeded_df, [("A", ["B~"], 0.5), ("x~%0Ay", ["Talk~A"], 0.5)])


def test_rank_above_ten_is_parsed_by_next_step(spark, tmp_path):
    first_path = write_text(
        tmp_path / "first", ["A~~C~~9.0", "B~~C~~9.0", "C~~A~~1.0", "D~~1.0E999"]
    )
    ranks = dict(
        stages.step_snapshot(spark, first_path, str(tmp_path / "second"))
        .select("page", "rank")
        .collect()
    )
    assert ranks["C"] == pytest.approx(15.35) and max(
        read_part_lines(tmp_path / "second")
    ).endswith("E1")
    copied_path = write_text(tmp_path / "copied", read_part_lines(tmp_path / "second"))
    expected = brute.pagerank(
        set("ABC"), {("A", "C"), ("B", "C"), ("C", "A")}, 1, ranks
    )
    assert_rows_equal(
        stages.step_snapshot(spark, copied_path, str(tmp_path / "third")).drop("links"),
        expected.items(),
    )


def test_unreadable_lines_are_counted_in_metrics(spark, tmp_path):
    rows = [("A", [], float("inf")), ("B", [], None), ("C", [], -1.0), ("D", [], 0.0)]
    text.write_ranked_graph(
        frame(spark, rows, "page string, links array<string>, rank double"),
        str(tmp_path / "s"),
    )
    assert read_metrics(tmp_path / "s") == {"unreadable_lines": 3}


def test_graph_stage_is_incomplete_until_page_count_is_written(
    spark, tmp_path, monkeypatch
):
    def crash(*args, **kwargs):
        raise RuntimeError("staged crash")

    write_text(tmp_path / "input", SIX_PAGE_DUMP)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="staged crash"
    ):
        patch.setattr(text, "report_figures", crash)
        rank_pages(spark, str(tmp_path), steps=0)
    rank_pages(spark, str(tmp_path), steps=0)
    assert read_metrics(tmp_path / "output") == {"page_count": 6}


def test_resumed_run_with_missing_targets_matches_uninterrupted_run(spark, tmp_path):
    write_text(tmp_path / "input", [f"A:{build_html_with_links('x%0Ay', 'x%250Ay')}"])
    missing_targets = ["x\ny", "x%0Ay"]
    ranks = brute.pagerank(
        {"A", *missing_targets}, set(product("A", missing_targets)), 3
    )
    run = RankingRun(spark, str(tmp_path), steps=3, keep_missing_targets=True)
    run.rank(stop_after=1)
    for _ in range(2):
        assert_rows_equal(
            run.rank(), [(page, rank, page == "A") for page, rank in ranks.items()]
        )
    assert_rows_equal(run.report(run.rank()), ranks.items())
    assert sorted(read_part_lines(tmp_path / "output")) == [
        "A~~x~%0Ay~~x%0Ay",
        "x%0Ay",
        "x~%0Ay",
    ]
    assert_rows_equal(
        text.read_adjacency(spark, run.graph_folder),
        [("A", missing_targets), *((page, []) for page in missing_targets)],
    )


def test_journaled_run_records_each_step_exactly_once(spark, tmp_path):
    write_text(tmp_path / "input", [f"{line}~~{1 / 6!r}" for line in GRAPH_LINES])
    run = JournaledRun(spark, str(tmp_path), last_step=3, logged_share=0.5)
    run.advance(stop_after=1)
    mtimes_before_resume = get_file_mtimes(tmp_path)
    # Simulate a partially written snapshot.
    write_text(tmp_path / "output2", ["A~~B~~C~~0.9", "B~"])
    run.advance()
    assert mtimes_before_resume.items() <= get_file_mtimes(tmp_path).items()

    expected_history, expected_log = [], []
    for step in (1, 2, 3):
        assert_snapshot(tmp_path / f"output{step}", step)
        assert_total_change(tmp_path / f"output{step}", step)
        ranks = brute.pagerank(set("ABCDEF"), EDGES, step)
        for page, *links in (line.split("~~") for line in GRAPH_LINES):
            is_logged = brute.sampling_bucket(page, step) < 500
            expected_history.append(
                (step, page, ranks[page], compute_rank_deltas(step)[page], is_logged)
            )
            expected_log += [
                (step, page, links, ranks[page], compute_rank_deltas(step)[page])
            ] * is_logged
    assert_rows_equal(run.history(), expected_history)
    assert_rows_equal(run.log(), expected_log)
