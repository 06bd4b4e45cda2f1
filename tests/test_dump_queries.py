"""Compare the markup parsing and href decoding queries with brute-force reference implementations."""

from __future__ import annotations

import bz2
import gzip
import re
from collections import Counter

from linkloom.queries import dumps, links
from tests import brute_force as brute
from tests.support import InputTables, assert_rows_equal, collect_rows


def test_rank_pages(spark, tables):
    ranks = brute.pagerank(*brute.graph_from_records(brute.dump_records(tables)))
    top_ranks = sorted(ranks.items(), key=lambda item: (-round(item[1], 14), item[0]))[
        :101
    ]
    assert_rows_equal(dumps.rank_pages(spark, str(tables)), top_ranks)


def test_rank_pages_open_world(spark, tables):
    records = brute.dump_records(tables)
    dump_pages = {page for _, page, _ in records}
    ranks = brute.pagerank(*brute.graph_from_records(records, keep_missing=True))
    expected = [(page, page in dump_pages, rank) for page, rank in ranks.items()]
    assert_rows_equal(dumps.rank_pages_open_world(spark, str(tables)), expected)


def test_build_link_graph(spark, tables):
    expected = brute.adjacency_rows(
        *brute.graph_from_records(brute.dump_records(tables))
    )
    assert_rows_equal(dumps.build_link_graph(spark, str(tables)), expected)


def test_read_page_dump(spark, tables):
    expected = []
    for name, content in tables.rows("dump_archives"):
        decompress = {"gz": gzip.decompress, "bz2": bz2.decompress}.get(
            name.rsplit(".")[-1], bytes
        )
        lines = re.split(
            "[\r\n]", decompress(content).decode("utf-8-sig", errors="replace")
        )
        expected += [(name, line) for line in lines if line and name[0] not in "_."]
    assert_rows_equal(dumps.read_page_dump(spark, str(tables)), expected)


def test_read_page_dump_handles_special_file_names(spark, tmp_path):
    names = [
        "a:b.html",
        "a%3Ab.html",
        "x.html._COPYING_",
        "x.deflate",
        "X.GZ",
        "x.zstd",
        "[a]*{b}+ c?",
        "no suffix",
    ]
    archives = [(name, name.encode()) for name in [*names, "_a:b", ".x.deflate"]]
    archives.append(("c:d.gz", gzip.compress(b"c:d.gz")))
    tables = InputTables.write(tmp_path, dump_archives=archives)
    assert_rows_equal(
        dumps.read_page_dump(spark, str(tables)),
        [(name, name) for name in [*names, "c:d.gz"]],
    )


def test_end_to_end_with_large_scale_plans(spark, tables, large_scale_plans):
    test_rank_pages(spark, tables)
    test_build_link_graph(spark, tables)


def test_parse_pages(spark, tables):
    expected = [
        (
            line_id,
            page,
            brute.elements(markup) is not None,
            len(brute.extract_anchors(markup)),
        )
        for line_id, page, markup in brute.dump_records(tables)
    ]
    assert_rows_equal(dumps.parse_pages(spark, str(tables)), expected)


def test_extract_body_links(spark, tables):
    expected = [
        (line_id, position, page, href)
        for line_id, page, markup in brute.dump_records(tables)
        for position, (href, _) in enumerate(brute.extract_anchors(markup), 1)
    ]
    assert_rows_equal(dumps.extract_body_links(spark, str(tables)), expected)


def test_recovered_links_come_from_malformed_records_only(spark, tables):
    malformed = {
        (line_id, page)
        for line_id, page, markup in brute.dump_records(tables)
        if not brute.elements(markup)
    }
    recovered = collect_rows(dumps.recover_malformed_links(spark, str(tables)))
    assert bool(recovered) == bool(malformed)
    for line_id, _, src, href, dst in recovered:
        assert (line_id, src) in malformed
        assert dst == brute.resolve_target(href)


def test_dump_quality_report(spark, tables):
    statuses = ("empty", "no_colon", "bad_name", "malformed", "no_content", "usable")

    def classify_line(line: str) -> str:
        name, colon, markup = line.partition(":")
        nodes = brute.elements(markup) or []
        passed = (
            line,
            colon,
            brute.is_valid_page_name(name),
            nodes,
            any(map(brute.is_content, nodes)),
            False,
        )
        return next(status for status, ok in zip(statuses, passed) if not ok)

    expected = []
    for file, lines in brute.group_by_key(
        row[1:] for row in tables.rows("dump_lines")
    ).items():
        counts = Counter(map(classify_line, lines))
        pages = {
            line.split(":")[0] for line in lines if classify_line(line) in statuses[3:]
        }
        expected.append(
            (file, len(lines), *(counts[status] for status in statuses), len(pages))
        )
    assert_rows_equal(dumps.dump_quality_report(spark, str(tables)), expected)


def test_link_loss_report(spark, tables):
    records = brute.dump_records(tables)
    pages = {page for _, page, _ in records}
    seen = set()
    sources = {
        status: []
        for status in (
            "not_relative",
            "no_target",
            "self_link",
            "missing_target",
            "repeat",
            "edge",
        )
    }
    for _, page, markup in records:
        for href, _ in brute.extract_anchors(markup):
            dst = brute.resolve_target(href)
            matches = (
                brute.decode(href)[:1] != ".",
                not dst,
                dst == page,
                dst not in pages,
                (page, dst) in seen,
                True,
            )
            sources[list(sources)[matches.index(True)]].append(page)
            seen.add((page, dst))
    expected = [
        (status, len(src_pages), len(set(src_pages)))
        for status, src_pages in sources.items()
    ]
    assert_rows_equal(dumps.link_loss_report(spark, str(tables)), expected)


def test_page_record_conflicts(spark, tables):
    expected = []
    for page, markups in brute.group_by_key(
        record[1:] for record in brute.dump_records(tables)
    ).items():
        target_sets = [
            brute.targets(markup) for markup in markups if brute.elements(markup)
        ]
        in_any, in_all = (
            (set.union(*target_sets), set.intersection(*target_sets))
            if target_sets
            else ((), ())
        )
        if len(markups) > 1:
            malformed_count = len(markups) - len(target_sets)
            expected.append(
                (
                    page,
                    len(markups),
                    len(set(markups)),
                    malformed_count,
                    len(in_any),
                    len(in_all),
                )
            )
    assert_rows_equal(dumps.page_record_conflicts(spark, str(tables)), expected)


def test_anchor_text_index(spark, tables):
    records = brute.dump_records(tables)
    pages = {page for _, page, _ in records}
    sources_by_anchor = brute.group_by_key(
        ((dst, anchor_text), page)
        for _, page, markup in records
        for href, text in brute.extract_anchors(markup)
        if (dst := brute.resolve_target(href)) in pages and dst != page
        if (anchor_text := " ".join(re.findall("[^ \t\r\n]+", text)))
    )
    expected = [
        (*key, len(sources), len(set(sources)))
        for key, sources in sources_by_anchor.items()
    ]
    assert_rows_equal(dumps.anchor_text_index(spark, str(tables)), expected)


def test_graph_edition_diff(spark, tables):
    old_pages, old_edges = brute.stored_graph(tables)
    new_pages, new_edges = brute.graph_from_records(brute.dump_records(tables))
    old_links = brute.group_by_key(old_edges)
    new_links = brute.group_by_key(new_edges)
    expected = []
    for page in old_pages | new_pages:
        old = set(old_links[page])
        new = set(new_links[page])
        matches = dict(
            added=page not in old_pages,
            removed=page not in new_pages,
            changed=old != new,
            same=True,
        )
        expected.append(
            (
                page,
                max(matches, key=matches.get),
                len(new - old),
                len(old - new),
                len(old & new),
            )
        )
    assert_rows_equal(dumps.graph_edition_diff(spark, str(tables)), expected)


def test_rank_movers(spark, tables):
    old = brute.pagerank(*brute.stored_graph(tables))
    new = brute.pagerank(*brute.graph_from_records(brute.dump_records(tables)))
    growth = {
        page: new[page] * len(new) / (old[page] * len(old))
        for page in old.keys() & new.keys()
    }
    expected = [
        (page, old.get(page), new.get(page), growth.get(page)) for page in old | new
    ]
    assert_rows_equal(dumps.rank_movers(spark, str(tables)), expected)


def test_pagerank_warm_start(spark, tables):
    pages, edges = brute.graph_from_records(brute.dump_records(tables))
    previous_ranks = brute.stored_ranks(tables)
    seeds = {page: previous_ranks.get(page, 1 / len(pages)) for page in pages}
    total = sum(seeds.values())
    start = {page: seed / total for page, seed in seeds.items()}
    ranks = brute.pagerank(pages, edges, start=start)
    assert_rows_equal(
        dumps.pagerank_warm_start(spark, str(tables)),
        [(page, start[page], ranks[page]) for page in pages],
    )


def test_decode_links(spark, tables):
    expected = [
        (src, href, href and brute.decode(href), brute.has_bad_escape(href or ""))
        for src, href in tables.rows("raw_hrefs")
    ]
    assert_rows_equal(links.decode_links(spark, str(tables)), expected)


def test_resolve_link_targets(spark, tables):
    expected = [
        (src, dst)
        for src, href in tables.rows("raw_hrefs")
        if (dst := brute.resolve_target(href or ""))
    ]
    assert_rows_equal(links.resolve_link_targets(spark, str(tables)), expected)
