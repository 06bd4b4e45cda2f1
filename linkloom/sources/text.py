"""Readers and writers for the text formats passed between stages of the ranking pipeline.

    page dump      name:markup
    stored graph   page~~link~~link          (just the page if it has no links)
    snapshot       page~~link~~link~~rank    (page~~rank if it has no links)
    report         page, three spaces, rank  (highest rank first)

Names are always treated as strings, so `0042` and `NaN` are preserved. Ranks are written at full precision.

Values that these formats cannot represent are escaped: a line break in a name as `~%0A` or `~%0D`, an
ambiguous tilde as `~%7E`, and a rank of 10 or more in scientific notation. A folder that contains
escaped values is flagged with a marker file. Folders without the marker are read without unescaping.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, element_at, explode, expr, split, when

from linkloom.graph import Graph
from linkloom.plans.skew import ensure_min_partitions
from linkloom.sources.folders import (
    SUCCESS_MARKER,
    has_marker,
    report_figures,
    create_marker,
)

FIELD_SEPARATOR = "~~"
REPORT_SEPARATOR = "   "
RANK_BELOW_TEN = r"\A[0-9]\.[0-9]+(E-[0-9]+)?\z"
RANK_OF_ANY_SIZE = r"\A[0-9]\.[0-9]+(E-?[0-9]+)?\z"
BYTE_ORDER_MARK = "\ufeff"
RESPELLED_MARKER = "_RESPELLED"

_HAS_RESPELLED_NAME = "contains(line, '~%')"
_HAS_RESPELLED_VALUE = f"{_HAS_RESPELLED_NAME} OR rank >= 10"
# Spark only switches to scientific notation at 1e7, so format ranks in [10, 1e7) manually.
_SPELLED_RANK = r"""if(rank >= 10 AND rank < 1e7, concat(
    regexp_replace(replace(string(rank), '.'), '^(.)(.+?)0*$', '$1.$2E'), instr(string(rank), '.') - 2
), string(rank))"""


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the non-empty lines of a folder of plain, gzip or bzip2 text files as (file_name, line).

    Lines end at LF, CRLF or CR, and invalid UTF-8 is replaced with U+FFFD. Files whose names start
    with an underscore or a dot, such as in-progress uploads, are skipped.
    """
    lines = spark.read.schema("value string").text(folder).filter("value <> ''")
    visible_lines = lines.filter("left(_metadata.file_name, 1) NOT IN ('_', '.')")
    return visible_lines.select(
        unescape_file_name("_metadata.file_name").alias("file_name"),
        expr("make_valid_utf8(value) AS line"),
    )


def unescape_file_name(file_name_col: str) -> Column:
    """Percent-decode a file name column, preserving plus signs."""
    return expr(f"url_decode(replace({file_name_col}, '+', '%2B'))")


def write_lines(
    rows: DataFrame,
    line_expr: str,
    folder: str,
    respelled: str = "false",
    figures: Mapping[str, str] | None = None,
) -> None:
    """Evaluate the SQL expression `line_expr` for each row and write the lines to a new folder.

    `respelled` is a SQL predicate on a row and its `line` column; if any row matches, the escape marker
    is created. `figures` maps metric names to aggregate expressions; null metrics are not reported.
    The success marker is created last, after the escape marker and the metrics.
    """
    spark = rows.sparkSession
    observation = Observation()
    aggregates = {"respelled": f"bool_or({respelled})", **(figures or {})}
    lines = rows.withColumn("line", expr(line_expr))
    lines = lines.observe(
        observation, *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    # Readers strip a byte-order mark at the start of a file, so prepend an empty line to preserve it.
    bom_safe_lines = lines.selectExpr(
        f"if(startswith(line, '{BYTE_ORDER_MARK}'), concat('\\n', line), line)"
    )
    bom_safe_lines.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).text(folder)
    if observation.get["respelled"]:
        create_marker(spark, folder, RESPELLED_MARKER)
    if metrics := {
        name: value
        for name in figures or ()
        if (value := observation.get[name]) is not None
    }:
        report_figures(spark, folder, **metrics)
    create_marker(spark, folder, SUCCESS_MARKER)


def read_page_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Read a raw dump as (file_name, line), repartitioning if needed, e.g. for a few unsplittable files."""
    return ensure_min_partitions(read_lines(spark, folder))


def split_graph_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty `line` into `page` and `links` columns, keeping empty and duplicate links."""
    fields_df = _with_fields(lines)
    return fields_df.selectExpr(
        *lines.columns,
        "fields[0] AS page",
        "slice(fields, 2, size(fields) - 1) AS links",
    )


def split_snapshot_lines(
    lines: DataFrame, rank_pattern: str = RANK_BELOW_TEN
) -> DataFrame:
    """Parse each non-empty `line` into `status`, `page`, `links` and `rank` columns.

    The status is empty_page, no_rank, bad_rank or ok. `links` and `rank` are null unless it is ok.
    """
    rank_field = element_at("fields", -1)
    status = (
        when(expr("fields[0] = ''"), "empty_page")
        .when(expr("size(fields) = 1"), "no_rank")
        .when(
            rank_field.rlike(rank_pattern)
            & (rank_field.try_cast("double") < float("inf")),
            "ok",
        )
        .otherwise("bad_rank")
    )
    return (
        _with_fields(lines)
        .withColumn("status", status)
        .selectExpr(
            *lines.columns,
            "status",
            "fields[0] AS page",
            "if(status = 'ok', array_remove(slice(fields, 2, size(fields) - 2), ''), NULL) AS links",
            "if(status = 'ok', double(element_at(fields, -1)), NULL) AS rank",
        )
    )


def graph_rows(lines: DataFrame) -> DataFrame:
    """Parse stored-graph lines into (page, links), dropping empty page names. Pages are not deduplicated."""
    return split_graph_lines(lines).filter("page <> ''").select("page", "links")


def snapshot_rows(lines: DataFrame, rank_pattern: str = RANK_BELOW_TEN) -> DataFrame:
    """Parse snapshot lines into (page, links, rank), dropping malformed lines. Pages are not deduplicated."""
    return (
        split_snapshot_lines(lines, rank_pattern)
        .filter("status = 'ok'")
        .select("page", "links", "rank")
    )


def read_graph_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder and parse it with `graph_rows`, unescaping names if needed."""
    rows = graph_rows(read_lines(spark, folder))
    return (
        _with_unescaped_names(rows)
        if has_marker(spark, folder, RESPELLED_MARKER)
        else rows
    )


def read_snapshot_rows(
    spark: SparkSession, folder: str, rank_pattern: str = RANK_BELOW_TEN
) -> DataFrame:
    """Read a folder and parse it with `snapshot_rows`, unescaping values if needed."""
    if has_marker(spark, folder, RESPELLED_MARKER):
        return _with_unescaped_names(
            snapshot_rows(read_lines(spark, folder), RANK_OF_ANY_SIZE)
        )
    return snapshot_rows(read_lines(spark, folder), rank_pattern)


def rows_to_graph(rows: DataFrame) -> Graph:
    """Build a graph from parsed graph or snapshot rows.

    Rows for the same page are merged, keeping the highest rank. Self-links and unknown targets are retained.
    """
    if "rank" in rows.columns:
        pages = rows.groupBy("page").agg(F.max("rank").alias("rank"))
    else:
        pages = rows.select("page").distinct()
    return Graph(
        pages,
        rows.selectExpr("page AS src", "explode_outer(links) AS dst")
        .filter("dst <> ''")
        .distinct(),
    )


def read_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Read a stored graph as one (page, links) row per page, merging duplicates as in `rows_to_graph`."""
    return _merge_rows_by_page(read_graph_rows(spark, folder))


def read_ranked_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Read a snapshot as one (page, links, rank) row per page, merging duplicates as in `rows_to_graph`."""
    return _merge_rows_by_page(
        read_snapshot_rows(spark, folder), F.max("rank").alias("rank")
    )


def read_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Read a snapshot as one (page, rank) row per page."""
    return rows_to_graph(read_snapshot_rows(spark, folder)).pages


def read_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read a report as (page, rank) rows."""
    lines = read_lines(spark, folder).selectExpr(
        "line", "substring_index(line, ' ', -1) AS rank"
    )
    page_expr = f"left(line, length(line) - length(rank) - {len(REPORT_SEPARATOR)})"
    page_expr = (
        _unescape_name(page_expr)
        if has_marker(spark, folder, RESPELLED_MARKER)
        else page_expr
    )
    return lines.selectExpr(f"{page_expr} AS page", "double(rank) AS rank")


def with_graph_line(adjacency: DataFrame) -> DataFrame:
    """Add the serialized `graph_line` column to (page, links) rows.

    An existing column is reused, since its value is the same in every snapshot.
    """
    if "graph_line" in adjacency.columns:
        return adjacency
    fields_expr = (
        f"{_escape_name('page')}, transform(links, link -> {_escape_name('link')})"
    )
    return adjacency.withColumn(
        "graph_line", expr(f"concat_ws('{FIELD_SEPARATOR}', {fields_expr})")
    )


def write_adjacency(adjacency: DataFrame, folder: str) -> None:
    """Write (page, links) rows as a stored graph and report the `page_count` metric."""
    write_lines(
        with_graph_line(adjacency),
        "graph_line",
        folder,
        _HAS_RESPELLED_NAME,
        {"page_count": "count(*)"},
    )


def write_ranked_graph(ranked: DataFrame, folder: str, **figures: float) -> None:
    """Write (page, links, rank) rows as a snapshot and report the given metrics.

    Readers reject null, negative and non-finite ranks; such rows are counted in the `unreadable_lines` metric.
    """
    metric_exprs = {name: f"double('{value!r}')" for name, value in figures.items()}
    metric_exprs["unreadable_lines"] = (
        "nullif(count(*) - count_if(rank >= 0 AND rank < double('inf')), 0)"
    )
    line_expr = f"concat_ws('{FIELD_SEPARATOR}', graph_line, {_SPELLED_RANK})"
    write_lines(
        with_graph_line(ranked), line_expr, folder, _HAS_RESPELLED_VALUE, metric_exprs
    )


def write_top_pages(top: DataFrame, folder: str) -> None:
    """Write a small top-k DataFrame of (page, rank) as a single report file, sorted by descending rank."""
    sorted_df = (
        top.select("page", "rank")
        .repartition(1)
        .sortWithinPartitions(desc("rank"), "page")
    )
    line_expr = f"concat_ws('{REPORT_SEPARATOR}', {_escape_name('page')}, string(rank))"
    write_lines(sorted_df, line_expr, folder, _HAS_RESPELLED_NAME)


def _with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into `fields`. The explode stops filter pushdown from re-evaluating the split per use."""
    return lines.filter("line <> ''").withColumn(
        "fields", explode(array(split("line", FIELD_SEPARATOR)))
    )


def _merge_rows_by_page(rows: DataFrame, *aggregates: Column) -> DataFrame:
    links_agg = expr("sort_array(collect_set(nullif(link, ''))) AS links")
    return (
        rows.selectExpr("*", "explode_outer(links) AS link")
        .groupBy("page")
        .agg(links_agg, *aggregates)
    )


def _escape_name(name: str) -> str:
    """Return SQL that escapes line breaks and any tilde that could be parsed as part of a separator or escape."""
    tilde_escaped_expr = rf"if(contains({name}, '~'), regexp_replace({name}, '~(?=[~%\r\n]|\\z)', '~%7E'), {name})"
    return rf"replace(replace({tilde_escaped_expr}, '\n', '~%0A'), '\r', '~%0D')"


def _unescape_name(escaped_expr: str) -> str:
    return rf"replace(replace(replace({escaped_expr}, '~%0A', '\n'), '~%0D', '\r'), '~%7E', '~')"


def _with_unescaped_names(rows: DataFrame) -> DataFrame:
    links_expr = f"transform(links, link -> {_unescape_name('link')})"
    return rows.withColumns(
        {"page": expr(_unescape_name("page")), "links": expr(links_expr)}
    )
