"""Data quality reports for the pipeline stages between a raw dump and a stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, sha2

from linkloom.functions.hrefs import extract_link_target
from linkloom.operators.cleaning import distinct_pages
from linkloom.operators.extraction import (
    decode_links,
    extract_page_targets,
    parse_pages,
)
from linkloom.operators.records import classify_lines
from linkloom.plans.scratch import store
from linkloom.plans.skew import fits_broadcast, skew_join
from linkloom.sources.text import split_graph_lines

# Maps each link outcome to SQL for how many of a group's `hrefs` (same page, same target) have that outcome.
LINK_OUTCOMES = {
    "not_relative": "if(NOT is_relative, hrefs, 0)",
    "no_target": "if(is_relative AND dst IS NULL, hrefs, 0)",
    "self_link": "if(dst = src, hrefs, 0)",
    "missing_target": "if(dst IS NOT NULL AND is_page IS NULL, hrefs, 0)",
    "edge": "if(dst <> src AND is_page, 1, 0)",
    "repeat": "if(dst <> src AND is_page, hrefs - 1, 0)",
}

# Maps each validation check to the SQL condition under which a `name` on a stored-graph line fails it.
GRAPH_CHECKS = {
    "empty_page": "is_head AND name = ''",
    "repeated_page": "is_head AND lines_headed > 1",
    "empty_link": "NOT is_head AND name = ''",
    "self_link": "NOT is_head AND name = page",
    "repeated_link": "name <> '' AND occurrences > 1",
    "unknown_target": "name <> '' AND lines_headed IS NULL",
}


def dump_quality_report(lines: DataFrame) -> DataFrame:
    """Count, per `dump_file`, the lines that fail each check before link extraction and the lines that pass."""
    html_expr = "if(status = 'accepted', html, '') AS html"
    classified = classify_lines(lines).selectExpr(
        "dump_file", "status", "page", html_expr
    )
    return (
        parse_pages(classified)
        .groupBy("dump_file")
        .agg(
            expr("count(*) AS total_lines"),
            expr("count_if(status = 'empty') AS empty_lines"),
            expr("count_if(status = 'no_colon') AS no_colon"),
            expr("count_if(status IN ('empty_name', 'tilde_name')) AS bad_name"),
            expr("count_if(status = 'accepted' AND NOT well_formed) AS malformed"),
            expr("count_if(well_formed AND NOT has_content) AS no_content"),
            expr("count_if(has_content) AS usable"),
            expr(
                "count(DISTINCT if(status = 'accepted', page, NULL)) AS distinct_pages"
            ),
        )
    )


def link_loss_report(records: DataFrame) -> DataFrame:
    """Return one row per outcome in `LINK_OUTCOMES`, with its `hrefs` and `source_pages` counts."""
    parsed = store(
        parse_pages(records.select("page", "html")).select("page", "hrefs")
    ).frame
    href_counts = (
        decode_links(parsed.selectExpr("page AS src", "explode(hrefs) AS href"))
        .select(
            "src",
            expr("startswith(decoded, '.') AS is_relative"),
            extract_link_target(col("decoded")).alias("dst"),
        )
        .groupBy("src", "is_relative", "dst")
        .agg(count("*").alias("hrefs"))
    )
    pages = distinct_pages(parsed).selectExpr("page AS dst", "true AS is_page")
    per_source = (
        skew_join(href_counts, pages, "dst", "left")
        .groupBy("src")
        .agg(
            *(
                expr(f"sum({count_expr}) AS {outcome}")
                for outcome, count_expr in LINK_OUTCOMES.items()
            )
        )
    )
    total_exprs = (
        f"struct('{outcome}', nvl(sum({outcome}), 0), count_if({outcome} > 0))"
        for outcome in LINK_OUTCOMES
    )
    summary = per_source.selectExpr(f"array({', '.join(total_exprs)}) AS fates")
    return summary.selectExpr("inline(fates) AS (fate, hrefs, source_pages)")


def page_record_conflicts(records: DataFrame) -> DataFrame:
    """For each page with multiple records, report how much their HTML and link targets differ."""
    records = records.select("page", "html")
    duplicate_pages = store(
        records.groupBy("page").count().filter("count > 1").select("page")
    )
    # Filtering out single-record pages avoids parsing them, but is not worth shuffling the HTML.
    if fits_broadcast(duplicate_pages):
        records = skew_join(records, duplicate_pages, "page", "left_semi")
    parsed = store(
        extract_page_targets(records.withColumn("version", sha2("html", 256)))
    ).frame

    page_stats = parsed.groupBy("page").agg(
        expr("count(*) AS records"),
        expr("count(DISTINCT version) AS versions"),
        expr("count_if(NOT well_formed) AS malformed"),
    )
    target_stats = (
        parsed.selectExpr("page", "explode(targets) AS dst")
        .groupBy("page", "dst")
        .agg(expr("count(*) AS holders"))
        .groupBy("page", "holders")
        .count()
        .groupBy("page")
        .agg(
            F.sum("count").alias("in_any"),
            F.max("holders").alias("most"),
            max_by("count", "holders").alias("in_most"),
        )
    )
    return (
        page_stats.filter("records > 1")
        .join(target_stats, "page", "left")
        .selectExpr(
            *page_stats.columns,
            "nvl(in_any, 0) AS targets_in_any",
            "if(most = records - malformed, in_most, 0) AS targets_in_all",
        )
    )


def validate_stored_graph(lines: DataFrame) -> DataFrame:
    """Return one row (`line_id`, `problem`, `name`) for each violation of `GRAPH_CHECKS` on a line."""
    parsed = split_graph_lines(lines)
    source_pages = parsed.selectExpr(
        "line_id", "page", "page AS name", "1L AS occurrences", "true AS is_head"
    )
    links = (
        parsed.filter("page <> ''")
        .selectExpr("line_id", "page", "explode(links) AS name")
        .groupBy("line_id", "page", "name")
        .agg(expr("count(*) AS occurrences"), expr("false AS is_head"))
    )
    line_counts = (
        source_pages.filter("name <> ''")
        .groupBy("name")
        .agg(count("*").alias("lines_headed"))
    )
    checks_sql = ", ".join(
        f"if({condition}, '{problem}', NULL)"
        for problem, condition in GRAPH_CHECKS.items()
    )
    names = skew_join(source_pages.unionByName(links), line_counts, "name", "left")
    return names.selectExpr(
        "line_id", f"explode(array({checks_sql})) AS problem", "name"
    ).filter("problem IS NOT NULL")
