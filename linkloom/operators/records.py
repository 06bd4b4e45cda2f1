"""Parse dump lines into page records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, when

from linkloom.functions.names import is_page_name

HAS_COLON = "contains(line, ':')"
PAGE_NAME_EXPR = "substring_index(line, ':', 1)"
HTML_EXPR = "substr(line, instr(line, ':') + 1)"


def split_page_records(lines: DataFrame) -> DataFrame:
    """Split each `line` at its first colon into `page` and `html`. Lines without a colon are dropped."""
    return (
        lines.filter(HAS_COLON)
        .selectExpr("*", f"{PAGE_NAME_EXPR} AS page", f"{HTML_EXPR} AS html")
        .drop("line")
    )


def filter_page_names(records: DataFrame) -> DataFrame:
    """Keep the records whose `page` is a valid article name."""
    return records.filter(is_page_name("page"))


def extract_page_records(lines: DataFrame) -> DataFrame:
    """Extract the article records (`page`, `html`) from a dump. A page may have multiple records."""
    return filter_page_names(split_page_records(lines))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add `page`, `html` and a validation `status` to every line, without dropping any.

    The status is the first that applies: empty, no_colon, empty_name, tilde_name or accepted.
    """
    status = (
        when(expr("line = ''"), "empty")
        .when(isnull("page"), "no_colon")
        .when(expr("page = ''"), "empty_name")
        .when(is_page_name("page"), "accepted")
        .otherwise("tilde_name")
    )
    parsed = lines.selectExpr(
        "*",
        f"if({HAS_COLON}, {PAGE_NAME_EXPR}, NULL) AS page",
        f"if({HAS_COLON}, {HTML_EXPR}, NULL) AS html",
    )
    return parsed.withColumn("status", status)
