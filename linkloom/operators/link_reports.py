"""Link reports: missing pages, broken link repairs, external hosts and anchor text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, regexp_replace, trim

from linkloom.functions.hrefs import URL_AUTHORITY_PATTERN, extract_host
from linkloom.functions.names import normalize_name, is_page_name
from linkloom.operators.cleaning import (
    distinct_pages,
    drop_missing_sources,
    drop_missing_targets,
    drop_self_links,
)
from linkloom.operators.extraction import parse_pages, resolve_link_targets
from linkloom.plans.scratch import MaterializedFrame, store
from linkloom.plans.skew import skew_join

XML_WHITE_SPACE = r"[ \t\r\n]+"


def wanted_pages(page_list: DataFrame, raw_links: DataFrame) -> DataFrame:
    """Return each linked but nonexistent article (`target`) with its `referrers`, `mentions` and `first_referrer`."""
    broken_links = links_to_missing_pages(store(distinct_pages(page_list)), raw_links)
    link_counts = broken_links.groupBy(expr("dst AS target"), "src").count()
    return link_counts.groupBy("target").agg(
        count("*").alias("referrers"),
        F.sum("count").alias("mentions"),
        F.min("src").alias("first_referrer"),
    )


def broken_link_repairs(page_list: DataFrame, raw_links: DataFrame) -> DataFrame:
    """Match each missing `target` to pages by normalized name and return the smallest match as `suggestion`."""
    pages = store(distinct_pages(page_list))
    suggestions = pages.frame.groupBy(normalize_name("page").alias("folded")).agg(
        F.min("page").alias("suggestion"), count("*").alias("candidates")
    )
    missing_targets = _find_missing_targets(pages, raw_links).frame.withColumn(
        "folded", normalize_name("dst")
    )
    repairs = store(skew_join(missing_targets, suggestions, "folded").drop("folded"))
    referrer_counts = (
        _filter_links_by_target(repairs, pages, raw_links)
        .groupBy("dst")
        .agg(count_distinct("src").alias("referrers"))
    )
    return repairs.frame.join(referrer_counts, "dst").selectExpr(
        "dst AS target", "suggestion", "candidates", "referrers"
    )


def external_link_hosts(hrefs: DataFrame) -> DataFrame:
    """Count the `links` and distinct `source_pages` for each `host` in absolute web links."""
    links_by_host = hrefs.filter(col("href").rlike(URL_AUTHORITY_PATTERN)).groupBy(
        extract_host(col("href")).alias("host")
    )
    return links_by_host.agg(
        count("*").alias("links"), count_distinct("src").alias("source_pages")
    ).filter("host <> ''")


def anchor_text_index(records: DataFrame) -> DataFrame:
    """Count the `mentions` and distinct `referrers` per target `page` and `anchor_text`, excluding self-links."""
    parsed = parse_pages(records.select("page", "html"), with_texts=True)
    parsed = store(parsed.select("page", "hrefs", "anchor_texts")).frame
    anchors = parsed.selectExpr(
        "page AS src", "inline(arrays_zip(hrefs, anchor_texts)) AS (href, text)"
    )
    normalized_text = trim(regexp_replace("text", XML_WHITE_SPACE, " ")).alias(
        "anchor_text"
    )
    links = (
        drop_self_links(resolve_link_targets(anchors))
        .select("src", "dst", normalized_text)
        .filter("anchor_text <> ''")
    )
    return (
        drop_missing_targets(links, distinct_pages(parsed))
        .groupBy(expr("dst AS page"), "anchor_text")
        .agg(count("*").alias("mentions"), count_distinct("src").alias("referrers"))
    )


def links_to_missing_pages(pages: MaterializedFrame, raw_links: DataFrame) -> DataFrame:
    """Return the links from one of the distinct `pages` to an article name that is not in `pages`."""
    article_links = raw_links.filter(is_page_name("dst"))
    return _filter_links_by_target(
        _find_missing_targets(pages, article_links), pages, article_links
    )


def _find_missing_targets(
    pages: MaterializedFrame, raw_links: DataFrame
) -> MaterializedFrame:
    """Return the distinct link targets (`dst`) that are not in `pages`.

    With map-side aggregation, each task shuffles one row per name rather than one per link.
    """
    targets = raw_links.select("dst").dropna().selectExpr("dst", "false AS is_page")
    names = (
        targets.union(pages.frame.selectExpr("page", "true"))
        .groupBy("dst")
        .agg(expr("max(is_page) AS is_page"))
    )
    return store(names.filter("NOT is_page").select("dst"))


def _filter_links_by_target(
    targets: MaterializedFrame, pages: MaterializedFrame, raw_links: DataFrame
) -> DataFrame:
    """Return the links from an existing page to one of the distinct `targets`."""
    links = store(
        skew_join(
            raw_links.select("src", "dst").dropna(),
            targets.select("dst"),
            "dst",
            "left_semi",
        )
    )
    return drop_missing_sources(links.frame, pages)
