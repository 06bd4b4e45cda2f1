"""Extract links from the main content of page records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from linkloom.functions.hrefs import (
    decode_href,
    has_invalid_escape,
    extract_link_target,
    extract_link_targets,
)
from linkloom.functions.markup import SCAN_FIELDS, scan_batches

CONTENT_ID = "bodyContent"


def parse_pages(
    records: DataFrame,
    container_id: str = CONTENT_ID,
    *,
    with_texts: bool = False,
    with_content: bool = False,
    recover: bool = False,
) -> DataFrame:
    """Parse each record's `html` as strict XML and replace it with the extracted columns.

    `hrefs` lists, in document order, the anchors inside any `div` whose id is `container_id`, and
    `has_content` indicates whether such a `div` exists. Records that are not `well_formed` are kept, with
    no hrefs unless `recover` enables a lenient fallback parse. `with_texts` populates `anchor_texts`, and
    `with_content` populates `content`: the text of those `div`s, with non-text content replaced by spaces.
    """
    schema = StructType([*records.drop("html").schema, *from_arrow_schema(SCAN_FIELDS)])
    scan_options = {
        "with_texts": with_texts,
        "with_content": with_content,
        "recover": recover,
    }
    scan_fn = partial(scan_batches, container_id=container_id, **scan_options)
    return records.withColumn("html", expr("binary(html)")).mapInArrow(scan_fn, schema)


def extract_body_links(records: DataFrame, container_id: str = CONTENT_ID) -> DataFrame:
    """Return one row (`src`, 1-based `position`, `href`) per anchor in the main content of well-formed records."""
    return _explode_hrefs(records, parse_pages(records, container_id))


def recover_malformed_links(
    records: DataFrame, container_id: str = CONTENT_ID
) -> DataFrame:
    """Return the article links (`src`, `position`, `href`, `dst`) in malformed records, which strict parsing drops."""
    malformed = parse_pages(records, container_id, recover=True).where(
        "NOT well_formed"
    )
    return resolve_link_targets(_explode_hrefs(records, malformed))


def decode_links(hrefs: DataFrame) -> DataFrame:
    """Add each `href`'s `decoded` form and a `bad_escape` flag for hrefs left unchanged due to an invalid escape."""
    href = col("href")
    return hrefs.withColumns(
        {"decoded": decode_href(href), "bad_escape": has_invalid_escape(href)}
    )


def resolve_link_targets(hrefs: DataFrame) -> DataFrame:
    """Keep the rows whose raw `href` is a relative article link, and add its target as `dst`."""
    # explode() blocks predicate pushdown, which would otherwise decode and match every href twice.
    target = explode(array(extract_link_target(decode_href(col("href")))))
    return hrefs.withColumn("dst", target).where("dst IS NOT NULL")


def extract_page_targets(records: DataFrame) -> DataFrame:
    """Replace each record's `html` with `well_formed` and its distinct `targets`, including nonexistent pages."""
    passthrough_cols = records.drop("html").columns
    return parse_pages(records).select(
        *passthrough_cols, "well_formed", extract_link_targets("hrefs").alias("targets")
    )


def _explode_hrefs(records: DataFrame, parsed: DataFrame) -> DataFrame:
    passthrough_cols = records.drop("page", "html").columns
    anchors = parsed.selectExpr(
        *passthrough_cols, "page AS src", "posexplode(hrefs) AS (position, href)"
    )
    return anchors.selectExpr(
        *passthrough_cols, "position + 1L AS position", "src", "href"
    )
