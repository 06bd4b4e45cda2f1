"""Process the page change feed: validate updates, select current versions and track link changes.

A page's versions are ordered by `changed_at`, then `update_id`, regardless of arrival order. Page history
is ordered with range-partitioned sorts, so a heavily skewed page is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    desc,
    explode,
    expr,
    isnull,
    when,
)

from linkloom.functions.names import is_page_name
from linkloom.operators.extraction import extract_page_targets
from linkloom.plans.ordering import (
    previous_max,
    sort_with_monotonic_ids,
    with_row_number,
)
from linkloom.plans.scratch import store
from linkloom.plans.skew import skew_join, top_k_per_group


def rejection_reason() -> Column:
    """Return the reason a feed row is invalid, or null if it is valid."""
    return (
        when(
            expr("change_kind IS NULL OR change_kind NOT IN ('put', 'delete')"),
            "unknown_kind",
        )
        .when(isnull("changed_at"), "no_time")
        .when(~is_page_name("page"), "bad_page")
    )


def filter_valid_updates(feed: DataFrame) -> DataFrame:
    """Keep the valid rows, replacing `change_kind` with `is_deleted`. Redeliveries are not deduplicated."""
    return feed.filter(rejection_reason().isNull()).selectExpr(
        "page",
        "update_id",
        "changed_at",
        "received_at",
        "change_kind = 'delete' AS is_deleted",
        "if(change_kind = 'put', html, NULL) AS html",
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each page, which may be a delete."""
    return top_k_per_group(
        updates, ["page"], [desc("changed_at"), desc("update_id")], 1
    ).drop("position")


def current_records(records: DataFrame) -> DataFrame:
    """Return each page's latest update, falling back to its dump records (those with a null `update_id`).

    Deletes are kept as tombstones, so that an older, late-arriving put cannot restore a deleted page.
    """
    updates = records.filter("update_id IS NOT NULL")
    unchanged = skew_join(
        records.filter("update_id IS NULL"),
        updates.select("page").distinct(),
        "page",
        "left_anti",
    )
    return latest_updates(updates).unionByName(unchanged)


def extract_version_targets(updates: DataFrame) -> DataFrame:
    """Replace each update's HTML with its link `targets`, excluding self-links, and deduplicate the rows."""
    parsed = extract_page_targets(updates).drop("well_formed", "is_deleted")
    return parsed.withColumn("targets", expr("array_remove(targets, page)")).distinct()


def link_history(feed: DataFrame) -> DataFrame:
    """Return one row per link and validity interval (SCD type 2). `valid_to` is null until the link is removed."""
    versions = store(extract_version_targets(filter_valid_updates(feed))).frame
    versions = with_row_number(versions, ["page", "changed_at", "update_id"], "version")
    changes = store(
        _diff_version_links(
            versions.withColumn("previous_version", expr("version - 1")), versions
        )
    ).frame
    # A link's additions and removals alternate, so an addition's removal, if any, is the next row in this order.
    changes = with_row_number(changes, ["src", "dst", "version"], "number")
    removals = changes.filter("action = 'removed'").selectExpr(
        "number - 1 AS number", "changed_at AS valid_to"
    )
    intervals = changes.filter("action = 'added'").join(removals, "number", "left")
    return intervals.selectExpr(
        "src",
        "dst",
        "update_id AS first_update_id",
        "changed_at AS valid_from",
        "valid_to",
    )


def incremental_link_changes(versions: DataFrame, current: DataFrame) -> DataFrame:
    """Return the links (`update_id`, `src`, `dst`, `action`) added and removed by the incoming `versions`.

    `current` holds the last version applied to each page. Versions are processed in arrival order,
    and any that is not newer than the last applied version is ignored.
    """
    affected = current.join(
        versions.select("page").distinct(), "page", "left_semi"
    ).drop("received_at")
    all_versions = versions.unionByName(affected, allowMissingColumns=True)
    # Among duplicates, the stored copy (null `received_at`) gets the highest `version` and is first in arrival order.
    by_version = sort_with_monotonic_ids(
        all_versions,
        ["page", "changed_at", "update_id", asc_nulls_last("received_at")],
        "version",
    ).frame
    by_arrival = sort_with_monotonic_ids(
        by_version, ["page", asc_nulls_first("received_at"), "update_id"]
    ).frame
    with_previous = by_arrival.withColumn(
        "previous_version", previous_max(by_arrival, "version")
    )
    applied = with_previous.filter(
        "received_at IS NOT NULL AND version > previous_version"
    )
    return _diff_version_links(applied, by_version).select(
        "update_id", "src", "dst", "action"
    )


def _diff_version_links(applied: DataFrame, versions: DataFrame) -> DataFrame:
    """Diff each applied version's links against its `previous_version`, if that belongs to the same page."""
    previous = versions.selectExpr(
        "page", "version AS previous_version", "targets AS earlier_targets"
    )
    differences = applied.join(
        previous, ["page", "previous_version"], "left"
    ).selectExpr(
        "page AS src",
        "version",
        "update_id",
        "changed_at",
        """stack(2, 'added', nvl(array_except(targets, earlier_targets), targets),
                    'removed', array_except(earlier_targets, targets)) AS (action, names)""",
    )
    return differences.withColumn("dst", explode("names")).drop("names")
