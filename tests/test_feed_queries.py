"""Compare the queries that consume a feed and parse its markup with brute-force reference implementations."""

from __future__ import annotations

from datetime import timedelta

from linkloom.queries import feeds
from tests import brute_force as brute
from tests.support import assert_rows_equal


def test_refresh_link_graph(spark, tables):
    latest = {update.page: update for update in brute.valid_updates(tables)}
    records = [
        record for record in brute.dump_records(tables) if record[1] not in latest
    ]
    records += [
        (update.update_id, page, update.html)
        for page, update in latest.items()
        if update.kind == "put"
    ]
    assert_rows_equal(
        feeds.refresh_link_graph(spark, str(tables)),
        brute.adjacency_rows(*brute.graph_from_records(records)),
    )


def test_link_history(spark, tables):
    expected = []
    for page, versions in brute.group_by_key(
        (update.page, update) for update in brute.valid_updates(tables)
    ).items():
        target_sets = [brute.targets(version.html) - {page} for version in versions]
        for index, version in enumerate(versions):
            for dst in target_sets[index] - (
                target_sets[index - 1] if index else set()
            ):
                end_times = (
                    later.changed_at
                    for later, dsts in zip(versions[index:], target_sets[index:])
                    if dst not in dsts
                )
                expected.append(
                    (
                        page,
                        dst,
                        version.update_id,
                        version.changed_at,
                        next(end_times, None),
                    )
                )
    assert_rows_equal(feeds.link_history(spark, str(tables)), expected)


def test_stream_link_graph(spark, tables):
    expected = brute.adjacency_rows(
        *brute.graph_from_records(brute.dump_records(tables))
    )
    assert_rows_equal(feeds.stream_link_graph(spark, str(tables)), expected)


def test_stream_update_health(spark, tables):
    updates_by_hour = brute.group_by_key(
        (update.changed_at.replace(minute=0, second=0, microsecond=0), update)
        for update in brute.valid_updates(tables)
        if abs(update.received_at - update.changed_at) <= timedelta(hours=24)
    )
    expected = []
    for hour, updates in updates_by_hour.items():
        puts = [update for update in updates if update.kind == "put"]
        malformed_count = sum(not brute.elements(put.html) for put in puts)
        pages = {update.page for update in updates}
        expected.append(
            (hour, len(puts), len(updates) - len(puts), malformed_count, len(pages))
        )
    assert_rows_equal(feeds.stream_update_health(spark, str(tables)), expected)


def test_stream_link_changes(spark, tables):
    versioned_updates = list(enumerate(brute.valid_updates(tables)))
    state_by_page, expected = {}, []
    for version, update in sorted(
        versioned_updates, key=lambda item: (item[1].received_at, item[1].update_id)
    ):
        last_version, old_targets = state_by_page.get(update.page, (-1, set()))
        if version > last_version:
            new_targets = brute.targets(update.html) - {update.page}
            state_by_page[update.page] = version, new_targets
            expected += [
                (update.update_id, update.page, dst, "added")
                for dst in new_targets - old_targets
            ]
            expected += [
                (update.update_id, update.page, dst, "removed")
                for dst in old_targets - new_targets
            ]
    assert_rows_equal(feeds.stream_link_changes(spark, str(tables)), expected)
