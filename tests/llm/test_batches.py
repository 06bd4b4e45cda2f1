"""Tests for limiting the size of Arrow batches sent to Python workers."""

from __future__ import annotations

import pyarrow as pa

from linkloom.llm.batches import (
    MAX_BATCH_BYTES,
    BATCH_BYTES_CONF_KEY,
    limit_arrow_batches,
)


def test_limits_batch_size_in_bytes(spark):
    session = spark.newSession()
    limit_arrow_batches(session)
    texts = session.range(200, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    sizes = texts.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size long",
    )
    assert sizes.selectExpr("max(size)").first()[0] < 1.1 * MAX_BATCH_BYTES


def test_preserves_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF_KEY, "1m")
    limit_arrow_batches(session)
    assert session.conf.get(BATCH_BYTES_CONF_KEY) == "1m"
