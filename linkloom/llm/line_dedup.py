"""Deduplicate lines across documents without shuffling the line text.

Each sufficiently long line is reduced to a 128-bit hash, a document id and a position. These rows are
range-partitioned and sorted by all three, so a very frequent line can span multiple tasks. A streaming
scan of the sorted rows keeps the lines of the first document for each hash and drops those of later
documents. The result is a run-length encoded bitmap of the lines to keep for each affected document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    desc,
    expr,
    flatten,
    least,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from linkloom.llm import arrays
from linkloom.llm.batches import limit_arrow_batches
from linkloom.llm.bloom import attach
from linkloom.llm.columns import unique_column_name, text_or_empty, valid_text
from linkloom.plans.scratch import store
from linkloom.plans.skew import skew_join

OCCURRENCE_SCHEMA = "high bigint, low bigint, id bigint, version bigint, position int"
MIN_ID = -(2**63)
# Sentinel stop value for a bitmap's last run, which extends to the end of the document.
OPEN_RANGE_END = 2**31 - 1


def dedup_lines(
    documents: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines duplicated across documents, and add `n_lines` (the original count) and `n_dropped`.

    Text is split on \\n. Each line's key is the line with ASCII whitespace trimmed and A-Z lowercased.
    If a key has at least `min_length` code points and occurs under at least `min_documents` distinct
    ids, its lines are removed from every document except the one with the largest of those ids.

    A null or empty text counts as one empty line and is unchanged; long texts are never truncated. Rows
    that share an id count as one document, but each is cleaned based on its own text. A null id is
    treated as the smallest id. All input rows are returned, so empty input returns no rows.
    """
    bitmaps = build_keep_bitmaps(
        documents, min_length, min_documents, id_column, text_column
    )
    return apply_bitmaps(documents, bitmaps, id_column, text_column)


def build_keep_bitmaps(
    documents: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (id, version, keep_runs) for each document from which `dedup_lines` would remove lines.

    `version` is a hash of the text. `keep_runs` lists the half-open ranges (first, stop) of lines to keep.
    """
    limit_arrow_batches(documents.sparkSession)
    texts = documents.select(
        *_document_key_columns(id_column, text_column),
        valid_text(text_column).alias("text"),
    )
    # Materialize first: range partitioning reads its input twice, once to sample it.
    occurrences = store(
        texts.mapInArrow(
            lambda batches: _hash_lines(batches, min_length), OCCURRENCE_SCHEMA
        )
    ).frame
    sort_keys = ["high", "low", desc("id"), "position"]
    sorted_occurrences = occurrences.repartitionByRange(
        *sort_keys
    ).sortWithinPartitions(*sort_keys)
    scanned = store(
        sorted_occurrences.mapInArrow(
            lambda batches: _scan_sorted_occurrences(batches, min_documents),
            OCCURRENCE_SCHEMA,
        )
    ).frame

    deferred = scanned.filter("high IS NOT NULL")
    hash_stats = deferred.groupBy("high", "low").agg(
        expr("max(id) AS owner"), expr("count(DISTINCT id) AS holders")
    )
    deferred_drops = skew_join(
        deferred, hash_stats.filter(f"holders >= {min_documents}"), ["high", "low"]
    ).filter("id <> owner")
    location_columns = ["id", "version", "position"]
    dropped = (
        scanned.filter("high IS NULL")
        .select(*location_columns)
        .union(deferred_drops.select(*location_columns))
    )

    dropped_positions = dropped.groupBy("id", "version").agg(
        expr("sort_array(collect_set(position)) AS lost")
    )
    next_positions_sql = "transform(lost, position -> position + 1)"
    starts_sql = f"array_prepend(array_except({next_positions_sql}, lost), 0)"
    stops_sql = (
        f"array_append(array_except(lost, {next_positions_sql}), {OPEN_RANGE_END})"
    )
    keep_runs_sql = f"zip_with({starts_sql}, {stops_sql}, (first, stop) -> named_struct('first', first, 'stop', stop))"
    return dropped_positions.selectExpr(
        "id",
        "version",
        f"filter({keep_runs_sql}, run -> run.first < run.stop) AS keep_runs",
    )


def apply_bitmaps(
    documents: DataFrame,
    bitmaps: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the lines selected by `build_keep_bitmaps`. Documents without a bitmap are not shuffled."""
    runs_column = unique_column_name(documents, "keep_runs")
    kept_column = unique_column_name(documents, "kept_lines")
    bitmap_lookup = store(
        bitmaps.selectExpr("struct(id, version) AS key", "keep_runs AS value")
    )
    with_bitmaps = attach(
        documents,
        struct(*_document_key_columns(id_column, text_column)),
        bitmap_lookup,
        runs_column,
    )

    def filter_lines(lines: Column) -> Column:
        def slice_run(run: Column) -> Column:
            return F.slice(
                lines, run["first"] + 1, least(run["stop"], size(lines)) - run["first"]
            )

        kept_lines = coalesce(flatten(transform(runs_column, slice_run)), lines)
        return struct(
            size(lines).cast("bigint").alias("before"), kept_lines.alias("lines")
        )

    # Bind the lines to a lambda variable so the text is split only once, regardless of the number of runs.
    cleaned = with_bitmaps.withColumn(
        kept_column,
        transform(array(split(text_or_empty(text_column), "\n")), filter_lines)[0],
    )
    original_count = col(kept_column)["before"]
    lines = col(kept_column)["lines"]
    text = when(col(runs_column).isNull(), col(text_column)).otherwise(
        array_join(lines, "\n")
    )
    output_columns = {
        text_column: text,
        "n_lines": original_count,
        "n_dropped": original_count - size(lines),
    }
    return cleaned.withColumns(output_columns).drop(runs_column, kept_column)


def _document_key_columns(id_column: str, text_column: str) -> list[Column]:
    document_id = coalesce(col(id_column).cast("bigint"), lit(MIN_ID))
    return [document_id.alias("id"), xxhash64(text_column).alias("version")]


def _hash_lines(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches):
        lines, offsets = arrays.values_and_offsets(
            pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        )
        keys = pc.ascii_trim_whitespace(lines)
        eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        eligible_keys = (
            keys.take(eligible_indices)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, eligible_keys)), np.int64
        )
        row_indices = np.searchsorted(offsets, eligible_indices, "right") - 1
        yield pa.record_batch(
            {
                "high": hashes[::2],
                "low": hashes[1::2],
                "id": batch["id"].take(row_indices),
                "version": batch["version"].take(row_indices),
                "position": (eligible_indices - offsets[row_indices]).astype(np.int32),
            }
        )


def _scan_sorted_occurrences(
    batches: Iterable[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Scan sorted occurrences, yielding those to drop (hash set to null) and those deferred (hash retained).

    The first and last hash of a batch may continue in another batch or task. Their first
    `min_documents` documents are deferred, which is enough to resolve them in a later aggregation.
    """
    for batch in batches:
        high, low, ids = (batch[name].to_numpy() for name in ("high", "low", "id"))
        starts, lengths = arrays.runs(high, low)
        run_index = np.repeat(np.arange(len(starts)), lengths)
        cumulative_documents = np.cumsum(arrays.run_start_mask(high, low, ids))
        document_rank = cumulative_documents - cumulative_documents[starts][run_index]
        document_count = document_rank[starts + lengths - 1][run_index] + 1
        is_deferred = ((run_index == 0) | (run_index == len(starts) - 1)) & (
            document_rank < min_documents
        )
        should_emit = is_deferred | (document_rank > 0) & (
            document_count >= min_documents
        )
        hashes = [
            pa.array(half[should_emit], mask=~is_deferred[should_emit])
            for half in (high, low)
        ]
        yield pa.record_batch(
            [*hashes, *batch.filter(should_emit).columns[2:]], batch.schema.names
        )
