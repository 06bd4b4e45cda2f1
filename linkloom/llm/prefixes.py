"""Select each document's rarest n-grams for prefix filtering, using corpus-wide document frequencies.

Under any global ordering, two sets with a Jaccard similarity of at least t share an element within the
first `size - ceil(t * size) + 1` elements of each. Ordering rare n-grams first keeps boilerplate out of
these prefixes, and n-grams that occur in only one document can be omitted entirely.

The document-by-n-gram matrix is transposed twice: into column blocks to count frequencies, then back
into row blocks. It is shuffled as packets in compressed sparse row (CSR) format, which take about five
bytes per entry when there are few blocks and one row per entry in the worst case. Truncated hashes may
collide, but a collision only adds a false-positive candidate.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count, desc, explode_outer

from linkloom.llm import arrays
from linkloom.llm.classes import DuplicateGroups
from linkloom.llm.shingles import mix64, build_shingle_sets, split_words
from linkloom.plans.skew import SAMPLED_ROWS_PER_SLICE, get_hot_key_threshold

PACKET_SCHEMA = "block int, origin int, nodes binary, lengths binary, items binary"
MIN_BLOCKS = 128
TEXT_BYTES_PER_BLOCK = 8 * 2**20
# Caps the broadcast list of common n-grams. Any n-gram cut off accounts for under a millionth of all entries.
MAX_COMMON_SHINGLES = 2**20
# Sentinel `origin` values for header packets (row sizes and common n-grams) and packets not yet counted.
HEADER, UNCOUNTED = -1, -2
# A counted item packs the column's frequency class in the high bits and its index within the block in the low bits.
COLUMN_BITS = 24
MAX_FREQUENCY_CLASS = 127


def compute_rare_prefixes(
    duplicate_groups: DuplicateGroups, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return each `node`'s n-gram count (`size`) and `prefix`, which holds tokens for shared n-grams only."""
    num_blocks = max(
        MIN_BLOCKS,
        math.ceil(duplicate_groups.table.totals["size"] / TEXT_BYTES_PER_BLOCK),
    )
    texts = duplicate_groups.contents.selectExpr("node", "content AS text")
    common_shingles = texts.sparkSession.sparkContext.broadcast(
        _find_common_shingles(texts, duplicate_groups.table.rows, shingle_size)
    )

    def to_column_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorter = np.argsort(common_shingles.value)
        for batch in arrays.split_text_batches(batches, 2 * arrays.SLICE_BYTES):
            shingles, offsets = build_shingle_sets(
                split_words(batch["text"]), shingle_size
            )
            positions = _lookup_positions(shingles, common_shingles.value, sorter)
            nodes = batch["node"].to_numpy()
            sizes = np.diff(offsets)
            yield _build_header_packets(nodes, sizes, positions, threshold, num_blocks)
            rare_shingles = shingles[positions < 0]
            entry_nodes = np.repeat(nodes, sizes)[positions < 0]
            yield _build_packets(
                _hash_to_block(rare_shingles, num_blocks),
                UNCOUNTED,
                entry_nodes,
                rare_shingles,
            )

    def to_row_blocks(packets: pa.Table) -> pa.Table:
        is_header = pc.field("origin") == HEADER
        nodes, items = _find_shared_entries(packets.filter(~is_header))
        counted_packets = _build_packets(
            _hash_to_block(mix64(nodes.view(np.uint64)), num_blocks),
            packets["block"][0].as_py(),
            nodes,
            items,
        )
        return pa.concat_tables(
            [
                packets.filter(is_header).cast(counted_packets.schema),
                pa.table(counted_packets),
            ]
        )

    def to_prefixes(packets: pa.Table) -> pa.Table:
        return _assemble_prefixes(packets, threshold)

    column_blocks = texts.mapInArrow(to_column_blocks, PACKET_SCHEMA).groupBy("block")
    row_blocks = column_blocks.applyInArrow(to_row_blocks, PACKET_SCHEMA).groupBy(
        "block"
    )
    return row_blocks.applyInArrow(
        to_prefixes, "node bigint, size bigint, prefix array<bigint>"
    )


def shingle_hashes(text_column: str, shingle_size: int) -> Column:
    """Return an array column with the hashes of each text's distinct n-grams."""

    @arrow_udf("array<bigint>")
    def hash_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in arrays.iter_text_slices(texts):
                shingles, offsets = build_shingle_sets(
                    split_words(texts[text_slice]), shingle_size
                )
                yield arrays.list_array(shingles.view(np.int64), offsets)

    return hash_shingles(text_column)


def _find_common_shingles(
    texts: DataFrame, row_count: int, shingle_size: int
) -> np.ndarray:
    """Return the n-grams that are too frequent for a single task (hot keys), in ascending order of frequency.

    These n-grams are not counted and instead sort after all others. Sampling therefore affects only the
    ordering, and the join is exact under any ordering.
    """
    hot_key_threshold = get_hot_key_threshold(texts.sparkSession)
    if row_count <= hot_key_threshold:
        return np.zeros(0, np.uint64)
    fraction = min(1.0, SAMPLED_ROWS_PER_SLICE / hot_key_threshold)
    sampled = texts.sample(fraction, seed=0).select(
        explode_outer(shingle_hashes("text", shingle_size)).alias("hash")
    )
    hot_shingles = (
        sampled.groupBy("hash")
        .agg(count("hash").alias("holders"))
        .filter(f"holders > {fraction * hot_key_threshold}")
    )
    top_shingles = hot_shingles.orderBy(desc("holders"), "hash").limit(
        MAX_COMMON_SHINGLES
    )
    return top_shingles.toArrow()["hash"].to_numpy()[::-1].astype(np.uint64)


def _lookup_positions(
    shingles: np.ndarray, common_shingles: np.ndarray, sorter: np.ndarray
) -> np.ndarray:
    """Return each n-gram's index in `common_shingles`, or -1 if absent. `sorter` is that array's argsort."""
    if not len(common_shingles):
        return np.full(len(shingles), -1)
    indices = sorter[
        np.searchsorted(common_shingles, shingles, sorter=sorter) % len(common_shingles)
    ]
    return np.where(common_shingles[indices] == shingles, indices, -1)


def _prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )


def _build_header_packets(
    nodes: np.ndarray,
    sizes: np.ndarray,
    positions: np.ndarray,
    threshold: Fraction,
    num_blocks: int,
) -> pa.RecordBatch:
    """Build packets with each row's size, its number of omitted common n-grams, and any included ones.

    Common n-grams are included only if the row has too few other n-grams to fill its prefix.
    """
    row_indices = np.arange(len(nodes))
    entry_rows = np.repeat(row_indices, sizes)[positions >= 0]
    common_positions = positions[positions >= 0]
    common_counts = np.bincount(entry_rows, minlength=len(nodes))
    needs_common = sizes - common_counts < _prefix_lengths(sizes, threshold)
    items = np.concatenate(
        [
            sizes,
            common_counts * ~needs_common,
            MAX_FREQUENCY_CLASS << COLUMN_BITS
            | common_positions[needs_common[entry_rows]],
        ]
    )
    entry_rows = np.concatenate(
        [row_indices, row_indices, entry_rows[needs_common[entry_rows]]]
    )
    order = np.argsort(entry_rows, kind="stable")
    entry_nodes = nodes[entry_rows[order]]
    return _build_packets(
        _hash_to_block(mix64(entry_nodes.view(np.uint64)), num_blocks),
        HEADER,
        entry_nodes,
        items[order],
    )


def _find_shared_entries(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Count frequencies in a column block and return (nodes, counted items) for n-grams found in multiple rows."""
    nodes = np.repeat(
        _read_packet_field(packets, "nodes", np.int64),
        _read_packet_field(packets, "lengths"),
    )
    hashes = _read_packet_field(packets, "items")
    indexed_hashes = np.sort(
        hashes.astype(np.uint64) << np.uint64(32)
        | np.arange(len(hashes), dtype=np.uint64)
    )
    _, frequencies = arrays.runs(indexed_hashes >> np.uint64(32))
    frequency_class = np.minimum(frequencies, 64) + np.log2(frequencies).astype(
        np.int64
    )
    column_indices = np.cumsum(frequencies > 1) % 2**COLUMN_BITS
    items = np.empty(len(hashes), np.uint32)
    column_items = (frequency_class << COLUMN_BITS | column_indices) * (frequencies > 1)
    items[indexed_hashes.astype(np.uint32)] = np.repeat(column_items, frequencies)
    return nodes[items > 0], items[items > 0]


def _assemble_prefixes(packets: pa.Table, threshold: Fraction) -> pa.Table:
    """Reassemble a row block from its packets and extract each row's prefix."""
    lengths = _read_packet_field(packets, "lengths")
    items = _read_packet_field(packets, "items").astype(np.int64)
    nodes, run_rows = np.unique(
        _read_packet_field(packets, "nodes", np.int64), return_inverse=True
    )
    entry_rows = np.repeat(run_rows, lengths)
    origins = np.repeat(
        packets["origin"].to_numpy(), pc.binary_length(packets["items"]).to_numpy() // 4
    )

    run_starts = arrays.lengths_to_offsets(lengths)[:-1]
    header_starts = run_starts[origins[run_starts] == HEADER]
    header_starts = header_starts[np.argsort(entry_rows[header_starts])]
    sizes = items[header_starts]
    omitted_counts = items[header_starts + 1]
    # N-grams dropped by the counting stage are unique to their row, so they come first in the ordering.
    unique_counts = sizes - omitted_counts - (np.bincount(entry_rows) - 2)
    token_counts = np.clip(
        np.minimum(_prefix_lengths(sizes, threshold), sizes) - unique_counts, 0, None
    )

    is_candidate = token_counts[entry_rows] > 0
    is_candidate[header_starts] = is_candidate[header_starts + 1] = False
    entry_rows = entry_rows[is_candidate]
    items = items[is_candidate]
    origins = origins[is_candidate].astype(np.int64)
    tokens = (
        items >> COLUMN_BITS << 56
        | (origins - HEADER) << COLUMN_BITS
        | items % 2**COLUMN_BITS
    )
    row_starts = arrays.lengths_to_offsets(
        np.bincount(entry_rows, minlength=len(nodes))
    )[:-1]
    prefix_tokens = tokens[np.lexsort((tokens, entry_rows))][
        arrays.concat_ranges(row_starts, token_counts)
    ]
    prefixes = arrays.list_array(prefix_tokens, arrays.lengths_to_offsets(token_counts))
    return pa.table({"node": nodes, "size": sizes, "prefix": prefixes})


def _hash_to_block(hashes: np.ndarray, num_blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(num_blocks) >> np.uint64(32)).astype(
        np.min_scalar_type(num_blocks)
    )


def _build_packets(
    block_ids: np.ndarray, origin: int, nodes: np.ndarray, items: np.ndarray
) -> pa.RecordBatch:
    """Build one packet per block, run-length encoding nodes in input order. Items are truncated to 32 bits."""
    order = np.argsort(block_ids, kind="stable")
    block_ids, nodes = block_ids[order], nodes[order]
    starts, lengths = arrays.runs(block_ids, nodes)
    first_runs, _ = arrays.runs(block_ids[starts])
    run_offsets = np.append(first_runs, len(starts))
    item_offsets = np.append(starts[first_runs], len(items))

    def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return arrays.binary_array(
            values.view(np.uint8), values.itemsize * offsets
        ).cast(pa.binary())

    return pa.record_batch(
        {
            "block": block_ids[starts[first_runs]].astype(np.int32),
            "origin": np.full(len(first_runs), origin, np.int32),
            "nodes": to_binary_array(nodes[starts], run_offsets),
            "lengths": to_binary_array(lengths.astype(np.uint32), run_offsets),
            "items": to_binary_array(items.astype(np.uint32)[order], item_offsets),
        }
    )


def _read_packet_field(
    packets: pa.Table, name: str, dtype: type = np.uint32
) -> np.ndarray:
    return arrays.bytes_and_offsets(packets[name].combine_chunks())[0].view(dtype)
