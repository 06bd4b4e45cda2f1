"""Executor-side logic that `diffuse` runs on each block of vertices.

Each pair of blocks agrees once on which vertices they exchange and in what order (the routing table).
The messages of each step are then plain arrays of doubles, without ids or weights.

Edges are partitioned by vertex cut: one endpoint is replicated to the block of the other endpoint,
which stores the edge. In each step, that block receives the replicated vertex's value and returns a
partial sum over the vertex's neighbours in the block. Replicating the higher-degree endpoint reduces
message volume and distributes a hub's edges across all blocks.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MESSAGE_SCHEMA = "block bigint, lane bigint, peer bigint, arrays array<binary>"
# Each non-negative lane carries one value column. The routing lane sorts before them.
ROUTING_LANE = -1
# Header of a compressed array: its uncompressed size in bytes and whether it is byte-shuffled.
HEADER_FORMAT = "<q?"

Batches = Iterator[pa.RecordBatch]


class BlockMessage(NamedTuple):
    """Arrays sent to `block` from a `peer` block: integers in the routing lane, doubles in all other lanes."""

    block: int
    lane: int
    peer: int
    arrays: Sequence[np.ndarray]


class PeerEdges(NamedTuple):
    """One block's routing table entry for the edges it shares with a peer block."""

    # Local endpoints of the edges stored in this block, grouped by replicated peer vertex, and the group sizes.
    kept: np.ndarray
    runs: np.ndarray
    # Local vertices replicated to the peer, and the number of edges the peer stores for each.
    lent: np.ndarray
    lent_edges: np.ndarray

    def message(self, values: np.ndarray) -> list[np.ndarray]:
        """Return the values of vertices replicated to the peer and partial sums for those replicated from it."""
        return [
            values[self.lent],
            np.add.reduceat(values[self.kept], np.cumsum(self.runs) - self.runs),
        ]


class Block:
    """The non-isolated vertices of a block. Routing entries and value arrays refer to them by index in `ids`."""

    def __init__(self, key: int, messages: Iterable[BlockMessage]):
        edges_by_peer = {
            message.peer: PeerEdges(*message.arrays) for message in messages
        }
        endpoints = [
            ids for edges in edges_by_peer.values() for ids in (edges.kept, edges.lent)
        ]
        self.key = key
        self.ids, indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        indices = iter(np.split(indices, np.cumsum([len(ids) for ids in endpoints])))
        self.ties = {
            peer: edges._replace(kept=next(indices), lent=next(indices))
            for peer, edges in edges_by_peer.items()
        }
        self.degrees = np.zeros(len(self.ids))
        for edges in self.ties.values():
            np.add.at(self.degrees, edges.kept, 1.0)
            self.degrees[edges.lent] += edges.lent_edges

    def start(self, messages: Iterable[BlockMessage]) -> np.ndarray:
        """Build one lane's initial values from the messages produced by `deal_values`."""
        values = np.zeros(len(self.ids))
        for message in messages:
            ids = message.arrays[0].view(np.int64)
            initial_values = message.arrays[1]
            indices = np.searchsorted(self.ids, ids).clip(max=len(self.ids) - 1)
            has_edges = self.ids[indices] == ids
            values[indices[has_edges]] = initial_values[has_edges]
        return values

    def step(self, messages: Iterable[BlockMessage]) -> np.ndarray:
        """Average each vertex's value with its neighbours' mean, given one lane's messages from `send`."""
        totals = np.zeros(len(self.ids))
        for _, _, peer, arrays in messages:
            if peer == self.key:
                totals += self.degrees * arrays[0]
            if edges := self.ties.get(peer):
                replica_values, partial_sums = (
                    edges.message(arrays[0]) if peer == self.key else arrays
                )
                np.add.at(totals, edges.kept, np.repeat(replica_values, edges.runs))
                totals[edges.lent] += partial_sums
        return totals / (2 * self.degrees)

    def send(self, lane: int, values: np.ndarray) -> Iterator[BlockMessage]:
        """Yield a message carrying this block's values to its own next step, then one message per peer block."""
        yield BlockMessage(self.key, lane, self.key, [values])
        for peer, edges in self.ties.items():
            if peer != self.key:
                yield BlockMessage(peer, lane, self.key, edges.message(values))


MessageReader = Callable[[Block, Iterable[BlockMessage]], np.ndarray]


def share_edges(blocks: tuple[pa.Scalar, ...], edges: pa.Table) -> pa.Table:
    """Convert the edges (`left`, `right`) between two blocks into a routing message for each block."""
    left_block, right_block = (key.as_py() for key in blocks)
    left = edges["left"].to_numpy()
    right = edges["right"].to_numpy()
    if left_block == right_block:
        local, counts, replicated = _group_by_replicated_vertex(left, right)
        return pa.table(
            _serialize_messages(
                [
                    BlockMessage(
                        left_block,
                        ROUTING_LANE,
                        left_block,
                        PeerEdges(local, counts, replicated, counts),
                    )
                ]
            )
        )
    replicate_left = _should_replicate_left(left, right)
    right_local, left_counts, left_replicated = _group_by_replicated_vertex(
        right[replicate_left], left[replicate_left]
    )
    left_local, right_counts, right_replicated = _group_by_replicated_vertex(
        left[~replicate_left], right[~replicate_left]
    )
    messages = [
        BlockMessage(
            left_block,
            ROUTING_LANE,
            right_block,
            PeerEdges(left_local, right_counts, left_replicated, left_counts),
        ),
        BlockMessage(
            right_block,
            ROUTING_LANE,
            left_block,
            PeerEdges(right_local, left_counts, right_replicated, right_counts),
        ),
    ]
    return pa.table(_serialize_messages(messages))


def deal_values(batches: Batches) -> Batches:
    """Convert rows of (block, id, one value per lane), sorted by block, into initial messages. Zeros are omitted."""
    for batch in batches:
        blocks, ids, *lanes = (column.to_numpy() for column in batch.columns)
        keys, starts = np.unique(blocks, return_index=True)
        yield _serialize_messages(
            BlockMessage(
                key,
                lane,
                key,
                [
                    vertex_ids[block_values != 0].view(np.float64),
                    block_values[block_values != 0],
                ],
            )
            for lane, values in enumerate(lanes)
            for key, vertex_ids, block_values in zip(
                keys, np.split(ids, starts[1:]), np.split(values, starts[1:])
            )
        )


def send_values(batches: Batches, read: MessageReader) -> Batches:
    """Compute the next step's messages from those sorted by block and lane, holding one lane in memory at a time."""
    for block, lanes in _group_by_block(batches):
        for lane, messages in lanes:
            yield _serialize_messages(block.send(lane, read(block, messages)))


def list_values(
    batches: Batches, read: MessageReader, columns: Sequence[str]
) -> Batches:
    """Convert messages sorted by block and lane into rows with an `id` and one column per lane."""
    for block, lanes in _group_by_block(batches):
        values = np.zeros((len(columns), len(block.ids)))
        for lane, messages in lanes:
            values[lane] = read(block, messages)
        yield pa.record_batch([block.ids, *values], names=["id", *columns])


def _should_replicate_left(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the edges whose left endpoint should be replicated.

    The higher-degree endpoint is preferred, unless replicating the other one is sufficient.
    """
    (_, left, left_degrees), (_, right, right_degrees) = (
        np.unique(ids, return_inverse=True, return_counts=True) for ids in (left, right)
    )
    # Break degree ties by index parity so that neither block has to store all the tied edges.
    prefer_left = left_degrees[left] + left % 2 > right_degrees[right]
    needs_left = np.bincount(left, prefer_left)[left] > 0
    needs_right = np.bincount(right, ~needs_left)[right] > 0
    needs_left = np.bincount(left, ~needs_right)[left] > 0
    return needs_left & (prefer_left | ~needs_right)


def _group_by_replicated_vertex(
    local: np.ndarray, replicated: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the `local` endpoints sorted by `replicated` endpoint, each group's size and its replicated vertex."""
    vertex_ids, counts = np.unique(replicated, return_counts=True)
    return local[np.lexsort((local, replicated))], counts, vertex_ids


def _group_by_block(
    batches: Batches,
) -> Iterator[tuple[Block, Iterator[tuple[int, Iterator[BlockMessage]]]]]:
    for key, messages in groupby(_deserialize_messages(batches), attrgetter("block")):
        lanes = groupby(messages, attrgetter("lane"))
        first_lane, routing_messages = next(lanes)
        if first_lane == ROUTING_LANE:
            yield Block(key, routing_messages), lanes


def _serialize_messages(messages: Iterable[BlockMessage]) -> pa.RecordBatch:
    rows = [
        message._asdict() | {"arrays": [_compress(array) for array in message.arrays]}
        for message in messages
    ]
    fields = dict.fromkeys(BlockMessage._fields, pa.int64()) | {
        "arrays": pa.list_(pa.binary())
    }
    return pa.RecordBatch.from_pylist(rows, pa.schema(fields))


def _deserialize_messages(batches: Batches) -> Iterator[BlockMessage]:
    for message in (
        BlockMessage(**row) for batch in batches for row in batch.to_pylist()
    ):
        dtype = np.int64 if message.lane == ROUTING_LANE else np.float64
        yield message._replace(
            arrays=[_decompress(payload).view(dtype) for payload in message.arrays]
        )


def _compress(values: np.ndarray) -> bytes:
    """Losslessly compress an array of 8-byte numbers.

    Dense arrays repeat only in their high bytes, so they are byte-shuffled: all first bytes, then all
    second bytes, and so on. Sparse arrays repeat entire values, so they keep their original layout.
    """
    byte_shuffled = 4 * np.count_nonzero(values) > 3 * len(values)
    data = values.view(np.uint8).reshape(-1, 8).tobytes("F" if byte_shuffled else "C")
    return struct.pack(HEADER_FORMAT, len(data), byte_shuffled) + pa.compress(
        data, "zstd", asbytes=True
    )


def _decompress(payload: bytes) -> np.ndarray:
    size, byte_shuffled = struct.unpack_from(HEADER_FORMAT, payload)
    data = pa.decompress(
        payload[struct.calcsize(HEADER_FORMAT) :], size, "zstd", asbytes=True
    )
    return (
        np.frombuffer(data, np.uint8)
        .reshape(-1, 8, order="F" if byte_shuffled else "C")
        .flatten()
    )
