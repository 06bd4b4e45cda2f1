"""Pack examples into training sequences using vector bin packing.

A sequence has three capacities: tokens, segments and loss tokens. It is filled using the dot-product
heuristic: among the pooled pieces that still fit, select the one whose demand vector has the largest
dot product with the remaining capacity, both normalized by total capacity. Sequences with few loss
tokens therefore favour long answers, and those with few segments left favour long examples.

Each task packs its own partition from a bounded pool, so no tokens are shuffled. Shuffle the examples
beforehand if sequences should mix rows from different parts of the dataset.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit

from linkloom.llm import arrays
from linkloom.llm.byte_bpe import ENCODED_SLICE_BYTES, Encoder, broadcast_vocabulary
from linkloom.llm.columns import valid_text

PIECE_FIELDS = (
    "example_id",
    "start",
    "length",
    "example_tokens",
    "loss_tokens",
    "offset",
)
SEQUENCE_SCHEMA = (
    "sequence_id bigint, token_ids array<int>, loss_mask array<boolean>, "
    f"pieces array<struct<{', '.join(f'{name}: bigint' for name in PIECE_FIELDS)}>>"
)
SEQUENCES_PER_BATCH = 256
SEQUENCE_BITS_PER_TASK = 33


@dataclass(frozen=True)
class PackingLimits:
    """Per-sequence capacity limits and packing options.

    By default, an example is split only if it exceeds the capacity of an entire sequence. If `max_gap`
    is set, a sequence with more than `max_gap` free tokens that no pooled piece fits is filled with the
    head of a larger piece. `pool_size` is the number of candidate pieces considered at each step.
    """

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    max_gap: int | None = None
    pool_size: int = 1024
    pad_id: int = 0

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens, self.pool_size) < 1:
            raise ValueError("All limits must be at least 1.")


def pack_examples(
    examples: DataFrame,
    limits: PackingLimits = PackingLimits(),
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
    mask_column: str | None = None,
) -> DataFrame:
    """Pack tokenised examples into rows of (sequence_id, token_ids, loss_mask, pieces).

    Every token belongs to exactly one piece, and the pieces of a sequence are contiguous. A sequence is
    padded to the token limit unless its length is a power of two. The optional mask marks the tokens
    that contribute to the loss; null or missing mask values default to true.

    Examples without tokens produce no pieces, null tokens are replaced with the padding id, and null
    example ids are preserved. Duplicate rows are packed separately, ties between pieces are broken
    deterministically, other columns are ignored, and empty input returns no sequences.
    """
    mask = col(mask_column) if mask_column else lit(None)
    rows = examples.select(
        col(id_column).cast("bigint").alias("id"),
        col(ids_column).cast("array<int>").alias("ids"),
        mask.cast("array<boolean>").alias("mask"),
    )

    def iter_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            ids = _split_list_array(batch["ids"], limits.pad_id)
            masks = _split_list_array(batch["mask"], True)
            for example_id, token_ids, input_mask in zip(
                batch["id"].to_pylist(), ids, masks
            ):
                loss_mask = np.ones(len(token_ids), bool)
                loss_mask[: len(input_mask)] = input_mask[: len(token_ids)]
                yield Piece(example_id, 0, len(token_ids), token_ids.copy(), loss_mask)

    return rows.mapInArrow(
        lambda batches: _iter_sequence_batches(iter_examples(batches), limits),
        SEQUENCE_SCHEMA,
    )


def pack_texts(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: PackingLimits = PackingLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
) -> DataFrame:
    """Tokenise and pack documents in a single pass.

    Each example consists of its prompt (masked out of the loss), its text and `end_id`. A null text or
    prompt is treated as empty, and special-token strings are encoded as ordinary text. See
    `pack_examples` for the output schema and other edge cases.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer_path)
    rows = documents.select(
        col(id_column).cast("bigint").alias("id"),
        (valid_text(prompt_column) if prompt_column else lit("")).alias("prompt"),
        valid_text(text_column).alias("text"),
    )

    def iter_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = Encoder(vocabulary.value)
        end_token = np.array([end_id], np.int32)
        for batch in arrays.split_text_batches(batches, ENCODED_SLICE_BYTES):
            encoded = _split_at_offsets(
                *encoder.encode(pa.concat_arrays([batch["prompt"], batch["text"]]))
            )
            for example_id, prompt_ids, text_ids in zip(
                batch["id"].to_pylist(), encoded, encoded[len(batch) :]
            ):
                token_ids = np.concatenate([prompt_ids, text_ids, end_token])
                loss_mask = np.ones(len(token_ids), bool)
                loss_mask[: len(prompt_ids)] = False
                yield Piece(example_id, 0, len(token_ids), token_ids, loss_mask)

    return rows.mapInArrow(
        lambda batches: _iter_sequence_batches(iter_examples(batches), limits),
        SEQUENCE_SCHEMA,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with its `sequence_id`, `token_ids` and offsets in the example and sequence."""
    pieces = sequences.select("sequence_id", "token_ids", inline("pieces"))
    return pieces.withColumn(
        "token_ids", expr("slice(token_ids, int(offset) + 1, int(length))")
    )


class Piece(NamedTuple):
    """A contiguous span of tokens from one example."""

    example_id: int | None
    start: int
    example_tokens: int
    ids: np.ndarray
    mask: np.ndarray

    @property
    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, np.count_nonzero(self.mask)

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Piece, Piece]:
        """Split the piece into the longest head that satisfies both limits and the remaining tail."""
        length = min(max_tokens, len(self.ids))
        if np.count_nonzero(self.mask[:length]) > max_loss_tokens:
            length = int(np.flatnonzero(self.mask[:length])[max_loss_tokens])
        head = self._replace(
            ids=self.ids[:length].copy(), mask=self.mask[:length].copy()
        )
        return head, self._replace(
            start=self.start + length, ids=self.ids[length:], mask=self.mask[length:]
        )


class PiecePool:
    """A buffer of pieces waiting to be packed, with their demand vectors stored as matrix columns."""

    def __init__(self, limits: PackingLimits):
        self._limits = limits
        self._capacity = np.array(
            [limits.tokens, limits.segments, limits.loss_tokens], float
        )
        self._pieces: list[Piece] = []
        self._demands = np.zeros((3, limits.pool_size))

    def __len__(self) -> int:
        return len(self._pieces)

    def add(self, piece: Piece) -> None:
        self._demands[:, len(self)] = piece.demand
        self._pieces.append(piece)

    def fill_sequence(self) -> list[Piece]:
        """Select the pieces for one sequence and remove them from the pool."""
        remaining, selected = self._capacity.copy(), []
        while self._pieces and remaining[0] and remaining[1]:
            demands = self._demands[:, : len(self)]
            scores = (remaining / self._capacity**2) @ demands
            feasible_scores = scores * (
                (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            if feasible_scores[best_index := feasible_scores.argmax()] == 0:
                return selected + self._fill_gap(remaining, scores.argmax())
            remaining -= demands[:, best_index]
            selected.append(self._take(best_index))
        return selected

    def _fill_gap(self, remaining: np.ndarray, index: int) -> list[Piece]:
        if self._limits.max_gap is None or remaining[0] <= self._limits.max_gap:
            return []
        head, tail = self._take(index).cut(int(remaining[0]), int(remaining[2]))
        self.add(tail)
        return [head] if len(head.ids) else []

    def _take(self, index: int) -> Piece:
        last = len(self) - 1
        self._demands[:, index] = self._demands[:, last]
        self._pieces[index], self._pieces[last] = (
            self._pieces[last],
            self._pieces[index],
        )
        return self._pieces.pop()


def _split_list_array(lists: pa.Array, fill_value: int | bool) -> list[np.ndarray]:
    values, offsets = arrays.values_and_offsets(lists)
    return _split_at_offsets(
        values.fill_null(fill_value).to_numpy(zero_copy_only=False), offsets
    )


def _split_at_offsets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [values[start:stop] for start, stop in pairwise(offsets.tolist())]


def _iter_sequences(
    examples: Iterable[Piece], limits: PackingLimits
) -> Iterator[list[Piece]]:
    pool = PiecePool(limits)
    for remainder in examples:
        while len(remainder.ids):
            piece, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            if len(piece.ids) == limits.tokens:
                yield [piece]
                continue
            while len(pool) == limits.pool_size:
                yield pool.fill_sequence()
            pool.add(piece)
    while pool:
        yield pool.fill_sequence()


def _iter_sequence_batches(
    examples: Iterable[Piece], limits: PackingLimits
) -> Iterator[pa.RecordBatch]:
    sequences = _iter_sequences(examples, limits)
    sequence_ids = count(TaskContext.get().partitionId() << SEQUENCE_BITS_PER_TASK)
    padding = np.full(limits.tokens, limits.pad_id, np.int32)
    padding_mask = np.zeros(limits.tokens, bool)
    while batch := list(islice(sequences, SEQUENCES_PER_BATCH)):
        ids, masks, lengths, piece_records = [], [], [], []
        for pieces in batch:
            offset = 0
            for piece in pieces:
                length, _, loss_tokens = piece.demand
                piece_records.append(
                    (
                        piece.example_id,
                        piece.start,
                        length,
                        piece.example_tokens,
                        loss_tokens,
                        offset,
                    )
                )
                offset += length
            lengths.append(offset if offset.bit_count() == 1 else limits.tokens)
            ids += [*(piece.ids for piece in pieces), padding[offset : lengths[-1]]]
            masks += [
                *(piece.mask for piece in pieces),
                padding_mask[offset : lengths[-1]],
            ]
        offsets = arrays.lengths_to_offsets(lengths)
        piece_structs = pa.StructArray.from_arrays(
            [pa.array(column, pa.int64()) for column in zip(*piece_records)],
            PIECE_FIELDS,
        )
        yield pa.record_batch(
            {
                "sequence_id": pa.array(
                    list(islice(sequence_ids, len(batch))), pa.int64()
                ),
                "token_ids": arrays.list_array(np.concatenate(ids), offsets),
                "loss_mask": arrays.list_array(np.concatenate(masks), offsets),
                "pieces": arrays.list_array(
                    piece_structs,
                    arrays.lengths_to_offsets([len(pieces) for pieces in batch]),
                ),
            }
        )
