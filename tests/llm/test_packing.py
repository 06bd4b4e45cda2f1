"""Tests that sequence packing preserves all tokens, respects its limits and minimizes padding."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from linkloom.llm import queries
from linkloom.llm.byte_bpe import resolve_tokenizer_path
from linkloom.llm.packing import PackingLimits, pack_examples, pack_texts
from tests import brute_force as brute
from tests.llm.corpus import (
    make_dataframe,
    get_executed_plan,
    with_extra_columns,
    write_table,
)
from tests.support import collect_rows

EXAMPLES_SCHEMA = "doc_id bigint, token_ids array<int>, answer array<boolean>"


def collect_packed_rows(
    spark, examples: list[tuple], limits: PackingLimits
) -> list[tuple]:
    examples_df = with_extra_columns(
        make_dataframe(spark, examples, EXAMPLES_SCHEMA), "id", "ids", "mask", "pieces"
    ).coalesce(1)
    return sorted(
        collect_rows(pack_examples(examples_df, limits, mask_column="answer"))
    )


def test_each_token_is_packed_exactly_once(spark, corpus, documents):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    result = queries.packed_pieces(spark, str(corpus))
    assert "Exchange" not in get_executed_plan(result) and {
        dtype for _, dtype in result.dtypes
    } == {"bigint"}
    pieces = collect_rows(result)

    unmatched_pieces = brute.group_by_key(
        ((doc_id, total, start), (length, crc))
        for doc_id, start, length, crc, total, *_ in pieces
    )
    for doc_id, text in documents:
        ids, start = (
            np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
            ),
            0,
        )
        while start < len(ids):
            candidates = unmatched_pieces[doc_id, len(ids), start]
            piece = next(
                (length, crc)
                for length, crc in candidates
                if crc == zlib.crc32(ids[start : start + length])
            )
            candidates.remove(piece)
            start += piece[0]
    assert not any(unmatched_pieces.values())

    sequences = brute.group_by_key((row[5], (row[6], row[2])) for row in pieces)
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= 1024
    assert sum(row[2] for row in pieces) >= 0.99 * 1024 * len(sequences)


@pytest.mark.parametrize("max_gap", [None, 0])
def test_respects_token_segment_and_loss_limits(spark, max_gap):
    rng = random.Random(0)
    limits = PackingLimits(
        tokens=48, segments=4, loss_tokens=20, max_gap=max_gap, pool_size=50
    )
    example_specs = [(rng.choice([1, 3, 9, 20, 100]), rng.random()) for _ in range(400)]
    masks = [
        [position >= prompt_fraction * length for position in range(length)]
        for length, prompt_fraction in example_specs
    ]
    examples = [
        (doc_id, [1000 * doc_id + position + 1 for position in range(len(mask))], mask)
        for doc_id, mask in enumerate(masks)
    ]
    sequences = collect_packed_rows(spark, examples, limits)
    token_counts = Counter()
    for _, ids, mask, pieces in sequences:
        num_tokens = sum(piece["length"] for piece in pieces)
        assert len(ids) == len(mask) == (
            num_tokens if num_tokens.bit_count() == 1 else 48
        ) and not any(ids[num_tokens:] + mask[num_tokens:])
        assert (
            len(pieces) <= 4
            and sum(mask) == sum(piece["loss_tokens"] for piece in pieces) <= 20
        )
        token_counts.update(zip(ids[:num_tokens], mask))
    assert token_counts == Counter(
        pair for _, ids, mask in examples for pair in zip(ids, mask)
    )

    pieces_per_example = Counter(
        piece["example_id"] for *_, pieces in sequences for piece in pieces
    )
    min_sequences = max(
        token_counts.total() / 48,
        pieces_per_example.total() / 4,
        sum(map(sum, masks)) / 20,
    )
    assert len(sequences) <= 1.3 * min_sequences
    assert max_gap == 0 or all(
        pieces_per_example[doc_id] == 1
        for doc_id, mask in enumerate(masks)
        if len(mask) <= 20
    )


def test_dot_product_heuristic_pairs_long_prompts_with_long_answers(spark):
    masks = [[True] * 6, [False] * 9 + [True]]
    examples = [
        (doc_id, [1] * len(masks[doc_id // 5]), masks[doc_id // 5])
        for doc_id in range(10)
    ]
    sequences = collect_packed_rows(
        spark, examples, PackingLimits(tokens=16, loss_tokens=7)
    )
    assert [
        sorted(piece["length"] for piece in pieces) for *_, pieces in sequences
    ] == [[6, 10]] * 5


def test_handles_edge_case_examples_and_rejects_invalid_limits(spark):
    examples = [
        (1, None, None),
        (2, [], [True]),
        (None, [5, None], None),
        *[(3, [6, 7], [False])] * 2,
    ]
    ((_, ids, mask, pieces),) = collect_packed_rows(
        spark, examples, PackingLimits(tokens=7, pad_id=9)
    )
    assert (ids, mask) == (
        [5, 9, 6, 7, 6, 7, 9],
        [True, True, False, True, False, True, False],
    )
    assert [piece["example_id"] for piece in pieces] == [None, 3, 3]
    with pytest.raises(ValueError, match="at least 1"):
        PackingLimits(segments=0)


def test_loss_mask_excludes_prompt_tokens(spark):
    # A synthetic instruction and answer pair.
    df = make_dataframe(
        spark,
        [(1, "Say yes", " yes"), (2, None, None)],
        "doc_id bigint, question string, text string",
    )
    sequence = pack_texts(
        df.coalesce(1),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        0,
        prompt_column="question",
    ).first()
    assert sequence.loss_mask[:6] == [
        False,
        False,
        True,
        True,
        True,
        False,
    ] and sequence.token_ids[3:5] == [0, 0]


def test_handles_empty_input(spark, tmp_path):
    assert (
        queries.packed_pieces(spark, write_table(tmp_path, "documents", [])).collect()
        == []
    )
