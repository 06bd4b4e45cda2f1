"""Tests that byte-level BPE matches tiktoken and the tokenizers library, and round-trips exactly."""

from __future__ import annotations

import base64
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linkloom.llm import byte_bpe, queries
from linkloom.llm.byte_bpe import (
    Encoder,
    decode_tokens,
    encode_texts,
    load_vocabulary,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    assert_extra_columns,
    make_dataframe,
    sha256,
    with_extra_columns,
    write_table,
)
from tests.support import assert_rows_equal, collect_rows

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WHITESPACE_SAMPLES = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    "\u180e",
    "\u2003",
    "\u200b",
    "\u3000",
]
TEXT_FRAGMENTS = st.sampled_from(
    [
        *WHITESPACE_SAMPLES,
        "'s",
        "'",
        "ll",
        "the",
        "é",
        "à",
        "日本",
        "\U0001f600",
        "42",
        "!!",
        "<|endoftext|>",
    ]
)
TEXTS = st.lists(
    TEXT_FRAGMENTS
    | st.text(st.characters(codec="utf-8", max_codepoint=0x52F), max_size=4)
).map("".join)


@pytest.fixture(scope="module")
def ranks() -> str:
    return resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ids_of(ranks):
    entries = map(bytes.split, Path(ranks).read_bytes().splitlines())
    token_ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoder(ranks) -> Encoder:
    return Encoder(load_vocabulary(ranks))


def encoded(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def test_encoding_matches_tiktoken_and_round_trips(spark, corpus, documents, ids_of):
    tokenized = ((doc_id, text or "", ids_of(text or "")) for doc_id, text in documents)
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text), len(text))
        for doc_id, text, ids in tokenized
    ]
    assert_rows_equal(queries.token_round_trip(spark, str(corpus)), expected)


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_word_splitting_preserves_token_ids(encoder, ids_of, texts):
    assert encoded(encoder, texts) == [ids_of(text) for text in texts]


def test_word_cache_eviction_preserves_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MAX_REMEMBERED_BYTES", 0)
    for text in ("one two two", "two three " + "x" * 5000):
        assert encoded(encoder, [text]) == [ids_of(text)]


def test_offsets_match_tokenizers_library(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    texts = ["Naïve  \U0001f600 日本語\n\nend ", "", None]
    extra_columns = ("encoded", "a.b")
    result = encode_texts(
        with_extra_columns(
            make_dataframe(spark, enumerate(texts)), *extra_columns, "token_ids"
        ),
        path,
    )
    for text, ids, starts, ends in collect_rows(
        result.select("text", "token_ids", "token_starts", "token_ends")
    ):
        expected = Tokenizer.from_file(path).encode(
            text or "", add_special_tokens=False
        )
        assert (ids, list(zip(starts, ends))) == (expected.ids, expected.offsets)
    assert_extra_columns(result, *extra_columns)


def test_partial_characters_and_unknown_ids_decode_to_replacement_characters(
    spark, ranks, ids_of
):
    char_token_ids = ids_of("\U00020000")
    token_id_lists = [
        char_token_ids,
        char_token_ids[:1],
        char_token_ids[1:],
        [None, -1, 10**6],
        [],
        None,
    ]
    decoded = decode_tokens(
        make_dataframe(
            spark, enumerate(token_id_lists), "id bigint, token_ids array<int>"
        ),
        ranks,
    )
    raw_bytes, texts = zip(*(row[2:] for row in sorted(collect_rows(decoded))))
    assert raw_bytes[0] == raw_bytes[1] + raw_bytes[2] and texts[0] == "\U00020000"
    assert set(texts[1]) == set(texts[2]) == {"\ufffd"} and texts[3:] == (
        "\ufffd" * 3,
        "",
        "",
    )


def test_invalid_utf8_is_encoded_as_replacement_characters(spark, ranks, ids_of):
    # The input is deliberately invalid UTF-8.
    result = encode_texts(
        spark.sql("SELECT string(X'61FF62') AS text"), ranks, with_offsets=False
    )
    assert result.first().token_ids == ids_of("a\ufffdb")


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a byte-level tokenizer"):
        load_vocabulary(resolve_tokenizer_path("word_bpe_49k.json"))


def test_empty_input(spark, tmp_path):
    assert (
        queries.token_round_trip(
            spark, write_table(tmp_path, "documents", [])
        ).collect()
        == []
    )
