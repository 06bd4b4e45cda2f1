"""Byte-level BPE over Arrow batches: encoding with character offsets, and decoding.

The tokenizers library applies the merges. It operates on characters, so each of the 256 bytes is mapped
to a printable character, and decoding inverts that mapping. A token may contain a partial UTF-8
character, so token bytes are concatenated before they are decoded as text.
"""

from __future__ import annotations

import base64
import os
import string
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr
from tokenizers import Tokenizer, models, pre_tokenizers

from linkloom.llm import arrays
from linkloom.llm.batches import limit_arrow_batches
from linkloom.llm.columns import unique_column_name, valid_text

ALPHANUMERIC, PUNCTUATION, SPACE = 1, 2, 3
ASCII_KINDS = {
    ALPHANUMERIC: string.ascii_letters + string.digits,
    PUNCTUATION: string.punctuation,
    SPACE: string.whitespace,
}
# Non-ASCII code points that Unicode classifies as whitespace.
WIDE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
ENCODED_SLICE_BYTES = 4 * 2**20
MAX_REMEMBERED_BYTES = 32 * 2**20
WORDS_PER_PHRASE = 200

# The tokenizer serialized as tokenizers-library JSON, and the bytes of each token indexed by id.
Vocabulary = tuple[str, pa.Array]


def encode_texts(
    documents: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    with_offsets: bool = True,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each text, adding `token_ids` and the per-token offsets `token_starts` and `token_ends`.

    The tokenizer is a `.tiktoken` rank file or a byte-level `.json` file. Offsets are in code points;
    a token containing a partial character spans that whole character. Special-token strings are encoded
    as ordinary text. Null or empty text yields no tokens, invalid UTF-8 is replaced with U+FFFD, and text
    is never truncated. Rows are encoded independently, so duplicates are preserved and empty input
    yields empty output.

    `with_decoded` also adds `decoded_bytes`, as in `decode_tokens`, without a second Python round trip.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer_path)
    field_names = [
        "token_ids",
        *["token_starts", "token_ends"] * with_offsets,
        *["decoded_bytes"] * with_decoded,
    ]
    fields = (
        f"{name}: {'binary' if name == 'decoded_bytes' else 'array<int>'}"
        for name in field_names
    )

    @arrow_udf(f"struct<{', '.join(fields)}>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary.value)
        for texts in batches:
            for span in arrays.iter_text_slices(texts, ENCODED_SLICE_BYTES):
                ids, offsets = encoder.encode(texts[span])
                token_arrays = (
                    [ids, *_compute_char_spans(encoder.token_bytes, ids, offsets)]
                    if with_offsets
                    else [ids]
                )
                columns = [
                    arrays.list_array(values, offsets) for values in token_arrays
                ]
                if with_decoded:
                    columns.append(_decode(encoder.token_bytes, columns[0]))
                yield pa.StructArray.from_arrays(columns, field_names)

    temp_column = unique_column_name(documents, "encoded")
    encoded_df = documents.withColumn(temp_column, encode(valid_text(text_column)))
    return encoded_df.withColumns(
        {name: col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def decode_tokens(
    rows: DataFrame, tokenizer_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids, adding `decoded_bytes` and its string form `decoded_text`.

    Partial UTF-8 characters become U+FFFD in `decoded_text`. Null or unknown ids become U+FFFD in both
    columns. A null list is treated as empty.
    """
    vocabulary = broadcast_vocabulary(rows.sparkSession, tokenizer_path)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _, token_bytes = vocabulary.value
        for id_lists in batches:
            for span in arrays.spans(
                id_lists.value_lengths().fill_null(0).to_numpy(), arrays.SLICE_BYTES
            ):
                yield _decode(token_bytes, id_lists[span])

    decoded_df = rows.withColumn("decoded_bytes", decode(ids_column))
    return decoded_df.withColumn(
        "decoded_text", expr("make_valid_utf8(string(decoded_bytes))")
    )


def broadcast_vocabulary(
    spark: SparkSession, tokenizer_path: str
) -> Broadcast[Vocabulary]:
    """Limit the session's Arrow batch size and broadcast the vocabulary (bounded by the tokenizer file size)."""
    limit_arrow_batches(spark)
    return spark.sparkContext.broadcast(load_vocabulary(tokenizer_path))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """Per-task text encoder that caches token ids by word to avoid tokenizing the same word twice.

    The byte-level pre-tokenizer regex always ends a match where whitespace begins, between a letter or
    digit and punctuation, and after a single newline. A text can therefore be split into words at those
    boundaries and encoded by concatenating the token ids of its words.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer_json, self.token_bytes = vocabulary
        self._token_widths = pc.binary_length(self.token_bytes).to_numpy()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._kind_of_byte = np.zeros(256, np.uint8)
        for kind, characters in ASCII_KINDS.items():
            self._kind_of_byte[list(characters.encode())] = kind
        # Lookup table indexed by a character's last two bytes. A false positive only skips a split.
        self._may_be_space = np.tile(self._kind_of_byte == SPACE, (256, 1))
        for code_point in WIDE_SPACES:
            self._may_be_space[tuple(chr(code_point).encode()[-2:])] = True
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into that array."""
        if self._known_words.nbytes + self._known_ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        data, text_offsets = arrays.bytes_and_offsets(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        num_cached = len(self._known_words)

        words = pa.concat_arrays(
            [self._known_words, arrays.binary_array(data, boundaries)]
        ).dictionary_encode()
        self._known_words = words.dictionary
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._ids_of_words(words.dictionary[num_cached:])]
        )
        ids, word_offsets = arrays.bytes_and_offsets(
            self._known_ids.take(words.indices[num_cached:])
        )
        return (
            ids.view(np.int32),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the byte offsets at which a word starts."""
        kinds = self._kind_of_byte[data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (kinds[:-1] == ALPHANUMERIC) & (kinds[1:] == PUNCTUATION)
        space_indices = np.flatnonzero(kinds[2:] == SPACE) + 2
        is_boundary[space_indices] = ~self._may_be_space[
            data[space_indices - 2], data[space_indices - 1]
        ]
        is_boundary[1:-1] |= (
            is_boundary[:-2] & (data[:-1] == ord("\n")) & (kinds[1:] == ALPHANUMERIC)
        )
        return is_boundary

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Return each word's int32 token ids as bytes, batching words whose boundaries survive concatenation."""
        data, offsets = arrays.bytes_and_offsets(words)
        is_phrase_start = ~self._safe_cuts(data)[offsets]
        is_phrase_start[::WORDS_PER_PHRASE] = True
        phrases = (
            arrays.binary_array(data, offsets[is_phrase_start])
            .cast(pa.large_string())
            .to_pylist()
        )
        encodings = (
            self._tokenizer.encode_batch_fast([phrase], add_special_tokens=False)[0]
            for phrase in phrases
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        token_offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._token_widths[ids]), offsets
        )
        return arrays.binary_array(ids.view(np.uint8), 4 * token_offsets)

    def _forget(self) -> None:
        self._known_words = self._known_ids = pa.array([], pa.large_binary())


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Load a tiktoken rank file or a tokenizers-library file, and validate that it is byte-level."""
    if path.endswith(".tiktoken"):
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        tokenizer = _build_tokenizer_from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )
    else:
        tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if (
        not is_byte_level
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer is not None
    ):
        raise ValueError(
            f"{path} is not a byte-level tokenizer with the standard split pattern and no normaliser."
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str(), _build_token_bytes(tokenizer)


def bytes_to_unicode() -> dict[int, str]:
    """Map printable bytes to themselves and all other bytes to consecutive characters from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unprintable = sorted(set(range(256)) - printable)
    return {byte: chr(byte) for byte in printable} | {
        byte: chr(0x100 + index) for index, byte in enumerate(unprintable)
    }


def _build_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build the id-to-bytes lookup by inverting the byte mapping. An extra last entry handles unknown ids."""
    byte_decoder = {
        ord(character): byte for byte, character in bytes_to_unicode().items()
    }
    special_tokens = {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    regular_tokens = (
        (token_id, token)
        for token, token_id in tokenizer.get_vocab().items()
        if token_id not in special_tokens
    )
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token_id, token in regular_tokens
    } | special_tokens
    return pa.array(
        [
            bytes_by_id.get(token_id, REPLACEMENT)
            for token_id in range(max(bytes_by_id) + 2)
        ],
        pa.large_binary(),
    )


def _build_tokenizer_from_ranks(ranks: Mapping[bytes, int]) -> Tokenizer:
    byte_encoder = bytes_to_unicode()

    def to_unicode(token: bytes) -> str:
        return token.decode("latin-1").translate(byte_encoder)

    splits = (_find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
    merges = [
        (to_unicode(parts[0]), to_unicode(parts[1]))
        for parts in splits
        if len(parts) == 2
    ]
    # Match tiktoken behavior: a word that is already in the vocabulary is emitted directly, skipping merges.
    model = models.BPE(
        {to_unicode(token): rank for token, rank in ranks.items()},
        merges,
        ignore_merges=True,
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Recover the pair that merges into `token` by applying BPE merges to its bytes in rank order.

    The merges within a token occur in the same order in any context, so the pair is unique.
    """
    parts = [token[index : index + 1] for index in range(len(token))]
    while len(parts) > 2:
        pairs = (left + right for left, right in zip(parts, parts[1:]))
        candidates = [
            (ranks[pair], index) for index, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            break
        _, index = min(candidates)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def _decode(token_bytes: pa.Array, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes."""
    ids, offsets = arrays.values_and_offsets(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    unknown_id = len(token_bytes) - 1
    tokens = token_bytes.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    data, token_offsets = arrays.bytes_and_offsets(tokens)
    return arrays.binary_array(data, token_offsets[offsets]).cast(pa.binary())


def _compute_char_spans(
    token_bytes: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start (inclusive) and end (exclusive) character offsets within its text."""
    data, token_offsets = arrays.bytes_and_offsets(token_bytes)
    is_continuation = data & 0xC0 == 0x80
    char_counts = np.diff(
        arrays.lengths_to_offsets(~is_continuation)[token_offsets]
    ).astype(np.int32)[ids]
    char_offsets = arrays.lengths_to_offsets(char_counts).astype(np.int32)
    ends = char_offsets[1:] - np.repeat(char_offsets[offsets[:-1]], np.diff(offsets))
    return ends - char_counts - is_continuation[token_offsets[:-1]][ids], ends
