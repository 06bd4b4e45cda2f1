"""Compute 64-bit hashes of the words and word n-grams (shingles) in a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from linkloom.llm import arrays

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of a batch of texts as flat arrays, with the offsets of each text."""

    hashes: np.ndarray
    byte_lengths: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    tokens, offsets = arrays.values_and_offsets(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    encoded = tokens.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    lengths = pc.binary_length(tokens).to_numpy()
    non_empty = np.flatnonzero(lengths)
    return Words(
        hashes[encoded.indices.to_numpy()[non_empty]],
        lengths[non_empty],
        np.searchsorted(non_empty, offsets),
    )


def build_shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each text as a flat array, with the offsets of each text.

    A text with fewer than `size` words yields a single n-gram of all its words; a text without words yields none.
    """
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that its windows do not overlap the next text.
    starts = words.offsets[:-1] + (size - 1) * np.arange(len(word_counts))
    padded = np.zeros(
        len(words.hashes) + (size - 1) * (len(word_counts) + 1), np.uint64
    )
    padded[arrays.concat_ranges(starts, word_counts)] = words.hashes
    window_hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for shift in range(size):
        window_hashes = mix64(
            window_hashes + padded[shift : shift + len(window_hashes)]
        )

    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    shingles = window_hashes[arrays.concat_ranges(starts, shingle_counts)]
    offsets = arrays.lengths_to_offsets(shingle_counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first = arrays.run_start_mask(shingles)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    unique_indices = np.flatnonzero(is_first)
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed
