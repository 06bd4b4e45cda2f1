"""Language-agnostic, document-level text features for the quality model."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from linkloom.llm import arrays
from linkloom.llm.shingles import build_shingle_sets, split_words

PROSE_PUNCTUATION = ".,;:?'\"()-"
# Each entry defines a feature: the fraction of a text's bytes that belong to the character class.
BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "prose_marks": PROSE_PUNCTUATION,
    "symbols": "".join(sorted(set(string.punctuation) - set(PROSE_PUNCTUATION))),
}
FEATURES = (
    *BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "doubled_words",
    "repeated_words",
    "repeated_trigrams",
)
SHORT_WORD_BYTES = 3


def extract_feature_batches(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    """Yield feature matrices with one row per text and one column per feature. Texts must not be null."""
    for texts in batches:
        for text_slice in arrays.iter_text_slices(texts):
            yield np.column_stack(
                [
                    *_byte_class_fractions(texts[text_slice]),
                    *_word_statistics(texts[text_slice]),
                ]
            )


def _byte_class_fractions(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = arrays.bytes_and_offsets(texts)
    lengths = np.diff(offsets)
    byte_counts = np.bincount(
        np.repeat(256 * np.arange(len(texts)), lengths) + data,
        minlength=256 * len(texts),
    )
    byte_counts = byte_counts.reshape(len(texts), 256)
    return [
        byte_counts[:, list(chars.encode())].sum(axis=1) / np.maximum(lengths, 1)
        for chars in BYTE_CLASSES.values()
    ]


def _word_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    word_counts = np.diff(words.offsets)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(arrays.lengths_to_offsets(values)[words.offsets]) / np.maximum(
            word_counts, 1
        )

    def duplicate_ngram_fraction(size: int) -> np.ndarray:
        ngram_counts = np.maximum(word_counts - size + 1, word_counts > 0)
        return (
            ngram_counts - np.diff(build_shingle_sets(words, size)[1])
        ) / np.maximum(ngram_counts, 1)

    repeats_previous = ~arrays.run_start_mask(
        words.hashes, np.repeat(np.arange(len(word_counts)), word_counts)
    )
    return [
        np.log1p(word_counts),
        np.log1p(mean_per_text(words.byte_lengths)),
        mean_per_text(words.byte_lengths <= SHORT_WORD_BYTES),
        mean_per_text(repeats_previous),
        duplicate_ngram_fraction(1),
        duplicate_ngram_fraction(3),
    ]
