"""Vectorized 64-bit hashing of words and word shingles for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelspark.llm.arrays import (
    counts_to_offsets,
    to_byte_buffer,
    concat_ranges,
    rolling_hash,
    mix64,
    find_true_runs,
)

WHITESPACE = b" \t\n\v\f\r"


class Words(NamedTuple):
    """The words in a batch of texts; `starts` and `ends` are byte offsets within each text."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Split texts into words on the bytes in `separators`, which must include a space."""
    data, text_offsets = to_byte_buffer(texts)
    data = np.insert(data, text_offsets[1:], ord(" "))
    text_offsets = text_offsets + np.arange(len(text_offsets))
    is_word_byte = bytes(byte not in separators for byte in range(256))
    starts, ends = find_true_runs(
        np.frombuffer(data.tobytes().translate(is_word_byte), bool)
    )
    word_offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(word_offsets))
    return Words(
        _hash_spans(data, starts, ends),
        word_offsets,
        starts - text_starts,
        ends - text_starts,
    )


def shingle_hashes(
    words: Words, width: int, short_as_one: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of `width` consecutive words, and their per-text offsets.

    A non-empty text with fewer words yields no shingles, or one if `short_as_one` is set.
    """
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(
        word_counts - width + 1, np.minimum(word_counts, int(short_as_one))
    )
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], width - 1), 0)
    starts = counts_to_offsets(word_counts + width - 1)[:-1]
    return mix64(
        rolling_hash(padded, width)[concat_ranges(starts, shingle_counts)]
    ), counts_to_offsets(shingle_counts)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty spans in 8-byte blocks, mixing in each block's distance to the span end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    block_counts = (ends - starts + 7) >> 3
    block_starts = concat_ranges(starts, block_counts, step=8)
    remaining_bytes = (np.repeat(ends, block_counts) - block_starts).view(np.uint64)
    blocks = uint64_view[block_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
    prefix_sums = np.zeros(len(blocks) + 1, np.uint64)
    np.cumsum(mix64(mix64(blocks) + remaining_bytes), out=prefix_sums[1:])
    return np.diff(prefix_sums[counts_to_offsets(block_counts)])
