"""Interval joins between the compact windows of different hash functions.

A *stretch* is a subsequence of the minimum passage length, identified by its start offset. It
belongs to exactly one window per hash function, so the stretches with a given combination of
min-hashes are the intersection of one interval per function.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa

from reelspark.llm.arrays import merge_spans, find_overlapping_pairs, mix64

# Gives each document a disjoint key range, so all documents' intervals can be joined in one pass.
_KEY_STRIDE = 1 << 32


class SharedWindows:
    """The windows in a batch of documents whose min-hash also occurs in another document.

    `matches` holds a list of windows per document. Each window includes the location of the first
    occurrence of its min-hash.
    """

    def __init__(self, matches: pa.ListArray, n_hashes: int, width: int):
        windows = matches.flatten()
        fields = {
            field.name: windows.field(field.name).to_numpy() for field in windows.type
        }
        self._width = width
        self._function = fields["function"]
        self._centre = fields["centre"]
        self._source_id = fields["source_id"]
        self._source_centre = fields["source_centre"]
        doc_offsets = _KEY_STRIDE * np.repeat(
            np.arange(len(matches)), matches.value_lengths().to_numpy()
        )
        self._lows = doc_offsets + np.maximum(fields["start"], self._centre - width + 1)
        last_start = np.minimum(
            self._centre + fields["overhang"], fields["end"] - width
        )
        self._highs = doc_offsets + last_start + 1
        order = np.argsort(self._lows)
        self._by_function = [order[self._function[order] == i] for i in range(n_hashes)]

    def familiar_stretches(self) -> tuple[np.ndarray, ...]:
        """Return (row, start, end) for runs of stretches whose min-hashes are all shared."""
        _, lows, highs = self._join(range(len(self._by_function)))
        lows, highs = merge_spans(lows, highs)
        return lows // _KEY_STRIDE, lows % _KEY_STRIDE, highs % _KEY_STRIDE

    def regions(self, n_shared: int, margin: int) -> tuple[np.ndarray, ...]:
        """Return (row, start, end) shingle spans around stretches sharing `n_shared` min-hashes."""
        hash_subsets = combinations(range(len(self._by_function)), n_shared)
        spans = [self._join(function_ids)[1:] for function_ids in hash_subsets]
        lows, highs = (np.concatenate(column) for column in zip(*spans))
        lows -= np.minimum(lows % _KEY_STRIDE, margin)
        lows, highs = merge_spans(lows, highs + self._width - 1 + margin)
        return lows // _KEY_STRIDE, lows % _KEY_STRIDE, highs % _KEY_STRIDE

    def joint_windows(self, n_shared: int) -> list[np.ndarray]:
        """Intersect the windows of each combination of `n_shared` hash functions.

        Returns (row, min-hash, start, centre, end). Combinations whose min-hashes all first occur
        in the same stretch are skipped, since that stretch is known to be their first co-occurrence.
        """
        positions = (
            self._source_centre.astype(np.int64) * len(self._by_function)
            + self._function
        )
        fingerprints = mix64(
            mix64(self._source_id.view(np.uint64)) + positions.view(np.uint64)
        )
        results = []
        for function_ids in combinations(range(len(self._by_function)), n_shared):
            window_idx, lows, highs = self._join(function_ids)
            source_ids = self._source_id[window_idx]
            multi_source = (source_ids != source_ids[0]).any(axis=0)
            multi_source |= (
                np.ptp(self._source_centre[window_idx], axis=0) >= self._width
            )
            window_idx, (row, start) = window_idx[:, multi_source], np.divmod(
                lows[multi_source], _KEY_STRIDE
            )
            min_hash = fingerprints[window_idx].sum(axis=0).view(np.int64)
            end = highs[multi_source] % _KEY_STRIDE + self._width - 1
            results.append((row, min_hash, start, self._centre[window_idx[0]], end))
        return [np.concatenate(column) for column in zip(*results)]

    def _join(
        self, function_ids: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each overlapping combination of one window per function, and its intersection."""
        first, *others = (self._by_function[i] for i in function_ids)
        window_idx = first[None]
        lows = self._lows[first]
        highs = self._highs[first]
        for other in others:
            left_idx, right_idx = find_overlapping_pairs(
                lows, highs, self._lows[other], self._highs[other]
            )
            window_idx = np.vstack([window_idx[:, left_idx], other[right_idx]])
            lows = self._lows[window_idx].max(axis=0)
            highs = self._highs[window_idx].min(axis=0)
        return window_idx, lows, highs
