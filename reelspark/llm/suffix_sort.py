"""Suffix sorting with mergesort, using polynomial prefix hashes for comparisons.

Precomputed prefix hashes make substring equality a constant-time check, so a binary search finds
the longest common extension of two suffixes. The next byte determines their order. The result is
verified against the raw bytes, so a hash collision affects only performance, not correctness.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelspark.llm.arrays import GOLDEN_RATIO_64, concat_ranges, find_run_offsets

# Suffixes per lane. Each merge is split into lanes that advance together in vectorized steps.
_LANE = 32


class PrefixHashes:
    """Compares suffixes of `data` by their first `depth` bytes. Each must be at least that long."""

    def __init__(self, data: np.ndarray, depth: int, base: int = GOLDEN_RATIO_64):
        self._data, self._depth = data, depth
        self._powers = np.cumprod(np.full(len(data), base, np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers, out=self._sums[1:])

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of each suffix pair, capped at `depth` bytes."""
        # Cross-multiply to scale both hashes to the same power of the base.
        left_scale = self._powers[right]
        right_scale = self._powers[left]
        start_diff = self._sums[left] * left_scale - self._sums[right] * right_scale
        length = np.zeros(len(left), np.int64)
        for bit in reversed(range(self._depth.bit_length())):
            probe = np.minimum(length + (1 << bit), self._depth)
            end_diff = (
                self._sums[left + probe] * left_scale
                - self._sums[right + probe] * right_scale
            )
            length = np.where(end_diff == start_diff, probe, length)
        return length

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose left suffix is less than or equal to the right one."""
        offset = np.minimum(self.common_extension(left, right), self._depth - 1)
        return self._data[left + offset] <= self._data[right + offset]


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    depth: int,
    base: int = GOLDEN_RATIO_64,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by group, then by their first `depth` bytes.

    Returns the sorted positions and the offsets of each run of equal keys. Group ids start at 0.
    Suffixes are bucketed by group and first two bytes, then sorted within each bucket.
    """
    buckets = (
        groups << 16
        | data[starts].astype(np.int64) << 8
        | data[starts + min(depth - 1, 1)]
    )
    bucket_order = np.argsort(buckets)
    starts = starts[bucket_order]
    buckets = buckets[bucket_order]
    offsets = find_run_offsets(buckets)
    hashes = PrefixHashes(data, depth, base)
    order = starts
    bucket_starts = offsets[:-1]
    bucket_ends = offsets[1:]
    width = 1
    while (unsorted := bucket_ends - bucket_starts > width).any():
        bucket_starts = bucket_starts[unsorted]
        bucket_ends = bucket_ends[unsorted]
        order = _merge_runs(order, bucket_starts, bucket_ends, width, hashes)
        width *= 2

    def get_prefixes(positions: np.ndarray) -> np.ndarray:
        return sliding_window_view(data, depth)[positions].view(f"S{depth}").ravel()

    # A hash collision can misorder a suffix, or duplicate one across two lanes and drop another.
    prefixes = get_prefixes(order)
    present = np.zeros(len(data), bool)
    present[order] = True
    out_of_order = (prefixes[1:] < prefixes[:-1]) & (buckets[1:] == buckets[:-1])
    if out_of_order.any() or not present[starts].all():
        order = starts[np.lexsort((get_prefixes(starts), buckets))]
        prefixes = get_prefixes(order)
    return order, find_run_offsets(buckets, prefixes)


def _merge_runs(
    order: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    width: int,
    hashes: PrefixHashes,
) -> np.ndarray:
    """Merge adjacent pairs of sorted runs of `width` suffixes within each bucket."""
    n_merges = (ends - starts + width - 1) // (2 * width)
    start = concat_ranges(starts, n_merges, 2 * width)
    end = np.minimum(start + 2 * width, np.repeat(ends, n_merges))
    n_lanes = (end - start + _LANE - 1) // _LANE
    out, start, end = (
        concat_ranges(start, n_lanes, _LANE),
        np.repeat(start, n_lanes),
        np.repeat(end, n_lanes),
    )
    middle = start + width

    # A binary search along the merge path finds where each lane starts in the left run.
    left, upper = np.maximum(start, out - (end - middle)), np.minimum(out, middle)
    while len(pending := np.flatnonzero(left < upper)):
        probe = (left[pending] + upper[pending]) // 2
        advance = hashes.in_order(
            order[probe], order[middle[pending] + out[pending] - probe - 1]
        )
        left[pending[advance]], upper[pending[~advance]] = (
            probe[advance] + 1,
            probe[~advance],
        )

    merged = order.copy()
    for _ in range(min(_LANE, 2 * width)):
        right = middle + out - left
        from_left = left < middle
        to_compare = np.flatnonzero(from_left & (right < end))
        from_left[to_compare] = hashes.in_order(
            order[left[to_compare]], order[right[to_compare]]
        )
        merged[out] = order[np.where(from_left, left, right)]
        active = out + 1 < end
        out, left, middle, end = (
            arr[active] for arr in (out + 1, left + from_left, middle, end)
        )
    return merged
