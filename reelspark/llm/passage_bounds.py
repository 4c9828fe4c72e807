"""Pruning bounds on where a similar passage can occur and which shingles its source must contain.

A passage starts and ends with a shingle found in its source, and is at least `width` shingles
long. A *segment* is a window of `width` consecutive shingles, identified by its start position.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelspark.llm.arrays import counts_to_offsets, merge_spans, concat_ranges

_INFINITY = 1 << 60
# Number of segments whose shingles are ranked per batch.
_SLICE_SIZE = 1 << 13


def meets_containment_threshold(
    matched: np.ndarray, width: int, percent: int
) -> np.ndarray:
    """Return a per-row mask of segments in a passage with at least `percent` of shingles matched."""
    scores = 100 * matched - percent
    prefix_sums = scores.cumsum(axis=-1)
    return _find_covered_segments(matched, prefix_sums - scores, prefix_sums, width)


def find_candidate_segments(
    positions: np.ndarray, width: int, percent: int
) -> np.ndarray:
    """Return a per-source mask of segments that could be in a passage with `percent` similarity.

    `positions` has one row per source, giving each query shingle's first position in that source,
    or -1 if it is absent.
    """
    matched = positions >= 0
    scores = (100 + percent) * matched - percent
    net_scores = scores.cumsum(axis=1) - percent * positions
    is_candidate = _find_covered_segments(
        matched, net_scores - scores, net_scores - percent, width
    )
    # If consecutive matches aren't consecutive in the source, positions can't measure its span.
    out_of_order = (matched[:, 1:] & matched[:, :-1] & (np.diff(positions) != 1)).any(
        axis=1
    )
    is_candidate |= out_of_order[:, None]
    has_candidates = is_candidate.any(axis=1)
    is_candidate[has_candidates] &= meets_containment_threshold(
        matched[has_candidates], width, percent
    )
    return is_candidate


def select_anchors(
    shingles: np.ndarray,
    doc_freqs: np.ndarray,
    segments: np.ndarray,
    width: int,
    percent: int,
) -> np.ndarray:
    """Return the positions of rare shingles to use as anchors when searching for sources.

    The source of any similar passage over a segment contains at least one anchor.

    Every similar passage has a segment with at most `max_missing` shingles absent from the source,
    so the source contains one of any `max_missing + 1` shingles in that segment. It also contains
    a shingle at or shortly before the segment's start, and one at or shortly after its end. Of
    these three sets, the one with the lowest total document frequency is selected. `doc_freqs` is
    zero for a shingle that cannot occur in any source.
    """
    max_missing = min(2 * width * (100 - percent) // (200 - percent), width - 1)
    max_gap = 2 * width * (100 - percent) // 100
    prefix_sums = counts_to_offsets(doc_freqs)
    selected = np.zeros(len(doc_freqs), bool)
    ranks = np.argsort(np.lexsort((shingles, doc_freqs)))
    for starts in np.split(segments, range(_SLICE_SIZE, len(segments), _SLICE_SIZE)):
        ranked = np.argpartition(sliding_window_view(ranks, width)[starts], max_missing)
        rarest = starts[:, None] + ranked[:, : max_missing + 1]
        lows = np.array([np.maximum(starts - max_gap, 0), starts + width - 1])
        highs = np.array(
            [starts + 1, np.minimum(starts + width + max_gap, len(doc_freqs))]
        )
        costs = np.vstack(
            [prefix_sums[highs] - prefix_sums[lows], doc_freqs[rarest].sum(axis=1)]
        )
        is_min_cost = costs.argmin(axis=0) == np.arange(3)[:, None]
        lows, highs = merge_spans(lows[is_min_cost[:2]], highs[is_min_cost[:2]])
        selected[concat_ranges(lows, highs - lows)] = selected[
            rarest[is_min_cost[2]]
        ] = True
    return np.flatnonzero(selected & (doc_freqs > 0))


def _find_covered_segments(
    matched: np.ndarray, start_scores: np.ndarray, end_scores: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of segments enclosed by two matched shingles with end score >= start score."""
    prefix_min = np.minimum.accumulate(
        np.where(matched, start_scores, _INFINITY), axis=-1
    )
    suffix_max = np.maximum.accumulate(
        np.where(matched, end_scores, -_INFINITY)[..., ::-1], axis=-1
    )
    suffix_max = suffix_max[..., ::-1][..., width - 1 :]
    return suffix_max >= prefix_min[..., : suffix_max.shape[-1]]
