"""Property-based tests of the array helpers against pure Python reference implementations."""

from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelspark.llm.arrays import (
    GOLDEN_RATIO_64,
    merge_spans,
    rolling_hash,
    find_runs_in_ranges,
    sliding_min,
)
from reelspark.llm.shingles import shingle_hashes, split_words
from tests.llm.support import words

hypothesis_settings = settings(deadline=None, database=None)
small_numbers = st.lists(st.integers(0, 3), max_size=40)


@hypothesis_settings
@given(small_numbers, st.integers(1, 45))
def test_sliding_min_and_rolling_hash(values, width):
    windows = [
        values[start : start + width] for start in range(len(values) - width + 1)
    ]
    array = np.array(values, np.uint64)
    assert sliding_min(array, width).tolist() == [min(window) for window in windows]
    expected_hashes = [
        sum(v * GOLDEN_RATIO_64**n for n, v in enumerate(reversed(w))) % 2**64
        for w in windows
    ]
    assert rolling_hash(array, width).tolist() == expected_hashes


@hypothesis_settings
@given(small_numbers, st.lists(st.integers(0, 40), max_size=8))
def test_find_runs_in_ranges(values, bounds):
    bounds = sorted(min(bound, len(values)) for bound in bounds)
    spans = list(zip(bounds[::2], bounds[1::2]))
    expected = [
        (span_index, (run := list(positions))[0], run[-1] + 1)
        for span_index, span in enumerate(spans)
        for _, positions in groupby(range(*span), values.__getitem__)
    ]
    actual = find_runs_in_ranges(
        np.array(values), *np.array(spans, int).reshape(-1, 2).T
    )
    assert list(zip(*actual)) == expected


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6)), max_size=8))
def test_merge_spans(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    merged = list(zip(*merge_spans(starts, starts + lengths)))
    covered = {pos for start, length in spans for pos in range(start, start + length)}
    assert [pos for span in merged for pos in range(*span)] == sorted(covered)
    assert all(left[1] < right[0] for left, right in pairwise(merged))


@hypothesis_settings
@given(st.lists(st.none() | st.text("ab\x00é \n\v", max_size=30), max_size=6))
def test_splits_words_and_hashes_match_iff_shingles_are_equal(texts):
    tokenized = split_words(pa.array(["skipped", *texts], pa.string()).slice(1))
    for text, (first, end) in zip(texts, pairwise(tokenized.bounds), strict=True):
        spans = zip(tokenized.starts[first:end], tokenized.ends[first:end])
        assert [text.encode()[a:b].decode() for a, b in spans] == words(text)
    expected = [
        tuple(doc_words[start : start + 3])
        for doc_words in map(words, texts)
        for start in range(max(len(doc_words) - 2, min(len(doc_words), 1)))
    ]
    hashes = shingle_hashes(tokenized, 3, short_as_one=True)[0].tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )
