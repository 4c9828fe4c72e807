"""Array helpers for work inside tasks.

Many short sequences lie end to end in one array. Their `bounds` are one number more than there are
sequences: sequence i is `values[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio. It is odd, so multiplying by it loses no bits.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The bounds of sequences with the given lengths."""
    bounds = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """`counts[i]` numbers from each `starts[i]` on, end to end."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1] * step, counts) + np.arange(
        0, bounds[-1] * step, step
    )


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which none of the keys changes."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_runs_in_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of equal values inside ascending, disjoint ranges, as (range, start, end)."""
    filled = np.flatnonzero(ends > starts)
    if not len(filled):
        return filled, filled, filled
    starts, ends = starts[filled], ends[filled]
    is_cut = np.zeros(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_cut[1:-1])
    is_cut[starts] = is_cut[ends] = True
    cuts = np.flatnonzero(is_cut)
    owner = np.searchsorted(starts, cuts[:-1], "right") - 1
    inside = (owner >= 0) & (cuts[:-1] < ends[owner])
    return filled[owner[inside]], cuts[:-1][inside], cuts[1:][inside]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Half-open spans, with those that overlap or touch made one."""
    starts, ends = np.sort(starts), np.sort(ends)
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > ends[:-1]
    return starts[apart[:-1]], ends[apart[1:]]


def find_overlapping_pairs(
    starts: np.ndarray,
    ends: np.ndarray,
    other_starts: np.ndarray,
    other_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Which of some half-open spans overlap which of the other, ascending and disjoint ones."""
    firsts = np.searchsorted(other_ends, starts, "right")
    counts = np.searchsorted(other_starts, ends) - firsts
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(firsts, counts)


def remove_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The bytes outside ascending, disjoint spans."""
    return b"".join(
        data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
    )


def find_sorted(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted values are among the sorted known ones, and where each is first."""
    places = np.searchsorted(known, wanted)
    found = np.flatnonzero(places < len(known))
    found = found[known[places[found]] == wanted[found]]
    return found, places[found]


def to_byte_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a string or binary column, in which null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Sequences of numbers as a column of their raw bytes."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Sequences of numbers as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def group_records_by_row(
    n_rows: int, names: str, row: np.ndarray, *fields: np.ndarray
) -> pa.Array:
    """Records in any order, each belonging to a `row`, as a column of lists of structs."""
    order = np.argsort(row, kind="stable")
    records = pa.StructArray.from_arrays(
        [field[order] for field in fields], names.split()
    )
    return to_list_column(
        records, counts_to_offsets(np.bincount(row, minlength=n_rows))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of unsigned 64-bit numbers in which every bit depends on all others."""
    # The shifts and multipliers of the SplitMix64 generator.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_odd_integers(count: int, seed: int) -> np.ndarray:
    """Odd 64-bit numbers that depend on the seed alone, not on any library's version."""
    steps = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(GOLDEN_RATIO_64)
    return mix64(steps + np.uint64(seed % 2**64)) | np.uint64(1)


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """The Karp-Rabin polynomial, modulo 2**64, of every `width` values in a row."""
    values = values.astype(np.uint64, copy=False)
    hashes, covered = values, 1
    for bit in bin(width)[3:]:
        hashes = (
            hashes[:-covered] * np.uint64(pow(GOLDEN_RATIO_64, covered, 2**64))
            + hashes[covered:]
        )
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(GOLDEN_RATIO_64) + values[covered:]
            covered += 1
    return hashes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every `width` values in a row."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
