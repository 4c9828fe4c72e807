"""Corpus-wide shingle occurrence statistics, computed without a Spark row per shingle.

Rows, each containing many shingles, are hash-partitioned into buckets of bounded size (the `sheet`
column). Each bucket pre-aggregates its shingles and shuffles the partial stats, as one block per
hash range, to the task that merges that range. The totals are sent back in the same order. A
shingle found in a million documents therefore costs one record per bucket, and no task has to
collect all of its occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from reelspark.llm.arrays import to_byte_buffer, find_run_offsets
from reelspark.llm.corpus import arrow_schema

# Approximate maximum number of shingles per bucket, and of partial stats records per hash range.
SHEET_SHINGLES = 1 << 19

_SHUFFLE_BLOCK_SCHEMA = "sheet long, range long, records binary"
# `span` is the max document id minus the min, so it is 0 for a shingle found in only one document.
_SHINGLE_STATS_DTYPE = np.dtype(
    [("first_id", "i8"), ("first_place", "i4"), ("span", "i8"), ("holders", "i8")]
)
_PARTIAL_STATS_DTYPE = np.dtype([("shingle", "u8"), *_SHINGLE_STATS_DTYPE.descr])


def map_with_shingle_stats(
    df: DataFrame,
    size: Column,
    extract_shingles: Callable[[pa.Table], Sequence[np.ndarray]],
    func: Callable[[pa.Table, np.ndarray], Sequence | None],
    schema: str,
) -> DataFrame:
    """Apply `func` to each bucket of a materialized DataFrame with `size` shingles per row.

    `extract_shingles` returns a bucket's unsigned shingle hashes, document ids and positions.
    `func` receives the bucket and, in the same order, each shingle's global `first_id`,
    `first_place`, `span` and occurrence count (`holders`). It returns the columns of `schema`, or
    None to emit no rows.
    """
    n_shingles = df.agg(F.sum(size)).first()[0] or 0
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(math.ceil(n_shingles / SHEET_SHINGLES), parallelism)
    output_schema = arrow_schema(schema)

    def pre_aggregate(sheet: pa.Table) -> pa.Table:
        return _compute_partial_stats(
            sheet["sheet"][0].as_py(), n_buckets, *extract_shingles(sheet)
        )

    def apply_with_stats(sheet: pa.Table, parcels: pa.Table) -> pa.Table:
        totals, _ = _deserialize_blocks(parcels.sort_by("range"), _SHINGLE_STATS_DTYPE)
        columns = func(
            sheet,
            totals.take(np.unique(extract_shingles(sheet)[0], return_inverse=True)[1]),
        )
        return (
            pa.table(list(columns), schema=output_schema)
            if columns
            else output_schema.empty_table()
        )

    bucketed = df.where(size > 0).withColumn(
        "sheet", pmod(xxhash64(*df.columns), n_buckets)
    )
    partials = bucketed.groupBy("sheet").applyInArrow(
        pre_aggregate, _SHUFFLE_BLOCK_SCHEMA
    )
    totals = partials.groupBy("range").applyInArrow(
        _merge_partial_stats, _SHUFFLE_BLOCK_SCHEMA
    )
    return (
        bucketed.groupBy("sheet")
        .cogroup(totals.groupBy("sheet"))
        .applyInArrow(apply_with_stats, schema)
    )


def _compute_partial_stats(
    sheet: int,
    n_ranges: int,
    shingles: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
) -> pa.Table:
    """Aggregate a bucket by shingle, in ascending order, into blocks for `n_ranges` hash ranges."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    doc_ids = doc_ids[order]
    runs = find_run_offsets(shingles)
    partials = _aggregate_occurrences(
        _PARTIAL_STATS_DTYPE, runs, doc_ids, positions[order], doc_ids
    )
    partials["shingle"], partials["holders"] = shingles[runs[:-1]], np.diff(runs)
    range_ids = (partials["shingle"] >> 32) * np.uint64(n_ranges) >> 32
    offsets = find_run_offsets(range_ids)
    return _serialize_blocks(
        np.full(len(offsets) - 1, sheet),
        range_ids[offsets[:-1]].view(np.int64),
        partials,
        offsets,
    )


def _merge_partial_stats(parcels: pa.Table) -> pa.Table:
    """Return one hash range's blocks with each partial record replaced by its shingle's total."""
    partials, offsets = _deserialize_blocks(parcels, _PARTIAL_STATS_DTYPE)
    order = np.argsort(partials["shingle"])
    partials = partials.take(order)
    shingles, first_ids, positions, spans, counts = (
        partials[name] for name in _PARTIAL_STATS_DTYPE.names
    )
    runs = find_run_offsets(shingles)
    totals = _aggregate_occurrences(
        _SHINGLE_STATS_DTYPE, runs, first_ids, positions, first_ids + spans
    )
    totals["holders"] = np.add.reduceat(counts, runs[:-1])
    total_indices = np.empty_like(order)
    total_indices[order] = np.repeat(np.arange(len(totals)), np.diff(runs))
    block_keys = (parcels[name].to_numpy() for name in ("sheet", "range"))
    return _serialize_blocks(*block_keys, totals.take(total_indices), offsets)


def _aggregate_occurrences(
    kind: np.dtype,
    runs: np.ndarray,
    first_ids: np.ndarray,
    positions: np.ndarray,
    last_ids: np.ndarray,
) -> np.ndarray:
    """Return one record per run of equal shingles, with its first occurrence and `span` set."""
    records = np.empty(len(runs) - 1, kind)
    starts = runs[:-1]
    records["first_id"] = min_ids = np.minimum.reduceat(first_ids, starts)
    positions = np.where(
        first_ids == np.repeat(min_ids, np.diff(runs)), positions, positions.max()
    )
    records["first_place"] = np.minimum.reduceat(positions, starts)
    records["span"] = np.maximum.reduceat(last_ids, starts) - min_ids
    return records


def _serialize_blocks(
    bucket_ids: np.ndarray,
    range_ids: np.ndarray,
    records: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    """Serialize each slice of records to one row, transposing the bytes to improve compression."""
    byte_matrix = records.view(np.uint8).reshape(len(records), records.itemsize)
    packed = [
        byte_matrix[start:end].T.copy().tobytes()
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.table(
        {
            "sheet": bucket_ids,
            "range": range_ids,
            "records": pa.array(packed, pa.binary()),
        }
    )


def _deserialize_blocks(
    parcels: pa.Table, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `_serialize_blocks` into concatenated records and block offsets."""
    (data, byte_offsets), width = to_byte_buffer(parcels["records"]), kind.itemsize
    offsets = byte_offsets // width
    byte_matrix = np.empty((offsets[-1], width), np.uint8)
    for start, end in pairwise(offsets.tolist()):
        byte_matrix[start:end] = data[start * width : end * width].reshape(width, -1).T
    return byte_matrix.view(kind).ravel(), offsets
