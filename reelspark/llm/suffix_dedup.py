"""Exact substring deduplication by suffix sorting, keeping the first occurrence.

A suffix array of the whole corpus would be many times its size, so suffixes are bucketed by their
*anchor* (a minimizer): the minimum hash of the short substrings in their first `length` bytes.
Suffixes with the same prefix of that length share an anchor, as do dozens of adjacent suffixes in a
text, which are shuffled together as one fragment. Suffixes whose anchor occurs only once are pruned
without shuffling any text. The rest are sorted per bucket to find each first occurrence.

A bucket too large for one task is salted and sorted in parts. The remaining suffixes are rebucketed
by longer anchors, and finally by all `length` bytes, so even very frequent passages are handled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from reelspark.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_column,
    counts_to_offsets,
    merge_spans,
    to_byte_buffer,
    concat_ranges,
    rolling_hash,
    find_run_offsets,
    find_runs_in_ranges,
    sliding_min,
    remove_spans,
)
from reelspark.llm.corpus import (
    arrow_schema,
    iter_chunks,
    map_chunks,
    store,
    deduplicate_by_doc_id,
)
from reelspark.llm.suffix_sort import sort_suffixes
from reelspark.operators.joins import skew_safe_join, union_all

# Number of suffixes hashed at a time, regardless of text length.
_STRIDE = 1 << 16
_SORT_BYTES = 1 << 19
# A run is `count` consecutive suffixes of a document from `start`. A fragment is a run plus its bytes.
_RUNS_SCHEMA = "doc_id long, start long, count long"
_ANCHORED_RUNS_SCHEMA = f"{_RUNS_SCHEMA}, anchor long, periodic boolean"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def dedup_exact_strings(
    docs: DataFrame, length: int = 100, bucket_bytes: int = 1 << 19
) -> DataFrame:
    """Remove duplicate substrings, returning `doc_id`, `n_bytes`, removed `spans` and `kept` bytes.

    A byte of the UTF-8 text is removed if it lies in a `length`-byte substring that also occurs in
    a document with a lower id, or earlier in the same one. Spans are maximal and end-exclusive, and
    may split a multi-byte character. `bucket_bytes` limits task memory without affecting results.

    Null text is treated as empty. Rows with the same id count as one document, as in
    `deduplicate_by_doc_id`; rows with a null id are skipped and keep their text. Other columns are
    ignored, long texts are never truncated, and empty input returns no rows.
    """
    texts = deduplicate_by_doc_id(docs).select(
        "doc_id", col("text").cast("binary").alias("data")
    )
    texts_with_id = texts.where("doc_id IS NOT NULL")
    seed_lengths = [-(-length // 3), -(-4 * length // 5), length, length]
    candidates = store(_find_candidate_runs(texts_with_id, length, seed_lengths[0]))
    pending = texts_with_id.join(candidates, "doc_id")
    split_func = partial(_extract_run_fragments, length=length)

    first_occurrences = []
    for level, seed in enumerate(seed_lengths, 1):
        schema = f"{_ANCHORED_RUNS_SCHEMA}, data binary"
        fragments = store(
            map_chunks(pending, "data", partial(split_func, seed=seed), schema)
        )
        n_parts = ceil(F.sum(col("count") + length - 1) / bucket_bytes).alias("parts")
        can_split = lit(level < len(seed_lengths))
        skewed_buckets = store(
            fragments.groupBy("anchor")
            .agg(n_parts)
            .where(can_split & expr("parts > 1"))
        )
        deduped_runs = store(_sort_buckets(fragments, skewed_buckets, length))
        first_occurrences.append(deduped_runs.where("data IS NULL"))
        if skewed_buckets.isEmpty():
            break
        pending = deduped_runs.where("data IS NOT NULL")
        split_func = partial(_split_into_fragments, length=length)

    # Duplicates are the candidates minus the first occurrences, derived from the boundaries of both.
    boundaries = union_all(
        [
            candidates.select("doc_id", concat("starts", "ends").alias("edges")),
            *(
                runs.selectExpr("doc_id", "array(start, start + count) AS edges")
                for runs in first_occurrences
            ),
        ]
    )
    doc_boundaries = boundaries.groupBy("doc_id").agg(
        flatten(collect_list("edges")).alias("edges")
    )
    joined = texts.join(doc_boundaries, "doc_id", "left")
    return map_chunks(
        joined, "data", partial(_remove_duplicate_spans, length=length), _RESULT_SCHEMA
    )


def _find_candidate_runs(texts: DataFrame, length: int, seed: int) -> DataFrame:
    """Return each document's `starts` and `ends` of the maximal runs with non-unique anchors."""

    def compute_anchors(chunk: pa.RecordBatch) -> tuple:
        data, offsets = to_byte_buffer(chunk["data"])
        row, run_start, *rest = _find_anchored_runs(data, offsets, length, seed)
        return chunk["doc_id"].take(row), run_start - offsets[row], *rest

    runs = map_chunks(texts, "data", compute_anchors, _ANCHORED_RUNS_SCHEMA)
    occurrences = F.sum(1 + col("periodic").cast("int")).alias("occurrences")
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(occurrences)
        .where("occurrences > 1")
        .select("anchor")
    )
    starts = collect_list("start")
    ends = collect_list(col("start") + col("count"))
    return (
        skew_safe_join(runs, repeated_anchors, "anchor", "left_semi")
        .groupBy("doc_id")
        .agg(
            sort_array(array_except(starts, ends)).alias("starts"),
            sort_array(array_except(ends, starts)).alias("ends"),
        )
    )


def _find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, seed: int
) -> list[np.ndarray]:
    """Return (row, start, count, anchor, periodic) for suffix runs sharing a `seed`-byte anchor.

    Two suffixes in a run can match only if it is periodic, meaning the anchor recurs before it
    leaves the sliding window.
    """
    results = []
    for base in range(0, max(len(data), 1), _STRIDE):
        hashes = rolling_hash(
            data[base : base + _STRIDE + length - 1], seed
        ) * np.uint64(GOLDEN_RATIO_64)
        minima = sliding_min(hashes, length - seed + 1)
        row, start, end = find_runs_in_ranges(
            minima,
            np.clip(offsets[:-1] - base, 0, len(minima)),
            np.clip(offsets[1:] - length + 1 - base, 0, len(minima)),
        )
        recurrences = np.flatnonzero(hashes[: len(minima)][:-1] == minima[1:])
        periodic = np.searchsorted(recurrences, start) < np.searchsorted(
            recurrences, end - 1
        )
        results.append(
            (row, base + start, end - start, minima[start].view(np.int64), periodic)
        )
    return [np.concatenate(column) for column in zip(*results)]


def _covered_bytes(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int
) -> pa.Array:
    sizes = counts + length - 1
    return to_binary_column(
        data[concat_ranges(starts, sizes)], counts_to_offsets(sizes)
    )


def _split_into_fragments(pieces: pa.RecordBatch, length: int, seed: int) -> tuple:
    """Split text segments (`doc_id`, `start`, `data`) into one fragment per run."""
    data, offsets = to_byte_buffer(pieces["data"])
    row, run_start, count, anchor, periodic = _find_anchored_runs(
        data, offsets, length, seed
    )
    start = pieces["start"].to_numpy()[row] + run_start - offsets[row]
    content = _covered_bytes(data, run_start, count, length)
    return pieces["doc_id"].take(row), start, count, anchor, periodic, content


def _extract_run_fragments(chunk: pa.RecordBatch, length: int, seed: int) -> tuple:
    """Apply `_split_into_fragments` to the ranges given by each document's `starts` and `ends`."""
    data, offsets = to_byte_buffer(chunk["data"])
    starts, ends = (chunk[name].flatten().to_numpy() for name in ("starts", "ends"))
    row = np.repeat(np.arange(len(chunk)), chunk["starts"].value_lengths().to_numpy())
    content = _covered_bytes(data, offsets[row] + starts, ends - starts, length)
    segments = {"doc_id": chunk["doc_id"].take(row), "start": starts, "data": content}
    return _split_into_fragments(pa.record_batch(segments), length, seed)


def _sort_buckets(
    fragments: DataFrame, skewed_buckets: DataFrame, length: int
) -> DataFrame:
    """Return the runs of suffixes that are first occurrences within their part of a bucket.

    Runs from a salted bucket need another pass, so they retain their bytes in `data`.
    """
    schema = f"{_RUNS_SCHEMA}, data binary"
    output_schema = arrow_schema(schema)

    def dedup_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            yield pa.record_batch(
                list(_find_first_occurrence_runs(batch, length)), schema=output_schema
            )

    salt = pmod(xxhash64("doc_id", "start"), "parts") + 1
    salted = skew_safe_join(fragments, skewed_buckets, "anchor", "left")
    salted = salted.withColumn("part", coalesce(salt, lit(0))).drop("parts")
    partitioned = salted.repartition("anchor", "part").sortWithinPartitions(
        "anchor", "part"
    )
    return partitioned.mapInArrow(dedup_partition, schema)


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into moderately sized batches without splitting any (`anchor`, `part`) group."""
    buffered = []
    for batch in batches:
        for chunk in iter_chunks(batch, "data", _SORT_BYTES):
            last_group_start = find_run_offsets(
                chunk["anchor"].to_numpy(), chunk["part"].to_numpy()
            )[-2]
            if last_group_start:
                yield pa.concat_batches([*buffered, chunk.slice(0, last_group_start)])
                buffered = []
            buffered.append(chunk.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _find_first_occurrence_runs(fragments: pa.RecordBatch, length: int) -> tuple:
    # Sort so that suffixes earlier in the corpus also have lower offsets in `data`.
    fragments = fragments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    content_ids = fragments["data"].dictionary_encode().indices.to_numpy()
    fragments = fragments.take(np.sort(np.unique(content_ids, return_index=True)[1]))
    data, offsets = to_byte_buffer(fragments["data"])
    fragment_starts = offsets[:-1]
    counts = fragments["count"].to_numpy()
    _, bucket_ids, bucket_sizes = np.unique(
        fragments["anchor"], return_inverse=True, return_counts=True
    )
    needs_sort = (bucket_sizes[bucket_ids] > 1) | fragments["periodic"].to_numpy(
        zero_copy_only=False
    )

    keep_mask = np.ones(len(data), bool)
    if needs_sort.any():
        suffixes = concat_ranges(fragment_starts[needs_sort], counts[needs_sort])
        groups = np.repeat(bucket_ids[needs_sort], counts[needs_sort])
        order, match_offsets = sort_suffixes(data, suffixes, groups, length)
        keep_mask[suffixes] = False
        keep_mask[np.minimum.reduceat(order, match_offsets[:-1])] = True

    runs = find_runs_in_ranges(keep_mask, fragment_starts, fragment_starts + counts)
    row, run_start, run_end = (column[keep_mask[runs[1]]] for column in runs)
    is_final = fragments["part"].to_numpy()[row] == 0
    content = _covered_bytes(
        data, run_start[~is_final], (run_end - run_start)[~is_final], length
    )
    content = content.take(pa.array(np.cumsum(~is_final) - 1, mask=is_final))
    start = fragments["start"].to_numpy()[row] + run_start - fragment_starts[row]
    return fragments["doc_id"].take(row), start, run_end - run_start, content


def _remove_duplicate_spans(chunk: pa.RecordBatch, length: int) -> tuple:
    texts = chunk["data"].to_pylist()
    sizes = [len(text) for text in texts]
    spans = [[] for _ in texts]
    boundaries = chunk["edges"].flatten().to_numpy()
    offsets = counts_to_offsets(chunk["edges"].value_lengths().fill_null(0).to_numpy())
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        if start < end:
            positions, counts = np.unique(boundaries[start:end], return_counts=True)
            transitions = positions[counts % 2 == 1]
            starts, ends = merge_spans(transitions[::2], transitions[1::2] + length - 1)
            spans[row] = list(zip(starts.tolist(), ends.tolist()))
            texts[row] = remove_spans(texts[row], starts, ends)
    return chunk["doc_id"], sizes, spans, texts
