"""Near-duplicate passage removal across documents using compact windows.

For a given hash function, a node of the Cartesian tree over a text's shingles represents all
subsequences that contain the node and lie within its subtree: they have the same min-hash (Peng,
Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model Memorization
Evaluation", 2023). A text of n words has only about 2n/t such windows that fit a t-word passage.

Each window is matched only with the first document that has a window with the same min-hash, so
the number of matches is linear, not quadratic, in the number of copies. Where the matched windows
of enough hash functions overlap, that part of the earlier document is fetched, and passages are
verified against it by comparing shingle sets.

In a large corpus the first document with a min-hash is often a false positive that hides a true
duplicate. Three additional steps recover these duplicates:

1. If a passage's min-hashes first occur in different locations, the passage is also matched with
   the first passage that contains them together.
2. Retained segments (minimum-length passages) whose min-hashes all occur elsewhere are compared
   by content hash, so no segment remains intact in two documents.
3. Retained text in regions with shared min-hashes is compared with all earlier versions that could
   be similar. Candidates are bucketed by rare shingles (the `circle` column), versions that differ
   only in their unique shingles are deduplicated, and each bucket is compared block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import copy_context
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from reelspark.llm.arrays import (
    to_binary_column,
    counts_to_offsets,
    to_list_column,
    merge_spans,
    to_byte_buffer,
    random_odd_integers,
    concat_ranges,
    group_records_by_row,
    rolling_hash,
    find_run_offsets,
    find_runs_in_ranges,
    mix64,
    sliding_min,
    find_true_runs,
    remove_spans,
)
from reelspark.llm.corpus import (
    CHUNK_BYTES,
    map_chunks,
    hint_shuffle_hash,
    store,
    deduplicate_by_doc_id,
)
from reelspark.llm.passage_bounds import (
    select_anchors,
    find_candidate_segments,
    meets_containment_threshold,
)
from reelspark.llm.shingle_holders import map_with_shingle_stats
from reelspark.llm.shingles import shingle_hashes, split_words
from reelspark.llm.window_joins import SharedWindows
from reelspark.operators.joins import skew_safe_join
from reelspark.sources.scratch import scratch_scope

# Shingles per page when fetching earlier documents. Each shingle takes four bytes.
_PAGE_SIZE = 64
# Approximate number of shingles per section when assigning versions to buckets.
_SECTION_SIZE = 1024
# A shingle with at most this document frequency shares a bucket with its neighbours.
_LOW_DOC_FREQ_LIMIT = 512
# Number of closest versions in a block to check before the rest.
_NUM_CLOSEST_SOURCES = 8
_WINDOW_FIELDS = ("function", "start", "centre", "end", "overhang")
_WINDOW_DTYPE = np.dtype(
    [("min_hash", "u8"), *((name, "i4") for name in _WINDOW_FIELDS)]
)
_WINDOWS_SCHEMA = "doc_id long, size int, windows binary"
_CANDIDATES_SCHEMA = (
    "doc_id long, wanted array<struct<source_id: long, page: int>>, "
    "joint array<struct<min_hash: long, start: int, centre: int, end: int>>, "
    "familiar array<struct<start: int, end: int>>, regions array<struct<start: int, end: int>>"
)
_PASSAGES_FIELD = (
    "passages array<struct<start: int, end: int, source_id: long, similarity: double>>"
)
_VERIFIED_SCHEMA = (
    f"doc_id long, {_PASSAGES_FIELD}, standing array<struct<start: int, content: long>>"
)
# Each shingle hash has four bytes in `shingles`, enough for verification, and two more in `tails`.
# A collision on all six bytes merges the document frequencies but loses no candidate pair.
_REGION_FIELDS = "doc_id long, start int, shingles binary, standing binary"
_REGIONS_SCHEMA = f"{_REGION_FIELDS}, tails binary, size int"
_ANNOTATED_REGIONS_SCHEMA = f"{_REGION_FIELDS}, recurring array<struct<place: int, size: int, circle: long, holders: long>>"
_EXCERPTS_SCHEMA = "circle long, doc_id long, start int, shingles binary"
_RESULT_SCHEMA = (
    f"doc_id long, n_words long, n_removed long, {_PASSAGES_FIELD}, text binary"
)


class Passage(NamedTuple):
    """A word range [`start`, `end`) that duplicates a passage in document `source_id`."""

    start: int
    end: int
    source_id: int
    similarity: float


@dataclass(frozen=True)
class CompactWindows:
    """Detect duplicate passages of at least `min_words` at `threshold_percent` Jaccard or above.

    A passage is a candidate if `min_agreeing` of its `hashes` min-hashes have occurred before. The
    defaults cover every exact duplicate and 99.3% of minimum-length passages at the threshold.
    `block_versions` limits the work per task and does not affect which words are removed.
    """

    min_words: int = 50
    threshold_percent: int = 80
    shingle_words: int = 5
    hashes: int = 5
    min_agreeing: int = 2
    seed: int = 0
    block_versions: int = 512

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def slack(self) -> int:
        """How far insertions and deletions may shift a passage's ends relative to its centre."""
        return self.width // 2

    def windows(self, chunk: pa.RecordBatch) -> tuple:
        """Compute each document's windows: min-hash, hash function and shingle positions."""
        shingles, bounds = self._shingles(chunk)
        windows_by_hash = []
        for hash_idx, multiplier in enumerate(
            random_odd_integers(self.hashes, self.seed)
        ):
            row, *positions, overhang = cartesian_windows(
                shingles * multiplier, bounds, self.width
            )
            min_hash = shingles[positions[1]] + multiplier
            positions = [pos - bounds[row] for pos in positions]
            windows_by_hash.append(
                (row, min_hash, np.full(len(row), hash_idx), *positions, overhang)
            )
        rows, *fields = (np.concatenate(column) for column in zip(*windows_by_hash))
        windows = np.rec.fromarrays(fields, _WINDOW_DTYPE).take(
            np.argsort(rows, kind="stable")
        )
        sizes = np.bincount(rows, minlength=len(chunk))
        return (
            chunk["doc_id"],
            sizes,
            to_binary_column(windows, counts_to_offsets(sizes)),
        )

    def leads(self, sheet: pa.Table, stats: np.ndarray) -> tuple | None:
        """Derive pages to fetch, joint windows and candidate ranges from shared windows."""
        is_shared = stats["span"] != 0
        if not is_shared.any():
            return None
        doc_ids, windows, stats = (
            array[is_shared] for array in (*_unpack_windows(sheet), stats)
        )
        matches = pa.StructArray.from_arrays(
            [
                *(windows[name] for name in _WINDOW_FIELDS),
                stats["first_id"],
                stats["first_place"],
            ],
            [*_WINDOW_FIELDS, "source_id", "source_centre"],
        )
        bounds = find_run_offsets(doc_ids)
        chunk = pa.record_batch(
            {"doc_id": doc_ids[bounds[:-1]], "matches": to_list_column(matches, bounds)}
        )
        shared = SharedWindows(chunk["matches"], self.hashes, self.width)
        joint = shared.joint_windows(self.min_agreeing)
        regions = shared.regions(self.min_agreeing, self.slack)
        return (
            chunk["doc_id"],
            group_records_by_row(
                len(chunk), "source_id page", *self._wanted_pages(chunk)
            ),
            group_records_by_row(len(chunk), "min_hash start centre end", *joint),
            group_records_by_row(len(chunk), "start end", *shared.familiar_stretches()),
            group_records_by_row(len(chunk), "start end", *regions),
        )

    def cut_pages(self, chunk: pa.RecordBatch) -> tuple:
        """Extract the requested `pages` of each document as (source_id, page, shingles)."""
        shingles, bounds = self._shingles(chunk)
        pages = chunk["pages"].flatten().to_numpy()
        row = np.repeat(
            np.arange(len(chunk)), chunk["pages"].value_lengths().to_numpy()
        )
        starts = bounds[row] + _PAGE_SIZE * pages.astype(np.int64)
        sizes = np.clip(bounds[row + 1] - starts, 0, _PAGE_SIZE)
        content = shingles[concat_ranges(starts, sizes)].astype(np.uint32)
        return (
            chunk["doc_id"].take(row),
            pages,
            to_binary_column(content, counts_to_offsets(sizes)),
        )

    def verify(self, chunk: pa.RecordBatch) -> tuple:
        """Verify each document against its `pages`; return duplicates and retained segments."""
        shingles, bounds = self._shingles(chunk)
        source_ids, page_numbers, content = chunk["pages"].flatten().flatten()
        source_ids, (data, offsets) = source_ids.to_numpy(), to_byte_buffer(content)
        run_keys = page_numbers.to_numpy() - np.arange(len(page_numbers))
        page_bounds = counts_to_offsets(
            chunk["pages"].value_lengths().fill_null(0).to_numpy()
        )
        passages = [[] for _ in range(len(chunk))]
        removed = np.zeros(len(shingles), bool)
        for row in np.flatnonzero(np.diff(page_bounds)):
            query = _IndexedText(
                shingles[bounds[row] : bounds[row + 1]].astype(np.uint32)
            )
            fetched = slice(*page_bounds[row : row + 2])
            run_offsets = fetched.start + find_run_offsets(
                source_ids[fetched], run_keys[fetched]
            )
            for first, end in pairwise(run_offsets):
                source = data[offsets[first] : offsets[end]].view(np.uint32)
                passages[row] += self._similar_chains(query, source, source_ids[first])
            passages[row] = _drop_nested_passages(passages[row])
            for start, end, *_ in passages[row]:
                removed[
                    bounds[row] + start : bounds[row] + end - self.min_words + 1
                ] = True

        starts, ends = (
            field.to_numpy() for field in chunk["familiar"].flatten().flatten()
        )
        rows = np.repeat(
            np.arange(len(chunk)), chunk["familiar"].value_lengths().to_numpy()
        )
        rows = np.repeat(rows, ends - starts)
        starts = concat_ranges(starts, ends - starts)
        is_retained = ~removed[bounds[rows] + starts]
        rows = rows[is_retained]
        starts = starts[is_retained]
        content_hashes = rolling_hash(shingles, self.width)[bounds[rows] + starts].view(
            np.int64
        )
        retained = group_records_by_row(
            len(chunk), "start content", rows, starts, content_hashes
        )
        return chunk["doc_id"], passages, retained

    def cut_regions(self, chunk: pa.RecordBatch) -> tuple:
        """Explode `regions` into rows, each with its shingles and a mask of retained words."""
        shingles, bounds = self._shingles(chunk)
        overlap = self.shingle_words - 1
        word_bounds = bounds + overlap * np.arange(len(bounds))
        retained = np.ones(word_bounds[-1], bool)
        for offset, passages in zip(word_bounds, self._found_passages(chunk)):
            for start, end, *_ in passages:
                retained[offset + start : offset + end] = False
        starts, ends = (
            field.to_numpy() for field in chunk["regions"].flatten().flatten()
        )
        row = np.repeat(
            np.arange(len(chunk)), chunk["regions"].value_lengths().to_numpy()
        )
        sizes = np.minimum(ends, np.diff(bounds)[row]) - starts
        flags = retained[concat_ranges(word_bounds[row] + starts, sizes + overlap)]
        shingles = shingles[concat_ranges(bounds[row] + starts, sizes)]
        return (
            chunk["doc_id"].take(row),
            starts,
            to_binary_column(
                (shingles >> 32).astype(np.uint32), counts_to_offsets(sizes)
            ),
            to_binary_column(flags.view(np.uint8), counts_to_offsets(sizes + overlap)),
            to_binary_column(shingles.astype(np.uint16), counts_to_offsets(sizes)),
            sizes,
        )

    def mark_recurring(self, sheet: pa.Table, stats: np.ndarray) -> list:
        """Annotate regions with `recurring` shingle runs; drop those with too few for a passage.

        Each run has a bucket and a document frequency, which is 0 if no earlier document has it.
        """
        first_ids, doc_freqs = stats["first_id"], stats["holders"]
        # Shingles with the same first and last document share a bucket, as do rare shingles from
        # one section of their first document. Otherwise each member of a near-duplicate cluster
        # would be sent to a bucket for every edit in the cluster. This loses no candidate pair.
        sections = stats["first_place"] // _SECTION_SIZE
        last_ids = first_ids + stats["span"]
        subkeys = np.where(doc_freqs <= _LOW_DOC_FREQ_LIMIT, sections, ~last_ids)
        sizes = sheet["size"].to_numpy()
        rows = np.repeat(np.arange(len(sheet)), sizes)
        runs = find_run_offsets(rows, first_ids, doc_freqs, subkeys)
        is_recurring = doc_freqs[runs[:-1]] > 1
        positions = runs[:-1][is_recurring]
        lengths = np.diff(runs)[is_recurring]
        rows, first_ids, doc_freqs, subkeys = (
            array[positions] for array in (rows, first_ids, doc_freqs, subkeys)
        )
        buckets = mix64(mix64(first_ids.view(np.uint64)) + subkeys.view(np.uint64))
        doc_freqs *= first_ids < sheet["doc_id"].to_numpy()[rows]
        fields = (
            positions - counts_to_offsets(sizes)[rows],
            lengths,
            buckets.view(np.int64),
            doc_freqs,
        )
        recurring = group_records_by_row(
            len(sheet), "place size circle holders", rows, *fields
        )
        regions = sheet.select(["doc_id", "start", "shingles", "standing"])
        min_recurring = self.threshold_percent * self.width // 100
        is_candidate = np.bincount(rows, lengths, len(sheet)) >= min_recurring
        return (
            regions.append_column("recurring", recurring).filter(is_candidate).columns
        )

    def cut_probes(self, chunk: pa.RecordBatch) -> tuple:
        """Extract probe excerpts around the anchors of retained segments that may be duplicates."""
        probes = []
        criteria = (self.width, self.threshold_percent)
        for region in _iter_regions(chunk):
            below_threshold = (
                100 * np.count_nonzero(region.holders)
                < self.threshold_percent * self.width
            )
            if below_threshold or not region.standing.any():
                continue
            is_candidate = self._unsettled(region.standing)
            is_candidate &= meets_containment_threshold(region.holders > 0, *criteria)
            if is_candidate.any():
                anchors = select_anchors(
                    region.shingles,
                    region.holders,
                    np.flatnonzero(is_candidate),
                    *criteria,
                )
                for bucket, low, high in self._around(
                    region, anchors, region.holders > 0, _PAGE_SIZE
                ):
                    retained = region.standing[low : high + self.shingle_words - 1]
                    probes.append(
                        (bucket, *region.excerpt(low, high), retained.tobytes())
                    )
        return _rows_to_columns(probes, 5)

    def cut_versions(self, chunk: pa.RecordBatch) -> tuple:
        """Extract excerpts for the `wanted` buckets, each with a hash of its recurring shingles."""
        versions = []
        for region, requested in zip(_iter_regions(chunk), chunk["wanted"]):
            is_requested = region.recurs & np.isin(
                region.circles, requested.values.to_numpy()
            )
            shared = (region.shingles * region.recurs).astype(np.uint64) << 32
            positions = np.flatnonzero(is_requested)
            for bucket, *full_span in self._around(
                region, positions, region.recurs, _SECTION_SIZE
            ):
                for low, high in (
                    full_span,
                    *self._repeat_free_parts(region.shingles, *full_span),
                ):
                    positional_hashes = mix64(
                        shared[low:high] + np.arange(high - low, dtype=np.uint64)
                    )
                    versions.append(
                        (
                            bucket,
                            *region.excerpt(low, high),
                            positional_hashes.view(np.int64).sum(),
                        )
                    )
        return _rows_to_columns(versions, 5)

    def compare_blocks(self, chunk: pa.RecordBatch) -> tuple:
        """Return, by document, the probe passages that duplicate a version in the same block."""
        matches = []
        for block in chunk["excerpts"].to_pylist():
            versions = [excerpt for excerpt in block if excerpt["standing"] is None]
            source_ids = np.array([version["doc_id"] for version in versions], np.int64)
            sources = [
                np.frombuffer(version["shingles"], np.uint32) for version in versions
            ]
            if not sources:
                continue
            index = _IndexedSources(sources)
            for probe in block:
                if probe["standing"] is not None and source_ids[0] < probe["doc_id"]:
                    passages = list(self._repeats_among(probe, index, source_ids))
                    matches += [(probe["doc_id"], passages)] if passages else []
        return _rows_to_columns(matches, 2)

    def remove_passages(self, chunk: pa.RecordBatch) -> tuple:
        """Remove each document's `passages` and `copied` segments and return the result columns."""
        words = split_words(chunk["text"])
        texts = chunk["text"].cast(pa.binary()).to_pylist()
        n_removed = np.zeros(len(chunk), np.int64)
        passages = [[] for _ in texts]
        for row, doc_passages in enumerate(self._found_passages(chunk)):
            if doc_passages:
                passages[row] = _drop_nested_passages(doc_passages)
                starts, ends = merge_spans(
                    *np.array([passage[:2] for passage in passages[row]]).T
                )
                n_removed[row], offset = (ends - starts).sum(), words.bounds[row]
                byte_spans = (
                    words.starts[offset + starts],
                    words.ends[offset + ends - 1],
                )
                texts[row] = remove_spans(texts[row], *byte_spans)
        return chunk["doc_id"], np.diff(words.bounds), n_removed, passages, texts

    def _shingles(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return shingle_hashes(
            split_words(pc.ascii_lower(chunk["text"])), self.shingle_words
        )

    def _found_passages(self, chunk: pa.RecordBatch) -> Iterator[list[Passage]]:
        """Yield each document's `passages` plus those built from its `copied` segments."""
        for verified, copied in zip(chunk["passages"].to_pylist(), chunk["copied"]):
            passages = [Passage(**passage) for passage in verified or ()]
            if copied.is_valid:
                passages += self._copied_passages(
                    *(field.to_numpy() for field in copied.values.flatten())
                )
            yield passages

    def _unsettled(self, retained: np.ndarray) -> np.ndarray:
        """Return a mask of the segments with at least one retained word."""
        return ~sliding_min(~retained, self.min_words)

    def _around(
        self, region: _Region, positions: np.ndarray, is_shared: np.ndarray, step: int
    ) -> Iterator[tuple]:
        """Yield the ranges around `positions` as one (bucket, low, high) per bucket and `step`."""
        lows, highs = find_true_runs(
            meets_containment_threshold(is_shared, self.width, self.threshold_percent)
        )
        lows, highs = merge_spans(lows, highs + self.width - 1)
        span = np.searchsorted(highs, positions, "right")
        in_span = span < np.searchsorted(lows, positions, "right")
        order = np.argsort(region.circles[positions[in_span]], kind="stable")
        positions = positions[in_span][order]
        span = span[in_span][order]
        for first, end in pairwise(
            find_run_offsets(region.circles[positions], span, positions // step)
        ):
            low = max(positions[first] - 2 * self.width, lows[span[first]])
            high = min(positions[end - 1] + 2 * self.width, highs[span[first]])
            yield region.circles[positions[first]], low, high

    def _repeat_free_parts(
        self, shingles: np.ndarray, low: int, high: int
    ) -> list[tuple]:
        """Split a source at repeated shingles so its first version does not mask later ones."""
        order = low + np.argsort(shingles[low:high], kind="stable")
        repeats = np.flatnonzero(np.diff(shingles[order]) == 0)
        splits = [low]
        for pos, prev_pos in sorted(
            zip(order[repeats + 1].tolist(), order[repeats].tolist())
        ):
            if prev_pos >= splits[-1]:
                splits.append(pos)
        min_length = self.threshold_percent * self.width / 100
        return [
            part
            for part in pairwise([*splits, high])
            if min_length <= part[1] - part[0] < high - low
        ]

    def _repeats_among(
        self, probe: dict, index: _IndexedSources, source_ids: np.ndarray
    ) -> Iterator[Passage]:
        """Verify a probe against earlier sources that could remove more words, closest first."""
        query = _IndexedText(np.frombuffer(probe["shingles"], np.uint32))
        retained = np.frombuffer(probe["standing"], bool).copy()
        positions = index.first_places(
            query.shingles, np.searchsorted(source_ids, probe["doc_id"])
        )
        match_counts = (positions >= 0).sum(axis=1)
        candidates = np.argsort(-match_counts, kind="stable")
        candidates = candidates[
            100 * match_counts[candidates] >= self.threshold_percent * self.width
        ]
        criteria = self.width, self.threshold_percent
        # The closest sources usually cover every removable word, so the rest can be skipped.
        for batch in filter(len, np.split(candidates, [_NUM_CLOSEST_SOURCES])):
            is_shared = (positions[batch] >= 0).any(axis=0)
            if not (
                meets_containment_threshold(is_shared, *criteria)
                & self._unsettled(retained)
            ).any():
                continue
            segments = find_candidate_segments(positions[batch], *criteria)
            while (
                can_remove := (segments & self._unsettled(retained)).any(axis=1)
            ).any():
                source_idx = batch[can_remove][0]
                batch = batch[can_remove][1:]
                segments = segments[can_remove][1:]
                chains = self._similar_chains(
                    query, index.sources[source_idx], source_ids[source_idx]
                )
                for start, end, *rest in chains:
                    if retained[start:end].any():
                        retained[start:end] = False
                        yield Passage(
                            probe["start"] + start, probe["start"] + end, *rest
                        )

    def _copied_passages(
        self, starts: np.ndarray, source_ids: np.ndarray
    ) -> Iterator[Passage]:
        """Yield one passage per run of consecutive segments with the same source document."""
        for first, end in pairwise(
            find_run_offsets(starts - np.arange(len(starts)), source_ids)
        ):
            yield Passage(
                starts[first], starts[end - 1] + self.min_words, source_ids[first], 1.0
            )

    def _wanted_pages(self, chunk: pa.RecordBatch) -> list[np.ndarray]:
        """Return the (row, source_id, page) needed to verify matches with earlier documents."""
        matches = chunk["matches"].flatten()
        rows = np.repeat(
            np.arange(len(chunk)), chunk["matches"].value_lengths().to_numpy()
        )
        is_earlier = (
            matches.field("source_id").to_numpy() < chunk["doc_id"].to_numpy()[rows]
        )
        names = ("function", "start", "centre", "end", "source_id", "source_centre")
        rows = rows[is_earlier]
        fields = [matches.field(name).to_numpy()[is_earlier] for name in names]
        requests = [(rows[:0],) * 3]
        for first, end in pairwise(find_run_offsets(rows)):
            sources, pages = self._join_intervals(
                *(field[first:end] for field in fields)
            )
            requests.append((np.full(len(pages), rows[first]), sources, pages))
        return [np.concatenate(column) for column in zip(*requests)]

    def _join_intervals(
        self,
        hash_idx: np.ndarray,
        start: np.ndarray,
        centre: np.ndarray,
        end: np.ndarray,
        source_id: np.ndarray,
        source_centre: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sources and pages for regions where windows of enough hash functions overlap."""
        deltas = np.zeros((self.hashes, end.max() + 1), np.int32)
        np.add.at(deltas, (hash_idx, start), 1)
        np.add.at(deltas, (hash_idx, end - self.width + 1), -1)
        run_starts, run_ends = find_true_runs(
            (deltas.cumsum(axis=1) > 0).sum(axis=0) >= self.min_agreeing
        )
        region_ends = run_ends + self.width - 1
        first_region = np.searchsorted(region_ends, centre, "right")
        last_region = np.searchsorted(run_starts, centre, "right") - 1
        in_region = first_region <= last_region
        shift = (source_centre - centre)[in_region]
        low = (
            np.maximum(start[in_region], run_starts[first_region[in_region]])
            + shift
            - self.slack
        )
        high = (
            np.minimum(end[in_region], region_ends[last_region[in_region]])
            + shift
            + self.slack
        )
        # Number pages globally, with a gap between sources, to merge all ranges in one pass.
        sources, source_idx = np.unique(source_id[in_region], return_inverse=True)
        stride = high.max(initial=0) // _PAGE_SIZE + 2
        page_starts, page_ends = merge_spans(
            source_idx * stride + np.maximum(low, 0) // _PAGE_SIZE,
            source_idx * stride + high // _PAGE_SIZE + 1,
        )
        source_idx, pages = np.divmod(
            concat_ranges(page_starts, page_ends - page_starts), stride
        )
        return sources[source_idx], pages

    def _similar_chains(
        self, query: _IndexedText, source: np.ndarray, source_id: int
    ) -> Iterator[Passage]:
        """Yield, left to right, the longest chains of matching runs that meet the threshold."""
        positions, source_positions = query.occurrences(source)
        if 100 * len(positions) < self.threshold_percent * self.width:
            return
        runs = find_run_offsets(positions - np.arange(len(positions)))
        starts = positions[runs[:-1]]
        ends = positions[runs[1:] - 1] + 1
        # A shingle repeated in the source maps to its first occurrence, so use the largest offset.
        source_starts = starts + np.maximum.reduceat(
            source_positions - positions, runs[:-1]
        )
        source_ends = np.maximum.reduceat(source_positions, runs[:-1]) + 1
        first = 0
        while first < len(starts):
            lengths = ends[first:] - starts[first]
            match_counts = runs[first + 1 :] - runs[first]
            source_only = np.maximum(
                source_ends[first:] - source_starts[first] - match_counts, 0
            )
            is_candidate = 100 * match_counts >= self.threshold_percent * (
                lengths + source_only
            )
            candidates = first + np.flatnonzero(is_candidate & (lengths >= self.width))
            while len(candidates):
                last = candidates[-1]
                query_set = set(query.shingles[starts[first] : ends[last]].tolist())
                source_end = source_ends[first : last + 1].max()
                source_set = set(source[source_starts[first] : source_end].tolist())
                intersection = len(query_set & source_set)
                union = len(query_set) + len(source_set) - intersection
                if 100 * intersection >= self.threshold_percent * union:
                    end = ends[last] + self.shingle_words - 1
                    yield Passage(starts[first], end, source_id, intersection / union)
                    first = last
                    break
                candidates = candidates[: len(candidates) // 2]
            first += 1


class _IndexedText:
    """Sorted index of one text's shingles, reused for lookups against many sources."""

    def __init__(self, shingles: np.ndarray):
        self.shingles = shingles
        self._order = np.argsort(shingles)
        self._sorted = shingles[self._order]

    def occurrences(self, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted positions of shared shingles and their first positions in `source`."""
        distinct, source_positions = np.unique(source, return_index=True)
        starts = np.searchsorted(self._sorted, distinct)
        counts = np.searchsorted(self._sorted, distinct, "right") - starts
        positions = self._order[concat_ranges(starts, counts)]
        order = np.argsort(positions)
        return positions[order], np.repeat(source_positions, counts)[order]


class _IndexedSources:
    """Sorted index of many sources' shingles, reused for lookups from many texts."""

    def __init__(self, sources: list[np.ndarray]):
        self.sources = sources
        sizes = np.array([len(source) for source in sources])
        shingles = np.concatenate(sources)
        source_idx = np.repeat(np.arange(len(sources)), sizes)
        order = np.argsort(shingles, kind="stable")
        order = order[find_run_offsets(shingles[order], source_idx[order])[:-1]]
        self._numbers = source_idx[order]
        self._places = order - counts_to_offsets(sizes)[source_idx[order]]
        self._keys = shingles[order].astype(np.int64) * len(sources) + self._numbers

    def first_places(self, shingles: np.ndarray, num_sources: int) -> np.ndarray:
        """Return each shingle's first position, or -1, in the first `num_sources` sources."""
        keys = shingles.astype(np.int64) * len(self.sources)
        starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys + num_sources) - starts
        hits = concat_ranges(starts, counts)
        positions = np.full((num_sources, len(keys)), -1)
        positions[self._numbers[hits], np.repeat(np.arange(len(keys)), counts)] = (
            self._places[hits]
        )
        return positions


class _Region(NamedTuple):
    """A document slice beginning at shingle `start`. `standing` is the mask of retained words.

    Per shingle, `recurs` flags whether another document contains it, `circles` holds its bucket,
    and `holders` holds its document frequency (0 if no earlier document contains it).
    """

    doc_id: int
    start: int
    shingles: np.ndarray
    standing: np.ndarray
    recurs: np.ndarray
    circles: np.ndarray
    holders: np.ndarray

    def excerpt(self, low: int, high: int) -> tuple[int, int, bytes]:
        return self.doc_id, self.start + low, self.shingles[low:high].tobytes()


def cartesian_windows(
    values: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Find the nodes of each sequence's Cartesian tree whose subtree has at least `width` values.

    Returns (sequence, start, centre, end, overhang). These nodes are exactly the minima of the
    sliding windows of that width, and a subtree ends at the nearest smaller value on each side.
    A repeated minimum is a single node whose sliding windows start up to `overhang` after it.
    """
    minima = sliding_min(values, width)
    row, first, end = find_runs_in_ranges(minima, bounds[:-1], bounds[1:] - width + 1)
    if not len(row):
        return row, row, row, row, row
    centre = first + sliding_window_view(values, width)[first].argmin(axis=1)
    left = _nearest_lower(minima[first], -1, np.searchsorted(row, row) - 1)
    right = _nearest_lower(minima[first], 1, np.searchsorted(row, row, "right"))
    overhang = np.maximum(end - 1 - centre, 0)
    return row, first[left + 1], centre, end[right - 1] + width - 1, overhang


def dedup_passages(
    docs: DataFrame, method: CompactWindows = CompactWindows()
) -> DataFrame:
    """Remove duplicate passages, returning `doc_id`, `n_words`, `n_removed`, `passages` and `text`.

    A passage is kept in the document with the lowest ID; repeats within a document are also kept.
    Words are compared after ASCII lowercasing. Null text is treated as empty. Rows that share an ID
    count as one document (see `deduplicate_by_doc_id`); rows with a null ID are not matched and
    keep their text. Other columns are ignored, texts are never truncated, and empty input produces
    empty output.
    """
    texts = deduplicate_by_doc_id(docs)
    texts_with_id = texts.where("doc_id IS NOT NULL")
    windows = map_chunks(texts_with_id, "text", method.windows, _WINDOWS_SCHEMA)
    candidates = _materialize_with_shingle_stats(
        windows, _unpack_min_hashes, method.leads, _CANDIDATES_SCHEMA
    )

    pages = _fetch_pages(
        texts_with_id, store(_pages_to_fetch(candidates, method)), method
    )
    candidate_segments = candidates.select("doc_id", "familiar")
    candidate_docs = texts_with_id.join(
        hint_shuffle_hash(candidate_segments), "doc_id"
    ).join(pages, "doc_id", "left")
    verified = store(
        map_chunks(candidate_docs, "text", method.verify, _VERIFIED_SCHEMA)
    )

    retained_segments = verified.select("doc_id", inline("standing"))
    exact_matches = store(
        _with_first_occurrence(retained_segments, "content", "start")
        .where("source_id < doc_id")
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "source_id"))).alias("copied"))
    )
    matches = verified.select("doc_id", "passages").join(
        exact_matches, "doc_id", "left"
    )

    shared_regions = (
        candidates.select("doc_id", "regions")
        .where("size(regions) > 0")
        .join(matches, "doc_id")
    )
    region_docs = texts_with_id.join(hint_shuffle_hash(shared_regions), "doc_id")
    regions = map_chunks(region_docs, "text", method.cut_regions, _REGIONS_SCHEMA)
    regions = _materialize_with_shingle_stats(
        regions,
        _unpack_region_shingles,
        method.mark_recurring,
        _ANNOTATED_REGIONS_SCHEMA,
    )
    version_matches = store(_passages_of_other_versions(regions, method))
    all_passages = flatten(array_compact(F.array("passages", "further")))
    matches = (
        matches.join(version_matches, "doc_id", "left")
        .withColumn("passages", all_passages)
        .drop("further")
    )
    annotated = texts.join(hint_shuffle_hash(matches), "doc_id", "left")
    deduplicated = map_chunks(annotated, "text", method.remove_passages, _RESULT_SCHEMA)
    return deduplicated.withColumn("text", col("text").cast("string"))


def _with_first_occurrence(df: DataFrame, key: str, position_col: str) -> DataFrame:
    """Keep rows whose `key` is in multiple documents, replacing it with its first occurrence."""
    first_occurrences = (
        df.groupBy(key)
        .agg(
            F.min(struct("doc_id", position_col)).alias("source"),
            F.max("doc_id").alias("last_id"),
        )
        .where("source.doc_id < last_id")
        .selectExpr(
            key,
            "source.doc_id AS source_id",
            f"source.{position_col} AS source_{position_col}",
        )
    )
    return skew_safe_join(df, first_occurrences, key).drop(key)


def _pages_to_fetch(candidates: DataFrame, method: CompactWindows) -> DataFrame:
    """Return the distinct (`doc_id`, `source_id`, `page`) referenced by single or joint windows."""
    joint = _with_first_occurrence(
        candidates.select("doc_id", inline("joint")), "min_hash", "centre"
    )
    shift = col("source_centre") - col("centre")
    low = greatest(col("start") + shift - method.slack, lit(0))
    high = col("end") + shift + method.slack
    page = explode(
        sequence((low / _PAGE_SIZE).cast("int"), (high / _PAGE_SIZE).cast("int"))
    )
    joint_pages = joint.where("source_id < doc_id").select(
        "doc_id", "source_id", page.alias("page")
    )
    return (
        candidates.select("doc_id", inline("wanted"))
        .unionByName(joint_pages)
        .distinct()
    )


def _fetch_pages(
    texts: DataFrame, requests: DataFrame, method: CompactWindows
) -> DataFrame:
    """Fetch each document's requested `pages` and their shingles, sorted by source and page."""
    by_source = requests.groupBy(col("source_id").alias("doc_id"))
    sources = texts.join(by_source.agg(collect_set("page").alias("pages")), "doc_id")
    schema = "source_id long, page int, shingles binary"
    pages = store(map_chunks(sources, "text", method.cut_pages, schema))
    page = struct("source_id", "page", "shingles")
    return (
        skew_safe_join(requests, pages, ["source_id", "page"])
        .groupBy("doc_id")
        .agg(sort_array(collect_list(page)).alias("pages"))
    )


def _materialize_with_shingle_stats(
    df: DataFrame, unpack_fn: Callable, map_fn: Callable, schema: str
) -> DataFrame:
    """Materialize the result of `map_with_shingle_stats`. `df` must have a `size` column."""
    outer_context = copy_context()
    with scratch_scope():
        result = map_with_shingle_stats(
            store(df), col("size"), unpack_fn, map_fn, schema
        )
        # Store the result in the outer context so that only it outlives the scratch scope.
        return outer_context.run(store, result)


def _unpack_windows(sheet: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the document ID of each window in the table, and the decoded windows."""
    doc_ids = np.repeat(sheet["doc_id"].to_numpy(), sheet["size"].to_numpy())
    return doc_ids, to_byte_buffer(sheet["windows"])[0].view(_WINDOW_DTYPE)


def _unpack_min_hashes(sheet: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the min-hash, document ID and centre of each window in the table."""
    doc_ids, windows = _unpack_windows(sheet)
    return windows["min_hash"], doc_ids, windows["centre"]


def _unpack_region_shingles(sheet: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the six-byte hash, document ID and position of each shingle in a table of regions."""
    high_bits = to_byte_buffer(sheet["shingles"])[0].view(np.uint32).astype(np.uint64)
    low_bits = to_byte_buffer(sheet["tails"])[0].view(np.uint16)
    doc_ids, starts, sizes = (
        sheet[name].to_numpy() for name in ("doc_id", "start", "size")
    )
    return (
        high_bits << 32 | low_bits,
        np.repeat(doc_ids, sizes),
        concat_ranges(starts, sizes),
    )


def _passages_of_other_versions(
    regions: DataFrame, method: CompactWindows
) -> DataFrame:
    """Return each document's passages that match earlier versions in its buckets, as `further`."""
    chunk_size = CHUNK_BYTES // 2
    schema = f"{_EXCERPTS_SCHEMA}, standing binary"
    probes = store(
        map_chunks(regions, "shingles", method.cut_probes, schema, chunk_size)
    )
    probed_buckets = probes.groupBy("circle").agg(F.max("doc_id").alias("last_id"))
    bucket = explode(array_distinct("recurring.circle")).alias("circle")
    requests = (
        skew_safe_join(
            regions.select("doc_id", "start", bucket),
            hint_shuffle_hash(probed_buckets),
            "circle",
        )
        .where("doc_id < last_id")
        .groupBy("doc_id", "start")
        .agg(collect_list("circle").alias("wanted"))
    )
    sources = regions.join(hint_shuffle_hash(requests), ["doc_id", "start"])
    versions = store(
        map_chunks(
            sources,
            "shingles",
            method.cut_versions,
            f"{_EXCERPTS_SCHEMA}, version long",
            chunk_size,
        )
        .groupBy("circle", "version")
        .agg(F.min(struct("doc_id", "start", "shingles")).alias("first"))
        .select("circle", "first.*")
    )
    blocks = _block_pairs(probes, versions, method.block_versions)
    schema = f"doc_id long, {_PASSAGES_FIELD}"
    matches = map_chunks(
        blocks, "excerpts", method.compare_blocks, schema, method.block_versions
    )
    by_doc = matches.select("doc_id", explode("passages").alias("passage")).groupBy(
        "doc_id"
    )
    return by_doc.agg(sort_array(collect_set("passage")).alias("further"))


def _block_pairs(probes: DataFrame, versions: DataFrame, size: int) -> DataFrame:
    """Collect `excerpts`, sorted by document, for each probe and version block pair in a bucket."""

    def count_blocks(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("circle").agg(ceil(count("*") / size).alias(count_col))

    block_counts = count_blocks(probes, "probe_block").join(
        count_blocks(versions, "version_block"), "circle"
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            skew_safe_join(df, hint_shuffle_hash(block_counts), "circle")
            .withColumn(salt_col, pmod(xxhash64("doc_id", "start"), col(salt_col)))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
        )

    excerpt = struct("doc_id", "start", "shingles", "standing")
    return (
        salt_and_replicate(probes, "probe_block", "version_block")
        .unionByName(
            salt_and_replicate(versions, "version_block", "probe_block"),
            allowMissingColumns=True,
        )
        .groupBy("circle", "probe_block", "version_block")
        .agg(sort_array(collect_list(excerpt)).alias("excerpts"))
    )


def _iter_regions(chunk: pa.RecordBatch) -> Iterator[_Region]:
    """Yield a `_Region` per row, expanding the `recurring` runs into per-shingle arrays."""
    data, offsets = to_byte_buffer(chunk["shingles"])
    shingles = data.view(np.uint32)
    bounds = offsets // 4
    run_starts, lengths, *values = (
        field.to_numpy() for field in chunk["recurring"].flatten().flatten()
    )
    run_starts = run_starts + np.repeat(
        bounds[:-1], chunk["recurring"].value_lengths().to_numpy()
    )
    positions = concat_ranges(run_starts, lengths)
    is_recurring = np.zeros(len(shingles), bool)
    expanded = np.zeros((2, len(shingles)), np.int64)
    is_recurring[positions], expanded[:, positions] = True, np.repeat(
        values, lengths, axis=1
    )
    rows = zip(*(chunk[name].to_pylist() for name in ("doc_id", "start", "standing")))
    for (doc_id, start, retained), (low, high) in zip(rows, pairwise(bounds)):
        span = slice(low, high)
        retained = np.frombuffer(retained, bool)
        yield _Region(
            doc_id,
            start,
            shingles[span],
            retained,
            is_recurring[span],
            *expanded[:, span],
        )


def _rows_to_columns(rows: list[tuple], num_columns: int) -> tuple:
    return tuple([row[column] for row in rows] for column in range(num_columns))


def _drop_nested_passages(passages: list[Passage]) -> list[Passage]:
    """Drop passages contained in another and sort by start. Ties keep the lowest `source_id`."""
    outermost = []
    for passage in sorted(passages, key=lambda p: (p.start, -p.end, p.source_id)):
        if not outermost or passage.end > outermost[-1].end:
            outermost.append(passage)
    return outermost


def _nearest_lower(values: np.ndarray, step: int, limits: np.ndarray) -> np.ndarray:
    """For each value, return the index of the next smaller in direction `step`, or its limit."""
    nearest = np.arange(len(values)) + step
    active = np.arange(len(values))
    while len(active):
        active = active[nearest[active] != limits[active]]
        active = active[values[nearest[active]] >= values[active]]
        nearest[active] = nearest[nearest[active]]
    return nearest
