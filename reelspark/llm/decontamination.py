"""Detect benchmark contamination in a corpus using greedy string tiling.

Documents and benchmark items are joined on shared word n-grams (seeds). Where the seeds could cover
enough of an item, the longest non-overlapping matches (tiles) are marked greedily using
running Karp-Rabin matching (Wise, "String Similarity via Greedy String Tiling and Running
Karp-Rabin Matching", 1993). Tiles may appear in any order, so an item is detected even if its
sentences are reordered. Case and punctuation are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from reelspark.llm.arrays import (
    concat_ranges,
    rolling_hash,
    find_run_offsets,
    sliding_min,
)
from reelspark.llm.corpus import map_chunks, share, store, sanitize_text
from reelspark.llm.shingles import WHITESPACE, Words, shingle_hashes, split_words
from reelspark.operators.joins import union_all

_SEPARATORS = WHITESPACE + string.punctuation.encode()
_FILTER_BITS = 22
_LEAKS_SCHEMA = (
    "doc_id long, item_id long, item_words int, covered_words int, "
    "tiles array<struct<item_start: int, text_start: int, length: int>>"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for reporting a benchmark item as leaked.

    Tiles of at least `shortest_tile` words must cover `coverage_percent` of the item and at least
    `fewest_words` words. This minimum prevents false positives where a common phrase makes up half
    of a short item. Items shorter than `fewest_words` must be fully covered.
    """

    shortest_tile: int = 4
    coverage_percent: int = 50
    fewest_words: int = 10

    def needed(self, item_words: np.ndarray) -> np.ndarray:
        coverage_threshold = -(-item_words * self.coverage_percent // 100)
        return np.maximum(coverage_threshold, np.minimum(item_words, self.fewest_words))


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


class _BenchmarkIndex:
    """Inverted index from seed hashes to word positions for one block of benchmark items."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        self.ids = items["item_id"].to_pylist()
        self.rule = rule
        words = _split_normalized_words(items["text"])
        self.words = words.hashes
        self.bounds = words.bounds
        self.needed = rule.needed(np.diff(self.bounds))
        seeds, seed_offsets = shingle_hashes(words, rule.shortest_tile)
        order = np.argsort(seeds)
        self.seeds = seeds[order]
        self.seed_places = concat_ranges(self.bounds[:-1], np.diff(seed_offsets))[order]
        self.may_be_seed = np.zeros(1 << _FILTER_BITS, bool)
        self.may_be_seed[seeds >> (64 - _FILTER_BITS)] = True

    def leaks(self, chunk: pa.RecordBatch) -> Iterator[tuple]:
        """Yield the `find_leaks` output rows for a chunk of documents."""
        words = _split_normalized_words(chunk["text"])
        seeds, seed_offsets = shingle_hashes(words, self.rule.shortest_tile)
        filter_hits = np.flatnonzero(
            self.may_be_seed[(seeds >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        rows = np.searchsorted(seed_offsets, filter_hits, "right") - 1
        for start, end in pairwise(find_run_offsets(rows)):
            row = rows[start]
            text = words.hashes[words.bounds[row] : words.bounds[row + 1]]
            for item_idx in self._candidates(np.unique(seeds[filter_hits[start:end]])):
                item = self.words[self.bounds[item_idx] : self.bounds[item_idx + 1]]
                tiles = greedy_tiles(item, text, self.rule.shortest_tile)
                if (covered := sum(tile.length for tile in tiles)) >= self.needed[
                    item_idx
                ]:
                    yield chunk["doc_id"][row].as_py(), self.ids[item_idx], len(
                        item
                    ), covered, tiles

    def _candidates(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of items with enough seed coverage, an upper bound on tile coverage."""
        first_matches = np.searchsorted(self.seeds, seeds)
        counts = np.searchsorted(self.seeds, seeds, "right") - first_matches
        if not counts.any():
            return counts[:0]
        positions = np.sort(self.seed_places[concat_ranges(first_matches, counts)])
        n_covered = np.minimum(
            np.diff(positions, append=len(self.words)), self.rule.shortest_tile
        )
        item_idx = np.searchsorted(self.bounds, positions, "right") - 1
        starts = find_run_offsets(item_idx)[:-1]
        return item_idx[starts][
            np.add.reduceat(n_covered, starts) >= self.needed[item_idx[starts]]
        ]


def greedy_tiles(item: np.ndarray, text: np.ndarray, min_length: int) -> list[Tile]:
    """Repeatedly tile the longest match of unmarked tokens until none reaches `min_length`.

    Ties are broken by earliest position in the item, then in the text. The search starts with a
    large window, which yields few matches, and halves it whenever nothing matches.
    """
    # Append a marked sentinel token. It is also at index -1, so it stops matches at both ends.
    item = np.pad(item, (0, 1))
    text = np.pad(text, (0, 1))
    item_unmarked = np.ones(len(item), bool)
    text_unmarked = np.ones(len(text), bool)
    item_unmarked[-1] = text_unmarked[-1] = False
    tiles, window = [], 4 * min_length
    while window >= min_length and item_unmarked.any():
        length, matches = _find_longest_matches(
            item, text, item_unmarked, text_unmarked, window
        )
        if not matches:
            window //= 2
        for start, positions in matches:
            if item_unmarked[start : start + length].all():
                pos = next(
                    (
                        pos
                        for pos in positions
                        if text_unmarked[pos : pos + length].all()
                    ),
                    None,
                )
                if pos is not None:
                    item_unmarked[start : start + length] = text_unmarked[
                        pos : pos + length
                    ] = False
                    tiles.append(Tile(start, int(pos), length))
    return tiles


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = 1 << 23,
) -> DataFrame:
    """Return a row for each benchmark item (`item_id`, `text`) that has leaked into a document.

    Output columns are `doc_id`, `item_id`, `item_words`, `covered_words` and `tiles` (in word
    offsets). The benchmark is split by size into blocks of about `block_bytes` and broadcast. Each
    block requires one scan of the corpus, which is never shuffled.

    Null or empty texts and items shorter than the minimum tile never match. Items are deduplicated.
    Every row of `docs` is searched regardless of its id, and other columns are ignored. Texts are
    never truncated. The result is empty if either input is empty.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    items = items.where("text != ''").distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    n_blocks = -(-total_bytes // block_bytes)

    def find_block_leaks(block_id: int) -> DataFrame:
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        )
        broadcast_index = share(
            docs.sparkSession, _BenchmarkIndex(block_items.toArrow(), rule)
        )

        def build_leak_columns(chunk: pa.RecordBatch) -> list:
            return list(zip(*broadcast_index.value.leaks(chunk))) or [()] * 5

        leaks = store(map_chunks(texts, "text", build_leak_columns, _LEAKS_SCHEMA))
        broadcast_index.unpersist()
        return leaks

    return union_all(map(find_block_leaks, range(n_blocks)))


def flag_contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Summarize contamination for each row of `docs`.

    Returns `doc_id`, `contaminated`, `n_items`, and the highest `coverage` with its `item_id`.
    Rows with the same id, including null, get the same result.
    """
    coverage = col("covered_words") / col("item_words")
    stats = leaks.groupBy(col("doc_id").alias("leaky_id")).agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max(coverage).alias("coverage"),
        F.min(struct(-coverage, "item_id")).item_id.alias("item_id"),
    )
    joined = docs.select("doc_id").join(
        stats, col("doc_id").eqNullSafe(stats.leaky_id), "left"
    )
    return joined.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
        "item_id",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, leaving all columns unchanged."""
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")


def _split_normalized_words(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return split_words(normalized, _SEPARATORS)


def _find_longest_matches(
    item: np.ndarray,
    text: np.ndarray,
    item_unmarked: np.ndarray,
    text_unmarked: np.ndarray,
    window: int,
) -> tuple[int, list[tuple[int, np.ndarray]]]:
    """Return the length and starts of the longest matches of at least `window` unmarked tokens.

    Each start in the item is paired with all its matching positions in the text. Match extension is
    vectorized over those positions, so repeated phrases in the text do not add loop iterations.
    """

    def tokens_match(start: int, positions: np.ndarray) -> np.ndarray:
        return (
            item_unmarked[start]
            & text_unmarked[positions]
            & (text[positions] == item[start])
        )

    item_hashes = rolling_hash(item, window)
    text_hashes = rolling_hash(text, window)
    starts = np.flatnonzero(sliding_min(item_unmarked, window))
    targets = item_hashes[starts]
    hits = np.flatnonzero(
        np.isin(text_hashes, targets) & sliding_min(text_unmarked, window)
    )
    hits = hits[np.argsort(text_hashes[hits], kind="stable")]
    lower, upper = (
        np.searchsorted(text_hashes[hits], targets, side) for side in ("left", "right")
    )

    max_length, matches = window, []
    for start, lo, hi in np.column_stack([starts, lower, upper])[
        lower < upper
    ].tolist():
        if start + max_length >= len(item):
            break
        positions, length = hits[lo:hi][~tokens_match(start - 1, hits[lo:hi] - 1)], 0
        while (can_extend := tokens_match(start + length, positions + length)).any():
            positions, length = positions[can_extend], length + 1
        if length > max_length:
            max_length, matches = length, []
        if length == max_length:
            matches.append((start, positions))
    return max_length, matches
