"""Weighted source mixing with a low-discrepancy schedule.

Each source's documents are shuffled, concatenated, repeated as needed to reach its target, and
split into blocks with a fixed word count. Slot i is assigned to the source whose share of the unit
interval contains the i-th multiple of the golden ratio (mod 1), and a source's k-th slot gets its
k-th block. Every contiguous range of the schedule, not just the whole, therefore approximates the
target weights.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from reelspark.llm.arrays import GOLDEN_RATIO_64
from reelspark.llm.corpus import WORD, hint_shuffle_hash, store
from reelspark.session import create_literal_df, get_shuffle_partitions

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Weights are configured per source, so the source list is collected to the driver. Cap its size.
MAX_SOURCES = 1_000_000


@dataclass(frozen=True)
class Mix:
    """A sampling plan for mixing sources.

    `schedule` has one row per document segment, sequenced by `slot` and `place_in_slot`. A segment
    is `n_words` words of `doc_id` starting at `first_word`, in the given `epoch` of its `source`.
    """

    schedule: DataFrame
    _taken: DataFrame
    _docs: DataFrame
    _seed: int

    def report(self) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, `target` and words `taken` per input row."""
        exploded = self._taken.withColumn(
            "row", explode(sequence(lit(0), col("rows") - 1))
        )
        words_per_row = expr("(taken + row) DIV rows").alias("taken")
        return exploded.select(
            "doc_id", "source", "size", "source_size", "target", words_per_row
        )

    def documents(self) -> DataFrame:
        """Return whole input rows, each repeated by its sample count rounded to the nearest integer."""
        n_copies = expr("(2 * taken + words) DIV (2 * words)").alias("times")
        copy_counts = self._taken.where("words > 0").select(
            "shuffle_key", "doc_id", n_copies
        )
        keyed = self._docs.select(
            _shuffle_key(self._seed).alias("key"), struct("*").alias("row")
        )
        join_condition = (
            keyed.key == copy_counts.shuffle_key
        ) & keyed.row.doc_id.eqNullSafe(copy_counts.doc_id)
        sampled = keyed.join(
            hint_shuffle_hash(copy_counts.where("times > 0")), join_condition
        )
        return sampled.select("row", explode(sequence(lit(1), "times"))).select("row.*")


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate `total` by weight, redistributing any excess over `max_epochs` times a source's size."""
    if not all(weight >= 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        fair_share = remaining * active_weights[source] / remaining_weight
        targets[source] = min(fair_share, Fraction(max_epochs) * sizes[source])
        remaining = remaining - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size_ratio: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Plan a mix, weighted by `source`, with `size_ratio` times the word count of `docs`.

    `weights` is either a mapping, where missing sources have zero weight, or a function that builds
    one from all sources sorted by code point, nulls last. Each source meets its target to the
    nearest word, so its last block and document may be truncated. The result is deterministic for a
    given seed, regardless of input partitioning.

    Null is treated as a regular source. Null or empty text has size 0 and is never sampled. Rows
    with the same `doc_id`, `source` and `text` are concatenated and share their sampled word count.
    Other columns are ignored regardless of name. Long texts span multiple blocks, and a corpus with
    no rows or no words produces an empty schedule.
    """
    spark = docs.sparkSession
    doc_sizes = docs.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long").alias("size"),
        _shuffle_key(seed).alias("shuffle_key"),
    )
    distinct_docs = doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows"))
    distinct_docs = store(distinct_docs.withColumn("words", col("size") * col("rows")))

    sizes = dict(
        distinct_docs.groupBy("source").sum("words").limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = weights(sources) if callable(weights) else weights
    total_words = sum(sizes.values()) * Fraction(size_ratio)
    targets = capped_targets(sizes, weights, total_words, max_epochs)
    quotas = [round(targets[source]) for source in sources]
    source_quotas = create_literal_df(
        spark,
        (
            (name, i, sizes[name], float(targets[name]), quotas[i])
            for i, name in enumerate(sources)
        ),
        "name string, source_no int, source_size long, target double, quota long",
    )

    with_quotas = distinct_docs.join(
        broadcast(source_quotas), col("source").eqNullSafe(col("name"))
    ).drop("name")
    relative_position = col("shuffle_key") / 2.0**64 + 0.5
    order_by = ["shuffle_key", "doc_id", "size"]
    with_offsets = store(
        _with_cumulative_offset(
            with_quotas.where("words > 0"),
            relative_position,
            order_by,
            col("words"),
            "offset",
        )
    )
    slots = _assign_slots(spark, [-(-quota // block_words) for quota in quotas])
    schedule = _pieces(with_offsets, block_words).join(slots, ["source_no", "block"])
    join_keys = ["source_no", "offset"]
    sampled_words = schedule.groupBy(join_keys).agg(F.sum("n_words").alias("taken"))
    empty_docs = with_quotas.where("words = 0")
    doc_stats = with_offsets.join(sampled_words, join_keys, "left").unionByName(
        empty_docs, allowMissingColumns=True
    )
    return Mix(schedule, doc_stats.fillna(0, "taken"), docs, seed)


def _shuffle_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", isnull("source"), "source", "text")


def _with_cumulative_offset(
    df: DataFrame,
    relative_position: Column,
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of `amount` over the preceding rows of the same source.

    `relative_position` increases from 0 to 1 in sort order. It splits each source into ranges that
    are summed separately, so that a large source is distributed across all tasks.
    """
    n_ranges = 2 * get_shuffle_partitions(df.sparkSession)
    with_ranges = df.withColumns(
        {"range": floor(relative_position * n_ranges), "amount": amount}
    )

    def sum_preceding(window: Window) -> Column:
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return F.sum("amount").over(running_window) - col("amount")

    totals = with_ranges.groupBy("source_no", "range").agg(
        F.sum("amount").alias("amount")
    )
    range_offset = sum_preceding(
        Window.partitionBy("source_no").orderBy("range")
    ).alias("earlier")
    joined = with_ranges.join(
        totals.select("source_no", "range", range_offset), ["source_no", "range"]
    )
    local_offset = sum_preceding(
        Window.partitionBy("source_no", "range").orderBy(*order_by)
    )
    return joined.select(*df.columns, (col("earlier") + local_offset).alias(output_col))


def _pieces(docs: DataFrame, block_words: int) -> DataFrame:
    """Split documents into segments at block boundaries, up to each source's quota."""
    last_epoch = expr("(quota - 1 - offset) DIV source_size")
    begin = col("begin")
    end = col("end")
    block_begin = col("block") * block_words
    first_block = expr(f"begin DIV {block_words}")
    last_block = expr(f"(`end` - 1) DIV {block_words}")
    segment_begin = greatest(begin, block_begin)
    return (
        docs.where("offset < quota")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("begin", col("epoch") * col("source_size") + col("offset"))
        .withColumn("end", least(begin + col("words"), "quota"))
        .withColumn("block", explode(sequence(first_block, last_block)))
        .select(
            *("source", "source_no", "block", "doc_id", "offset", "epoch"),
            (segment_begin - block_begin).alias("place_in_slot"),
            (segment_begin - begin).alias("first_word"),
            (least(end, block_begin + block_words) - segment_begin).alias("n_words"),
        )
    )


def _assign_slots(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Assign each `slot` a `source_no` and a `block`, its rank among that source's slots.

    The largest gap between 2n golden-ratio points is at most 1/n, so generating twice as many slots
    as blocks guarantees enough for every source. Unused slots fall at the very end of the schedule.
    """
    n_blocks = sum(block_counts)
    active_sources = np.flatnonzero(block_counts).astype(np.int32)
    block_offsets = list(accumulate(block_counts, initial=0))
    lower_bounds = np.array(
        [(block_offsets[i] << 64) // n_blocks for i in active_sources], np.uint64
    )

    @arrow_udf("int")
    def assign_source(slots: pa.Array) -> pa.Array:
        points = slots.to_numpy().view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
        return pa.array(
            active_sources[np.searchsorted(lower_bounds, points, "right") - 1]
        )

    slots = (
        spark.range(2 * n_blocks)
        .select("id", assign_source("id"))
        .toDF("slot", "source_no")
    )
    return _with_cumulative_offset(
        store(slots), col("slot") / max(2 * n_blocks, 1), ["slot"], lit(1), "block"
    )
