"""Overlap joins and sweep-line aggregation for time intervals.

A hot key's intervals are distributed across tasks by time slice. Slice boundaries are quantiles of
the start times, so each slice holds roughly the same number of starts. An interval is replicated
at most once per slice, regardless of its length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
)

from reelspark.functions.numbers import number_array
from reelspark.functions.times import to_ordinal_seconds
from reelspark.operators.aggregates import count_by
from reelspark.operators.hot_keys import split_hot
from reelspark.operators.joins import skew_safe_join
from reelspark.session import get_shuffle_partitions
from reelspark.sources.scratch import materialize

_JOIN_SLICES, _MOST_SWEEP_SLICES = 64, 4096
_INFINITY = 2**62


def intersect_periods(
    left: DataFrame,
    right: DataFrame,
    key: str,
    start: str,
    end: str,
    skew_threshold: int = 512,
) -> DataFrame:
    """Return the intersection of each overlapping pair of left and right periods with the same key.

    Both bounds are inclusive. A null bound falls back to the other period's, and pairs still
    missing a start or end are dropped. Other columns are kept and must not share names across sides.

    Keys with at most `skew_threshold` periods on one side use a regular join, since the threshold
    bounds their fan-out. The remaining keys are joined by time slice.
    """
    hot_keys_df = (
        count_by(left, key, "_left")
        .join(count_by(right, key, "_right"), key)
        .where((col("_left") > skew_threshold) & (col("_right") > skew_threshold))
        .select(key)
    )
    if hot_keys_df.isEmpty():
        pairs_df = skew_safe_join(left, _rename_right_bounds(right, start, end), key)
    else:
        hot_keys_df = materialize(hot_keys_df)
        regular_left, regular_right = (
            skew_safe_join(df, hot_keys_df, key, "left_anti") for df in (left, right)
        )
        hot_left, hot_right = (
            skew_safe_join(df, hot_keys_df, key, "left_semi") for df in (left, right)
        )
        regular_pairs_df = skew_safe_join(
            regular_left, _rename_right_bounds(regular_right, start, end), key
        )
        hot_pairs_df = _pairs_by_slice(hot_left, hot_right, key, start, end)
        pairs_df = regular_pairs_df.unionByName(
            hot_pairs_df.select(regular_pairs_df.columns)
        )

    other_cols = [
        name for name in left.columns + right.columns if name not in (key, start, end)
    ]
    overlap = [
        greatest(start, "_right_start").alias(start),
        least(end, "_right_end").alias(end),
    ]
    return pairs_df.select(key, *other_cols, *overlap).where(col(start) <= col(end))


def _rename_right_bounds(df: DataFrame, start: str, end: str) -> DataFrame:
    return df.withColumnsRenamed({start: "_right_start", end: "_right_end"})


def _pairs_by_slice(
    left: DataFrame, right: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Return each potentially overlapping pair once, from the slice containing its later start."""
    boundaries = _compute_slice_boundaries(
        left.select(start).union(right.select(start)), start, _JOIN_SLICES
    )
    left_is_later = col(start).isNotNull() & (
        col("_right_start").isNull() | (col(start) > col("_right_start"))
    )
    return skew_safe_join(
        _replicate_to_join_slices(left, start, end, boundaries, is_left=True),
        _rename_right_bounds(
            _replicate_to_join_slices(right, start, end, boundaries, is_left=False),
            start,
            end,
        ),
        [key, "_slice", "_left_is_later"],
    ).where(col("_left_is_later") == left_is_later)


def _replicate_to_join_slices(
    df: DataFrame, start: str, end: str, boundaries: list[int], is_left: bool
) -> DataFrame:
    """Replicate periods so that each pair joins in the slice containing its later start.

    A period joins as the later one only in its first slice, and as the earlier one in every slice
    it overlaps. Two long periods are therefore compared at most twice, not in every shared slice.
    """
    sliced_df = _explode_time_slices(df, start, end, boundaries)
    as_earlier = lit(not is_left)
    as_later = lit(is_left)
    roles = when(col("_slice") == col("_first_slice"), array(as_earlier, as_later))
    role = explode(roles.otherwise(array(as_earlier))).alias("_left_is_later")
    return sliced_df.select(*df.columns, "_slice", role)


def peak_concurrency(
    intervals_df: DataFrame,
    key: str,
    member: str,
    start: str,
    end: str,
    num_slices: int | None = None,
    hot: Sequence | None = None,
) -> DataFrame:
    """Return each key's `peak` count of concurrent distinct members and when it is first reached.

    Intervals are half-open, [start, end), and must be non-empty and free of nulls. Each slice of a
    hot key is swept independently over all intervals that overlap it. Its count is exact inside the
    slice and never an overestimate outside it, so the maximum across slices is the peak.
    `num_slices` defaults to a few per shuffle partition. See `split_hot` for `hot`.
    """
    num_slices = num_slices or min(
        4 * get_shuffle_partitions(intervals_df.sparkSession), _MOST_SWEEP_SLICES
    )

    def assign_single_slice(df: DataFrame) -> DataFrame:
        return df.withColumn("_slice", lit(0))

    def assign_time_slices(df: DataFrame) -> DataFrame:
        longest_df = df.groupBy(key, member, start).agg(F.max(end).alias(end))
        sliced_df = _explode_time_slices(
            longest_df, start, end, _compute_slice_boundaries(df, start, num_slices)
        )
        return sliced_df.drop("_first_slice")

    sliced_df = split_hot(
        intervals_df.select(key, member, start, end),
        key,
        assign_single_slice,
        assign_time_slices,
        hot,
    )
    slice_window = Window.partitionBy(key, "_slice").orderBy(start)
    member_window = Window.partitionBy(key, "_slice", member).orderBy(start)
    preceding = (Window.unboundedPreceding, -1)
    # Most intervals overlap no other, and of those only the first can determine the peak time.
    is_isolated = (
        F.max(end).over(slice_window.rowsBetween(*preceding)) <= col(start)
    ) & (coalesce(lead(start).over(slice_window), end) >= col(end))
    disjoint_df = (
        sliced_df.withColumn("_alone", is_isolated.eqNullSafe(True))
        .where(~col("_alone"))
        .withColumn(
            start,
            greatest(start, F.max(end).over(member_window.rowsBetween(*preceding))),
        )
        .where(col(start) < col(end))
    )

    def build_event(time_col: str, delta: int) -> Column:
        return struct(col(time_col).alias("peak_at"), lit(delta).alias("_change"))

    sweep_window = Window.partitionBy(key, "_slice").orderBy("peak_at", "_change")
    running_count = F.sum("_change").over(
        sweep_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        disjoint_df.select(
            key, "_slice", inline(array(build_event(start, 1), build_event(end, -1)))
        )
        .withColumn("peak", running_count)
        .where(col("_change") == 1)
        .groupBy(key)
        .agg(
            F.max("peak").alias("peak"),
            F.min(struct(-col("peak"), "peak_at"))["peak_at"].alias("peak_at"),
        )
    )


def _compute_slice_boundaries(
    df: DataFrame, time_col: str, num_slices: int
) -> list[int]:
    """Return up to `num_slices - 1` quantile boundaries as `to_ordinal_seconds` values."""
    fractions = number_array([n / num_slices for n in range(1, num_slices)], "double")
    quantiles_df = df.agg(
        percentile_approx(to_ordinal_seconds(col(time_col)), fractions, 4 * num_slices)
    )
    return sorted(set(quantiles_df.first()[0] or ()))


def _explode_time_slices(
    df: DataFrame, start: str, end: str, boundaries: list[int]
) -> DataFrame:
    """Emit a row per interval and overlapping `_slice`, with `_first_slice`. Null means unbounded."""
    lower_bounds = number_array([-_INFINITY, *boundaries], "bigint")
    bound_seconds = {
        "_from": coalesce(to_ordinal_seconds(col(start)), lit(-_INFINITY)),
        "_to": coalesce(to_ordinal_seconds(col(end)), lit(_INFINITY)),
    }
    search_targets = {"_first_slice": "_from", "_last_slice": "_to"}

    def advance_index(index_col: str, stride: int) -> Column:
        can_advance = get(lower_bounds, col(index_col) + stride) <= col(
            search_targets[index_col]
        )
        return when(can_advance, col(index_col) + stride).otherwise(col(index_col))

    # Binary search with one projection per step, since projections support codegen and lambdas don't.
    search_df = df.withColumns(bound_seconds | dict.fromkeys(search_targets, lit(0)))
    for power in reversed(range(len(boundaries).bit_length())):
        search_df = search_df.withColumns(
            {
                index_col: advance_index(index_col, 2**power)
                for index_col in search_targets
            }
        )
    slice_ids = sequence("_first_slice", greatest("_first_slice", "_last_slice"))
    return search_df.select(
        *df.columns, "_first_slice", explode(slice_ids).alias("_slice")
    )
