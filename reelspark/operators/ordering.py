"""Row numbering, lag and ranking without sorting a whole table or hot key in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    get,
    lag,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from reelspark.functions.numbers import (
    number_array,
    extract_partition_id,
    extract_row_offset,
)
from reelspark.operators.hot_keys import split_hot
from reelspark.session import get_shuffle_partitions
from reelspark.sources.scratch import materialize

Order = Sequence[Column | str]


def ascending(column: Column | str) -> Column:
    """Return an ascending sort expression with nulls last."""
    return asc_nulls_last(column)


def descending(column: Column | str) -> Column:
    """Return a descending sort expression with nulls first."""
    return desc_nulls_first(column)


def with_row_number(
    df: DataFrame,
    order: Order,
    output_col: str,
    start: int = 1,
    many_duplicates: bool = False,
) -> DataFrame:
    """Add bigint `output_col` with consecutive row numbers from `start` in the given order.

    Rows are range-partitioned, sorted and materialized. Each row's offset within its partition is
    then added to the row count of all preceding partitions. The source partition id breaks ties, so
    a very large group of equal rows can span several partitions.

    Spark coalesces small partitions by compressed size, which would merge large groups of identical
    rows again. Set `many_duplicates` to prevent this. If `order` is empty, rows are numbered in
    their current partitions without a shuffle.
    """
    tagged_df = df.withColumn("_origin", spark_partition_id())
    sort_keys = [*order, "_origin"]
    if not order:
        sorted_df = df
    elif many_duplicates:
        num_partitions = get_shuffle_partitions(df.sparkSession)
        sorted_df = tagged_df.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    else:
        sorted_df = tagged_df.orderBy(*sort_keys)
    indexed_df = materialize(
        sorted_df.drop("_origin").withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = extract_partition_id(col(output_col))
    # Collects only one row per shuffle partition, regardless of table size.
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    preceding_counts = (
        row_counts.get(index, 0) for index in range(max(row_counts, default=0))
    )
    offsets = number_array(accumulate(preceding_counts, initial=start), "bigint")
    return indexed_df.withColumn(
        output_col, get(offsets, partition_id) + extract_row_offset(col(output_col))
    )


def with_lag(
    df: DataFrame,
    key: str,
    order: Order,
    value_col: str,
    output_col: str,
    hot: Sequence | None = None,
) -> DataFrame:
    """Add `output_col` with the previous `value_col` for the same non-null key, or null if none.

    Equivalent to `lag` over a window partitioned by key, but hot keys stay distributed across tasks.
    See `split_hot` for `hot`.
    """

    def lag_by_window(subset_df: DataFrame) -> DataFrame:
        return subset_df.withColumn(
            output_col, lag(value_col).over(Window.partitionBy(key).orderBy(*order))
        )

    def lag_by_self_join(subset_df: DataFrame) -> DataFrame:
        numbered_df = with_row_number(subset_df, [key, *order], "_position")
        shifted_df = numbered_df.select(key, col("_position") + 1, value_col).toDF(
            key, "_position", output_col
        )
        return numbered_df.join(shifted_df, [key, "_position"], "left").drop(
            "_position"
        )

    return split_hot(df, key, lag_by_window, lag_by_self_join, hot).select(
        *df.columns, output_col
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int, output_col: str
) -> DataFrame:
    """Return the top `limit` rows of each group, with a 1-based rank in `output_col`.

    For limits up to 1,000, Spark applies the group limit before the shuffle, so hot keys are safe.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, rank).where(col(output_col) <= limit)
