"""Skew handling: detect keys with too many rows for one task and process them separately.

A key is hot if its rows alone would fill more than half of an average task. The number of hot keys
is therefore less than twice the shuffle partition count, regardless of table size. The choice of
hot keys only affects how work is distributed, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, grouping

from reelspark.session import get_shuffle_partitions

Transform = Callable[[DataFrame], DataFrame]

# Below this row count, skew handling is not worth the overhead, whatever the key's share of rows.
FEWEST_HOT_ROWS = 50_000
# Sampling fraction, chosen to yield about 100 rows for the smallest hot key.
SAMPLED_SHARE = 0.002
# This many narrow rows can be sorted and grouped several times within a few hundred megabytes.
ROWS_PER_TASK = 500_000


def detect_hot_keys_by_column(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Estimate the hot keys of several id columns of the same type from a single sample."""
    max_hot_keys = 2 * get_shuffle_partitions(df.sparkSession)
    top_counts = (
        df.select(*columns)
        .sample(SAMPLED_SHARE, seed=0)
        .unpivot([], list(columns), "column", "value")
        .groupingSets([["column"], ["column", "value"]], "column", "value")
        .agg(count("*").alias("rows"), grouping("value").alias("is_total"))
        .where(col("rows") > FEWEST_HOT_ROWS * SAMPLED_SHARE)
        .orderBy(desc("rows"))
        .limit(max_hot_keys * len(columns))
        .collect()
    )
    hot_counts = [
        row
        for row in top_counts
        if not row.is_total and row.rows > top_counts[0].rows / max_hot_keys
    ]
    return {
        name: [row.value for row in hot_counts if row.column == name]
        for name in columns
    }


def detect_hot_keys(df: DataFrame, key: str) -> list:
    """Estimate the hot keys of one column. The result may include null."""
    return detect_hot_keys_by_column(df, [key])[key]


def is_hot(key: str, hot: Sequence) -> Column:
    """Return true where the key is in `hot`. Null keys always count as hot, which is harmless."""
    return col(key).isNull() | col(key).isin(
        [value for value in hot if value is not None]
    )


def split_hot(
    df: DataFrame,
    key: str,
    default_fn: Transform,
    hot_fn: Transform,
    hot: Sequence | None = None,
) -> DataFrame:
    """Apply `hot_fn` to rows with hot keys and `default_fn` to the rest.

    Both must compute the same result. `default_fn` may send all of a key's rows to one task, which
    usually takes a single shuffle, so only hot keys incur the extra cost of staying distributed.
    Hot keys are detected automatically unless `hot` is provided.
    """
    hot = detect_hot_keys(df, key) if hot is None else hot
    if not hot:
        return default_fn(df)
    return default_fn(df.where(~is_hot(key, hot))).unionByName(
        hot_fn(df.where(is_hot(key, hot)))
    )


def repartition_by_key(
    df: DataFrame, key: str, row_count: int | None = None
) -> DataFrame:
    """Repartition by key, keeping partition size independent of table size.

    Adaptive execution sizes partitions by compressed bytes, so one task can get millions of narrow
    rows, which every downstream sort and aggregation copies. The partition count is instead derived
    from `row_count`, computed if not provided. For small tables, Spark chooses the count.
    """
    num_partitions = math.ceil(
        (df.count() if row_count is None else row_count) / ROWS_PER_TASK
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = num_partitions <= min(
        parallelism, get_shuffle_partitions(df.sparkSession)
    )
    return df.repartition(key) if is_small else df.repartition(num_partitions, key)


def transform_by_key(
    df: DataFrame, key: str, transform: Transform, hot: Sequence | None = None
) -> DataFrame:
    """Apply `transform` with a single shuffle. All of its groupings must include `key`.

    Hot keys still use one shuffle per grouping, so they are reduced before reaching a single task.
    """
    return split_hot(
        df,
        key,
        lambda subset_df: transform(repartition_by_key(subset_df, key)),
        transform,
        hot,
    )
