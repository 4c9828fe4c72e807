"""Joins between a large, possibly skewed fact table and lookup tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from reelspark.operators.hot_keys import detect_hot_keys_by_column, is_hot
from reelspark.session import get_shuffle_partitions


def skew_safe_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: Sequence = (),
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join that spreads hot keys of `fact_df` across tasks.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning; an aggregation on the join key, before
    or after, silently prevents it. Adding one bit of the key's hash to the join key gives the join
    its own partitioning. Filters on the original key are still pushed down to both scans.

    Adaptive execution also detects skew by compressed size, so it misses large groups of identical
    rows. If `fact_df` may have such duplicates, pass the `detect_hot_keys` result for the first join
    key as `hot` to salt those keys. A small `lookup_df` is still broadcast based on its size.
    """
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        if fact_df.schema[key].dataType != lookup_df.schema[key].dataType:
            raise TypeError(f"{key} must have the same type on both sides of a lookup")
    if hot:
        num_salts = when(
            is_hot(keys[0], hot), get_shuffle_partitions(fact_df.sparkSession)
        ).otherwise(1)
        # Salt by partition id, which unlike a random number is stable across task retries.
        fact_df = fact_df.withColumn("_salt", spark_partition_id() % num_salts)
        lookup_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return skew_safe_join(fact_df, lookup_df, [*keys, "_salt"], how).drop("_salt")
    hash_key = {"_route": F.hash(*keys) < 0}
    joined_df = fact_df.withColumns(hash_key).join(
        lookup_df.withColumns(hash_key), [*keys, *hash_key], how
    )
    return joined_df.drop(*hash_key)


def flag_matches(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    output_col: str,
    hot: Sequence = (),
) -> DataFrame:
    """Add boolean `output_col`, true where the key is in `lookup_df`. Lookup keys must be unique."""
    keys = [on] if isinstance(on, str) else list(on)
    joined_df = skew_safe_join(
        fact_df, lookup_df.select(*keys, lit(True).alias(output_col)), keys, "left", hot
    )
    return joined_df.select(
        *fact_df.columns, col(output_col).isNotNull().alias(output_col)
    )


def remap_keys(fact_df: DataFrame, mappings: Mapping[str, DataFrame]) -> DataFrame:
    """Remap key columns using mapping tables, each holding the key column and its `new_id`.

    Adds `unmapped`, which lists the columns with no mapping. A row with any unmapped column keeps
    all its original keys so that it can be traced back to the source.
    """
    joined_df = fact_df
    hot_keys = detect_hot_keys_by_column(fact_df, list(mappings))
    for key, mapping_df in mappings.items():
        new_ids_df = mapping_df.select(key, col("new_id").alias(f"_new_{key}"))
        joined_df = skew_safe_join(joined_df, new_ids_df, key, "left", hot_keys[key])
    unmapped_cols = [when(col(f"_new_{key}").isNull(), key) for key in mappings]
    all_mapped = coalesce(*unmapped_cols).isNull()

    def remap_column(name: str) -> Column:
        return when(all_mapped, col(f"_new_{name}")).otherwise(col(name)).alias(name)

    columns = [
        remap_column(name) if name in mappings else name for name in fact_df.columns
    ]
    return joined_df.select(
        *columns, when(~all_mapped, concat_ws(", ", *unmapped_cols)).alias("unmapped")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
