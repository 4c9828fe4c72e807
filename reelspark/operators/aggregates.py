"""Reusable aggregations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, try_divide

from reelspark.functions.numbers import coalesce_zero
from reelspark.operators.joins import union_all


def null_skipping_mean(
    df: DataFrame, value: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `value_count`, `value_sum` and `mean` of a column's non-null values per group.

    The mean is null if a group has no non-null values. Use `merge_means` to combine partial
    aggregates or roll up finer-grained groups.
    """
    return _with_mean(df, by, F.count(value), F.sum(value))


def merge_means(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge `null_skipping_mean` results as if their values had been aggregated together."""
    return _with_mean(partials, by, F.sum("value_count"), F.sum("value_sum"))


def _with_mean(
    df: DataFrame, by: Sequence[str], count: Column, total: Column
) -> DataFrame:
    agg_exprs = [
        coalesce_zero(count).alias("value_count"),
        coalesce_zero(total).alias("value_sum"),
    ]
    mean = try_divide(col("value_sum").cast("double"), "value_count")
    return df.groupBy(*by).agg(*agg_exprs).withColumn("mean", mean)


def count_by(df: DataFrame, key: Column | str, output_col: str) -> DataFrame:
    """Return the row count per key as `output_col`."""
    return df.groupBy(key).agg(F.count("*").alias(output_col))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `row_count` for each table, including empty tables."""
    return union_all(
        df.agg(lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def aggregate_to_rows(
    df: DataFrame, row_specs: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute one row per spec in a single pass. Specs map columns to aggregates or literals."""
    structs = [
        struct(*(expr.alias(name) for name, expr in spec.items())) for spec in row_specs
    ]
    return df.agg(array(*structs).alias("_rows")).select(inline("_rows"))
