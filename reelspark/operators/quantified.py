"""SQL's `> ALL (subquery)` comparison, which Spark SQL does not support."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, struct, when


def greater_than_all(
    df: DataFrame,
    value_col: str,
    peers_df: DataFrame,
    groups: Mapping[str, Column],
    label_col: str,
) -> DataFrame:
    """For each group in `peers_df`, return the rows of `df` whose `value_col` exceeds every peer's.

    `groups` maps names to filter conditions, and the name is returned in `label_col`. As in SQL, an
    empty group matches every row, even one with a null value, and a group with a null matches none.
    Each group's row count, null count and maximum are computed in a single pass.
    """
    group_stats = [
        struct(
            lit(name).alias("name"),
            count_if(in_group).alias("peers"),
            count_if(in_group & col(value_col).isNull()).alias("nulls"),
            F.max(when(in_group, col(value_col))).alias("highest"),
        )
        for name, in_group in groups.items()
    ]
    stats = col("_bar")
    return (
        df.withColumn("_bars", peers_df.agg(array(*group_stats)).scalar())
        .withColumn("_bar", explode("_bars"))
        .where(
            (stats["peers"] == 0)
            | ((stats["nulls"] == 0) & (col(value_col) > stats["highest"]))
        )
        .select(stats["name"].alias(label_col), *df.columns)
    )
