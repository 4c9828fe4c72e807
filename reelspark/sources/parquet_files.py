"""Parquet writer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, TimestampNTZType

# IDs, measures and timestamps have high cardinality per file, so dictionary encoding does not help.
_NON_DICTIONARY_TYPES = (LongType, DoubleType, TimestampNTZType)


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a DataFrame as Parquet, failing if the path already exists."""
    encoding_options = {
        f"parquet.enable.dictionary#{column.name}": False
        for column in df.schema
        if isinstance(column.dataType, _NON_DICTIONARY_TYPES)
    }
    df.write.options(**encoding_options).partitionBy(*partition_by).parquet(path)
