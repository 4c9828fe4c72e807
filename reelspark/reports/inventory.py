"""Table inventory reports: schema metadata, sizes, column profiles and control totals."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    overlay,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    TimestampNTZType,
)

from reelspark.functions.numbers import coalesce_zero, pretty_size
from reelspark.functions.times import EPOCH, instant, seconds_between
from reelspark.operators.aggregates import aggregate_to_rows, row_counts
from reelspark.operators.joins import union_all
from reelspark.reports.sketches import SKETCH_BITS
from reelspark.schema import TABLES, Field
from reelspark.session import create_literal_df

_METADATA_SCHEMA = """
    table_name string, column_name string, ordinal_position int, data_type string,
    is_nullable boolean, column_default string, character_maximum_length int,
    numeric_precision int, numeric_scale int
"""


def schema_metadata(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column with its data type and target schema constraints."""
    rows = []
    for name, df in tables.items():
        declared_fields = {field.name: field for field in TABLES[name].fields}
        for position, column in enumerate(df.schema, 1):
            data_type = column.dataType
            field = declared_fields.get(column.name, Field(column.name, data_type))
            is_decimal = isinstance(data_type, DecimalType)
            rows.append(
                (
                    name,
                    column.name,
                    position,
                    "decimal" if is_decimal else data_type.simpleString(),
                )
                + (not field.required, field.default, field.max_length)
                + (
                    (data_type.precision, data_type.scale)
                    if is_decimal
                    else (None, None)
                )
            )
    return create_literal_df(
        next(iter(tables.values())).sparkSession, rows, _METADATA_SCHEMA
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row counts as a single row with one `<table>_count` column per table."""
    return row_counts(tables).agg(
        *(
            F.max(when(col("table_name") == name, col("row_count"))).alias(
                f"{name}_count"
            )
            for name in tables
        )
    )


def dataset_size(
    tables: Mapping[str, DataFrame], files: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each table's row count and bytes (summed file `length`), plus a 'total' row."""
    file_sizes = union_all(
        files[name].select(lit(name).alias("table_name"), "length") for name in tables
    )
    return (
        row_counts(tables)
        .unionByName(file_sizes, allowMissingColumns=True)
        .rollup("table_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            coalesce_zero(F.sum("length")).alias("size_bytes"),
        )
        .fillna("total", ["table_name"])
        .withColumn("size_pretty", pretty_size(col("size_bytes")))
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column: row, null and approximate distinct counts, and min/max as strings."""

    def build_metrics(value: Column, data_type: DataType) -> dict[str, Column]:
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
        return {
            "min_value": _as_text(F.min(value), data_type),
            "max_value": _as_text(F.max(value), data_type),
            "approx_distinct": hll_sketch_estimate(sketch),
        }

    return _aggregate_per_column(tables, build_metrics)


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row count, null count and exact total for reconciling table copies.

    Strings are summed by length, booleans as 0 or 1, dates as days since the Unix epoch and
    timestamps as microseconds since the Unix epoch.
    """

    def build_metrics(value: Column, data_type: DataType) -> dict[str, Column]:
        if isinstance(data_type, StringType):
            total = F.sum(length(value))
        elif isinstance(data_type, DateType):
            total = F.sum(unix_date(value))
        elif isinstance(data_type, TimestampNTZType):
            micros = seconds_between(instant(EPOCH), value) * 1_000_000
            total = F.sum(micros.cast("decimal(28,1)"))
        else:
            total = F.sum(value.cast("decimal(28,1)"))
        return {"control_total": coalesce_zero(total).cast("decimal(38,1)")}

    return _aggregate_per_column(tables, build_metrics)


def _aggregate_per_column(
    tables: Mapping[str, DataFrame],
    metrics_fn: Callable[[Column, DataType], dict[str, Column]],
) -> DataFrame:
    """Return one row of aggregates per column, scanning each table once."""

    def build_row(table_name: str, column: StructField) -> dict[str, Column]:
        return {
            "table_name": lit(table_name),
            "column_name": lit(column.name),
            "row_count": count("*"),
            "null_count": count("*") - count(column.name),
            **metrics_fn(col(column.name), column.dataType),
        }

    return union_all(
        aggregate_to_rows(df, [build_row(name, column) for column in df.schema])
        for name, df in tables.items()
    )


def _as_text(value: Column, data_type: DataType) -> Column:
    text = value.cast("string")
    if isinstance(data_type, TimestampNTZType):
        # Pad to six fractional digits. date_format would convert through the session time zone.
        return overlay(lit("0000-00-00 00:00:00.000000"), text, 1)
    return text
