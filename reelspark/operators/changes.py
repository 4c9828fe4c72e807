"""Inserts and updates as DataFrame transformations; the input is never modified."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from reelspark.operators.constraints import row_rules
from reelspark.operators.joins import union_all
from reelspark.operators.ordering import Order, with_row_number
from reelspark.schema import DEFAULTS, Field, Table
from reelspark.session import create_literal_df


def next_id(existing_df: DataFrame, key: str) -> int:
    """Return the table's maximum id plus one, or 1 if the table is empty."""
    return (existing_df.agg(F.max(key)).first()[0] or 0) + 1


def with_defaults(df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Conform rows to the table schema. Defaults fill missing columns but never replace nulls."""
    input_columns = set(df.columns)

    def resolve_column(field: Field) -> Column:
        if field.name in input_columns:
            return col(field.name)
        return DEFAULTS[field.default](now) if field.default else lit(None)

    return df.select(
        [resolve_column(f).cast(f.data_type).alias(f.name) for f in table.fields]
    )


def prepare_insert_rows(
    existing_df: DataFrame, table: Table, new_df: DataFrame, order: Order, now: datetime
) -> DataFrame:
    """Prepare rows for appending: apply defaults and assign the next sequential ids in `order`."""
    numbered_df = with_row_number(
        new_df, order, table.key, start=next_id(existing_df, table.key)
    )
    return with_defaults(numbered_df, table, now)


def prepare_insert_records(
    existing_df: DataFrame,
    table: Table,
    records: Sequence[Mapping[str, object]],
    now: datetime,
) -> DataFrame:
    """Like `prepare_insert_rows`, but for a few records given as column-to-value mappings.

    Raises ValueError if a record violates any of the table's `row_rules`.
    """
    dfs = []
    for row_id, record in enumerate(records, next_id(existing_df, table.key)):
        values = {**record, table.key: row_id}
        schema = StructType([table.schema[name] for name in values])
        record_df = create_literal_df(
            existing_df.sparkSession, [list(values.values())], schema
        )
        dfs.append(with_defaults(record_df, table, now))
    insert_df = union_all(dfs)
    labels = [
        when(rule.broken, f"{rule.column}:{rule.kind}")
        for rule in row_rules(table, now)
    ]
    if violations := {
        label for row in insert_df.select(labels).collect() for label in row if label
    }:
        raise ValueError(
            f"a row for {table.name} breaks its rules: {', '.join(sorted(violations))}"
        )
    return insert_df


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update columns in rows where `condition` is true. A null condition is treated as false."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def update_from(df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Update matching rows from `updates_df`, which must have at most one row per key."""
    columns = [name for name in updates_df.columns if name != key]
    joined_df = df.join(
        updates_df.select(key, struct(*columns).alias("_new")), key, "left"
    )
    new = col("_new")
    updated_df = update_where(
        joined_df, new.isNotNull(), {name: new[name] for name in columns}
    )
    return updated_df.select(df.columns)


def changed_values(
    before_df: DataFrame, after_df: DataFrame, key: str, column: str
) -> DataFrame:
    """Return keys whose value differs between two snapshots, with `old_value` and `new_value`.

    As with SQL's `<>`, changes from or to null are not reported.
    """
    old_df = before_df.select(key, col(column).alias("old_value"))
    new_df = after_df.select(key, col(column).alias("new_value"))
    return old_df.join(new_df, key).where(col("old_value") != col("new_value"))
