"""Row validation against the constraints declared in `reelspark.schema`."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    length,
    lit,
    monotonically_increasing_id,
    when,
)

from reelspark.functions.numbers import coalesce_zero
from reelspark.operators.aggregates import aggregate_to_rows
from reelspark.operators.duplicates import flag_repeats
from reelspark.operators.hot_keys import detect_hot_keys_by_column
from reelspark.operators.joins import flag_matches, union_all
from reelspark.schema import TABLES, Table
from reelspark.sources.scratch import materialize


class RowRule(NamedTuple):
    """A row-level constraint, violated only where `broken` is true."""

    column: str
    kind: str
    broken: Column


def fails_check(table: Table, column: str, now: datetime) -> Column:
    """Return true where a column fails its check constraint. Nulls yield null, not a failure."""
    return ~table.field(column).check(col(column), now)


def has_missing_required(table: Table) -> Column:
    """Return true where any required column is null."""
    return reduce(
        operator.or_, (col(f.name).isNull() for f in table.fields if f.required)
    )


def first_failure(failures: Mapping[str, Column], otherwise: str | None) -> Column:
    """Return the name of the first true condition, or `otherwise` if there is none."""
    return coalesce(
        *(when(cond, name) for name, cond in failures.items()), lit(otherwise)
    )


def row_rules(table: Table, now: datetime) -> list[RowRule]:
    """Build a table's 'not_null', 'length' and 'check' rules."""
    rules = []
    for field in table.fields:
        if field.required:
            rules.append(RowRule(field.name, "not_null", col(field.name).isNull()))
        if field.max_length:
            rules.append(
                RowRule(field.name, "length", length(field.name) > field.max_length)
            )
        if field.check:
            rules.append(
                RowRule(field.name, "check", fails_check(table, field.name, now))
            )
    return rules


def count_violations(
    tables: Mapping[str, DataFrame], now: datetime, only: Sequence[str] = ()
) -> DataFrame:
    """Return one row per rule with its violation count, for all tables or those in `only`.

    'unique' counts duplicates after each value's first occurrence. 'foreign_key' counts rows with
    no match in the parent table, which must be in `tables`. Primary keys are assumed non-null.
    """
    target_tables = [TABLES[name] for name in only or tables]
    count_dfs = [
        _count_row_violations(tables[table.name], table, now) for table in target_tables
    ]
    for name in tables:
        for key in TABLES[name].unique_keys:
            count_dfs += _count_key_violations(tables, name, key, target_tables)
    return union_all(count_dfs)


def _build_violation_row(
    table: str, column: str, kind: str, violations: Column
) -> dict[str, Column]:
    return {
        "table_name": lit(table),
        "column_name": lit(column),
        "rule_kind": lit(kind),
        "violations": violations,
    }


def _count_row_violations(df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Count violations of all of a table's `row_rules` in a single scan."""
    report_rows = [
        _build_violation_row(table.name, rule.column, rule.kind, count_if(rule.broken))
        for rule in row_rules(table, now)
        if rule.column != table.key
    ]
    return aggregate_to_rows(df, report_rows)


def _count_key_violations(
    tables: Mapping[str, DataFrame],
    parent: str,
    key: tuple[str, ...],
    target_tables: Sequence[Table],
) -> list[DataFrame]:
    """Count violations of a unique key and the foreign keys referencing it, in `target_tables`.

    Avoids joins by counting each key value in the parent and every child in one aggregation.
    """
    column = ", ".join(key)
    parent_count = col(parent)
    sources, report_rows = [parent], []
    if TABLES[parent] in target_tables:
        report_rows.append(
            _build_violation_row(
                parent,
                column,
                "unique",
                coalesce_zero(F.sum(when(parent_count > 1, parent_count - 1))),
            )
        )
    for child in target_tables:
        if any(
            field.parent == parent and field.name == column
            for field in child.foreign_keys
        ):
            orphan_count = coalesce_zero(
                F.sum(when(parent_count == 0, col(child.name)))
            )
            report_rows.append(
                _build_violation_row(child.name, column, "foreign_key", orphan_count)
            )
            sources.append(child.name)
    if not report_rows:
        return []
    keys_df = union_all(
        tables[name].select(*key, lit(name).alias("source")) for name in sources
    )
    counts = [count_if(col("source") == name).alias(name) for name in sources]
    return [aggregate_to_rows(keys_df.dropna().groupBy(*key).agg(*counts), report_rows)]


def with_broken_rules(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame], now: datetime
) -> DataFrame:
    """Add `broken_rules`, such as 'email:check, user_id:foreign_key'; it is empty for good rows.

    The good rows together break no rule: of otherwise good rows that share a unique value, only
    the one with the lowest id is good, and of those that share the id, the one read first.

    The rows are read once. Missing parents and repeats are found on the key columns alone, and
    whole rows are shuffled only for a rule whose offending keys are too many to broadcast.
    """
    labels = [
        when(rule.broken, f"{rule.column}:{rule.kind}")
        for rule in row_rules(table, now)
    ]
    validation_cols = {
        "broken_rules": concat_ws(", ", *labels),
        "_row": monotonically_increasing_id(),
    }
    checked_df = materialized_df = materialize(df.withColumns(validation_cols))
    hot_keys = detect_hot_keys_by_column(
        materialized_df, [table.key, *(field.name for field in table.foreign_keys)]
    )

    violations = col("broken_rules")
    for field in table.foreign_keys:
        orphan_keys_df = _find_orphan_keys(
            materialized_df, parents[field.parent], field.name
        )
        checked_df = flag_matches(
            checked_df, orphan_keys_df, field.name, "_orphan", hot_keys[field.name]
        )
        orphan_label = when(col("_orphan"), f"{field.name}:foreign_key")
        updated_violations = concat_ws(
            ", ", when(violations != "", violations), orphan_label
        )
        checked_df = checked_df.withColumn("broken_rules", updated_violations).drop(
            "_orphan"
        )
    for key in table.unique_keys:
        order = col("_row" if key == (table.key,) else table.key)
        checked_df = flag_repeats(
            checked_df,
            key,
            order,
            violations == "",
            "_repeat",
            hot_keys.get(key[0], ()),
            store_keys=True,
        )
        updated_violations = when(col("_repeat"), f"{'+'.join(key)}:unique").otherwise(
            violations
        )
        checked_df = checked_df.withColumn("broken_rules", updated_violations).drop(
            "_repeat"
        )
    return checked_df.drop("_row")


def _find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return distinct foreign keys missing from the parent, materialized for accurate size stats."""
    return materialize(
        child_df.select(key).dropna().distinct().join(parent_df, key, "left_anti")
    )
