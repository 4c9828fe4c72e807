"""Numeric helpers, including partition-independent averages and human-readable sizes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    shiftright,
    split,
    try_divide,
    when,
)

# Storage units in powers of 1024. Amounts of 10240 or more use the next larger unit.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")
SIZE_UNIT_LIMIT = 10240

# monotonically_increasing_id() stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_BITS = 33


def exact_ratio(total: Column, count: Column) -> Column:
    """Return `total / count` to 18 decimal places, or null if `count` is zero.

    `total` must have at most one decimal place. Doubles cannot represent most rounding midpoints
    exactly, and Spark's built-in decimal average keeps too few digits to be safely rounded again.
    """
    return try_divide(total.cast("decimal(21,1)"), count.cast("decimal(19,0)"))


def exact_mean(value: Column | str) -> Column:
    """Return an aggregate expression for the mean of the non-null values, using `exact_ratio`."""
    return exact_ratio(F.sum(value), F.count(value))


def round_two_decimals(value: Column, precision: int = 12) -> Column:
    """Round to two decimal places, with ties rounded away from zero."""
    return F.round(value, 2).cast(f"decimal({precision},2)")


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def number_array(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal whose expression tree stays small even with thousands of elements."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def extract_partition_id(row_id: Column) -> Column:
    """Extract the partition id from a `monotonically_increasing_id`."""
    return shiftright(row_id, _ROW_OFFSET_BITS).cast("int")


def extract_row_offset(row_id: Column) -> Column:
    """Extract the zero-based offset within the partition from a `monotonically_increasing_id`."""
    return row_id.bitwiseAND(2**_ROW_OFFSET_BITS - 1)


def pretty_size(size_bytes: Column) -> Column:
    """Format a byte count like '10239 bytes' or '10 kB', rounding half up to whole units."""
    candidates = []
    for power, unit in enumerate(SIZE_UNITS):
        amount = shiftright(size_bytes.cast("bigint") + 1024**power // 2, 10 * power)
        label = concat(amount.cast("string"), lit(f" {unit}"))
        candidates.append(
            label if unit == SIZE_UNITS[-1] else when(amount < SIZE_UNIT_LIMIT, label)
        )
    return coalesce(*candidates)
