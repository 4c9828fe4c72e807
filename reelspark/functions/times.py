"""Date, TIMESTAMP_NTZ and duration helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    floor,
    lit,
    month,
    struct,
    to_date,
    trunc,
    when,
    year,
)

EPOCH = datetime(1970, 1, 1)


def instant(moment: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; `F.lit` alone would apply the system time zone."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds, with microsecond precision.

    The result is a decimal because summing intervals overflows at 292,000 years of viewing time.
    """
    return (end - start).cast("decimal(18,6)")


def to_ordinal_seconds(moment: Column) -> Column:
    """Convert a date or timestamp to whole seconds since 0001-01-01 00:00:00."""
    return (moment.cast("timestamp_ntz") - instant(datetime.min)).cast("bigint")


def month_start(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(moment), "month")


def whole_years(since: Column, until: Column) -> Column:
    """Return the number of full years between two dates, negative if `since` is later.

    A year is complete once its month and day are reached, so one that began on 29 February is not
    complete on 28 February.
    """

    def to_yyyymmdd(day: Column) -> Column:
        return year(day) * 10000 + month(day) * 100 + dayofmonth(day)

    return ((to_yyyymmdd(until) - to_yyyymmdd(since)) / 10000).cast("int")


def clock_text(seconds: Column) -> Column:
    """Format whole seconds as 'HH:MM:SS', with a minus sign if negative. Hours can exceed 23."""

    def zero_pad(number: Column) -> Column:
        digits = number.cast("string")
        return when(number < 10, concat(lit("0"), digits)).otherwise(digits)

    abs_seconds = F.abs(seconds)
    return concat(
        when(seconds < 0, "-").otherwise(""),
        zero_pad(floor(abs_seconds / 3600)),
        lit(":"),
        zero_pad(floor(abs_seconds % 3600 / 60)),
        lit(":"),
        zero_pad(abs_seconds % 60),
    )


def viewing_time(start: Column, end: Column) -> Column:
    """Build a (viewing_date, viewing_duration) struct, or return null if `start` is null."""
    viewing = struct(
        to_date(start).alias("viewing_date"), (end - start).alias("viewing_duration")
    )
    return when(start.isNotNull(), viewing)


def viewing_time_text(viewing: Column) -> Column:
    """Format a `viewing_time` struct as 'date: 2024-03-09, duration: 01:45:00'.

    A null field is rendered as 'None' and a null struct as 'null'.
    """
    text = concat(
        lit("date: "),
        coalesce(viewing["viewing_date"].cast("string"), lit("None")),
        lit(", duration: "),
        coalesce(clock_text(viewing["viewing_duration"].cast("bigint")), lit("None")),
    )
    return when(viewing.isNull(), "null").otherwise(text)
