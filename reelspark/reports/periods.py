"""Reports on plan and billing histories. Period start and end dates are both inclusive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    dense_rank,
    explode,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
)

from reelspark.functions.numbers import coalesce_zero
from reelspark.functions.times import month_start
from reelspark.operators.hot_keys import repartition_by_key, split_hot
from reelspark.operators.intervals import intersect_periods

START, END = "valid_from_dttm", "valid_to_dttm"

# Sentinel for an unbounded start or end: an epoch day outside the range of valid dates.
_OPEN_BOUND = 2**32
# Each user's period boundaries are distributed across tasks in slices of this size.
_BOUNDARIES_PER_SLICE = 128


def plan_billing_overlap(
    plan_periods: DataFrame, billing_periods: DataFrame
) -> DataFrame:
    """Return the intersections of each user's plan periods and billing periods."""
    return intersect_periods(plan_periods, billing_periods, "user_id", START, END)


def plan_period_audit(
    plan_periods: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count each user's distinct and inverted periods, and their covered, overlap and gap days.

    Only days from `start_date` to `end_date` are counted; a null start or end is unbounded.
    Periods are aggregated to daily deltas before the running sum, so each user has at most one
    row per day.
    """
    start = greatest(START, lit(start_date))
    end_exclusive = date_add(least(END, lit(end_date)), 1)

    def build_boundary(day: Column, delta: int) -> Column:
        return struct(
            when(start < end_exclusive, day).alias("day"), lit(delta).alias("change")
        )

    # Both boundaries of a period that covers no days get a null day, so their deltas cancel out.
    is_start = col("change") == 1
    daily_deltas = (
        plan_periods.where(col("user_id").isNotNull())
        .distinct()
        .select(
            "user_id",
            START,
            END,
            inline(array(build_boundary(start, 1), build_boundary(end_exclusive, -1))),
        )
        .groupBy("user_id", "day")
        .agg(
            F.sum("change").alias("change"),
            count_if(is_start).alias("periods"),
            count_if(is_start & (col(END) < col(START))).alias("inverted"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    segments = daily_deltas.withColumns(
        {
            "depth": F.sum("change").over(
                user_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "length": datediff(lead("day").over(user_window), "day"),
        }
    )

    def count_days_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col("length"))))

    return segments.groupBy("user_id").agg(
        F.sum("periods").alias("period_count"),
        F.sum("inverted").alias("inverted_count"),
        count_days_where(col("depth") >= 1).alias("covered_days"),
        count_days_where(col("depth") >= 2).alias("overlap_days"),
        count_days_where(col("depth") == 0).alias("gap_days"),
    )


def plan_timeline(plan_periods: DataFrame) -> DataFrame:
    """Merge each user's plan history into a minimal set of non-overlapping periods.

    A null start or end is unbounded. Overlaps are resolved by latest start date, then lowest plan
    name. The active plan can only change on a period's start date or the day after its end, so
    only those boundaries are evaluated. They are ranked and split into slices. Of the periods
    that span a whole slice, only the highest-priority one is exploded to its boundaries, which
    avoids pairing every boundary with every period for users with many periods.
    """
    start = col("first")
    end_exclusive = col("beyond")
    day = col("day")
    day_after_end = coalesce(unix_date(END).cast("bigint") + 1, lit(_OPEN_BOUND))
    user_window = Window.partitionBy("user_id").orderBy("day")
    boundaries = (
        plan_periods.dropna(subset=["user_id", "plan_name"])
        .withColumn("first", coalesce(unix_date(START), lit(-_OPEN_BOUND)))
        .groupBy("user_id", "first", "plan_name")
        .agg(F.max(day_after_end).alias("beyond"))
        .where(start < end_exclusive)
        .withColumn("day", explode(array(start, end_exclusive)))
        .withColumn("turn", dense_rank().over(user_window))
    )
    low = col("low")
    high = col("high")
    slice_start = col("slice_start")
    slice_starts = sequence(
        low - low % _BOUNDARIES_PER_SLICE, high, lit(_BOUNDARIES_PER_SLICE)
    )
    candidate_plans = (
        boundaries.groupBy("user_id", "first", "plan_name")
        .agg(F.min("turn").alias("low"), (F.max("turn") - 1).alias("high"))
        .repartition("user_id", "low")
        .withColumn("slice_start", explode(slice_starts))
        .groupBy(
            "user_id",
            greatest(low, slice_start).alias("low"),
            least(high, slice_start + _BOUNDARIES_PER_SLICE - 1).alias("high"),
        )
        .agg(F.min(struct(-start, "plan_name")).alias("claim"))
        .select("user_id", explode(sequence(low, high)).alias("turn"), "claim")
    )
    next_change = lead("day").over(user_window)
    return (
        candidate_plans.unionByName(
            boundaries.select("user_id", "turn", "day"), allowMissingColumns=True
        )
        .groupBy("user_id", "turn")
        .agg(F.max(day).alias("day"), F.min("claim")["plan_name"].alias("plan_name"))
        .withColumn(
            "unchanged", col("plan_name").eqNullSafe(lag("plan_name").over(user_window))
        )
        .where(~col("unchanged"))
        .select(
            "user_id",
            "plan_name",
            date_from_unix_date(when(F.abs(day) < _OPEN_BOUND, day)).alias(START),
            date_from_unix_date(when(next_change < _OPEN_BOUND, next_change - 1)).alias(
                END
            ),
        )
        .where(col("plan_name").isNotNull())
    )


def views_by_plan_in_force(
    views: DataFrame, plan_periods: DataFrame, hot: Sequence | None = None
) -> DataFrame:
    """Aggregate distinct views by month and the plan active on the view date, or 'none'.

    Performs an as-of join against `plan_timeline` by sorting each user's views together with
    their plan changes. Views of hot users are pre-aggregated to one row per day, so their row
    count is bounded by the date range. See `split_hot` for the `hot` parameter.
    """
    start = coalesce(unix_date(START), lit(-_OPEN_BOUND)).alias("day_no")
    end_exclusive = coalesce(unix_date(END).cast("bigint") + 1, lit(_OPEN_BOUND)).alias(
        "day_no"
    )
    # Within a day, `step` sorts period ends first, then period starts, then views.
    end_event = struct(
        end_exclusive, lit(0).alias("step"), lit("none").alias("plan_name")
    )
    start_event = struct(start, lit(1).alias("step"), "plan_name")
    plan_changes = plan_timeline(plan_periods).select(
        "user_id", inline(array(end_event, start_event))
    )
    user_window = Window.partitionBy("user_id").orderBy("day_no", "step")
    group_cols = ["month_start", "plan_name"]
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("view_count", "percent_sum", "percent_count")
    ]

    def add_view_metrics(df: DataFrame) -> DataFrame:
        percentage = col("viewed_percentage")
        return df.withColumns(
            {
                "view_count": lit(1),
                "percent_sum": percentage,
                "percent_count": percentage.isNotNull().cast("int"),
            }
        ).drop("viewed_percentage")

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .groupBy("user_id", "day")
            .agg(
                count("*").alias("view_count"),
                F.sum("viewed_percentage").alias("percent_sum"),
                count("viewed_percentage").alias("percent_count"),
            )
            .withColumn("view_id", lit(None))
        )

    dated_views = views.where(col("start_time").isNotNull()).select(
        "view_id", "user_id", to_date("start_time").alias("day"), "viewed_percentage"
    )
    avg_completion = try_divide("percent_sum", "percent_count").alias("avg_completion")
    events = (
        split_hot(dated_views, "user_id", add_view_metrics, aggregate_by_day, hot)
        .withColumns({"day_no": unix_date("day"), "step": lit(2)})
        .unionByName(plan_changes, allowMissingColumns=True)
    )
    # A period can split another in two, and each part produces a start and an end event.
    max_rows = views.count() + 4 * plan_periods.count()
    return (
        repartition_by_key(events, "user_id", max_rows)
        .distinct()
        .withColumn("plan_name", last("plan_name", ignorenulls=True).over(user_window))
        .where(col("step") == 2)
        .fillna("none", ["plan_name"])
        .withColumn("month_start", month_start(col("day")))
        .groupBy("user_id", *group_cols)
        .agg(*sum_exprs)
        .groupBy(group_cols)
        .agg(*sum_exprs, count("user_id").alias("viewer_count"))
        .select(*group_cols, "view_count", "viewer_count", avg_completion)
    )
