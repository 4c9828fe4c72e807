"""Merge plan change requests into the users' plan history table (SCD Type 2)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    lag,
    lead,
    lit,
    max_by,
    struct,
    to_date,
)

from reelspark.jobs.deliveries import unhandled
from reelspark.jobs.subscriptions import REQUEST_ORDER
from reelspark.operators.changes import update_where
from reelspark.operators.joins import skew_safe_join
from reelspark.reports.periods import END, START
from reelspark.schema import PLANS
from reelspark.sources.warehouse import Changes, Warehouse

PERIODS = "plan_periods"
OPENING = "opening_periods"
MERGED = "merged_requests"
OPEN_END = date(5999, 12, 31)


def apply_plan_requests(periods: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply valid requests to the plan history and label each period with a `row_state`.

    Only a user's latest request per day is used. It creates an 'opened' period if it is their first
    or changes their plan. The user's earliest request date is the cutoff: existing periods starting
    on or after it are dropped, those overlapping it are 'closed' on the previous day, and all
    others are 'kept'.
    """
    # There is one row per user and day, so the number of days bounds each window partition's size.
    window = Window.partitionBy("user_id").orderBy(START)
    request_date = to_date("requested_at")
    new_periods = (
        requests.groupBy("user_id", request_date.alias(START))
        .agg(max_by("new_subscription", struct(*REQUEST_ORDER)).alias("plan_name"))
        .withColumn(
            "unchanged", col("plan_name").eqNullSafe(lag("plan_name").over(window))
        )
        .where(~col("unchanged"))
        .withColumn(END, coalesce(date_sub(lead(START).over(window), 1), lit(OPEN_END)))
        .withColumn("row_state", lit("opened"))
    )
    cutoff = col("cut")
    cutoffs = requests.groupBy("user_id").agg(F.min(request_date).alias("cut"))
    is_superseded = (col(START) >= cutoff).eqNullSafe(True)
    retained_periods = skew_safe_join(periods, cutoffs, "user_id", "left").where(
        ~is_superseded
    )
    updated_periods = update_where(
        retained_periods.withColumn("row_state", lit("kept")),
        coalesce(END, cutoff) >= cutoff,
        {END: date_sub(cutoff, 1), "row_state": lit("closed")},
    )
    columns = ["user_id", "plan_name", START, END, "row_state"]
    return updated_periods.select(columns).union(new_periods.select(columns))


def merge_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Merge valid requests from known users into `plan_periods` and return that table.

    The initial periods are stored as a baseline. Each user in a batch is recomputed from that
    baseline and all their requests, so the result is independent of batching and arrival order.
    """
    valid = requests.where(col("new_subscription").isin(*PLANS)).dropna(
        subset="requested_at"
    )
    matched = skew_safe_join(
        valid, warehouse.read("users"), "user_id", "left_semi"
    ).select(valid.columns)
    new_requests = warehouse.stage(
        unhandled(warehouse, matched, "request_id", [MERGED])
    )
    if warehouse.has(OPENING):
        affected_users = warehouse.read(new_requests).select("user_id").distinct()
        baseline, prior_requests = (
            skew_safe_join(warehouse.read(name), affected_users, "user_id", "left_semi")
            for name in (OPENING, MERGED)
        )
        recomputed = apply_plan_requests(
            baseline, prior_requests.unionByName(warehouse.read(new_requests))
        )
        unaffected = skew_safe_join(
            warehouse.read(PERIODS), affected_users, "user_id", "left_anti"
        )
        tables = {PERIODS: unaffected.unionByName(recomputed)}
    else:
        baseline = warehouse.read(PERIODS)
        tables = {
            OPENING: baseline,
            PERIODS: apply_plan_requests(baseline, warehouse.read(new_requests)),
        }
    warehouse.commit(Changes(replace=tables, append={MERGED: new_requests}))
    return warehouse.read(PERIODS)
