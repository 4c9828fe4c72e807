"""Maintain the plan change log from subscription requests that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from reelspark.jobs.deliveries import unhandled
from reelspark.jobs.subscriptions import (
    REJECTED,
    judge_requests,
    latest_plans,
    with_old_plan,
)
from reelspark.operators.changes import update_from
from reelspark.operators.joins import flag_matches, skew_safe_join
from reelspark.schema import SUBSCRIPTION_REQUESTS
from reelspark.sources.warehouse import (
    Changes,
    TableFiles,
    Warehouse,
    partition_by_month,
)
from reelspark.streaming.runner import follow

ACCEPTED = "accepted_requests"
CHANGE_LOG = "plan_change_log"


def stage_requests(warehouse: Warehouse, requests: DataFrame) -> dict[str, TableFiles]:
    """Validate requests flagged with `user_known` and stage them as accepted or rejected."""
    valid, rejected = warehouse.stage_split(
        judge_requests(requests), col("status") == "applied"
    )
    return {ACCEPTED: valid.select(*SUBSCRIPTION_REQUESTS.columns), REJECTED: rejected}


def stage_change_log(
    warehouse: Warehouse, accepted: DataFrame, initial_users: DataFrame
) -> TableFiles:
    """Stage `plan_change_log` with newly accepted requests merged in event-time order.

    Each user's log is recomputed from their earliest new request onward. Earlier requests only
    determine the plan in effect at that point, which defaults to the plan in `initial_users`.
    """
    plans = initial_users.select("user_id", "subscription_type")
    superseded = None
    if warehouse.has(ACCEPTED):
        cutoffs = accepted.groupBy("user_id").agg(F.min("requested_at").alias("since"))
        history = skew_safe_join(warehouse.read(ACCEPTED), cutoffs, "user_id")
        is_before_cutoff = col("requested_at") < col("since")
        plans = update_from(
            plans, latest_plans(history.where(is_before_cutoff)), "user_id"
        )
        to_reprocess = history.where(~is_before_cutoff).select(accepted.columns)
        superseded = to_reprocess.withColumnRenamed("requested_at", "changed_at")
        accepted = accepted.union(to_reprocess)
    entries = (
        with_old_plan(accepted, plans)
        .where(col("old_subscription") != col("new_subscription"))
        .select(
            "request_id",
            "user_id",
            "old_subscription",
            "new_subscription",
            col("requested_at").alias("changed_at"),
            col("requested_by").alias("changed_by"),
        )
    )
    return warehouse.stage_upsert(
        CHANGE_LOG,
        entries,
        ["request_id"],
        partition_by_month("changed_at"),
        deleted=superseded,
    )


def track_plan_changes(
    requests: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain `plan_change_log`: one row per valid request that changed a known, non-null plan.

    Initial plans are read from the `users` table, which is not modified.
    """

    def process_batch(batch: DataFrame) -> Changes:
        users = warehouse.read("users")
        pending = unhandled(warehouse, batch, "request_id", [ACCEPTED, REJECTED])
        staged = stage_requests(
            warehouse, flag_matches(pending, users, "user_id", "user_known")
        )
        change_log = stage_change_log(
            warehouse, warehouse.read(staged[ACCEPTED]), users
        )
        return Changes(replace={CHANGE_LOG: change_log}, append=staged)

    return follow(requests, warehouse, CHANGE_LOG, process_batch, every)
