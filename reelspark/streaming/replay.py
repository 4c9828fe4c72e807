"""Replay all user events as a single stream, updating all tables atomically.

Within a batch, events are applied in event-time order: an account is valid only from its signup
time, the earliest signup claims an email address and a user's earliest review of a movie is kept.
In-order input therefore produces the same tables regardless of batching. Late events are never
dropped. A late subscription request or preference edit is inserted into the user's history at its
event time; a late signup or review loses any conflict with those already accepted.

The feeds do not need to be synchronized. An event that is rejected because its account is not
known yet is revalidated when the signup arrives.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from reelspark.functions.json_values import allow_duplicate_keys
from reelspark.jobs import preferences, reviews, signups
from reelspark.jobs.deliveries import unhandled
from reelspark.jobs.history import ARCHIVE, HISTORY
from reelspark.jobs.subscriptions import latest_plans
from reelspark.operators.changes import update_from, update_where
from reelspark.operators.joins import flag_matches, skew_safe_join, union_all
from reelspark.schema import TABLES
from reelspark.session import run_concurrently
from reelspark.sources.scratch import materialize
from reelspark.sources.warehouse import Changes, TableFiles, Warehouse
from reelspark.streaming import subscriptions, views
from reelspark.streaming.runner import follow

# The initial state of each account, before any request or edit, and the time it is valid from.
INITIAL_USERS = "opening_users"


class Feed(NamedTuple):
    """An event feed's event-time column, accepted and rejected tables, and success status."""

    time: str
    accepted: str
    rejected: str
    success: str


FEEDS = {
    "signups": Feed("submitted_at", signups.ACCEPTED, signups.REJECTED, "created"),
    "subscription_requests": Feed(
        "requested_at", subscriptions.ACCEPTED, subscriptions.REJECTED, "applied"
    ),
    "preference_edits": Feed(
        "edited_at", preferences.ACCEPTED, preferences.REJECTED, "accepted"
    ),
    "viewing_history": Feed("created_at", HISTORY, views.REJECTED, "accepted"),
    "user_reviews": Feed("created_at", reviews.REVIEWS, reviews.REJECTED, "loaded"),
}


def replay_changes(
    streams: Mapping[str, DataFrame],
    warehouse: Warehouse,
    now: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Apply one stream per name in FEEDS to a warehouse that holds users, movies and devices.

    Each batch is a single commit to users, devices, viewing history, reviews, the plan change log
    and the accepted and rejected event tables. Validation rules are evaluated as of `now`, which
    defaults to the batch's processing time. Events with a null timestamp are ordered last.
    """
    allow_duplicate_keys(warehouse.spark)
    events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            streams[name].drop("password_text").select(struct("*").alias(name))
            for name in FEEDS
        ),
    )

    def process_batch(batch: DataFrame) -> Changes:
        batch.persist()
        try:
            return _BatchProcessor(warehouse, batch, now or datetime.now()).changes()
        finally:
            batch.unpersist()

    return follow(events, warehouse, "replay_changes", process_batch, every)


def event_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the feed, ID, event time, user and status of each event processed so far."""
    outcome_dfs = []
    for name, feed in FEEDS.items():
        valid = (
            views.accepted_views(warehouse)
            if name == HISTORY
            else warehouse.read(feed.accepted)
        )
        accepted = valid.withColumn("status", lit(feed.success))
        processed = accepted.unionByName(
            warehouse.read(feed.rejected), allowMissingColumns=True
        )
        outcome_dfs.append(
            processed.select(
                lit(name).alias("feed"),
                col(TABLES[name].key).alias("event_id"),
                col(feed.time).alias("event_time"),
                "user_id",
                "status",
            )
        )
    return union_all(outcome_dfs)


class _BatchProcessor:
    """Process one micro-batch. Signups run first because all other events depend on accounts."""

    def __init__(self, warehouse: Warehouse, events: DataFrame, now: datetime):
        self.warehouse = warehouse
        self.events = events
        self.now = now
        self.reopened: dict[str, DataFrame] = {}

    def changes(self) -> Changes:
        staged_signups = signups.stage_signups(
            self.warehouse,
            self._delivered("signups"),
            ["submitted_at", "signup_id"],
            self.now,
        )
        accepted_signups = self.warehouse.read(staged_signups[signups.ACCEPTED])
        new_users = signups.build_user_rows(
            accepted_signups, col("submitted_at"), self.now
        )
        staged_accounts = self._stage_opening_users(new_users)
        accounts = self._with_earlier(INITIAL_USERS, staged_accounts)
        self._reopen_events_of(new_users)

        steps = (self._requests, self._edits, self._views, self._reviews)
        results = run_concurrently(
            self.warehouse.spark, lambda step: step(accounts), steps
        )
        changes = self._without_reopened(reduce(operator.or_, results.values()))
        return changes | Changes(
            replace={"users": self._stage_users(accounts, new_users, changes.append)},
            append={**staged_signups, INITIAL_USERS: staged_accounts},
        )

    def _reopen_events_of(self, new_users: DataFrame) -> None:
        """Queue events for retry if they were rejected for arriving before the user's signup."""
        for name, feed in FEEDS.items():
            if name != "signups" and self.warehouse.has(feed.rejected):
                rejected = self.warehouse.read(feed.rejected)
                orphaned = rejected.where(
                    col("status").isin("unknown_user", "user_not_found")
                )
                retries = skew_safe_join(
                    orphaned, new_users.select("user_id"), "user_id", "left_semi"
                )
                if not retries.isEmpty():
                    self.reopened[name] = materialize(
                        retries.select(*TABLES[name].columns)
                    )

    def _without_reopened(self, changes: Changes) -> Changes:
        """Return `changes` extended to delete the previous rejections of retried events."""
        replaced = dict(changes.replace)
        appended = dict(changes.append)
        for name, retries in self.reopened.items():
            table = FEEDS[name].rejected
            remaining = self.warehouse.read(table).join(
                retries, TABLES[name].key, "left_anti"
            )
            replaced[table] = remaining.unionByName(
                self.warehouse.read(appended.pop(table))
            )
        return Changes(replaced, appended)

    def _stage_opening_users(self, new_users: DataFrame) -> TableFiles:
        accounts = new_users.withColumn("exists_from", col("created_at"))
        if not self.warehouse.has(INITIAL_USERS):
            accounts = accounts.unionByName(
                self.warehouse.read("users"), allowMissingColumns=True
            )
        return self.warehouse.stage(
            accounts.select(
                "user_id", "subscription_type", "preferences", "exists_from"
            )
        )

    def _requests(self, accounts: DataFrame) -> Changes:
        new_requests = self._fresh("subscription_requests", accounts)
        staged = subscriptions.stage_requests(self.warehouse, new_requests)
        accepted = self.warehouse.read(staged[subscriptions.ACCEPTED])
        change_log = subscriptions.stage_change_log(self.warehouse, accepted, accounts)
        return Changes(replace={subscriptions.CHANGE_LOG: change_log}, append=staged)

    def _edits(self, accounts: DataFrame) -> Changes:
        new_edits = self._fresh("preference_edits", accounts)
        return Changes(append=preferences.stage_edits(self.warehouse, new_edits))

    def _views(self, accounts: DataFrame) -> Changes:
        staged = views.stage_views(
            self.warehouse, self._fresh(HISTORY, accounts), self.now
        )
        accepted = self.warehouse.read(staged[HISTORY])
        devices = views.stage_logins(self.warehouse, accepted, self.now.date())
        return Changes(replace={"devices": devices}, append=staged)

    def _reviews(self, accounts: DataFrame) -> Changes:
        order = struct(
            col("created_at").isNull().alias("undated"), "created_at", "review_id"
        )
        validated = reviews.judge_reviews(
            self._fresh("user_reviews", accounts),
            self.warehouse.read("movies"),
            order,
            self.now,
        )
        if self.warehouse.has(reviews.REVIEWS):
            stored = self.warehouse.read(reviews.REVIEWS)
            flagged = flag_matches(validated, stored, reviews.PAIR, "stored")
            is_duplicate = col("stored") & (col("status") == "loaded")
            validated = update_where(
                flagged, is_duplicate, {"status": lit("duplicate")}
            ).drop("stored")
        return Changes(append=reviews.stage_reviews(self.warehouse, validated))

    def _stage_users(
        self,
        accounts: DataFrame,
        new_users: DataFrame,
        staged: Mapping[str, TableFiles],
    ) -> TableFiles:
        """Stage an upsert of new accounts, plan changes and preference edits into `users`."""

        def get_affected_user_history(table: str) -> tuple[DataFrame, DataFrame]:
            ids = self.warehouse.read(staged[table]).select("user_id").distinct()
            return ids, skew_safe_join(
                self._with_earlier(table, staged[table]), ids, "user_id"
            )

        requester_ids, requests = get_affected_user_history(subscriptions.ACCEPTED)
        editor_ids, edits = get_affected_user_history(preferences.ACCEPTED)
        documents = preferences.compute_edited_documents(
            accounts.join(editor_ids, "user_id"), edits
        )
        affected_users = (
            self.warehouse.read("users")
            .join(requester_ids.union(editor_ids), "user_id", "left_semi")
            .unionByName(new_users, allowMissingColumns=True)
        )
        updates = update_from(affected_users, latest_plans(requests), "user_id")
        updates = preferences.update_user_documents(updates, documents)
        return self.warehouse.stage_patch("users", updates, "user_id")

    def _delivered(self, name: str) -> DataFrame:
        return self.events.where(col(name).isNotNull()).select(f"{name}.*")

    def _fresh(self, name: str, accounts: DataFrame) -> DataFrame:
        """Return a feed's pending events; `user_known` means the account existed at event time."""
        feed = FEEDS[name]
        processed_tables = [
            feed.accepted,
            feed.rejected,
            *([ARCHIVE] if name == HISTORY else []),
        ]
        pending = unhandled(
            self.warehouse, self._delivered(name), TABLES[name].key, processed_tables
        )
        if name in self.reopened:
            pending = pending.unionByName(self.reopened[name], allowMissingColumns=True)
        existing = accounts.select("user_id", "exists_from", lit(True).alias("exists"))
        is_before_signup = (col(feed.time) < col("exists_from")).eqNullSafe(True)
        user_known = (col("exists").isNotNull() & ~is_before_signup).alias("user_known")
        return skew_safe_join(pending, existing, "user_id", "left").select(
            *pending.columns, user_known
        )

    def _with_earlier(self, table: str, staged: TableFiles) -> DataFrame:
        df = self.warehouse.read(staged)
        return (
            df.unionByName(self.warehouse.read(table))
            if self.warehouse.has(table)
            else df
        )
