"""Tests comparing the multi-feed replay stream with a sequential reference implementation."""

import random
import re
import time
from datetime import datetime

import pytest

from reelspark.plans.streams import service_change_replay_stream
from reelspark.schema import PLANS, SERVICE_LAUNCH_DATE, TABLES
from reelspark.sources.warehouse import Warehouse
from reelspark.streaming.replay import FEEDS
from tests.plain_json import apply_edit, document, plain
from tests.support import (
    NOW,
    assert_same_rows,
    records,
    stopped_after_commit,
    stopped_before_commit,
    write_tables,
)

STATIC_TABLES = ("users", "movies", "devices")


class ReferenceService:
    """In-memory service with one handler per feed that applies an event and returns its status."""

    def __init__(self, data_dir):
        self.users, self.movies, self.devices = (
            {row[TABLES[name].key]: row for row in records(data_dir, name)}
            for name in STATIC_TABLES
        )
        self.history = []
        self.reviews = {}
        self.log = []
        self.outcomes = []

    def handle(self, feed, event):
        status = getattr(self, feed)(event)
        user_id = max(self.users) if status == "created" else event.get("user_id")
        event_key = (feed, event[TABLES[feed].key], event[FEEDS[feed].time])
        self.outcomes.append((*event_key, user_id, status))

    def signups(self, signup):
        signup_date = signup["registration_date"] or NOW.date()
        plan = (
            "basic"
            if signup["subscription_type"] is None
            else signup["subscription_type"]
        )
        if signup["email"] is None or signup["full_name"] is None:
            return "missing_value"
        if not re.search(r"@.*\.", signup["email"], re.DOTALL):
            return "bad_email"
        if not SERVICE_LAUNCH_DATE <= signup_date <= NOW.date():
            return "bad_date"
        if plan not in PLANS:
            return "bad_subscription"
        if any(user["email"] == signup["email"] for user in self.users.values()):
            return "duplicate_email"
        user_id = max(self.users) + 1
        values = (
            user_id,
            signup["email"],
            "temp_password_hash",
            signup["full_name"],
            signup_date,
            plan,
        )
        columns = TABLES["users"].columns
        self.users[user_id] = dict(
            zip(columns, (*values, signup["submitted_at"], None))
        )
        return "created"

    def subscription_requests(self, request):
        request_id, user_id, new_plan, requested_at, requested_by = request.values()
        if user_id not in self.users:
            return "user_not_found"
        if new_plan not in PLANS:
            return "invalid_type"
        if (old_plan := self.users[user_id]["subscription_type"]) not in (
            None,
            new_plan,
        ):
            self.log.append(
                (request_id, user_id, old_plan, new_plan, requested_at, requested_by)
            )
        self.users[user_id]["subscription_type"] = new_plan
        return "applied"

    def preference_edits(self, edit):
        user = self.users.get(edit["user_id"])
        accepted, updated_preferences = apply_edit(
            user and document(user["preferences"]), edit
        )
        if not (user and accepted):
            return "rejected"
        user["preferences"] = plain(updated_preferences)
        return "accepted"

    def viewing_history(self, view):
        _, user_id, movie_id, device_id, start, end, percentage, arrival_time = (
            view.values()
        )
        if None in (user_id, movie_id, device_id, start, percentage):
            return "missing_value"
        if max(start, arrival_time or NOW) > NOW or (end or start) < start:
            return "bad_time"
        if not 0 <= percentage <= 100:
            return "bad_percentage"
        if foreign_key_error := self.unknown_parent(view):
            return foreign_key_error
        self.history.append(view)
        device = self.devices[device_id]
        login_date = (arrival_time or NOW).date()
        if device_id != 0:
            device["last_login_date"] = max(
                device["last_login_date"] or login_date, login_date
            )
        return "accepted"

    def user_reviews(self, review):
        review_key = review["user_id"], review["movie_id"]
        if None in (*review_key, review["rating"]):
            return "missing_value"
        if not 1 <= review["rating"] <= 10:
            return "bad_rating"
        if foreign_key_error := self.unknown_parent(review):
            return foreign_key_error
        return (
            "loaded"
            if self.reviews.setdefault(review_key, review) is review
            else "duplicate"
        )

    def unknown_parent(self, event):
        for name, by_id in (
            ("user", self.users),
            ("movie", self.movies),
            ("device", self.devices),
        ):
            if f"{name}_id" in event and event[f"{name}_id"] not in by_id:
                return f"unknown_{name}"
        return None


def load_events_in_time_order(data_dir, feeds=tuple(FEEDS)):
    events = {
        (event[FEEDS[feed].time] or datetime.max, rank, event[TABLES[feed].key]): (
            feed,
            event,
        )
        for rank, feed in enumerate(feeds)
        for event in records(data_dir, feed)
    }
    return [events[sort_key] for sort_key in sorted(events)]


def assert_matches_reference_service(spark, result, target, data_dir, events):
    service = ReferenceService(data_dir)
    for feed, event in events:
        service.handle(feed, event)
    outcomes = [
        (
            (*row[:4], "rejected")
            if row.feed == "preference_edits" and row[4] != "accepted"
            else row
        )
        for row in result.collect()
    ]
    assert_same_rows(outcomes, service.outcomes)
    warehouse = Warehouse(spark, target)
    assert_same_rows(warehouse.read("users"), service.users.values())
    assert_same_rows(warehouse.read("devices"), service.devices.values())
    assert_same_rows(warehouse.read("viewing_history"), service.history)
    assert_same_rows(warehouse.read("user_reviews"), service.reviews.values())
    assert_same_rows(warehouse.read("plan_change_log"), service.log)


@pytest.fixture
def deliver(spark, odd_dir, tmp_path, target):
    """Return a function that appends events to initially empty feeds and runs the stream."""
    input_dir = write_tables(
        tmp_path / "inbox", {name: records(odd_dir, name) for name in STATIC_TABLES}
    )

    def append_and_run(events):
        write_tables(
            input_dir,
            {name: [e for feed, e in events if feed == name] for name in FEEDS},
        )
        return service_change_replay_stream(spark, input_dir, target=target)

    return append_and_run


def test_single_batch_matches_reference(spark, data_dir, target):
    result = service_change_replay_stream(spark, data_dir, target=target)
    assert_matches_reference_service(
        spark, result, target, data_dir, load_events_in_time_order(data_dir)
    )


def test_batches_with_redelivery_and_restarts(spark, odd_dir, target, deliver):
    events = load_events_in_time_order(odd_dir)
    deliver(events[:500])
    with stopped_before_commit():
        deliver(events[400:1100])
    with stopped_after_commit():
        deliver([])
    assert_matches_reference_service(
        spark, deliver(events[1000:]), target, odd_dir, events
    )


def test_late_requests_and_edits_apply_in_event_time_order(
    spark, odd_dir, target, deliver
):
    events = load_events_in_time_order(
        odd_dir, ["subscription_requests", "preference_edits"]
    )
    shuffled = random.Random(4).sample(events, len(events))
    deliver(shuffled[:300])
    assert_matches_reference_service(
        spark, deliver(shuffled[300:]), target, odd_dir, events
    )


def test_lagging_feed_does_not_change_results(spark, odd_dir, tmp_path, target):
    events = load_events_in_time_order(odd_dir)
    input_dir = write_tables(
        tmp_path / "inbox",
        {name: records(odd_dir, name) for name in TABLES if name != "signups"},
    )
    signups = [event for feed, event in events if feed == "signups"]
    for batch in (signups[:1], signups[1:]):
        write_tables(input_dir, {"signups": batch})
        # Files are processed in modification-time order, so their timestamps must differ.
        time.sleep(0.05)
    result = service_change_replay_stream(
        spark, input_dir, files_per_batch=1, target=target
    )
    new_user_events_df = result.where(
        result.user_id > max(user["user_id"] for user in records(odd_dir, "users"))
    )
    assert not new_user_events_df.where(
        "status IN ('applied', 'accepted', 'loaded')"
    ).isEmpty()
    assert_matches_reference_service(spark, result, target, odd_dir, events)
