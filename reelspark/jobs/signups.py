"""Validate signups and register them as users."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from reelspark.functions.times import instant
from reelspark.jobs.deliveries import unhandled
from reelspark.operators.changes import next_id, update_where, with_defaults
from reelspark.operators.constraints import fails_check, first_failure
from reelspark.operators.duplicates import flag_repeats
from reelspark.operators.joins import flag_matches
from reelspark.operators.ordering import with_row_number
from reelspark.schema import USERS
from reelspark.sources.warehouse import Changes, TableFiles, Warehouse

# Defaults for a new account until the user sets a password or picks a plan.
PLACEHOLDER_HASH = "temp_password_hash"
DEFAULT_PLAN = "basic"

ACCEPTED = "accepted_signups"
REJECTED = "rejected_signups"


def validate_signups(
    signups: DataFrame, users: DataFrame, order_by: Sequence[str], now: datetime
) -> DataFrame:
    """Fill in defaults for optional fields and add a validation `status` column.

    If several valid signups share an email, only the first by `order_by` is accepted.
    """
    defaults = {
        "registration_date": coalesce("registration_date", lit(now.date())),
        "subscription_type": coalesce("subscription_type", lit(DEFAULT_PLAN)),
    }
    failure_conditions = {
        "missing_value": col("email").isNull() | col("full_name").isNull(),
        "bad_email": fails_check(USERS, "email", now),
        "bad_date": fails_check(USERS, "registration_date", now),
        "bad_subscription": fails_check(USERS, "subscription_type", now),
        "duplicate_email": col("taken"),
    }
    user_emails = users.select("email").distinct()
    validated = flag_matches(
        signups.withColumns(defaults), user_emails, "email", "taken"
    ).select(
        *signups.columns, first_failure(failure_conditions, "created").alias("status")
    )
    is_valid = col("status") == "created"
    flagged = flag_repeats(validated, ["email"], struct(*order_by), is_valid, "taken")
    return update_where(flagged, col("taken"), {"status": lit("duplicate_email")}).drop(
        "taken"
    )


def stage_signups(
    warehouse: Warehouse, signups: DataFrame, order_by: Sequence[str], now: datetime
) -> dict[str, TableFiles]:
    """Validate unprocessed signups and stage them for `accepted_signups` and `rejected_signups`.

    Accepted signups get sequential user ids following those in `users`. Passwords are never stored.
    """
    users = warehouse.read("users")
    pending = unhandled(
        warehouse, signups.drop("password_text"), "signup_id", [ACCEPTED, REJECTED]
    )
    validated = validate_signups(pending, users, order_by, now)
    valid, invalid = warehouse.stage_split(validated, col("status") == "created")
    with_ids = with_row_number(
        warehouse.read(valid), order_by, "user_id", next_id(users, "user_id")
    )
    return {ACCEPTED: warehouse.stage(with_ids), REJECTED: invalid}


def build_user_rows(
    accepted: DataFrame, created_at: Column, now: datetime
) -> DataFrame:
    """Build `users` rows from accepted signups."""
    initial_values = {"password_hash": lit(PLACEHOLDER_HASH), "created_at": created_at}
    return with_defaults(accepted.withColumns(initial_values), USERS, now)


def register_users(
    warehouse: Warehouse, signups: DataFrame, now: datetime
) -> DataFrame:
    """Append a user for each valid, unprocessed signup, in arrival order.

    Returns every signup processed so far with its status and, if accepted, a new account summary.
    """
    staged = stage_signups(warehouse, signups, ["signup_id"], now)
    new_users = build_user_rows(warehouse.read(staged[ACCEPTED]), instant(now), now)
    warehouse.commit(Changes(append={**staged, "users": new_users}))

    is_created = col("status") == "created"
    return (
        warehouse.read(ACCEPTED)
        .unionByName(warehouse.read(REJECTED), allowMissingColumns=True)
        .select(
            "signup_id",
            "status",
            "user_id",
            "email",
            when(is_created, PLACEHOLDER_HASH).alias("password_hash"),
            "full_name",
            "registration_date",
            "subscription_type",
            when(is_created, 0).cast("bigint").alias("device_count"),
            when(is_created, 0).cast("bigint").alias("total_views"),
        )
    )
