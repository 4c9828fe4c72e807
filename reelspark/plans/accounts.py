"""Entry points for reports on users, subscription plans, devices and payment methods."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from reelspark.plans import SNAPSHOT_TIME
from reelspark.reports import accounts, periods, sharing
from reelspark.schema import SERVICE_LAUNCH_DATE
from reelspark.sources.tables import DataFolder


def premium_users_since(
    spark: SparkSession, data_dir: str, *, after: date = date(2023, 1, 1)
) -> DataFrame:
    """Return premium users who registered after the given date."""
    return accounts.users_registered_after(
        DataFolder(spark, data_dir).users, "premium", after
    )


def users_by_subscription(
    spark: SparkSession, data_dir: str, *, plan: str = "premium"
) -> DataFrame:
    """Return the users on a subscription plan, with row numbers assigned newest first."""
    return accounts.users_by_subscription(DataFolder(spark, data_dir).users, plan)


def users_by_email_domain(
    spark: SparkSession, data_dir: str, *, domain: str = "postbox.example"
) -> DataFrame:
    """Return users with an email address at the given domain."""
    return accounts.users_by_email_domain(DataFolder(spark, data_dir).users, domain)


def users_with_active_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with at least one active device."""
    data = DataFolder(spark, data_dir)
    return accounts.users_with_active_device(data.users, data.devices)


def users_without_active_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with no active device. A purge would delete these users."""
    data = DataFolder(spark, data_dir)
    return accounts.users_without_active_device(data.users, data.devices)


def basic_user_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment methods of users on the basic plan."""
    data = DataFolder(spark, data_dir)
    return accounts.payment_methods_on_plan(data.payment_methods, data.users, "basic")


def payment_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category and owner of each payment method."""
    data = DataFolder(spark, data_dir)
    return accounts.payment_categories(data.payment_methods, data.users)


def subscription_profile(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Summarize user count and account tenure per subscription plan."""
    return accounts.subscription_profile(DataFolder(spark, data_dir).users, now.date())


def password_strength_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which strength rules each signup password passes."""
    return accounts.password_strength(DataFolder(spark, data_dir).signups)


def password_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the signup passwords that fail each strength rule."""
    return accounts.password_rule_failures(DataFolder(spark, data_dir).signups)


def plan_billing_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges where each user's plan periods and billing periods overlap."""
    data = DataFolder(spark, data_dir)
    return periods.plan_billing_overlap(data.plan_periods, data.billing_periods)


def plan_period_audit(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find gaps, overlaps and inverted date ranges in each user's plan history."""
    plan_periods = DataFolder(spark, data_dir).plan_periods
    return periods.plan_period_audit(plan_periods, SERVICE_LAUNCH_DATE, now.date())


def plan_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve overlaps in each user's plan history and merge adjacent periods on the same plan."""
    return periods.plan_timeline(DataFolder(spark, data_dir).plan_periods)


def concurrent_views_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrently playing devices per account."""
    return sharing.concurrent_devices_peak(DataFolder(spark, data_dir).viewing_history)


def shared_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by shared devices."""
    data = DataFolder(spark, data_dir)
    return sharing.shared_device_groups(data.users, data.devices, data.viewing_history)
