"""Entry points for querying and updating users' JSON preference documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from reelspark.jobs.preferences import apply_edits, backfill_documents, store_patch
from reelspark.plans import open_target_warehouse
from reelspark.reports import preferences
from reelspark.session import repartition_if_small
from reelspark.sources.tables import DataFolder

DEFAULT_PATCH = MappingProxyType(
    {"parental_control": {"enabled": True, "level": "pg13"}, "quality": "4k"}
)


def _read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(DataFolder(spark, data_dir).users)


def preference_notification_fragment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each user's notification settings as JSON."""
    return preferences.notification_settings(_read_users(spark, data_dir))


def preference_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each user's language, email notification setting and first favourite genre."""
    return preferences.preference_values(_read_users(spark, data_dir))


def preference_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each user has notification settings, push settings and action as a favourite."""
    return preferences.preference_flags(_read_users(spark, data_dir))


def preference_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each preference document into one row per top-level key."""
    return preferences.preference_entries(_read_users(spark, data_dir))


def preferences_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten preferences into one row per setting, including nested settings."""
    return preferences.flatten_preferences(_read_users(spark, data_dir))


def favorite_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and favourite genre."""
    return preferences.favorite_genre_rows(_read_users(spark, data_dir))


def favorite_genre_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare users' stated favourite genres with what they watch and complete."""
    data = DataFolder(spark, data_dir)
    users = _read_users(spark, data_dir)
    return preferences.favorite_genre_match(users, data.movies, data.viewing_history)


def preference_bulk_patch(
    spark: SparkSession,
    data_dir: str,
    *,
    updates: Mapping[str, object] = DEFAULT_PATCH,
    drop_keys: Sequence[str] = ("autoplay",),
    target: str | None = None,
) -> DataFrame:
    """Set and drop the given keys in every document, writing the result only if `target` is set."""
    if target:
        return store_patch(
            open_target_warehouse(spark, data_dir, target, ["users"]),
            updates,
            drop_keys,
        )
    return preferences.patch_preferences(
        _read_users(spark, data_dir), updates, drop_keys
    )


def preferences_column_backfill(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Backfill a validated JSON column on the users table and quarantine invalid documents."""
    return backfill_documents(open_target_warehouse(spark, data_dir, target, ["users"]))


def preference_edits_apply(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Merge the edit log into users' preference documents."""
    warehouse = open_target_warehouse(spark, data_dir, target, ["users"])
    return apply_edits(warehouse, DataFolder(spark, data_dir).preference_edits)
