"""Reports on the users' JSON preference documents.

Text that is not a JSON object is treated as a null document. Duplicate keys keep the last value,
and all JSON output is canonical (see `to_canonical_json`). Documents are parsed inside the JVM.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    map_entries,
    map_filter,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from reelspark.functions import json_values as J
from reelspark.functions.text import distinct_names, genre_set
from reelspark.operators.hot_keys import repartition_by_key, split_hot
from reelspark.operators.joins import skew_safe_join
from reelspark.sources.scratch import materialize


def with_document(users: DataFrame) -> DataFrame:
    """Add a `document` column with the preferences parsed as a VARIANT object, or null."""
    return J.with_parsed_json(users, "preferences", "document", objects_only=True)


def _get_setting(*keys: str) -> Column:
    return J.member(col("document"), *keys)


def notification_settings(users: DataFrame) -> DataFrame:
    """Return each user's notification settings as a JSON fragment of any type."""
    fragment = J.to_canonical_json(_get_setting("notifications")).alias(
        "notifications_settings"
    )
    return with_document(users).select("user_id", "email", fragment)


def preference_values(users: DataFrame) -> DataFrame:
    """Extract each user's language, email notifications and first favourite genre as plain text."""
    settings = {
        "preferred_language": _get_setting("language"),
        "email_notifications": _get_setting("notifications", "email"),
        "primary_genre": J.get_array_element(_get_setting("favorite_genres"), 0),
    }
    text_cols = [J.to_plain_text(col(name)).alias(name) for name in settings]
    return (
        with_document(users)
        .withColumns(settings)
        .select("user_id", "full_name", *text_cols)
    )


def preference_flags(users: DataFrame) -> DataFrame:
    """Flag whether each user has notification and push settings, and action as a favourite genre.

    A key with a JSON null value counts as present. All flags are null if the document is null.
    """
    notifications = col("notifications")
    has_document = col("document").isNotNull()
    settings = {
        "notifications": _get_setting("notifications"),
        "genres": _get_setting("favorite_genres"),
    }
    return (
        with_document(users)
        .withColumns(settings)
        .select(
            "user_id",
            "email",
            when(has_document, notifications.isNotNull()).alias("has_notifications"),
            J.has_entry(notifications, "push").alias("has_push_notifications"),
            when(has_document, J.contains_string(col("genres"), "action")).alias(
                "likes_action"
            ),
        )
    )


def patch_preferences(
    users: DataFrame, updates: Mapping[str, object], drop_keys: Collection[str]
) -> DataFrame:
    """Set and remove top-level keys in every document, and flag the documents that changed."""
    document = col("document")
    return with_document(users).select(
        "user_id",
        J.to_canonical_json(J.patch_object(document, updates, drop_keys)).alias(
            "preferences"
        ),
        J.is_changed_by_patch(document, updates, drop_keys).alias("changed"),
    )


def preference_entries(users: DataFrame) -> DataFrame:
    """Return one row per user and top-level key, with the value as JSON text."""
    entries = explode(J.members(col("document"))).alias(
        "preference_key", "preference_value"
    )
    exploded = with_document(users).select("user_id", entries)
    return exploded.withColumn(
        "preference_value", J.to_canonical_json(col("preference_value"))
    )


def favorite_genre_rows(users: DataFrame) -> DataFrame:
    """Explode each user's favourite genres into plain-text rows with a 1-based position."""
    indexed_genres = posexplode(J.elements(_get_setting("favorite_genres"))).alias(
        "index", "value"
    )
    return (
        with_document(users)
        .select("user_id", "full_name", indexed_genres)
        .select(
            "user_id",
            (col("index") + 1).alias("element_no"),
            "full_name",
            lit("favorite_genre").alias("preference_type"),
            J.to_plain_text(col("value")).alias("genre"),
        )
    )


def flatten_preferences(users: DataFrame) -> DataFrame:
    """Flatten the settings into rows of user, key, JSON value and type in a single scan.

    The types are 'basic' for top-level scalars, 'notification' and 'parental' for the members of
    those two objects, and 'genre' for the favourite genres, each serialized as a JSON string.
    """

    def build_setting(key: Column, value: Column, preference_type: str) -> Column:
        return struct(
            key.alias("preference_key"),
            value.alias("value"),
            lit(preference_type).alias("preference_type"),
        )

    def flatten_members(members: Column, prefix: str, preference_type: str) -> Column:
        return transform(
            map_entries(members),
            lambda entry: build_setting(
                concat(lit(prefix), entry["key"]), entry["value"], preference_type
            ),
        )

    scalars = map_filter(
        J.members(col("document")), lambda _, value: J.is_scalar(value)
    )
    setting_arrays = array(
        flatten_members(scalars, "", "basic"),
        flatten_members(
            J.members(_get_setting("notifications")), "notifications.", "notification"
        ),
        flatten_members(
            J.members(_get_setting("parental_control")), "parental_control.", "parental"
        ),
        transform(
            J.elements(_get_setting("favorite_genres")),
            lambda genre: build_setting(lit("favorite_genres"), genre, "genre"),
        ),
    )
    value = col("value")
    genre_json = when(
        col("preference_type") == "genre", J.quote_json_string(J.to_plain_text(value))
    )
    return (
        with_document(users)
        .select("user_id", inline(flatten(array_compact(setting_arrays))))
        .withColumn(
            "preference_value", genre_json.otherwise(J.to_canonical_json(value))
        )
        .select("user_id", "preference_key", "preference_value", "preference_type")
    )


def favorite_genre_match(
    users: DataFrame, movies: DataFrame, views: DataFrame
) -> DataFrame:
    """Count each user's distinct views that match one of their favourite genres.

    Also reports the mean completion of matching and non-matching views. Users with no favourite
    genres are excluded.
    """
    genre_names = transform(
        J.elements(_get_setting("favorite_genres")), J.string_content
    )
    parsed = with_document(users).select(
        "user_id", distinct_names(genre_names).alias("favorites")
    )
    user_favorites = materialize(parsed).where(size("favorites") > 0)
    genres = movies.select("movie_id", genre_set("genres").alias("genres"))
    is_match = col("matches")
    percentage = col("viewed_percentage")

    def join_regular_users(df: DataFrame) -> DataFrame:
        return (
            repartition_by_key(df, "user_id").distinct().join(user_favorites, "user_id")
        )

    def join_hot_users(df: DataFrame) -> DataFrame:
        return skew_safe_join(df.distinct(), user_favorites, "user_id")

    projected_views = views.select(
        "view_id", "user_id", "movie_id", "viewed_percentage"
    )
    view_stats = (
        skew_safe_join(
            split_hot(projected_views, "user_id", join_regular_users, join_hot_users),
            genres,
            "movie_id",
        )
        .withColumn("matches", arrays_overlap("genres", "favorites").eqNullSafe(True))
        .groupBy("user_id")
        .agg(
            count("*").alias("view_count"),
            count_if(is_match).alias("matching_views"),
            avg(when(is_match, percentage)).alias("matching_completion"),
            avg(when(~is_match, percentage)).alias("other_completion"),
        )
    )
    return (
        user_favorites.select("user_id", size("favorites").alias("favorite_count"))
        .join(view_stats, "user_id", "left")
        .fillna(0, ["view_count", "matching_views"])
    )
