"""Validate and update users' stored preference documents."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    lit,
    map_keys,
    max_by,
    struct,
    to_json,
    when,
)

from reelspark.functions import json_values as J
from reelspark.jobs.deliveries import overtaken, unhandled
from reelspark.operators.aggregates import count_by
from reelspark.operators.changes import update_from
from reelspark.operators.constraints import first_failure
from reelspark.operators.joins import flag_matches, skew_safe_join
from reelspark.reports.preferences import patch_preferences, with_document
from reelspark.schema import PREFERENCE_EDITS
from reelspark.session import repartition_if_small
from reelspark.sources.scratch import materialize
from reelspark.sources.warehouse import Changes, TableFiles, Warehouse

ACCEPTED = "accepted_edits"
REJECTED = "rejected_edits"
EDIT_ORDER = ["edited_at", "edit_id"]


def backfill_documents(warehouse: Warehouse) -> DataFrame:
    """Backfill `users.preferences_json` with canonical JSON where the raw text is a JSON object.

    Rows with status 'invalid' or 'not_object' are copied to `preferences_quarantine`. Returns each
    user's status, document and key count.
    """
    users = warehouse.read("users").drop("preferences_json")
    failures = {
        "missing": col("preferences").isNull(),
        "invalid": col("value").isNull(),
        "not_object": col("key_count").isNull(),
    }
    status, value = col("status"), col("value")
    validated = (
        J.with_parsed_json(repartition_if_small(users), "preferences", "value")
        .withColumn("key_count", array_size(map_keys(J.members(value))))
        .withColumn("status", first_failure(failures, "ok"))
        .withColumn(
            "preferences_json", when(status == "ok", J.to_canonical_json(value))
        )
    )
    staged = warehouse.stage(validated.drop("value"))
    staged_users = warehouse.read(staged)
    quarantined = staged_users.where(status.isin("invalid", "not_object"))
    tables = {
        "users": staged.select(*users.columns, "preferences_json"),
        "preferences_quarantine": quarantined.select(
            "user_id", "status", "preferences"
        ),
    }
    warehouse.commit(Changes(replace=tables))
    return staged_users.select("user_id", "status", "preferences_json", "key_count")


def stage_edits(warehouse: Warehouse, edits: DataFrame) -> dict[str, TableFiles]:
    """Validate and stage edits as `accepted_edits` or `rejected_edits`. Requires `user_known`."""
    edit_type = col("edit_type")
    value = col("value")
    failures = {
        "unknown_user": ~col("user_known"),
        "unknown_type": ~edit_type.isin("replace", "set", "drop").eqNullSafe(True),
        "missing_key": (edit_type != "replace") & col("pref_key").isNull(),
        "invalid_json": (edit_type != "drop") & value.isNull(),
        "not_object": (edit_type == "replace") & J.members(value).isNull(),
    }
    validated = J.with_parsed_json(edits, "pref_value", "value").select(
        *PREFERENCE_EDITS.columns, first_failure(failures, "accepted").alias("status")
    )
    accepted, rejected = warehouse.stage_split(validated, col("status") == "accepted")
    return {ACCEPTED: accepted.select(*PREFERENCE_EDITS.columns), REJECTED: rejected}


def compute_edited_documents(users: DataFrame, accepted_edits: DataFrame) -> DataFrame:
    """Return each user's `preferences` as canonical JSON with accepted edits applied in time order.

    Edits are not replayed individually. Only a user's latest 'replace' and the latest subsequent
    'set' or 'drop' per key matter, so two aggregations compact an edit log of any length. 'set' and
    'drop' have no effect on a missing document.
    """
    sort_key = struct(*EDIT_ORDER)
    is_replace = col("edit_type") == "replace"
    replacements = (
        accepted_edits.where(is_replace)
        .groupBy("user_id")
        .agg(
            F.max(sort_key).alias("replaced_at"),
            max_by("pref_value", sort_key).alias("whole"),
        )
    )
    new_value = when(col("edit_type") == "set", col("pref_value"))
    latest_per_key = (
        accepted_edits.where(~is_replace)
        .groupBy("user_id", col("pref_key").alias("key"))
        .agg(
            F.max(sort_key).alias("changed_at"),
            max_by(new_value, sort_key).alias("text"),
        )
    )
    changes = skew_safe_join(
        latest_per_key, replacements.drop("whole"), "user_id", "left"
    ).where(col("replaced_at").isNull() | (col("changed_at") > col("replaced_at")))

    base_documents = with_document(
        users.join(replacements, "user_id", "left").select(
            "user_id", coalesce("whole", "preferences").alias("preferences")
        )
    )
    has_document = col("document").isNotNull().alias("has_document")
    base_members = base_documents.select(
        "user_id", has_document, explode_outer(J.members(col("document")))
    ).select("user_id", "has_document", "key", to_json("value").alias("text"))
    # collect_list skips dropped keys, so its size is bounded by the final document.
    member = concat(J.quote_json_string(col("key")), lit(":"), "text")
    document = concat(lit("{"), array_join(collect_list(member), ","), lit("}"))
    merged = (
        base_members.unionByName(changes, allowMissingColumns=True)
        .groupBy("user_id", "key")
        .agg(
            max_by("text", col("changed_at").isNotNull()).alias("text"),
            bool_or("has_document").alias("has_document"),
        )
        .groupBy("user_id")
        .agg(when(bool_or("has_document"), document).alias("preferences"))
    )
    return merged.withColumn(
        "preferences", J.to_canonical_json(J.parse_json_exact(col("preferences")))
    )


def update_user_documents(users: DataFrame, documents: DataFrame) -> DataFrame:
    """Update users' `preferences` from `documents`, and `preferences_json` if it exists."""
    if "preferences_json" in users.columns:
        documents = documents.withColumn("preferences_json", col("preferences"))
    return update_from(users, documents, "user_id")


def store_patch(
    warehouse: Warehouse, updates: Mapping[str, object], drop_keys: Collection[str]
) -> DataFrame:
    """Apply the same patch to every document in `users` and return the `patch_preferences` result.

    The original text is preserved if the patch has no effect or the text is not a valid document.
    """
    users = warehouse.read("users")
    patched = materialize(patch_preferences(users, updates, drop_keys))
    changed = patched.where("changed").drop("changed")
    warehouse.commit(Changes(replace={"users": update_user_documents(users, changed)}))
    return patched


def apply_edits(warehouse: Warehouse, edits: DataFrame) -> DataFrame:
    """Merge unprocessed edits into the preference documents in `users`.

    When an edit arrives late, the edits that follow it are reapplied. This is equivalent to
    in-order processing, because no edit depends on the value it overwrites.

    Returns each user's final document with cumulative counts of accepted and rejected edits.
    """
    users = warehouse.read("users")
    new_edits = unhandled(warehouse, edits, "edit_id", [ACCEPTED, REJECTED])
    staged = stage_edits(
        warehouse, flag_matches(new_edits, users, "user_id", "user_known")
    )
    accepted = warehouse.read(staged[ACCEPTED])
    if warehouse.has(ACCEPTED):
        accepted = accepted.union(
            overtaken(warehouse.read(ACCEPTED), accepted, EDIT_ORDER)
        )
    documents = compute_edited_documents(users, accepted)
    warehouse.commit(
        Changes(
            replace={"users": update_user_documents(users, documents)}, append=staged
        )
    )
    return (
        warehouse.read("users")
        .select("user_id", "preferences")
        .join(
            count_by(warehouse.read(ACCEPTED), "user_id", "accepted_edits"),
            "user_id",
            "left",
        )
        .join(
            count_by(warehouse.read(REJECTED), "user_id", "rejected_edits"),
            "user_id",
            "left",
        )
        .fillna(0, ["accepted_edits", "rejected_edits"])
    )
