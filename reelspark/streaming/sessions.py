"""Incremental sessionization of view events that may arrive out of order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from reelspark.jobs.deliveries import unhandled
from reelspark.operators.joins import skew_safe_join
from reelspark.reports.viewing import (
    SESSION_GAP,
    normalize_view_intervals,
    viewing_sessions,
)
from reelspark.sources.scratch import materialize
from reelspark.sources.warehouse import Changes, Warehouse, partition_by_month
from reelspark.streaming.runner import follow

SESSIONS = "viewing_sessions"
SESSION_VIEWS = "viewing_sessions_views"


def track_sessions(
    views: DataFrame,
    warehouse: Warehouse,
    gap: timedelta = SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain `viewing_sessions` over all views received so far.

    Each batch recomputes only the sessions within `gap` of the time range of a user's new views,
    merging those views in. A late view can therefore extend a session or merge two sessions.
    """

    def process_batch(batch: DataFrame) -> Changes:
        staged_views = warehouse.stage(
            unhandled(warehouse, batch, "view_id", [SESSION_VIEWS])
        )
        intervals = warehouse.read(staged_views)
        affected = None
        if warehouse.has(SESSIONS):
            affected = _find_affected_sessions(warehouse.read(SESSIONS), intervals, gap)
            intervals = intervals.unionByName(
                _get_session_views(warehouse.read(SESSION_VIEWS), affected)
            )
        table = warehouse.stage_upsert(
            SESSIONS,
            viewing_sessions(intervals, gap),
            ["user_id", "session_start"],
            partition_by_month("session_start"),
            deleted=affected,
        )
        return Changes(replace={SESSIONS: table}, append={SESSION_VIEWS: staged_views})

    return follow(
        normalize_view_intervals(views), warehouse, SESSIONS, process_batch, every
    )


def _find_affected_sessions(
    sessions: DataFrame, intervals: DataFrame, gap: timedelta
) -> DataFrame:
    bounds = intervals.groupBy("user_id").agg(
        (F.min("start_time") - lit(gap)).alias("since"),
        (F.max("end_time") + lit(gap)).alias("until"),
    )
    return materialize(
        _filter_overlapping(sessions, "session_start", "session_end", bounds)
    )


def _get_session_views(stored_views: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the views in `sessions`. Each user's sessions must be consecutive."""
    bounds = sessions.groupBy("user_id").agg(
        F.min("session_start").alias("since"), F.max("session_end").alias("until")
    )
    return _filter_overlapping(stored_views, "start_time", "start_time", bounds)


def _filter_overlapping(
    df: DataFrame, start_col: str, end_col: str, bounds: DataFrame
) -> DataFrame:
    """Return the rows that overlap their user's inclusive time range from `since` to `until`."""
    # The global lower bound is pushed down to the scan so that older files are skipped.
    recent = df.where(col(end_col) >= bounds.agg(F.min("since")).scalar())
    overlaps = (col(end_col) >= col("since")) & (col(start_col) <= col("until"))
    return skew_safe_join(recent, bounds, "user_id").where(overlaps).select(df.columns)
