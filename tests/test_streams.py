"""Streams must converge to the batch result regardless of input batching, order or restarts."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from reelspark.plans import load_equivalent_sql, streams
from reelspark.sources.tables import DataFolder
from reelspark.sources.warehouse import Warehouse
from reelspark.streaming.sessions import SESSIONS, track_sessions
from tests.support import (
    rows,
    write_tables,
)


def test_late_view_merges_sessions_in_running_stream(spark, tmp_path, target):
    def ts(minutes):
        return datetime(2024, 1, 31, 23) + timedelta(minutes=minutes)

    def ingest_views(*intervals):
        views = [
            {
                "view_id": start,
                "user_id": 1,
                "movie_id": 7,
                "start_time": ts(start),
                "end_time": ts(end),
            }
            for start, end in intervals
        ]
        staging_dir = Path(
            write_tables(tmp_path / "outbox", {"viewing_history": views})
        )
        for file in staging_dir.glob("*/*.parquet"):
            file.rename(Path(input_dir) / file.relative_to(staging_dir))
        query.processAllAvailable()
        return rows(warehouse.read(SESSIONS))

    input_dir = write_tables(tmp_path / "inbox", {"viewing_history": []})
    warehouse = Warehouse(spark, target)
    views_stream = DataFolder(spark, input_dir).stream("viewing_history")
    query = track_sessions(views_stream, warehouse, every="100 milliseconds")
    try:
        assert len(ingest_views((0, 10), (100, 110), (141, 150))) == 3
        assert ingest_views((40, 70)) == [
            (1, ts(0), ts(110), 3, 1),
            (1, ts(141), ts(150), 1, 1),
        ]
    finally:
        query.stop()


def test_output_tables_exist_before_first_input_file(spark, tmp_path):
    (tmp_path / "viewing_history.parquet").mkdir()
    assert rows(streams.viewing_sessions_stream(spark, str(tmp_path))) == []
