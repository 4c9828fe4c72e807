from datetime import datetime
from pathlib import Path

import pytest

from reelspark.plans import quality
from reelspark.schema import BASE_TABLES
from tests.support import records, rows


def test_schema_metadata(spark, data_dir):
    metadata = {
        row[:2]: row[2:] for row in rows(quality.schema_metadata(spark, data_dir))
    }
    unsized = (None, None, None)
    assert len(metadata) == 40
    assert metadata["users", "user_id"] == (1, "bigint", False, None, *unsized)
    assert metadata["users", "subscription_type"] == (
        6,
        "string",
        False,
        None,
        20,
        None,
        None,
    )
    assert metadata["users", "registration_date"] == (
        5,
        "date",
        False,
        "current_date",
        *unsized,
    )
    assert metadata["movies", "imdb_rating"] == (7, "decimal", True, None, None, 2, 1)
    assert metadata["movies", "release_year"] == (4, "int", True, None, *unsized)
    assert metadata["devices", "is_active"] == (7, "boolean", True, "true", *unsized)
    expected_start_time = (5, "timestamp_ntz", False, "current_timestamp", *unsized)
    assert metadata["viewing_history", "start_time"] == expected_start_time


def test_dataset_size(spark, data_dir):
    expected = {}
    for name in BASE_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        files = path.glob("*.parquet") if path.is_dir() else [path]
        expected[name] = (
            len(records(data_dir, name)),
            sum(file.stat().st_size for file in files),
        )
    expected["total"] = tuple(map(sum, zip(*expected.values())))
    assert {
        row[0]: row[1:3] for row in rows(quality.dataset_size(spark, data_dir))
    } == expected


def test_column_profile(spark, data_dir):
    def to_str(value):
        if isinstance(value, datetime):
            return value.isoformat(" ", "microseconds")
        return str(value).lower() if isinstance(value, bool) else str(value)

    tables = {name: records(data_dir, name) for name in BASE_TABLES}
    profile = rows(quality.column_profile(spark, data_dir))
    assert len(profile) == 40
    for name, column, *stats, distinct_count in profile:
        values = [record[column] for record in tables[name]]
        unique = set(values) - {None}
        assert stats == [
            len(values),
            values.count(None),
            to_str(min(unique)),
            to_str(max(unique)),
        ]
        assert distinct_count == pytest.approx(len(unique), rel=0.05, abs=2)
