"""Tests for import, export and load jobs."""

import csv
import json
import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import raise_error
from pyspark.sql.types import StructType
from reelspark.jobs import publishing
from reelspark.jobs.movie_feed import FEED_FIELDS, sample_feed
from reelspark.operators.constraints import with_broken_rules
from reelspark.plans import quality, transfers
from reelspark.plans.movies import genre_analysis
from reelspark.schema import BASE_TABLES, MOVIES, USERS
from reelspark.sources.csv_files import read_csv
from reelspark.sources.tables import DataFolder
from reelspark.sources.warehouse import Warehouse
from tests.support import (
    NOW,
    assert_same_rows,
    records,
    rows,
    stopped_before_commit,
    table,
)


def test_unique_constraints_only_consider_otherwise_valid_rows(spark):
    # Synthetic user accounts.
    valid_fields = {
        "password_hash": "x",
        "full_name": "",
        "registration_date": NOW.date(),
        "subscription_type": "basic",
    }
    users = table(
        spark,
        "users",
        {
            **valid_fields,
            "user_id": 1,
            "email": "a@b.example",
            "full_name": None,
            "subscription_type": "",
        },
        {**valid_fields, "user_id": 3, "email": "a@b.example"},
        {**valid_fields, "user_id": 2, "email": "a@b.example"},
        {**valid_fields, "user_id": 4, "email": "c@b.example"},
        {**valid_fields, "user_id": 4, "email": "d@b.example"},
        {**valid_fields, "user_id": None, "email": "e@b.example"},
    )
    validated_df = with_broken_rules(users, USERS, {}, NOW).select(
        "user_id", "broken_rules"
    )
    assert rows(validated_df) == [
        (None, "user_id:not_null"),
        (1, "full_name:not_null, subscription_type:check"),
        (2, ""),
        (3, "email:unique"),
        (4, ""),
        (4, "user_id:unique"),
    ]


def test_reads_csv_with_crlf_line_endings(spark, tmp_path):
    file = tmp_path / "movies.csv"
    file.write_bytes(
        f'{",".join(MOVIES.columns)}\r\n1,"",,,,,7.5,2025-02-28 00:00:00\r\n'.encode()
    )
    expected = [(1, "", None, None, None, None, Decimal("7.5"), NOW)]
    assert rows(read_csv(spark, str(file), MOVIES.schema)) == expected


# Synthetic malformed files.
@pytest.mark.parametrize(
    ("read", "content"),
    [
        (read_csv, ",".join(MOVIES.columns) + "\n1,t,d,recent,g,90,7.0,\n"),
        (
            partial(read_csv, line_breaks=False),
            ",".join(MOVIES.columns) + '\n1,"t\nu",d,,,,,\n',
        ),
        (read_csv, ",".join(reversed(MOVIES.columns)) + "\n,,,,,,,\n"),
    ],
)
def test_read_fails_on_schema_mismatch(spark, tmp_path, read, content):
    (tmp_path / "movies").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read(spark, str(tmp_path / "movies"), MOVIES.schema).collect()


def test_large_csv_is_split_when_multiline_is_disabled(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    lines = [",".join(USERS.columns), *(f'{n},,,"a, ""{n}""",,,,' for n in range(5000))]
    (tmp_path / "users.csv").write_text("\n".join(lines))
    users = read_csv(
        spark, str(tmp_path / "users.csv"), USERS.schema, line_breaks=False
    )
    assert users.rdd.getNumPartitions() > 4
    assert [(row[0], row[3]) for row in rows(users)] == [
        (n, f'a, "{n}"') for n in range(5000)
    ]


def test_catalogue_append_loads_valid_rows_exactly_once(
    spark, odd_dir, tmp_path, target
):
    # Synthetic catalogue lines mapped to their expected load status.
    expected_statuses = {
        '" A, b ",D,1900,1,7.25,"Drama, ,X"': "inserted",
        ",,\\N,\\N,-0.04,\\N": "inserted",
        "t,d,2011.0,90,7,g": "unreadable",
        f"{'😀' * 256},d,1800,90,7,g": "long_title",
        "t,d,2031,0,7,g": "bad_year",
        "t,d,2030,0,7,g": "bad_duration",
        "t,d,2030,9,9.95,g": "bad_rating",
        "t,d,2030,9,-0.05,g": "bad_rating",
    }
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "1.csv").write_text(
        "\n".join([",".join(FEED_FIELDS), *expected_statuses]), encoding="utf-8"
    )
    run_append = partial(
        transfers.catalogue_append,
        spark,
        str(input_dir),
        movies_from=odd_dir,
        target=target,
    )
    with stopped_before_commit():
        run_append()
    run_append()
    header = ",".join(["note", *reversed(FEED_FIELDS)])
    (input_dir / "2.csv").write_text(
        f"{header}\r\n\r\nx,g,9.9{'4' + '9' * 50},5,2000,d,t\r\nx,g,1,5,2000,d"
    )
    result = rows(run_append())

    assert [row[:2] for row in result] == list(
        enumerate([*expected_statuses.values(), "inserted", "unreadable"], 1)
    )
    existing_movies = rows(records(odd_dir, "movies"))
    expected_inserts = [
        (
            existing_movies[-1][0] + 1,
            "A, b",
            "D",
            1900,
            "drama, x",
            1,
            Decimal("7.3"),
            NOW,
        ),
        (existing_movies[-1][0] + 2, "", "", None, None, None, Decimal("0.0"), NOW),
        (existing_movies[-1][0] + 3, "t", "d", 2000, "g", 5, Decimal("9.9"), NOW),
    ]
    assert [row[2:] for row in result if any(row[2:])] == expected_inserts
    assert (
        rows(Warehouse(spark, target).read("movies"))
        == existing_movies + expected_inserts
    )
    (input_dir / "3.csv").write_text("t,d,2000,90,7,g")
    with pytest.raises(ValueError, match="3.csv must name"):
        run_append()


def test_json_export_lines(spark, data_dir):
    def to_json(value):
        if isinstance(value, datetime) and value.microsecond:
            return f'"{value.isoformat().rstrip("0")}"'
        if isinstance(value, date):
            return f'"{value.isoformat()}"'
        return (
            str(value)
            if isinstance(value, Decimal)
            else json.dumps(value, ensure_ascii=False)
        )

    expected = [
        (
            name,
            row[table_def.key],
            "{%s}" % ",".join(f'"{k}":{to_json(v)}' for k, v in row.items()),
        )
        for name, table_def in BASE_TABLES.items()
        for row in records(data_dir, name)
    ]
    assert_same_rows(transfers.json_export_tables(spark, data_dir), expected)


def test_json_dump_and_csv_export_have_the_same_totals(spark, odd_dir):
    assert_same_rows(
        transfers.json_array_dump(spark, odd_dir),
        transfers.csv_export_tables(spark, odd_dir),
    )


def test_reports_run_on_restored_tables(spark, odd_dir, tmp_path, target):
    transfers.json_array_dump(spark, odd_dir, target=str(tmp_path))
    transfers.json_restore(spark, str(tmp_path), target=target)
    for report in (genre_analysis, quality.schema_metadata):
        assert_same_rows(report(spark, target), report(spark, odd_dir))
    assert all(size > 0 for _, _, size, _ in rows(quality.dataset_size(spark, target)))


def test_initial_load_remaps_keys_and_reconciles_row_counts(spark, odd_dir, target):
    first_result = rows(transfers.initial_load_remap(spark, odd_dir, target=target))
    assert (
        rows(transfers.initial_load_remap(spark, odd_dir, target=target))
        == first_result
    )

    warehouse = Warehouse(spark, target)
    skipped_views = rows(warehouse.read("skipped_views"))
    assert {row[-1] for row in skipped_views} == {
        "movie_id",
        "device_id",
        "movie_id, device_id",
    }
    assert {row[:-1] for row in skipped_views} <= set(
        rows(records(odd_dir, "viewing_history"))
    )
    for name, source_count, loaded_count, skipped_count in rows(
        warehouse.read("load_report")
    ):
        assert (
            source_count == len(records(odd_dir, name)) == loaded_count + skipped_count
        )
        assert skipped_count == (len(skipped_views) if name == "viewing_history" else 0)
        if name != "users":
            new_ids, old_ids, *_ = zip(*rows(warehouse.read(name)))
            assert new_ids == tuple(range(1, loaded_count + 1)) and list(
                old_ids
            ) == sorted(old_ids)


def parse_feed_line(line):
    """Return a line's movie fields, or None if malformed (Python reference for the Spark job)."""

    def parse_number(text, pattern, cast):
        if text == "\\N":
            return None
        if (
            not re.fullmatch(pattern, text.strip())
            or not -(2**31) <= int(cast(text)) < 2**31
        ):
            raise ValueError(text)
        return cast(text)

    if '"' in re.sub(r'(?:\A|(?<=,))"(?:[^"]|"")*"(?=,|\Z)', "", line):
        return None
    try:
        title, director, year, minutes, rating, genres, *_ = next(csv.reader([line]))
        year, minutes = (
            parse_number(text, "[+-]?[0-9]+", int) for text in (year, minutes)
        )
        rating = parse_number(rating, r"[+-]?[0-9]+(\.[0-9]+)?", float)
    except ValueError:
        return None
    genre_names = filter(None, map(str.strip, genres.lower().split(",")))
    genres = None if genres == "\\N" else ", ".join(genre_names)
    return title.strip(), director.strip(), year, genres, minutes, rating


def test_movie_feed_load(spark, data_dir, target):
    expected, expected_rejects, movie_id = [], [], 0
    for line_no, line in rows(records(data_dir, "movie_feed")):
        if line and (movie := parse_feed_line(line)):
            movie_id += 1
            expected.append((line_no, True, movie_id, *movie))
        elif line:
            expected.append((line_no, False, *[None] * 7))
            expected_rejects.append((line_no, line))
    assert_same_rows(
        transfers.movie_feed_load(spark, data_dir, target=target), expected
    )
    rejects_df = (
        Warehouse(spark, target).read("feed_rejects").where("reason IS NOT NULL")
    )
    assert_same_rows(rejects_df.drop("reason"), expected_rejects)


def test_feed_sample_is_uniform_and_deterministic(spark, sample_dir):
    lines = [row for row in rows(records(sample_dir, "movie_feed")) if row[1]]
    sample = rows(transfers.movie_feed_sample(spark, sample_dir))
    assert len(set(sample)) == 1000
    quartile_counts = Counter(4 * lines.index(row) // len(lines) for row in sample)
    assert all(180 <= quartile_counts[quartile] <= 320 for quartile in range(4))

    repartitioned_df = DataFolder(spark, sample_dir).movie_feed.repartition(
        5, "csv_line"
    )
    assert rows(sample_feed(repartitioned_df, 1000, seed=1)) == sample
    assert rows(sample_feed(repartitioned_df, 1000, seed=2)) != sample
    assert rows(sample_feed(repartitioned_df, 10**6, seed=1)) == lines


def test_review_load_separates_loaded_and_rejected_reviews(spark, odd_dir, target):
    transfers.review_pair_sample(spark, odd_dir, target=target)
    outcomes = rows(transfers.review_table_load(spark, odd_dir, target=target))
    source_reviews = rows(records(odd_dir, "user_reviews"))
    with_status = [
        (*review, outcome[-1]) for review, outcome in zip(source_reviews, outcomes)
    ]
    warehouse = Warehouse(spark, target)
    assert rows(warehouse.read("user_reviews")) == [
        r[:-1] for r in with_status if r[-1] == "loaded"
    ]
    assert rows(warehouse.read("rejected_reviews")) == [
        r for r in with_status if r[-1] != "loaded"
    ]


@pytest.mark.parametrize(
    "options", [{"reports": ["genre_analysis", "nope"]}, {"plan": "gold"}]
)
def test_report_suite_rejects_invalid_options_before_writing(
    spark, odd_dir, target, options
):
    with pytest.raises(ValueError):
        transfers.report_suite_run(spark, odd_dir, target=target, **options)
    assert not Path(target).exists()


def test_report_suite_lists_failures_and_publishes_other_reports(
    spark, sample_dir, odd_dir, target
):
    report_names = ["avg_release_year", "genre_analysis"]
    transfers.report_suite_run(spark, sample_dir, reports=report_names, target=target)
    previous_rows = rows(Warehouse(spark, target).read("avg_release_year"))

    failing_df = spark.range(1).select(raise_error("broken").cast("int").alias("value"))
    with mock.patch.dict(
        publishing.REPORTS, avg_release_year=lambda tables, plan: failing_df
    ):
        with pytest.raises(publishing.ReportsFailed, match="failed: avg_release_year$"):
            transfers.report_suite_run(
                spark, odd_dir, reports=report_names, target=target
            )
    warehouse = Warehouse(spark, target)
    assert rows(warehouse.read("avg_release_year")) == previous_rows
    assert_same_rows(warehouse.read("genre_analysis"), genre_analysis(spark, odd_dir))
