"""Append movies from raw CSV files to the catalogue, enforcing the table's constraints."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    length,
    monotonically_increasing_id,
    struct,
    transform,
    xxhash64,
)

from reelspark.functions.text import strip_space
from reelspark.functions.times import instant
from reelspark.jobs.movie_feed import (
    FEED_FIELDS,
    parse_feed,
    split_fields,
    unquote_field,
)
from reelspark.operators.changes import next_id
from reelspark.operators.constraints import fails_check, first_failure
from reelspark.operators.joins import skew_safe_join
from reelspark.operators.ordering import with_row_number
from reelspark.schema import MOVIES
from reelspark.sources.scratch import materialize
from reelspark.sources.warehouse import Changes, Warehouse

INSERTED = "inserted_records"
REFUSED = "refused_records"


def append_catalogue(warehouse: Warehouse, csv_path: str, now: datetime) -> DataFrame:
    """Append the valid records of a CSV file or folder to `movies`, assigning the next ids.

    Each file has a header row and one record per line. Records are numbered across files in
    filename order and stored in `inserted_records` or, with their raw text, in `refused_records`.
    Previously ingested files are detected by content hash and skipped.

    Returns every record processed so far with its status and, if inserted, its movie columns.
    """
    lines = _read_file_lines(warehouse.spark, csv_path)
    files = _get_file_metadata(lines)
    first_record_no = 1
    if warehouse.has(INSERTED):
        processed = _read_processed_records(warehouse)
        files = files.join(
            processed.select("content").distinct(), "content", "left_anti"
        )
        first_record_no = next_id(processed, "record_no")
    new_lines = skew_safe_join(lines, files, "file").where(
        col("place") != col("header_place")
    )
    records = with_row_number(
        new_lines, ["file", "block", "place"], "record_no", first_record_no
    )

    rating = col("imdb_rating").try_cast(MOVIES.field("imdb_rating").data_type)
    rating_overflows = col("imdb_rating").isNotNull() & rating.isNull()
    failures = {
        "unreadable": col("reason").isNotNull(),
        "long_title": length("title") > MOVIES.field("title").max_length,
        "bad_year": fails_check(MOVIES, "release_year", now),
        "bad_duration": fails_check(MOVIES, "duration_minutes", now),
        "bad_rating": fails_check(MOVIES, "imdb_rating", now) | rating_overflows,
    }
    validated = (
        parse_feed(records, col("places"), rating_type="decimal(12,1)")
        .withColumns(
            {"status": first_failure(failures, "inserted"), "imdb_rating": rating}
        )
        .drop("block", "place", "header_place", "places")
    )
    accepted, rejected = warehouse.stage_split(validated, col("status") == "inserted")
    first_id = (
        next_id(warehouse.read("movies"), "movie_id") if warehouse.has("movies") else 1
    )
    new_movies = (
        warehouse.read(accepted)
        .drop("csv_line", "reason")
        .withColumn("created_at", instant(now))
    )
    inserted = warehouse.stage(
        with_row_number(new_movies, ["record_no"], "movie_id", first_id)
    )
    tables = {
        "movies": inserted.select(*MOVIES.columns),
        INSERTED: inserted,
        REFUSED: rejected.select(
            "record_no", "status", "reason", "csv_line", "file", "content"
        ),
    }
    warehouse.commit(Changes(append=tables))
    return _read_processed_records(warehouse).select(
        "record_no", "status", *MOVIES.columns
    )


def _read_processed_records(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(INSERTED).unionByName(
        warehouse.read(REFUSED), allowMissingColumns=True
    )


def _read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read non-empty lines. (`file`, `block`, `place`) orders them regardless of partitioning."""
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("csv_line"),
    )
    return materialize(lines.where(col("csv_line") != ""))


def _get_file_metadata(lines: DataFrame) -> DataFrame:
    """Return each file's header position, column indices (`places`) and `content` hash."""
    header = F.min(struct("block", "place", "csv_line"))
    names = transform(
        split_fields(header.csv_line), lambda name: strip_space(unquote_field(name))
    )
    field_indices = [
        array_position(names, name).cast("int") - 1 for name in FEED_FIELDS
    ]
    files = materialize(
        lines.groupBy("file").agg(
            header.place.alias("header_place"),
            array(*field_indices).alias("places"),
            F.sum(xxhash64("csv_line").cast("decimal(38,0)")).alias("content"),
        )
    )
    if invalid_file := files.where(array_min("places") < 0).first():
        raise ValueError(
            f"the header of {invalid_file.file} must name {', '.join(FEED_FIELDS)}"
        )
    return files
