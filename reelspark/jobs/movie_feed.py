"""Parse and load raw catalogue feed lines as movie records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    substring_index,
    when,
)

from reelspark.functions.text import strip_space, normalize_genre_list
from reelspark.operators.constraints import first_failure
from reelspark.operators.ordering import with_row_number
from reelspark.operators.sampling import sample_rows
from reelspark.session import repartition_if_small
from reelspark.sources.warehouse import Changes, Warehouse

# The fields of a feed line in order, and the null marker for numbers and genre lists.
FEED_FIELDS = (
    "title",
    "director",
    "release_year",
    "duration_minutes",
    "imdb_rating",
    "genres",
)
MISSING = r"\N"

MOVIE_COLUMNS = (
    "title",
    "director",
    "release_year",
    "genres",
    "duration_minutes",
    "imdb_rating",
)

# Spark's CSV parser silently repairs stray quotes, so fields are matched with a strict regex.
_FIELD_AND_COMMA = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


def drop_empty_lines(feed: DataFrame) -> DataFrame:
    return feed.where(col("csv_line") != "")


def sample_feed(feed: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a reproducible random sample of the non-empty lines, including invalid ones."""
    return sample_rows(drop_empty_lines(feed), "line_no", size, seed)


def split_fields(line: Column) -> Column:
    """Split a CSV line into raw fields, stopping at the first quoting error."""
    return regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1)


def parse_feed(
    feed: DataFrame, field_indices: Column | None = None, rating_type: str = "double"
) -> DataFrame:
    """Parse non-empty lines into cleaned fields and a rejection `reason` (null if valid).

    The reason is 'broken_quoting', 'too_few_fields' or a malformed-number code such as
    'bad_release_year'. `field_indices` gives the zero-based index of each of `FEED_FIELDS` and
    defaults to the first six fields. Extra fields are ignored and value ranges are not validated.
    """
    field_indices = (
        lit(list(range(len(FEED_FIELDS)))) if field_indices is None else field_indices
    )
    split_lines = drop_empty_lines(feed).withColumn(
        "fields", split_fields(col("csv_line"))
    )
    raw = split_lines.withColumns(
        {
            f"raw_{name}": unquote_field(get("fields", field_indices[i]))
            for i, name in enumerate(FEED_FIELDS)
        }
    )
    genres = col("raw_genres")
    parsed = raw.withColumns(
        {
            "title": strip_space(col("raw_title")),
            "director": strip_space(col("raw_director")),
            "release_year": _parse_integer(strip_space(col("raw_release_year"))),
            "duration_minutes": _parse_integer(
                strip_space(col("raw_duration_minutes"))
            ),
            "imdb_rating": _parse_decimal(
                strip_space(col("raw_imdb_rating")), rating_type
            ),
            "genres": when(genres != MISSING, normalize_genre_list(genres)),
        }
    )
    failures = {
        "broken_quoting": array_join("fields", ",") != col("csv_line"),
        "too_few_fields": F.size("fields") <= array_max(field_indices),
    }
    for name in ("release_year", "duration_minutes", "imdb_rating"):
        failures[f"bad_{name}"] = col(name).isNull() & (col(f"raw_{name}") != MISSING)
    reason = first_failure(failures, otherwise=None).alias("reason")
    return parsed.select(*feed.columns, reason, *MOVIE_COLUMNS)


def load_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Overwrite `feed_movies` and `feed_rejects`, assigning movie ids from 1 in line order.

    Returns one row per non-empty line, with an `accepted` flag and the movie columns.
    """
    parsed = parse_feed(repartition_if_small(feed))
    accepted, rejected = warehouse.stage_split(parsed, col("reason").isNull())
    movies = with_row_number(
        warehouse.read(accepted.select("line_no", *MOVIE_COLUMNS)),
        ["line_no"],
        "movie_id",
    )
    tables = {
        "feed_movies": movies.select("movie_id", *MOVIE_COLUMNS, "line_no"),
        "feed_rejects": rejected.select("line_no", "csv_line", "reason"),
    }
    warehouse.commit(Changes(replace=tables))
    lines = warehouse.read("feed_movies").unionByName(
        warehouse.read("feed_rejects").select("line_no"), allowMissingColumns=True
    )
    is_accepted = col("movie_id").isNotNull().alias("accepted")
    return lines.select("line_no", is_accepted, "movie_id", *MOVIE_COLUMNS)


def unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _parse_integer(text: Column) -> Column:
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def _parse_decimal(text: Column, data_type: str) -> Column:
    is_well_formed = text.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z")
    in_int_range = substring_index(text, ".", 1).try_cast("int").isNotNull()
    return when(is_well_formed & in_int_range, text.try_cast(data_type))
