"""Table definitions: column types, constraints and defaults of the target schema.

Readers, validation, cascading deletes and the metadata report all use these definitions.
Raw data may violate any constraint. A null violates only `required`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from reelspark.functions.times import instant

PLANS = ("basic", "standard", "premium")
DEVICE_TYPES = ("smarttv", "phone", "tablet", "pc", "console")
PAYMENT_TYPES = ("credit card", "debit card", "paypal", "google pay", "apple pay")
SERVICE_LAUNCH_DATE = date(2020, 1, 1)

Check = Callable[[Column, datetime], Column]

DEFAULTS: dict[str, Callable[[datetime], Column]] = {
    "current_date": lambda now: lit(now.date()),
    "current_timestamp": instant,
    "true": lambda now: lit(True),
    "false": lambda now: lit(False),
}


@dataclass(frozen=True)
class Field:
    """A column definition. `parent` is its foreign key's target table; `default` a DEFAULTS key."""

    name: str
    data_type: DataType
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    default: str | None = None
    parent: str | None = None
    check: Check | None = None


@dataclass(frozen=True)
class Table:
    """A table definition, keyed by its first column. `unique_together` is a composite key."""

    name: str
    fields: tuple[Field, ...]
    unique_together: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        """The single-column and composite unique keys, starting with the primary key."""
        single_keys = [(field.name,) for field in self.fields if field.unique]
        return single_keys + ([self.unique_together] if self.unique_together else [])

    @property
    def schema(self) -> StructType:
        """The Spark schema. All columns are nullable so that raw rows can be read and validated."""
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def validate_plan(plan: str) -> None:
    """Raise ValueError if `plan` is not a known subscription plan."""
    if plan not in PLANS:
        raise ValueError(f"unknown plan {plan!r}; expected one of {', '.join(PLANS)}")


BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def _between(low: int, high: int) -> Check:
    return lambda value, now: value.between(low, high)


def _one_of(allowed: tuple[str, ...]) -> Check:
    return lambda value, now: value.isin(*allowed)


def _not_in_future(value: Column, now: datetime) -> Column:
    return value <= instant(now)


def _primary_key(name: str) -> Field:
    return Field(name, BIGINT, required=True, unique=True)


def _table(name: str, *fields: Field, unique_together: tuple[str, ...] = ()) -> Table:
    return Table(name, fields, unique_together)


_USER = Field("user_id", BIGINT, required=True, parent="users")
_MOVIE = Field("movie_id", BIGINT, required=True, parent="movies")
_DEVICE = Field("device_id", BIGINT, required=True, parent="devices")
_CREATED_AT = Field(
    "created_at", TIMESTAMP, default="current_timestamp", check=_not_in_future
)

USERS = _table(
    "users",
    _primary_key("user_id"),
    Field(
        "email",
        TEXT,
        required=True,
        unique=True,
        check=lambda email, now: email.like("%@%.%"),
    ),
    Field("password_hash", TEXT, required=True, max_length=255),
    Field("full_name", TEXT, required=True),
    Field(
        "registration_date",
        DATE,
        required=True,
        default="current_date",
        check=lambda day, now: day.between(SERVICE_LAUNCH_DATE, now.date()),
    ),
    Field(
        "subscription_type", TEXT, required=True, max_length=20, check=_one_of(PLANS)
    ),
    _CREATED_AT,
    Field("preferences", TEXT),
)

MOVIES = _table(
    "movies",
    _primary_key("movie_id"),
    Field("title", TEXT, required=True, max_length=255),
    Field("director", TEXT, required=True),
    Field(
        "release_year", INT, check=lambda year, now: year.between(1900, now.year + 5)
    ),
    Field("genres", TEXT),
    Field("duration_minutes", INT, check=lambda minutes, now: minutes > 0),
    Field("imdb_rating", DecimalType(2, 1), check=_between(0, 10)),
    _CREATED_AT,
)

DEVICES = _table(
    "devices",
    _primary_key("device_id"),
    _USER,
    Field(
        "device_type", TEXT, required=True, max_length=20, check=_one_of(DEVICE_TYPES)
    ),
    Field("device_name", TEXT, required=True, max_length=255),
    Field("last_login_date", DATE, check=_not_in_future),
    Field("app_version", TEXT, required=True, max_length=20),
    Field("is_active", BOOLEAN, default="true"),
    _CREATED_AT,
)

PAYMENT_METHODS = _table(
    "payment_methods",
    _primary_key("payment_method_id"),
    _USER,
    Field(
        "method_type", TEXT, required=True, max_length=20, check=_one_of(PAYMENT_TYPES)
    ),
    Field("card_last_digits", DecimalType(4, 0), check=_between(1000, 9999)),
    Field("is_default", BOOLEAN, default="false"),
    Field(
        "added_date", DATE, required=True, default="current_date", check=_not_in_future
    ),
    Field("expiry_date", DATE, check=lambda expiry, now: expiry > col("added_date")),
    _CREATED_AT,
)

VIEWING_HISTORY = _table(
    "viewing_history",
    _primary_key("view_id"),
    _USER,
    _MOVIE,
    _DEVICE,
    Field(
        "start_time",
        TIMESTAMP,
        required=True,
        default="current_timestamp",
        check=_not_in_future,
    ),
    Field("end_time", TIMESTAMP, check=lambda end, now: end >= col("start_time")),
    Field("viewed_percentage", INT, required=True, check=_between(0, 100)),
    _CREATED_AT,
)

USER_REVIEWS = _table(
    "user_reviews",
    _primary_key("review_id"),
    _USER,
    _MOVIE,
    Field("rating", INT, required=True, check=_between(1, 10)),
    Field("review_text", TEXT),
    Field("created_at", TIMESTAMP, default="current_timestamp"),
    unique_together=("user_id", "movie_id"),
)

MOVIE_FEED = _table("movie_feed", Field("line_no", BIGINT), Field("csv_line", TEXT))

SUBSCRIPTION_REQUESTS = _table(
    "subscription_requests",
    Field("request_id", BIGINT),
    Field("user_id", BIGINT),
    Field("new_subscription", TEXT),
    Field("requested_at", TIMESTAMP),
    Field("requested_by", TEXT),
)

PREFERENCE_EDITS = _table(
    "preference_edits",
    Field("edit_id", BIGINT),
    Field("user_id", BIGINT),
    Field("edit_type", TEXT),
    Field("pref_key", TEXT),
    Field("pref_value", TEXT),
    Field("edited_at", TIMESTAMP),
)

SIGNUPS = _table(
    "signups",
    Field("signup_id", BIGINT),
    Field("email", TEXT),
    Field("full_name", TEXT),
    Field("registration_date", DATE),
    Field("subscription_type", TEXT),
    Field("password_text", TEXT),
    Field("submitted_at", TIMESTAMP),
)

PLAN_PERIODS = _table(
    "plan_periods",
    Field("user_id", BIGINT),
    Field("plan_name", TEXT),
    Field("valid_from_dttm", DATE),
    Field("valid_to_dttm", DATE),
)

BILLING_PERIODS = _table(
    "billing_periods",
    Field("user_id", BIGINT),
    Field("billing_cycle", TEXT),
    Field("valid_from_dttm", DATE),
    Field("valid_to_dttm", DATE),
)

# Both mappings are in foreign key dependency order: parent tables before child tables.
BASE_TABLES = {
    table.name: table
    for table in (USERS, MOVIES, DEVICES, PAYMENT_METHODS, VIEWING_HISTORY)
}
TABLES = BASE_TABLES | {
    table.name: table
    for table in (
        USER_REVIEWS,
        MOVIE_FEED,
        SUBSCRIPTION_REQUESTS,
        PREFERENCE_EDITS,
        SIGNUPS,
        PLAN_PERIODS,
        BILLING_PERIODS,
    )
}
