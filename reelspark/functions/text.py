"""Normalize free text and genre lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    lit,
    lower,
    split,
    transform,
    trim,
)

# Unicode has no whitespace characters above U+3000.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes ASCII spaces."""
    return btrim(text, lit(_WHITESPACE))


def normalize_genre_list(genres: Column) -> Column:
    """Trim and lowercase comma-separated genres, drop empty entries and join with ', '."""
    cleaned = transform(split(genres, ","), lambda genre: lower(strip_space(genre)))
    return array_join(array_remove(cleaned, ""), ", ")


def distinct_names(names: Column) -> Column:
    """Trim, lowercase and deduplicate an array of names, dropping empty entries."""
    cleaned = transform(names, lambda name: lower(trim(name)))
    return array_distinct(F.filter(cleaned, lambda name: name != ""))


def genre_set(genres: Column | str) -> Column:
    """Return the distinct genres in a comma-separated list, ignoring case and padding."""
    return distinct_names(split(genres, ","))
