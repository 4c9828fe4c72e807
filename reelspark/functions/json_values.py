"""Parse, edit and serialize JSON documents stored as Spark VARIANT values.

SQL null means a value is missing or has an unexpected type. JSON null is an ordinary value.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    exists,
    is_variant_null,
    length,
    lit,
    ltrim,
    map_concat,
    map_filter,
    octet_length,
    overlay,
    parse_json,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    rpad,
    rtrim,
    schema_of_variant,
    to_json,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Tokenizes any text into strings, numbers and other content. A number used as a key keeps its colon.
_TOKENS = r'(?s)"(?:[^"\\]++|\\.)*+"?|[-0-9][-+.0-9eE]*+(?:\s*+:)?|[^-0-9"]++'
# Spark parses numbers with an exponent or too many digits as doubles, so they are stored as
# marker-prefixed strings instead. Exponents longer than five digits are too large to expand.
_MAY_BE_INEXACT = r"[0-9](?:[eE]|[.0-9]{37})"
_NUMBER = r"\A(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([-+]?0*[0-9]{1,5}))?\z"
_NUMBER_MARK = uuid4().hex


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate object keys, keeping the last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_parsed_json(
    df: DataFrame, text: str, name: str, objects_only: bool = False
) -> DataFrame:
    """Parse column `text` into column `name`, using null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash appended as a sentinel: only well-formed text leaves that hash as
    the second element. Numbers keep full precision.

    As a side effect, this calls `allow_duplicate_keys` on the session: Spark reads that setting at
    execution time and has no per-expression equivalent.
    """
    allow_duplicate_keys(df.sparkSession)
    sentinel = xxhash64(text).cast("string")
    marked = _mark_inexact_numbers(col(text))
    wrapped = try_parse_json(concat(lit("["), marked, lit(","), sentinel, lit("]")))
    is_valid = try_variant_get("_sealed", "$[1]", "string") == sentinel
    if objects_only:
        is_valid &= col(text).rlike(r"\A\s*\{")
    value = when(is_valid, get_array_element(col("_sealed"), 0))
    return df.withColumn("_sealed", wrapped).withColumn(name, value).drop("_sealed")


def parse_json_exact(text: Column) -> Column:
    """Parse JSON that is known to be well-formed, preserving full numeric precision."""
    return parse_json(_mark_inexact_numbers(text))


def json_literal(value: object) -> Column:
    """Convert a Python value to a VARIANT literal."""
    return parse_json_exact(lit(json.dumps(value, default=float)))


def members(value: Column) -> Column:
    """Return a JSON object as a map, or null for any other type."""
    return try_variant_get(value, "$", "map<string,variant>")


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return try_variant_get(value, "$", "array<variant>")


def member(value: Column, *keys: str) -> Column:
    """Return the nested value at a key path. Keys are literal, so dots are not separators."""
    for key in keys:
        if re.fullmatch(r"\w+", key):
            value = try_variant_get(value, f"$.{key}", "variant")
        else:
            value = try_element_at(members(value), lit(key))
    return value


def get_array_element(value: Column, index: int) -> Column:
    """Return the array element at a zero-based index."""
    return try_variant_get(value, f"$[{index}]", "variant")


def is_scalar(value: Column) -> Column:
    """Check whether a value is neither an object nor an array."""
    return members(value).isNull() & elements(value).isNull()


def string_content(value: Column) -> Column:
    """Return the decoded content of a JSON string, or null for any other type."""
    text = value.cast("string")
    return when(
        (schema_of_variant(value) == "STRING") & ~text.startswith(_NUMBER_MARK), text
    )


def contains_string(value: Column, target: str) -> Column:
    """Check whether a value equals `target` or is an array containing it. Never returns null."""
    candidates = coalesce(elements(value), array(value))
    return exists(
        candidates, lambda candidate: string_content(candidate).eqNullSafe(target)
    )


def has_entry(value: Column, name: str) -> Column:
    """Check whether `name` matches an object key, an array element or the string value itself."""
    return when(
        value.isNotNull(),
        member(value, name).isNotNull() | contains_string(value, name),
    )


def patch_object(
    document: Column,
    updates: Mapping[str, object] | None = None,
    drop_keys: Collection[str] = (),
) -> Column:
    """Upsert the top-level keys in `updates` and remove any other keys listed in `drop_keys`."""
    updates = dict(updates or {})
    retained_members = map_filter(
        members(document), lambda key, _: ~key.isin([*updates, *drop_keys])
    )
    return to_variant_object(
        map_concat(retained_members, members(json_literal(updates)))
    )


def is_changed_by_patch(
    document: Column, updates: Mapping[str, object], drop_keys: Collection[str]
) -> Column:
    """Check whether `patch_object` would change any of the patched keys. Never returns null."""
    differs = lit(False)
    for key in sorted(set(drop_keys) - updates.keys()):
        differs |= member(document, key).isNotNull()
    for key, value in updates.items():
        differs |= ~to_canonical_json(member(document, key)).eqNullSafe(
            to_canonical_json(json_literal(value))
        )
    return document.isNotNull() & differs


def to_canonical_json(value: Column) -> Column:
    """Serialize a value as canonical JSON, so that equal values produce identical text.

    The output is compact, with keys in code point order, non-ASCII characters unescaped and numbers
    in their shortest form without an exponent.
    """
    marked = _evaluate_once(to_json(value), _sort_keys_by_code_point)
    return regexp_replace(marked, f'"{_NUMBER_MARK}([^"]*)"', "$1")


def to_plain_text(value: Column) -> Column:
    """Return a string's content, SQL null for JSON null, or canonical JSON for any other value."""
    return when(
        ~is_variant_null(value),
        coalesce(string_content(value), to_canonical_json(value)),
    )


def quote_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal, preserving nulls."""
    return when(text.isNotNull(), btrim(to_json(array(text)), lit("[]")))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it repeatedly."""
    return transform(array(value), func)[0]


def _sort_keys_by_code_point(text: Column) -> Column:
    """Re-sort keys where Spark's UTF-16 order differs from code point order.

    UTF-16 sorts U+E000 to U+FFFF after the supplementary characters. Temporarily prefixing each
    character in that range with U+D7FF makes it sort before them.
    """
    marker = chr(0xD7FF)
    affected_chars = r"[\x{D7FF}\x{E000}-\x{FFFF}]"
    sorted_json = to_json(
        try_parse_json(regexp_replace(text, affected_chars, f"{marker}$0"))
    )
    restored = regexp_replace(sorted_json, f"{marker}(.)", "$1")
    has_non_ascii = length(text) < octet_length(text)
    return when(has_non_ascii & text.rlike(affected_chars), restored).otherwise(text)


def _mark_inexact_numbers(text: Column) -> Column:
    def mark_token(token: Column) -> Column:
        marked = concat(
            lit(f'"{_NUMBER_MARK}'), _expand_scientific_notation(token), lit('"')
        )
        is_inexact = token.rlike(r"\A[-0-9]") & token.rlike(_MAY_BE_INEXACT)
        return (
            when(~is_inexact, token)
            .when(token.rlike(_NUMBER), marked)
            .otherwise("malformed")
        )

    tokens = transform(regexp_extract_all(text, lit(_TOKENS), 0), mark_token)
    return when(text.rlike(_MAY_BE_INEXACT), array_join(tokens, "")).otherwise(text)


def _expand_scientific_notation(number: Column) -> Column:
    sign, integer, fraction, exponent = (
        regexp_extract(number, _NUMBER, n) for n in (1, 2, 3, 4)
    )
    significand = ltrim(concat(integer, fraction), lit("0"))
    digits = rtrim(significand, lit("0"))
    shift = coalesce(exponent.try_cast("int"), lit(0))
    decimal_pos = length(significand) - length(fraction) + shift
    unsigned = (
        when(
            decimal_pos <= 0, concat(lit("0."), repeat(lit("0"), -decimal_pos), digits)
        )
        .when(decimal_pos >= length(digits), rpad(digits, decimal_pos, "0"))
        .otherwise(overlay(digits, lit("."), decimal_pos + 1, 0))
    )
    return when(digits == "", "0").otherwise(concat(sign, unsigned))
