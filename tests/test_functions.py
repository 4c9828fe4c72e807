import json
from datetime import date, datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, parse_json

from reelspark.functions import json_values
from reelspark.functions.numbers import exact_ratio, pretty_size, round_two_decimals
from reelspark.functions.passwords import is_strong_password
from reelspark.functions.text import genre_set, strip_space
from reelspark.functions.times import viewing_time, viewing_time_text, whole_years
from reelspark.session import create_literal_df
from tests.plain_json import INVALID, canonical, parse


def check(spark, column_fn, arg_types, cases):
    """Assert that a column function maps each tuple of arguments to its value in `cases`."""
    schema = ", ".join(
        f"arg{index} {data_type}" for index, data_type in enumerate(arg_types)
    )
    df = create_literal_df(spark, cases, schema)
    results = df.select(column_fn(*(df[name] for name in df.columns))).collect()
    assert dict(zip(cases, (value for (value,) in results))) == cases


def test_halves_round_away_from_zero(spark):
    cases = {
        (1005, 1000): Decimal("1.01"),
        (-1005, 1000): Decimal("-1.01"),
        (1_004_999_999_999, 10**12): Decimal("1.00"),
        (5, 0): None,
    }
    check(
        spark,
        lambda a, b: round_two_decimals(exact_ratio(a, b)),
        ["bigint", "bigint"],
        cases,
    )


def test_pretty_size(spark):
    cases = {
        (0,): "0 bytes",
        (10239,): "10239 bytes",
        (10240,): "10 kB",
        (10752,): "11 kB",
        (10240 * 1024 - 513,): "10239 kB",
        (10240 * 1024 - 512,): "10 MB",
        (20000 * 1024**4,): "20000 TB",
    }
    check(spark, pretty_size, ["bigint"], cases)


def test_whole_years(spark):
    cases = {
        (date(2020, 2, 29), date(2021, 2, 28)): 0,
        (date(2020, 2, 29), date(2021, 3, 1)): 1,
        (date(2024, 2, 28), date(2025, 2, 28)): 1,
        (date(2026, 2, 27), date(2025, 2, 28)): 0,
        (date(2026, 2, 28), date(2025, 2, 28)): -1,
        (None, date(2025, 2, 28)): None,
    }
    check(spark, whole_years, ["date", "date"], cases)


def test_viewing_time_text(spark):
    start = datetime(2024, 1, 15, 10)
    cases = {
        (start, datetime(2024, 1, 15, 12, 30)): "date: 2024-01-15, duration: 02:30:00",
        (
            start,
            datetime(2024, 1, 20, 10, 0, 1),
        ): "date: 2024-01-15, duration: 120:00:01",
        (
            start,
            datetime(2024, 1, 15, 9, 58, 59),
        ): "date: 2024-01-15, duration: -00:01:01",
        (
            start,
            datetime(2024, 1, 15, 9, 59, 59, 1),
        ): "date: 2024-01-15, duration: 00:00:00",
        (start, None): "date: 2024-01-15, duration: None",
        (None, start): "null",
    }
    check(
        spark,
        lambda *cols: viewing_time_text(viewing_time(*cols)),
        ["timestamp_ntz"] * 2,
        cases,
    )


def test_password_strength(spark):
    # Synthetic test passwords.
    cases = {
        ("longenough7?",): True,
        ("short7?",): False,
        ("LONGENOUGH7?",): False,
        ("longenough7~",): False,
        ("longenough७&",): True,
        (None,): False,
    }
    check(spark, is_strong_password, ["string"], cases)


def test_text_cleaning(spark):
    long_text = "a" + " " * 200_000 + "b"
    cases = {
        ("\xa0\t a b\n",): "a b",
        (" ",): "",
        (f"{long_text} ",): long_text,
        (None,): None,
    }
    check(spark, strip_space, ["string"], cases)
    check(
        spark,
        genre_set,
        ["string"],
        {("Drama, drama,, war",): ["drama", "war"], (None,): None},
    )


def test_member_treats_dotted_keys_as_literals(spark):
    def extract_volume(text):
        return json_values.to_canonical_json(
            json_values.member(parse_json(text), "player.volume")
        )

    cases = {
        ('{"player.volume": 7}',): "7",
        ('{"player": {"volume": 7}}',): None,
        ("[7]",): None,
    }
    check(spark, extract_volume, ["string"], cases)


TEXT = st.text(
    st.characters(min_codepoint=32, codec="utf-8") | st.sampled_from('\n"\\Ａ😀')
)
NUMBER = st.integers(-(10**20), 10**20) | st.builds(
    lambda digits, power: float(f"{digits}e{power}"),
    st.integers(-999, 999),
    st.integers(-25, 17),
)
VALUE = st.recursive(
    st.none() | st.booleans() | NUMBER | TEXT,
    lambda children: st.lists(children) | st.dictionaries(TEXT, children),
    max_leaves=12,
)


@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(VALUE, min_size=20, max_size=30))
def test_json_is_parsed_strictly_and_serialized_canonically(spark, values):
    texts = [json.dumps(value, indent=1) for value in values]
    # Synthetic documents that are truncated or have trailing data.
    texts += [text[:-1] for text in texts] + [f"{text},0]" for text in texts]
    texts += [json.dumps(value, ensure_ascii=False) for value in values]
    df = json_values.with_parsed_json(
        create_literal_df(spark, zip(texts), "text string"), "text", "value"
    )
    for text, actual in df.select(
        "text", json_values.to_canonical_json(col("value"))
    ).collect():
        assert actual == (None if parse(text) is INVALID else canonical(parse(text)))


def test_json_numbers_preserve_precision(spark):
    cases = {
        "1e400": "1" + "0" * 400,
        "-1E-400": "-0." + "0" * 399 + "1",
        "[1.234567890123456789e3, 0.50e+01, -0e9, 1.50]": "[1234.567890123456789,5,0,1.5]",
        f'{{"1e5": {"9" * 45}.10}}': f'{{"1e5":{"9" * 45}.1}}',
        '"a \\" 1e5"': '"a \\" 1e5"',
        # Synthetic numbers that are malformed or too large to serialize.
        **dict.fromkeys(["{1e5: 1}", "01e5", "1e", "1e5e5", "1e9999999"]),
    }
    df = json_values.with_parsed_json(
        create_literal_df(spark, zip(cases), "text string"), "text", "value"
    )
    assert (
        dict(df.select("text", json_values.to_canonical_json(col("value"))).collect())
        == cases
    )
    assert df.where(json_values.string_content(col("value")).isNotNull()).count() == 1
