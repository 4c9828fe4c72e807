"""Generate small random tables of edge-case data.

All names, addresses, passwords and malformed strings are synthetic. Only the row IDs are
guaranteed to be valid: they are never null, and rows with the same ID are exact duplicates.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from reelspark.schema import DEVICE_TYPES, PAYMENT_TYPES, PLANS, TABLES
from tests.support import NOW

TEXTS = [
    *(
        "",
        " ",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "\\N",
        "#hash",
        "null",
    ),
    *("two\nlines", "cr\r\nlf", "tab\t", "Ёлка", "名前", "🎬" * 255, "x" * 256, None),
]
DOCUMENTS = [
    *(None, "", " ", "null", "[]", "7", '"text"', "{}", ' \n{ "a" : 1 }\t', "{'a': 1}"),
    *(
        '{"language": "en',
        '{"a": 1} trailing',
        '{"a": 1}]',
        '{"a": 1}, {"b": 2}',
        '{"a": NaN}',
    ),
    '{"language": "first", "language": "last", "Language": 5, "player.volume": 1.50}',
    '{"language": null, "notifications": null, "favorite_genres": null}',
    '{"language": ["x"], "notifications": "push", "favorite_genres": "action"}',
    '{"language": 1e2, "notifications": ["email", "push"], "favorite_genres": []}',
    '{"notifications": {"push": null, "email": {"z": 1, "a": [1.0, -0.0, 25E-9]}}}',
    '{"notifications": {"email": true, "email": " no "}, "favorite_genres": {"0": "action"}}',
    '{"favorite_genres": [null, 7, "Drama", " drama ", "", {"b": "\\"", "a": 2}, ["action"]]}',
    '{"favorite_genres": ["action", "[comedy]", "comedy"], "parental_control": [1]}',
    '{"favorite_genres": ["horror"], "favorite_genres": ["\\u0064rama"], "": "\\/\\n\\u00e9"}',
    '{"quality": "4k", "parental_control": {"level": "pg13", "enabled": true}}',
    '{"quality": "4k", "autoplay": null, "parental_control": {"enabled": true, "level": "pg13"}}',
    '{"😀": 1, "Ａ": {"😀": "1.0E5", "Ａ": -1.25e+21}, "language": "2.0"}',
]
FEED_LINES = [
    "",
    "title,director,release_year,duration_minutes,imdb_rating,genres",
    'plain,someone,2001,95,7.4,"Drama, ,SCI-FI ,drama,"',
    '"a ""quoted"", title",\\N,\\N,\\N,\\N,\\N',
    '\\N,"",+007,-5,11,"\\N"',
    " pad\t, in ner  ,\t1999 , 90 , 8.25 , \\N ,extra,fields",
    ",,1,1,1,",
    *(
        f"t,d,{year},90,7.0,g"
        for year in ("2011.0", "", "2147483647", "2147483648", "٢٠٠١")
    ),
    *(
        f"t,d,2000,90,{rating},g"
        for rating in ('"7,4"', "7.", ".5", "1e1", "NaN", "-0.5", " \\N")
    ),
    *(
        f"{title},d,2000,90,7.0,g"
        for title in ('a"b', '"a"b', ' "a"', '"open', '"two\nlines"')
    ),
    *("t,d,2000,95 min,7.0,g", "t,d,2000,90,7.0", 't,d,2000,90,7.0,"cut'),
]
PASSWORDS = [
    *(
        None,
        "",
        "strongpass123!",
        "1239aa!",
        "STRONGPASS123!",
        "no digits here!",
        "pass word ~`'1",
    ),
    *(
        "пароль٣٤!a",
        "🎬🎬🎬🎬a1!",
        "🎬🎬🎬🎬🎬a1\\",
        "abcdefg1]",
        "abcdefg1-",
        "abcdefg²&",
    ),
]
EXTREMES = {
    "int": [-(2**31), 2**31 - 1],
    "decimal(2,1)": [Decimal("-9.9"), Decimal("9.9")],
    "decimal(4,0)": [Decimal(-9999)],
    "date": [date.min, date(1582, 10, 10), date.max],
    "timestamp_ntz": [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime.max,
    ],
    "string": [
        "\0",
        "a\rb\r",
        "\ufeff\x1f\x7f",
        "\u2028,\x85",
        "\U0010ffff",
        "long " * 3000,
    ],
}


def generate_extreme_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case tables with huge positive and negative IDs and ~5% extreme values."""

    def inject_extremes(table_name: str, record: dict) -> dict:
        # Seed from the record so that duplicate rows remain identical.
        rng = random.Random(repr(record))
        values = dict(record)
        for column in TABLES[table_name].schema:
            data_type = column.dataType.simpleString()
            if data_type == "bigint" and values[column.name] not in (None, 0, 1):
                values[column.name] = (values[column.name] - 20) * 2**52 + 2
            elif data_type in EXTREMES and rng.random() < 0.05:
                values[column.name] = rng.choice(EXTREMES[data_type])
        return values

    return {
        name: [inject_extremes(name, row) for row in rows]
        for name, rows in generate_edge_case_tables(seed).items()
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random edge-case records for every table, keyed by table name."""
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def pick_biased(typical, *alternatives):
        return typical if rng.random() < 0.85 else pick(*alternatives)

    def random_foreign_key(max_id):
        return pick_biased(
            pick(1, *[rng.randint(0, max_id)] * 3), None, max_id + 1, max_id + 500
        )

    def random_timestamp():
        # 2024-03-10 has a DST gap in the test session's time zone.
        base_time = pick(
            datetime(2024, 3, 31, 22), datetime(2024, 3, 10), datetime(2024, 4, 30, 22)
        )
        base_time = pick_biased(
            base_time, datetime(2023, 12, 31, 22), datetime(2024, 12, 31, 22), NOW
        )
        return base_time + timedelta(
            minutes=30 * rng.randint(0, 12), microseconds=pick_biased(0, 1, 500_000)
        )

    def random_date():
        edge_cases = (
            None,
            date(2019, 12, 31),
            date(2020, 1, 1),
            date(2023, 1, 1),
            date(2026, 2, 28),
        )
        return pick_biased(
            date(2024, 2, 27) + timedelta(pick(0, 1, 2, 12, 33, 34, 63, 64)),
            *edge_cases,
        )

    def random_created_at():
        return pick_biased(random_timestamp(), None, NOW)

    def random_plan():
        return pick_biased(pick(*PLANS), None, "Premium", "basic ", "p" * 21)

    def random_email():
        name = f"user{rng.randint(1, 90)}"
        edge_cases = (
            None,
            "",
            "a.b@c",
            "a@\n.b",
            f"{name}@POSTBOX.example",
            f"{name}@postboxXexample",
        )
        return pick_biased(f"{name}@postbox.example", *edge_cases)

    def random_text():
        return pick_biased(f"name {rng.randint(1, 9)}", *TEXTS)

    def random_flag():
        return pick(True, True, False, None)

    def make_user(n):
        preferences = DOCUMENTS[n % len(DOCUMENTS)]
        return (
            n,
            random_email(),
            random_text(),
            TEXTS[n % len(TEXTS)],
            random_date(),
            random_plan(),
            random_created_at(),
            preferences,
        )

    def make_movie(n):
        rating = Decimal(
            pick_biased(pick("7.0", "7.1", "9.0", "4.9", "8.5"), "0.0", "-1.5", "5.0")
        )
        return (
            n,
            pick_biased(pick("a", "b", "c", "d", "e", "a -> b"), *TEXTS),
            pick_biased(
                pick("ildo quorlane", "Ildo Quorlane", "é vexmoor", "zed"),
                None,
                "",
                "zed ",
            ),
            pick_biased(pick(2009, 2010, 2015, 2020, 2021), None, 1899, 2031),
            pick_biased(
                pick("drama", "action, drama", "comedy,Drama, drama"),
                None,
                "",
                "a,,a, ",
            ),
            pick_biased(rng.randint(60, 200), None, 0),
            pick_biased(rating, None, rating),
            random_created_at(),
        )

    def make_device(n):
        device_type = pick_biased(pick(*DEVICE_TYPES), None, "unknown", "Phone")
        return (
            n,
            random_foreign_key(60),
            device_type,
            random_text(),
            random_date(),
            random_text(),
            random_flag(),
            random_created_at(),
        )

    def make_payment_method(n):
        payment_type = pick_biased(pick(*PAYMENT_TYPES), None, "cash")
        digits = pick(None, Decimal(123), Decimal(1000), Decimal(9999))
        expiry = pick_biased(date(2027, 1, 1), None, random_date())
        return (
            n,
            random_foreign_key(60),
            payment_type,
            digits,
            random_flag(),
            random_date(),
            expiry,
            random_created_at(),
        )

    def make_view_event(n):
        start = random_timestamp()
        duration = timedelta(
            seconds=pick_biased(1800 * rng.randint(0, 3), -0.5, -4000, 0.75, 400_000)
        )
        return (
            *(
                n,
                random_foreign_key(60),
                random_foreign_key(30),
                random_foreign_key(100 if n % 8 == 0 else 3),
            ),
            pick_biased(start, None, start),
            pick_biased(start + duration, None),
            pick_biased(pick(0, 1, 2, 89, 90, 100), None, None, -5, 140),
            pick_biased(
                start + timedelta(hours=1, microseconds=pick(0, 1)),
                None,
                random_created_at(),
            ),
        )

    def make_preference_edit(n):
        operation = pick_biased(
            pick("set", "set", "drop", "replace"), None, "SET", "merge"
        )
        key = pick("language", "quality", "player.volume", "", 'qu"ote', "Ａ", None)
        return (
            n,
            random_foreign_key(60),
            operation,
            key,
            pick(*DOCUMENTS),
            random_timestamp(),
        )

    def make_signup(n):
        return (
            n,
            random_email(),
            random_text(),
            random_date(),
            random_plan(),
            PASSWORDS[n % len(PASSWORDS)],
            random_timestamp(),
        )

    def make_review(n):
        rating = pick_biased(rng.randint(1, 10), None, 0, 11)
        return (
            n,
            random_foreign_key(60),
            random_foreign_key(30),
            rating,
            random_text(),
            random_created_at(),
        )

    def make_period(name):
        return (
            random_foreign_key(20),
            name,
            random_date(),
            pick_biased(random_date(), None, date(5999, 12, 31)),
        )

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 12

    tables = {
        "users": [make_user(n) for n in range(61) if n != 7],
        "movies": [make_movie(n) for n in range(31) if n != 7],
        "devices": [make_device(n) for n in range(101) if n != 7],
        "payment_methods": [make_payment_method(3 * n) for n in range(90)],
        "viewing_history": add_duplicates([make_view_event(n) for n in range(900)]),
        "movie_feed": [(3 * n, line) for n, line in enumerate(FEED_LINES * 2)],
        "subscription_requests": add_duplicates(
            [
                (
                    n,
                    random_foreign_key(60),
                    random_plan(),
                    random_timestamp(),
                    pick("app", None),
                )
                for n in range(200)
            ]
        ),
        "preference_edits": add_duplicates(
            [make_preference_edit(n) for n in range(400)]
        ),
        "signups": [make_signup(n) for n in range(120)],
        "user_reviews": [make_review(n) for n in range(300)],
        "plan_periods": add_duplicates(
            [make_period(random_plan()) for _ in range(100)]
        ),
        "billing_periods": add_duplicates(
            [make_period(pick("monthly", None)) for _ in range(100)]
        ),
    }
    return {
        name: [
            dict(zip(TABLES[name].columns, row)) for row in rng.sample(rows, len(rows))
        ]
        for name, rows in tables.items()
    }
