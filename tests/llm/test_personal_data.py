"""Test PII detection and masking. All addresses, numbers and keys are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelspark.llm.personal_data import (
    RECOGNISERS,
    find_personal_data,
    find_spans,
    mask_personal_data,
)
from reelspark.llm.queries import personal_data_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MASKING_CASES = {
    "😀 write to a.b@mail.example, now": "😀 write to <EMAIL>, now",
    "order version 10.0.0.255 not 10.0.0.256": "order version <IP> not 10.0.0.256",
    "4111 1111 1111 1111 but 4111 1111 1111 1112": "<CARD> but 4111 1111 1111 1112",
    "call +1 (499) 555-0100.": "call <PHONE>.",
    "+4111111111111111@a.example": "<EMAIL>",
    "GB82 WEST 1234 5698 7654 32, GB83WEST12345698765432": "<IBAN>, GB83WEST12345698765432",
    "from 2001:db8::7 at 12:30:45": "from <IPV6> at 12:30:45",
    "SSN: 123-45-6789": "SSN: <SSN>",
    "SSN: 000-45-6789": "SSN: 000-45-6789",
    "part 123-45-6789": "part 123-45-6789",
    "phone (499) 555-0100": "phone <LOCAL_PHONE>",
    "phone about order 499-555-0100": "phone about order 499-555-0100",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "<SECRET>"',
    "commit 0123456789abcdef0123456789abcdef": "commit 0123456789abcdef0123456789abcdef",
}


def find_reference_spans(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        if kind == "card":
            values = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
            return (
                14 <= len(digits) <= 19
                and sum(v - 9 * (v > 9) for v in values) % 10 == 0
            )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"a.@+- (0٣",
    "a@b.c",
    "1.2.",
    "0255",
    "256",
    "0000000",
    "+1 555",
    "4111111111111111",
]


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_base_pii_types_match_reference_patterns(text):
    assert [
        span[:3] for span in find_spans(text) if span.kind in REFERENCE_PATTERNS
    ] == find_reference_spans(text)
    assert all(
        re.search(recogniser.clue, text)
        for recogniser in RECOGNISERS
        if list(recogniser.spans(text))
    )


def test_masking_depends_on_checksums_and_context(spark):
    masked_df = mask_personal_data(find_personal_data(documents(spark, MASKING_CASES)))
    assert rows(masked_df.select("doc_id", "text")) == list(
        enumerate(MASKING_CASES.values())
    )


# Fictitious IBANs that illustrate each country's format.
@pytest.mark.parametrize(
    "account",
    [
        "BE68 5390 0754 7034",
        "ES91 2100 0418 4502 0005 1332",
        "DE89 3704 0044 0532 0130 00",
        "MU17 BOMM 0101 1010 3030 0200 000M UR",
        "AT611904300234573201",
    ],
)
def test_detects_iban_regardless_of_trailing_text(account):
    for suffix in ("", ".", " 2024", " 12 euros", " EUR", " BANK"):
        iban_spans = [
            span[1:3] for span in find_spans(account + suffix) if span.kind == "iban"
        ]
        assert iban_spans == [(0, len(account))]


def test_context_words_adjust_score():
    scores = [
        find_spans(f"{word} 192.0.2.1")[0].score
        for word in ("version", "see", "server")
    ]
    assert scores == [50, 70, 100]


def test_sample_spans_match_reference(spark, sample_dir):
    results = collect_by_id(personal_data_spans(spark, sample_dir))
    for doc_id, text in load_sample_texts(sample_dir).items():
        row, spans = results[doc_id], find_reference_spans(text)
        entries = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(entries).encode()).hexdigest()
        )
        assert set(entries) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in spans)
            for kind in REFERENCE_PATTERNS
        )


def test_handles_edge_case_rows_and_long_character_runs(spark):
    runs = [unit * 300_000 for unit in ("a", "7", "7 ", "7-", "a.", "a:", "+1")]
    runs += ["+1" + " " * 300_000]
    texts = [*EDGE_CASE_TEXTS, *(f"{run} x a@b.example" for run in runs)]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts] * 2)
    )
    expected = [
        (text,) for text in (*EDGE_CASE_TEXTS, *(f"{run} x <EMAIL>" for run in runs))
    ] * 2
    assert rows(mask_personal_data(find_personal_data(docs)).select("text")) == rows(
        expected
    )
    assert rows(find_personal_data(documents(spark, []))) == []
