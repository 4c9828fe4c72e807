"""Detect and mask personally identifiable information (PII) and secrets in text.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their scores. Spans that meet the score threshold are reported.
"""

from __future__ import annotations

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from reelspark.llm.corpus import sanitize_text

# Context window sizes are in characters. Scores and their adjustments are percentages.
_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_SUPPORT, _DOUBT = 35, 20
# Context words suggesting that a number identifies an object rather than a person.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy invoice isbn order sample serial sku version".split()
)
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
# Countries whose IBANs (ISO 13616) end in a full group of four, keyed by IBAN length. The length
# is the only way to separate such an IBAN from a trailing year or currency code.
_IBAN_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}
_IBAN_FORMS = (
    *(
        f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}"
        for n, codes in _IBAN_COUNTRIES.items()
    ),
    "[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}",
    "[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?",
)


class Span(NamedTuple):
    """A detected entity. Offsets are in code points and `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: int


@dataclass(frozen=True)
class Recogniser:
    """Pattern-based detector for one type of PII or secret.

    `clue` is a cheap prefilter pattern that every match contains; texts without it are skipped in
    bulk. Matches of a `secondary` recogniser are dropped if they overlap a span found earlier.
    """

    kind: str
    pattern: str
    clue: str
    confirms: Callable[[str], bool]
    score: int
    supporting_words: str
    secondary: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text):
            if self.confirms(match[0]):
                start, end = match.span()
                prefix = text[max(start - _CONTEXT_BEFORE, 0) : start]
                context = f"{prefix} {text[end : end + _CONTEXT_AFTER]}"
                words = set(_CONTEXT_WORD.findall(context.lower()))
                boost = _SUPPORT * (not words.isdisjoint(self.supporting_words.split()))
                penalty = _DOUBT * (not words.isdisjoint(_NEGATIVE_CONTEXT_WORDS))
                yield Span(
                    self.kind, start, end, min(self.score + boost - penalty, 100)
                )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Validate a card number's Luhn checksum, which doubles every second digit from the right."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate an IBAN's mod-97 checksum, which maps the letters A-Z to 10-35."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def _is_card(text: str) -> bool:
    return 14 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


def _is_iban(text: str) -> bool:
    return 15 <= len(iban := text.replace(" ", "")) <= 34 and passes_mod_97(iban)


def _is_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_high_entropy(text: str) -> bool:
    probabilities = [count / len(text) for count in Counter(text).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= 3 and 2 <= len(_extract_digits(text)) < len(text)


# The first four score high enough to meet the default threshold in any context. (*SKIP) prevents
# retrying a failed run at each of its characters, which would take quadratic time.
RECOGNISERS = (
    Recogniser(
        "email",
        pattern=r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        clue="@[A-Za-z0-9-]",
        confirms=bool,
        score=85,
        supporting_words="contact correo courriel email kontakt mail",
    ),
    Recogniser(
        "ip",
        pattern=r"[0-9]+(*SKIP)(?:\.[0-9]++){3}",
        clue=r"[0-9]\.[0-9]+\.[0-9]",
        confirms=_is_ipv4,
        score=70,
        supporting_words="address adresse client host ip server",
    ),
    Recogniser(
        "card",
        pattern=r"[0-9]++(?:[ -][0-9]++)*+",
        clue="([0-9][ -]?){14}",
        confirms=_is_card,
        score=75,
        supporting_words="card carte credit debit karte mastercard payment tarjeta visa",
    ),
    Recogniser(
        "phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        clue=r"\+[0-9]",
        confirms=_is_phone,
        score=70,
        supporting_words="call fax mobile phone tel telefon teléfono téléphone",
    ),
    Recogniser(
        "iban",
        pattern=rf"\b(?:{'|'.join(_IBAN_FORMS)})\b",
        clue="[A-Z]{2}[0-9]{2}",
        confirms=_is_iban,
        score=85,
        supporting_words="account bank compte cuenta iban konto",
    ),
    Recogniser(
        "ipv6",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        clue=":[0-9A-Fa-f]*:",
        confirms=_is_ipv6,
        score=60,
        supporting_words="address adresse client host ip ipv server",
        secondary=True,
    ),
    Recogniser(
        "ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        clue="[0-9]-[0-9]{2}-[0-9]",
        confirms=_is_ssn,
        score=40,
        supporting_words="security social ssn taxpayer",
        secondary=True,
    ),
    Recogniser(
        "local_phone",
        pattern=r"(?<![\w+.-])\(?[0-9]{3,5}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-])",
        clue="[ .-][0-9]{3,4}[ .-]?[0-9]{3}",
        confirms=_is_phone,
        score=30,
        supporting_words="call fax mobile phone tel telefon teléfono téléphone",
        secondary=True,
    ),
    Recogniser(
        "secret",
        pattern=r"[A-Za-z0-9+/_-]{20,}={0,2}",
        clue="[0-9][A-Za-z0-9+/_-]*[0-9]",
        confirms=_is_high_entropy,
        score=30,
        supporting_words="apikey authorization bearer credential key password secret token",
        secondary=True,
    ),
)


def find_spans(
    text: str, recognisers: Sequence[Recogniser] = RECOGNISERS, threshold: int = 50
) -> list[Span]:
    """Return the spans detected in `text`, sorted by start offset, then by recogniser order."""
    spans, covered = [], bytearray(len(text))
    for recogniser in recognisers:
        for span in recogniser.spans(text):
            is_suppressed = recogniser.secondary and any(covered[span.start : span.end])
            if span.score >= threshold and not is_suppressed:
                spans.append(span)
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return sorted(spans, key=lambda span: span.start)


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: int = 50,
) -> DataFrame:
    """Add a `spans` array column with the result of `find_spans` for each row's `text`.

    Null or empty text has no spans. Rows are processed independently, so there is no shuffle and
    duplicate rows are preserved. An existing `spans` column is replaced. Texts are scanned in full
    in linear time, and empty input produces empty output.
    """

    @arrow_udf("array<struct<kind: string, start: int, end: int, score: int>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        prefilter_masks = [
            pc.match_substring_regex(texts, r.clue).to_pylist() for r in recognisers
        ]
        spans_by_row = []
        for text, *prefilter_hits in zip(texts, *prefilter_masks):
            applicable = [r for r, hit in zip(recognisers, prefilter_hits) if hit]
            spans_by_row.append(
                find_spans(text.as_py(), applicable, threshold) if applicable else []
            )
        fields = [
            ("kind", pa.string()),
            *((name, pa.int32()) for name in Span._fields[1:]),
        ]
        return pa.array(spans_by_row, pa.list_(pa.struct(fields)))

    return docs.withColumn("spans", detect_spans(sanitize_text("text")))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace the `spans` from `find_personal_data` in `text` with placeholders such as `<EMAIL>`.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """

    def mask_text(text: str | None, spans: list[dict]) -> str | None:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]]) if spans else text

    @arrow_udf("string")
    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        masked_texts = (
            mask_text(text.as_py(), row_spans.as_py())
            for text, row_spans in zip(texts, spans)
        )
        return pa.array(masked_texts, pa.string(), size=len(texts))

    return docs.withColumn("text", mask(make_valid_utf8("text"), "spans"))
