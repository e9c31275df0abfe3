"""Detect and redact personally identifiable information (PII).

Each PII type has a recogniser. A regex finds candidate spans, a validator (a checksum or range
check) filters them, and context words raise or lower each span's confidence score.
Email addresses, IP addresses, card numbers, international phone numbers and IBANs are distinctive
enough to meet the default threshold in any context. Social security numbers and local phone
numbers meet it only when a supporting context word is nearby.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from fleetvitals.llm.documents import sanitize_text
from fleetvitals.llm.workers import Columns, with_text_columns

MIN_SCORE = 0.5

_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_SUPPORT, _DOUBT = 0.3, 0.2
# Context words suggesting that a nearby number is not PII.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build example invoice isbn order release sample serial sku test tracking version".split()
)
_WORD_PATTERN = regex.compile(r"\p{L}+")

# Country codes grouped by IBAN length, from the ISO 13616 registry.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)


class Span(NamedTuple):
    """A PII match at ``text[start:end]``, with offsets in code points."""

    kind: str
    start: int
    end: int
    score: float


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card_number(value: str) -> bool:
    """Return whether ``value`` has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def is_iban(value: str) -> bool:
    """Return whether the account number passes the ISO 7064 mod-97 check."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_phone_number(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recogniser:
    """Detects one PII type. ``clue`` is a prefilter regex that any text with this type matches."""

    kind: str
    clue: str
    pattern: regex.Pattern
    is_valid: Callable[[str], bool]
    prior: float
    supporting_words: str

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches, skipping those that fail validation."""
        for match in self.pattern.finditer(text):
            if self.is_valid(match[0]):
                yield Span(self.kind, *match.span(), self._score(text, *match.span()))

    def _score(self, text: str, start: int, end: int) -> float:
        left_context = text[max(start - _CONTEXT_BEFORE, 0) : start]
        context = f"{left_context} {text[end : end + _CONTEXT_AFTER]}"
        words = set(_WORD_PATTERN.findall(context.lower()))
        boost = 0 if words.isdisjoint(self.supporting_words.split()) else _SUPPORT
        penalty = 0 if words.isdisjoint(_NEGATIVE_CONTEXT_WORDS) else _DOUBT
        return round(min(self.prior + boost - penalty, 1.0), 2)


# The lookbehinds and possessive quantifiers in the first three patterns do not affect the matches.
# They prevent the search from retrying inside a failed run, which would take quadratic time.
RECOGNISERS = (
    Recogniser(
        "email",
        "@",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
        0.9,
        "contact correo courriel email mail write",
    ),
    Recogniser(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ip_address,
        0.7,
        "address adresse client dirección host ip login server",
    ),
    Recogniser(
        "card",
        r"[0-9]([ -]?[0-9]){11}",
        regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
        is_card_number,
        0.7,
        "amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
    ),
    Recogniser(
        "phone",
        r"\+[0-9]",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone_number,
        0.7,
        "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    ),
    Recogniser(
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        regex.compile(rf"\b(?=[A-Z]{{2}}[0-9])(?:{_IBAN_PATTERN})\b"),
        is_iban,
        0.8,
        "account bank compte cuenta iban konto transfer",
    ),
    Recogniser(
        "ssn",
        r"[0-9]-[0-9]{2}-[0-9]{4}",
        regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.35,
        "security social ssn taxpayer",
    ),
    Recogniser(
        "local_phone",
        r"[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}",
        regex.compile(
            r"(?<![\w+(]|[0-9][ .-])(?:\([2-9][0-9]{2}\)|[2-9][0-9]{2})[ .-][0-9]{3}[ .-][0-9]{4}"
            r"(?!\w|[ .-][0-9])"
        ),
        _is_phone_number,
        0.35,
        "call cell fax mobile phone tel telephone",
    ),
)


def detect_spans(texts: pa.Array, min_score: float = MIN_SCORE) -> list[list[Span]]:
    """Return the PII spans in each text, sorted by start offset and then ``RECOGNISERS`` order."""
    spans_per_text = [[] for _ in range(len(texts))]
    for recogniser in RECOGNISERS:
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, recogniser.clue)
        ).to_pylist():
            spans = recogniser.spans(texts[index].as_py())
            spans_per_text[index] += (span for span in spans if span.score >= min_score)
    return [sorted(spans, key=lambda span: span.start) for spans in spans_per_text]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _detect_batch(min_score: float, texts: pa.Array) -> Columns:
    return [detect_spans(texts, min_score)]


def _redact_batch(min_score: float, texts: pa.Array) -> Columns:
    return [list(map(_redact_spans, texts.to_pylist(), detect_spans(texts, min_score)))]


def find_personal_data(
    rows: DataFrame, text_col: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``pii_spans``, an array of ``(kind, start, end, score)`` structs sorted by start.

    Offsets are in code points and ``end`` is exclusive. Spans of the same type never overlap;
    spans of different types may, with ties broken by ``RECOGNISERS`` order. Null or empty text
    produces an empty array. Runtime is linear in the text length, and no shuffle is required.
    Other columns, duplicate rows and empty DataFrames pass through; an existing ``pii_spans``
    column is overwritten.
    """
    schema = (
        "pii_spans array<struct<kind: string, start: long, end: long, score: double>>"
    )
    return with_text_columns(
        rows, partial(_detect_batch, min_score), schema, sanitize_text(text_col)
    )


def redact_personal_data(
    rows: DataFrame, text_col: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace each PII span in ``text_col`` with a placeholder for its type, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's type. Null text becomes an empty string.
    """
    schema = f"`{text_col}` string"
    return with_text_columns(
        rows, partial(_redact_batch, min_score), schema, sanitize_text(text_col)
    )
