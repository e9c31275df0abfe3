"""Test PII detection and redaction. Addresses and numbers are synthetic or published examples."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetvitals.llm import pii, queries
from tests.llm.builders import collect_by_id, documents


def passes_luhn(value):
    digits = re.sub(r"\D", "", value)[::-1]
    total = sum(
        map(int, "".join(str(int(d) * (1 + n % 2)) for n, d in enumerate(digits)))
    )
    return 12 <= len(digits) <= 19 and total % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii(text):
    return [
        (s.kind, text[s.start : s.end], s.score)
        for s in pii.detect_spans(pa.array([text]))[0]
    ]


FRAGMENTS = [
    *"@.+- ()_%aé0",
    *"1.,25,256,b.c,x@y.z,1.2.3.4,+1 ,4111 1111,0000".split(","),
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=1000, deadline=None)
def test_guarded_patterns_match_reference_rules(text):
    (spans,) = pii.detect_spans(pa.array([text]))
    assert [
        span[:3] for span in spans if span.kind in REFERENCE_RULES
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("4111 1111 1111 1111", [("card", "4111 1111 1111 1111", 0.7)]),
        ("4111 1111 1111 1112", []),
        ("Visa: 4111-1111-1111-1111", [("card", "4111-1111-1111-1111", 1.0)]),
        ("order 4111111111111111", [("card", "4111111111111111", 0.5)]),
        (
            "GB82 WEST 1234 5698 7654 32 EUR",
            [("iban", "GB82 WEST 1234 5698 7654 32", 0.8)],
        ),
        ("IBAN DE89370400440532013000", [("iban", "DE89370400440532013000", 1.0)]),
        ("IBAN DE88370400440532013000", []),
        ("10.0.0.256 and 192.0.2.1.", [("ip", "192.0.2.1", 0.7)]),
        ("part 123-45-6789", []),
        ("SSN 123-45-6789", [("ssn", "123-45-6789", 0.65)]),
        ("SSN 666-45-6789", []),
        ("(202) 555-0143", []),
        ("call (202) 555-0143", [("local_phone", "(202) 555-0143", 0.65)]),
        ("call +1 (202) 555-0143", [("phone", "+1 (202) 555-0143", 1.0)]),
        ("👩 𝔸 a@b.org", [("email", "a@b.org", 0.9)]),
    ],
)
def test_validates_checksums_and_scores_by_context(text, expected):
    assert detect_pii(text) == expected


def test_long_near_matches_take_linear_time():
    start_time = time.process_time()
    text = f"{'a' * 300_000} @ {'1' * 300_000} x {'0' * 9000}.1.2.3 x@y.z"
    assert [kind for kind, _, _ in detect_pii(text)] == ["ip", "email"]
    assert time.process_time() - start_time < 10


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = ["to root@192.0.2.1 or +44 20 7946 0958.", "nothing here", None]
    redacted_df = pii.redact_personal_data(documents(spark, texts))
    assert redacted_df.columns == ["doc_id", "text"]
    assert collect_by_id(redacted_df, "text") == [
        "to [EMAIL] or [PHONE].",
        "nothing here",
        "",
    ]


def test_sample_audit_matches_reference_rules(spark, sample, sample_texts):
    audit = sorted(queries.personal_data_audit(spark, sample).collect())
    assert sum(row.n_email for row in audit) > 0
    for row, text in zip(audit, sample_texts, strict=True):
        spans = reference_spans(text)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert set(serialised_spans.split(",")) - {""} <= set(row.spans.split(","))
