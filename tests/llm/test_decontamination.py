"""Tests for benchmark decontamination. The questions defined here are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from fleetvitals.llm import queries
from fleetvitals.llm.decontamination import find_benchmark_matches, decontaminate
from fleetvitals.llm.templates import window_hashes, with_template
from fleetvitals.session import create_small_dataframe
from tests.builders import get_physical_plan
from tests.llm.builders import EDGE_CASE_TEXTS, collect_by_id, documents, random_words

ITEMS_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{a} walks {x} {u} to the market and {b} rides {y} {v} to the harbour. How far is {c} behind?"
QUESTION = QUESTION_TEMPLATE.format(
    a="Tom", x=3, u="km", b="Ann", y="12.5", v="km", c="Tom"
)
NUMERIC_ITEM = "1 2 3 5 8 13 21 34 55 89 144 233 377 610 987"
SHORT_ITEM = "Name the largest moon of the planet with rings."
BENCHMARK = [
    (1, QUESTION),
    (1, QUESTION),
    (2, NUMERIC_ITEM),
    (3, SHORT_ITEM),
    (4, None),
    (5, ""),
    (6, "one"),
]

# Maps each text to its expected (item_id, reparameterised) match, or None for no match.
CASES = {
    f"Some words before. {QUESTION} And after.": (1, False),
    QUESTION.lower(): (1, False),
    QUESTION.upper().replace(" ", " |\n "): (1, False),
    QUESTION.replace("harbour", "port"): (1, False),
    " ".join([*random_words(1, 100_000), QUESTION]): (1, False),
    QUESTION_TEMPLATE.format(
        a="Zoë", x="forty", u="miles", b="Li", y="1,200", v="miles", c="Zoë"
    ): (1, True),
    QUESTION_TEMPLATE.format(a="Ann", x=7, u="km", b="Tom", y=7, v="km", c="Ann"): (
        1,
        True,
    ),
    QUESTION_TEMPLATE.format(
        a="Tom", x=3, u="km", b="Ann", y="12.5", v="km", c="Bob"
    ): (1, False),
    QUESTION_TEMPLATE.format(a="Max", x=4, u="km", b="Eva", y=9, v="km", c="Eva"): None,
    QUESTION_TEMPLATE.format(a="Max", x=4, u="km", b="Max", y=9, v="km", c="Max"): None,
    QUESTION_TEMPLATE.format(
        a="Max", x=4, u="kg", b="Eva", y=9, v="hours", c="Max"
    ): None,
    QUESTION_TEMPLATE.format(a=5, x="Max", u=2, b=6, y="Eva", v=2, c=5): None,
    "Tom walks 3 km to the market and Ann stays at home.": None,
    NUMERIC_ITEM: (2, False),
    " ".join(map(str, range(500))): None,
    SHORT_ITEM: (3, False),
    SHORT_ITEM.replace("rings", "storms"): None,
    **dict.fromkeys(EDGE_CASE_TEXTS),
}


def test_replaces_numbers_names_and_units_with_typed_placeholders(spark):
    templated_df = with_template(
        documents(spark, ["If Élise pays $4.50 for TWO kg, what's 10%?"])
    )
    expected = (
        "if <name> pays <unit> <number> for <number> <unit> what s <number> <unit>"
    )
    assert collect_by_id(templated_df, "template") == [expected.split()]
    assert not re.search(
        "Python|Pandas|Arrow",
        get_physical_plan(window_hashes(templated_df, "doc_id", 8)),
    )


@pytest.mark.parametrize("session", ["spark", "no_broadcast"])
def test_matches_only_copies_and_consistent_reparameterisations(request, session):
    spark = request.getfixturevalue(session)
    matches_df = find_benchmark_matches(
        documents(spark, CASES), create_small_dataframe(spark, BENCHMARK, ITEMS_SCHEMA)
    )
    actual = sorted(
        (row.doc_id, (row.item_id, row.reparameterised)) for row in matches_df.collect()
    )
    assert actual == [
        (doc_id, match) for doc_id, match in enumerate(CASES.values()) if match
    ]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(matches_df)
    )


def test_empty_benchmark_keeps_all_documents(spark):
    clean_df = decontaminate(
        documents(spark, [QUESTION, None]),
        create_small_dataframe(spark, [], ITEMS_SCHEMA),
    )
    assert collect_by_id(clean_df, "text") == [QUESTION, None]


def test_flags_only_contaminated_sample_documents(spark, sample, sample_texts):
    def extract_ngrams(text, n):
        words = re.findall(r"[^\W\d_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(n))))

    items = pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    long_ngrams, short_ngrams = (
        set().union(*(extract_ngrams(item, n) for item in items)) for n in (15, 8)
    )
    flags = collect_by_id(
        queries.benchmark_contamination(spark, sample), "contaminated"
    )
    assert any(flags)
    for is_flagged, text in zip(flags, sample_texts, strict=True):
        assert (
            bool(extract_ngrams(text, 15) & long_ngrams)
            <= is_flagged
            <= bool(extract_ngrams(text, 8) & short_ngrams)
        )
