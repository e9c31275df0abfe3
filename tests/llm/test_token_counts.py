"""Test that token counts match the encoding lengths from the tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetvitals.llm import queries, token_counts
from fleetvitals.llm.token_counts import TokenCounter, count_merges, count_tokens
from fleetvitals.llm.vocabularies import vocabulary_path
from tests.llm.builders import EDGE_CASE_TEXTS, collect_by_id, documents, random_words

PATH = vocabulary_path(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.from_file(PATH)


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda texts: [
        len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts
    ]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("abc", {("a", "b"): 0, ("b", "c"): 1, ("ab", "c"): 2}) == 2
    assert count_merges("aaab", {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_merges("", {}) == 0


FRAGMENTS = st.sampled_from(
    [*" \n\t\u00a0\u2003a.,1é'", "  ", "'s", " the", "<|endoftext|>", "<|"]
)


@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=2), max_size=12).map("".join), max_size=4
    )
)
@settings(max_examples=600, deadline=None)
def test_counts_match_reference_tokenizer_for_arbitrary_text(counter, expected, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == expected(texts)


def test_full_cache_does_not_affect_counts(
    counter, expected, sample_texts, monkeypatch
):
    monkeypatch.setattr(token_counts, "_REMEMBERED", 7)
    assert counter.count(pa.array(sample_texts[:30])).tolist() == expected(
        sample_texts[:30]
    )


def test_counts_edge_case_and_very_long_texts(spark, expected):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(1, 400_000)),
        "".join(random_words(2, 20_000)),
    ]
    assert collect_by_id(
        count_tokens(documents(spark, texts), PATH), "n_tokens"
    ) == expected(texts)


def test_counts_sample_texts_without_truncation(spark, sample, sample_texts, expected):
    counts = [
        row[1:]
        for row in sorted(queries.document_token_counts(spark, sample).collect())
    ]
    sizes = (len(text.encode()) for text in sample_texts)
    assert counts == [
        (size, n, n > 1024) for size, n in zip(sizes, expected(sample_texts))
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        TokenCounter.from_file(vocabulary_path("word_bpe_49k.json"))
