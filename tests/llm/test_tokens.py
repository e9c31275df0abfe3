"""Test that vectorised word splitting matches Python's regex tokenisation."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetvitals.llm import tokens
from fleetvitals.llm.tokens import Tokens


@given(st.lists(st.text("ab é日\n\t\x1c\u00a0", max_size=12), max_size=6))
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace(texts):
    words = Tokens.words(pa.array(["sliced off", *texts])[1:])
    decoded = [words.strings()[code] for code in words.codes]
    actual = [
        decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [re.findall(r"\S+", text, re.ASCII) for text in texts]


def test_slices_keep_texts_intact_and_limit_bytes_after_first_text(monkeypatch):
    monkeypatch.setattr(tokens, "SLICE_BYTES", 10)
    texts = ["", "abcd", "efgh", "x" * 95, "ij", "", "klmnopqrs", "t"]
    chunks = [texts[text_slice] for text_slice in tokens.iter_slices(pa.array(texts))]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[1:])) < 10 for chunk in chunks)
    assert not list(tokens.iter_slices(pa.array([], pa.string())))
