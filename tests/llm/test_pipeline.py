"""Test the corpus pipeline end to end. All insults and personal data are synthetic."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from fleetvitals.llm.queries import PIECE_VOCABULARY
from fleetvitals.llm.vocabularies import vocabulary_path
from fleetvitals.session import create_small_dataframe
from tests.llm.builders import replace_random_words, random_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ADDED_COLUMNS = ["piece_ids", "piece_score", "alternatives", "round_trip", "n_pieces"]
BENCHMARK_ITEM = random_words(-1, 30, 300)


def make_clean_words(seed):
    return random_words(seed, 100 + seed % 37, 300)


def write_input_tables(spark, directory, texts, labels):
    rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in texts]
    tables = {
        "documents": create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA),
        "labels": create_small_dataframe(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_small_dataframe(
            spark, [(0, " ".join(BENCHMARK_ITEM))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(directory / f"{name}.parquet"))
    return str(directory)


@pytest.mark.usefixtures("losses")
def test_applies_every_stage_despite_task_failures(spark, tmp_path_factory):
    insults = ["you", "stupid", "worthless", "idiot"]
    words_by_id = {
        n: make_clean_words(n) + (insults if n % 5 == 0 else []) for n in range(200)
    } | {
        200: insults + make_clean_words(200),
        201: make_clean_words(1),
        202: replace_random_words(make_clean_words(2), 0, 1),
        203: make_clean_words(203) + BENCHMARK_ITEM,
        204: [*make_clean_words(204), "write", "to", "someone@mail.example"],
        # Kept because its only near-duplicate is dropped as toxic before deduplication.
        205: make_clean_words(5),
    }
    texts = [
        *((n, " ".join(words)) for n, words in words_by_id.items()),
        (206, None),
        (207, ""),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    input_dir = write_input_tables(
        spark, tmp_path_factory.mktemp("corpus"), [*texts, texts[3]], labels
    )

    result = corpus_pipeline.run(spark, input_dir)
    rows = sorted(result.collect())
    assert (
        result.columns
        == [column.split()[0] for column in DOCUMENTS_SCHEMA.split(", ")]
        + ADDED_COLUMNS
    )
    expected = {n: " ".join(make_clean_words(n)) for n in range(200) if n % 5} | {
        204: " ".join([*make_clean_words(204), "write to [EMAIL]"]),
        205: " ".join(make_clean_words(5)),
        206: "",
        207: "",
    }
    assert [(row.doc_id, row.text) for row in rows] == list(expected.items())
    tokenizer = SentencePieceProcessor(model_file=vocabulary_path(PIECE_VOCABULARY))
    for row in rows:
        assert (row.n_chars, row.source, row.round_trip) == (len(row.text), "web", True)
        assert row.piece_ids == tokenizer.encode(row.text)


def test_empty_input_returns_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [], []))
    assert result.isEmpty() and result.columns[5:] == ADDED_COLUMNS
