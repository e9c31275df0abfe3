"""Test the lattice search against the SentencePiece library and brute-force segmentation."""

import itertools
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, transform
from sentencepiece import SentencePieceProcessor

from fleetvitals.llm import pieces, queries
from fleetvitals.llm.piece_model import PieceModel
from fleetvitals.llm.pieces import PieceCodec, Segmenter, alternative_ids
from fleetvitals.llm.vocabularies import vocabulary_path
from fleetvitals.session import create_small_dataframe
from tests.llm.builders import EDGE_CASE_TEXTS, collect_by_id, documents, random_words

PATH = vocabulary_path(queries.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def model():
    return PieceModel(PATH)


@pytest.fixture(scope="module")
def segmenter(model):
    return Segmenter(model)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark, PATH)


def n_best(segmenter, text, n):
    """Return the score and full list of piece IDs for each of the n best segmentations."""
    ids, (score,), (alternatives,) = segmenter.encode(pa.array([text]), n)
    ranked = [(score, ids[0].as_py())]
    for score, edits in alternatives:
        edited_ids = ids[0].as_py()
        for start, end, replacement in reversed(edits):
            edited_ids[start:end] = replacement
        ranked.append((score, edited_ids))
    return ranked


def write_unigram_model(directory, trims_spaces=False):
    """Write a tiny unigram model with random scores as hand-encoded protobuf; return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        score_and_type = b"\x15" + struct.pack("<f", score) + bytes([24, piece_type])
        return encode_field(1, encode_field(1, text.encode()) + score_and_type)

    rng = random.Random(0)
    piece_texts = (
        "".join(p) for size in (1, 2, 3) for p in itertools.product("ab▁", repeat=size)
    )
    path = directory / "unigram.model"
    path.write_bytes(
        encode_piece("<unk>", 0, 2)
        + b"".join(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256))
        + b"".join(
            encode_piece(s, -rng.uniform(1, 6), 1) for s in piece_texts if "a▁" not in s
        )
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(
            3, encode_field(1, b"identity") + bytes([24, 1, 32, trims_spaces])
        )
    )
    return str(path)


FRAGMENTS = st.sampled_from(
    [*" \n\t▁ae.1é日👩", "  ", " the", "tion", "ing", "==", "<s>"]
)


@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=2), max_size=14).map("".join), max_size=4
    )
)
@settings(max_examples=400, deadline=None)
def test_best_path_matches_sentencepiece_and_round_trips(segmenter, library, texts):
    ids, scores, _ = segmenter.encode(pa.array(texts, pa.string()), 2)
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert not scores.any()
    assert segmenter.decode(ids) == [text.replace("▁", " ") for text in texts]


@pytest.mark.parametrize(
    "text", ["a", "station", "the cat sat", "aaaaaaaa", "in  in in"]
)
@pytest.mark.parametrize("n", [3, 40])
def test_n_best_matches_brute_force(model, segmenter, library, text, n):
    def iter_segmentations(suffix):
        if not suffix:
            yield []
        for size in range(1, len(suffix) + 1):
            if piece_id := library.piece_to_id(suffix[:size]):
                yield from (
                    [piece_id, *tail] for tail in iter_segmentations(suffix[size:])
                )

    def compute_score(ids):
        return model.scores[ids].sum() + model.junction_scores(ids[:-1], ids[1:]).sum()

    escaped_text = f" {text}".replace(" ", "▁")
    all_scores = {
        tuple(ids): compute_score(np.array(ids))
        for ids in iter_segmentations(escaped_text)
    }
    actual = n_best(segmenter, text, n)
    scores = pytest.approx([score for score, _ in actual], abs=1e-4)
    assert sorted(all_scores.values(), reverse=True)[:n] == scores
    assert [all_scores[*ids] for _, ids in actual] == scores
    assert len({tuple(ids) for _, ids in actual}) == len(actual)


@pytest.mark.parametrize("text", ["abba", "ab ba  baab", " aé b"])
def test_unigram_n_best_matches_sentencepiece(tmp_path, text):
    path = write_unigram_model(tmp_path)
    expected = SentencePieceProcessor(model_file=path).nbest_encode(text, nbest_size=6)
    assert [ids for _, ids in n_best(Segmenter(PieceModel(path)), text, 6)] == expected


def test_rejects_lossy_model(tmp_path):
    with pytest.raises(ValueError, match="not a lossless"):
        PieceModel(write_unigram_model(tmp_path, trims_spaces=True))


def test_results_are_independent_of_batch_and_cache_size(
    model, segmenter, sample_texts, monkeypatch
):
    _, _, batch_alternatives = segmenter.encode(pa.array(sample_texts[:20]), 4)
    monkeypatch.setattr(pieces, "_REMEMBERED_BYTES", 500)
    monkeypatch.setattr(pieces, "_REMEMBERED_LISTS", 1)
    small_cache_segmenter = Segmenter(model)
    assert [
        small_cache_segmenter.encode(pa.array([text]), 4)[2][0]
        for text in sample_texts[:20]
    ] == batch_alternatives


def test_edge_case_and_very_long_texts_round_trip(spark, codec, library):
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(1, 400_000))]
    encoded_df = codec.encode(documents(spark, texts), n_best=2)
    result = codec.decode(encoded_df).toArrow().sort_by("doc_id")
    assert result["piece_ids"].to_pylist() == [
        library.encode(text or "") for text in texts
    ]
    assert result["decoded"].to_pylist() == [text or "" for text in texts]


def test_every_alternative_decodes_to_original_text(spark, codec):
    encoded_df = codec.encode(
        documents(spark, ["international stations, naïve 日本"]), n_best=12
    )
    alternatives_df = encoded_df.withColumn(
        "ids", explode(transform("alternatives", alternative_ids))
    )
    rows = codec.decode(alternatives_df, "ids").collect()
    assert len({tuple(row.ids) for row in rows} - {tuple(rows[0].piece_ids)}) == 11
    assert all(row.decoded == row.text for row in rows)


def test_decodes_control_pieces_invalid_utf8_and_nulls(spark, codec, library):
    ids = [
        [1, *library.encode("hi there"), 2],
        [*library.encode("a"), 3 + 0xE2, 3 + 0x82, 0],
        [],
    ]
    df = create_small_dataframe(
        spark, enumerate([*ids, None, [None]]), "doc_id long, piece_ids array<int>"
    )
    assert collect_by_id(codec.decode(df), "decoded") == [
        *map(library.decode, ids),
        "",
        "",
    ]


def test_sample_encoding_matches_sentencepiece(spark, sample, sample_texts, library):
    result = queries.document_pieces(spark, sample).toArrow().sort_by("doc_id")
    assert result["piece_ids"].to_pylist() == library.encode(
        sample_texts, num_threads=1
    )
    assert all(result["round_trip"].to_pylist())
