"""Test toxicity features, training and scoring. All insults are synthetic test data."""

import math

import numpy as np
import pyarrow as pa
import pytest

from fleetvitals.llm import queries, toxicity
from fleetvitals.llm.toxicity import ToxicityModel, fit_toxicity_model
from fleetvitals.llm.toxicity_features import FEATURES, LearnedLexicon, extract_features
from fleetvitals.session import create_small_dataframe
from tests.llm.builders import EDGE_CASE_TEXTS, collect_by_id, documents, random_words

LABELS_SCHEMA = "doc_id long, toxic int"
SLANG = ["zorbling", "zorblers", "grakt", "vlemsy"]


def features(*texts, fold=1):
    lexicon = LearnedLexicon(
        pa.array(["grakt", "zorb-"]), np.array([[0, 0.75], [0.25, 0.5]])
    )
    rows = extract_features(pa.array(texts), lexicon, np.full(len(texts), fold))
    return [
        {name: x for name, x in zip(FEATURES, row, strict=True) if x} for row in rows
    ]


def test_features_match_hand_computed_values():
    text = "YOU are an 1d!ot, grakt!!"
    expected = {
        "log_words": math.log(6),
        "insult_density": 1 / 5,
        "learned_word_density": 0.75 / 5,
        "learned_word_top1": 0.75,
        "learned_stem_density": 0.75 / 5,
        "learned_stem_top1": 0.75,
        "second_person_density": 1 / 5,
        "second_person_proximity": 1 / 3,
        "capitals_rate": 1 / 5,
        "punctuation_rate": 4 / len(text),
        "exclamation_rate": 3 / len(text),
        "obfuscation_rate": 1 / 5,
        "obfuscated_offence_rate": 1 / 5,
    }
    assert features(text) == [pytest.approx(expected)]


def test_features_do_not_leak_across_texts_or_folds():
    first, empty, second = features("thank you", "", "moron grakt zorbled", fold=0)
    assert empty == {} == features("")[0]
    assert "second_person_proximity" not in first | second
    assert "learned_word_top1" not in second and second["learned_stem_top1"] == 0.25


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on slang absent from the static lexicons, with 60 copies of one toxic text."""
    texts = [
        random_words(n, 40 + n % 37, 300) + SLANG[n % 3 :][:2] * (n % 5 == 0)
        for n in range(400)
    ]
    texts += [["harmless", *random_words(0, 40, 300), *SLANG]] * 60
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(460)]
    labels += [(0, 0), (1, None), (None, 1), (9999, 1)]
    return fit_toxicity_model(
        documents(spark, texts), create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )


def test_learns_slang_without_overfitting_to_duplicated_text(spark, model):
    terms = set(model.lexicon.terms.to_pylist())
    assert terms >= set(SLANG) and "harmless" not in terms
    texts = [
        random_words(-1, 40, 300) + extra for extra in (SLANG[:2], ["harmless"], [])
    ]
    non_toxic_df = model.drop_toxic(documents(spark, texts))
    assert collect_by_id(non_toxic_df, "text") == list(map(" ".join, texts[1:]))


def test_scores_edge_case_texts_and_preserves_conflicting_columns(spark, model):
    conflicting_columns = (
        "features label prediction probability rawPrediction raw toxicity".split()
    )
    df = documents(spark, [*EDGE_CASE_TEXTS, random_words(1, 400_000, 300)])
    scored_df = model.score(
        df.selectExpr("*", *(f"'kept' AS {name}" for name in conflicting_columns))
    )
    assert scored_df.columns == [*df.columns, *conflicting_columns]
    for row in scored_df.drop("text").collect():
        assert 0 <= row.toxicity < 0.7 and set(row[1:-1]) == {"kept"}


def test_save_and_load_preserves_scores(spark, model, tmp_path, monkeypatch):
    df = documents(
        spark,
        [*EDGE_CASE_TEXTS, *(random_words(-n, 40, 300) + SLANG[:n] for n in range(4))],
    )
    models = {"fitted": model, "constant": ToxicityModel(0.25)}
    expected = {
        name: collect_by_id(original.score(df), "toxicity")
        for name, original in models.items()
    }
    for name, original in models.items():
        original.save(spark, str(tmp_path / name))

    # Simulate loading in another process, where the temporary column names differ.
    for column in ("_FEATURES", "_PROBABILITY", "_CALIBRATED"):
        monkeypatch.setattr(toxicity, column, f"other{column}")
    for name, scores in expected.items():
        loaded = ToxicityModel.load(spark, str(tmp_path / name))
        assert collect_by_id(loaded.score(df), "toxicity") == scores


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(0, 0)], 0.0), ([(0, 1)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    df = documents(spark, ["some text", None])
    constant_model = fit_toxicity_model(
        df, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert collect_by_id(constant_model.score(df), "toxicity") == [score, score]


def test_held_out_accuracy_and_calibration_on_sample_data(spark, sample):
    labels_df = queries.read_table(spark, sample, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, sample)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    score, predicted, toxic = np.array(
        held_out_df.select("score", "predicted", "toxic").collect()
    ).T
    assert np.array_equal(predicted, score >= 0.7)
    assert predicted[toxic == 1].mean() >= 0.75 and predicted[toxic == 0].mean() <= 0.02
    assert np.mean((score - toxic) ** 2) < toxic.var() / 3
