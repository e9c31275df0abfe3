"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

Training uses a sample of at most ``max_examples`` labelled documents and has three steps.

1. Learn a lexicon from the labels to cover languages and slang that fixed word lists miss. The
   lexicon is cross-fitted to prevent target leakage: each example's features come from a lexicon
   trained without its fold, so the trees learn how reliable the lexicon is on unseen text.
2. Train Spark ML gradient-boosted trees on all folds but one.
3. Fit isotonic regression on the held-out fold to calibrate the trees' output as a probability.

Scoring is one pass over the corpus without a shuffle.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    col,
    collect_set,
    floor,
    greatest,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from fleetvitals.llm.documents import (
    prepare_corpus,
    named,
    sanitize_text,
    temp_column_name,
)
from fleetvitals.llm.tokens import Tokens, ngram_hashes, lists
from fleetvitals.llm.toxicity_features import (
    FEATURES,
    LearnedLexicon,
    Words,
    extract_features,
)
from fleetvitals.llm.workers import Columns, map_slices, with_text_columns
from fleetvitals.operators.skew import first_per_group
from fleetvitals.session import checkpoint, create_small_dataframe

THRESHOLD = 0.7
MAX_EXAMPLES = 30_000
MAX_TERMS = 50_000

_FOLDS, _CALIBRATION_FOLD = 5, 0
_GBT_PARAMS = {
    "maxIter": 25,
    "maxDepth": 3,
    "maxBins": 64,
    "stepSize": 0.2,
    "minInstancesPerNode": 3,
}
_CALIBRATION_DECIMALS = 3
_FINGERPRINT_SHINGLE_WORDS = 8

# Additive smoothing: each term gets this many pseudo-examples at the overall toxicity rate.
_PRIOR_EXAMPLES = 2

_FEATURES = temp_column_name()
_PROBABILITY = temp_column_name()
_CALIBRATED = temp_column_name()


def _compute_fingerprints(texts: pa.Array) -> Columns:
    """Return each text's minimum shingle hash, shared by duplicates and most near-duplicates."""
    words = Tokens.words(pc.utf8_lower(texts))
    hashes = words.hashes()
    min_hashes = [
        ngram_hashes(
            hashes[start:end], min(_FINGERPRINT_SHINGLE_WORDS, end - start)
        ).min()
        for start, end in pairwise(words.offsets)
    ]
    return [np.array(min_hashes).view(np.int64)]


def _count_terms(texts: pa.Array, groups: pa.Array) -> Columns:
    """Compute each term's document frequency per group of examples in the batch."""
    words = Words.of(texts)
    postings = pa.table({"code": words.tokens.codes, "text": words.tokens.owners()})
    postings = postings.group_by(["code", "text"], use_threads=False).aggregate([])
    terms = pa.concat_tables(
        pa.table({"term": forms.take(postings["code"]), "text": postings["text"]})
        for forms in words.terms()
    ).drop_null()
    counts = (
        terms.append_column("group", groups.take(terms["text"]))
        .group_by(["term", "group"], use_threads=False)
        .aggregate([("text", "count_distinct")])
    )
    return [
        counts[name].combine_chunks()
        for name in ("term", "group", "text_count_distinct")
    ]


def _featurize_batch(
    lexicon: LearnedLexicon, texts: pa.Array, folds: pa.Array
) -> Columns:
    features = extract_features(texts, lexicon, folds.to_numpy())
    return [lists(np.arange(len(texts) + 1) * len(FEATURES), features.ravel())]


def _with_features(df: DataFrame, lexicon: LearnedLexicon, text: Column, fold: Column):
    df = with_text_columns(
        df, partial(_featurize_batch, lexicon), f"{_FEATURES} array<double>", text, fold
    )
    return df.withColumn(_FEATURES, array_to_vector(_FEATURES))


def _sample_training_examples(
    corpus: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Return a bounded sample with ``label`` and ``fold``, deduplicated by fingerprint and label.

    Without deduplication, every rare word in a heavily duplicated toxic text would score as toxic.
    """
    sample = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(corpus, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(seed)), "doc_id")
        .limit(max_examples)
    )
    texts = corpus.join(broadcast(checkpoint(sample)), "doc_id")
    texts = with_text_columns(texts, _compute_fingerprints, "family long", col("text"))
    examples = first_per_group(texts, ["family", "label"], ["doc_id"])
    return examples.withColumn("fold", pmod(xxhash64("family", lit(seed)), lit(_FOLDS)))


def _learn_lexicon(
    examples: DataFrame, toxic_share: float, max_terms: int
) -> LearnedLexicon:
    """Select the terms whose smoothed toxicity rate is closer to 1 than to ``toxic_share``."""
    grouped = examples.select("text", (2 * col("fold") + col("label")).alias("group"))
    counts = map_slices(grouped, _count_terms, "term string, group long, texts long")
    fold = floor(col("group") / 2)
    label = col("group") % 2

    def out_of_fold_strength(excluded_fold: int) -> Column:
        doc_count = when(fold != excluded_fold, col("texts")).otherwise(0)
        excess_toxic = F.sum(doc_count * label) - toxic_share * F.sum(doc_count)
        strength = (
            excess_toxic / (F.sum(doc_count) + _PRIOR_EXAMPLES) / (1 - toxic_share)
        )
        return greatest(2 * strength - 1, lit(0.0)).cast("float")

    top_terms = (
        counts.groupBy("term")
        .agg(array(*map(out_of_fold_strength, range(_FOLDS + 1))).alias("strengths"))
        .filter(array_max("strengths") > 1e-6)
        .orderBy(array_max("strengths").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    strengths = (
        pc.list_flatten(top_terms["strengths"]).to_numpy().reshape(-1, _FOLDS + 1)
    )
    return LearnedLexicon(top_terms["term"].combine_chunks(), strengths)


def _set_model_columns(trees: GBTClassificationModel) -> GBTClassificationModel:
    """Configure the model to use this process's temporary columns and disable other outputs."""
    trees = trees.setFeaturesCol(_FEATURES).setProbabilityCol(_PROBABILITY)
    return trees.setPredictionCol("").setRawPredictionCol("")


def _build_pipeline_model(
    trees: GBTClassificationModel, calibrator: IsotonicRegressionModel
) -> PipelineModel:
    calibrator = calibrator.setFeaturesCol(_PROBABILITY).setFeatureIndex(1)
    return PipelineModel(
        [_set_model_columns(trees), calibrator.setPredictionCol(_CALIBRATED)]
    )


def _fit_calibrated_trees(examples: DataFrame, seed: int) -> PipelineModel:
    is_holdout = col("fold") == _CALIBRATION_FOLD
    gbt = GBTClassifier(featuresCol=_FEATURES, seed=seed, **_GBT_PARAMS)
    trees = _set_model_columns(gbt.fit(examples.filter(~is_holdout)))

    # Synthetic examples at 0 and 1 keep the calibration curve increasing if the fold lacks a class.
    endpoints = create_small_dataframe(
        examples.sparkSession, [(0.0, 0), (1.0, 1)], "raw double, label int"
    )
    raw_score = F.round(vector_to_array(col(_PROBABILITY))[1], _CALIBRATION_DECIMALS)
    predictions = trees.transform(examples.filter(is_holdout)).select(
        raw_score.alias("raw"), "label"
    )
    return _build_pipeline_model(
        trees, IsotonicRegression(featuresCol="raw").fit(predictions.union(endpoints))
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer. Without a ``classifier``, it predicts the base rate ``toxic_share``."""

    toxic_share: float
    lexicon: LearnedLexicon | None = None
    classifier: PipelineModel | None = None

    def _scored(self, df: DataFrame, text_col: str) -> DataFrame:
        if self.classifier is None:
            return df.withColumn(_CALIBRATED, lit(self.toxic_share))
        features = _with_features(
            df, self.lexicon, sanitize_text(text_col), lit(_FOLDS)
        )
        return self.classifier.transform(features).drop(_FEATURES, _PROBABILITY)

    def score(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``toxicity``, the probability from 0 to 1 that the whole text is toxic.

        Only ``text_col`` is read. Null or empty text is scored as having no words. Other columns,
        duplicate rows and empty DataFrames pass through; an existing ``toxicity`` is overwritten.
        """
        scored = self._scored(df, text_col)
        return scored.withColumn("toxicity", col(_CALIBRATED)).drop(_CALIBRATED)

    def drop_toxic(
        self, df: DataFrame, text_col: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        scored = self._scored(df, text_col)
        return scored.filter(col(_CALIBRATED) < threshold).drop(_CALIBRATED)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so other corpora can be scored without labels."""
        lexicon = None, None
        if self.classifier is not None:
            lexicon = (
                self.lexicon.terms.to_pylist(),
                self.lexicon.strengths.ravel().tolist(),
            )
        schema = "toxic_share double, terms array<string>, strengths array<float>"
        create_small_dataframe(
            spark, [(self.toxic_share, *lexicon)], schema
        ).write.parquet(f"{path}/lexicon")
        if self.classifier is not None:
            self.classifier.save(f"{path}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model saved to ``path``. It produces the same scores as the original."""
        toxic_share, terms, strengths = spark.read.parquet(f"{path}/lexicon").first()
        if terms is None:
            return cls(toxic_share)
        strengths = np.array(strengths, np.float32).reshape(-1, _FOLDS + 1)
        lexicon = LearnedLexicon(pa.array(terms, pa.string()), strengths)
        return cls(
            toxic_share,
            lexicon,
            _build_pipeline_model(*PipelineModel.load(f"{path}/classifier").stages),
        )


def fit_toxicity_model(
    df: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` rows of ``df`` labelled 0 or 1 in ``labels``.

    Rows are sampled by a hash of the ID, and the lexicon keeps the ``max_terms`` strongest terms.
    Null labels and labels without a document are ignored; conflicting labels resolve to toxic.
    If the training folds lack either class, the model predicts a constant (0 with no examples).
    """
    labels = labels.select(
        named(id_col).cast("long").alias("doc_id"),
        named(label_col).cast("int").alias("label"),
    )
    examples = checkpoint(
        _sample_training_examples(
            prepare_corpus(df, id_col, text_col), labels, max_examples, seed
        )
    )
    training_labels = collect_set(when(col("fold") != _CALIBRATION_FOLD, col("label")))
    toxic_share, num_classes = examples.agg(avg("label"), size(training_labels)).first()
    if num_classes < 2:
        return ToxicityModel(toxic_share or 0.0)

    lexicon = _learn_lexicon(examples, toxic_share, max_terms)
    features = _with_features(examples, lexicon, col("text"), col("fold")).drop("text")
    # Boosting makes many short passes over a few megabytes. A single sorted partition is fastest
    # and makes the model independent of the corpus's partitioning and row order.
    features = checkpoint(features.repartition(1).sortWithinPartitions("doc_id"))
    return ToxicityModel(toxic_share, lexicon, _fit_calibrated_trees(features, seed))
