"""Build training tokens from raw documents: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns.
Null text is treated as empty and retained, duplicate ids are reduced to one row during
near-duplicate removal, and empty input produces an empty result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fleetvitals.llm.decontamination import decontaminate
from fleetvitals.llm.near_duplicates import drop_near_duplicates
from fleetvitals.llm.pii import redact_personal_data
from fleetvitals.llm.queries import read_table, toxicity_model, with_checked_pieces
from fleetvitals.session import build_session, new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels and drop documents scoring 0.7 or higher."""
    return toxicity_model(docs, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or re-parameterised benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece ids and n-best alternatives, verified by round-trip decoding."""
    return with_checked_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table.

    Each stage's output is written as Parquet to a new directory under ``spark.checkpoint.dir``
    and read back. This truncates lineage, so executor loss never recomputes an earlier stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the result as Parquet")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
