"""Run one corpus operator on a Parquet table and write the result to a new directory.

Documents have ``doc_id`` and ``text`` columns. Most commands also output documents, so they can
be chained. Existing directories are never overwritten.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.llm.decontamination import decontaminate
from fleetvitals.llm.main_text import extract_main_text
from fleetvitals.llm.minhash import MinHash
from fleetvitals.llm.near_duplicates import drop_near_duplicates
from fleetvitals.llm.neighbours import ForestSearch, nearest_neighbours
from fleetvitals.llm.pieces import PieceCodec
from fleetvitals.llm.pii import MIN_SCORE, redact_personal_data
from fleetvitals.llm.repeated_passages import remove_repeated_passages
from fleetvitals.llm.sharding import shuffle_into_shards, write_shards
from fleetvitals.llm.suffixes import SparseSuffixes
from fleetvitals.llm.token_counts import count_tokens
from fleetvitals.llm.toxicity import (
    MAX_EXAMPLES,
    THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
)
from fleetvitals.session import build_session
from fleetvitals.sources.files import exists

Job = Callable[[DataFrame, Namespace], None]


def _run_main_text(pages: DataFrame, options: Namespace) -> None:
    """Extract the main article text from pages (url, html) and drop the html column."""
    extract_main_text(pages).drop("html").write.parquet(options.output)


def _run_fit_toxicity(rows: DataFrame, options: Namespace) -> None:
    """Fit a toxicity model on labelled documents and save it."""
    spark = rows.sparkSession
    labels = spark.read.parquet(options.labels)
    fit_toxicity_model(rows, labels, max_examples=options.max_examples).save(
        spark, options.output
    )


def _run_drop_toxic(rows: DataFrame, options: Namespace) -> None:
    """Score documents with a saved toxicity model and keep those below the threshold."""
    model = ToxicityModel.load(rows.sparkSession, options.model)
    model.drop_toxic(rows, threshold=options.threshold).write.parquet(options.output)


def _run_near_dedup(rows: DataFrame, options: Namespace) -> None:
    """Keep one document per near-duplicate cluster."""
    drop_near_duplicates(rows, MinHash(options.shingle_words)).write.parquet(
        options.output
    )


def _run_passage_dedup(rows: DataFrame, options: Namespace) -> None:
    """Deduplicate long passages, keeping the first occurrence, and list the removed spans."""
    remove_repeated_passages(rows, SparseSuffixes(options.min_words)).write.parquet(
        options.output
    )


def _run_decontaminate(rows: DataFrame, options: Namespace) -> None:
    """Drop documents that contain a verbatim or re-parameterised benchmark item."""
    benchmark = rows.sparkSession.read.parquet(options.benchmark)
    decontaminate(rows, benchmark).write.parquet(options.output)


def _run_redact(rows: DataFrame, options: Namespace) -> None:
    """Replace PII with placeholders."""
    redact_personal_data(rows, min_score=options.min_score).write.parquet(
        options.output
    )


def _run_count_tokens(rows: DataFrame, options: Namespace) -> None:
    """Add the byte-level BPE token count for each document."""
    count_tokens(rows, options.tokenizer).write.parquet(options.output)


def _run_encode(rows: DataFrame, options: Namespace) -> None:
    """Add SentencePiece ids and n-best alternative segmentations for each document."""
    codec = PieceCodec(rows.sparkSession, options.model)
    codec.encode(rows, n_best=options.n_best).write.parquet(options.output)


def _run_decode(rows: DataFrame, options: Namespace) -> None:
    """Add the text decoded from each row's piece_ids."""
    PieceCodec(rows.sparkSession, options.model).decode(rows).write.parquet(
        options.output
    )


def _run_shard(rows: DataFrame, options: Namespace) -> None:
    """Shuffle rows uniformly into equal-sized shards, writing one directory per shard."""
    write_shards(
        shuffle_into_shards(rows, options.shards, seed=options.seed), options.output
    )


def _run_neighbours(vectors: DataFrame, options: Namespace) -> None:
    """Find each query's nearest neighbours among the input vectors (vec_id, embedding)."""
    queries = vectors.sparkSession.read.parquet(options.queries)
    search = ForestSearch(options.k, options.recall)
    nearest_neighbours(vectors, queries, search).write.parquet(options.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m fleetvitals.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, job: Job) -> Callable:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input", help="Parquet table to read")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(job=job)
        return subparser.add_argument

    add_command("main-text", _run_main_text)
    add_arg = add_command("fit-toxicity", _run_fit_toxicity)
    add_arg("--labels", required=True, help="Parquet table of doc_id and toxic, 0 or 1")
    add_arg(
        "--max-examples",
        type=int,
        default=MAX_EXAMPLES,
        help="bound on the training sample",
    )
    add_arg = add_command("drop-toxic", _run_drop_toxic)
    add_arg("--model", required=True, help="folder that fit-toxicity wrote")
    add_arg(
        "--threshold", type=float, default=THRESHOLD, help="least score of a toxic text"
    )
    add_arg = add_command("near-dedup", _run_near_dedup)
    add_arg(
        "--shingle-words",
        type=int,
        default=MinHash.shingle_words,
        help="words in a shingle",
    )
    add_arg = add_command("passage-dedup", _run_passage_dedup)
    add_arg(
        "--min-words",
        type=int,
        default=SparseSuffixes.min_words,
        help="shortest passage",
    )
    add_arg = add_command("decontaminate", _run_decontaminate)
    add_arg("--benchmark", required=True, help="Parquet table of item_id and text")
    add_arg = add_command("redact", _run_redact)
    add_arg("--min-score", type=float, default=MIN_SCORE, help="least score of a span")
    add_arg = add_command("count-tokens", _run_count_tokens)
    add_arg("--tokenizer", required=True, help="tokenizer file in JSON")
    add_arg = add_command("encode", _run_encode)
    add_arg("--model", required=True, help="SentencePiece model file")
    add_arg("--n-best", type=int, default=1, help="segmentations of each text")
    add_arg = add_command("decode", _run_decode)
    add_arg("--model", required=True, help="SentencePiece model file")
    add_arg = add_command("shard", _run_shard)
    add_arg("--shards", type=int, required=True, help="number of shards")
    add_arg("--seed", type=int, default=0, help="another seed gives another shuffle")
    add_arg = add_command("neighbours", _run_neighbours)
    add_arg("--queries", required=True, help="Parquet table of vec_id and embedding")
    add_arg("-k", type=int, default=ForestSearch.k, help="neighbours of each query")
    add_arg(
        "--recall",
        type=float,
        default=ForestSearch.recall,
        help="1 makes the search exact",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` (default: the command-line arguments) and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = spark or build_session()
    if exists(spark, options.output):
        parser.error(f"{options.output} exists already")
    options.job(spark.read.parquet(options.input), options)
