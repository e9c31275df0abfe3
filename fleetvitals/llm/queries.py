"""Run each corpus operator with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from fleetvitals.llm.decontamination import contamination_report
from fleetvitals.llm.main_text import extract_main_text
from fleetvitals.llm.minhash import MinHash
from fleetvitals.llm.near_duplicates import near_duplicate_groups
from fleetvitals.llm.neighbours import nearest_neighbours
from fleetvitals.llm.pieces import PieceCodec
from fleetvitals.llm.pii import find_personal_data
from fleetvitals.llm.repeated_passages import remove_repeated_passages
from fleetvitals.llm.sharding import shuffle_into_shards
from fleetvitals.llm.token_counts import count_tokens
from fleetvitals.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity_model
from fleetvitals.llm.vocabularies import vocabulary_path
from fleetvitals.sources.snapshot import table_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
SEGMENTATIONS = 4
SHARDS = 24

# PII types that have their own count column in the audit.
AUDITED_PII_TYPES = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def personal_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII ``spans``, with counts and a digest for the audited PII types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in AUDITED_PII_TYPES
        ),
        sha2(format_spans(filter_spans(*AUDITED_PII_TYPES)), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
        coalesce(array_max("pii_spans.score"), lit(0.0)).alias("top_score"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    documents = read_table(spark, data_dir, "documents")
    return count_tokens(documents, vocabulary_path(BYTE_VOCABULARY)).select(
        "doc_id",
        length(_text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its size and checksum after the shuffle.

    The size is the text's byte length plus 8 bytes for the id. Shards are balanced by row count
    and reassigned from scratch when the shard count changes, so ``grown_shard`` is null.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(documents, SHARDS).select(
        "doc_id",
        (length(_text_bytes()).cast("long") + 8).alias("size"),
        crc32(_text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, either verbatim or re-parameterised."""
    documents = read_table(spark, data_dir, "documents")
    return contamination_report(documents, read_table(spark, data_dir, "benchmark"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 100 == 0)
    )
    return neighbours.orderBy("query_id", "rank")


def with_checked_pieces(documents: DataFrame) -> DataFrame:
    """Add the n-best segmentations, ``n_pieces`` and the ``round_trip`` verification flag."""
    codec = PieceCodec(documents.sparkSession, vocabulary_path(PIECE_VOCABULARY))
    encoded = codec.encode(documents, n_best=SEGMENTATIONS, verify=True)
    return encoded.withColumn("n_pieces", size("piece_ids").cast("long"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, alternative segmentations and round-trip flag."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_checked_pieces(documents).drop("text")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_toxicity_model(documents, labels.filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated toxicity score, predicted label and holdout flag."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity_model(documents, data_dir).score(documents)
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate passages of 50 or more words and its deduplicated text."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by MinHash on four-word shingles and flag which to keep."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, MinHash(shingle_words=4))
