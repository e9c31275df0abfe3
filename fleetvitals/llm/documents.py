"""Native Spark helpers for preparing a corpus and joining per-document results back to it."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, max_by, struct

from fleetvitals.operators.joins import split_by_key_hash
from fleetvitals.session import checkpoint


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def sanitize_text(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return coalesce(make_valid_utf8(named(name).cast("string")), lit(""))


def deduplicate_by_id(df: DataFrame, id_col: str, order_by: Column) -> DataFrame:
    """Deduplicate rows on non-null ids, keeping the row with the largest ``order_by`` value.

    Duplicates are detected from the id column alone, and only their rows are shuffled.
    """
    key = named(id_col)
    duplicate_ids = (
        df.filter(key.isNotNull()).groupBy(key).agg(F.count("*").alias("_rows"))
    )
    duplicate_ids = duplicate_ids.filter("_rows > 1").select(key)
    if not (count := duplicate_ids.count()):
        return df
    candidates, unmatched = split_by_key_hash(
        df.filter(key.isNotNull()), checkpoint(duplicate_ids), count
    )
    max_row = max_by(struct(*map(named, df.columns)), struct(order_by))
    deduplicated = candidates.groupBy(key).agg(max_row.alias("_row")).select("_row.*")
    return unmatched.union(deduplicated).union(df.filter(key.isNull()))


def prepare_corpus(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Build the input for corpus operators: ``text`` and a unique, non-null ``doc_id``."""
    corpus = df.select(sanitize_text(text_col), named(id_col).cast("long")).toDF(
        "text", "doc_id"
    )
    return deduplicate_by_id(corpus.filter("doc_id IS NOT NULL"), "doc_id", col("text"))


def join_doc_results(
    corpus: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join materialised ``results`` on ``doc_id``, using an ``inner`` or ``left`` join.

    Results usually cover few documents. As long as their ids are small enough to broadcast, the
    texts of all other documents are not shuffled.
    """
    candidates, unmatched = split_by_key_hash(
        corpus, results.select("doc_id"), results.count()
    )
    joined = candidates.join(results.hint("merge"), "doc_id", how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def exclude_ids(df: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Anti-join ``df`` against the ``doc_id`` values in ``ids``, keeping all columns."""
    ids = checkpoint(
        ids.select(col("doc_id").cast(df.schema[id_col].dataType).alias(id_col))
    )
    candidates, unmatched = split_by_key_hash(df, ids, ids.count())
    return unmatched.unionByName(
        candidates.join(ids.hint("merge"), id_col, "left_anti")
    )
