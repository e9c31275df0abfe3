"""Detect benchmark items in a corpus, including copies with altered numbers, names or units.

Documents and items are normalised to templates and joined on their token window hashes. Matches
between a document and an item at the same relative offset form an alignment. A re-parameterised
question substitutes placeholders consistently: each item value always maps to the same value, and
distinct names stay distinct. If an alignment fails that check, only its verbatim windows count.

Uses only DataFrame functions. The benchmark windows are size-checked before being broadcast; as
long as they fit, only texts with a match are shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetvitals.llm.documents import (
    prepare_corpus,
    sanitize_text,
    join_doc_results,
    exclude_ids,
)
from fleetvitals.llm.templates import NAME, is_placeholder, window_hashes, with_template
from fleetvitals.operators.joins import lookup_join
from fleetvitals.session import checkpoint

WINDOW_TOKENS = 8
MIN_MATCHED_TOKENS = 13


def _build_item_variants(benchmark: DataFrame) -> DataFrame:
    """Build original and lowercase variants (``form``) of each item, so lowercased copies match."""
    texts = explode(array(sanitize_text("text"), lower(sanitize_text("text"))))
    variants = benchmark.select("item_id", texts.alias("text")).distinct()
    return with_template(variants.withColumn("form", xxhash64("text")))


def _find_alignments(corpus: DataFrame, variants: DataFrame, width: int) -> DataFrame:
    """Collect each document's ``alignments``: variant, ``shift`` and matching window ``starts``."""
    item_windows = window_hashes(variants.dropDuplicates(["form"]), "form", width)
    doc_windows = window_hashes(
        with_template(corpus), "doc_id", width
    ).withColumnRenamed("start", "at")
    return (
        lookup_join(doc_windows, item_windows, "window")
        .groupBy("doc_id", "form", (col("at") - col("start")).alias("shift"))
        .agg(sort_array(collect_list("start")).alias("starts"))
        .groupBy("doc_id")
        .agg(collect_list(struct("form", "shift", "starts")).alias("alignments"))
    )


def _extract_aligned_passages(
    corpus: DataFrame, alignments: DataFrame, width: int
) -> DataFrame:
    """Return one row per alignment, with the document's words from its first to last window."""

    def with_passage(alignment: Column) -> Column:
        starts = alignment["starts"]
        positions = sequence(array_min(starts), array_max(starts) + width - 1)
        passage = transform(
            positions, lambda pos: get("words", pos + alignment["shift"])
        )
        return alignment.withField("passage", passage)

    # Explode a single-element array so the optimiser cannot inline tokenisation into the loop.
    return (
        with_template(join_doc_results(corpus, alignments))
        .withColumn("words", explode(array("words")))
        .select("doc_id", inline(transform("alignments", with_passage)))
    )


def _verify_alignments(aligned: DataFrame, width: int) -> DataFrame:
    """Add the item positions each alignment covers (``places``) and whether any is ``changed``."""

    def item_token(pos: Column) -> Column:
        return get("words", pos)

    def doc_token(pos: Column) -> Column:
        return get("passage", pos - get("starts", 0))

    def token_pair(pos: Column) -> Column:
        return concat_ws(" ", item_token(pos), doc_token(pos))

    def is_changed(pos: Column) -> Column:
        return item_token(pos) != doc_token(pos)

    def window_positions(start: Column) -> Column:
        return sequence(start, start + width - 1)

    def covered_positions(starts: Column) -> Column:
        return array_distinct(flatten(transform(starts, window_positions)))

    def has_unique_mapping(
        key_fn: Callable[[Column], Column], positions: Column
    ) -> Column:
        n_keys, n_pairs = (
            size(array_distinct(transform(positions, fn)))
            for fn in (key_fn, token_pair)
        )
        return n_keys == n_pairs

    slots = F.filter(
        covered_positions(col("starts")),
        lambda pos: is_placeholder(get("template", pos)),
    )
    name_slots = F.filter("slots", lambda pos: get("template", pos) == NAME)
    is_consistent = has_unique_mapping(item_token, col("slots")) & has_unique_mapping(
        doc_token, name_slots
    )
    verbatim_starts = F.filter(
        "starts", lambda start: ~exists(window_positions(start), is_changed)
    )
    return (
        aligned.withColumn("slots", slots)
        .withColumn(
            "places",
            covered_positions(
                when(is_consistent, col("starts")).otherwise(verbatim_starts)
            ),
        )
        .withColumn("changed", exists("places", is_changed))
    )


def find_benchmark_matches(
    df: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_tokens: int = WINDOW_TOKENS,
    min_matched_tokens: int = MIN_MATCHED_TOKENS,
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    A document matches an item if its windows cover at least ``min_matched_tokens`` of the item's
    tokens, or all tokens of a shorter item. Columns: ``doc_id``, ``item_id``, ``matched_tokens``,
    ``item_tokens`` and ``reparameterised`` (true if any placeholder value differs).

    On either side, null texts and texts shorter than a window never match, and long texts are not
    truncated. Duplicate rows count once, documents with a null id are excluded, and other columns
    are ignored. The result is empty if either input is empty.
    """
    corpus = prepare_corpus(df, id_col, text_col)
    variants = checkpoint(_build_item_variants(benchmark))
    alignments = checkpoint(_find_alignments(corpus, variants, window_tokens))
    aligned = _extract_aligned_passages(corpus, alignments, window_tokens).join(
        variants, "form"
    )
    matched_tokens = size(array_distinct(flatten(collect_set("places"))))
    return (
        _verify_alignments(aligned, window_tokens)
        .groupBy("doc_id", "item_id", size("words").alias("item_tokens"))
        .agg(
            matched_tokens.alias("matched_tokens"),
            bool_or("changed").alias("reparameterised"),
        )
        .filter(col("matched_tokens") >= least("item_tokens", lit(min_matched_tokens)))
        .select("doc_id", "item_id", "matched_tokens", "item_tokens", "reparameterised")
    )


def contamination_report(
    df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Aggregate ``find_benchmark_matches`` per document, including documents with no matches.

    Columns: ``doc_id``, ``contaminated``, ``n_items``, sorted ``item_ids``, the ``matched_tokens``
    of the longest match, and whether any match is ``reparameterised``.
    """
    matches = find_benchmark_matches(df, benchmark, id_col, text_col)
    n_items = count("matched_tokens")
    return (
        prepare_corpus(df, id_col, text_col)
        .join(matches, "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            (n_items > 0).alias("contaminated"),
            n_items.alias("n_items"),
            sort_array(collect_set("item_id")).alias("item_ids"),
            coalesce(F.max("matched_tokens"), lit(0)).alias("matched_tokens"),
            (count_if("reparameterised") > 0).alias("reparameterised"),
        )
    )


def decontaminate(
    df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop rows that contain a benchmark item. Keeps all columns and any rows with a null id."""
    matches = find_benchmark_matches(df, benchmark, id_col, text_col)
    return exclude_ids(df, id_col, matches.select("doc_id").distinct())
