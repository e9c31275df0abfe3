"""Cluster near-duplicate documents using banded circulant MinHash and exact Jaccard verification.

Documents that share an LSH bucket are candidates. Only connected components are needed, so the
pairs within a bucket are never enumerated, regardless of its size:

1. Documents with identical shingle sets are deduplicated to one representative.
2. The most central member of each bucket becomes its pivot, and every candidate is verified against
   two of its pivots. This resolves most buckets in linear time.
3. Buckets that still span several components are resolved exactly. The prefix and positional
   filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008),
   prune members that cannot reach the threshold; the rest are verified against each other in blocks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    floor,
    isnull,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from fleetvitals.llm.documents import (
    prepare_corpus,
    deduplicate_by_id,
    sanitize_text,
    exclude_ids,
)
from fleetvitals.llm.minhash import MinHash
from fleetvitals.llm.workers import map_groups, map_slices
from fleetvitals.operators.graph import connected_components
from fleetvitals.operators.joins import join_summary, lookup_join
from fleetvitals.operators.slices import union_by_name
from fleetvitals.session import checkpoint

# Approximate total number of shingles on each side (indexed and probe) of one comparison.
BLOCK_SHINGLES = 2**16

_SKETCH_SCHEMA = "doc_id long, size long, digest binary, buckets array<long>"
_SHINGLE_SET_SCHEMA = "doc_id long, shingles array<long>"


def _get_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return one row per document and bucket, for buckets with more than one member.

    The centrality score, ``central``, grows with the sizes of a document's buckets, which favours
    an original over its edited copies.
    """
    entries = representatives.select(
        "doc_id", "size", explode("buckets").alias("bucket")
    )
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    centrality = F.sum(floor(log2("count") * 1024)).over(Window.partitionBy("doc_id"))
    return (
        join_summary(entries, shared_buckets, "bucket")
        .withColumn("central", centrality)
        .drop("count")
    )


def _select_pivots(members: DataFrame) -> DataFrame:
    """Select each candidate's most central (``home``) and most frequent (``closest``) pivots."""
    pivots = members.groupBy("bucket").agg(
        F.max(struct("central", "doc_id")).alias("pivot")
    )
    other_pivot = when(col("pivot.doc_id") != col("doc_id"), struct("count", "pivot"))
    return (
        join_summary(members, pivots, "bucket")
        .groupBy("doc_id", "size", "pivot")
        .count()
        .groupBy("doc_id", "size")
        .agg(F.max("pivot").alias("home"), F.max(other_pivot)["pivot"].alias("closest"))
        .selectExpr(
            "doc_id", "size", "home.doc_id AS home", "closest.doc_id AS closest"
        )
    )


def _compute_block_counts(
    documents: DataFrame, key: str, block_shingles: int
) -> DataFrame:
    """Compute how many ``parts`` of about ``block_shingles`` shingles each ``key`` needs."""
    return documents.groupBy(key).agg(
        ceil(F.sum("size") / block_shingles).alias("parts")
    )


def _verified_links(
    visits: DataFrame,
    residents: DataFrame,
    sets: DataFrame,
    minhash: MinHash,
    block_shingles: int,
) -> DataFrame:
    """Return verified edges (``high``, ``low``) between probe and indexed rows in each ``block``.

    Blocks with many probes are salted: the indexed rows (``residents``) are replicated, and the
    probe rows (``visits``) are split across the replicas.
    """
    all_salts = sequence(lit(0), col("parts") - 1)
    probe_salt = array(pmod(xxhash64("doc_id", "block"), "parts"))
    combined = union_by_name(
        residents.select("doc_id", "block", "label"), visits.select("doc_id", "block")
    )
    salted = (
        join_summary(
            combined, _compute_block_counts(visits, "block", block_shingles), "block"
        )
        .withColumn(
            "part", explode(when(isnull("label"), probe_salt).otherwise(all_salts))
        )
        .join(sets, "doc_id")
    )
    edges = map_groups(salted, ["block", "part"], minhash.links, "a long, b long")
    return edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )


def _find_unresolved_members(
    members: DataFrame, pivots: DataFrame, components: DataFrame, block_shingles: int
) -> DataFrame:
    """Return members of buckets that span several components, with ``label`` and ``block``."""
    labelled = pivots.join(components, col("doc_id") == col("high"), "left").select(
        "doc_id", "size", "home", coalesce("low", "doc_id").alias("label")
    )
    mixed_buckets = (
        members.join(labelled, "doc_id")
        .groupBy("bucket")
        .agg((F.min("label") < F.max("label")).alias("mixed"))
        .filter("mixed")
    )
    block = xxhash64("home", pmod(xxhash64("doc_id"), "parts"))
    unresolved = labelled.join(
        join_summary(members, mixed_buckets, "bucket"), "doc_id", "left_semi"
    )
    with_block_counts = join_summary(
        unresolved, _compute_block_counts(pivots, "home", block_shingles), "home"
    )
    return with_block_counts.select("doc_id", "size", "label", block.alias("block"))


def _build_prefix_index(
    unresolved: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Index shingles that could be the rarest one shared with a match that has a different label.

    The overlap is then bounded by the number of the document's shingles that are at least as
    frequent. This gives ``reach``, the size of the largest set the document could still match.
    """
    postings = unresolved.join(sets, "doc_id").withColumn(
        "shingle", explode("shingles")
    )
    postings = postings.drop("shingles")
    cross_label_shingles = (
        postings.groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            (F.min("label") < F.max("label")).alias("mixed"),
        )
        .filter("mixed")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    return (
        join_summary(postings, cross_label_shingles, "shingle")
        .withColumn("overlap", row_number().over(frequency_window).cast("long"))
        .filter(100 * col("overlap") >= min_percent * col("size"))
        .withColumn(
            "reach", expr(f"overlap * {100 + min_percent} DIV {min_percent} - size")
        )
        .select("shingle", "doc_id", "size", "reach", "label", "block")
    )


def _find_candidate_blocks(prefixes: DataFrame) -> DataFrame:
    """Find the blocks where each document may have a match with a different label.

    In any such pair, at least one document lacks the most frequent label for the shared shingle.
    Only these minority documents become probes, so a large component is never compared with itself.
    """
    bounds = F.min("smallest").alias("smallest"), F.max("furthest").alias("furthest")
    entries = prefixes.withColumns({"smallest": col("size"), "furthest": col("reach")})
    in_range = expr("smallest <= reach AND size <= furthest")
    majority_labels = (
        entries.groupBy("shingle", "label")
        .agg(count("*").alias("count"), *bounds)
        .groupBy("shingle")
        .agg(F.max(struct("count", "label"))["label"].alias("majority"), *bounds)
    )
    blocks = entries.groupBy("shingle", "block").agg(
        F.min("label").alias("first_label"), F.max("label").alias("last_label"), *bounds
    )
    probes = join_summary(prefixes, majority_labels, "shingle")
    probes = probes.filter(in_range & expr("label != majority"))
    return (
        join_summary(probes.drop("block", "smallest", "furthest"), blocks, "shingle")
        .filter(in_range & expr("label != first_label OR label != last_label"))
        .select("doc_id", "size", "block")
        .distinct()
    )


def _cluster_duplicates(
    corpus: DataFrame, representatives: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Map each linked representative (``high``) to the smallest id in its component (``low``)."""
    members = checkpoint(_get_bucket_members(representatives))
    pivots = checkpoint(_select_pivots(members))
    candidates = lookup_join(corpus, pivots.select("doc_id"), "doc_id").select(
        "text", "doc_id"
    )
    sets = checkpoint(map_slices(candidates, minhash.full_sets, _SHINGLE_SET_SCHEMA))

    probes = pivots.withColumn(
        "block", explode(array_distinct(array("home", "closest")))
    )
    singleton_blocks = pivots.selectExpr("doc_id", "doc_id AS block", "doc_id AS label")
    edges = _verified_links(
        probes.filter("block != doc_id"),
        singleton_blocks,
        sets,
        minhash,
        block_shingles,
    )
    components = connected_components(edges)

    unresolved = checkpoint(
        _find_unresolved_members(members, pivots, components, block_shingles)
    )
    prefixes = checkpoint(_build_prefix_index(unresolved, sets, minhash.min_percent))
    probes = checkpoint(_find_candidate_blocks(prefixes))
    edges = _verified_links(probes, unresolved, sets, minhash, block_shingles)
    return connected_components(components.unionByName(edges))


def near_duplicate_groups(
    rows: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``minhash.min_percent``. Each component is identified by its smallest id, and that document is
    kept. Null, empty or blank texts have no shingles and never match; long texts are not truncated.
    Rows with a null id are excluded, duplicate ids yield one row, other columns are ignored, and
    empty input yields no rows. ``block_shingles`` controls task size and does not affect the result.
    """
    corpus = prepare_corpus(rows, id_col, text_col)
    sketches = checkpoint(map_slices(corpus, minhash.sketches, _SKETCH_SCHEMA))
    representatives = (
        sketches.filter("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets"))
    )
    groups = _cluster_duplicates(corpus, representatives, minhash, block_shingles)
    components = representatives.join(
        groups, col("doc_id") == col("high"), "left"
    ).select("digest", coalesce("low", "doc_id").alias("component_id"))
    return (
        join_summary(sketches, components, "digest", "left")
        .select("doc_id", "size", coalesce("component_id", "doc_id"))
        .toDF("doc_id", "n_shingles", "component_id")
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    rows: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one full row per near-duplicate group, plus any rows with a null id or no words."""
    groups = near_duplicate_groups(rows, minhash, id_col, text_col)
    deduplicated = deduplicate_by_id(rows, id_col, sanitize_text(text_col))
    return exclude_ids(deduplicated, id_col, groups.filter("NOT kept"))
