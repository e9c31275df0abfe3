"""Entity resolution: match origin variants that belong to the same site or dealership."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, when

from fleetvitals.functions.text import bare_host
from fleetvitals.operators.graph import connected_components
from fleetvitals.operators.joins import many_to_many_join
from fleetvitals.operators.skew import with_group_count, with_group_min
from fleetvitals.operators.slices import union_by_name
from fleetvitals.session import checkpoint


def origin_variant_matches(registry: DataFrame, source: DataFrame) -> DataFrame:
    """Match active sites that are absent from the source to source origins with the same host.

    These sites are missing from every dashboard because of a mismatch in scheme, case, "www."
    prefix or whitespace. Both tables are deduplicated by origin before matching.
    """
    origin_records = union_by_name(
        source.select("origin", "yyyymm"),
        registry.select("origin", col("is_active").eqNullSafe(True).alias("is_active")),
    )
    origins = (
        origin_records.distinct()
        .groupBy("origin")
        .agg(
            count("yyyymm").alias("months"),
            F.max("yyyymm").alias("last_month"),
            bool_or("is_active").alias("is_active"),
        )
    )
    origins_with_host = checkpoint(
        origins.withColumn("host", bare_host(col("origin")))
    ).filter("host != ''")
    unmatched = origins_with_host.filter("is_active AND months = 0").select(
        "host", "origin"
    )
    source_variants = origins_with_host.filter("months > 0").select(
        "host",
        col("origin").alias("source_origin"),
        "months",
        "last_month",
        col("is_active").isNotNull().alias("already_registered"),
    )
    return many_to_many_join(unmatched, source_variants, ["host"]).drop(
        "host", "copies"
    )


def dealer_site_clusters(registry: DataFrame) -> DataFrame:
    """Cluster origins transitively connected by a shared host, or a shared dealer name and state.

    Each cluster is labelled with its minimum origin. Origins sharing a match key are linked to
    their minimum rather than pairwise, so there are at most two edges per registry row.
    """
    host = bare_host(col("origin"))
    name = col("dealer_name")
    state = col("state")
    match_keys = array(
        when(host != "", array(host)),
        when((name != "") & (state != ""), array(name, state)),
    )
    origin_keys = (
        registry.select("origin", explode(match_keys).alias("trait"))
        .dropna()
        .distinct()
    )
    edges = (
        with_group_min(origin_keys, "trait", "origin", "low")
        .select(col("origin").alias("high"), "low")
        .filter(col("high") != col("low"))
    )
    labelled = (
        union_by_name(
            registry.select("origin", col("origin").alias("cluster_origin")),
            connected_components(edges).toDF("origin", "cluster_origin"),
        )
        .groupBy("origin")
        .agg(F.min("cluster_origin").alias("cluster_origin"))
    )
    clusters = with_group_count(labelled, "cluster_origin", "origin", "cluster_size")
    return clusters.select("origin", "cluster_origin", "cluster_size")
