"""Validate, clean, compare and merge site lists.

Origin normalization only strips trailing slashes. Case, whitespace and Unicode form are
preserved, because joins to the source require an exact string match.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    lit,
    sort_array,
    struct,
    when,
)

from fleetvitals.functions import vitals
from fleetvitals.functions.text import active_flag, is_blank, strip_trailing_slashes
from fleetvitals.operators.skew import first_per_group, top_per_group
from fleetvitals.operators.slices import union_by_name
from fleetvitals.schemas import REGISTRY, SITE_FIELDS

MAX_ISSUE_EXAMPLES = 5


def blank_origins(listed: DataFrame) -> DataFrame:
    """Return rows whose origin is null, empty or only slashes."""
    return listed.filter(is_blank(strip_trailing_slashes(col("origin"))))


def normalize_origins(listed: DataFrame) -> DataFrame:
    """Strip trailing slashes from origins and drop the ``blank_origins`` rows."""
    return listed.withColumn("origin", strip_trailing_slashes(col("origin"))).filter(
        col("origin") != ""
    )


def dedupe_origins(listed: DataFrame, list_key: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by origin, keeping the first line. ``list_key`` distinguishes multiple lists."""
    return first_per_group(listed, [*list_key, "origin"], ["line_no"])


def conform_fields(listed: DataFrame) -> DataFrame:
    """Convert ``is_active`` to boolean and null strings to ''. Other text, e.g. '6.10', is unchanged."""
    fields = {name: coalesce(name, lit("")) for name in SITE_FIELDS}
    return listed.withColumns({**fields, "is_active": active_flag(col("is_active"))})


def clean_site_list(listed: DataFrame, list_key: Sequence[str] = ()) -> DataFrame:
    """Return one conformed row per list and site, with its source line number."""
    return conform_fields(dedupe_origins(normalize_origins(listed), list_key))


def to_registry_rows(sites: DataFrame, now: datetime) -> DataFrame:
    """Project cleaned sites to the registry schema, setting both audit timestamps to ``now``."""
    timestamped_df = sites.withColumns({"added_at": lit(now), "updated_at": lit(now)})
    return timestamped_df.select(*REGISTRY.names)


def registry_issues(listed: DataFrame, list_key: Sequence[str] = ()) -> DataFrame:
    """Return exactly three rows: blank, non-HTTPS and duplicate counts, with the first five examples."""
    position = struct(*list_key, "line_no").alias("position")
    site_key = [*list_key, "origin"]
    raw_origin = col("origin")
    normalized_origin = strip_trailing_slashes(col("origin"))
    is_blank_origin = is_blank(normalized_origin)
    is_non_https = ~is_blank_origin & ~raw_origin.startswith("https://")
    distinct_site_count = count_distinct(
        *list_key, when(~is_blank_origin, normalized_origin)
    )
    issue_counts = {
        "blank": {"n": count_if(is_blank_origin)},
        "not_https": {"n": count_if(is_non_https)},
        "duplicate": {"n": count_if(~is_blank_origin) - distinct_site_count},
    }

    invalid_df = listed.filter(is_blank_origin | is_non_https).select(
        when(is_blank_origin, "blank").otherwise("not_https").alias("issue"),
        when(is_blank_origin, col("line_no").cast("string"))
        .otherwise(raw_origin)
        .alias("shown"),
        position,
    )
    # The first few lines per origin are enough to find the earliest duplicates overall.
    duplicates_df = (
        top_per_group(
            normalize_origins(listed), site_key, ["line_no"], MAX_ISSUE_EXAMPLES + 1
        )
        .filter(col("place") > 1)
        .select(lit("duplicate").alias("issue"), col("origin").alias("shown"), position)
    )
    examples_df = top_per_group(
        union_by_name(invalid_df, duplicates_df),
        ["issue"],
        ["position"],
        MAX_ISSUE_EXAMPLES,
    )
    sorted_examples = sort_array(collect_list(struct("place", "shown")))
    return (
        union_by_name(listed.agg(vitals.unpivot("issue", issue_counts)), examples_df)
        .groupBy("issue")
        .agg(
            F.max("n").alias("n"),
            concat_ws(", ", sorted_examples["shown"]).alias("examples"),
        )
    )


def already_registered(sites: DataFrame, registry: DataFrame) -> DataFrame:
    """Return distinct origins in ``sites`` already in the registry; appending would duplicate them."""
    return (
        sites.select("origin")
        .distinct()
        .join(registry.select("origin").distinct(), "origin")
    )


def registry_diff(listed: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the sites that reloading the registry from a site list would add, remove or change.

    A field has changed when its min and max differ across the incoming row and all existing
    rows for the site. This needs a single aggregation and no join.
    """

    def prepare_for_diff(df: DataFrame, is_listed: bool) -> DataFrame:
        string_columns = (
            coalesce(col(f).cast("string"), lit("")).alias(f) for f in SITE_FIELDS
        )
        return df.select("origin", lit(is_listed).alias("is_listed"), *string_columns)

    changed_fields = concat_ws(
        ",", *(when(F.min(f) != F.max(f), f) for f in SITE_FIELDS)
    )
    change_type = (
        when(bool_and("is_listed"), "added")
        .when(~bool_or("is_listed"), "removed")
        .when(changed_fields != "", "changed")
    )
    return (
        union_by_name(
            prepare_for_diff(clean_site_list(listed), True),
            prepare_for_diff(registry, False),
        )
        .groupBy("origin")
        .agg(
            change_type.alias("change"),
            when(change_type == "changed", changed_fields)
            .otherwise("")
            .alias("changed_fields"),
        )
        .filter(col("change").isNotNull())
    )


def get_latest_per_origin(sites: DataFrame) -> DataFrame:
    """Return the latest row per origin by ``sent_at``; break ties by highest batch, then first line."""
    return first_per_group(
        sites, ["origin"], [desc("sent_at"), desc("batch_id"), "line_no"]
    )


def merge_registry(registry: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the registry after upserting ``winners`` (one conformed row per origin, with ``sent_at``).

    ``action`` marks each row as 'kept', 'updated' or 'inserted'. Existing duplicates of a site
    are all updated and none is removed.
    """
    incoming_df = winners.select(
        "origin", struct(*SITE_FIELDS, "sent_at").alias("incoming")
    )
    is_matched = col("incoming").isNotNull()

    def update_if_matched(name: str, incoming_name: str) -> Column:
        value = when(is_matched, col(f"incoming.{incoming_name}")).otherwise(col(name))
        return value.alias(name)

    existing_df = registry.join(incoming_df, "origin", "left").select(
        "origin",
        *(update_if_matched(name, name) for name in SITE_FIELDS),
        "added_at",
        update_if_matched("updated_at", "sent_at"),
        when(is_matched, "updated").otherwise("kept").alias("action"),
    )
    inserted_df = winners.join(
        registry.select("origin").distinct(), "origin", "left_anti"
    ).select(
        "origin",
        *SITE_FIELDS,
        col("sent_at").alias("added_at"),
        col("sent_at").alias("updated_at"),
        lit("inserted").alias("action"),
    )
    return union_by_name(existing_df, inserted_df)
