"""Extract the main text of web pages using per-host voting on the content path.

Scored in isolation, a page with a short article and a long teaser selects the wrong container.
However, a host uses only a few templates, and most of its pages select the right one. Each page
therefore votes for the generalised tag-and-class path of its best container, Spark aggregates the
votes per host, and a second pass extracts text at the host's selected paths. Each page also votes
for its exact path, which keeps the digits in the last segment. That path is selected only when the
digits are part of the template, as in grid column classes.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from fleetvitals.llm.documents import named, sanitize_text, temp_column_name
from fleetvitals.llm.page_layout import PageLayout
from fleetvitals.llm.workers import Columns, map_slices, with_text_columns
from fleetvitals.operators.joins import join_summary, lookup_join
from fleetvitals.session import checkpoint

MIN_VOTE_SHARE = 0.2
MIN_VOTES = 2

_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
)


def _extract_host(url_col: str) -> Column:
    """Return the lowercase host without ``www.`` or a port; empty if the URL has no host."""
    return regexp_extract(lower(sanitize_text(url_col)), _HOST_PATTERN, 1)


def _compute_path_votes(pages: pa.Array, hosts: pa.Array) -> Columns:
    layouts = map(PageLayout, pages.to_pylist())
    return hosts, *zip(
        *((layout.best_path(), layout.best_exact_path()) for layout in layouts)
    )


def _extract_page_text(page: str, winners: str) -> str:
    layout, paths = PageLayout(page), winners.split()
    texts = (layout.text_at(path, paths) for path in (*paths, layout.best_path()))
    return next(filter(None, texts), "")


def _extract_batch(pages: pa.Array, winners: pa.Array) -> Columns:
    return [list(map(_extract_page_text, pages.to_pylist(), winners.to_pylist()))]


def select_content_paths(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    min_share: float = MIN_VOTE_SHARE,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Return space-separated content ``paths`` for each ``host``, by descending vote count.

    A path needs at least ``min_votes`` and ``min_share`` of its host's votes, so a host has at most
    ``2 / min_share`` paths. Ties are broken lexicographically. Votes are pre-aggregated before the
    shuffle.
    """
    page_votes = pages.select(
        sanitize_text(html_col).alias("page"), _extract_host(url_col).alias("host")
    )
    page_votes = map_slices(
        page_votes, _compute_path_votes, "host string, path string, exact string"
    )
    vote_counts = checkpoint(
        page_votes.groupBy("host", "path", "exact").agg(count("path").alias("votes"))
    )
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("total"))
    path_votes = (
        vote_counts.withColumn("path", explode(array_distinct(array("path", "exact"))))
        .groupBy("host", "path")
        .agg(F.sum("votes").alias("votes"))
    )
    vote_threshold = greatest(lit(min_votes), min_share * col("total"))
    is_selected = (col("host") != "") & (col("votes") >= vote_threshold)
    ranked_paths = sort_array(
        collect_list(when(is_selected, struct(-col("votes"), "path")))
    )
    return (
        join_summary(path_votes, host_totals, "host")
        .groupBy("host")
        .agg(array_join(ranked_paths["path"], " ").alias("paths"))
    )


def extract_main_text(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    min_share: float = MIN_VOTE_SHARE,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Add ``text``: each page's article without menus, ads, comments and other boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Extraction uses the first selected path that has text, falling back to the
    page's best container if there is none or the URL has no host. Null or empty HTML yields an
    empty string, and long pages are not truncated. Duplicate rows each vote and are all returned.
    Other columns and empty inputs pass through; an existing ``text`` column is overwritten.

    The per-host lookup table is size-checked. If it can be broadcast, the pages are not shuffled.
    """
    host_paths = checkpoint(
        select_content_paths(pages, url_col, html_col, min_share, min_votes)
    )
    row = struct(*map(named, pages.columns))
    joined = lookup_join(
        pages.select(_extract_host(url_col), row).toDF("host", "row"),
        host_paths,
        "host",
    )
    paths_col = temp_column_name()
    joined = joined.select("row.*", col("paths").alias(paths_col))
    extracted = with_text_columns(
        joined, _extract_batch, "text string", sanitize_text(html_col), named(paths_col)
    )
    return extracted.drop(paths_col)
