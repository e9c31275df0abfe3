"""Validate entire CSV site lists before loading any of their records.

Spark's CSV reader silently repairs invalid quoting, so one unclosed quote can consume the rest of
a file. It also reads a file with multiline fields in a single task. However, a line starts inside
a quoted field if and only if an odd number of quotes precede it, which is a prefix sum. The sum is
computed within chunks of lines and then across chunks, so a file of any size is read in parallel.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    get,
    isnull,
    lit,
    min_by,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)

from fleetvitals.operators.csv_lines import (
    column_positions,
    split_fields_unchecked,
    has_valid_quoting,
    site_columns,
    strip_carriage_return,
)
from fleetvitals.operators.slices import union_by_name
from fleetvitals.session import checkpoint

BAD_QUOTING = "bad_quoting"
NO_ORIGIN = "no_origin"
TOO_WIDE = "too_wide"
LOADED = "loaded"

_BAND_LINES = 2**16
_CHUNK_KEY = ["file_id", "band"]


def _sum_preceding(value: Column | str, keys: list[str], order_by: str) -> Column:
    """Sum ``value`` over the preceding rows of each window partition."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def _assign_line_chunks(lines: DataFrame) -> DataFrame:
    """Assign each line to a chunk (``band``) and add its cleaned ``text`` and quote parity.

    ``turn`` is 1 for a line with an odd number of quotes, which toggles between being inside and
    outside a quoted field. ``turns_before`` counts the preceding toggles in the same chunk.
    """
    line = coalesce("line", lit(""))
    first_lines = lines.groupBy("file_id").agg(F.min("line_no").alias("first_line"))
    without_bom = when(
        expr("line_no = first_line"), regexp_replace(line, r"\A\x{FEFF}", "")
    )
    quote_count = octet_length("line") - octet_length(replace("line", lit('"')))
    return (
        lines.join(first_lines, "file_id")
        .select("file_id", "line_no", without_bom.otherwise(line).alias("line"))
        .withColumns(
            {"band": floor(col("line_no") / _BAND_LINES), "turn": quote_count % 2}
        )
        .withColumn("turns_before", _sum_preceding("turn", _CHUNK_KEY, "line_no"))
        .withColumn("text", strip_carriage_return(col("line")))
    )


def _summarize_chunks(chunked_lines: DataFrame) -> DataFrame:
    """Return each chunk's count of preceding quote toggles and its file's first ``bad_line``.

    Each chunk is validated for both initial states, inside and outside a quoted field. The prefix
    sum across chunks (``earlier_turns``) then selects the one that applies.
    """

    def first_error_line(initial_parity: int) -> Column:
        start_parity = (col("turns_before") + initial_parity) % 2
        opening_quote = when(start_parity == 1, '"').otherwise("")
        closing_quote = when(start_parity != col("turn"), '"').otherwise("")
        return F.min(
            when(
                ~has_valid_quoting(concat(opening_quote, "text", closing_quote)),
                col("line_no"),
            )
        )

    file_window = Window.partitionBy("file_id")
    error_line = F.min(get("faults", (col("earlier_turns") % 2).cast("int"))).over(
        file_window
    )
    unclosed_quote_line = when(
        F.sum("turns").over(file_window) % 2 == 1, F.max("last_turn").over(file_window)
    )
    return (
        chunked_lines.groupBy(*_CHUNK_KEY)
        .agg(
            F.sum("turn").alias("turns"),
            F.max(when(col("turn") == 1, col("line_no"))).alias("last_turn"),
            array(first_error_line(0), first_error_line(1)).alias("faults"),
        )
        .withColumn("earlier_turns", _sum_preceding("turns", ["file_id"], "band"))
        .select(
            *_CHUNK_KEY,
            "earlier_turns",
            coalesce(error_line, unclosed_quote_line).alias("bad_line"),
        )
    )


def parse_csv_records(lines: DataFrame, keep_quoted_returns: bool = False) -> DataFrame:
    """Parse each file's non-empty records into ``file_id``, starting ``line_no`` and ``fields``.

    A file with invalid quoting yields a single row with the offending line number and null
    fields. A carriage return before a line feed is dropped, including within quotes unless
    ``keep_quoted_returns`` is set. Only multiline records, which span from one quote toggle to
    the next, are shuffled for reassembly.
    """
    chunked_lines = _assign_line_chunks(lines)
    chunks = checkpoint(_summarize_chunks(chunked_lines))
    valid_lines = chunked_lines.join(chunks.filter("bad_line IS NULL"), _CHUNK_KEY)
    toggle_count = col("earlier_turns") + col("turns_before")
    ends_in_quotes = (toggle_count + col("turn")) % 2 == 1
    is_complete_record = (toggle_count % 2 == 0) & ~ends_in_quotes

    text = when(ends_in_quotes & keep_quoted_returns, col("line")).otherwise(
        col("text")
    )
    parts = sort_array(collect_list(struct("line_no", text.alias("text"))))
    multiline_records = (
        valid_lines.filter(~is_complete_record)
        .groupBy("file_id", floor(toggle_count / 2).alias("record"))
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(parts["text"], "\n").alias("text"),
        )
    )
    records = (
        union_by_name(valid_lines.filter(is_complete_record), multiline_records)
        .filter("text != ''")
        .select(
            "file_id", "line_no", split_fields_unchecked(col("text")).alias("fields")
        )
    )
    errors = chunks.selectExpr("file_id", "bad_line AS line_no").filter(
        "line_no IS NOT NULL"
    )
    return union_by_name(records, errors.distinct())


def validate_files(records: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Return each file's validation ``status``, with ``fault_line`` if a specific line failed.

    The status is the first match among 'bad_quoting', 'no_origin', 'too_wide' and 'loaded'.
    The other columns are ``header``, ``header_line`` and, if loaded, the number of ``records``.
    """
    field_count = array_size("fields")
    status = (
        when(
            col("n") == 0, when(isnull("header_line"), NO_ORIGIN).otherwise(BAD_QUOTING)
        )
        .when(~array_contains("header", "origin"), NO_ORIGIN)
        .when(col("widest.width") > array_size("header"), TOO_WIDE)
        .otherwise(LOADED)
    )
    return (
        union_by_name(records, file_ids)
        .groupBy("file_id")
        .agg(
            count("fields").alias("n"),
            F.min("line_no").alias("header_line"),
            min_by("fields", "line_no").alias("header"),
            F.max(struct(field_count.alias("width"), "line_no")).alias("widest"),
        )
        .select(
            *("file_id", status.alias("status"), "header", "header_line"),
            when(status == LOADED, col("n") - 1).alias("records"),
            when(status.isin(BAD_QUOTING, TOO_WIDE), col("widest.line_no")).alias(
                "fault_line"
            ),
        )
    )


def extract_site_rows(records: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Extract ``file_id``, ``line_no`` and the site columns, by header name, from valid files."""
    headers = validation_results.filter(col("status") == LOADED).select(
        "file_id", "header_line", column_positions("header").alias("positions")
    )
    data_rows = records.join(headers, "file_id").filter("line_no > header_line")
    return data_rows.select("file_id", "line_no", *site_columns())
