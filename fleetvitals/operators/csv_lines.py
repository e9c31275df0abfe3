"""Parse many manually edited site lists at once, each using its own header.

Spark's CSV reader applies one header to all files and silently repairs invalid quoting. Here the
column order can vary by file and malformed lines must be flagged, so lines are split with a
regular expression and joined to their file's header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    concat,
    count,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

from fleetvitals.schemas import SITE_LIST_COLUMNS

# A field is either fully quoted with inner quotes doubled, or has no quotes. Possessive
# quantifiers keep matching linear and avoid stack overflows on lines of any length.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_PLAIN = r'[^",]*+'
_VALID_QUOTING_PATTERN = rf'\A(?:(?:"{_INSIDE_QUOTES}"|{_PLAIN}),)*+\z'
_FIELD_PATTERN = rf'"?+((?<="){_INSIDE_QUOTES}|{_PLAIN})"?+,'


def has_valid_quoting(line: Column) -> Column:
    """Return whether every quote in the line opens a field, closes one or is doubled within one."""
    return ~line.contains('"') | concat(line, lit(",")).rlike(_VALID_QUOTING_PATTERN)


def split_fields_unchecked(line: Column) -> Column:
    """Split a line into fields and strip their outer quotes. Assumes valid quoting."""
    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def split_fields(line: Column) -> Column:
    """Split a line with ``split_fields_unchecked``, or return null if its quoting is invalid."""
    return when(has_valid_quoting(line), split_fields_unchecked(line))


def column_positions(header: str) -> Column:
    """Return the first zero-based index of each site column in ``header``, or -1 if absent."""
    return array(
        *(array_position(header, name).cast("int") - 1 for name in SITE_LIST_COLUMNS)
    )


def site_columns() -> list[Column]:
    """Extract unescaped site columns from ``fields`` by ``positions``. Empty values become null."""

    def extract_field(index: int) -> Column:
        field = get("fields", get("positions", index))
        return when(field != "", replace(field, lit('""'), lit('"')))

    return [
        extract_field(index).alias(name) for index, name in enumerate(SITE_LIST_COLUMNS)
    ]


def strip_carriage_return(line: Column) -> Column:
    """Remove a single trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _strip_line_endings(lines: DataFrame) -> DataFrame:
    return lines.withColumn("text", strip_carriage_return(col("line")))


def parse_valid_headers(lines: DataFrame) -> DataFrame:
    """Return the ``width`` and column ``positions`` of each file header containing ``origin``."""
    column_names = split_fields(regexp_replace("text", r"\A\x{FEFF}", ""))
    positions = column_positions("names").alias("positions")
    return (
        _strip_line_endings(lines.filter(col("line_no") == 1))
        .select("file_id", column_names.alias("names"))
        .filter(array_contains("names", "origin"))
        .select("file_id", size("names").alias("width"), positions)
    )


def rejected_files(lines: DataFrame) -> DataFrame:
    """Return the line count and header text of each file without a valid header."""
    header = F.max(when(col("line_no") == 1, col("line")))
    files = lines.groupBy("file_id").agg(
        count("*").alias("lines"), header.alias("header")
    )
    return (
        files.join(parse_valid_headers(lines), "file_id", "left")
        .filter("width IS NULL")
        .select(*files.columns)
    )


def parse_site_lists(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a ``status``, the nine site columns and the raw ``line``.

    ``lines`` has ``file_id``, ``line_no`` and ``line``, with the header on line 1. The status is
    'bad_header' if the file has no valid header, 'malformed' if the line has invalid quoting or
    more fields than the header, and 'ok' otherwise. Site columns are populated only for 'ok'
    rows, and empty values become null.
    """
    status = (
        when(col("width").isNull(), "bad_header")
        .when(col("fields").isNull() | (size("fields") > col("width")), "malformed")
        .otherwise("ok")
    )
    return (
        _strip_line_endings(
            lines.filter((col("line_no") != 1) & ~col("line").isin("", "\r"))
        )
        .join(parse_valid_headers(lines), "file_id", "left")
        .withColumn("fields", split_fields(col("text")))
        .withColumn("status", status)
        .withColumn("fields", when(col("status") == "ok", col("fields")))
        .select("file_id", "line_no", "status", *site_columns(), "line")
    )
