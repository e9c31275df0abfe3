"""Read and write site lists as CSV files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    monotonically_increasing_id,
    substring_index,
)

from fleetvitals.operators import csv_files
from fleetvitals.schemas import SITE_LIST_COLUMNS
from fleetvitals.session import checkpoint

# Standard CSV: embedded quotes are doubled and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_ERROR_MESSAGES = {
    csv_files.BAD_QUOTING: "has bad quoting at line {fault_line}",
    csv_files.NO_ORIGIN: "has no origin column; its header is {header}",
    csv_files.TOO_WIDE: "has more fields at line {fault_line} than in its header",
    csv_files.LOADED: "has a carriage return in its header; lines must end in a line feed",
}


def _read_lines_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines with ``lines_before``, the count of non-header lines in earlier files.

    Row IDs increase within each file split, so a line number is the offset within the split plus
    the line counts of earlier splits. The windows process one row per split, not per line.
    """
    split_keys = ["file_id", "split_start"]
    lines_df = checkpoint(
        spark.read.text(path, lineSep="\n").select(
            col("value").alias("line"),
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("row_id"),
        )
    )
    file_running_total = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    # All part files share a URI scheme, so this window spans the whole list.
    list_window = Window.partitionBy(substring_index("file_id", ":", 1)).orderBy(
        *split_keys
    )
    headers_before = count_if(col("split_start") == 0).over(list_window) - 1
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.min("row_id").alias("first_id"))
        .withColumn("offset", file_running_total - col("lines") - col("first_id") + 1)
        .withColumn(
            "lines_before",
            F.sum("lines").over(list_window) - file_running_total - headers_before,
        )
    )
    return lines_df.join(checkpoint(offsets_df), split_keys).selectExpr(
        "file_id", "row_id + offset AS line_no", "line", "lines_before"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as ``file_id``, ``line_no`` and ``line``, numbered per file."""
    return _read_lines_with_offsets(spark, path).drop("lines_before")


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a site list as string columns matched by header name, with row order in ``line_no``.

    ``path`` is a file, or a folder of part files that are read in name order. Lines are
    numbered from 1 after the header. Unknown columns are ignored and missing ones are null.

    The whole list is validated first. Raises ``ValueError`` if it is empty, lacks ``origin``,
    has malformed quoting, or has a record with more fields than its header.
    """
    lines_df = _read_lines_with_offsets(spark, path)
    file_offsets_df = lines_df.select("file_id", "lines_before").distinct()
    records_df = checkpoint(
        csv_files.parse_csv_records(lines_df, keep_quoted_returns=True)
    )
    validation_df = checkpoint(
        csv_files.validate_files(records_df, file_offsets_df.select("file_id"))
    )

    # A file with CR-only line endings would otherwise be accepted as a header with no records.
    is_valid = (col("status") == csv_files.LOADED) & ~concat_ws("", "header").contains(
        "\r"
    )
    worst_result = (
        validation_df.withColumn("is_sound", is_valid)
        .orderBy("is_sound", "file_id")
        .first()
    )
    if worst_result is None:
        raise ValueError(f"{path} is empty")
    if not worst_result.is_sound:
        raise ValueError(
            f"{worst_result.file_id} {_ERROR_MESSAGES[worst_result.status].format(**worst_result.asDict())}"
        )

    sites_df = csv_files.extract_site_rows(records_df, validation_df).join(
        file_offsets_df, "file_id"
    )
    return sites_df.selectExpr(
        "lines_before + line_no - 1 AS line_no", *SITE_LIST_COLUMNS
    )


def write_registry_csv(sites_df: DataFrame, path: str) -> None:
    """Write a site list as CSV to a new folder, so that its values and row order round-trip."""
    sorted_df = sites_df.orderBy("line_no").select(*SITE_LIST_COLUMNS)
    sorted_df.write.csv(path, quoteAll=True, lineSep="\n", **_CSV_OPTIONS)
