"""Arranging rows so that the files written from them are clustered, within and across files.

Each task then holds a range of the sort keys, so the statistics of all files but one or two rule
out any given site. Equal keys are told apart, so a site with a third of all rows is split as well.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from fleetvitals.session import checkpoint

_TIEBREAK_COLUMN = "_tie"


def pinned(rows: DataFrame) -> DataFrame:
    """``rows`` computed once, each with a number of its own that a retried task will see again.

    Choosing ranges takes a pass of its own, which would otherwise read the source twice.
    """
    return checkpoint(rows.withColumn(_TIEBREAK_COLUMN, monotonically_increasing_id()))


def range_partition_and_sort(
    rows: DataFrame, keys: Sequence[str], count: int | None = None
) -> DataFrame:
    """``pinned`` rows sorted by ``keys`` into ``count`` tasks, by default as many as they fill."""
    ranges = rows.repartitionByRange(
        *([count] if count else []), *keys, _TIEBREAK_COLUMN
    )
    return ranges.drop(_TIEBREAK_COLUMN).sortWithinPartitions(*keys)
