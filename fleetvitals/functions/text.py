"""Normalisation and formatting of origins, flags and metric values."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    format_number,
    lit,
    regexp_replace,
    rtrim,
    translate,
    trim,
    when,
)

from fleetvitals.metrics import CLS, LCP, Metric

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Site list values that mark a site as inactive. Any other value is treated as active.
INACTIVE_VALUES = ("false", "no", "0")

MISSING = "N/A"
SCHEME_PATTERN = "^https?://"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def trim_white_space(text: Column) -> Column:
    """Trim all Unicode whitespace; Spark's default ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def strip_trailing_slashes(origin: Column) -> Column:
    """Remove all trailing slashes, the only normalisation applied to site list origins."""
    return rtrim(origin, lit("/"))


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null or empty."""
    return text.isNull() | (text == "")


def active_flag(text: Column) -> Column:
    """Parse a site list's ``is_active`` field, ignoring case and surrounding spaces."""
    return text.isNull() | ~ascii_lower(trim(text)).isin(*INACTIVE_VALUES)


def strip_scheme(origin: Column) -> Column:
    """Remove the HTTP(S) scheme from an origin for display in reports."""
    return regexp_replace(origin, SCHEME_PATTERN, "")


def bare_host(origin: Column) -> Column:
    """Normalise an origin: trim, lowercase, and strip the scheme, www. and trailing slashes."""
    lowercased = ascii_lower(trim(origin))
    return strip_trailing_slashes(
        regexp_replace(lowercased, r"^(https?://)?(www\.)?", "")
    )


def format_value(value: Column, metric: Metric) -> Column:
    """Format a metric value for reports, e.g. '2,100ms', '0.050' or 'N/A'."""
    if metric.unit:
        formatted = concat(
            format_number(value, metric.report_decimals), lit(metric.unit)
        )
    else:
        # Java formats 0.0005 as 0.000, even though that double is above the rounding midpoint.
        value = when(F.abs(value) == 0.0005, value * 2).otherwise(value)
        formatted = translate(format_number(value, metric.report_decimals), ",", "")
    return coalesce(formatted, lit(MISSING))


def format_metric_value(value: Column, metric_name: Column) -> Column:
    """Apply ``format_value`` using each row's metric from the ``metric_name`` column."""
    formatted_ms = format_value(value, LCP)
    return when(metric_name == CLS.name, format_value(value, CLS)).otherwise(
        formatted_ms
    )
