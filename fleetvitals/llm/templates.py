"""Normalise text into templates by replacing numbers, units and names with typed placeholders.

"Tom drove 12 km" and "Maria drove forty miles" both become ``<name> drove <number> <unit>``.
Implemented entirely with DataFrame expressions.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    get,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"

# Matches a word, a number with its separators, or a unit symbol. Other punctuation is ignored.
_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9](?:[0-9.,]*[0-9])?|[%°$€£¥]"

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice double triple
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
_UNIT_WORDS = """
    mm cm km millimeter millimeters millimetre millimetres centimeter centimeters centimetre
    centimetres meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles
    mg kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
    ml milliliter milliliters liter liters litre litres cup cups pint pints gallon gallons
    seconds minute minutes hour hours day days week weeks month months year years mph kph
    $ € £ ¥ cent cents dollar dollars euro euros yen % percent ° degree degrees
""".split()

# English words that often start a sentence or question, so capitalisation does not imply a name.
_SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can compute determine did do does each
    every explain find for from given he her his how if in is it its let of on our she since so
    solve suppose that the their then there these they this to we what when where which while who
    why with you your
""".split()


def _to_template_entry(token: Column, word: Column) -> Column:
    """Map ``token`` to a placeholder, falling back to its lowercase form ``word``."""
    is_name = (
        (token != word)
        & ~word.isin(_SENTENCE_STARTERS)
        & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
    )
    return (
        when(((word >= "0") & (word < ":")) | word.isin(_NUMBER_WORDS), NUMBER)
        .when(word.isin(_UNIT_WORDS), UNIT)
        .when(is_name, NAME)
        .otherwise(word)
    )


def is_placeholder(entry: Column) -> Column:
    """Return whether a template entry is a placeholder."""
    return entry.startswith("<")


def with_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with two equal-length arrays: lowercase ``words`` and their ``template``."""
    return (
        df.withColumn("tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0))
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("template", zip_with("tokens", "words", _to_template_entry))
        .drop("text", "tokens")
    )


def window_hashes(df: DataFrame, key_col: str, width: int) -> DataFrame:
    """Hash each sliding window of ``width`` template entries.

    Returns ``key_col``, the zero-based ``start`` and the ``window`` hash. A window that is mostly
    placeholders would match any table of figures or list of names, so its words are hashed instead.
    """

    def get_entries(column: str) -> list[Column]:
        return [get(column, col("start") + offset) for offset in range(width)]

    num_placeholders = reduce(
        add, (is_placeholder(x).cast("int") for x in get_entries("template"))
    )
    template_hash = xxhash64(*get_entries("template"))
    word_hash = xxhash64(*get_entries("words"))
    window_hash = when(2 * num_placeholders <= width, template_hash).otherwise(
        word_hash
    )
    max_start = size("words") - width
    windows = df.withColumn(
        "start", explode(when(max_start >= 0, sequence(lit(0), max_start)))
    )
    return windows.select(key_col, "start", window_hash.alias("window"))
