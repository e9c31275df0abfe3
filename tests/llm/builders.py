"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Edge cases for tokenizers and text splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "one",
    "  two  spaces,\ttabs\n\nand line ends \n",
    "nul\x00byte and \x1c separators\x85",
    "no-break\u00a0space, \u2003 em space and \u3000 wide space",
    "naïve café, Straße, İstanbul, e\u0301",
    "日本語のテキストには空白がありません。",
    "emoji 👩\u200d👩\u200d👧 and 𝔸stral",
    "it's they'll I'M 12,345.6789 <s> </s>",
    "a" * 3000,
    " " * 70 + "indented",
]


def random_words(seed: int, num_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random lowercase words. Different seeds produce no shared phrases."""
    rng = random.Random(str(seed))
    digits_to_letters = str.maketrans("0123456789", "bcdfhjklpq")
    return [
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(num_words)
    ]


def replace_random_words(words: Sequence[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    edited_words = list(words)
    rng = random.Random(seed)
    for index, word in zip(
        rng.sample(range(len(edited_words)), num_edits),
        random_words(-seed - 1, num_edits),
    ):
        edited_words[index] = word
    return edited_words


def documents(
    spark: SparkSession, texts: Iterable[str | Sequence[str] | None]
) -> DataFrame:
    """Create a documents DataFrame from strings or word lists, with IDs starting at 0."""
    joined_texts = (
        " ".join(text) if isinstance(text, list) else text for text in texts
    )
    return create_small_dataframe(spark, enumerate(joined_texts), DOCUMENTS_SCHEMA)


def collect_by_id(df: DataFrame, column: str, id_column: str = "doc_id") -> list:
    """Collect one column as Python values, ordered by ``id_column``."""
    return df.select(id_column, column).toArrow().sort_by(id_column)[column].to_pylist()
