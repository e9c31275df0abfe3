"""Test every operator on empty tables, nulls, duplicate rows and conflicting column names."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import array, col, create_map, expr, lit

from fleetvitals.llm import queries
from fleetvitals.llm.decontamination import contamination_report, decontaminate
from fleetvitals.llm.main_text import extract_main_text
from fleetvitals.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from fleetvitals.llm.neighbours import nearest_neighbours
from fleetvitals.llm.pii import find_personal_data, redact_personal_data
from fleetvitals.llm.repeated_passages import remove_repeated_passages
from fleetvitals.llm.sharding import shuffle_into_shards
from fleetvitals.llm.token_counts import count_tokens
from fleetvitals.llm.toxicity import fit_toxicity_model
from fleetvitals.llm.vocabularies import vocabulary_path
from fleetvitals.session import create_small_dataframe
from tests.llm.builders import random_words

TEXT = " ".join(random_words(1, 60))

# The last text is deliberately invalid UTF-8.
ROWS = [
    (1, TEXT.encode()),
    (1, TEXT.encode()),
    (1, b"a"),
    (2, None),
    (None, b"b"),
    (3, b"c\xff"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    alignments at block bucket count digest ends family fold form high host id label lot low marks
    order partition paths piece place rank row seed size start template tokens window words _rows
    _wanted `a.b`
""".split()
OUTPUT_COLUMNS = (
    "component_id decoded n_tokens piece_ids pii_spans shard slot toxicity".split()
)


def benchmark(df):
    return create_small_dataframe(
        df.sparkSession, [(None, TEXT, 1)], "item_id long, text string, form int"
    )


# Each operator and its expected output row count for ROWS.
OPERATORS = {
    "find_personal_data": (find_personal_data, 6),
    "redact_personal_data": (redact_personal_data, 6),
    "count_tokens": (
        lambda df: count_tokens(df, vocabulary_path(queries.BYTE_VOCABULARY)),
        6,
    ),
    "pieces": (queries.with_checked_pieces, 6),
    "toxicity": (lambda df: fit_toxicity_model(df, df).score(df), 6),
    "shuffle_into_shards": (lambda df: shuffle_into_shards(df, 8), 6),
    "extract_main_text": (lambda df: extract_main_text(df, "text", "text"), 6),
    "decontaminate": (lambda df: decontaminate(df, benchmark(df)), 3),
    "drop_near_duplicates": (drop_near_duplicates, 4),
    "contamination_report": (lambda df: contamination_report(df, benchmark(df)), 3),
    "near_duplicate_groups": (near_duplicate_groups, 3),
    "remove_repeated_passages": (remove_repeated_passages, 3),
    "nearest_neighbours": (lambda df: nearest_neighbours(df, df, id_col="doc_id"), 6),
}
KEYED_OPERATORS = list(OPERATORS)[-4:]


@pytest.fixture(scope="module")
def results(spark):
    """Yield (schema, rows) futures per operator. Cases run concurrently as each uses one core."""

    def run_operator(operator, rows):
        df = create_small_dataframe(spark, rows, "doc_id long, text binary").select(
            "doc_id",
            col("text").cast("string"),
            lit(0).alias("toxic"),
            array(lit(1.0)).alias("embedding"),
            create_map(lit(1), lit(2)).alias("extras"),
            *(
                expr(f"'kept' AS {name}")
                for name in CONFLICTING_COLUMNS + OUTPUT_COLUMNS
            ),
        )
        result = operator(df)
        return result.dtypes, result.collect()

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: [pool.submit(run_operator, operator, rows) for rows in (ROWS, [])]
            for name, (operator, _) in OPERATORS.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_empty_input(results, name):
    (schema, rows), (empty_schema, empty_rows) = (
        future.result() for future in results[name]
    )
    assert (len(rows), empty_rows, empty_schema) == (OPERATORS[name][1], [], schema)
    assert len(dict(schema)) == len(schema)
    if name not in KEYED_OPERATORS:
        assert {
            row[column.strip("`")] for row in rows for column in CONFLICTING_COLUMNS
        } == {"kept"}


def test_deduplicates_by_id_keeping_max_text(results):
    _, groups = results["near_duplicate_groups"][0].result()
    assert sorted(groups) == [(1, 56, 1, True), (2, 0, 2, True), (3, 1, 3, True)]
    _, passages = results["remove_repeated_passages"][0].result()
    assert [row.text for row in sorted(passages)] == [TEXT, "", "c\ufffd"]
