"""End-to-end tests of chained corpus commands. The insults and email address are synthetic."""

import pytest

from fleetvitals.llm import cli, queries
from fleetvitals.llm.vocabularies import vocabulary_path
from fleetvitals.session import create_small_dataframe
from tests.builders import collect_sorted
from tests.llm.builders import collect_by_id, documents, random_words

INSULT = ["you", "stupid", "idiot"]


@pytest.fixture
def store(tmp_path):
    def write_parquet(name, df):
        df.write.parquet(str(tmp_path / name))
        return tmp_path / name

    return write_parquet


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, input_path, *options):
        output_path = str(tmp_path / command)
        cli.main([command, str(input_path), output_path, *map(str, options)], spark)
        return output_path

    return run_command


def test_pipeline_converts_pages_to_clean_documents(spark, store, run):
    training_df = documents(
        spark,
        (random_words(n, 30 + n, 300) + INSULT * (n % 3 == 0) for n in range(150)),
    )
    labels_path = store(
        "labels", training_df.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic")
    )
    model_path = run(
        "fit-toxicity", store("examples", training_df), "--labels", labels_path
    )

    article, other_article, benchmark_item = (
        random_words(-n, 60, 300) for n in (1, 2, 3)
    )
    articles = [
        article,
        article,
        other_article + INSULT,
        benchmark_item,
        [*other_article, "someone@mail.example", *article],
    ]
    pages_df = documents(spark, articles).selectExpr(
        "doc_id",
        "'https://a.example' AS url",
        "'<nav>Home</nav><article>' || text AS html",
    )
    benchmark_path = store(
        "benchmark", documents(spark, [benchmark_item]).toDF("item_id", "text")
    )

    corpus_path = run("main-text", store("pages", pages_df))
    corpus_path = run("drop-toxic", corpus_path, "--model", model_path)
    corpus_path = run("near-dedup", corpus_path)
    corpus_path = run("decontaminate", corpus_path, "--benchmark", benchmark_path)
    corpus_path = run("redact", run("passage-dedup", corpus_path))
    expected = [(0, " ".join(article)), (4, " ".join([*other_article, "[EMAIL] "]))]
    assert collect_sorted(spark.read.parquet(corpus_path), "doc_id", "text") == expected


def test_encode_shard_decode_round_trip(spark, store, run):
    texts = ["Hello world", "", "one two three", "Hello"]
    model_path, tokenizer_path = map(
        vocabulary_path, (queries.PIECE_VOCABULARY, queries.BYTE_VOCABULARY)
    )
    corpus_path = run(
        "count-tokens",
        store("documents", documents(spark, texts)),
        "--tokenizer",
        tokenizer_path,
    )
    corpus_path = run(
        "shard", run("encode", corpus_path, "--model", model_path), "--shards", 2
    )
    result_df = spark.read.parquet(run("decode", corpus_path, "--model", model_path))
    assert (
        collect_by_id(result_df, "decoded"),
        collect_by_id(result_df, "n_tokens"),
    ) == (texts, [2, 0, 3, 1])
    assert collect_sorted(result_df, "shard", "slot") == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]


def test_neighbours_does_not_overwrite_existing_output(spark, store, run):
    vectors = [(0, [1.0, 0.0]), (1, [4.0, 4.0]), (2, [1.0, 2.0])]
    vectors_df = create_small_dataframe(
        spark, vectors, "vec_id long, embedding array<double>"
    )
    queries_path = store("queries", vectors_df.filter("vec_id = 0"))
    args = (
        "neighbours",
        store("vectors", vectors_df),
        "--queries",
        queries_path,
        "--recall",
        1,
    )
    output_path = run(*args)
    with pytest.raises(SystemExit):
        run(*args, "-k", 1)
    assert collect_sorted(spark.read.parquet(output_path)) == [
        (0, 1, 2, 2.0),
        (0, 2, 1, 5.0),
    ]
