"""Test ingestion of CSV site lists into the registry table. All site lists are synthetic."""

import csv
import random

import pytest

from fleetvitals import schemas
from fleetvitals.operators import csv_files
from fleetvitals.operators.csv_lines import parse_site_lists
from fleetvitals.plans import registry
from fleetvitals.sources.site_lists import (
    read_lines,
    read_registry_csv,
    write_registry_csv,
)
from tests.builders import (
    NOW,
    collect_sorted,
    inject_failure,
    make_df,
    collect_values,
    local_path,
    site,
)

SITE_LIST = (
    "\N{BYTE ORDER MARK}dealer_name,origin,note,platform_version,is_active\r\n"
    '"First, ""Inc""",https://a.example,x,3.10,\r\n'
    "Second,https://a.example//,x,3.1,true\r\n"
    " Plain ,http://b.example,x,,No\r\n"
    "Nameless,/,x,1,true\r\n"
)


@pytest.fixture
def csv_path(tmp_path):
    path = tmp_path / "sites.csv"
    path.write_bytes(SITE_LIST.encode())
    return str(path)


def read_output(warehouse, name):
    return warehouse.spark.read.parquet(warehouse.path(name))


def test_full_load_cleans_warns_and_quarantines(
    warehouse, registry_of, csv_path, caplog
):
    warehouse.registry.append(registry_of(site("https://gone.example")))
    result = registry.load_registry(warehouse, csv_path, NOW)

    columns = ("origin", "dealer_name", "platform_version", "is_active", "tags")
    assert collect_sorted(warehouse.registry.read(), *columns) == [
        ("http://b.example", " Plain ", "", False, ""),
        ("https://a.example", 'First, "Inc"', "3.10", True, ""),
    ]
    assert result == registry.RegistryLoadResult(
        2, 2, 0, {"blank": 1, "not_https": 1, "duplicate": 1}
    )
    assert "not_https, first: http://b.example" in caplog.text
    assert "duplicate, first: https://a.example" in caplog.text
    quarantined_df = read_output(warehouse, registry.BLANK_ORIGINS)
    assert collect_values(quarantined_df, "line_no", "dealer_name") == [(4, "Nameless")]

    first_run_rows = collect_sorted(warehouse.registry.read())
    registry.load_registry(warehouse, csv_path, NOW)
    assert collect_sorted(warehouse.registry.read()) == first_run_rows


def test_append_reports_already_registered_sites(warehouse, registry_of, csv_path):
    warehouse.registry.append(
        registry_of(site("https://a.example"), site("https://c.example"))
    )
    result = registry.load_registry(warehouse, csv_path, NOW, append=True)
    assert (result.rows_written, result.table_rows, result.already_registered) == (
        2,
        4,
        1,
    )
    assert collect_values(
        read_output(warehouse, registry.DUPLICATE_APPENDS), "origin"
    ) == ["https://a.example"]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("url,state\nhttps://a.example,QA\n", "no origin column"),
        ('origin,state\na,QA\nb,"QB\nc,QC\nd,QD\n', "bad quoting at line 3"),
        ('origin,state\na,"QA\nb,"QB\nc,QC\n', "bad quoting at line 3"),
        ("origin,dealer_name\na,Smith, Jones\nb,Lee\n", "more fields at line 2"),
        ("origin,state\ra,QA\rb,QB\r", "carriage return in its header"),
        ("", "is empty"),
    ],
)
def test_malformed_csv_raises_without_writing(
    warehouse, registry_of, tmp_path, text, complaint
):
    warehouse.registry.append(registry_of(site("old")))
    (tmp_path / "sites.csv").write_bytes(text.encode())
    paths_before = set(local_path(warehouse.location).rglob("*"))
    with pytest.raises(ValueError, match=complaint):
        registry.load_registry(warehouse, str(tmp_path / "sites.csv"), NOW)
    assert set(local_path(warehouse.location).rglob("*")) == paths_before
    assert collect_values(warehouse.registry.read(), "origin") == ["old"]


def test_ingestion_is_all_or_nothing_per_file(spark, warehouse, registry_of):
    files = [
        [
            "\ufeff",
            'tags,"origin",origin\r',
            '"two\r',
            None,
            'lines",a/,x',
            "",
            ",a",
            "t",
        ],
        ["origin", "b", 'c"'],
        ["url", '"open'],
        ["origin ", "d,e"],
        ["origin", "f", "g,"],
        [None],
        ["origin"],
    ]
    lines = (
        {"file_id": file_id, "line_no": 2 * n + 1, "line": line}
        for file_id, file in enumerate(files)
        for n, line in enumerate(file)
    )
    warehouse.registry.append(registry_of(site("old")))
    outcomes = registry.ingest_site_list_files(
        warehouse, make_df(spark, schemas.SITE_LIST_LINES, lines), NOW
    )
    assert collect_sorted(outcomes) == [
        (0, "loaded", 3, 1),
        (1, "bad_quoting", None, 0),
        (2, "bad_quoting", None, 0),
        (3, "no_origin", None, 0),
        (4, "too_wide", None, 0),
        (5, "no_origin", None, 0),
        (6, "loaded", 0, 0),
    ]
    sites = collect_sorted(warehouse.registry.read(), "origin", "tags")
    assert sites == [("a", "two\n\nlines"), ("old", None)]
    rejected_df = (
        read_output(warehouse, registry.REJECTED_LISTS)
        .filter("file_id = 4")
        .orderBy("line_no")
    )
    assert collect_values(rejected_df, "line", "status") == [
        (line, "too_wide") for line in files[4]
    ]


def test_records_are_numbered_in_file_order_across_files_and_splits(spark, tmp_path):
    for part in range(3):
        lines = (
            f"https://{n}.example\n" for n in range(part * 400 + 1, part * 400 + 401)
        )
        (tmp_path / f"part-{part}.csv").write_text("origin\n" + "".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    sites_df = read_registry_csv(session, str(tmp_path))
    assert sorted(collect_values(sites_df, "line_no", "origin")) == [
        (n, f"https://{n}.example") for n in range(1, 1201)
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "_BAND_LINES", 7)
    rng = random.Random(0)
    tokens = [
        *"a,\"\\ \t\n\r#\x00\x85'",
        "\r\n",
        '""',
        "null",
        "\N{BYTE ORDER MARK}",
        "x" * 9000,
    ]
    rows = [
        {"line_no": n}
        | {
            name: "".join(rng.choices(tokens, k=rng.randrange(5))) or None
            for name in schemas.SITE_LIST_COLUMNS
        }
        for n in range(600)
    ]
    sites_df = make_df(spark, schemas.SITE_LIST, rows)
    path = str(tmp_path / "list")
    write_registry_csv(sites_df.repartition(3), path)
    columns = schemas.SITE_LIST_COLUMNS
    reloaded_df = read_registry_csv(spark, path).orderBy("line_no")
    assert collect_values(reloaded_df, *columns) == collect_values(sites_df, *columns)


def make_batches_df(spark, *rows):
    batch_rows = (
        {"batch_id": 1, "line_no": n, "sent_at": NOW} | row
        for n, row in enumerate(rows)
    )
    return make_df(spark, schemas.SITE_LIST_BATCHES, batch_rows)


def test_upsert_is_idempotent(spark, warehouse, registry_of):
    warehouse.registry.append(
        registry_of(site("a", "old"), site("a", "older"), site("b", "B"))
    )
    batches = make_batches_df(
        spark, {"origin": "a/", "dealer_name": "new"}, {"origin": "c"}, {}
    )

    assert registry.upsert_registry(
        warehouse, batches, NOW
    ) == registry.RegistryMergeResult(1, 2, 1)
    first_run_rows = collect_sorted(warehouse.registry.read())
    assert [row[:2] for row in first_run_rows] == [
        ("a", "new"),
        ("a", "new"),
        ("b", "B"),
        ("c", ""),
    ]
    assert collect_values(
        read_output(warehouse, registry.BLANK_ORIGINS), "line_no"
    ) == [2]

    assert registry.upsert_registry(
        warehouse, batches, NOW
    ) == registry.RegistryMergeResult(0, 3, 1)
    assert collect_sorted(warehouse.registry.read()) == first_run_rows


def test_failed_upsert_leaves_registry_unchanged(
    spark, warehouse, registry_of, monkeypatch
):
    warehouse.registry.append(registry_of(site("a", "old"), site("b", "old")))
    original_merge = registry.ops.merge_registry
    monkeypatch.setattr(
        registry.ops,
        "merge_registry",
        lambda *args: inject_failure(original_merge(*args), "tags", "origin = 'b'"),
    )
    with pytest.raises(Exception, match="made to fail"):
        registry.upsert_registry(
            warehouse, make_batches_df(spark, {"origin": "a"}), NOW
        )
    assert collect_values(warehouse.registry.read(), "dealer_name") == ["old", "old"]


def test_validation_rejects_bad_headers_and_quarantines_malformed_lines(
    spark, warehouse, tmp_path
):
    text = b'state,origin\r\nQA,a\r\n\r\n"QB,b\r\nQC,c,extra\r\nQD\r\n'
    (tmp_path / "good.csv").write_bytes(text)
    (tmp_path / "headless.csv").write_text("url\nd\n")
    parsed_df = registry.validate_site_lists(
        warehouse, read_lines(spark, str(tmp_path)), NOW
    )

    assert collect_sorted(parsed_df, "status", "line_no", "origin", "state") == [
        ("bad_header", 2, None, None),
        ("malformed", 4, None, None),
        ("malformed", 5, None, None),
        ("ok", 2, "a", "QA"),
        ("ok", 6, None, "QD"),
    ]
    malformed_df = read_output(warehouse, registry.MALFORMED_LINES)
    assert collect_sorted(malformed_df, "line") == ['"QB,b\r', "QC,c,extra\r"]
    ((file_id, header),) = collect_values(
        read_output(warehouse, registry.REJECTED_FILES), "file_id", "header"
    )
    assert file_id.endswith("headless.csv") and header == "url"


def test_long_line_parsing_matches_csv_module(spark):
    long_line = 'a,"' + 'x"",' * 30_000 + '"' + ',""' * 20_000
    header = "origin,tags" + "," * 20_000
    numbered_lines = enumerate([header, long_line, long_line + '"'], start=1)
    lines = [{"file_id": 1, "line_no": n, "line": text} for n, text in numbered_lines]
    parsed_df = parse_site_lists(make_df(spark, schemas.SITE_LIST_LINES, lines))
    expected = next(csv.reader([long_line]))[1]
    assert collect_sorted(parsed_df, "status", "tags") == [
        ("malformed", None),
        ("ok", expected),
    ]
