"""Generate a small snapshot of synthetic edge-case data.

Covers cases that clean data lacks: rounding ties, values exactly at thresholds, a skewed origin
with a third of all rows, duplicates, nulls in every nullable column, unknown devices, a year
boundary, an unloaded month, and malformed CSV text.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fleetvitals import schemas
from fleetvitals.metrics import METRICS

SCHEMAS = {
    "cwv_monthly": schemas.FACT,
    "device_summary": schemas.SOURCE,
    "origins": schemas.REGISTRY,
    "registry_export": schemas.SITE_LIST,
    "registry_additions": schemas.SITE_LIST_BATCHES,
    "registry_files": schemas.SITE_LIST_LINES,
    "query_jobs": schemas.JOB_LOG,
}

FACT_MONTHS = (
    202212,
    202404,
    202405,
    202406,
    202407,
    202408,
    202409,
    202411,
    202412,
    202501,
)
SOURCE_MONTHS = (202211, 202409, 202410, 202411, 202501, 202502)

HOT_ORIGIN = "https://hot.example"
ORIGINS = (
    *(f"https://site{n}.example" for n in range(24)),
    *(
        "http://site1.example",
        "HTTPS://WWW.SITE2.EXAMPLE",
        "https://www.site3.example ",
    ),
    *(
        "https://site4.example:8443",
        "https://caf\xe9.example",
        "https://CAF\xc9.example",
    ),
    *("https://\N{AUTOMOBILE}.example", "https://\N{FULLWIDTH TILDE}.example"),
    *("site5.example/", "www.", "https://", ""),
)
TEXTS = (
    *(
        None,
        "",
        " ",
        "A",
        "a",
        "B ",
        "NA",
        "null",
        "6.1",
        "6.10",
        "#1",
        "100%s",
        "back\\slash\\",
    ),
    *(
        'say "hi", then',
        '"',
        "two\nlines",
        "cr\rlf\r\n",
        "\xe9",
        "e\N{COMBINING ACUTE ACCENT}",
    ),
)
LIST_VALUES = (
    *(None, "", ",", "A", "A,", "A,A", "a, B", "B\t,\N{NO-BREAK SPACE}A", " ", "C,\nA"),
    *("\N{IDEOGRAPHIC SPACE}B\x85", "\N{ZERO WIDTH SPACE}A"),
)
FLAGS = (
    None,
    "",
    "true",
    "true",
    "yes",
    "FALSE",
    " false ",
    "No",
    "0",
    "00",
    "\tno",
    "pending",
)
DEVICES = ("phone", "phone", "phone", "desktop", "desktop", "tablet", None, "Phone", "")
TIMESTAMPS = (None, *(datetime(2025, 3, day, tzinfo=UTC) for day in (10, 11, 15)))


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write a Parquet snapshot. Omitted tables are empty and omitted columns are null."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_origin(rng: random.Random) -> str:
    return HOT_ORIGIN if rng.random() < 1 / 3 else rng.choice(ORIGINS)


def _random_attributes(rng: random.Random) -> dict:
    categories = TEXTS[:5]
    return {
        "dealer_name": rng.choice(TEXTS),
        "dealer_group": rng.choice(categories),
        "oem_brand": rng.choice(LIST_VALUES),
        "region": rng.choice(categories),
        "state": rng.choice(categories),
        "platform_version": rng.choice((None, "", "6.1", "6.10", "6.9")),
    }


def _random_measurement(
    rng: random.Random, months: tuple[int, ...], whole_ms: bool
) -> dict:
    origin = _random_origin(rng)
    if len(origin) % 4 == 2:
        months = months[: -1 - sum(map(ord, origin)) % 3] or months
    row = {
        "yyyymm": rng.choice(months),
        "origin": origin,
        "device": rng.choice(DEVICES),
        "rank": rng.choice((None, 1000, 5000)),
        "high_rtt": rng.choice((None, 0.0, 0.1, 0.3333)),
    }
    for column in ("desktopdensity", "phonedensity", "tabletdensity"):
        row[column] = rng.choice((None, 0.0, -0.1, 0.3, 0.3, 0.5, 1.0))
    for metric in METRICS:
        base_value = rng.choice(
            (0, metric.target or 1, metric.good, metric.good, metric.poor)
        )
        step = 10.0**-metric.report_decimals
        value = round(
            base_value + step * rng.choice((0, 0, 0, 0, -0.5, 0.1, 0.4, 0.5, 1.5, 5)), 4
        )
        row[metric.p75] = int(value) if whole_ms and metric.unit else value
        for column in metric.buckets:
            row[column] = rng.choice(
                (0.0, 0.0, 0.1, 0.1, 0.07, 0.13, 0.0247, 0.1753, 0.35)
            )
        for column in (metric.p75, *metric.buckets):
            if rng.random() < 0.1:
                row[column] = None
    if rng.random() < 0.3:
        for nav_type in schemas.NAVIGATION_TYPES:
            share = rng.choice((None, None, 0.0, 0.0, 0.1, 0.0007))
            row[f"nav_{nav_type}"] = row[f"navigation_types_{nav_type}"] = share
    return row


def _random_site_list_row(rng: random.Random) -> dict:
    origin = _random_origin(rng) + rng.choice(("", "", "/", "///", "/ "))
    unregistered_origin = f"https://new{rng.randrange(9)}.example"
    return {
        "origin": rng.choice((None, "//", unregistered_origin, *[origin] * 9)),
        "is_active": rng.choice(FLAGS),
        "tags": rng.choice(LIST_VALUES),
        **_random_attributes(rng),
    }


def _random_csv_lines(rng: random.Random) -> list[dict]:
    headers = (
        *(
            ",".join(schemas.SITE_LIST_COLUMNS),
            '\N{BYTE ORDER MARK}"origin",tags\r',
            "origin",
        ),
        *(
            'tags,x,"ori""gin",origin,tags,',
            "Origin,state",
            " origin",
            'origin,"state',
            "",
            None,
        ),
        *("origin\r\r", "\N{BYTE ORDER MARK}" * 2 + "origin"),
    )
    fragments = (
        "a",
        "a",
        ",",
        ",",
        ",",
        '"',
        '""',
        '"b,c"',
        '"d""e"',
        " ",
        "\\",
        "\r",
        "\n",
        "\x85",
    )
    lines = []
    for file_id in range(40):
        if file_id % 13:
            lines.append((file_id, 1, rng.choice(headers[:4] + headers)))
        for line_no in (0, *range(2, rng.randrange(2, 40))):
            text = "".join(rng.choices(fragments, k=rng.randrange(6)))
            lines.append((file_id, line_no, text if line_no != 7 else None))
    return [dict(zip(schemas.SITE_LIST_LINES.names, line)) for line in lines]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 10)
    rng.shuffle(rows)
    return rows


def generate_edge_case_tables(
    seed: int = 0,
    num_rows: int = 3000,
    fact_months: tuple[int, ...] = FACT_MONTHS,
    source_months: tuple[int, ...] = SOURCE_MONTHS,
) -> dict[str, list[dict]]:
    """Generate all seven tables deterministically from the given arguments."""
    rng = random.Random(seed)
    fact_rows = [
        _random_measurement(rng, fact_months, whole_ms=False)
        | _random_attributes(rng)
        | {"extracted_at": rng.choice(TIMESTAMPS)}
        for _ in range(num_rows)
    ]
    source_rows = [
        _random_measurement(rng, source_months, whole_ms=True)
        for _ in range(num_rows // 3)
    ]
    unpublished_origins = rng.sample(ORIGINS, 10)
    source_rows = [
        row for row in source_rows if row["origin"] not in unpublished_origins
    ]
    fact_rows += [
        row
        for row in source_rows
        if row["yyyymm"] in fact_months and rng.random() < 0.5
    ]
    registry_rows = [
        {
            "origin": rng.choice(
                (*ORIGINS, HOT_ORIGIN, HOT_ORIGIN, "https://unseen.example")
            ),
            "is_active": rng.choice((True, True, True, False, None)),
            "tags": rng.choice(LIST_VALUES),
            "added_at": rng.choice(TIMESTAMPS),
            "updated_at": rng.choice(TIMESTAMPS),
            **_random_attributes(rng),
        }
        for _ in range(60)
    ]
    batch_rows = [
        {"batch_id": n // 9, "line_no": n % 9, "sent_at": rng.choice(TIMESTAMPS[1:])}
        | _random_site_list_row(rng)
        for n in range(90)
    ]
    cutoff = datetime(2025, 2, 13, tzinfo=UTC)
    job_rows = [
        {
            "job_id": n,
            "creation_time": cutoff
            + timedelta(days=rng.choice((-44, -43, -12, 0, 1, 40)))
            + timedelta(microseconds=rng.randint(-1, 1)),
            "workload": rng.choice((None, "", "extract", "overview", "drilldown")),
            "panel": rng.choice((None, "", "a", "b")),
            "total_bytes_processed": rng.choice((None, 0, 1, 2**36, 2**37)),
        }
        for n in range(200)
    ]
    return {
        "cwv_monthly": _with_duplicates(rng, fact_rows),
        "device_summary": _with_duplicates(rng, source_rows),
        "origins": _with_duplicates(rng, registry_rows),
        "registry_export": [
            {"line_no": n, **_random_site_list_row(rng)}
            for n in rng.sample(range(500), 90)
        ],
        "registry_additions": _with_duplicates(rng, batch_rows),
        "registry_files": _random_csv_lines(rng),
        "query_jobs": _with_duplicates(rng, job_rows),
    }
