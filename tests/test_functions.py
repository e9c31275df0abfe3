"""Tests for column expressions against Python's exact fractions and hand-calculated values."""

import math
import random
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from fleetvitals.functions import exact, months, text, vitals
from fleetvitals.metrics import CLS, LCP
from fleetvitals.session import create_small_dataframe
from tests.builders import collect_values
from tests.comparison import collect_rows


def round_half_away_from_zero(value: Fraction, decimals: int) -> float:
    scaled = math.floor(abs(value) * 10**decimals + Fraction(1, 2))
    return float(Fraction(scaled if value > 0 else -scaled, 10**decimals))


def evaluate(spark, expression, values, data_type):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [value for (value,) in collect_rows(df.select(expression(col("x"))))]


@pytest.mark.parametrize("decimals", [0, 1, 2, 3])
def test_rounded_means_are_exact(spark, decimals):
    rng = random.Random(decimals)
    groups = [
        [
            Fraction(rng.randint(-bound, bound) * step, 10_000)
            for _ in range(rng.randint(1, 6))
        ]
        for bound in (30, 10**4, 10**8)
        for step in (1, 5, 50, 500, 5000)
        for _ in range(600)
    ]
    rows = [(key, float(value)) for key, group in enumerate(groups) for value in group]
    means = (
        create_small_dataframe(spark, rows, "key long, x double")
        .repartition(5)
        .groupBy("key")
        .agg(exact.mean("x"), exact.round_half_up(exact.mean("x"), decimals))
    )
    for key, mean, rounded in means.collect():
        true_mean = sum(groups[key]) / len(groups[key])
        assert (mean, rounded) == (
            float(true_mean),
            round_half_away_from_zero(true_mean, decimals),
        )


def test_percentages_of_small_counts_are_exact(spark):
    pairs = [
        (part, total)
        for total in (*range(1, 200), 400, 2000)
        for part in range(total + 1)
    ]
    counts = create_small_dataframe(spark, pairs, "part long, whole long")
    for part, total, pct in counts.withColumn(
        "pct", exact.percent("part", "whole")
    ).collect():
        assert pct == round_half_away_from_zero(Fraction(100 * part, total), 1)


def test_rounding_avoids_negative_zero(spark):
    (value,) = evaluate(spark, lambda x: exact.round_half_up(x, 0), [-0.3], "double")
    assert str(value) == "0.0"


def test_mean_shares_are_exact_at_rounding_ties(spark):
    rng = random.Random(1)
    groups = [
        [
            (good := rng.randint(0, total), 0, total - good)
            for total in rng.choices((48, 96, 2000, 4000, 6000), k=rng.randint(1, 3))
        ]
        for _ in range(6000)
    ]
    rows = [
        (key, *(n / 10_000 for n in row))
        for key, group in enumerate(groups)
        for row in group
    ]
    buckets = create_small_dataframe(
        spark, rows, "key long, fast_lcp double, avg_lcp double, slow_lcp double"
    )
    for key, good_pct in (
        buckets.groupBy("key").agg(vitals.mean_shares(LCP)["good"]).collect()
    ):
        shares = [Fraction(100 * row[0], sum(row)) for row in groups[key]]
        assert good_pct == round_half_away_from_zero(sum(shares) / len(shares), 1)


def test_mean_of_million_identical_values_is_exact(spark):
    df = spark.range(1_000_000, numPartitions=1).select(lit(0.1235).alias("x"))
    assert collect_values(df.agg(exact.mean("x"), exact.mean_of_ratios("x"))) == [
        (0.1235, 0.1235)
    ]


@given(st.dates(min_value=date(2, 1, 1), max_value=date(9998, 12, 31)))
def test_previous_month_matches_calendar(day):
    month = day.year * 100 + day.month
    prev_month_end = date.fromordinal(day.replace(day=1).toordinal() - 1)
    assert (
        months.previous_month(month) == prev_month_end.year * 100 + prev_month_end.month
    )
    assert months.check_month(month) == month


@pytest.mark.parametrize("month", [202600, 202613, 12, -202601, 20260101])
def test_check_month_rejects_invalid_values(month):
    with pytest.raises(ValueError):
        months.check_month(month)


def test_months_and_days_are_in_utc(spark):
    assert evaluate(spark, months.month_start, [202601], "long") == [
        datetime(2026, 1, 1)
    ]
    timestamps = [
        datetime(2026, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    assert evaluate(spark, months.utc_day, timestamps, "timestamp") == [
        t.date() for t in timestamps
    ]


def test_rating_upper_thresholds_are_inclusive(spark):
    values = [2500.0, 2500.0001, 4000.0, 4000.0001, None]
    assert evaluate(spark, lambda x: vitals.rating(LCP, x), values, "double") == [
        "good",
        "needs_improvement",
        "needs_improvement",
        "poor",
        None,
    ]


def test_format_value_matches_python_formatting(spark):
    values = [n / 10_000 for n in range(3000)] + [n / 2 for n in range(1990, 2010)]
    for metric, pattern in ((LCP, "{:,.0f}ms"), (CLS, "{:.3f}")):
        formatted = evaluate(
            spark, lambda x: text.format_value(x, metric), [*values, None], "double"
        )
        assert formatted == [*map(pattern.format, values), "N/A"]


def test_bare_host_applies_each_normalization_once(spark):
    hosts = {
        " HTTPS://WWW.A.Example// ": "a.example",
        "www.www.a.example": "www.a.example",
        "www.http://a.example:8080": "http://a.example:8080",
        "https://CAF\xc9.example": "caf\xc9.example",
        "http://www./": "",
    }
    assert evaluate(spark, text.bare_host, list(hosts), "string") == list(
        hosts.values()
    )


def test_active_flag_treats_only_false_no_and_zero_as_inactive(spark):
    inactive = ["false", " FALSE ", "No", "0"]
    active = [None, "", "n", "00", "pending", "\tno"]
    assert (
        evaluate(spark, text.active_flag, inactive + active, "string")
        == [False] * 4 + [True] * 6
    )
