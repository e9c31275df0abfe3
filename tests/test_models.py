"""Test models and estimates against brute-force results, known values and holdout accuracy."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from fleetvitals.metrics import DEVICES, METRICS
from fleetvitals.models import failure_risk, lcp_causes, queries, segments, trends
from fleetvitals.operators.queries import approx_metric_quantiles
from fleetvitals.operators.slices import latest_month
from fleetvitals.plans.queries import approx_distinct_origins
from fleetvitals.sources.snapshot import read_fact
from tests.awkward import write_tables
from tests.builders import collect_sorted, collect_values, measured


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def many_origins(tmp_path_factory):
    """Write synthetic data with high enough cardinality that the sketches must approximate."""
    rng = random.Random(0)
    rows = [
        measured(
            month, f"https://{rng.randrange(10**5)}.example", lcp=rng.randrange(10**5)
        )
        for month in (202512, 202601)
        for _ in range(60_000)
    ]
    return write_tables(tmp_path_factory.mktemp("web"), {"device_summary": rows})


def read_device_rows(data_dir, table):
    pdf = pd.read_parquet(f"{data_dir}/{table}.parquet")
    return pdf[pdf.device.isin(DEVICES)]


def test_mix_adjustment_matches_alternating_least_squares(spark, folder):
    observed = (
        read_device_rows(folder, "cwv_monthly")
        .groupby(["origin", "device", "yyyymm"])
        .p75_lcp
    )
    lcp = observed.mean().dropna()
    offsets = lcp * 0
    for _ in range(200):
        levels = (lcp - offsets).groupby("yyyymm").transform("mean")
        offsets = (lcp - levels).groupby(["origin", "device"]).transform("mean")

    result = (
        queries.mix_adjusted_lcp_trend(spark, folder).toPandas().set_index("yyyymm")
    )
    assert result.observations.to_dict() == lcp.groupby("yyyymm").size().to_dict()
    np.testing.assert_allclose(result.raw_lcp, lcp.groupby("yyyymm").mean(), rtol=1e-10)
    np.testing.assert_allclose(
        result.adjusted_lcp, levels.groupby("yyyymm").mean(), rtol=1e-9
    )


def test_mix_adjustment_anchors_disconnected_months_separately(fact_of):
    fact = fact_of(
        *(measured(month, "steady", lcp=1000) for month in (202501, 202502)),
        measured(202502, "slow joiner", lcp=4000),
        measured(202503, "unmeasured"),
        measured(202504, "alone", lcp=700),
    )
    result = trends.mix_adjusted_lcp_trend(fact)
    assert collect_values(result, "yyyymm", "raw_lcp") == [
        (202501, 1000),
        (202502, 2500),
        (202504, 700),
    ]
    assert collect_values(result, "adjusted_lcp") == pytest.approx([2000, 2000, 700])


def test_lcp_model_matches_numpy_least_squares(spark, folder):
    required_columns = ["p75_lcp", "p75_ttfb", "p75_fcp", "high_rtt"]
    by_device = (
        read_device_rows(folder, "device_summary")
        .dropna(subset=required_columns)
        .groupby("device")
    )
    fits = collect_values(queries.lcp_driver_model(spark, folder))
    assert [fit[:2] for fit in fits] == list(by_device.size().items())
    for (_, pdf), fit in zip(by_device, fits):
        render_delay = pdf.p75_fcp - pdf.p75_ttfb
        design_matrix = np.c_[
            np.ones(len(pdf)), pdf.p75_ttfb, render_delay, pdf.high_rtt
        ]
        coefficients, (residual,), *_ = np.linalg.lstsq(design_matrix, pdf.p75_lcp)
        r_squared = 1 - residual / (pdf.p75_lcp.var(ddof=0) * len(pdf))
        np.testing.assert_allclose(fit[2:], [*coefficients, r_squared], rtol=1e-8)


def test_lcp_model_returns_nulls_for_rank_deficient_fits(source_of):
    rng = random.Random(2)

    def make_row(device, **overrides):
        ttfb = rng.randrange(100, 900)
        fcp = rng.randrange(1000, 3000)
        values = {
            "p75_ttfb": ttfb,
            "p75_fcp": fcp,
            "high_rtt": rng.randrange(100) / 100,
        }
        if device == "collinear":
            values["high_rtt"] = (3 * ttfb + fcp) / 10_000
        return measured(202601, "a", device, rng.randrange(9000)) | values | overrides

    source = source_of(
        *(make_row("collinear") for _ in range(500)),
        *(make_row("constant_rtt", high_rtt=0.1) for _ in range(500)),
        *(make_row("few_rows") for _ in range(3)),
        *(make_row("steady_lcp", p75_lcp=1700) for _ in range(50)),
    ).repartition(7)
    devices = ["collinear", "constant_rtt", "few_rows", "steady_lcp"]
    *singular_fits, constant_fit = collect_values(
        lcp_causes.lcp_driver_model(source, devices)
    )
    assert [fit[2:] for fit in singular_fits] == [(None,) * 5] * 3
    assert (
        constant_fit[2:6] == pytest.approx((1700, 0, 0, 0), abs=1e-9)
        and constant_fit[6] is None
    )


def within_cluster_sum_of_squares(scores, labels):
    return ((scores - scores.groupby(labels).transform("mean")) ** 2).to_numpy().sum()


def assert_good_segments(result):
    result = result.sort_values(["lcp_score", "origin"], ignore_index=True)
    scores = result[list(segments.SCORE_COLUMNS)]
    centroids = scores.groupby(result.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = ((scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    quartiles = result.index * 4 // len(result)
    assert within_cluster_sum_of_squares(
        scores, result.segment
    ) < within_cluster_sum_of_squares(scores, quartiles)


def test_segments_are_compact_and_independent_of_partitioning(spark, sample):
    result = queries.site_profile_segments(spark, sample)
    assert_good_segments(result.toPandas())
    repartitioned_result = segments.site_profile_segments(
        read_fact(spark, sample).repartition(5)
    )
    assert collect_sorted(repartitioned_result) == collect_sorted(result)


def test_all_segments_are_used_when_most_sites_are_identical(fact_of):
    rng = random.Random(4)
    rows = [
        measured(202601, f"site{n}")
        | {
            m.p75: m.good * (1 if n >= 120 else rng.randrange(11, 40) / 10)
            for m in METRICS
        }
        for n in range(1500)
    ]
    assert_good_segments(segments.site_profile_segments(fact_of(*rows)).toPandas())


def test_segment_scores_require_all_five_metrics(spark, awkward):
    pdf = read_device_rows(awkward, "cwv_monthly").query("yyyymm == 202501")
    means = (
        pdf.groupby("origin")[[m.p75 for m in METRICS]].mean().dropna().clip(lower=0)
    )
    result = (
        queries.site_profile_segments(spark, awkward).toPandas().set_index("origin")
    )
    assert set(result.index) == set(means.index)
    expected = np.log1p(means / [m.good for m in METRICS])
    np.testing.assert_allclose(
        result.loc[means.index, list(segments.SCORE_COLUMNS)], expected
    )


def test_failure_risk_outperforms_baseline_on_holdout_month(spark, sample):
    pdf = read_device_rows(sample, "cwv_monthly")
    passes = (pdf.p75_lcp <= 2500) & (pdf.p75_inp <= 200) & (pdf.p75_cls <= 0.1)
    month_index = (pdf.yyyymm // 100 * 12 + pdf.yyyymm % 100).rename("step")
    outcomes = (
        ~passes.groupby([pdf.origin, pdf.device, month_index]).any()
    ).reset_index(name="failed")
    lagged = outcomes.assign(step=outcomes.step + 1).rename(
        columns={"failed": "failed_before"}
    )
    examples = outcomes.merge(lagged)
    is_test = examples.step == month_index.max()
    baseline_rates = examples[~is_test].groupby("failed_before").failed.mean()

    result = queries.next_month_failure_risk(spark, sample).toPandas()
    holdout = examples[is_test].merge(result)
    assert len(holdout) == len(result) == is_test.sum() >= 200
    assert holdout.risk.between(0, 1).all()
    baseline_mse = (
        (holdout.failed_before.map(baseline_rates) - holdout.failed) ** 2
    ).mean()
    assert ((holdout.risk - holdout.failed) ** 2).mean() < baseline_mse
    errors_df = failure_risk.compute_backtest_errors(
        failure_risk.backtest_failure_risk(read_fact(spark, sample))
    )
    assert errors_df.first().baseline_mse == pytest.approx(baseline_mse)


def test_backtest_has_no_leakage_from_holdout_month(spark, sample):
    def collect_risks(fact):
        return collect_sorted(
            failure_risk.backtest_failure_risk(fact), "origin", "device", "risk"
        )

    fact = read_fact(spark, sample)
    lcp = when(col("yyyymm") == latest_month(fact), 9000.0).otherwise(col("p75_lcp"))
    original = collect_risks(fact)
    perturbed = collect_risks(fact.withColumn("p75_lcp", lcp))
    assert [row[2] for row in perturbed] == pytest.approx(
        [row[2] for row in original], abs=1e-9
    )


def test_watchlist_predicts_next_month_failures(spark, sample):
    fact = read_fact(spark, sample)
    holdout_month = latest_month(fact)
    watchlist = failure_risk.failure_watchlist(
        fact.where(col("yyyymm") < holdout_month)
    ).toPandas()
    outcomes = failure_risk.backtest_failure_risk(fact).drop("risk").toPandas()
    joined = watchlist.merge(outcomes)
    is_high_risk = joined.risk > joined.risk.median()
    assert (
        joined.failed[is_high_risk].mean() > 1.5 * joined.failed[~is_high_risk].mean()
    )


def test_risk_shrinks_to_baseline_for_random_history(fact_of):
    rng = random.Random(6)
    fact = fact_of(
        *(
            measured(month, f"site{n}", lcp=rng.randrange(5000), inp=100, cls=0.0)
            for month in range(202501, 202509)
            for n in range(300)
        )
    )
    backtest = failure_risk.backtest_failure_risk(fact)
    assert (
        backtest.count() == 300
        and backtest.where("abs(risk - baseline_risk) > 0.005").isEmpty()
    )


def test_risk_scores_vary_with_small_training_set(fact_of):
    rng = random.Random(1)
    levels = [rng.randrange(1200, 3200) for _ in range(50)]
    rows = [
        measured(
            month, f"site{n}", lcp=level + rng.randrange(-400, 400), inp=100, cls=0.0
        )
        for month in (202512, 202601)
        for n, level in enumerate(levels)
    ]
    assert (
        len(set(collect_values(failure_risk.failure_watchlist(fact_of(*rows)), "risk")))
        >= 8
    )


def test_risk_defaults_to_half_without_training_data(fact_of):
    fact = fact_of(measured(202512, "a", lcp=1), measured(202601, "a", lcp=1))
    assert collect_values(
        failure_risk.backtest_failure_risk(fact), "failed", "risk"
    ) == [(True, 0.5)]


@pytest.mark.parametrize(
    "query",
    [
        queries.mix_adjusted_lcp_trend,
        queries.lcp_driver_model,
        queries.site_profile_segments,
        queries.next_month_failure_risk,
        queries.failure_watchlist,
        approx_metric_quantiles,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).isEmpty()


@pytest.mark.parametrize("folder", ["awkward", "many_origins"], indirect=True)
def test_quantile_estimates_are_observed_values_within_rank_error(spark, folder):
    groups = read_device_rows(folder, "device_summary").groupby(["yyyymm", "device"])
    estimates = collect_values(approx_metric_quantiles(spark, folder))
    assert (
        len(estimates)
        == 4 * (groups[[m.p75 for m in METRICS]].count() > 0).to_numpy().sum()
    )
    for month, device, metric, pct, n, estimate in estimates:
        values = groups.get_group((month, device))[f"p75_{metric}"].dropna()
        assert n == len(values) and (values == estimate).any()
        assert (values < estimate).sum() <= (pct / 100 + 0.005) * n + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.005) * n - 1


@pytest.mark.parametrize("folder", ["awkward", "many_origins", "empty"], indirect=True)
def test_distinct_origin_estimates_are_within_three_percent(spark, folder):
    origins = {("total", None, None): []}
    for row in read_device_rows(folder, "device_summary").itertuples():
        for key in (
            ("month_device", row.yyyymm, row.device),
            ("month", row.yyyymm, None),
            ("device", None, row.device),
            ("total", None, None),
        ):
            origins.setdefault(key, []).append(row.origin)
    estimates = {
        row[:3]: row[3:]
        for row in collect_values(approx_distinct_origins(spark, folder))
    }
    assert estimates.keys() == origins.keys()
    for key, (row_count, estimate) in estimates.items():
        assert row_count == len(origins[key])
        assert estimate == pytest.approx(len(set(origins[key])), rel=0.03, abs=2)
