"""Tests that diagnostics detect anomalies injected into synthetic data without false positives."""

import pytest

from fleetvitals.models.trends import lcp_level_shifts
from fleetvitals.operators import quality, releases, triage
from fleetvitals.operators.extraction import enrich
from tests.builders import (
    NOW,
    assert_rows,
    collect_sorted,
    collect_values,
    measured,
    site,
)

GOOD = {"lcp": 2000, "inp": 100, "cls": 0.05}


def test_regressed_platform_version_ranks_first_in_hotspots(fact_of):
    def make_current_row(n):
        version, lcp = ("7.0", 3000) if n < 20 else ("6.9", 3000 if n == 20 else 2000)
        attributes = {
            "platform_version": version,
            "dealer_group": f"group {n % 50}",
            "state": "",
        }
        return measured(202601, f"site{n}", **GOOD | {"lcp": lcp}, **attributes)

    fact = fact_of(
        *(
            measured(202512, f"site{n}", **GOOD, platform_version="6.9")
            for n in range(100)
        ),
        *map(make_current_row, range(100)),
        measured(202512, "vanished", **GOOD),
        *(
            measured(month, "never passed", platform_version="7.0")
            for month in (202512, 202601)
        ),
    )
    hotspots = triage.regression_hotspots(fact)
    assert collect_values(hotspots)[0][:6] == (
        "platform_version",
        "7.0",
        20,
        20,
        100.0,
        1.3,
    )
    assert collect_values(hotspots)[-1] == (
        "device",
        "phone",
        100,
        21,
        21.0,
        None,
        None,
    )
    assert "state" not in collect_values(hotspots, "attribute")


def test_what_if_gains_exclude_rows_failing_other_metrics(fact_of):
    fact = fact_of(
        measured(202601, "passes", **GOOD),
        measured(202601, "exactly a fifth too slow", **GOOD | {"lcp": 3125}),
        measured(202601, "two failures", **GOOD | {"lcp": 2600, "cls": 0.125}),
        measured(202601, "unmeasured", **GOOD | {"inp": None}),
    )
    gains = triage.pass_rate_what_if(fact, speed_ups=[0, 19, 20]).filter(
        "rows_gained > 0"
    )
    assert collect_sorted(gains) == [("all", 20, 75.0, 2), ("lcp", 20, 50.0, 1)]
    with pytest.raises(ValueError):
        triage.pass_rate_what_if(fact, speed_ups=[100])


def test_level_shift_requires_large_sustained_change(fact_of):
    histories = {
        "stepped": [2000, 2100, None, 1900, 3000, 3100, 2900],
        "spiked": [2000, 2000, 2000, 9000, 2000, 2000, 2000],
        "flat": [2000.1] * 7,
        "ramp": [2000 + 100 * n for n in range(12)],
        "one millisecond": [2000] * 6 + [2001] * 6,
        "came back": [2000] * 6 + [3000] * 5 + [2000],
        "too recent": [2000, 2000, 2000, 2000, 2000, 2000, 3000],
    }
    rows = [
        measured(202501 + n, origin, lcp=lcp)
        for origin, values in histories.items()
        for n, lcp in enumerate(values)
    ]
    (shift,) = collect_values(lcp_level_shifts(fact_of(*rows)))
    assert shift[:7] == ("stepped", "phone", 202505, 3, 3, 2000.0, 3000.0)


def test_release_drift_warns_on_faulty_releases(source_of):
    def make_release(month, size=100, lcp_factor=1, has_inp=True):
        inp = 100 if has_inp else None
        values = (n % 10 * 500 * lcp_factor for n in range(size))
        return [
            measured(month, f"site{n}", lcp=lcp, inp=inp)
            for n, lcp in enumerate(values)
        ]

    source = source_of(
        *make_release(202511),
        *make_release(202512),
        *make_release(202601, lcp_factor=2, has_inp=False),
        *make_release(202603),
        *make_release(202604, size=50),
    )
    drift = releases.release_drift(source).filter("metric IN ('lcp', 'inp')")
    drift_cols = ("row_change_pct", "missing_change_pp", "shift_pp", "status")
    assert collect_sorted(drift, "yyyymm", "metric", *drift_cols) == [
        (202512, "inp", 0.0, 0.0, 0.0, "PASS"),
        (202512, "lcp", 0.0, 0.0, 0.0, "PASS"),
        (202601, "inp", 0.0, 100.0, None, "WARN"),
        (202601, "lcp", 0.0, 0.0, 50.0, "WARN"),
        (202602, "inp", -100.0, None, None, "WARN"),
        (202602, "lcp", -100.0, None, None, "WARN"),
        (202603, "inp", 0.0, -100.0, None, "WARN"),
        (202603, "lcp", 0.0, 0.0, 50.0, "WARN"),
        (202604, "inp", -50.0, 0.0, 0.0, "WARN"),
        (202604, "lcp", -50.0, 0.0, 0.0, "WARN"),
    ]


def test_release_drift_warns_on_missing_devices_and_months(source_of):
    delivered = {
        202510: ("phone", "tablet"),
        202511: ("tablet",),
        202602: ("phone", "tablet"),
    }
    source = source_of(
        *(measured(m, "a", device, 1) for m in delivered for device in delivered[m])
    )
    drift = releases.release_drift(source).filter("metric = 'lcp'")
    assert collect_sorted(
        drift, "yyyymm", "device", "row_count", "row_change_pct", "status"
    ) == [
        (202511, "phone", 0, -100.0, "WARN"),
        (202511, "tablet", 1, 0.0, "PASS"),
        (202512, "tablet", 0, -100.0, "WARN"),
        (202601, "tablet", 0, -100.0, "WARN"),
        (202602, "phone", 1, None, "WARN"),
        (202602, "tablet", 1, 0.0, "PASS"),
    ]


def test_release_faults_classifies_each_fault_and_ignores_valid_releases(source_of):
    def make_release(month, size=100, factor=1, inp=100):
        return [
            measured(month, f"site{n}", lcp=1000 * factor, inp=inp) for n in range(size)
        ]

    source = source_of(
        *(
            row
            for month in (202501, 202503, 202505, 202507, 202510)
            for row in make_release(month)
        ),
        *make_release(202504, size=60),
        *make_release(202506) * 2,
        *make_release(202508, inp=None),
        *make_release(202509, factor=2),
    )
    assert_rows(
        releases.release_faults(source),
        (202502, "phone", "not_delivered", None, 0.0, 100.0),
        (202504, "phone", "cut_off", None, 60.0, 100.0),
        (202506, "phone", "sent_twice", None, 50.0, 0.0),
        (202508, "phone", "values_missing", "inp", 100.0, 0.0),
        (202509, "phone", "rescaled", "lcp", 2000.0, 1000.0),
    )
    assert releases.release_faults(source_of()).isEmpty()


def test_only_months_loaded_before_registry_change_are_stale(source_of, registry_of):
    source = source_of(
        *(measured(month, o) for month in (202512, 202601) for o in "abc")
    )
    old_registry = registry_of(site("a", "A"), site("b", "B"), site("c"))
    new_registry = registry_of(
        site("a", "Renamed"), site("b", "B", False), site("c"), site("c", "Again")
    )
    fact = enrich(source, old_registry, NOW, [202512]).union(
        enrich(source, new_registry, NOW, [202601])
    )
    assert collect_sorted(quality.stale_attributes(fact, new_registry)) == [
        (202512, 3, 1, 1, 1),
        (202601, 3, 3, 0, 0),
    ]
