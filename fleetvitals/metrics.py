"""Metric, device and rating definitions shared by all per-metric operators."""

from dataclasses import dataclass

DEVICES = ("phone", "desktop", "tablet")

GOOD, NEEDS_IMPROVEMENT, POOR = RATINGS = ("good", "needs_improvement", "poor")


@dataclass(frozen=True)
class Metric:
    """A web vital. Lower is better: values up to ``good`` rate good, above ``poor`` rate poor."""

    name: str
    good: float
    poor: float
    target: float | None = None
    unit: str = "ms"
    bucket_prefixes: tuple[str, str, str] = ("fast", "avg", "slow")
    panel_decimals: int = 0
    report_decimals: int = 0

    @property
    def label(self) -> str:
        """Display name used in reports."""
        return self.name.upper()

    @property
    def p75(self) -> str:
        """Name of the column that holds the 75th percentile."""
        return f"p75_{self.name}"

    @property
    def buckets(self) -> tuple[str, ...]:
        """Names of the good, needs-improvement and poor histogram columns."""
        return tuple(f"{prefix}_{self.name}" for prefix in self.bucket_prefixes)


# The published Web Vitals thresholds, with the fleet's stricter targets for the Core Web Vitals.
LCP = Metric("lcp", good=2500, poor=4000, target=1800)
INP = Metric("inp", good=200, poor=500, target=100)
CLS = Metric(
    "cls",
    good=0.1,
    poor=0.25,
    target=0.05,
    unit="",
    bucket_prefixes=("small", "medium", "large"),
    panel_decimals=2,
    report_decimals=3,
)
FCP = Metric("fcp", good=1800, poor=3000)
TTFB = Metric("ttfb", good=800, poor=1800)

CORE_METRICS = (LCP, INP, CLS)
METRICS = (*CORE_METRICS, FCP, TTFB)

CORE_P75_COLUMNS = tuple(metric.p75 for metric in CORE_METRICS)
ALL_P75_COLUMNS = tuple(metric.p75 for metric in METRICS)
