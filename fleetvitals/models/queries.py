"""Model entry points that take a Spark session and a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.models import failure_risk, lcp_causes, outlook, trends
from fleetvitals.plans import modelling
from fleetvitals.sources.snapshot import read_fact, read_source
from fleetvitals.sources.warehouse import Warehouse


def mix_adjusted_lcp_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fleet's monthly LCP, both raw and adjusted for sites joining and leaving."""
    return trends.mix_adjusted_lcp_trend(read_fact(spark, folder))


def site_lcp_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next month's LCP for each site and device from its linear trend."""
    return trends.site_lcp_forecast(read_fact(spark, folder))


def lcp_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sites with a sustained LCP level shift and when it occurred."""
    return trends.lcp_level_shifts(read_fact(spark, folder))


def rating_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the distribution of site ratings over the next twelve months."""
    return outlook.rating_outlook(read_fact(spark, folder))


def lcp_driver_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how much server time, early rendering and slow networks add to LCP per device."""
    return lcp_causes.lcp_driver_model(read_source(spark, folder))


def site_profile_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster sites into four performance segments, storing the assignments and profiles."""
    return modelling.refresh_segments(
        Warehouse.scratch(spark), read_fact(spark, folder)
    )["sites"]


def next_month_failure_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted and actual failures for the latest month, storing them with the test error."""
    tables = modelling.refresh_risk_backtest(
        Warehouse.scratch(spark), read_fact(spark, folder)
    )
    return tables["predictions"].drop("baseline_risk")


def failure_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Predict next month's failure probability for each site and device that currently passes."""
    return failure_risk.failure_watchlist(read_fact(spark, folder))
