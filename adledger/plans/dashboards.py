"""Dashboard jobs on spend, performance, pacing and delivery over the dataset below ``root``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adledger.operators import pacing, performance, spend
from adledger.schema import STORED_TABLES
from adledger.sources.tables import load_dataset

WITH_SPEND = (*STORED_TABLES, "placement_spend", "exchange_rates")


def budget_vs_spend(spark: SparkSession, root: str) -> DataFrame:
    """Which campaigns overrun their budget, in US dollars."""
    return spend.budget_vs_spend(load_dataset(spark, root, WITH_SPEND))


def return_on_spend(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and revenue per channel and vendor beside what they cost."""
    return spend.return_on_spend(load_dataset(spark, root, WITH_SPEND))


def campaign_pacing(spark: SparkSession, root: str, as_of: dt.date | str = "2026-01-01") -> DataFrame:
    """Placements of active campaigns that earn less than their share of flight days."""
    return pacing.campaign_pacing(load_dataset(spark, root), as_of)


def channel_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily results per channel with 7-day moving sums."""
    return pacing.channel_daily_trend(load_dataset(spark, root))


def missing_result_days(spark: SparkSession, root: str, as_of: dt.date | str = "2026-06-30") -> DataFrame:
    """Gaps in placements' daily results, to ask the vendors for the missing files."""
    return pacing.missing_result_days(load_dataset(spark, root), as_of)


def vendor_delivery_lateness(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """How punctual vendors' result files are and how often they correct earlier days."""
    return pacing.vendor_delivery_lateness(load_dataset(spark, root, (*STORED_TABLES, "metric_deliveries")), days)


def vendor_statements(spark: SparkSession, root: str) -> DataFrame:
    """What each vendor is owed per month, how much of it lacks results, and when it is due."""
    return spend.vendor_statements(load_dataset(spark, root, WITH_SPEND))


def asset_click_index(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per asset against what its channels normally bring."""
    return performance.asset_click_index(load_dataset(spark, root))


def find_unusual_results(spark: SparkSession, root: str, factor: int = 10) -> DataFrame:
    """Daily results to query with the vendor: far from the placement's own recent level."""
    return performance.find_unusual_results(load_dataset(spark, root), factor)


def region_season_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bookings and revenue by region and season, with subtotals and the yearly change."""
    return performance.region_season_report(load_dataset(spark, root))
