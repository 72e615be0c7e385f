"""Report and view jobs: open the dataset below ``root`` and run one report.

Each job takes ``(spark, root)``, where ``root`` holds one Parquet folder per
table, and returns a lazy DataFrame with the report's default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adledger.operators import reports, views
from adledger.sources.tables import load_dataset


def top_campaign_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The five campaigns with the most revenue."""
    return reports.top_campaign_revenue(load_dataset(spark, root))


def channel_ctr(spark: SparkSession, root: str) -> DataFrame:
    """Click-through rate per channel, most impressions first."""
    return reports.channel_ctr(load_dataset(spark, root))


def vendor_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per vendor, highest first."""
    return reports.vendor_revenue(load_dataset(spark, root))


def campaign_daily_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed bookings per day for campaign 1."""
    return reports.campaign_daily_bookings(load_dataset(spark, root))


def assets_after_date(spark: SparkSession, root: str) -> DataFrame:
    """Assets created after the start of 2024-01-01, oldest first."""
    return reports.assets_after_date(load_dataset(spark, root))


def campaigns_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns placed with any vendor named exactly 'Grandvista Social Ads'."""
    return reports.campaigns_by_vendor(load_dataset(spark, root))


def channel_stats(spark: SparkSession, root: str) -> DataFrame:
    """Total impressions and clicks of channel 2."""
    return reports.channel_stats(load_dataset(spark, root))


def avg_revenue_for_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Mean revenue per daily result of campaign 5, to the cent."""
    return reports.avg_revenue_for_campaign(load_dataset(spark, root))


def channel_flights(spark: SparkSession, root: str) -> DataFrame:
    """Every flight on channel 3 with its campaign."""
    return reports.channel_flights(load_dataset(spark, root))


def channel_bookings_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed bookings per campaign on channel 1, missing counts as 0."""
    return reports.channel_bookings_by_campaign(load_dataset(spark, root))


def campaign_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns counted as Active or Not Active."""
    return reports.campaign_status_counts(load_dataset(spark, root))


def video_compliance_counts(spark: SparkSession, root: str) -> DataFrame:
    """Playable videos counted per compliance flag."""
    return reports.video_compliance_counts(load_dataset(spark, root))


def top_placement_impressions(spark: SparkSession, root: str) -> DataFrame:
    """The three placements with the most impressions."""
    return reports.top_placement_impressions(load_dataset(spark, root))


def list_active_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """The first ten active campaigns by id."""
    return reports.list_active_campaigns(load_dataset(spark, root))


def latest_video_assets(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest playable videos."""
    return reports.latest_video_assets(load_dataset(spark, root))


def top_usd_budgets(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest positive budgets in US dollars."""
    return reports.top_usd_budgets(load_dataset(spark, root))


def latest_reels_placements(spark: SparkSession, root: str) -> DataFrame:
    """The ten reels placements that start last."""
    return reports.latest_reels_placements(load_dataset(spark, root))


def booking_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Clicks to requests to bookings to revenue per campaign, with step rates."""
    return reports.booking_funnel(load_dataset(spark, root))


def budget_vs_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign's budget beside its revenue, currencies untouched."""
    return reports.budget_vs_revenue(load_dataset(spark, root))


def active_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns whose status is exactly 'active'."""
    return views.active_campaigns(load_dataset(spark, root))


def video_assets(spark: SparkSession, root: str) -> DataFrame:
    """Videos with a positive duration."""
    return views.video_assets(load_dataset(spark, root))


def usd_budgets(spark: SparkSession, root: str) -> DataFrame:
    """Positive budgets in US dollars."""
    return views.usd_budgets(load_dataset(spark, root))


def reels_placements(spark: SparkSession, root: str) -> DataFrame:
    """Placements on the reels channel."""
    return views.reels_placements(load_dataset(spark, root))


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the four views for SQL; rows each shows now."""
    return views.register_views(spark, load_dataset(spark, root))
