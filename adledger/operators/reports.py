"""Reports over campaigns, placements and their daily results.

"Facts" are ``performance_metrics`` rows joined (inner) to ``placements`` on
``placement_id``. Every fact-driven report first sums the facts per placement,
which Spark does map-side before the shuffle, and only then joins the far
smaller per-placement rows to the bridge table. The join then reuses the
aggregation's partitioning on ``placement_id``, and the second grouping (by
campaign, channel or vendor) shuffles one row per placement instead of one
per fact. Hot keys (one campaign or vendor holding a third of the rows) are
combined map-side by the partial aggregates, so no task sees the whole group.

Sums skip NULL and are NULL when every input is NULL. Sorting states its NULL
order, and every top-k breaks ties on the key, so results are repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.functions.numeric import mean_to_cents, percent_ratio
from adledger.operators.views import active_campaigns, reels_placements, usd_budgets, video_assets
from adledger.schema import MONEY_SUM, Dataset


def _per_placement(ds: Dataset, *sums: str, placements: DataFrame | None = None) -> DataFrame:
    """Facts summed per placement, joined to the placement's dimension keys."""
    pm = ds["performance_metrics"]
    agg = pm.groupBy("placement_id").agg(*[F.sum(c).alias(c) for c in sums])
    bridge = placements if placements is not None else ds["placements"]
    return agg.join(
        bridge.select("placement_id", "campaign_id", "channel_id", "vendor_id"), "placement_id"
    )


def _sum_by(df: DataFrame, key: str, *cols: str) -> DataFrame:
    return df.groupBy(key).agg(*[F.sum(c).alias(c) for c in cols])


def top_campaign_revenue(ds: Dataset, n: int = 5) -> DataFrame:
    """The ``n`` campaigns with the most revenue; all-NULL totals rank first."""
    per_campaign = _sum_by(_per_placement(ds, "revenue"), "campaign_id", "revenue")
    return (
        per_campaign.join(ds["campaigns"].select("campaign_id", "name"), "campaign_id")
        .select("campaign_id", "name", F.col("revenue").cast(MONEY_SUM).alias("total_revenue"))
        .orderBy(F.desc_nulls_first("total_revenue"), F.asc("campaign_id"))
        .limit(n)
    )


def channel_ctr(ds: Dataset) -> DataFrame:
    """Click-through rate per channel from summed clicks over summed impressions."""
    per_channel = _sum_by(
        _per_placement(ds, "impressions", "clicks"), "channel_id", "impressions", "clicks"
    )
    return (
        per_channel.join(ds["channels"].select("channel_id", "channel_name"), "channel_id")
        .select(
            "channel_id",
            "channel_name",
            F.col("impressions").cast("bigint").alias("impressions"),
            F.col("clicks").cast("bigint").alias("clicks"),
            percent_ratio(F.col("clicks"), F.col("impressions")).alias("ctr_percent"),
        )
        .orderBy(F.desc_nulls_first("impressions"), F.asc("channel_id"))
    )


def vendor_revenue(ds: Dataset) -> DataFrame:
    """Revenue per vendor, highest first; vendors sharing a name stay apart."""
    per_vendor = _sum_by(_per_placement(ds, "revenue"), "vendor_id", "revenue")
    return (
        per_vendor.join(
            ds["media_vendors"].select("vendor_id", F.col("name").alias("vendor_name")), "vendor_id"
        )
        .select("vendor_id", "vendor_name", F.col("revenue").cast(MONEY_SUM).alias("revenue"))
        .orderBy(F.desc_nulls_first("revenue"), F.asc("vendor_id"))
    )


def campaign_daily_bookings(ds: Dataset, campaign_id: int = 1) -> DataFrame:
    """Confirmed bookings per day for one campaign; days without facts are absent."""
    placements = ds["placements"].filter(F.col("campaign_id") == F.lit(campaign_id))
    facts = ds["performance_metrics"].join(placements.select("placement_id"), "placement_id")
    return (
        facts.groupBy("stat_date")
        .agg(F.sum("confirmed_bookings").cast("bigint").alias("total_bookings"))
        .orderBy("stat_date")
    )


def assets_after_date(ds: Dataset, after: dt.date | str = "2024-01-01") -> DataFrame:
    """Assets created strictly after midnight at the start of ``after``."""
    start = F.lit(str(after)).cast("date").cast("timestamp_ntz")
    return (
        ds["creative_assets"]
        .filter(F.col("created_at") > start)
        .select("asset_id", "asset_type", "created_at")
        .orderBy("created_at", "asset_id")
    )


def campaigns_by_vendor(ds: Dataset, vendor_name: str = "Grandvista Social Ads") -> DataFrame:
    """Distinct campaigns with a placement through any vendor of exactly that name."""
    vendors = ds["media_vendors"].filter(F.col("name") == F.lit(vendor_name)).select("vendor_id")
    campaign_ids = (
        ds["placements"].join(vendors, "vendor_id", "left_semi").select("campaign_id").distinct()
    )
    return ds["campaigns"].join(campaign_ids, "campaign_id", "left_semi").select(
        "campaign_id", "name", F.lit(vendor_name).alias("vendor_name")
    )


def channel_stats(ds: Dataset, channel_id: int = 2) -> DataFrame:
    """Total impressions and clicks of one channel; no row when it has no facts."""
    placements = ds["placements"].filter(F.col("channel_id") == F.lit(channel_id))
    per_placement = _per_placement(ds, "impressions", "clicks", placements=placements)
    totals = per_placement.groupBy("channel_id").agg(
        F.sum("impressions").cast("bigint").alias("total_impressions"),
        F.sum("clicks").cast("bigint").alias("total_clicks"),
    )
    return totals.join(ds["channels"].select("channel_id", "channel_name"), "channel_id").select(
        "channel_id", "channel_name", "total_impressions", "total_clicks"
    )


def avg_revenue_for_campaign(ds: Dataset, campaign_id: int = 5) -> DataFrame:
    """Mean revenue per fact row of one campaign, rounded once to the cent."""
    placements = ds["placements"].filter(F.col("campaign_id") == F.lit(campaign_id))
    facts = ds["performance_metrics"].join(
        placements.select("placement_id", "campaign_id"), "placement_id"
    )
    stats = facts.groupBy("campaign_id").agg(
        F.sum("revenue").alias("total"), F.count("revenue").alias("n")
    )
    return stats.join(ds["campaigns"].select("campaign_id", "name"), "campaign_id").select(
        "campaign_id", "name", mean_to_cents(F.col("total"), F.col("n")).alias("avg_revenue")
    )


def channel_flights(ds: Dataset, channel_id: int = 3) -> DataFrame:
    """Every placement's flight on one channel with its campaign."""
    placements = ds["placements"].filter(F.col("channel_id") == F.lit(channel_id))
    return (
        placements.join(ds["campaigns"].select("campaign_id", "name"), "campaign_id")
        .orderBy("campaign_id", "flight_start", "placement_id")
        .select(
            "campaign_id",
            F.col("name").alias("campaign_name"),
            "flight_start",
            "flight_end",
        )
    )


def channel_bookings_by_campaign(ds: Dataset, channel_id: int = 1) -> DataFrame:
    """Confirmed bookings per campaign on one channel; missing counts count as 0."""
    placements = ds["placements"].filter(F.col("channel_id") == F.lit(channel_id))
    per_placement = _per_placement(ds, "confirmed_bookings", placements=placements)
    per_campaign = per_placement.groupBy("campaign_id").agg(
        F.sum(F.coalesce(F.col("confirmed_bookings"), F.lit(0))).cast("bigint").alias(
            "total_bookings"
        )
    )
    return (
        per_campaign.join(ds["campaigns"].select("campaign_id", "name"), "campaign_id")
        .select("campaign_id", F.col("name").alias("campaign_name"), "total_bookings")
        .orderBy(F.desc("total_bookings"), F.asc("campaign_id"))
    )


def campaign_status_counts(ds: Dataset) -> DataFrame:
    """Campaigns counted as Active or Not Active (NULL status is Not Active)."""
    label = F.when(F.col("status") == "active", F.lit("Active")).otherwise(F.lit("Not Active"))
    return (
        ds["campaigns"].groupBy(label.alias("campaign_status"))
        .agg(F.count(F.lit(1)).alias("num_campaigns"))
    )


def video_compliance_counts(ds: Dataset) -> DataFrame:
    """Playable videos counted per compliance flag; NULL is its own group."""
    return video_assets(ds).groupBy("compliance_ok").agg(F.count(F.lit(1)).alias("num_assets"))


def top_placement_impressions(ds: Dataset, n: int = 3) -> DataFrame:
    """The ``n`` placements with the most impressions; all-NULL sums rank first."""
    return (
        ds["performance_metrics"].groupBy("placement_id")
        .agg(F.sum("impressions").cast("bigint").alias("imps"))
        .orderBy(F.desc_nulls_first("imps"), F.asc("placement_id"))
        .limit(n)
    )


def list_active_campaigns(ds: Dataset, n: int = 10) -> DataFrame:
    return (
        active_campaigns(ds).orderBy("campaign_id").limit(n)
        .select("campaign_id", "name", "start_date", "end_date")
    )


def latest_video_assets(ds: Dataset, n: int = 10) -> DataFrame:
    return (
        video_assets(ds).orderBy(F.desc_nulls_first("created_at"), F.asc("asset_id")).limit(n)
        .select("asset_id", "title", "duration_sec", "created_at")
    )


def top_usd_budgets(ds: Dataset, n: int = 10) -> DataFrame:
    return (
        usd_budgets(ds).orderBy(F.desc("amount_allocated"), F.asc("campaign_id")).limit(n)
        .select("campaign_id", "amount_allocated")
    )


def latest_reels_placements(ds: Dataset, n: int = 10) -> DataFrame:
    return (
        reels_placements(ds).orderBy(F.desc("flight_start"), F.asc("placement_id")).limit(n)
        .select("placement_id", "campaign_id", "flight_start", "flight_end")
    )


def _rate(numerator: str, denominator: str) -> Column:
    return percent_ratio(F.col(numerator), F.col(denominator))


def booking_funnel(ds: Dataset) -> DataFrame:
    """Per campaign: clicks, booking requests, confirmed bookings, revenue and step rates."""
    cols = ("clicks", "booking_requests", "confirmed_bookings", "revenue")
    per_campaign = _sum_by(_per_placement(ds, *cols), "campaign_id", *cols)
    return per_campaign.join(ds["campaigns"].select("campaign_id", "name"), "campaign_id").select(
        "campaign_id",
        "name",
        F.col("clicks").cast("bigint").alias("clicks"),
        F.col("booking_requests").cast("bigint").alias("booking_requests"),
        F.col("confirmed_bookings").cast("bigint").alias("confirmed_bookings"),
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        _rate("booking_requests", "clicks").alias("request_rate_percent"),
        _rate("confirmed_bookings", "booking_requests").alias("confirm_rate_percent"),
    )


def budget_vs_revenue(ds: Dataset) -> DataFrame:
    """Each campaign's planned budget beside its actual revenue, currencies untouched."""
    revenue = _sum_by(_per_placement(ds, "revenue"), "campaign_id", "revenue")
    budgets = ds["budget_allocations"].select("campaign_id", "amount_allocated", "currency")
    return (
        ds["campaigns"].select("campaign_id")
        .join(budgets, "campaign_id", "left")
        .join(revenue, "campaign_id", "left")
        .select(
            "campaign_id",
            "amount_allocated",
            "currency",
            F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        )
    )


# Reference SQL (DuckDB dialect) stating what each report returns, used to test
# the DataFrame forms. Ratios are exact: round half away from zero on integers.
def _sql_percent(num: str, den: str) -> str:
    return (
        f"CASE WHEN ({den}) <> 0 THEN CAST(CAST(sign({num}) * sign({den}) * "
        f"((2 * abs(10000 * CAST({num} AS HUGEINT)) + abs({den})) // (2 * abs({den}))) "
        f"AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END"
    )


FACTS_SQL = (
    "performance_metrics pm JOIN placements p ON pm.placement_id = p.placement_id"
)


CHANNEL_CTR_SQL = f"""
WITH per_placement AS (
  SELECT placement_id, sum(impressions) AS shown, sum(clicks) AS clicked FROM performance_metrics GROUP BY ALL
), per_channel AS (
  SELECT channel_id, sum(shown)::BIGINT AS impressions, sum(clicked)::BIGINT AS clicks
  FROM placements JOIN per_placement USING (placement_id) GROUP BY ALL
)
SELECT channel_id, channel_name, impressions, clicks, {_sql_percent('clicks', 'impressions')} AS ctr_percent
FROM channels JOIN per_channel USING (channel_id)
ORDER BY impressions DESC NULLS FIRST, channel_id
"""


ASSETS_AFTER_DATE_SQL = """
SELECT asset_id, asset_type, created_at FROM creative_assets
WHERE created_at > CAST(DATE '2024-01-01' AS TIMESTAMP)
ORDER BY created_at, asset_id
"""

CAMPAIGNS_BY_VENDOR_SQL = """
SELECT DISTINCT c.campaign_id, c.name, 'Grandvista Social Ads' AS vendor_name
FROM campaigns c JOIN placements p ON p.campaign_id = c.campaign_id
JOIN media_vendors v ON v.vendor_id = p.vendor_id
WHERE v.name = 'Grandvista Social Ads'
"""


AVG_REVENUE_FOR_CAMPAIGN_SQL = f"""
SELECT campaign_id, name,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(38,2))
            * 0.01 AS DECIMAL(22,2)) END AS avg_revenue
FROM (
  SELECT c.campaign_id, c.name, CAST(sum(pm.revenue) * 100 AS HUGEINT) AS s,
         count(pm.revenue) AS n
  FROM {FACTS_SQL} JOIN campaigns c ON c.campaign_id = p.campaign_id
  WHERE p.campaign_id = 5
  GROUP BY c.campaign_id, c.name
) t
"""


CAMPAIGN_STATUS_COUNTS_SQL = """
SELECT CASE WHEN status = 'active' THEN 'Active' ELSE 'Not Active' END AS campaign_status,
       count(*)::BIGINT AS num_campaigns
FROM campaigns GROUP BY 1
"""

VIDEO_COMPLIANCE_COUNTS_SQL = """
SELECT compliance_ok, count(*)::BIGINT AS num_assets FROM creative_assets
WHERE asset_type = 'video' AND duration_sec IS NOT NULL AND duration_sec > 0
GROUP BY compliance_ok
"""

TOP_PLACEMENT_IMPRESSIONS_SQL = """
SELECT placement_id, CAST(sum(impressions) AS BIGINT) AS imps FROM performance_metrics
GROUP BY placement_id ORDER BY imps DESC NULLS FIRST, placement_id LIMIT 3
"""

LIST_ACTIVE_CAMPAIGNS_SQL = """
SELECT campaign_id, name, start_date, end_date FROM campaigns WHERE status = 'active'
ORDER BY campaign_id LIMIT 10
"""

LATEST_VIDEO_ASSETS_SQL = """
SELECT asset_id, title, duration_sec, created_at FROM creative_assets
WHERE asset_type = 'video' AND duration_sec IS NOT NULL AND duration_sec > 0
ORDER BY created_at DESC NULLS FIRST, asset_id LIMIT 10
"""

TOP_USD_BUDGETS_SQL = """
SELECT campaign_id, amount_allocated FROM budget_allocations
WHERE currency = 'USD' AND amount_allocated > 0
ORDER BY amount_allocated DESC, campaign_id LIMIT 10
"""

LATEST_REELS_PLACEMENTS_SQL = """
SELECT placement_id, campaign_id, flight_start, flight_end FROM placements
WHERE channel_id = 3 ORDER BY flight_start DESC, placement_id LIMIT 10
"""

BOOKING_FUNNEL_SQL = f"""
SELECT campaign_id, name, clicks, booking_requests, confirmed_bookings, revenue,
       {_sql_percent('booking_requests', 'clicks')} AS request_rate_percent,
       {_sql_percent('confirmed_bookings', 'booking_requests')} AS confirm_rate_percent
FROM (
  SELECT c.campaign_id, c.name,
         CAST(sum(pm.clicks) AS BIGINT) AS clicks,
         CAST(sum(pm.booking_requests) AS BIGINT) AS booking_requests,
         CAST(sum(pm.confirmed_bookings) AS BIGINT) AS confirmed_bookings,
         CAST(sum(pm.revenue) AS DECIMAL(22,2)) AS revenue
  FROM {FACTS_SQL} JOIN campaigns c ON c.campaign_id = p.campaign_id
  GROUP BY c.campaign_id, c.name
) t
"""

BUDGET_VS_REVENUE_SQL = f"""
SELECT c.campaign_id, b.amount_allocated, b.currency, r.revenue
FROM campaigns c
LEFT JOIN budget_allocations b ON b.campaign_id = c.campaign_id
LEFT JOIN (
  SELECT p.campaign_id, CAST(sum(pm.revenue) AS DECIMAL(22,2)) AS revenue
  FROM {FACTS_SQL} GROUP BY p.campaign_id
) r ON r.campaign_id = c.campaign_id
"""
