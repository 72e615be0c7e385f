"""Reports callable from SQL: table functions and named queries with bound arguments.

``register(spark, ds)`` exposes the stored tables as session views and
creates four SQL table functions over them:

* ``f_campaign_revenue()`` — revenue per campaign;
* ``f_top_campaign_revenue(limit_n)`` — the top campaigns by revenue;
* ``f_vendor_revenue()`` — revenue per vendor;
* ``f_campaign_daily_bookings(campaign)`` — one campaign's bookings per day.

Spark refuses a function's argument in LIMIT, so ``f_top_campaign_revenue`` filters on
``row_number() <= limit_n``, which from a limit of 1,000 on sorts all campaigns in one task.
The named query orders and limits ``f_campaign_revenue()`` instead, a distributed top-k at
any limit.

``run_named_query`` runs one of the named report texts with typed arguments
bound as parameter markers, never pasted into the SQL text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adledger.operators import reports
from adledger.schema import STORED_TABLES, Dataset

PER_PLACEMENT = """
  SELECT placement_id, sum(revenue) AS revenue FROM performance_metrics GROUP BY placement_id
"""

CAMPAIGN_REVENUE_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION f_campaign_revenue()
RETURNS TABLE (campaign_id BIGINT, name STRING, total_revenue DECIMAL(22,2))
RETURN
SELECT c.campaign_id, c.name, CAST(r.total AS DECIMAL(22,2)) AS total_revenue
FROM (
  SELECT p.campaign_id, sum(f.revenue) AS total
  FROM ({PER_PLACEMENT}) f JOIN placements p ON f.placement_id = p.placement_id
  GROUP BY p.campaign_id
) r JOIN campaigns c ON c.campaign_id = r.campaign_id
"""

TOP_CAMPAIGN_REVENUE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION f_top_campaign_revenue(limit_n INT DEFAULT 5)
RETURNS TABLE (campaign_id BIGINT, name STRING, total_revenue DECIMAL(22,2))
RETURN
SELECT campaign_id, name, total_revenue FROM (
  SELECT *, row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, campaign_id) AS rn
  FROM f_campaign_revenue()
) WHERE rn <= limit_n
"""

VENDOR_REVENUE_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION f_vendor_revenue()
RETURNS TABLE (vendor_id BIGINT, vendor_name STRING, revenue DECIMAL(22,2))
RETURN
SELECT v.vendor_id, v.name AS vendor_name, CAST(r.total AS DECIMAL(22,2)) AS revenue
FROM (
  SELECT p.vendor_id, sum(f.revenue) AS total
  FROM ({PER_PLACEMENT}) f JOIN placements p ON f.placement_id = p.placement_id
  GROUP BY p.vendor_id
) r JOIN media_vendors v ON v.vendor_id = r.vendor_id
"""

CAMPAIGN_DAILY_BOOKINGS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION f_campaign_daily_bookings(campaign BIGINT DEFAULT 1)
RETURNS TABLE (stat_date DATE, total_bookings BIGINT)
RETURN
SELECT f.stat_date, CAST(sum(f.confirmed_bookings) AS BIGINT) AS total_bookings
FROM performance_metrics f
JOIN (SELECT placement_id FROM placements WHERE campaign_id = campaign) p
  ON f.placement_id = p.placement_id
GROUP BY f.stat_date
"""

FUNCTIONS = (
    CAMPAIGN_REVENUE_FUNCTION,
    TOP_CAMPAIGN_REVENUE_FUNCTION,
    VENDOR_REVENUE_FUNCTION,
    CAMPAIGN_DAILY_BOOKINGS_FUNCTION,
)


def register(spark: SparkSession, ds: Dataset) -> None:
    """Expose the stored tables as session views and (re)create the table functions."""
    for name in STORED_TABLES:
        ds[name].createOrReplaceTempView(name)
    for statement in FUNCTIONS:
        spark.sql(statement)


# Report texts with named parameter markers, run by ``run_named_query``.
NAMED_QUERIES: dict[str, str] = {
    "top_campaign_revenue": """
        SELECT * FROM f_campaign_revenue()
        ORDER BY total_revenue DESC NULLS FIRST, campaign_id LIMIT greatest(:n, 0)""",
    "vendor_revenue": """
        SELECT * FROM f_vendor_revenue() ORDER BY revenue DESC NULLS FIRST, vendor_id""",
    "campaign_daily_bookings": """
        SELECT * FROM f_campaign_daily_bookings(:campaign_id) ORDER BY stat_date""",
    "assets_after_date": """
        SELECT asset_id, asset_type, created_at FROM creative_assets
        WHERE created_at > CAST(CAST(:after AS DATE) AS TIMESTAMP_NTZ)
        ORDER BY created_at, asset_id""",
    "campaigns_by_vendor": """
        SELECT c.campaign_id, c.name, :vendor_name AS vendor_name FROM campaigns c
        WHERE c.campaign_id IN (
          SELECT p.campaign_id FROM placements p
          JOIN media_vendors v ON v.vendor_id = p.vendor_id WHERE v.name = :vendor_name)""",
    "channel_stats": """
        WITH per_placement AS (
          SELECT placement_id, sum(impressions) AS shown, sum(clicks) AS clicked
          FROM performance_metrics GROUP BY placement_id)
        SELECT channel_id, any_value(channel_name) AS channel_name,
               CAST(sum(shown) AS BIGINT) AS total_impressions, CAST(sum(clicked) AS BIGINT) AS total_clicks
        FROM per_placement JOIN placements USING (placement_id) JOIN channels USING (channel_id)
        WHERE channel_id = :channel_id GROUP BY channel_id""",
}

#: Reports that have a name but no SQL text; their parameters are those of the functions.
NAMED_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "channel_ctr": reports.channel_ctr,
    "avg_revenue_for_campaign": reports.avg_revenue_for_campaign,
    "channel_flights": reports.channel_flights,
    "channel_bookings_by_campaign": reports.channel_bookings_by_campaign,
    "campaign_status_counts": reports.campaign_status_counts,
    "video_compliance_counts": reports.video_compliance_counts,
    "top_placement_impressions": reports.top_placement_impressions,
    "list_active_campaigns": reports.list_active_campaigns,
    "latest_video_assets": reports.latest_video_assets,
    "top_usd_budgets": reports.top_usd_budgets,
    "latest_reels_placements": reports.latest_reels_placements,
    "booking_funnel": reports.booking_funnel,
    "budget_vs_revenue": reports.budget_vs_revenue,
}


def run_named_query(spark: SparkSession, ds: Dataset, name: str, **args) -> DataFrame:
    """Run the named report with ``args`` bound as typed parameters, never pasted into its text.

    An unknown name or argument raises an error that says so.
    """
    if name in NAMED_REPORTS:
        return NAMED_REPORTS[name](ds, **args)
    register(spark, ds)
    return spark.sql(NAMED_QUERIES[name], args=args)


def sql_top_campaign_revenue(spark: SparkSession, ds: Dataset, limit_n: int = 5) -> DataFrame:
    register(spark, ds)
    return spark.sql(NAMED_QUERIES["top_campaign_revenue"], args={"n": limit_n})


def sql_vendor_revenue(spark: SparkSession, ds: Dataset) -> DataFrame:
    register(spark, ds)
    return spark.sql(NAMED_QUERIES["vendor_revenue"])


def sql_campaign_daily_bookings(spark: SparkSession, ds: Dataset, campaign_id: int = 1) -> DataFrame:
    register(spark, ds)
    return spark.sql(NAMED_QUERIES["campaign_daily_bookings"], args={"campaign_id": campaign_id})
