"""The four filtered views over the stored tables.

A view is a base table plus a predicate. Reading a view filters the table;
writing through it (see ``changes``) uses the same predicate as its check
option, where a row the view would not show is refused, NULL included.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.schema import Dataset

REELS_CHANNEL_ID = 3


@dataclass(frozen=True)
class View:
    name: str
    table: str
    predicate: Callable[[], Column]

    def rows(self, ds: Dataset) -> DataFrame:
        return ds[self.table].filter(self.predicate())

    def shows(self) -> Column:
        """True only where the view shows the row; NULL counts as not shown."""
        return F.coalesce(self.predicate(), F.lit(False))


ACTIVE_CAMPAIGNS = View("active_campaigns", "campaigns", lambda: F.col("status") == "active")
VIDEO_ASSETS = View(
    "video_assets",
    "creative_assets",
    lambda: (F.col("asset_type") == "video")
    & F.col("duration_sec").isNotNull()
    & (F.col("duration_sec") > 0),
)
USD_BUDGETS = View(
    "usd_budgets",
    "budget_allocations",
    lambda: (F.col("currency") == "USD") & (F.col("amount_allocated") > 0),
)
REELS_PLACEMENTS = View(
    "reels_placements", "placements", lambda: F.col("channel_id") == REELS_CHANNEL_ID
)

VIEWS: dict[str, View] = {
    v.name: v for v in (ACTIVE_CAMPAIGNS, VIDEO_ASSETS, USD_BUDGETS, REELS_PLACEMENTS)
}


def active_campaigns(ds: Dataset) -> DataFrame:
    return ACTIVE_CAMPAIGNS.rows(ds)


def video_assets(ds: Dataset) -> DataFrame:
    return VIDEO_ASSETS.rows(ds)


def usd_budgets(ds: Dataset) -> DataFrame:
    return USD_BUDGETS.rows(ds)


def reels_placements(ds: Dataset) -> DataFrame:
    return REELS_PLACEMENTS.rows(ds)


def register_views(spark: SparkSession, ds: Dataset) -> DataFrame:
    """Drop and re-create the four views as session views; safe to repeat.

    Returns one row per view with the number of rows it shows now.
    """
    counts = []
    for view in VIEWS.values():
        spark.catalog.dropTempView(view.name)
        rows = view.rows(ds)
        rows.createOrReplaceTempView(view.name)
        counts.append(
            spark.table(view.name).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(view.name).alias("view_name"), "row_count")
        )
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


ACTIVE_CAMPAIGNS_SQL = "SELECT * FROM campaigns WHERE status = 'active'"
VIDEO_ASSETS_SQL = (
    "SELECT * FROM creative_assets "
    "WHERE asset_type = 'video' AND duration_sec IS NOT NULL AND duration_sec > 0"
)
USD_BUDGETS_SQL = "SELECT * FROM budget_allocations WHERE currency = 'USD' AND amount_allocated > 0"
REELS_PLACEMENTS_SQL = "SELECT * FROM placements WHERE channel_id = 3"
REGISTER_VIEWS_SQL = f"""
SELECT 'active_campaigns' AS view_name, count(*)::BIGINT AS row_count FROM ({ACTIVE_CAMPAIGNS_SQL})
UNION ALL SELECT 'video_assets', count(*)::BIGINT FROM ({VIDEO_ASSETS_SQL})
UNION ALL SELECT 'usd_budgets', count(*)::BIGINT FROM ({USD_BUDGETS_SQL})
UNION ALL SELECT 'reels_placements', count(*)::BIGINT FROM ({REELS_PLACEMENTS_SQL})
"""
