"""How well assets, regions and seasons perform, and which daily results look wrong.

Results are summed per placement before they meet any other table, so the wide fact table is
shuffled once, on placement_id, and only after a partial sum.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions.numeric import dec, percent_ratio
from adledger.schema import MONEY_SUM, Dataset


def asset_click_index(ds: Dataset) -> DataFrame:
    """Each asset's clicks beside those its impressions would bring at its channels' usual click rates.

    An index above 1 is better than usual; it is NULL where no clicks were to be expected. Only
    results that know both impressions and clicks count.
    """
    shown = (
        ds["performance_metrics"].where("impressions is not null and clicks is not null")
        .groupBy("placement_id").agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
        .join(ds["placements"].select("placement_id", "asset_id", "channel_id"), "placement_id")
        .groupBy("asset_id", "channel_id")
        .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    )
    usual = shown.groupBy("channel_id").agg(
        F.sum("impressions").alias("all_impressions"), F.sum("clicks").alias("all_clicks")
    )
    rate = F.when(F.col("all_impressions") > 0, F.col("all_clicks") / F.col("all_impressions")).otherwise(0.0)
    per_asset = shown.join(usual, "channel_id").groupBy("asset_id").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum(F.col("impressions") * rate).alias("expected_clicks"),
    )
    index = F.when(F.col("expected_clicks") > 0, F.col("clicks") / F.col("expected_clicks"))
    return per_asset.join(ds["creative_assets"].select("asset_id", "asset_type"), "asset_id", "left").select(
        "asset_id", "asset_type", "impressions", "clicks", "expected_clicks", index.alias("click_index")
    )


def find_unusual_results(
    ds: Dataset, factor: Decimal | int | str = 10, days: int = 28, least: int = 7, block: int = 364
) -> DataFrame:
    """Daily results over ``factor`` times above or below the placement's median of the ``days`` before.

    Days without a result add nothing, and a result with fewer than ``least`` earlier ones is not
    judged. A placement's history is worked on in blocks of ``block`` days, each together with
    the ``days`` before it, so a long history is spread over tasks.
    """
    day = F.unix_date("stat_date")
    own = F.floor(day / block)
    known = ds["performance_metrics"].where("impressions >= 0").select(
        "metric_id", "placement_id", "stat_date", "impressions", day.alias("day"), own.alias("own"),
        # The last days of a block are also the history of the next one.
        F.explode(F.array_distinct(F.array(own, F.floor((day + days) / block)))).alias("block"),
    )
    earlier = Window.partitionBy("placement_id", "block").orderBy("day").rangeBetween(-days, -1)
    judged = known.select(
        "*",
        F.count("*").over(earlier).alias("n"),
        F.percentile("impressions", 0.5).over(earlier).cast("decimal(12,1)").alias("baseline"),
    ).where((F.col("own") == F.col("block")) & (F.col("n") >= least))
    high = F.col("impressions") > dec(factor) * F.col("baseline")
    low = dec(factor) * F.col("impressions") < F.col("baseline")
    return (
        judged.withColumn("direction", F.when(high, "high").when(low, "low")).where("direction is not null")
        .join(ds["placements"].select("placement_id", "vendor_id"), "placement_id", "left")
        .select("metric_id", "placement_id", "stat_date", "vendor_id", "impressions", "baseline", "direction")
    )


def region_season_report(ds: Dataset) -> DataFrame:
    """Bookings and revenue per month by target region and season, with subtotals and the yearly change.

    ``level`` tells which of the two columns a row is split by; the other is NULL there. A campaign
    has one region and one season, so after a sum per campaign and month, counting campaigns needs
    no distinct count.
    """
    month = F.trunc("stat_date", "month").cast("date")
    sums = [F.sum("confirmed_bookings").alias("confirmed_bookings"), F.sum("revenue").alias("revenue")]
    per_campaign = (
        ds["performance_metrics"].groupBy("placement_id", month.alias("month"))
        .agg(F.max(F.coalesce(F.col("confirmed_bookings") > 0, F.lit(False))).alias("booked"), *sums)
        .join(ds["placements"].select("placement_id", "campaign_id"), "placement_id")
        .groupBy("campaign_id", "month").agg(F.max("booked").alias("booked"), *sums)
        .join(ds["campaigns"].select("campaign_id", "target_region", "season"), "campaign_id")
    )
    region, season = F.col("target_region"), F.col("season")
    level = (
        F.when((F.grouping(region) == 0) & (F.grouping(season) == 0), "region_season")
        .when(F.grouping(region) == 0, "region").when(F.grouping(season) == 0, "season").otherwise("all")
    )
    splits = [[F.col("month"), region, season], [F.col("month"), region], [F.col("month"), season], [F.col("month")]]
    totals = per_campaign.groupingSets(splits, "month", region, season).agg(
        level.alias("level"),
        F.count_if("booked").alias("booked_campaigns"),
        F.coalesce(F.sum("confirmed_bookings"), F.lit(0)).cast("bigint").alias("confirmed_bookings"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )
    # One row per month and group, so the row a year earlier is the one whose month number is 12 less.
    year_before = Window.partitionBy("level", "target_region", "season").orderBy(
        F.year("month") * 12 + F.month("month")
    ).rangeBetween(-12, -12)
    earlier = F.col("earlier") * 100
    change = F.when(F.col("earlier") > 0, percent_ratio(F.col("revenue") * 100 - earlier, earlier))
    return totals.withColumn("earlier", F.sum("revenue").over(year_before)).select(
        "month", "level", "target_region", "season", "booked_campaigns", "confirmed_bookings", "revenue",
        change.alias("revenue_change_percent"),
    )
