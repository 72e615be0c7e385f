"""How delivery runs over time: pacing of flights, channel trends and missing results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions.numeric import percent_ratio
from adledger.operators.deliveries import DAY, typed_lines
from adledger.operators.views import active_campaigns
from adledger.schema import MONEY_SUM, Dataset


def campaign_pacing(ds: Dataset, as_of: dt.date | str = "2026-01-01") -> DataFrame:
    """Per placement of an active campaign: flight elapsed, and its shares of the campaign's days and revenue.

    A revenue share below the days share shows under-delivery. Campaign totals are grouped and
    joined back, so a campaign with very many placements is not gathered in one task.
    """
    day = F.lit(str(as_of)).cast("date")
    revenue = (
        ds["performance_metrics"].where(F.col("stat_date") <= day)
        .groupBy("placement_id").agg(F.sum("revenue").alias("revenue"))
    )

    def days_until(end):
        return F.greatest(F.lit(0), F.datediff(end, "flight_start") + 1)

    rows = (
        ds["placements"]
        .join(active_campaigns(ds).select("campaign_id"), "campaign_id", "left_semi")
        .join(revenue, "placement_id", "left")
        .select(
            "placement_id",
            "campaign_id",
            days_until(F.col("flight_end")).alias("days"),
            days_until(F.least(F.col("flight_end"), day)).alias("elapsed"),
            F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue_to_date"),
        )
    )
    totals = rows.groupBy("campaign_id").agg(
        F.sum("elapsed").alias("all_elapsed"), F.sum("revenue_to_date").alias("all_revenue")
    )
    return rows.join(totals, "campaign_id").select(
        "placement_id",
        "campaign_id",
        percent_ratio(F.col("elapsed"), F.col("days")).alias("elapsed_percent"),
        "revenue_to_date",
        percent_ratio(F.col("elapsed"), F.col("all_elapsed")).alias("days_share_percent"),
        percent_ratio(F.col("revenue_to_date") * 100, F.col("all_revenue") * 100).alias("revenue_share_percent"),
    )


def channel_daily_trend(ds: Dataset, days: int = 7) -> DataFrame:
    """Impressions, clicks and bookings per channel and day, each with its moving sum over calendar days.

    The moving sums run over one row per channel and day, never over raw results.
    """
    daily = (
        ds["performance_metrics"]
        .join(ds["placements"].select("placement_id", "channel_id"), "placement_id")
        .groupBy("channel_id", "stat_date")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.sum("confirmed_bookings").alias("bookings"),
        )
    )
    span = Window.partitionBy("channel_id").orderBy(F.unix_date("stat_date")).rangeBetween(1 - days, 0)
    moving = [F.sum(c).over(span).alias(f"{c}_{days}d") for c in ("impressions", "clicks", "bookings")]
    names = ds["channels"].select("channel_id", "channel_name")
    return daily.select("*", *moving).join(names, "channel_id", "left").select(
        "channel_id", "channel_name", "stat_date", "impressions", "clicks", "bookings",
        *[f"{c}_{days}d" for c in ("impressions", "clicks", "bookings")],
    )


def missing_result_days(ds: Dataset, as_of: dt.date | str = "2026-06-30") -> DataFrame:
    """Each unbroken run of flight days up to ``as_of`` for which a placement has no result.

    A gap lies between two neighbouring reported days, or between one and the flight's edge, so
    days are never listed one by one.
    """
    flights = ds["placements"].select(
        "placement_id",
        "vendor_id",
        F.col("flight_start").alias("first"),
        F.least("flight_end", F.lit(str(as_of)).cast("date")).alias("last"),
    ).where("first <= last")
    reported = (
        ds["performance_metrics"].select("placement_id", F.col("stat_date").alias("day"))
        .join(flights, "placement_id")
        .where("day between first and last")
        .select("placement_id", "vendor_id", "day")
    )
    edges = flights.select(
        "placement_id", "vendor_id", F.explode(F.array(F.date_sub("first", 1), F.date_add("last", 1))).alias("day")
    )
    before = F.lag("day").over(Window.partitionBy("placement_id").orderBy("day"))
    return (
        reported.unionByName(edges)
        .withColumn("before", before)
        .where(F.datediff("day", "before") > 1)
        .select(
            "placement_id",
            F.date_add("before", 1).alias("gap_start"),
            F.date_sub("day", 1).alias("gap_end"),
            (F.datediff("day", "before") - 1).cast("bigint").alias("missing_days"),
            "vendor_id",
        )
    )


def vendor_delivery_lateness(ds: Dataset, days: int = 7) -> DataFrame:
    """Per sending vendor: valid lines, those over ``days`` late, and those that correct an applied day.

    A line is a correction when its placement-day is stored already, or when an earlier file had it.
    """
    sent = (
        typed_lines(ds["metric_deliveries"]).where("local_reason is null")
        .join(ds["placements"].select("placement_id"), "placement_id", "left_semi")
        .groupBy("batch_id", "line_no")
        .agg(*[F.first(c).alias(c) for c in ("vendor_id", "received_at", *DAY)])
        .withColumn("file", F.struct("received_at", "batch_id"))
    )
    first_files = sent.groupBy(*DAY).agg(F.min("file").alias("first_file"))
    stored = ds["performance_metrics"].select(*DAY).distinct().withColumn("stored", F.lit(True))
    applied = first_files.join(stored, DAY, "left")
    again = F.col("stored").isNotNull() | (
        (F.col("file") > F.col("first_file")) & (F.col("batch_id") != F.col("first_file.batch_id"))
    )
    late = F.datediff("received_at", "stat_date") > days
    per_vendor = sent.join(applied, DAY).groupBy("vendor_id").agg(
        F.count("*").alias("lines"), F.count_if(late).alias("late_lines"), F.count_if(again).alias("corrections")
    )
    names = ds["media_vendors"].select("vendor_id", F.col("name").alias("vendor_name"))
    return per_vendor.join(names, "vendor_id", "left").select(
        "vendor_id", "vendor_name", "lines", "late_lines", "corrections"
    )
