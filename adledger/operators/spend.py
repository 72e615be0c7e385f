"""What campaigns and partners cost, beside budgets, bookings and revenue.

Spend rows may be delivered twice, so equal rows count once. Spend and results are each
summed per placement before they meet, so no amount is added more than once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions.numeric import percent_ratio, rounded_quotient
from adledger.schema import MONEY_SUM, Dataset


def _or_zero(amount: Column, dtype) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(dtype)


def _spend_per_placement(ds: Dataset) -> DataFrame:
    rows = ds["placement_spend"].select("placement_id", "stat_date", "spend").distinct()
    return rows.groupBy("placement_id").agg(F.sum("spend").alias("spend"))


def rates_on(days: DataFrame, rates: DataFrame) -> DataFrame:
    """For each distinct (currency, day), the latest rate of that day or before; NULL without one.

    Each currency is one window over its rates and the days asked for, so a window holds at most two
    rows per calendar day, however many campaigns share the currency.
    """
    known = rates.groupBy(F.upper("currency").alias("currency"), F.col("rate_date").alias("day")).agg(
        F.max("rate_to_usd").alias("rate")
    )
    asked = days.distinct().select("currency", "day", F.lit(None).cast("decimal(12,6)").alias("rate"))
    both = asked.withColumn("asked", F.lit(True)).unionByName(known.withColumn("asked", F.lit(False)))
    until_day = Window.partitionBy("currency").orderBy("day").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest = F.last("rate", ignorenulls=True).over(until_day)
    return both.withColumn("rate", latest).where("asked").select("currency", "day", "rate")


def budgets_in_usd(ds: Dataset) -> DataFrame:
    """(campaign_id, budget_usd), converted at the latest rate on or before the campaign's start."""
    budgets = (
        ds["budget_allocations"]
        .select("campaign_id", "amount_allocated", F.upper("currency").alias("currency"))
        .join(ds["campaigns"].select("campaign_id", F.col("start_date").alias("day")), "campaign_id")
    )
    rates = rates_on(budgets.select("currency", "day"), ds["exchange_rates"])
    return budgets.join(rates, ["currency", "day"]).select(
        "campaign_id", F.round(F.col("amount_allocated") * F.col("rate"), 2).cast(MONEY_SUM).alias("budget_usd")
    )


def budget_vs_spend(ds: Dataset) -> DataFrame:
    """Each campaign's budget and spend in US dollars, the share used and whether it is overrun."""
    spend = (
        _spend_per_placement(ds)
        .join(ds["placements"].select("placement_id", "campaign_id"), "placement_id")
        .groupBy("campaign_id")
        .agg(F.sum("spend").alias("spend"))
    )
    used = percent_ratio(F.col("spend_usd") * 100, F.col("budget_usd") * 100)
    return (
        ds["campaigns"].select("campaign_id")
        .join(budgets_in_usd(ds), "campaign_id", "left")
        .join(spend, "campaign_id", "left")
        .select("campaign_id", "budget_usd", _or_zero(F.col("spend"), MONEY_SUM).alias("spend_usd"))
        .select(
            "*",
            F.when(F.col("budget_usd") > 0, used).alias("used_percent"),
            (F.col("spend_usd") > F.col("budget_usd")).alias("over_budget"),
        )
    )


def _ratio(numerator: Column, denominator: Column) -> Column:
    """The exact quotient of whole numbers to two places; NULL unless the divisor is above 0."""
    hundredths = rounded_quotient(numerator * 100, denominator)
    return F.when(denominator > 0, (hundredths.cast("decimal(38,2)") / 100).cast("decimal(38,2)"))


def return_on_spend(ds: Dataset) -> DataFrame:
    """Per channel and vendor: spend, bookings, revenue, cost per booking and revenue per dollar spent."""
    spend = _spend_per_placement(ds)
    results = ds["performance_metrics"].groupBy("placement_id").agg(
        F.sum("confirmed_bookings").alias("confirmed_bookings"), F.sum("revenue").alias("revenue")
    )
    totals = (
        spend.unionByName(results, allowMissingColumns=True)
        .join(ds["placements"].select("placement_id", "channel_id", "vendor_id"), "placement_id")
        .groupBy("channel_id", "vendor_id")
        .agg(
            _or_zero(F.sum("spend"), MONEY_SUM).alias("spend"),
            _or_zero(F.sum("confirmed_bookings"), "bigint").alias("confirmed_bookings"),
            _or_zero(F.sum("revenue"), MONEY_SUM).alias("revenue"),
        )
    )
    spend_cents, revenue_cents = F.col("spend") * 100, F.col("revenue") * 100
    bookings = F.col("confirmed_bookings")
    cost = F.when(bookings > 0, (rounded_quotient(spend_cents, bookings).cast("decimal(38,2)") / 100).cast("decimal(38,2)"))
    return totals.select("*", cost.alias("cost_per_booking"), _ratio(revenue_cents, spend_cents).alias("return_ratio"))


def vendor_statements(ds: Dataset) -> DataFrame:
    """Per vendor and month: what its placements cost, how much of it no result backs, and when it is due.

    Spend and results meet in one grouping by placement and day, so the facts are read for two
    columns only. NET terms count from the month's end, prepaid months are due on their first day.
    """
    day = ["placement_id", "stat_date"]
    billed = ds["placement_spend"].select(*day, "spend", F.lit(False).alias("proven"))
    results = ds["performance_metrics"].select(*day, F.lit(True).alias("proven"))
    days = billed.unionByName(results, allowMissingColumns=True).groupBy(*day).agg(
        F.max("spend").alias("spend"), F.max("proven").alias("proven")  # repeated spend rows are equal
    ).where("spend is not null")
    unproven = F.when(~F.col("proven"), F.col("spend"))
    amounts = (
        days.groupBy("placement_id", F.trunc("stat_date", "month").cast("date").alias("month"))
        .agg(F.sum("spend").alias("amount"), F.sum(unproven).alias("unproven"))
        .join(ds["placements"].select("placement_id", "vendor_id"), "placement_id")
        .groupBy("vendor_id", "month")
        .agg(
            F.sum("amount").cast(MONEY_SUM).alias("amount"),
            _or_zero(F.sum("unproven"), MONEY_SUM).alias("unproven_amount"),
        )
    )
    due = F.when(F.col("billing_terms") == "PREPAID", F.col("month"))
    for days_to_pay in (15, 30, 45, 60):
        due = due.when(F.col("billing_terms") == f"NET{days_to_pay}", F.date_add(F.last_day("month"), days_to_pay))
    vendors = ds["media_vendors"].select("vendor_id", F.col("name").alias("vendor_name"), "billing_terms")
    return amounts.join(vendors, "vendor_id", "left").select(
        "vendor_id", "month", "vendor_name", "billing_terms", "amount", "unproven_amount", due.alias("due_date")
    )


def overspent_campaigns(ds: Dataset, as_of: dt.date | str) -> DataFrame:
    """Active campaigns whose spend up to ``as_of`` is above their budget, and the day each first ran out.

    The running total goes over one row per campaign and day, never over single spend rows.
    """
    daily = (
        ds["placement_spend"].where(F.col("stat_date") <= F.lit(str(as_of)).cast("date")).distinct()
        .join(ds["placements"].select("placement_id", "campaign_id"), "placement_id")
        .groupBy("campaign_id", "stat_date").agg(F.sum("spend").alias("spend"))
    )
    so_far = Window.partitionBy("campaign_id").orderBy("stat_date").rowsBetween(Window.unboundedPreceding, 0)
    budgets = budgets_in_usd(ds)
    spent = (
        daily.withColumn("total", F.sum("spend").over(so_far)).join(budgets, "campaign_id")
        .groupBy("campaign_id")
        .agg(
            F.sum("spend").alias("spend"),
            F.min(F.when(F.col("total") > F.col("budget_usd"), F.col("stat_date"))).alias("exhausted_on"),
        )
    )
    return (
        ds["campaigns"].where("status = 'active'").select("campaign_id")
        .join(budgets, "campaign_id")
        .join(spent, "campaign_id", "left")
        .select("campaign_id", "budget_usd", _or_zero(F.col("spend"), MONEY_SUM).alias("spend_usd"), "exhausted_on")
        .where("spend_usd > budget_usd")
    )
