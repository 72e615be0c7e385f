"""Maintenance jobs: run one checked change on the dataset below ``root``.

Each job resolves its parameters to literals, counts what the change touches
(a dry run), and writes the rewritten tables to a new folder under the
session's shared folder when no touched row breaks a rule. A refused change
writes its violations there instead. The returned DataFrame describes the
outcome row by row.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators import maintenance, planning
from adledger.operators.changes import Change, delete_cascade as cascade, first_violations, open_dataset
from adledger.operators.changes import update_where
from adledger.plans.dashboards import WITH_SPEND
from adledger.schema import STORED_TABLES
from adledger.session import new_run_dir

log = logging.getLogger(__name__)


def run_change(spark: SparkSession, change: Change, job: str) -> bool:
    """Dry-run, then apply ``change`` into a new folder; True when it was written.

    An overflow of a stored type fails the job outright; a rule violation
    leaves the stored tables as they are and records the refused rows.
    """
    out = new_run_dir(spark, job)
    change.dry_run().write.parquet(f"{out}/dry_run")
    rejected = change.rejection()
    if rejected is None:
        change.apply(f"{out}/tables")
        if "standing_breaches" in change.details:
            first_violations(change.details["standing_breaches"]).write.parquet(f"{out}/standing_breaches")
        if "refused" in change.details:  # parts of the change that were left out
            change.details["refused"].write.parquet(f"{out}/refused")
        return True
    rule, table, key = rejected
    if rule == "numeric_overflow":
        raise ArithmeticError(f"{job}: {table} row {key} overflows its type; nothing written")
    first_violations(change.violations).write.parquet(f"{out}/refused")
    log.warning("%s refused: %s row %s breaks %s", job, table, key, rule)
    return False


def _after(change: Change, table: str, written: bool) -> DataFrame:
    """The table as the job left it, with ``changed`` set on the rows it wrote anew (none if refused)."""
    return change.details["flagged"] if written else change.before[table].withColumn("changed", F.lit(False))


def close_ended_campaigns(spark: SparkSession, root: str) -> DataFrame:
    change = maintenance.close_ended_campaigns(open_dataset(spark, root))
    written = run_change(spark, change, "close_ended_campaigns")
    return _after(change, "campaigns", written).select("campaign_id", "status", "changed")


def bump_active_budgets(spark: SparkSession, root: str) -> DataFrame:
    change = maintenance.bump_active_budgets(open_dataset(spark, root))
    written = run_change(spark, change, "bump_active_budgets")
    return _after(change, "budget_allocations", written).select("campaign_id", "amount_allocated", "changed")


def bump_active_budgets_count(spark: SparkSession, root: str) -> DataFrame:
    """Apply the active-budget raise and return how many budgets it updated."""
    change = maintenance.bump_active_budgets(open_dataset(spark, root))
    written = run_change(spark, change, "bump_active_budgets_count")
    return change.affected["budget_allocations"].where(F.lit(written)).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_updated")
    )


def bump_recently_booked_budgets(spark: SparkSession, root: str) -> DataFrame:
    change = maintenance.bump_recently_booked_budgets(open_dataset(spark, root))
    written = run_change(spark, change, "bump_recently_booked_budgets")
    return _after(change, "budget_allocations", written).select("campaign_id", "amount_allocated", "changed")


def delete_metrics_range(spark: SparkSession, root: str) -> DataFrame:
    change = maintenance.delete_metrics_range(open_dataset(spark, root))
    run_change(spark, change, "delete_metrics_range")
    return change.details["removed"].select("metric_id", "placement_id", "stat_date")


def delete_unused_assets(spark: SparkSession, root: str) -> DataFrame:
    change = maintenance.delete_unused_assets(open_dataset(spark, root))
    run_change(spark, change, "delete_unused_assets")
    return change.details["removed"].select("asset_id", "asset_type")


def nightly_maintenance(spark: SparkSession, root: str) -> DataFrame:
    """Close ended campaigns, raise active budgets, report each campaign's final state."""
    change = maintenance.nightly_maintenance(open_dataset(spark, root))
    written = run_change(spark, change, "nightly_maintenance")
    after = change.after if written else change.before
    return after["campaigns"].select("campaign_id", "status").join(
        after["budget_allocations"].select("campaign_id", "amount_allocated"), "campaign_id", "left"
    )


def dry_run_maintenance(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.maintenance_dry_run(open_dataset(spark, root))


def delete_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Delete closed campaigns with their budgets, placements and daily results."""
    change = cascade(open_dataset(spark, root), "campaigns", F.col("status") == F.lit("closed"),
                     name="delete_cascade")
    run_change(spark, change, "delete_cascade")
    counts = change.dry_run()
    order = F.array_position(F.array(*[F.lit(t) for t in STORED_TABLES]), F.col("table_name"))
    return counts.select("table_name", F.col("rows_affected").cast("bigint").alias("rows_removed")) \
        .orderBy(order)


def update_vendor_terms(spark: SparkSession, root: str, terms: str = "NET30") -> DataFrame:
    """Fill missing billing terms; all vendor rules are rechecked on the changed rows."""
    ds = open_dataset(spark, root)
    change = update_where(ds, "media_vendors", F.col("billing_terms").isNull(),
                          {"billing_terms": F.lit(terms)}, name="update_vendor_terms")
    run_change(spark, change, "update_vendor_terms")
    matched = change.affected["media_vendors"].select("vendor_id")
    first = first_violations(change.violations).select(
        F.col("row_key").alias("vendor_id"), F.col("rule").alias("violation")
    )
    return matched.join(first, "vendor_id", "left")


def pause_overspent_campaigns(spark: SparkSession, root: str, as_of: dt.date | str = "2026-01-01") -> DataFrame:
    """Pause active campaigns that spent more than their budget; report the day each ran out."""
    change = planning.pause_overspent_campaigns(open_dataset(spark, root, WITH_SPEND), as_of)
    written = run_change(spark, change, "pause_overspent_campaigns")
    return change.details["overspent"].where(F.lit(written))


def plan_next_year(spark: SparkSession, root: str, year: int = 2025, days: int = 364) -> DataFrame:
    """Copy a year's campaigns with budgets and placements; report each copy, or that it was refused."""
    change = planning.plan_next_year(open_dataset(spark, root), year, days)
    run_change(spark, change, "plan_next_year")
    return planning.planned_copies(change)
