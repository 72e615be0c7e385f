"""Jobs that write through the filtered views or append derived rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators.changes import (
    Change,
    ChangeRejected,
    delete_through_view,
    insert_rows,
    insert_through_view,
    open_dataset,
    update_through_view,
    update_where,
)
from adledger.operators.rules import DEFAULT_RULES
from adledger.operators.views import (
    ACTIVE_CAMPAIGNS,
    REELS_CHANNEL_ID,
    REELS_PLACEMENTS,
    USD_BUDGETS,
    VIDEO_ASSETS,
)
from adledger.plans.maintenance import run_change
from adledger.schema import Dataset
from adledger.session import new_run_dir


def _first_key(rows: DataFrame, key: str, *order: Column) -> Column:
    """A scalar subquery: the key of the first row in ``order`` (a distributed top-1)."""
    return rows.orderBy(*order).limit(1).select(key).scalar()


def copy_placement_new_flight(spark: SparkSession, root: str,
                              as_of: dt.date | str = "2026-07-01") -> DataFrame:
    """Copy the lowest-id reels placement to a new seven-day flight starting ``as_of``."""
    ds = open_dataset(spark, root)
    source = REELS_PLACEMENTS.rows(ds).orderBy("placement_id").limit(1)
    start = F.lit(str(as_of)).cast("date")
    rows = source.select(
        F.col("placement_id").alias("source_placement_id"),
        "campaign_id",
        F.lit(REELS_CHANNEL_ID).cast("bigint").alias("channel_id"),
        "vendor_id",
        "asset_id",
        start.alias("flight_start"),
        F.date_add(start, 7).alias("flight_end"),
    )
    change = insert_through_view(ds, REELS_PLACEMENTS, rows, order_by=["source_placement_id"],
                                 keep=["source_placement_id"])
    written = run_change(spark, change, "copy_placement_new_flight")
    return change.details["inserted"].where(F.lit(written)).select(
        "placement_id", "campaign_id", "channel_id", "vendor_id", "asset_id",
        "flight_start", "flight_end",
    )


def _cases(ds: Dataset) -> list[tuple[str, object]]:
    active = ACTIVE_CAMPAIGNS.rows(ds)
    videos = VIDEO_ASSETS.rows(ds)
    usd = USD_BUDGETS.rows(ds)
    reels = REELS_PLACEMENTS.rows(ds)
    return [
        ("pause_active", update_through_view(
            ds, ACTIVE_CAMPAIGNS,
            F.col("campaign_id") == _first_key(active, "campaign_id", F.asc("campaign_id")),
            {"status": F.lit("paused")})),
        ("zero_video", update_through_view(
            ds, VIDEO_ASSETS,
            F.col("asset_id") == _first_key(videos, "asset_id", F.desc_nulls_first("created_at"),
                                            F.asc("asset_id")),
            {"duration_sec": F.lit(0)})),
        ("negative_usd", update_through_view(
            ds, USD_BUDGETS,
            F.col("campaign_id") == _first_key(usd, "campaign_id", F.asc("campaign_id")),
            {"amount_allocated": F.lit(-100).cast("decimal(12,2)")})),
        ("move_reels", update_through_view(
            ds, REELS_PLACEMENTS,
            F.col("placement_id") == _first_key(reels, "placement_id", F.asc("placement_id")),
            {"channel_id": F.lit(1).cast("bigint")})),
    ]


def update_through_view_cases(spark: SparkSession, root: str) -> DataFrame:
    """Four updates through the views, each on one row; report which are refused and why."""
    ds = open_dataset(spark, root)
    rows = []
    for name, change in _cases(ds):
        table = change.rewrites[0]
        matched = change.affected[table].count()
        rejected = change.rejection()
        if rejected is None and matched:
            run_change(spark, change, f"update_through_view_{name}")
        rows.append((name, int(matched), rejected[0] if rejected else None))
    return spark.createDataFrame(rows, "case_name string, rows_matched bigint, refused_by string")


def delete_largest_usd_budget(spark: SparkSession, root: str) -> DataFrame:
    """Delete, through the USD-budgets view, the largest budget (ties: lower campaign_id)."""
    ds = open_dataset(spark, root)
    usd = USD_BUDGETS.rows(ds)
    target = _first_key(usd, "campaign_id", F.desc("amount_allocated"), F.asc("campaign_id"))
    change = delete_through_view(ds, USD_BUDGETS, F.col("campaign_id") == target)
    run_change(spark, change, "delete_largest_usd_budget")
    return change.details["removed"].select("campaign_id", "amount_allocated")


def insert_assets_with_defaults(spark: SparkSession, root: str,
                                now: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    """Append copies of playable-or-unset videos, omitting created_at and compliance_ok.

    The omitted columns take their defaults (``now`` and true); a column given
    as NULL stays NULL. Any new row breaking an asset rule rejects them all, and
    then no row is returned.
    """
    ds = open_dataset(spark, root)
    assets = ds["creative_assets"]
    videos = assets.filter(
        (F.col("asset_type") == "video")
        & (F.col("duration_sec").isNull() | (F.col("duration_sec") > 0))
    )
    rows = videos.select(
        F.col("asset_id").alias("source_asset_id"),
        "asset_type", "title", "url_or_path", "dimensions", "duration_sec",
    )
    change = insert_rows(ds, "creative_assets", rows, now=now, order_by=["source_asset_id"],
                         keep=["source_asset_id"], name="insert_assets_with_defaults")
    written = run_change(spark, change, "insert_assets_with_defaults")
    return change.details["inserted"].where(F.lit(written)).select(
        "source_asset_id", "asset_type", "title", "url_or_path", "dimensions", "duration_sec",
        "created_at", "compliance_ok",
    )


def bulk_writes(ds: Dataset, day: dt.date | str = "2030-01-01") -> dict[str, Change]:
    """Seven bulk writes by name, none of them applied.

    Only ``new_day`` keeps all rules, unless results for ``day`` are stored already. Inserted rows
    get new keys and copy what isn't set here; inserted results have no measures.
    """
    campaigns, placements, results = ds["campaigns"], ds["placements"], ds["performance_metrics"]
    day = F.lit(str(day)).cast("date")
    key = F.col("campaign_id")
    unknown = campaigns.agg(F.max("campaign_id") + 1).scalar()
    used = placements.where(key == F.col("campaigns.campaign_id").outer()).exists()
    per_placement = placements.select("placement_id", day.alias("stat_date"))
    return {
        "early_end": insert_rows(
            ds, "campaigns", campaigns.withColumn("end_date", F.date_sub("start_date", 1))
            .withColumnRenamed("campaign_id", "source_id"), order_by=["source_id"]),
        "no_parent": insert_rows(
            ds, "placements", placements.withColumn("campaign_id", unknown)
            .withColumnRenamed("placement_id", "source_id"), order_by=["source_id"]),
        "stored_day": insert_rows(ds, "performance_metrics", results.select("placement_id", "stat_date")),
        "day_twice": insert_rows(ds, "performance_metrics", per_placement.unionAll(per_placement)),
        "moved_day": update_where(
            ds, "performance_metrics", ~DEFAULT_RULES.get("nonnegative_metrics").broken(), {"stat_date": day}),
        "new_parent_key": update_where(
            ds.replace(campaigns=campaigns.alias("campaigns")), "campaigns", used, {"campaign_id": key + unknown}),
        "new_day": insert_rows(ds, "performance_metrics", per_placement),
    }


def checked_write_cases(spark: SparkSession, root: str) -> DataFrame:
    """Try seven bulk writes, each alone on the stored tables, and report which are refused by what."""
    out, rows = new_run_dir(spark, "checked_write_cases"), []
    for name, change in bulk_writes(open_dataset(spark, root)).items():
        tried = change.affected[change.rewrites[0]].count()
        try:
            change.apply(f"{out}/{name}")
            rule = None
        except ChangeRejected as refused:
            rule = refused.rule
        rows.append((name, tried, rule is None, rule))
    return spark.createDataFrame(rows, "write_name string, rows_tried bigint, written boolean, rule string")


# Reference SQL (DuckDB dialect) at the default parameters.
COPY_PLACEMENT_NEW_FLIGHT_SQL = """
SELECT (SELECT max(placement_id) FROM placements) + 1 AS placement_id, campaign_id,
       3::BIGINT AS channel_id, vendor_id, asset_id, DATE '2026-07-01' AS flight_start,
       DATE '2026-07-08' AS flight_end
FROM (SELECT * FROM placements WHERE channel_id = 3 ORDER BY placement_id LIMIT 1) s
"""

UPDATE_THROUGH_VIEW_CASES_SQL = """
SELECT 'pause_active' AS case_name, least(count(*), 1)::BIGINT AS rows_matched,
       CASE WHEN count(*) > 0 THEN 'view_check' END AS refused_by
FROM campaigns WHERE status = 'active'
UNION ALL
SELECT 'zero_video', least(count(*), 1)::BIGINT, CASE WHEN count(*) > 0 THEN 'asset_duration' END
FROM creative_assets WHERE asset_type = 'video' AND duration_sec IS NOT NULL AND duration_sec > 0
UNION ALL
SELECT 'negative_usd', least(count(*), 1)::BIGINT,
       CASE WHEN count(*) > 0 THEN 'budget_nonnegative' END
FROM budget_allocations WHERE currency = 'USD' AND amount_allocated > 0
UNION ALL
SELECT 'move_reels', least(count(*), 1)::BIGINT, CASE WHEN count(*) > 0 THEN 'view_check' END
FROM placements WHERE channel_id = 3
"""

DELETE_LARGEST_USD_BUDGET_SQL = """
SELECT campaign_id, amount_allocated FROM budget_allocations
WHERE currency = 'USD' AND amount_allocated > 0
ORDER BY amount_allocated DESC, campaign_id LIMIT 1
"""

INSERT_ASSETS_WITH_DEFAULTS_SQL = """
SELECT asset_id AS source_asset_id, asset_type, title, url_or_path, dimensions, duration_sec,
       TIMESTAMP '2026-07-01 00:00:00' AS created_at, true AS compliance_ok
FROM creative_assets
WHERE asset_type = 'video' AND (duration_sec IS NULL OR duration_sec > 0)
"""
