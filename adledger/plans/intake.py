"""Intake jobs: load campaign requests from the raw table below ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators.changes import Change, open_dataset
from adledger.operators.intake import ORDER, assign_request_keys, load_requests, parse_intake
from adledger.plans.maintenance import run_change
from adledger.session import new_run_dir
from adledger.sources.tables import read_table


def _open(spark: SparkSession, root: str):
    return open_dataset(spark, root), read_table(spark, root, "campaign_intake")


def load_campaign_intake(spark: SparkSession, root: str) -> DataFrame:
    """Append every acceptable request as a campaign with its budget; quarantine the rest."""
    ds, intake = _open(spark, root)
    change, outcome = load_requests(ds, intake)
    change.details["rejected"].write.parquet(f"{new_run_dir(spark, 'intake')}/quarantine")
    written = F.lit(run_change(spark, change, "load_campaign_intake"))
    return outcome.select(
        "request_id",
        (F.col("reason").isNull() & written).alias("accepted"),
        F.when(written, F.col("campaign_id")).alias("campaign_id"),
    )


def load_intake_strict(spark: SparkSession, root: str) -> DataFrame:
    """Load all requests only when every row passes; any bad row fails the whole load."""
    ds, intake = _open(spark, root)
    parsed = parse_intake(intake)
    counts = parsed.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_read"),
        F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("rows_bad"),
    ).first()
    loaded = counts["rows_bad"] == 0
    if loaded:
        change, _ = load_requests(ds, intake)
        loaded = run_change(spark, change, "load_intake_strict")
    return spark.createDataFrame(
        [(counts["rows_read"], counts["rows_bad"], bool(loaded))],
        "rows_read bigint, rows_bad bigint, loaded boolean",
    )


def assign_campaign_keys(spark: SparkSession, root: str) -> DataFrame:
    """New campaign ids for every request, in (submitted_at, request_id) order."""
    ds, intake = _open(spark, root)
    keyed = assign_request_keys(ds, intake.select("request_id", *[c for c in ORDER if c != "request_id"]))
    return keyed.select("request_id", "campaign_id")


def insert_campaigns_through_active_view(spark: SparkSession, root: str) -> DataFrame:
    """Insert acceptable requests through the active-campaigns view; others are refused."""
    ds, intake = _open(spark, root)
    parsed = parse_intake(intake)
    candidates = parsed.filter(F.col("reason").isNull()).select("request_id")
    change, outcome = load_requests(ds, intake, only_active=True)
    only_campaigns = Change(
        "insert_campaigns_through_active_view", change.before,
        change.before.replace(campaigns=change.after["campaigns"]), ("campaigns",),
        {"campaigns": change.affected["campaigns"]},
        change.violations.filter(F.col("table_name") == "campaigns"),
    )
    out = new_run_dir(spark, "insert_campaigns_through_active_view")
    outcome.filter(F.col("reason") == "view_check").write.parquet(f"{out}/refused")
    written = run_change(spark, only_campaigns, "insert_campaigns_through_active_view")
    return candidates.join(outcome, "request_id").select(
        "request_id", (F.col("reason").isNull() & F.lit(written)).alias("accepted")
    )
