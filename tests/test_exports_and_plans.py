"""Export round trips, refused restores, and the shape of the query plans."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from adledger.operators import reports
from adledger.sources.tables import load_dataset
from tests.conftest import scale_dir
from tests.helpers import D, T, base_dims, campaign, fact, make_dataset, placement


def _tricky(spark):
    dims = base_dims()
    dims["creative_assets"] = [
        (1, "image", "  padded  ", "", None, None, T(2024, 1, 2, 3, 4, 5, 123456), True),
        (2, "text", 'quote " and, comma', "line\nbreak", None, None, None, None),
        (3, "video", "Zürich – “quoted”", None, "1920x1080", 30, T(2024, 1, 1), False),
    ]
    return make_dataset(
        spark,
        campaigns=[campaign(1, name=" lead and trail ", status=None)],
        placements=[placement(10, 1)],
        budget_allocations=[(1, Decimal("1234567890.12"), "USD")],
        performance_metrics=[fact(1, 10, D(2024, 1, 1), revenue=Decimal("0.01"))],
        **dims,
    )


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_reports_prune_columns_and_stay_in_the_jvm(spark):
    ds = load_dataset(spark, scale_dir("sf0.01"))
    for df in (reports.top_campaign_revenue(ds), reports.channel_ctr(ds),
               reports.vendor_revenue(ds), reports.booking_funnel(ds)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan
        assert "CartesianProduct" not in plan
    plan = _plan(reports.top_campaign_revenue(ds))
    # The fact scan reads two of its ten columns and sums before the shuffle.
    assert "ReadSchema: struct<revenue:decimal(12,2),placement_id:bigint>" in plan
    assert "partial_sum" in plan


def test_filters_reach_the_scan(spark):
    ds = load_dataset(spark, scale_dir("sf0.01"))
    text = reports.channel_stats(ds, 2)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(channel_id,2)" in text
    text = reports.campaign_daily_bookings(ds, 1)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(campaign_id,1)" in text


def test_kept_and_removed_rows_add_up(spark):
    from adledger.operators import maintenance

    ds = load_dataset(spark, scale_dir("sf0.01"))
    change = maintenance.delete_unused_assets(ds)
    kept = change.after["creative_assets"].count()
    removed = change.details["removed"].count()
    assert kept + removed == ds["creative_assets"].count()
    assert change.details["removed"].join(ds["placements"], "asset_id", "left_semi").count() == 0


def test_fact_reports_use_no_window_over_facts(spark):
    ds = load_dataset(spark, scale_dir("sf0.01"))
    for df in (reports.top_campaign_revenue(ds), reports.channel_ctr(ds),
               reports.vendor_revenue(ds), reports.campaign_daily_bookings(ds),
               reports.top_placement_impressions(ds), reports.booking_funnel(ds)):
        plan = _plan(df)
        assert "Window" not in plan
        assert "SinglePartition" not in plan or "TakeOrderedAndProject" in plan
