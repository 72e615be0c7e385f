"""Campaign and channel reports over a few made-up rows with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from adledger.functions import sql
from adledger.operators import reports
from adledger.schema import SCHEMAS, STORED_TABLES, Dataset

DAY = dt.date(2025, 1, 1)
ROWS = {
    "campaigns": [{"campaign_id": i, "name": f"c{i}", "start_date": DAY, "end_date": DAY} for i in (1, 2, 3)],
    "channels": [{"channel_id": i, "channel_name": f"ch{i}"} for i in (1, 2, 3)],
    "media_vendors": [{"vendor_id": i, "name": "Same"} for i in (1, 2)],
    "creative_assets": [{"asset_id": 1}],
    "placements": [
        {"placement_id": p, "campaign_id": c, "channel_id": ch, "vendor_id": v, "asset_id": 1, "flight_start": DAY, "flight_end": DAY}
        for p, c, ch, v in ((10, 1, 1, 1), (11, 1, 2, 2), (12, 2, 1, 2), (13, 3, 3, 2))
    ],
    "performance_metrics": [
        {"metric_id": i, "placement_id": p, "stat_date": DAY + dt.timedelta(d), "revenue": r and Decimal(r), "confirmed_bookings": b, "impressions": 10 * i, "clicks": i}
        for i, (p, d, r, b) in enumerate(
            [(10, 0, "5.50", 1), (10, 1, None, None), (11, 1, "4.00", 2), (12, 0, "20.00", None), (13, 0, None, 4)], 1
        )
    ],
}


@pytest.fixture(scope="module")
def ds(spark):
    def table(name):
        fields = SCHEMAS[name].fieldNames()
        return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in ROWS.get(name, [])], SCHEMAS[name])

    return Dataset({name: table(name) for name in STORED_TABLES})


def values(df):
    return [tuple(row) for row in df.collect()]


def test_a_large_limit_sorts_no_campaigns_in_one_task(spark, ds):
    plan = sql.sql_top_campaign_revenue(spark, ds, 5000)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject(limit=5000" in plan and "Window" not in plan


def test_revenue_reports_and_their_sql_forms(spark, ds):
    top = [(3, "c3", None), (2, "c2", Decimal("20.00")), (1, "c1", Decimal("9.50"))]
    assert values(reports.top_campaign_revenue(ds)) == values(sql.sql_top_campaign_revenue(spark, ds)) == top
    assert values(sql.run_named_query(spark, ds, "top_campaign_revenue", n=2)) == top[:2]
    assert values(sql.sql_top_campaign_revenue(spark, ds, 0)) == values(sql.sql_top_campaign_revenue(spark, ds, -1)) == []
    assert sorted(values(spark.sql("SELECT * FROM f_top_campaign_revenue(2)"))) == sorted(top[:2])
    vendors = [(2, "Same", Decimal("24.00")), (1, "Same", Decimal("5.50"))]
    assert values(reports.vendor_revenue(ds)) == values(sql.sql_vendor_revenue(spark, ds)) == vendors


def test_bookings_and_channels(spark, ds):
    days = [(DAY, 1), (DAY + dt.timedelta(1), 2)]
    assert values(reports.campaign_daily_bookings(ds)) == values(sql.sql_campaign_daily_bookings(spark, ds)) == days
    assert values(reports.channel_stats(ds, 1)) == [(1, "ch1", 70, 7)]
    assert [r.total_impressions for r in reports.channel_stats(ds, 2).collect()] == [30]
    assert [r.campaign_id for r in reports.channel_flights(ds, 1).collect()] == [1, 2]
    assert [r[0] for r in reports.channel_bookings_by_campaign(ds, 1).collect()] == [1, 2]
