"""Spend, pacing, trend and gap reports on small rows with known answers."""

from __future__ import annotations

from decimal import Decimal as M

import pytest

from adledger.operators import pacing, spend
from adledger.schema import SCHEMAS
from tests.helpers import D, T, campaign, fact, make_dataset, placement


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): tuple(r)[len(keys):] for r in df.collect()}


@pytest.fixture(scope="module")
def ds(spark):
    return make_dataset(
        spark,
        campaigns=[campaign(1, start=D(2024, 1, 7)), campaign(2), campaign(3), campaign(4)],
        placements=[
            placement(10, 1, channel=1, vendor=1, start=D(2024, 1, 1), end=D(2024, 1, 10)),
            placement(11, 1, channel=1, vendor=2, start=D(2024, 1, 1), end=D(2024, 1, 4)),
            placement(20, 2, channel=3, vendor=1, start=D(2024, 1, 9), end=D(2024, 1, 8)),
        ],
        channels=[(1, "Search", None, "CPC"), (3, "Reels", "Reels", "CPM")],
        budget_allocations=[(1, M("100.05"), "eur"), (2, M("10.00"), "GBP"), (3, M("0.00"), "USD")],
        performance_metrics=[
            fact(1, 10, D(2024, 1, 2), impressions=10, clicks=None, bookings=3, revenue=M("10.00")),
            fact(2, 10, D(2024, 1, 3), impressions=None, clicks=None, bookings=None, revenue=M("20.00")),
            fact(3, 10, D(2024, 1, 9), impressions=5, clicks=1, bookings=0, revenue=None),
            fact(4, 11, D(2024, 1, 2), impressions=1, clicks=None, bookings=-3, revenue=M("-5.00")),
            fact(5, 11, D(2024, 2, 1), revenue=M("7.00")),
        ],
        exchange_rates=[
            ("EUR", D(2024, 1, 5), M("1.100000")), ("EUR", D(2024, 1, 5), M("1.100000")),
            ("EUR", D(2024, 1, 8), M("9.000000")), ("GBP", D(2024, 1, 2), M("1.300000")),
            ("USD", D(2023, 1, 1), M("1.000000")),
        ],
        placement_spend=[
            (10, D(2024, 1, 2), M("100.00")), (10, D(2024, 1, 2), M("100.00")),
            (10, D(2030, 1, 1), M("20.00")), (11, D(2024, 1, 2), M("-4.00")), (20, D(2024, 1, 1), M("1.00")),
        ],
    )


def test_budgets_are_converted_at_the_rate_before_the_start(ds):
    assert by_key(spend.budget_vs_spend(ds), "campaign_id") == {
        (1,): (M("110.06"), M("116.00"), M("105.40"), True),
        (2,): (None, M("1.00"), None, None),
        (3,): (M("0.00"), M("0.00"), None, False),
        (4,): (None, M("0.00"), None, None),
    }


def test_spend_and_results_are_each_added_once(ds):
    assert by_key(spend.return_on_spend(ds), "channel_id", "vendor_id") == {
        (1, 1): (M("120.00"), 3, M("30.00"), M("40.00"), M("0.25")),
        (1, 2): (M("-4.00"), -3, M("2.00"), None, None),
        (3, 1): (M("1.00"), 0, M("0.00"), None, M("0.00")),
    }


def test_pacing_compares_days_with_revenue(ds):
    assert by_key(pacing.campaign_pacing(ds, "2024-01-05"), "placement_id") == {
        (10,): (1, M("50.00"), M("30.00"), M("55.56"), M("120.00")),
        (11,): (1, M("100.00"), M("-5.00"), M("44.44"), M("-20.00")),
        (20,): (2, None, M("0.00"), None, None),
    }


def test_moving_sums_span_calendar_days(ds):
    rows = {r.stat_date: r for r in pacing.channel_daily_trend(ds).collect()}
    assert tuple(rows[D(2024, 1, 2)]) == (1, "Search", D(2024, 1, 2), 11, None, 0, 11, None, 0)
    assert (rows[D(2024, 1, 3)].impressions, rows[D(2024, 1, 3)].impressions_7d) == (None, 11)
    assert (rows[D(2024, 1, 9)].impressions_7d, rows[D(2024, 1, 9)].clicks_7d) == (5, 1)
    assert (rows[D(2024, 2, 1)].channel_name, rows[D(2024, 2, 1)].bookings_7d) == ("Search", None)


def test_gaps_are_the_longest_runs_within_the_flight(ds):
    found = pacing.missing_result_days(ds, "2024-01-09").collect()
    assert {tuple(r) for r in found} == {
        (10, D(2024, 1, 1), D(2024, 1, 1), 1, 1),
        (10, D(2024, 1, 4), D(2024, 1, 8), 5, 1),
        (11, D(2024, 1, 1), D(2024, 1, 1), 1, 2),
        (11, D(2024, 1, 3), D(2024, 1, 4), 2, 2),
    }


def test_late_lines_and_corrections_are_counted_per_sender(spark, ds):
    # Delivered lines are made up for the test.
    def line(batch, number, vendor, arrived, place, day, clicks="1"):
        return (batch, number, vendor, arrived, place, day, None, clicks, None, None, None, None, None)

    lines = [
        line(1, 1, 1, T(2024, 1, 9), 10, "2024-01-02"),
        line(1, 1, 1, T(2024, 1, 9), 10, "2024-01-02"),
        line(1, 2, 1, T(2024, 1, 10), 10, "2024-01-01"),
        line(1, 3, 1, T(2024, 1, 10), 10, "2024-01-01"),
        line(2, 1, 9, T(2024, 1, 11), 10, "2024-01-01"),
        line(2, 2, 9, T(2024, 1, 11), 10, "2024-01-01", clicks="x"),
        line(2, 3, 9, T(2024, 1, 11), 77, "2024-01-01"),
    ]
    facts = ds.replace(metric_deliveries=spark.createDataFrame(lines, SCHEMAS["metric_deliveries"]),
                       media_vendors=spark.createDataFrame([(1, "V", None, None, None, None)], SCHEMAS["media_vendors"]))
    assert by_key(pacing.vendor_delivery_lateness(facts), "vendor_id") == {(1,): ("V", 3, 2, 1), (9,): (None, 1, 1, 1)}
