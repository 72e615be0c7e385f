"""Asset, region, vendor and outlier reports on small rows with known answers."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal as M

import pytest

from adledger.operators import performance, spend
from tests.helpers import D, campaign, fact, make_dataset, placement


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): tuple(r[c] for c in df.columns if c not in keys) for r in df.collect()}


def test_clicks_are_held_against_what_the_channels_bring(spark):
    ds = make_dataset(
        spark,
        placements=[placement(1, 1, channel=1, asset=1), placement(2, 1, channel=1, asset=2),
                    placement(3, 1, channel=2, asset=1), placement(4, 1, channel=3, asset=9)],
        creative_assets=[(1, "image", None, None, None, None, None, None), (2, "text", None, None, None, None, None, None)],
        performance_metrics=[
            fact(1, 1, D(2024, 1, 1), impressions=100, clicks=30), fact(2, 2, D(2024, 1, 1), impressions=300, clicks=10),
            fact(3, 3, D(2024, 1, 1), impressions=50, clicks=5), fact(4, 4, D(2024, 1, 1), impressions=0, clicks=2),
            fact(5, 1, D(2024, 1, 2), impressions=999, clicks=None), fact(6, 77, D(2024, 1, 2), impressions=9, clicks=9),
        ],
    )
    found = by_key(performance.asset_click_index(ds), "asset_id")
    assert found[1,] == ("image", 150, 35, pytest.approx(15.0), pytest.approx(35 / 15))
    assert found[2,] == ("text", 300, 10, pytest.approx(30.0), pytest.approx(1 / 3))
    assert found[9,] == (None, 0, 2, 0.0, None)
    assert len(found) == 3


def test_unusual_results_equal_a_plain_search(spark):
    draw = random.Random(5)
    days = sorted(draw.sample(range(900), 500))
    rows = [(n, p, D(2023, 1, 1).fromordinal(D(2023, 1, 1).toordinal() + day),
             draw.choice([None, -5, 0, 1, 3, 10, 31, 100, 330, 1000]))
            for n, (p, day) in enumerate((p, day) for p in (1, 2) for day in days)]
    expected = {}
    for n, p, day, value in rows:
        before = [v for _, q, d, v in rows if q == p and v is not None and v >= 0 and 1 <= (day - d).days <= 28]
        if value is None or value < 0 or len(before) < 7:
            continue
        usual = statistics.median(before)
        if value > 10 * usual or 10 * value < usual:
            expected[n,] = (p, day, 4 if p == 1 else None, value, M(str(usual)).quantize(M("0.1")),
                            "high" if value > 10 * usual else "low")
    ds = make_dataset(spark, placements=[placement(1, 1, vendor=4)],
                      performance_metrics=[fact(n, p, day, impressions=v) for n, p, day, v in rows])
    assert len(expected) > 50
    for block in (28, 100, 364):
        assert by_key(performance.find_unusual_results(ds, block=block), "metric_id") == expected


def test_a_flat_level_of_nothing_makes_any_result_high(spark):
    quiet = [fact(n, 1, D(2024, 1, n), impressions=0) for n in range(1, 8)]
    ds = make_dataset(spark, performance_metrics=[*quiet, fact(8, 1, D(2024, 1, 8), impressions=1)])
    assert [r.direction for r in performance.find_unusual_results(ds).collect()] == ["high"]


def test_regions_and_seasons_have_subtotals_and_a_yearly_change(spark):
    def of(cid, season, region):
        return (*campaign(cid)[:7], season, region)

    ds = make_dataset(
        spark,
        campaigns=[of(1, "Summer", "Europe"), of(2, None, "Europe"), of(3, "Summer", None)],
        placements=[placement(1, 1), placement(2, 1), placement(3, 2), placement(4, 3)],
        performance_metrics=[
            fact(1, 1, D(2023, 5, 2), bookings=1, revenue=M("30.00")),
            fact(2, 1, D(2024, 5, 1), bookings=2, revenue=M("10.00")),
            fact(3, 2, D(2024, 5, 31), bookings=-1, revenue=M("10.00")),
            fact(4, 3, D(2024, 5, 9), bookings=None, revenue=None),
            fact(5, 4, D(2024, 5, 9), bookings=4, revenue=M("5.00")),
            fact(6, 99, D(2024, 5, 9), bookings=4, revenue=M("5.00")),
        ],
    )
    report = performance.region_season_report(ds)
    found = by_key(report.where("month = '2024-05-01'"), "level", "target_region", "season")
    assert {key: row[1:] for key, row in found.items()} == {
        ("region_season", "Europe", "Summer"): (1, 1, M("20.00"), M("-33.33")),
        ("region_season", "Europe", None): (0, 0, M("0.00"), None),
        ("region_season", None, "Summer"): (1, 4, M("5.00"), None),
        ("region", "Europe", None): (1, 1, M("20.00"), M("-33.33")),
        ("region", None, None): (1, 4, M("5.00"), None),
        ("season", None, "Summer"): (2, 5, M("25.00"), M("-16.67")),
        ("season", None, None): (0, 0, M("0.00"), None),
        ("all", None, None): (2, 5, M("25.00"), M("-16.67")),
    }
    assert report.where("month = '2023-05-01'").count() == 4


def test_statements_bill_each_placement_day_once(spark):
    ds = make_dataset(
        spark,
        media_vendors=[(1, "Same", None, None, None, "NET45"), (2, "Same", None, None, None, "PREPAID"),
                       (3, "Odd", None, None, None, "NET90")],
        placements=[placement(1, 1, vendor=1), placement(2, 1, vendor=2), placement(3, 1, vendor=3), placement(4, 1, vendor=8)],
        performance_metrics=[fact(1, 1, D(2024, 2, 1)), fact(2, 1, D(2024, 2, 9)), fact(3, 2, D(2024, 2, 1))],
        placement_spend=[
            (1, D(2024, 2, 1), M("10.00")), (1, D(2024, 2, 1), M("10.00")), (1, D(2024, 2, 2), M("4.00")),
            (1, D(2024, 3, 1), M("-6.00")), (2, D(2024, 2, 1), M("1.00")), (3, D(2024, 2, 1), M("2.00")),
            (4, D(2024, 2, 1), M("3.00")), (5, D(2024, 2, 1), M("9.00")),
        ],
        exchange_rates=[],
    )
    assert by_key(spend.vendor_statements(ds), "vendor_id", "month") == {
        (1, D(2024, 2, 1)): ("Same", "NET45", M("14.00"), M("4.00"), D(2024, 4, 14)),
        (1, D(2024, 3, 1)): ("Same", "NET45", M("-6.00"), M("-6.00"), D(2024, 5, 15)),
        (2, D(2024, 2, 1)): ("Same", "PREPAID", M("1.00"), M("0.00"), D(2024, 2, 1)),
        (3, D(2024, 2, 1)): ("Odd", "NET90", M("2.00"), M("2.00"), None),
        (8, D(2024, 2, 1)): (None, None, M("3.00"), M("3.00"), None),
    }
