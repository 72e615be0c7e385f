"""Integrity and upkeep jobs on stored tables that hold rows for them to find."""

from __future__ import annotations

from decimal import Decimal

import pytest

from adledger.plans import integrity, maintenance
from adledger.sources.tables import write_dataset
from tests.helpers import D, T, campaign, fact, make_dataset, placement


@pytest.fixture(scope="module")
def broken(spark, tmp_path_factory):
    """Tables where each rule is broken at least once, beside rows whose NULLs pass."""
    ds = make_dataset(
        spark,
        campaigns=[
            campaign(1),
            campaign(1),
            campaign(2, status="Active"),
            campaign(3, status=None),
            campaign(4, start=D(2024, 3, 2), end=D(2024, 3, 1)),
            campaign(5, name=None, start=D(2024, 3, 1), end=D(2024, 3, 1)),
        ],
        channels=[(1, "Search", None, "cpc"), (2, "Reels", None, None), (3, "Video", None, "CPM")],
        media_vendors=[(1, "V", None, None, None, "NET31"), (2, "W", None, None, None, None)],
        creative_assets=[
            (1, "gif", "t", None, "300x250", None, T(2024, 1, 1), True),
            (2, None, "t", None, None, None, T(2024, 1, 1), True),
            (3, "image", "t", None, "0300x250", None, T(2024, 1, 1), True),
        ],
        placements=[
            placement(10, 1, start=D(2024, 2, 2), end=D(2024, 2, 1)),
            placement(11, 1, start=D(2024, 2, 2), end=D(2024, 2, 2)),
        ],
        budget_allocations=[(1, Decimal("-0.01"), "USD"), (2, Decimal("0.00"), "USD"), (3, None, "USD")],
        performance_metrics=[
            fact(1, 10, D(2024, 1, 1)),
            fact(2, 10, D(2024, 1, 1)),
            fact(3, 11, D(2024, 1, 1)),
            fact(4, None, D(2024, 1, 1)),
            fact(5, None, D(2024, 1, 1)),
        ],
    )
    return write_dataset(ds, str(tmp_path_factory.mktemp("broken") / "data"))


@pytest.mark.parametrize("check,expected", [
    (integrity.check_not_null, {
        ("campaigns", "name", 5), ("budget_allocations", "amount_allocated", 3),
        ("performance_metrics", "placement_id", 4), ("performance_metrics", "placement_id", 5)}),
    (integrity.check_primary_key, {("campaigns", 1, 2)}),
    (integrity.check_unique_placement_day, {(10, D(2024, 1, 1), 2)}),
    (integrity.check_campaign_status, {("campaigns", 2, "Active")}),
    (integrity.check_rate_model, {("channels", 1, "cpc")}),
    (integrity.check_billing_terms, {("media_vendors", 1, "NET31")}),
    (integrity.check_asset_type, {("creative_assets", 1, "gif")}),
    (integrity.check_flight_dates, {(10, D(2024, 2, 2), D(2024, 2, 1))}),
    (integrity.check_campaign_dates, {(4, D(2024, 3, 2), D(2024, 3, 1))}),
    (integrity.check_dimensions_format, {(3, "0300x250")}),
    (integrity.check_budget_nonnegative, {(1, Decimal("-0.01"))}),
])
def test_each_check_finds_exactly_the_broken_rows(spark, broken, check, expected):
    rows = [tuple(r) for r in check(spark, broken).collect()]
    assert len(rows) == len(expected)
    assert set(rows) == expected


def test_audit_counts_what_the_checks_find(spark, broken):
    counts = {(r.rule, r.table_name): r.violations for r in integrity.audit_integrity(spark, broken).collect()}
    assert len(counts) == 16
    assert counts[("not_null", "*")] == 4
    assert counts[("primary_key", "*")] == 2
    assert counts[("unique_placement_day", "performance_metrics")] == 2
    assert counts[("foreign_key", "*")] == 0
    assert counts[("campaign_status", "campaigns")] == 1
    assert counts[("vendor_email", "media_vendors")] == 0


def test_metrics_range_includes_both_ends_and_one_placement(spark, tmp_path):
    days = [D(2023, 12, 31), D(2024, 1, 1), D(2024, 1, 31), D(2024, 2, 1)]
    facts = [fact(i, 123, day) for i, day in enumerate(days)] + [fact(9, 124, D(2024, 1, 5))]
    root = write_dataset(make_dataset(spark, performance_metrics=facts), str(tmp_path / "data"))
    removed = maintenance.delete_metrics_range(spark, root).collect()
    assert {tuple(r) for r in removed} == {(1, 123, days[1]), (2, 123, days[2])}


def test_vendor_terms_report_names_the_rule_that_a_vendor_breaks(spark, tmp_path):
    # E-mail addresses are made up for the test.
    vendors = [(1, "A", None, "ok@example.com", None, None),
               (2, "B", None, "broken example.com", None, None),
               (3, "C", None, "also broken", None, "NET15")]
    root = write_dataset(make_dataset(spark, media_vendors=vendors), str(tmp_path / "data"))
    rows = maintenance.update_vendor_terms(spark, root).collect()
    assert {tuple(r) for r in rows} == {(1, None), (2, "vendor_email")}
