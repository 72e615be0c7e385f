"""Edge cases on small hand-built rows: NULL handling, exact decimals, rule order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adledger.operators import maintenance, reports, rules
from adledger.operators.changes import (
    ChangeRejected,
    delete_cascade,
    insert_rows,
    insert_through_view,
    update_through_view,
    update_where,
)
from adledger.operators.views import ACTIVE_CAMPAIGNS, USD_BUDGETS, VIDEO_ASSETS
from tests.helpers import D, T, base_dims, campaign, fact, make_dataset, placement


def test_all_null_revenue_ranks_first_and_ties_keep_lower_id(spark):
    ds = make_dataset(
        spark,
        campaigns=[campaign(1), campaign(2), campaign(3), campaign(4)],
        placements=[placement(10, 1), placement(20, 2), placement(30, 3), placement(40, 4)],
        performance_metrics=[
            fact(1, 10, D(2024, 1, 1), revenue=None),
            fact(2, 20, D(2024, 1, 1), revenue=Decimal("5.00")),
            fact(3, 30, D(2024, 1, 1), revenue=Decimal("5.00")),
            fact(4, 40, D(2024, 1, 1), revenue=Decimal("-1.00")),
        ],
        **base_dims(),
    )
    got = [(r.campaign_id, r.total_revenue) for r in reports.top_campaign_revenue(ds, 3).collect()]
    assert got == [(1, None), (2, Decimal("5.00")), (3, Decimal("5.00"))]


def test_ctr_is_exact_and_null_without_impressions(spark):
    ds = make_dataset(
        spark,
        campaigns=[campaign(1)],
        placements=[placement(10, 1, channel=1), placement(30, 1, channel=3)],
        performance_metrics=[
            fact(1, 10, D(2024, 1, 1), impressions=20000, clicks=201),
            fact(2, 30, D(2024, 1, 1), impressions=0, clicks=5),
        ],
        **base_dims(),
    )
    got = {r.channel_id: r.ctr_percent for r in reports.channel_ctr(ds).collect()}
    assert got == {1: Decimal("1.01"), 3: None}


def test_half_cent_rounds_away_from_zero(spark):
    # 1 click in 8 impressions is 12.5%; 1 in 16 is 6.25%; 1 in 1600 is 0.0625%.
    ds = make_dataset(
        spark,
        campaigns=[campaign(1)],
        placements=[placement(10, 1, channel=1), placement(30, 1, channel=3)],
        performance_metrics=[
            fact(1, 10, D(2024, 1, 1), impressions=1600, clicks=1),
            fact(2, 30, D(2024, 1, 1), impressions=16, clicks=1),
        ],
        **base_dims(),
    )
    got = {r.channel_id: r.ctr_percent for r in reports.channel_ctr(ds).collect()}
    assert got == {1: Decimal("0.06"), 3: Decimal("6.25")}


def test_average_revenue_is_rounded_once(spark):
    facts = [fact(1, 10, D(2024, 1, 1), revenue=Decimal("100.00"))] + [
        fact(i + 2, 10, D(2024, 1, 1) + dt.timedelta(days=i + 1), revenue=Decimal("0.00"))
        for i in range(20000)
    ]
    ds = make_dataset(spark, campaigns=[campaign(5)], placements=[placement(10, 5)],
                      performance_metrics=facts, **base_dims())
    row = reports.avg_revenue_for_campaign(ds, 5).collect()[0]
    assert row.avg_revenue == Decimal("0.00")


def test_all_null_bookings_stay_null_per_day_but_count_zero_per_channel(spark):
    ds = make_dataset(
        spark,
        campaigns=[campaign(1)],
        placements=[placement(10, 1, channel=1)],
        performance_metrics=[fact(1, 10, D(2024, 1, 1), bookings=None)],
        **base_dims(),
    )
    assert reports.campaign_daily_bookings(ds, 1).collect()[0].total_bookings is None
    assert reports.channel_bookings_by_campaign(ds, 1).collect()[0].total_bookings == 0


def test_vendor_name_match_is_exact_and_writable(spark, tmp_path):
    dims = base_dims()
    dims["media_vendors"] = [
        (1, "Same Name", None, None, None, None),
        (2, "Same Name", None, None, None, None),
        (3, "Same Name ", None, None, None, None),
    ]
    ds = make_dataset(spark, campaigns=[campaign(1), campaign(2)],
                      placements=[placement(10, 1, vendor=1), placement(11, 1, vendor=2),
                                  placement(12, 2, vendor=3)], **dims)
    out = reports.campaigns_by_vendor(ds, "Same Name")
    assert [(r.campaign_id, r.vendor_name) for r in out.collect()] == [(1, "Same Name")]
    out.write.parquet(str(tmp_path / "by_vendor"))


@pytest.mark.parametrize("email,ok", [
    ("sam@example.com", True),
    ("sam@mail.example.com", True),
    ("sam @example.com", False),
    ("sam@example.com\n", False),
    ("samexample.com", False),
    ("sam@@example.com", False),
    ("sam@examplecom", False),
    ("sam@example.com\x0b", False),
])
def test_vendor_email_shape(spark, email, ok):
    ds = make_dataset(spark, media_vendors=[(1, "V", None, email, None, None)])
    assert (rules.check_vendor_email(ds).count() == 0) is ok


def test_duration_rule_passes_null_video(spark):
    assets = [
        (1, "video", None, None, None, None, None, True),
        (2, "video", None, None, None, 0, None, True),
        (3, "image", None, None, None, 5, None, True),
        (4, "audio", None, None, None, None, None, True),
        (5, None, None, None, None, 5, None, True),
    ]
    ds = make_dataset(spark, creative_assets=assets)
    assert sorted(r.asset_id for r in rules.check_asset_duration(ds).collect()) == [2, 3]


def test_negative_measure_fails_beside_nulls(spark):
    ds = make_dataset(spark, performance_metrics=[
        (1, D(2024, 1, 1), None, -1, None, None, None, None, None, 10),
        (2, D(2024, 1, 1), None, None, None, None, None, None, None, 11),
    ])
    assert [r.metric_id for r in rules.check_nonnegative_metrics(ds).collect()] == [1]


def test_audit_counts_every_rule_even_when_clean(spark):
    ds = make_dataset(spark, **base_dims())
    audit = {r.rule: r.violations for r in rules.audit_integrity(ds).collect()}
    assert set(audit) == set(rules.AUDIT_ORDER)
    assert all(v == 0 for v in audit.values())


def test_close_leaves_null_status_alone(spark):
    ds = make_dataset(spark, campaigns=[
        campaign(1, status=None, end=D(2020, 1, 1)),
        campaign(2, status="active", end=D(2020, 1, 1)),
        campaign(3, status="closed", end=D(2020, 1, 1)),
        campaign(4, status="active", end=D(2030, 1, 1)),
    ])
    change = maintenance.close_ended_campaigns(ds, "2026-01-01")
    got = {r.campaign_id: (r.status, r.changed) for r in change.details["flagged"].collect()}
    assert got == {1: (None, False), 2: ("closed", True), 3: ("closed", False),
                   4: ("active", False)}


def test_budget_raise_is_exact_and_overflow_refuses(spark, tmp_path):
    ds = make_dataset(
        spark,
        campaigns=[campaign(1), campaign(2)],
        budget_allocations=[(1, Decimal("0.10"), "USD"), (2, Decimal("9999999999.99"), "USD")],
    )
    change = maintenance.bump_active_budgets(ds, "0.05")
    got = {r.campaign_id: r.amount_allocated for r in change.details["flagged"].collect()
           if r.campaign_id == 1}
    assert got == {1: Decimal("0.11")}
    with pytest.raises(ChangeRejected) as err:
        change.apply(str(tmp_path / "out"))
    assert err.value.rule == "numeric_overflow"
    assert not (tmp_path / "out").exists()


def test_raise_by_zero_still_counts_matches(spark):
    ds = make_dataset(spark, campaigns=[campaign(1), campaign(2, status="paused")],
                      budget_allocations=[(1, Decimal("0.00"), "USD"), (2, Decimal("5.00"), "EUR")])
    change = maintenance.bump_active_budgets(ds, "0")
    assert change.affected["budget_allocations"].count() == 1


def test_recent_bookings_window_has_no_upper_bound(spark):
    as_of = D(2026, 6, 1)
    ds = make_dataset(
        spark,
        campaigns=[campaign(1), campaign(2), campaign(3)],
        placements=[placement(10, 1), placement(20, 2), placement(30, 3)],
        budget_allocations=[(1, Decimal("10.00"), "USD"), (2, Decimal("10.00"), "USD"),
                            (3, Decimal("10.00"), "USD")],
        performance_metrics=[
            fact(1, 10, as_of - dt.timedelta(days=31), bookings=1),
            fact(2, 20, as_of - dt.timedelta(days=30), bookings=1),
            fact(3, 30, as_of + dt.timedelta(days=1), bookings=2),
            fact(4, 30, as_of + dt.timedelta(days=2), bookings=3),
        ],
        **base_dims(),
    )
    change = maintenance.bump_recently_booked_budgets(ds, as_of, 30, "0.10")
    got = {r.campaign_id: r.amount_allocated for r in change.details["flagged"].collect()}
    assert got == {1: Decimal("10.00"), 2: Decimal("11.00"), 3: Decimal("11.00")}


def test_delete_acts_only_where_predicate_is_true(spark):
    ds = make_dataset(spark, campaigns=[campaign(1, status=None), campaign(2, status="closed")])
    change = delete_cascade(ds, "campaigns", F.col("status") == "closed")
    assert [r.campaign_id for r in change.after["campaigns"].collect()] == [1]


def test_cascade_leaves_no_orphans_and_counts_per_table(spark):
    ds = make_dataset(
        spark,
        campaigns=[campaign(1, status="closed"), campaign(2)],
        placements=[placement(10, 1), placement(20, 2)],
        budget_allocations=[(1, Decimal("1.00"), "USD"), (2, Decimal("1.00"), "USD")],
        performance_metrics=[fact(1, 10, D(2024, 1, 1)), fact(2, 10, D(2024, 1, 2)),
                             fact(3, 20, D(2024, 1, 1))],
        **base_dims(),
    )
    change = delete_cascade(ds, "campaigns", F.col("status") == "closed")
    counts = {r.table_name: r.rows_affected for r in change.dry_run().collect()}
    assert counts == {"campaigns": 1, "channels": 0, "media_vendors": 0, "creative_assets": 0,
                      "placements": 1, "budget_allocations": 1, "performance_metrics": 2}
    assert rules.check_foreign_keys(change.after).count() == 0


def test_defaults_fill_omitted_columns_only(spark):
    ds = make_dataset(spark, creative_assets=[(5, "image", "t", None, None, None, None, True)])
    rows = spark.createDataFrame(
        [("image", "omitted", None), ("image", "given null", None)],
        "asset_type string, title string, dimensions string",
    )
    omitted = insert_rows(ds, "creative_assets", rows.select("asset_type", "title"),
                          now=T(2026, 7, 1), order_by=["title"])
    explicit = insert_rows(
        ds, "creative_assets",
        rows.withColumn("compliance_ok", F.lit(None).cast("boolean")),
        now=T(2026, 7, 1), order_by=["title"],
    )
    new = omitted.affected["creative_assets"].collect()
    assert {r.compliance_ok for r in new} == {True}
    assert {r.created_at for r in new} == {T(2026, 7, 1)}
    assert sorted(r.asset_id for r in new) == [6, 7]
    assert {r.compliance_ok for r in explicit.affected["creative_assets"].collect()} == {None}


def test_view_insert_refuses_null_status_that_table_allows(spark):
    ds = make_dataset(spark, campaigns=[campaign(1)])
    row = spark.createDataFrame(
        [("x", None, D(2024, 1, 1), D(2024, 2, 1))],
        "name string, status string, start_date date, end_date date",
    )
    plain = insert_rows(ds, "campaigns", row, order_by=["name"])
    through = insert_through_view(ds, ACTIVE_CAMPAIGNS, row, order_by=["name"])
    assert plain.rejection() is None
    assert through.rejection()[0] == "view_check"


def test_table_rules_come_before_the_view_check(spark):
    ds = make_dataset(
        spark,
        creative_assets=[(1, "video", "v", None, None, 30, T(2024, 1, 1), True)],
        budget_allocations=[(1, Decimal("5.00"), "USD")],
        campaigns=[campaign(1)],
    )
    zero = update_through_view(ds, VIDEO_ASSETS, F.col("asset_id") == 1,
                               {"duration_sec": F.lit(0)})
    negative = update_through_view(ds, USD_BUDGETS, F.col("campaign_id") == 1,
                                   {"amount_allocated": F.lit(-100).cast("decimal(12,2)")})
    assert zero.rejection()[0] == "asset_duration"
    assert negative.rejection()[0] == "budget_nonnegative"


def test_not_valid_rule_binds_touched_rows(spark):
    assets = [(1, "audio", "a", None, None, 30, None, True), (2, "image", "i", None, None, None,
                                                                None, True)]
    ds = make_dataset(spark, creative_assets=assets)
    audio = update_where(ds, "creative_assets", F.col("asset_id") == 1,
                         {"title": F.lit("new")})
    image = update_where(ds, "creative_assets", F.col("asset_id") == 2,
                         {"title": F.lit("new")})
    assert audio.rejection()[0] == "asset_duration"
    assert image.rejection() is None


def test_repeated_placement_day_rejects_the_batch(spark):
    ds = make_dataset(spark, performance_metrics=[fact(1, 10, D(2024, 1, 1))],
                      placements=[placement(10, 1)], campaigns=[campaign(1)], **base_dims())
    rows = spark.createDataFrame([(10, D(2024, 1, 1))], "placement_id bigint, stat_date date")
    change = insert_rows(ds, "performance_metrics", rows, order_by=["placement_id"])
    assert change.rejection()[0] == "unique_placement_day"


def test_add_rule_validates_stored_rows(spark):
    ds = make_dataset(spark, performance_metrics=[
        fact(1, 10, D(2024, 1, 1), bookings=3, requests=2),
        fact(2, 10, D(2024, 1, 2), bookings=None, requests=2),
    ])
    strict = rules.add_rule(ds, "performance_metrics", "within", "confirmed_bookings <= "
                            "booking_requests", validate=True)
    loose = rules.add_rule(ds, "performance_metrics", "within", "confirmed_bookings <= "
                           "booking_requests", validate=False)
    assert [tuple(r) for r in strict.report.collect()] == [("within", 1, False)]
    assert [tuple(r) for r in loose.report.collect()] == [("within", 1, True)]
    assert "within" in {r.name for r in loose.rules.rules}
    assert "within" not in {r.name for r in strict.rules.rules}


def test_audit_sample_is_bounded_per_rule(spark):
    assets = [(i, "audio", "a", None, None, 30, None, True) for i in range(1, 26)]
    ds = make_dataset(spark, creative_assets=assets)
    sample = rules.audit_samples(ds, per_rule=5).filter(F.col("rule") == "asset_duration")
    assert [r.row_key for r in sample.orderBy("row_key").collect()] == [1, 2, 3, 4, 5]
    audit = {r.rule: r.violations for r in rules.audit_integrity(ds).collect()}
    assert audit["asset_duration"] == 25


def test_vendor_terms_update_is_all_or_nothing(spark):
    # E-mail addresses are made up for the test.
    vendors = [(1, "A", None, "ok@example.com", None, None),
               (2, "B", None, "broken example.com", None, None),
               (3, "C", None, "x@example.com", None, "NET15")]
    ds = make_dataset(spark, media_vendors=vendors)
    change = update_where(ds, "media_vendors", F.col("billing_terms").isNull(),
                          {"billing_terms": F.lit("NET30")})
    assert change.affected["media_vendors"].count() == 2
    assert change.rejection() == ("vendor_email", "media_vendors", 2)
    clean = make_dataset(spark, media_vendors=[vendors[0], vendors[2]])
    applied = update_where(clean, "media_vendors", F.col("billing_terms").isNull(),
                           {"billing_terms": F.lit("NET30")})
    assert applied.rejection() is None
    got = {r.vendor_id: r.billing_terms for r in applied.after["media_vendors"].collect()}
    assert got == {1: "NET30", 3: "NET15"}


def test_nightly_run_does_not_raise_a_campaign_it_closes(spark):
    ds = make_dataset(
        spark,
        campaigns=[campaign(1, status="active", end=D(2020, 1, 1)),
                   campaign(2, status="active", end=D(2030, 1, 1))],
        budget_allocations=[(1, Decimal("100.00"), "USD"), (2, Decimal("100.00"), "USD")],
    )
    change = maintenance.nightly_maintenance(ds, "2026-01-01", "0.05")
    statuses = {r.campaign_id: r.status for r in change.after["campaigns"].collect()}
    amounts = {r.campaign_id: r.amount_allocated
               for r in change.after["budget_allocations"].collect()}
    assert statuses == {1: "closed", 2: "active"}
    assert amounts == {1: Decimal("100.00"), 2: Decimal("105.00")}
    assert {r.table_name: r.rows_affected for r in change.dry_run().collect()} == {
        "campaigns": 1, "budget_allocations": 1}
