"""Pausing campaigns, planning a year and incremental backups, each run to its stored result."""

from __future__ import annotations

import re
from decimal import Decimal as M

import pytest
from pyspark.sql import functions as F

from adledger.operators import planning
from adledger.operators.changes import insert_rows, update_where
from adledger.plans import maintenance as jobs
from adledger.schema import Dataset
from adledger.session import new_run_dir
from adledger.sources.tables import STARTED, UnfinishedWrite, load_dataset, write_dataset
from tests.helpers import D, base_dims, campaign, fact, make_dataset, placement


def rows_by(df, key):
    return {r[key]: tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def spent(spark):
    return make_dataset(
        spark,
        campaigns=[campaign(1), campaign(2), campaign(3, status="planned"), campaign(4), campaign(5), campaign(6)],
        placements=[placement(10, 1), placement(11, 1), placement(20, 2), placement(30, 3), placement(60, 6)],
        budget_allocations=[(1, M("10.00"), "usd"), (2, M("10.00"), "USD"), (3, M("1.00"), "USD"),
                            (4, M("-1.00"), "USD"), (5, M("0.00"), "USD"), (6, M("1.00"), "XXX")],
        exchange_rates=[("USD", D(2020, 1, 1), M("1.000000"))],
        placement_spend=[
            (10, D(2024, 1, 1), M("6.00")), (10, D(2024, 1, 1), M("6.00")), (11, D(2024, 1, 2), M("5.00")),
            (10, D(2024, 1, 3), M("-4.00")), (10, D(2024, 1, 5), M("9.00")), (20, D(2024, 1, 1), M("10.00")),
            (20, D(2024, 2, 1), M("1.00")), (30, D(2024, 1, 1), M("5.00")), (60, D(2024, 1, 1), M("5.00")),
        ],
    )


def test_only_active_campaigns_over_budget_are_paused(spark, spent):
    change = planning.pause_overspent_campaigns(spent, "2024-01-31")
    assert rows_by(change.details["overspent"], "campaign_id") == {
        1: (1, M("10.00"), M("16.00"), D(2024, 1, 2)),
        4: (4, M("-1.00"), M("0.00"), None),
    }
    assert [r.rows_affected for r in change.dry_run().collect()] == [2]
    after = change.apply(new_run_dir(spark, "pause"))
    assert {r.campaign_id: r.status for r in after["campaigns"].collect()} == {
        1: "paused", 2: "active", 3: "planned", 4: "paused", 5: "active", 6: "active"}
    assert planning.pause_overspent_campaigns(after, "2024-01-31").details["overspent"].isEmpty()
    assert [r.campaign_id for r in planning.pause_overspent_campaigns(after, "2024-02-01").details["overspent"].collect()] == [2]


def test_a_year_is_copied_without_the_campaigns_that_break_a_rule(spark):
    root = new_run_dir(spark, "year")
    write_dataset(make_dataset(
        spark,
        **base_dims(),
        campaigns=[
            campaign(1, status="closed", start=D(2025, 1, 1), end=D(2025, 12, 31)),
            campaign(2, start=D(2025, 6, 1), end=D(2025, 5, 1)),  # ends before it starts
            campaign(3, start=D(2025, 6, 1), end=D(2025, 7, 1)),  # one flight names no known vendor
            campaign(4, start=D(2025, 6, 1), end=D(2025, 7, 1)),  # a currency that is not in capitals
            campaign(5, start=D(2025, 6, 1), end=D(2025, 7, 1)),  # neither budget nor flights
            campaign(6, start=D(2024, 12, 31), end=D(2025, 7, 1)),
        ],
        placements=[placement(10, 1, start=D(2025, 1, 1), end=D(2025, 1, 1)), placement(11, 1), placement(12, 3),
                    placement(13, 3, vendor=8), placement(14, 6), placement(15, 40)],
        budget_allocations=[(1, M("5.00"), "EUR"), (4, M("5.00"), "eur"), (6, M("5.00"), "EUR")],
        performance_metrics=[fact(1, 10, D(2025, 1, 1)), fact(2, 90, D(2025, 1, 1))],
    ), root)
    report = rows_by(jobs.plan_next_year(spark, root), "source_campaign_id")
    assert {key: row[1] for key, row in report.items()} == {1: True, 2: False, 3: False, 4: False, 5: True}
    assert report[1] == (1, True, 41, D(2025, 12, 31), D(2026, 12, 30), M("5.00"), 2)
    assert report[5][3:] == (D(2026, 5, 31), D(2026, 6, 30), None, 0)
    assert report[3] == (3, *[False], *[None] * 5)

    change = planning.plan_next_year(load_dataset(spark, root))
    assert {tuple(r) for r in change.details["refused"].collect()} == {
        (2, "campaigns", "campaign_dates"), (3, "placements", "foreign_key"),
        (4, "budget_allocations", "currency_format")}
    after = change.apply(new_run_dir(spark, "year_after"))
    new = [tuple(r) for r in after["placements"].where("campaign_id = 41").orderBy("placement_id").collect()]
    # Placement 90 is gone, but a result still names it.
    assert new == [(91, 41, 1, 1, 1, D(2025, 12, 31), D(2025, 12, 31)), (92, 41, 1, 1, 1, D(2024, 12, 30), D(2025, 1, 30))]
    copies = after["campaigns"].where("campaign_id > 6").collect()
    assert {(r.status, r.name, r.season) for r in copies} == {("planned", "c", "Summer")} and len(copies) == 2
    assert after["performance_metrics"].count() == 2


def test_a_write_cut_short_is_not_read(spark):
    ds = make_dataset(spark, campaigns=[campaign(1)])
    root = new_run_dir(spark, "cut_short")
    update_where(ds, "campaigns", F.lit(True), {"status": F.lit("closed")}).apply(root)
    assert load_dataset(spark, root, ["campaigns"])["campaigns"].first().status == "closed"
    half = new_run_dir(spark, "cut_short")
    write_dataset(Dataset({"campaigns": ds["campaigns"]}), half)
    spark.range(1).write.json(f"{half}/{STARTED}")
    with pytest.raises(UnfinishedWrite):
        load_dataset(spark, half, ["campaigns"])


def test_an_insert_reads_facts_of_its_own_days_only(spark):
    root = new_run_dir(spark, "days")
    write_dataset(make_dataset(spark, **base_dims(), campaigns=[campaign(1)], placements=[placement(1, 1)],
                               performance_metrics=[fact(1, 1, D(2024, 1, 1)), fact(2, 1, D(2024, 2, 1))]), root)
    ds = load_dataset(spark, root)
    new = spark.createDataFrame([(1, D(2024, 2, 1)), (1, D(2024, 3, 1))], "placement_id bigint, stat_date date")
    change = insert_rows(ds, "performance_metrics", new, order_by=["stat_date"])
    assert change.rejection() == ("unique_placement_day", "performance_metrics", 3)
    plan = change.violations._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Filter .*stat_date#\d+ >= 2024-02-01.*\n.*Relation", plan)
