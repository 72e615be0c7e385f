"""Strict CSV loads, catalog tables, and parents inserted with their children."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adledger.operators.changes import insert_with_children
from adledger.operators.views import ACTIVE_CAMPAIGNS
from adledger.sources.csv_load import LoadRefused, load_csv, read_csv_text, typed_from_text
from adledger.sources.tables import create_tables, load_dataset
from tests.conftest import scale_dir
from tests.helpers import D, T, campaign, longest_generated_method, make_dataset

CAMPAIGNS_HEADER = (
    "campaign_id,name,objective,status,start_date,end_date,ramp_up_phase,season,target_region\n"
)


def _csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "rows.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_csv_keeps_null_apart_from_empty_text_and_reads_booleans(spark):
    # Rows are made up for the test; the second has a quoted empty objective and a
    # multi-line name, and a CRLF line end.
    path = _csv(
        CAMPAIGNS_HEADER
        + "1,Spring – Lisbon,,active,2024-01-01,2024-02-01,t,Spring,Europe\r\n"
        + '2,"Two\nlines","",,2024-03-01,2024-03-01,FALSE,, Asia \n'
    )
    rows = {r.campaign_id: r for r in load_csv(spark, "campaigns", path).collect()}
    assert rows[1].objective is None and rows[1].ramp_up_phase is True
    assert rows[2].objective == "" and rows[2].status is None
    assert rows[2].name == "Two\nlines" and rows[2].target_region == " Asia "
    assert rows[2].end_date == D(2024, 3, 1) and rows[2].ramp_up_phase is False


@pytest.mark.parametrize("bad_line,column", [
    ("3,x,,active,2024-02-30,2024-03-01,t,,\n", "start_date"),
    ("3,x,,active,2024,2024-03-01,t,,\n", "start_date"),
    ("3x,x,,active,2024-01-01,2024-03-01,t,,\n", "campaign_id"),
    ("3,x,,active,2024-01-01,2024-03-01,maybe,,\n", "ramp_up_phase"),
])
def test_one_bad_row_fails_the_load(spark, bad_line, column):
    path = _csv(CAMPAIGNS_HEADER + "1,a,,active,2024-01-01,2024-02-01,t,,\n" + bad_line)
    with pytest.raises(LoadRefused) as err:
        load_csv(spark, "campaigns", path)
    assert err.value.column == column


def test_csv_money_rounds_exactly_and_checks_width(spark):
    header = "campaign_id,amount_allocated,currency\n"
    ok = load_csv(spark, "budget_allocations", _csv(header + "1,10.005,USD\n2,1e3,EUR\n"))
    assert {r.campaign_id: r.amount_allocated for r in ok.collect()} == {
        1: Decimal("10.01"), 2: Decimal("1000.00")
    }
    with pytest.raises(LoadRefused):
        load_csv(spark, "budget_allocations", _csv(header + "1,10,EURO\n"))
    with pytest.raises(LoadRefused):
        load_csv(spark, "budget_allocations", _csv(header + "1,99999999999,USD\n"))


def test_timestamps_keep_microseconds(spark):
    header = ("asset_id,asset_type,title,url_or_path,dimensions,duration_sec,created_at,"
              "compliance_ok\n")
    path = _csv(header + "1,video,t,/a,1x1,30,2024-01-02 03:04:05.123456,yes\n"
                + "2,image,t,/b,,,2024-01-02 03:04:05,\n")
    rows = {r.asset_id: r for r in load_csv(spark, "creative_assets", path).collect()}
    assert rows[1].created_at == T(2024, 1, 2, 3, 4, 5, 123456) and rows[1].compliance_ok
    assert rows[2].created_at == T(2024, 1, 2, 3, 4, 5) and rows[2].compliance_ok is None


def test_catalog_tables_scan_by_name(spark):
    created = create_tables(spark, "adledger_test", scale_dir("sf0.001"))
    assert "adledger_test.campaigns" in created
    direct = load_dataset(spark, scale_dir("sf0.001"))["campaigns"].count()
    assert spark.table("adledger_test.campaigns").count() == direct


def test_parents_and_children_are_linked_and_checked_together(spark):
    ds = make_dataset(spark, campaigns=[campaign(7)])
    parents = spark.createDataFrame(
        [("r1", "First", "active", D(2024, 1, 1), D(2024, 2, 1)),
         ("r2", "Second", "active", D(2024, 1, 1), D(2024, 2, 1))],
        "link string, name string, status string, start_date date, end_date date",
    )
    children = spark.createDataFrame(
        [("r1", Decimal("10.00"), "USD"), ("r2", Decimal("20.00"), "EUR")],
        "link string, amount_allocated decimal(12,2), currency string",
    )
    change = insert_with_children(ds, "campaigns", parents, "budget_allocations", children,
                                  link="link", order_by=["link"], view=ACTIVE_CAMPAIGNS)
    assert change.rejection() is None
    budgets = {r.campaign_id: r.amount_allocated
               for r in change.affected["budget_allocations"].collect()}
    assert budgets == {8: Decimal("10.00"), 9: Decimal("20.00")}
    bad_children = children.withColumn("amount_allocated", F.lit(-1).cast("decimal(12,2)"))
    refused = insert_with_children(ds, "campaigns", parents, "budget_allocations",
                                   bad_children, link="link", order_by=["link"])
    assert refused.rejection()[0] == "budget_nonnegative"


def test_views_register_twice_and_named_queries_bind_arguments(spark):
    from adledger.functions import sql
    from adledger.operators import reports, views

    ds = load_dataset(spark, scale_dir("sf0.001"))
    first = sorted(tuple(r) for r in views.register_views(spark, ds).collect())
    second = sorted(tuple(r) for r in views.register_views(spark, ds).collect())
    assert first == second
    assert spark.table("usd_budgets").count() == views.usd_budgets(ds).count()
    by_name = sql.run_named_query(spark, ds, "channel_stats", channel_id=3).collect()
    direct = reports.channel_stats(ds, 3).collect()
    assert [tuple(r) for r in by_name] == [tuple(r) for r in direct]
    # A value that looks like SQL stays a value when bound as a parameter.
    hostile = sql.run_named_query(spark, ds, "campaigns_by_vendor",
                                  vendor_name="x' OR '1'='1").collect()
    assert hostile == []


@pytest.mark.parametrize("row", ["3,10.00", "3,10.00,USD,more"])
@pytest.mark.parametrize("quoted_newlines", [True, False])
def test_short_and_long_rows_fail_the_load(spark, row, quoted_newlines):
    path = _csv(f"campaign_id,amount_allocated,currency\n1,5.00,USD\n{row}\n")
    with pytest.raises(LoadRefused):
        load_csv(spark, "budget_allocations", path, quoted_newlines)


def test_parsing_of_results_stays_small_enough_for_the_jvm_to_compile(spark):
    path = _csv("metric_id,stat_date,impressions,clicks,engagements,reach,booking_requests,"
                "confirmed_bookings,revenue,placement_id\n")
    typed = typed_from_text(read_csv_text(spark, "performance_metrics", path, False), "performance_metrics")
    # The JVM only interprets methods of 8000 bytecodes or more, which is several times slower.
    assert longest_generated_method(typed) < 8000


def test_csv_reads_the_smallest_key_and_amounts_with_exponents(spark):
    # Rows are made up for the test.
    path = _csv("campaign_id,amount_allocated,currency\n"
                "-9223372036854775808,1.005,USD\n2, -5e-3 ,USD\n3,1e-999999999,USD\n4,0e999999999,USD\n")
    rows = {r.campaign_id: r.amount_allocated for r in load_csv(spark, "budget_allocations", path).collect()}
    assert rows == {-2**63: Decimal("1.01"), 2: Decimal("-0.01"), 3: Decimal(0), 4: Decimal(0)}
    too_large = _csv("campaign_id,amount_allocated,currency\n5,1e999999999,USD\n")
    with pytest.raises(LoadRefused):
        load_csv(spark, "budget_allocations", too_large)
