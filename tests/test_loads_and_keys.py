"""Key assignment, raw-text parsing, the daily load and its continuous form."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adledger.functions.text import int_value, strict_date, trim_ascii, with_numeral
from adledger.operators import deliveries, intake
from adledger.operators.keys import assign_keys, rank_rows
from adledger.schema import METRIC_DELIVERIES, PERFORMANCE_METRICS
from adledger.sources.tables import read_table
from adledger.streaming.deliveries import MetricStream
from tests.conftest import scale_dir
from tests.helpers import D, T, campaign, longest_generated_method, make_dataset, placement


def test_ranks_equal_a_global_row_number(spark):
    df = read_table(spark, scale_dir("sf0.01"), "performance_metrics").select(
        "placement_id", "stat_date"
    )
    ranked = rank_rows(df, ["placement_id", "stat_date"], partitions=7)
    expected = df.withColumn("rn", F.row_number().over(Window.orderBy("placement_id",
                                                                       "stat_date")))
    joined = ranked.join(expected, ["placement_id", "stat_date"])
    assert joined.filter("_rank <> rn").count() == 0
    assert joined.count() == df.count()


def test_keys_do_not_depend_on_partitioning(spark):
    rows = spark.range(0, 500).select(
        (F.col("id") * 7919 % 500).alias("request_id"),
        F.lit("x").alias("payload"),
    )
    a = assign_keys(rows.repartition(3), "campaign_id", ["request_id"], 1000, partitions=2)
    b = assign_keys(rows.repartition(11), "campaign_id", ["request_id"], 1000, partitions=9)
    got_a = {r.request_id: r.campaign_id for r in a.collect()}
    got_b = {r.request_id: r.campaign_id for r in b.collect()}
    assert got_a == got_b
    assert sorted(got_a.values()) == list(range(1001, 1501))
    assert all(got_a[k] < got_a[k + 1] for k in range(499))


@pytest.mark.parametrize("text,value", [
    ("4500.505", Decimal("4500.51")), ("-0.001", Decimal("0.00")), ("1e5", Decimal("100000.00")),
    ("  800 ", Decimal("800.00")), ("2.675", Decimal("2.68")), ("0.0049999", Decimal("0.00")),
    ("9999999999.994", Decimal("9999999999.99")), ("9999999999.995", None),
    ("12,000", None), ("5.", None), ("-250", None), ("1e400", None), ("abc", None),
])
def test_budget_numerals_round_exactly(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    df, n = with_numeral(df, trim_ascii(F.col("t")), "t")
    row = df.select(n.in_money_range(False).alias("ok"), n.value().alias("v")).first()
    assert (row.v if row.ok else None) == value


def test_strict_dates_and_integers(spark):
    df = spark.createDataFrame(
        [("2024-02-29", "+5"), ("2023-02-29", " 7 "), ("2024-1-01", "2147483648"),
         ("2024-01-01\n", "٣"), ("", "-2147483648")],
        "d string, i string",
    )
    got = df.select(strict_date(F.col("d")).alias("d"),
                    int_value(trim_ascii(F.col("i")), True).alias("i")).collect()
    assert [(r.d, r.i) for r in got] == [
        (D(2024, 2, 29), 5), (None, 7), (None, None), (None, None), (None, -2147483648)
    ]


def test_intake_reasons_follow_check_order(spark):
    # Requests are made up for the test.
    rows = [
        (1, T(2026, 1, 1), "api", "", None, None, "2026-01-01", "2026-02-01", None, None, None,
         "10", "USD"),
        (2, T(2026, 1, 2), "api", "n", None, "Active", "2026-01-01", "2026-02-01", None, None,
         None, "10", "USD"),
        (3, T(2026, 1, 3), "api", "n", None, "", "2026", "2026-02-01", None, None, None, "10",
         "USD"),
        (4, T(2026, 1, 4), "api", "n", None, None, "2026-03-01", "2026-02-01", None, None, None,
         "10", "USD"),
        (5, T(2026, 1, 5), "api", "n", None, None, "2026-01-01", "2026-02-01", " Yes ", None,
         None, "1,000", "USD"),
        (6, T(2026, 1, 6), "api", "n", None, "paused", "2026-01-01", "2026-02-01", "maybe",
         None, None, "10", "USD"),
        (7, T(2026, 1, 7), "api", "n", None, None, "2026-01-01", "2026-01-01", "", None, None,
         "1.005e2", " EUR"),
        (8, T(2026, 1, 8), "api", "n", None, None, "2026-01-01", "2026-01-01", "", None, None,
         "1.005e2", "EUR"),
    ]
    ds = make_dataset(spark, campaigns=[campaign(40)], campaign_intake=rows)
    change, outcome = intake.load_requests(ds, ds["campaign_intake"])
    got = {r.request_id: (r.reason, r.campaign_id) for r in outcome.collect()}
    assert got == {
        1: ("missing_name", None), 2: ("bad_status", None), 3: ("bad_start_date", None),
        4: ("end_before_start", None), 5: ("bad_amount", None), 6: ("bad_ramp_up_phase", None),
        7: ("bad_currency", None), 8: (None, 41),
    }
    budget = change.affected["budget_allocations"].collect()[0]
    assert budget.amount_allocated == Decimal("100.50")
    new_campaign = change.affected["campaigns"].collect()[0]
    assert new_campaign.ramp_up_phase is None and new_campaign.status is None


def _lines(spark, rows):
    return spark.createDataFrame(rows, METRIC_DELIVERIES)


def _line(batch, line, at, pid, day="2024-01-01", impressions="10", revenue="1.50"):
    return (batch, line, 7, at, pid, day, impressions, "1", "", " ", None, "0", revenue)


def test_latest_arrival_wins_and_bad_lines_are_quarantined(spark):
    ds = make_dataset(
        spark,
        campaigns=[campaign(1)],
        placements=[placement(10, 1), placement(11, 1)],
        performance_metrics=[(5, D(2024, 1, 1), 1, 1, 1, 1, 1, 1, Decimal("9.99"), 10),
                             (6, D(2024, 1, 2), 2, 2, 2, 2, 2, 2, Decimal("1.00"), 10)],
    )
    lines = _lines(spark, [
        _line(1, 2, T(2024, 1, 5), 10, impressions="100"),
        _line(1, 2, T(2024, 1, 5), 10, impressions="100"),
        _line(2, 2, T(2024, 1, 9), 10, impressions="300"),
        _line(3, 2, T(2024, 1, 7), 10, impressions="200"),
        _line(3, 3, T(2024, 1, 7), 11, impressions="7"),
        _line(3, 4, T(2024, 1, 7), None),
        _line(3, 5, T(2024, 1, 7), 99),
        _line(3, 6, T(2024, 1, 7), 11, day="2024-02-30"),
        _line(3, 7, T(2024, 1, 7), 11, impressions="-4"),
        _line(3, 8, T(2024, 1, 7), 11, revenue="1.234"),
        _line(4, 2, T(2024, 1, 20), 11, impressions="1e3"),
    ])
    bad = {(r.batch_id, r.line_no): r.reason for r in
           deliveries.quarantine(lines, ds["placements"]).collect()}
    assert bad == {(3, 4): "missing_placement", (3, 5): "unknown_placement",
                   (3, 6): "bad_date", (3, 7): "bad_measure", (3, 8): "bad_revenue",
                   (4, 2): "bad_measure"}
    out = deliveries.upsert(ds["performance_metrics"], lines, ds["placements"])
    got = {(r.placement_id, r.stat_date): (r.metric_id, r.impressions, r.engagements, r.revenue)
           for r in out.metrics.collect()}
    assert got == {
        (10, D(2024, 1, 1)): (5, 300, None, Decimal("1.50")),
        (10, D(2024, 1, 2)): (6, 2, 2, Decimal("1.00")),
        (11, D(2024, 1, 1)): (7, 7, None, Decimal("1.50")),
    }


def test_stream_in_any_split_equals_the_batch_load(spark):
    root = scale_dir("sf0.001")
    lines = read_table(spark, root, "metric_deliveries")
    metrics = read_table(spark, root, "performance_metrics")
    placements = read_table(spark, root, "placements")
    batch = deliveries.upsert(metrics, lines, placements).metrics
    known = {r.metric_id for r in metrics.collect()}

    def content(df):
        """All rows without the ids of new placement-days, which must be distinct and above the stored ones."""
        rows = df.collect()
        new = [r.metric_id for r in rows if r.metric_id not in known]
        assert len(set(new)) == len(new) and min(new) > max(known)
        return sorted(((r.metric_id if r.metric_id in known else 0, *r[1:]) for r in rows), key=str)

    expected = content(batch)

    scratch = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(scratch, "incoming")
    # Newest files first: late lines must still lose to newer ones already applied.
    by_arrival = lines.withColumn("part", F.dense_rank().over(
        Window.orderBy(F.col("received_at").desc())) % 4)
    for part in range(4):
        by_arrival.filter(F.col("part") == part).drop("part").write.parquet(
            os.path.join(source, f"part={part}x")
        )
    stream = MetricStream(spark, os.path.join(scratch, "state"), metrics, placements)
    first = stream.run(os.path.join(source, "*"), max_files_per_trigger=1)
    assert content(first) == expected
    ids = sorted(tuple(r) for r in first.collect())
    # A restart on the same state finds nothing new and keeps the same table.
    again = MetricStream(spark, os.path.join(scratch, "state"), metrics, placements)
    rerun = again.run(os.path.join(source, "*"), max_files_per_trigger=1)
    assert sorted(tuple(r) for r in rerun.collect()) == ids


def test_check_types_reports_each_field_once(spark):
    lines = _lines(spark, [
        (1, 2, 7, T(2024, 1, 1), 10, " 2024-01-01", " +5 ", "x", "", None, "2147483648", "0",
         "-12.345"),
        (1, 2, 7, T(2024, 1, 1), 10, " 2024-01-01", " +5 ", "x", "", None, "2147483648", "0",
         "-12.345"),
        (1, 3, 7, T(2024, 1, 1), 10, "2024-01-01", "1", "1", "1", "1", "1", "1",
         "99999999999"),
    ])
    got = sorted((r.line_no, r.column_name) for r in deliveries.check_types(lines).collect())
    assert got == [(2, "booking_requests"), (2, "clicks"), (2, "stat_date"), (3, "revenue")]


def test_performance_metrics_schema_is_kept(spark):
    root = scale_dir("sf0.001")
    out = deliveries.upsert(read_table(spark, root, "performance_metrics"),
                            read_table(spark, root, "metric_deliveries"),
                            read_table(spark, root, "placements"))
    assert [f.name for f in out.metrics.schema.fields] == PERFORMANCE_METRICS.fieldNames()
    assert out.metrics.count() == out.metrics.select("placement_id", "stat_date").distinct().count()


@pytest.mark.parametrize("text,value,ok", [
    ("2147483647", 2147483647, True),
    ("2147483648", None, False),
    ("9999999999", None, False),
    (" 0000000000012 ", 12, True),
    ("000", 0, True),
    ("  ", None, True),
    ("", None, True),
    ("+5", None, False),
    ("١٢", None, False),
])
def test_measure_bounds_in_the_daily_load(spark, text, value, ok):
    lines = _lines(spark, [_line(1, 2, T(2024, 1, 1), 10, impressions=text)])
    row = deliveries.typed_lines(lines).first()
    assert row.impressions == value
    assert (row.local_reason is None) is ok


def test_typing_of_delivered_lines_stays_small_enough_for_the_jvm_to_compile(spark, sf001):
    typed = deliveries.typed_lines(read_table(spark, sf001, "metric_deliveries"))
    # The JVM only interprets methods of 8000 bytecodes or more, which is several times slower.
    assert longest_generated_method(typed) < 8000
