"""What a job's second run finds of the first: applied files, the summary, rules and snapshots."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adledger.operators.changes import insert_rows, open_dataset
from adledger.operators.rules import DEFAULT_RULES, RowRule, store_rules, stored_rules
from adledger.plans import deliveries, maintenance, view_changes
from adledger.schema import SCHEMAS
from adledger.sources.tables import table_path, write_dataset
from adledger.streaming.deliveries import MetricStream
from adledger.streaming.summary import CampaignSummary, summarise
from tests.helpers import D, T, base_dims, campaign, fact, make_dataset, money, placement


@pytest.fixture
def ds(spark):
    return make_dataset(
        spark, **base_dims(), campaigns=[campaign(1), campaign(2)],
        placements=[placement(10, 1), placement(11, 1), placement(20, 2)],
        performance_metrics=[
            fact(5, 10, D(2024, 1, 1), 1, revenue=money("1.50")), fact(6, 11, D(2024, 1, 1), 2),
            fact(7, 20, D(2024, 1, 1), 4), fact(8, 20, D(2024, 2, 1), 8)],
    )


def lines(spark, *rows):
    full = [(batch, 2, 1, T(2024, 3, batch), pid, day, n, "", "", "", "", "", "") for batch, pid, day, n in rows]
    return spark.createDataFrame(full, SCHEMAS["metric_deliveries"])


def summary_of(load):
    return {(r.campaign_id, str(r.stat_date)): (r.impressions, r.revenue, r.refreshed)
            for r in CampaignSummary(load).refresh().collect()}


def test_files_are_applied_once_and_the_summary_follows(spark, ds, tmp_path):
    def load():
        return MetricStream(spark, str(tmp_path), ds["performance_metrics"], ds["placements"])

    delivered = lines(spark, (1, 10, "2024-01-01", "100"), (2, 99, "2024-01-01", "7"), (3, 11, "2024-01-09", "x"))
    load().load_files(delivered)
    expected = {
        (1, "2024-01-01"): (102, None, True),
        (2, "2024-01-01"): (4, None, False),
        (2, "2024-02-01"): (8, None, False),
    }
    assert summary_of(load()) == expected
    commits = load().commits().count(), CampaignSummary(load()).commits().count()
    load().load_files(delivered.unionAll(delivered))
    assert summary_of(load()) == expected
    assert (load().commits().count(), CampaignSummary(load()).commits().count()) == commits

    more = delivered.unionAll(lines(spark, (4, 20, "2024-02-01", "9"), (5, 20, "2024-02-02", "3"), (6, 10, "2024-01-01", "50")))
    load().load_files(more)
    found = summary_of(load())
    assert found == expected | {
        (1, "2024-01-01"): (52, None, True), (2, "2024-02-01"): (9, None, True), (2, "2024-02-02"): (3, None, True)}
    afresh = summarise(load().current(), ds["placements"], False).collect()
    assert {(r.campaign_id, str(r.stat_date)): r.impressions for r in afresh} == {k: v[0] for k, v in found.items()}
    assert {r.metric_id for r in load().current().collect()} == {5, 6, 7, 8, 9}


def test_deleting_days_rewrites_their_month_only(spark, ds, tmp_path):
    load = MetricStream(spark, str(tmp_path), ds["performance_metrics"], ds["placements"])
    load.bootstrap()
    assert load.delete_where((F.col("placement_id") == 20) & (F.col("stat_date") < "2024-02-01")) == 1
    written = sorted({name for folder, _, _ in os.walk(tmp_path / "tables") if "=" in (name := os.path.basename(folder))})
    counts = [sum(name in folders for _, folders, _ in os.walk(tmp_path / "tables")) for name in written]
    assert dict(zip(written, counts, strict=True)) == {"stat_month=2024-01": 2, "stat_month=2024-02": 1}
    assert load.delete_where(F.col("stat_date") == "2024-02-01") == 1
    assert load.delete_where(F.col("impressions") > 1000) == 0
    assert sorted(r.metric_id for r in load.current().collect()) == [5, 6]


def test_jobs_keep_their_state_beside_the_shared_folder(spark, ds, tmp_path):
    root = str(tmp_path)
    write_dataset(ds, root)
    lines(spark, (1, 10, "2024-01-01", "100")).write.parquet(table_path(root, "metric_deliveries"))
    first = sorted(map(str, deliveries.ingest_metric_deliveries(spark, root).collect()))
    assert sorted(map(str, deliveries.ingest_metric_deliveries(spark, root).collect())) == first
    assert sorted(map(str, deliveries.stream_metric_deliveries(spark, root).collect())) == first
    assert deliveries.refresh_campaign_summary(spark, root).where("refreshed").count() == 1
    # Newly stored facts start anew.
    ds["performance_metrics"].where("metric_id = 8").write.mode("append").parquet(table_path(root, "performance_metrics"))
    assert deliveries.ingest_metric_deliveries(spark, root).count() == 5


def test_an_added_rule_binds_the_changes_of_later_runs(spark, ds, tmp_path):
    root = str(tmp_path)
    write_dataset(ds, root)
    assert stored_rules(spark, root) == DEFAULT_RULES
    short = DEFAULT_RULES.with_rule(RowRule("short_names", "campaigns", "length(name) < 3"))
    store_rules(spark, root, short)
    store_rules(spark, root, short.with_rule(RowRule("no_closing", "campaigns", "status <> 'closed'", validated=False)))
    rows = spark.createDataFrame([("long", D(2024, 1, 1), D(2024, 1, 2))], "name string, start_date date, end_date date")
    assert insert_rows(open_dataset(spark, root), "campaigns", rows).rejection()[0] == "short_names"
    # Both campaigns ended long ago, but closing them is refused, and the report says so.
    assert {tuple(r)[1:] for r in maintenance.close_ended_campaigns(spark, root).collect()} == {("active", False)}


def test_refused_inserts_report_no_rows(spark, tmp_path):
    assets = [(1, "video", "t", "/v", "1x1", None, T(2024, 1, 1), True), (2, "video", "t", "/v", "0x1", 5, T(2024, 1, 1), True)]
    ds = make_dataset(spark, **base_dims() | {"creative_assets": assets})
    write_dataset(ds, str(tmp_path))
    assert view_changes.insert_assets_with_defaults(spark, str(tmp_path)).count() == 0


def test_bulk_writes_break_the_rule_they_are_named_for(spark, ds, tmp_path):
    write_dataset(ds, str(tmp_path))
    found = {r.write_name: tuple(r)[1:] for r in view_changes.checked_write_cases(spark, str(tmp_path)).collect()}
    assert found == {
        "early_end": (2, False, "campaign_dates"),
        "no_parent": (3, False, "foreign_key"),
        "stored_day": (4, False, "unique_placement_day"),
        "day_twice": (6, False, "unique_placement_day"),
        "moved_day": (4, False, "unique_placement_day"),
        "new_parent_key": (2, False, "foreign_key"),
        "new_day": (3, True, None),
    }
