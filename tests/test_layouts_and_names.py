"""Files that lookups skip, joins without a shuffle, column statistics, CSV files in order, named reports."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from adledger.functions.sql import NAMED_REPORTS, run_named_query
from adledger.operators import reports
from adledger.operators.rules import check_foreign_keys
from adledger.sources.csv_load import load_files
from adledger.sources.layout import bucket_by_placement, write_interleaved
from adledger.sources.tables import load_dataset, write_dataset
from tests.helpers import D, base_dims, campaign, fact, make_dataset, placement


def test_both_lookups_read_few_files(spark, tmp_path):
    path = str(tmp_path / "placements")
    rows = spark.range(20_000).select(
        F.col("id").alias("placement_id"),
        F.pmod(F.xxhash64("id"), F.lit(500)).alias("campaign_id"),
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.pmod(F.hash("id"), F.lit(60))).cast("long").alias("vendor_id"),
    )
    write_interleaved(rows, ["campaign_id", "vendor_id"], path, files=64)
    stored = spark.read.parquet(path)
    assert stored.count() == 20_000 and stored.columns == rows.columns
    extremes = [f(c).alias(f"{f.__name__}_{c}") for c in ("campaign_id", "vendor_id") for f in (F.min, F.max)]
    files = stored.groupBy(F.input_file_name()).agg(*extremes).collect()
    for column, values in (("campaign_id", range(500)), ("vendor_id", range(60))):
        read = [sum(f[f"min_{column}"] <= value <= f[f"max_{column}"] for f in files) for value in values]
        assert len(files) > 50 and sum(read) / len(read) <= len(files) / 4, column


def test_bucketed_results_are_summed_and_joined_where_they_lie(spark, sf001):
    ds = load_dataset(spark, sf001)
    bucketed = bucket_by_placement(spark, ds, f"b{uuid.uuid4().hex}", buckets=4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = reports.top_campaign_revenue(bucketed)
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(campaign_id" in plan and "hashpartitioning(placement_id" not in plan
        assert report.collect() == reports.top_campaign_revenue(ds).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_references_are_checked_in_one_pass_over_each_child(spark):
    ds = make_dataset(
        spark, **base_dims(), campaigns=[campaign(1)],
        placements=[placement(10, 1), placement(11, 2, channel=9, vendor=1)],
        performance_metrics=[fact(1, 10, D(2024, 1, 1)), fact(2, 12, D(2024, 1, 1))])
    found = check_foreign_keys(ds)
    assert {tuple(r) for r in found.collect()} == {
        ("placements", "campaign_id", 11, 2), ("placements", "channel_id", 11, 9),
        ("performance_metrics", "placement_id", 2, 12)}


def test_a_bad_file_leaves_no_rows_and_fails_its_children(spark, tmp_path):
    # Made-up files: the second campaign has a status outside the list.
    header = "campaign_id,name,objective,status,start_date,end_date,ramp_up_phase,season,target_region\n"
    good = header + "1,a,,active,2024-01-02,2024-01-01,t,,\n"
    files = {
        "campaigns": good + "2,b,,archived,2024-01-01,2024-01-02,t,,\n",
        "channels": "channel_id,channel_name,subtype,rate_model\n1,Search,,CPC\n",
        "budget_allocations": "campaign_id,amount_allocated,currency\n1,5.00,usd\n",
    }

    def load(name: str) -> dict:
        paths = {}
        for table, text in files.items():
            paths[table] = str(tmp_path / f"{name}-{table}.csv")
            with open(paths[table], "w", encoding="utf-8") as file:
                file.write(text)
        return load_files(spark, paths, str(tmp_path / name))

    assert load("bad") == {"campaigns": "campaign_status", "channels": None, "budget_allocations": "foreign_key"}
    assert [p.name for p in (tmp_path / "bad").iterdir()] == ["channels.parquet"]
    files["campaigns"] = good  # Its dates are in the wrong order, which a first load allows.
    assert set(load("good").values()) == {None}
    assert load_dataset(spark, str(tmp_path / "good"), ["budget_allocations"])["budget_allocations"].count() == 1


def test_every_report_runs_by_name(spark, sf001):
    ds = load_dataset(spark, sf001)
    for name, report in NAMED_REPORTS.items():
        assert run_named_query(spark, ds, name).columns == report(ds).columns
    three = run_named_query(spark, ds, "list_active_campaigns", n=3).collect()
    assert three == reports.list_active_campaigns(ds, n=3).collect() and len(three) == 3
    assert run_named_query(spark, ds, "channel_stats", channel_id=2).collect() == reports.channel_stats(ds, 2).collect()
    with pytest.raises(KeyError):
        run_named_query(spark, ds, "no_such_report")


def test_a_written_dataset_reads_back(spark, tmp_path):
    ds = make_dataset(spark, **base_dims())
    write_dataset(ds, str(tmp_path))
    assert load_dataset(spark, str(tmp_path))["channels"].count() == 2
