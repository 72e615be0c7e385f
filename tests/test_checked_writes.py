"""What changes refuse and write, and what the daily load keeps when it is stopped."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adledger.operators import deliveries
from adledger.operators.changes import delete_cascade, insert_rows, update_where
from adledger.schema import SCHEMAS
from adledger.streaming.deliveries import MetricStream
from tests.helpers import D, T, base_dims, campaign, fact, make_dataset, placement


@pytest.fixture
def ds(spark):
    return make_dataset(
        spark, **base_dims(), campaigns=[campaign(1), campaign(2)],
        placements=[placement(10, 1), placement(11, 1)],
        performance_metrics=[fact(5, 10, D(2024, 1, 1), 1), fact(6, 10, D(2024, 1, 2), 2)],
    )


def _broken(change):
    return {(r.table_name, r.rule, r.row_key) for r in change.violations.collect()}


def test_an_insert_may_not_repeat_a_placement_day(spark, ds):
    rows = spark.createDataFrame(
        [fact(7, 11, D(2024, 1, 1)), fact(8, 11, D(2024, 1, 1)), fact(9, 10, D(2024, 1, 2)),
         fact(10, 11, D(2024, 1, 3))], SCHEMAS["performance_metrics"])
    change = insert_rows(ds, "performance_metrics", rows)
    assert _broken(change) == {("performance_metrics", "unique_placement_day", k) for k in (7, 8, 9)}


def test_an_update_may_not_make_a_placement_day_twice(ds):
    second = F.col("metric_id") == 6
    moved = update_where(ds, "performance_metrics", second, {"stat_date": F.lit(D(2024, 1, 1))})
    assert _broken(moved) == {("performance_metrics", "unique_placement_day", 6)}
    assert not _broken(update_where(ds, "performance_metrics", second, {"stat_date": F.lit(D(2024, 1, 9))}))


def test_an_update_of_a_key_may_not_leave_orphans_or_repeats(ds):
    first = F.col("campaign_id") == 1
    orphaned = {("placements", "foreign_key", 10), ("placements", "foreign_key", 11)}
    assert _broken(update_where(ds, "campaigns", first, {"campaign_id": F.lit(9)})) == orphaned
    repeated = update_where(ds, "campaigns", first, {"campaign_id": F.lit(2)})
    assert _broken(repeated) == orphaned | {("campaigns", "primary_key", 2)}
    assert not _broken(update_where(ds, "campaigns", first, {"campaign_id": F.lit(1)}))


@pytest.mark.parametrize("campaign_id,written", [
    (1, {"campaigns", "placements", "performance_metrics"}), (2, {"campaigns"})])
def test_a_delete_writes_only_tables_that_lose_rows(ds, tmp_path, campaign_id, written):
    after = delete_cascade(ds, "campaigns", F.col("campaign_id") == campaign_id).apply(str(tmp_path))
    assert {f.split(".")[0] for f in os.listdir(tmp_path) if f.endswith(".parquet")} == written
    assert after["performance_metrics"].count() == (0 if campaign_id == 1 else 2)


def _lines(spark, *rows):
    full = [(batch, 2, 1, at, pid, day, n, "", "", "", "", "", "") for batch, at, pid, day, n in rows]
    return spark.createDataFrame(full, SCHEMAS["metric_deliveries"])


def test_new_ids_are_the_next_ones_for_any_date(spark, ds):
    lines = _lines(spark, (1, T(2024, 1, 5), 10, "2400-01-01", "1"), (2, T(2024, 1, 5), 11, "0001-01-02", "2"))
    out = deliveries.upsert(ds["performance_metrics"], lines, ds["placements"]).metrics
    assert sorted((r.metric_id, r.placement_id) for r in out.collect()) == [(5, 10), (6, 10), (7, 10), (8, 11)]


def test_a_load_stopped_before_or_after_its_commit_loses_nothing(spark, ds, tmp_path):
    def stream():
        return MetricStream(spark, str(tmp_path), ds["performance_metrics"], ds["placements"])

    def held():
        return sorted((r.metric_id, r.impressions) for r in stream().current().collect())

    stream().bootstrap()
    lines = _lines(spark, (1, T(2024, 1, 5), 10, "2024-01-01", "100"), (2, T(2024, 1, 5), 11, "2024-01-01", "7"))
    stopped = stream()

    def stop(*_):
        raise InterruptedError

    stopped._commit = stop
    with pytest.raises(InterruptedError):
        stopped.apply_batch(lines, 0)
    assert held() == [(5, 1), (6, 2)]
    for _ in range(2):  # the second time, the batch was applied but its progress was not noted
        stream().apply_batch(lines, 0)
        assert held() == [(5, 100), (6, 2), (7, 7)]
    older = _lines(spark, (3, T(2024, 1, 4), 10, "2024-01-01", "50"))
    stream().apply_batch(older, 1)
    assert held() == [(5, 100), (6, 2), (7, 7)]
