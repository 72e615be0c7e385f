"""A stored campaign-day summary that follows the facts, recomputed only where lines arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, LongType, StructField, StructType

from adledger.streaming.deliveries import MetricStream
from adledger.streaming.monthly import MonthlyTable

CAMPAIGN_DAY = ["campaign_id", "stat_date"]
SUMMARY = StructType([
    StructField("campaign_id", LongType()),
    StructField("stat_date", DateType()),
    StructField("impressions", LongType()),
    StructField("clicks", LongType()),
    StructField("confirmed_bookings", LongType()),
    StructField("revenue", DecimalType(22, 2)),
    StructField("refreshed", BooleanType()),
])


def summarise(facts: DataFrame, placements: DataFrame, refreshed: bool) -> DataFrame:
    """Exact sums per campaign and day; a sum over only NULLs is NULL."""
    sums = [F.sum(c).cast(SUMMARY[c].dataType).alias(c) for c in SUMMARY.fieldNames()[2:-1]]
    joined = facts.join(placements.select("placement_id", "campaign_id"), "placement_id")
    return joined.groupBy(*CAMPAIGN_DAY).agg(*sums).withColumn("refreshed", F.lit(refreshed))


class CampaignSummary(MonthlyTable):
    """The summary that belongs to one continuing load, stored beside it."""

    def __init__(self, load: MetricStream):
        super().__init__(load.spark, f"{load.state}/summary", SUMMARY)
        self.load = load

    def refresh(self) -> DataFrame:
        """Follow every batch that the load has applied since the last refresh; return the summary.

        Only campaign-days named by a valid line are computed anew, from the facts as they are now, and
        only their months are rewritten. ``refreshed`` marks them for good. The other rows stay as stored.
        """
        placements = self.load.placements
        if not self._applied("bootstrap"):
            self.write(summarise(self.load.initial_metrics, placements, False), "bootstrap", -1)
        batches = self.load.commits().where("epoch >= 0").groupBy("name", "epoch") \
            .agg(F.collect_set("month").alias("months")).join(self.commits(), "name", "left_anti")
        for batch in batches.orderBy("epoch").collect():
            if not batch.months:
                self._commit(batch.name, batch.epoch, [], None)
                continue
            touched = self.load.touched(batch.name).join(placements, "placement_id") \
                .select(*CAMPAIGN_DAY).distinct().checkpoint()
            days = self.load.stored(batch.months).join(touched.select("stat_date").distinct(), "stat_date", "left_semi")
            fresh = summarise(days, placements, True).join(touched, CAMPAIGN_DAY, "left_semi")
            kept = self.stored(batch.months).join(touched, CAMPAIGN_DAY, "left_anti")
            self.write(kept.unionByName(fresh), batch.name, batch.epoch, batch.months)
        return self.stored()
