"""Daily load jobs over the raw metric deliveries below ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adledger.operators import deliveries
from adledger.session import edition, lasting_dir
from adledger.sources.tables import load_dataset, read_table, table_path
from adledger.streaming.deliveries import MetricStream
from adledger.streaming.deliveries import stream_metric_deliveries as run_stream
from adledger.streaming.summary import CampaignSummary


def _state(spark: SparkSession, root: str, job: str) -> str:
    """Where ``job`` remembers what it applied; newly stored facts start a new memory."""
    return f"{lasting_dir(spark, job, root)}/{edition(spark, table_path(root, 'performance_metrics'))}"


def _load(spark: SparkSession, root: str) -> MetricStream:
    ds = load_dataset(spark, root, ["placements", "performance_metrics"])
    load = MetricStream(spark, _state(spark, root, "daily_load"), ds["performance_metrics"], ds["placements"])
    load.load_files(read_table(spark, root, "metric_deliveries"))
    return load


def ingest_metric_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Apply the delivered files that are new since the last run; return the facts as they are now.

    The facts, the refused lines and the list of applied files are kept between runs, so a
    second run without new files changes nothing.
    """
    return _load(spark, root).current()


def refresh_campaign_summary(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily load, then bring the stored campaign-day summary up to date on the days it touched."""
    return CampaignSummary(_load(spark, root)).refresh()


def quarantine_metric_deliveries(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "metric_deliveries")
    return deliveries.quarantine(lines, read_table(spark, root, "placements"))


def check_types(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.check_types(read_table(spark, root, "metric_deliveries"))


def stream_metric_deliveries(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Continuous form of the daily load, run over every delivery file now present.

    It goes on where the last run ended. ``state`` may name another folder on shared storage
    for what is kept between runs.
    """
    ds = load_dataset(spark, root, ["placements", "performance_metrics"])
    return run_stream(
        spark,
        # A file stream reads a folder or a pattern; this one matches the table's files.
        f"{root.rstrip('/')}/metric_deliveries*.parquet",
        state or _state(spark, root, "stream"),
        ds["performance_metrics"],
        ds["placements"],
    )
