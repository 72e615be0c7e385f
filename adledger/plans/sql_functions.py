"""SQL-callable report jobs over the dataset below ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adledger.functions import sql
from adledger.sources.tables import load_dataset


def sql_top_campaign_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sql.sql_top_campaign_revenue(spark, load_dataset(spark, root))


def sql_vendor_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sql.sql_vendor_revenue(spark, load_dataset(spark, root))


def sql_campaign_daily_bookings(spark: SparkSession, root: str) -> DataFrame:
    return sql.sql_campaign_daily_bookings(spark, load_dataset(spark, root))


def run_named_query(spark: SparkSession, root: str) -> DataFrame:
    """The top-campaigns report run by name, with its row limit bound as a typed argument."""
    return sql.run_named_query(spark, load_dataset(spark, root), "top_campaign_revenue", n=5)
