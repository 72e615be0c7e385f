"""Integrity jobs: audit the dataset below ``root`` against its rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adledger.operators import rules
from adledger.session import new_run_dir
from adledger.sources.tables import load_dataset


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return rules.check_not_null(load_dataset(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return rules.check_primary_key(load_dataset(spark, root))


def check_unique_placement_day(spark: SparkSession, root: str) -> DataFrame:
    return rules.check_unique_placement_day(load_dataset(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return rules.check_foreign_keys(load_dataset(spark, root))


def check_campaign_status(spark: SparkSession, root: str) -> DataFrame:
    return rules.check_campaign_status(load_dataset(spark, root))


def check_rate_model(spark: SparkSession, root: str) -> DataFrame:
    return rules.check_rate_model(load_dataset(spark, root))


def check_billing_terms(spark: SparkSession, root: str) -> DataFrame:
    return rules.check_billing_terms(load_dataset(spark, root))


def check_asset_type(spark: SparkSession, root: str) -> DataFrame:
    return rules.check_asset_type(load_dataset(spark, root))


def check_flight_dates(spark: SparkSession, root: str) -> DataFrame:
    return rules.check_flight_dates(load_dataset(spark, root))


def check_campaign_dates(spark: SparkSession, root: str) -> DataFrame:
    return rules.check_campaign_dates(load_dataset(spark, root))


def check_vendor_email(spark: SparkSession, root: str) -> DataFrame:
    return rules.check_vendor_email(load_dataset(spark, root))


def check_asset_duration(spark: SparkSession, root: str) -> DataFrame:
    return rules.check_asset_duration(load_dataset(spark, root))


def check_dimensions_format(spark: SparkSession, root: str) -> DataFrame:
    return rules.check_dimensions_format(load_dataset(spark, root))


def check_currency_format(spark: SparkSession, root: str) -> DataFrame:
    return rules.check_currency_format(load_dataset(spark, root))


def check_budget_nonnegative(spark: SparkSession, root: str) -> DataFrame:
    return rules.check_budget_nonnegative(load_dataset(spark, root))


def check_nonnegative_metrics(spark: SparkSession, root: str) -> DataFrame:
    return rules.check_nonnegative_metrics(load_dataset(spark, root))


def audit_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts per rule; a bounded sample of failing keys is written beside."""
    ds = load_dataset(spark, root)
    rules.audit_samples(ds).write.parquet(f"{new_run_dir(spark, 'audit_integrity')}/samples")
    return rules.audit_integrity(ds)


def add_rule(spark: SparkSession, root: str) -> DataFrame:
    """Add 'confirmed bookings never exceed booking requests' to the facts, validated.

    Every later change of these tables is checked against the rule, whichever job makes it.
    """
    ds, in_force = load_dataset(spark, root), rules.stored_rules(spark, root)
    added = rules.add_rule(
        ds,
        table="performance_metrics",
        name="bookings_within_requests",
        condition="confirmed_bookings <= booking_requests",
        validate=True,
        rules=in_force,
    )
    if added.rules != in_force:
        rules.store_rules(spark, root, added.rules)
    return added.report
