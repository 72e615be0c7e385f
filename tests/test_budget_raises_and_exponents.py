"""Budget raises over rows that already break a rule, and amounts with huge exponents."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adledger.functions.text import with_numeral
from adledger.operators.maintenance import bump_active_budgets
from adledger.sources.tables import load_dataset
from adledger.streaming.deliveries import MetricStream


def test_a_standing_breach_does_not_stop_a_raise(spark, sf001):
    ds = load_dataset(spark, sf001)
    active = ds["campaigns"].filter("status = 'active'").agg(F.min("campaign_id")).first()[0]
    budgets = spark.createDataFrame([(active, Decimal("100.00"), "usd")], ds["budget_allocations"].schema)
    change = bump_active_budgets(ds.replace(budget_allocations=budgets))
    assert change.rejection() is None
    assert change.after["budget_allocations"].first()["amount_allocated"] == Decimal("105.00")
    assert change.details["standing_breaches"].count() == 1


@pytest.mark.parametrize("exponent", ["2147483647", "-2147483648", "99999999999", "-99999999999"])
def test_huge_exponents_give_zero_or_no_amount(spark, exponent):
    df, number = with_numeral(spark.createDataFrame([(f"1e{exponent}",)], "t string"), F.col("t"), "n")
    cents = df.select(number.cents).first()[0]
    assert cents == (0 if exponent.startswith("-") else None)


def test_a_failed_marker_read_is_not_taken_for_a_new_stream(spark, sf001, tmp_path):
    ds = load_dataset(spark, sf001)
    stream = MetricStream(spark, str(tmp_path), ds["performance_metrics"], ds["placements"])
    assert not stream._applied("bootstrap")

    class Broken:
        def __getattr__(self, name):
            raise OSError("storage is away")

    stream.spark = Broken()
    with pytest.raises(OSError, match="storage is away"):
        stream._applied("bootstrap")
