"""Small hand-built datasets for edge-case tests."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re
from decimal import Decimal

from pyspark.sql import SparkSession

from adledger.schema import SCHEMAS, STORED_TABLES, Dataset

D = dt.date
T = dt.datetime


def money(text: str) -> Decimal:
    return Decimal(text)


def make_dataset(spark: SparkSession, **tables: list[tuple]) -> Dataset:
    """A dataset whose tables hold exactly the given rows (others empty)."""
    frames = {}
    for name in STORED_TABLES:
        frames[name] = spark.createDataFrame(tables.get(name, []), SCHEMAS[name])
    for name in ("metric_deliveries", "campaign_intake", "placement_spend", "exchange_rates"):
        if name in tables:
            frames[name] = spark.createDataFrame(tables[name], SCHEMAS[name])
    return Dataset(frames)


def campaign(cid, name="c", status="active", start=D(2024, 1, 1), end=D(2024, 3, 1)):
    return (cid, name, "obj", status, start, end, False, "Summer", "Europe")


def placement(pid, cid, channel=1, vendor=1, asset=1, start=D(2024, 1, 1), end=D(2024, 2, 1)):
    return (pid, cid, channel, vendor, asset, start, end)


def fact(mid, pid, day, impressions=None, clicks=None, bookings=None, revenue=None,
         requests=None):
    return (mid, day, impressions, clicks, None, None, requests, bookings, revenue, pid)


def base_dims():
    """One channel, vendor and asset that placements can point at."""
    return {
        "channels": [(1, "Search", None, "CPC"), (3, "Reels", "Reels", "CPM")],
        "media_vendors": [(1, "Vendor One", "Ann", "sales@example.com", "+1", "NET30")],
        "creative_assets": [(1, "image", "t", "/a/1", "300x250", None, T(2024, 1, 1), True)],
    }


def longest_generated_method(df) -> int:
    """Bytecodes of the longest method that Spark generates for ``df``."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("codegen")
    return max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", text.getvalue()))
