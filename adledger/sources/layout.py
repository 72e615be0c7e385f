"""File layouts that let lookups skip files and joins skip the shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.schema import Dataset
from adledger.session import new_run_dir

#: Tables that are joined on placement_id.
BY_PLACEMENT = ("performance_metrics", "placements")


def interleaved(table: DataFrame, columns: list[str], bits: int = 6) -> Column:
    """A sort key that keeps rows close that are close in any of several numeric ``columns``.

    Each value becomes its place among up to ``2 ** bits`` ranges with about equally many rows, and the
    binary digits of all places are interleaved, first digits first. NULLs count as lowest.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    bounds = table.approxQuantile(columns, shares, 1 / (4 << bits))
    digits = []
    for at, (column, limits) in enumerate(zip(columns, bounds, strict=True)):
        limits = sorted(set(limits))
        above = sum((F.coalesce(F.col(column) > v, F.lit(False)).cast("int") for v in limits), F.lit(0))
        # Few distinct values, or a frequent one, leave fewer ranges; spread them over all digits.
        place = (above * F.lit((1 << bits) / (len(limits) + 1))).cast("int")
        for bit in range(bits):
            digit = F.shiftright(place, bit).bitwiseAND(F.lit(1)).cast("long")
            digits.append(F.shiftleft(digit, bit * len(columns) + len(columns) - 1 - at))
    return reduce(Column.__add__, digits)


def write_interleaved(table: DataFrame, columns: list[str], path: str, files: int) -> None:
    """Store ``table`` in about ``files`` files, so that a lookup by any of ``columns`` reads few of them.

    Parquet keeps each file's extremes, which tell a reader what it can skip.
    """
    keyed = table.withColumn("_place", interleaved(table, columns))
    keyed.repartitionByRange(files, "_place", *columns).sortWithinPartitions("_place", *columns) \
        .drop("_place").write.parquet(path)


def bucket_by_placement(spark: SparkSession, ds: Dataset, database: str, buckets: int) -> Dataset:
    """Store results and placements as catalog tables in matching buckets of placement_id.

    Reports on the returned dataset sum results per placement and join them to placements
    where they lie; only the sums cross the network. Take a number of buckets that makes each one fit
    in a task. The tables must not exist yet.
    """
    folder = new_run_dir(spark, "buckets")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}/{database}.db'")
    for name in BY_PLACEMENT:
        ds[name].repartition(buckets, "placement_id").write.bucketBy(buckets, "placement_id") \
            .sortBy("placement_id").option("path", f"{folder}/{name}").saveAsTable(f"{database}.{name}")
    return ds.replace(**{name: spark.table(f"{database}.{name}") for name in BY_PLACEMENT})
