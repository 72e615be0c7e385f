"""Incremental backups: what changed since a snapshot, and the tables rebuilt from both.

An increment holds, per stored table, the added and the changed rows whole and of removed rows
the keys only. The snapshot itself is only read. Rows are matched by primary key, which must be
unique and not NULL on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.schema import PRIMARY_KEYS, SCHEMAS, STORED_TABLES, Dataset

ADDED, CHANGED, REMOVED = "added", "changed", "removed"


def _difference(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows (change, row_key, row) for each key whose row is not the same on both sides.

    NULL equals NULL only, so a NULL and an empty text differ. Keys are unique, so the one join
    of the two tables has no group that could grow.
    """
    was = old.select(F.col(key).alias("row_key"), F.struct(*new.columns).alias("old"))
    now = new.select(F.col(key).alias("row_key"), F.struct(*new.columns).alias("row"))
    kind = F.when(F.col("old").isNull(), ADDED).when(F.col("row").isNull(), REMOVED).otherwise(CHANGED)
    return (
        was.join(now, "row_key", "full").where(~F.col("old").eqNullSafe(F.col("row")))
        .select(kind.alias("change"), "row_key", "row")
    )


def write_increment(snapshot: Dataset, current: Dataset, path: str) -> None:
    """Store at ``path`` (a new folder) what ``current`` adds to, changes in and removes from ``snapshot``."""
    for name in STORED_TABLES:
        difference = _difference(snapshot[name], current[name], PRIMARY_KEYS[name])
        difference.write.partitionBy("change").parquet(f"{path}/{name}")


def read_increment(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The stored differences of one table: (row_key, row, change)."""
    row = SCHEMAS[name].simpleString()
    return spark.read.schema(f"row_key bigint, row {row}, change string").parquet(f"{path}/{name}")


def increment_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per stored table, how many rows the increment at ``path`` adds, changes and removes."""
    counts = [
        read_increment(spark, path, name).agg(
            F.lit(name).alias("table_name"),
            *[F.count_if(F.col("change") == kind).alias(f"rows_{kind}") for kind in (ADDED, CHANGED, REMOVED)],
        )
        for name in STORED_TABLES
    ]
    out = counts[0]
    for table in counts[1:]:
        out = out.unionByName(table)
    return out


def rebuild(spark: SparkSession, snapshot: Dataset, path: str) -> Dataset:
    """The stored tables as they were when the increment at ``path`` was taken."""
    tables = {}
    for name in STORED_TABLES:
        increment = read_increment(spark, path, name)
        replaced = increment.where(F.col("change") != ADDED).select(F.col("row_key").alias(PRIMARY_KEYS[name]))
        untouched = snapshot[name].join(replaced, PRIMARY_KEYS[name], "left_anti")
        tables[name] = untouched.unionByName(increment.where(F.col("change") != REMOVED).select("row.*"))
    return Dataset(tables)
