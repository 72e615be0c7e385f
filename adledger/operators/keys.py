"""Generated keys for new rows, assigned in bulk.

New rows get ``base + rank``, where ``rank`` is the row's position (from 1)
in the stated order and ``base`` the table's current maximum key (0 when
empty). The rank is global and exact, yet no single task numbers all rows:
the rows are range-partitioned on the order, each partition numbers its own
rows, and a per-partition offset (one row per partition, so bounded by the
partition count and safe to broadcast) shifts them into place. The same input
gives the same keys on every run, whatever the partitioning, because a rank
depends only on the order. The order must end in a unique column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger.session import stage


def current_max(table: DataFrame, key: str) -> int:
    """The largest stored key, 0 when the table is empty (one scalar to the driver)."""
    value = table.agg(F.max(key).alias("m")).first()["m"]
    return int(value) if value is not None else 0


def rank_rows(rows: DataFrame, order_by: Sequence[str | Column], partitions: int | None = None,
              rank_col: str = "_rank") -> DataFrame:
    """Add the exact 1-based position of every row in ``order_by`` order."""
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = rows.repartitionByRange(n, *ordered).sortWithinPartitions(*ordered)
    part = F.spark_partition_id()
    # The numbered rows are stored once: the partition sizes and the final
    # numbering must both see the same range bounds, which are sampled from
    # the input and could differ between two evaluations of a join above.
    numbered = stage(ranged.withColumn("_part", part).withColumn(
        "_local", F.monotonically_increasing_id() - part.cast("long") * F.lit(1 << 33)
    ), "numbered")
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_part", "_local", "_offset")
    )


def assign_keys(rows: DataFrame, key: str, order_by: Sequence[str | Column], base: int,
                partitions: int | None = None) -> DataFrame:
    """Give ``rows`` a ``key`` column of distinct values above ``base``, increasing in order."""
    ranked = rank_rows(rows, order_by, partitions)
    return ranked.withColumn(key, (F.lit(base) + F.col("_rank")).cast("bigint")).drop("_rank")
