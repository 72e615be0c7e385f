"""Tables that jobs keep up to date between runs, stored by month and changed by named commits.

New contents of some months go to a new folder. One small file, written last, then names
that folder for those months. A stop before it leaves the old months in place and the work is
done again; a stop after it finds the work done.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adledger.session import path_exists

MONTH = "stat_month"
COMMIT = "name string, epoch long, month string, folder string, top_id long"


def month_of(date: str = "stat_date") -> Column:
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("none"))


class MonthlyTable:
    """A table with a ``stat_date`` below ``state``, a folder on shared storage."""

    def __init__(self, spark: SparkSession, state: str, schema: StructType, key: str | None = None):
        self.spark = spark
        self.state = state.rstrip("/")
        self.schema = schema
        self.key = key

    def commits(self) -> DataFrame:
        """Which folder each commit wrote each month to; any error but a missing path is raised."""
        path = f"{self.state}/commits"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], COMMIT)
        return self.spark.read.schema(COMMIT).option("recursiveFileLookup", "true").json(path)

    def _applied(self, name: str) -> bool:
        return not self.commits().filter(F.col("name") == name).isEmpty()

    def top_id(self) -> int:
        """The greatest ``key`` ever stored, as the commits recorded it."""
        return self.commits().agg(F.max("top_id")).first()[0] or 0

    def write(self, rows: DataFrame, name: str, epoch: int, months: list[str] | None = None) -> None:
        """Store new contents of some months (default: all that ``rows`` holds), then name their folder."""
        folder = f"tables/{uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames(), month_of().alias(MONTH)) \
            .write.partitionBy(MONTH).parquet(f"{self.state}/{folder}")
        with_month = StructType([*self.schema.fields, StructField(MONTH, StringType())])
        stored = self.spark.read.schema(with_month) \
            .parquet(f"{self.state}/{folder}")
        held = {r[0] for r in stored.select(MONTH).distinct().collect()}
        top = stored.agg(F.max(self.key)).first()[0] if self.key else None
        self._commit(name, epoch, sorted(held | set(months or ())), folder, top, held)

    def _commit(self, name: str, epoch: int, months: list[str], folder: str | None, top: int | None = None,
                held: set[str] = frozenset()) -> None:
        """Name the folder of some months; months without rows get none."""
        rows = [(name, epoch, month, folder if month in held else None, top) for month in months or [None]]
        self.spark.createDataFrame(rows, COMMIT).coalesce(1) \
            .write.mode("overwrite").json(f"{self.state}/commits/{name}")

    def stored(self, months: list[str] | None = None) -> DataFrame:
        """The rows of the given months (default: all) as the last commits left them."""
        latest = self.commits().filter("month is not null").groupBy("month") \
            .agg(F.max(F.struct("epoch", "folder")).alias("last")) \
            .select("month", "last.folder").filter("folder is not null")
        if months is not None:
            latest = latest.filter(F.col("month").isin(months))
        # One row per calendar month, a bounded list.
        paths = [f"{self.state}/{r.folder}/{MONTH}={r.month}" for r in latest.collect()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths \
            else self.spark.createDataFrame([], self.schema)

    def delete_where(self, predicate: Column) -> int:
        """Delete the rows for which ``predicate`` is true and return their number.

        Only months that hold such rows are read in full and written again.
        """
        counts = self.stored().filter(predicate).groupBy(month_of().alias("month")).count().collect()
        if counts:
            months = [r["month"] for r in counts]
            rest = self.stored(months).filter(~F.coalesce(predicate, F.lit(False)))
            epoch = self.commits().agg(F.max("epoch")).first()[0] + 1
            self.write(rest, f"epoch={epoch}", epoch, months)
        return sum(r["count"] for r in counts)
