"""Daily load with a memory: apply metric delivery lines as they arrive, each file once.

Lines come as a file stream or as a table of delivered files; each batch is merged into the
facts with the same rules. Late lines for old dates are always applied (there is no watermark
that could drop them); a line older than the one already applied to its placement-day never
overrides it; and any split of the input into batches ends in the same table.

The load keeps its own copy of the facts by month of ``stat_date``, with the version
(received_at, batch_id, line_no) of the line applied to each row stored beside it. A batch reads
and rewrites only the months its winning lines touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adledger.operators import deliveries
from adledger.schema import METRIC_DELIVERIES, PERFORMANCE_METRICS
from adledger.session import path_exists, stage
from adledger.streaming.monthly import MonthlyTable, month_of

FACTS = StructType(PERFORMANCE_METRICS.fields + [METRIC_DELIVERIES[c] for c in deliveries.VERSION])
FILES = "name string, batch_id long"
DAYS = "placement_id long, stat_date date"


class MetricStream(MonthlyTable):
    """State of one continuing load rooted at ``state`` (a folder on shared storage)."""

    def __init__(self, spark: SparkSession, state: str, initial_metrics: DataFrame,
                 placements: DataFrame):
        super().__init__(spark, state, FACTS, key="metric_id")
        self.initial_metrics = initial_metrics
        self.placements = placements

    def bootstrap(self) -> None:
        """Copy the starting facts into the state, once."""
        if not self._applied("bootstrap"):
            nothing = [F.lit(None).cast(FACTS[c].dataType).alias(c) for c in deliveries.VERSION]
            self.write(self.initial_metrics.select("*", *nothing), "bootstrap", -1)

    def current(self) -> DataFrame:
        """The facts as they stand, in the stored table's columns."""
        return self.stored().select(*PERFORMANCE_METRICS.fieldNames())

    def touched(self, name: str) -> DataFrame:
        """The placement-days that valid lines of one applied batch named."""
        return self.spark.read.schema(DAYS).parquet(f"{self.state}/touched/{name}")

    def apply_batch(self, lines: DataFrame, epoch: int) -> None:
        """Merge one batch of lines into the months it touches, unless that was done before."""
        name = f"epoch={epoch}"
        if self._applied(name):
            return
        typed = deliveries.typed_once(lines)
        deliveries.quarantine(lines, self.placements, typed).write.mode("overwrite").parquet(
            f"{self.state}/quarantine/{name}"
        )
        win = stage(deliveries.winners(typed, self.placements), "winners")
        win.select(*deliveries.DAY).write.mode("overwrite").parquet(f"{self.state}/touched/{name}")
        months = sorted(r[0] for r in win.select(month_of()).distinct().collect())
        if not months:
            self._commit(name, epoch, [], None)
            return
        version = F.when(F.col("received_at").isNotNull(), F.struct(*deliveries.VERSION))
        current = self.stored(months).select(*PERFORMANCE_METRICS.fieldNames(), version.alias("_ov"))
        merged = deliveries.merge(current, win, self.top_id())
        self.write(merged.select(*PERFORMANCE_METRICS.fieldNames(), "_version.*"), name, epoch, months)

    def load_files(self, lines: DataFrame) -> None:
        """Apply the delivered files in ``lines`` (one per batch_id) that were not applied before.

        The list of files is written first and counts only once the batch is committed.
        """
        self.bootstrap()
        path, commits = f"{self.state}/files", self.commits()
        if path_exists(self.spark, path):
            known = self.spark.read.schema(FILES).option("recursiveFileLookup", "true").parquet(path)
            lines = lines.join(known.join(commits, "name", "left_semi"), "batch_id", "left_anti")
        if lines.isEmpty():
            return
        epoch = commits.agg(F.max("epoch")).first()[0] + 1
        files = lines.select(F.lit(f"epoch={epoch}").alias("name"), "batch_id").distinct()
        files.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")
        self.apply_batch(lines, epoch)

    def run(self, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Process every delivery file now under ``source`` and return the facts."""
        self.bootstrap()
        reader = self.spark.readStream.schema(METRIC_DELIVERIES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (
            reader.parquet(source).writeStream
            .foreachBatch(lambda df, epoch: self.apply_batch(df, epoch))
            .option("checkpointLocation", f"{self.state}/_progress")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.current()


def stream_metric_deliveries(spark: SparkSession, source: str, state: str,
                             initial_metrics: DataFrame, placements: DataFrame,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the continuous load over the files under ``source``; return the current facts."""
    return MetricStream(spark, state, initial_metrics, placements).run(
        source, max_files_per_trigger
    )
