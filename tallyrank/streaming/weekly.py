"""The weekly growth job as a stream over the landed machines.

The incremental ingest (``sources.ingest``) lands machines in id order, each
with ``prior_max_us``, the largest creation time of the machines with a
smaller id.  This stream reads the landed rows with a zero-delay watermark
on creation time, drops a machine whose 7-day window (epoch-aligned, so
starting Thursday 00:00 UTC) ended at or before its ``prior_max_us`` -- the
zero-delay lateness rule applied row by row -- and counts machines per
(window, tenant) with the tenant name of the row with the largest id, in
append mode.  Each micro-batch receives the windows the watermark has
closed; ``foreachBatch`` ranks them (one tenant per distinct count, the ten
smallest counts), writes counts and rankings under the batch id, and
publishes the rankings to the weekly boards.

``run`` takes in what is landed and stops; ``start`` also polls the machine
source at an interval, until the caller stops the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyrank.functions.time import event_window
from tallyrank.operators.ranking import top_n
from tallyrank.operators.windows import with_window_bounds
from tallyrank.plans.weekly import WEEK, bottom_distinct, week_board_writes
from tallyrank.sinks.boards import ScoredStore
from tallyrank.sinks.commit import exists, write_once
from tallyrank.sources.ingest import MachineIngest
from tallyrank.streaming.runner import RunningJob, read_or_empty, run_to_completion, start_live

COUNTS_SCHEMA = ("window_start_ms long, window_end_ms long, tenant_id long, tenant_name string, "
                 "machine_count long")
RANKS_SCHEMA = ("window_start_ms long, window_end_ms long, rank long, tenant_id long, "
                "tenant_name string, machine_count long")


def late_machines(landed: DataFrame, week_us: int = 7 * 86_400_000_000) -> DataFrame:
    """Machines whose week had ended by the time they were landed: ``id,
    tenant_id, created_at_ms, lateness_ms``."""
    week_end = (F.floor(F.col("created_at_us") / F.lit(week_us)) + F.lit(1)) * F.lit(week_us)
    late = landed.where(F.col("prior_max_us").isNotNull() & (week_end <= F.col("prior_max_us")))
    lateness = F.floor((F.col("prior_max_us") - F.col("created_at_us")) / F.lit(1000)).cast("long")
    return late.select("id", "tenant_id", "created_at_ms", lateness.alias("lateness_ms"))


class WeeklyGrowthStream:
    """Weekly counts and bottom-ten rankings over an ingest's landed machines."""

    def __init__(self, spark: SparkSession, folder: str, ingest: MachineIngest, n: int = 10,
                 boards: ScoredStore | None = None, ranking: str = "bottom_distinct"):
        """``ranking`` is ``"bottom_distinct"`` (one tenant per distinct count,
        the smallest counts: the published weekly board) or ``"top"`` (the
        tenants with the most new machines, ties by tenant id)."""
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.ingest = ingest
        self.n = n
        self.boards = boards
        self.ranking = ranking

    def counting_stream(self) -> DataFrame:
        landed = (self.ingest.landed_stream()
                  .withColumn("created_at", F.timestamp_micros("created_at_us"))
                  .withWatermark("created_at", "0 seconds"))
        weeks = landed.select(event_window("created_at", WEEK).alias("window"), "id", "tenant_id",
                              "tenant_name", "prior_max_us")
        on_time = weeks.where(F.col("prior_max_us").isNull()
                              | (F.unix_micros(F.col("window.end")) > F.col("prior_max_us")))
        return on_time.groupBy("window", "tenant_id").agg(
            F.count(F.lit(1)).alias("machine_count"),
            F.max_by("tenant_name", "id").alias("tenant_name"))

    def _emit(self, closed: DataFrame, batch_id: int) -> None:
        counts = with_window_bounds(closed).select(
            "window_start_ms", "window_end_ms", "tenant_id", "tenant_name", "machine_count").persist()
        if self.ranking == "top":
            ranked = top_n(counts, ["window_start_ms"], "machine_count", "tenant_id", self.n).select(
                "window_start_ms", "window_end_ms", "rank", "tenant_id", "tenant_name", "machine_count")
        else:
            ranked = bottom_distinct(counts, self.n)
        ranked = ranked.persist()
        if self.boards is not None and not exists(self.spark, f"{self.folder}/rankings/batch_id={batch_id}"):
            # publishing is idempotent, so a replay that published already changes nothing
            self.boards.publish(week_board_writes(ranked), ["window_start_ms", "rank"])
        write_once(counts, f"{self.folder}/counts/batch_id={batch_id}")
        write_once(ranked, f"{self.folder}/rankings/batch_id={batch_id}")
        ranked.unpersist()
        counts.unpersist()

    def _writer(self) -> DataStreamWriter:
        return (self.counting_stream().writeStream.outputMode("append").foreachBatch(self._emit)
                .option("checkpointLocation", f"{self.folder}/_checkpoint/weekly"))

    def run(self) -> None:
        run_to_completion(self._writer())

    def start(self, interval: str) -> RunningJob:
        """Poll the machine source and count new machines every ``interval`` until stopped."""
        counting, polling = start_live([self._writer(), self.ingest.polling()], interval).queries
        return RunningJob([counting], self.ingest.run, background=[polling])

    def counts(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/counts", COUNTS_SCHEMA).select(
            "window_start_ms", "window_end_ms", "tenant_id", "tenant_name", "machine_count")

    def rankings(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/rankings", RANKS_SCHEMA).select(
            "window_start_ms", "window_end_ms", "rank", "tenant_id", "tenant_name", "machine_count")
