"""Releasing a disordered stream in event-time order.

Stage 1 lands the events in arrival (``event_id``) order with each row's
arrival watermark ``prior_max`` (ms); events more than the allowed delay
older than an earlier arrival are written to a ``late_rows`` side output.

Stage 2 reads the landed events as a stream with a one-second event-time
watermark, registers it as a SQL view, and selects the on-time rows with
SQL.  A micro-batch commits its rows, together with those still held from the
one before, under ``held``; the rows up to the watermark are released and the
others wait in that table.  Rows are not kept as Spark state because Spark
takes a row exactly at the watermark for late, whereas it is on time here.

The order is carried as data: each micro-batch numbers its released rows by
(event_time, event_id) after the rows released by earlier ones, and commits
its ``progress`` last.  An event that comes again after its release is not
released again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.time import time_to_millis
from tallyrank.operators.ordering import with_global_position
from tallyrank.sinks.commit import child_dirs, exists, write_once
from tallyrank.streaming.landing import ArrivalLanding
from tallyrank.streaming.runner import read_or_empty, run_to_completion

LANDED_SCHEMA = "event_id long, event_time timestamp, event_time_ms long, prior_max long"
RELEASED_SCHEMA = "position long, event_id long, event_time_ms long"
HELD_SCHEMA = "event_id long, event_time_ms long"
PROGRESS_SCHEMA = "batch long, released long, high long, last_id long"
LATE_SCHEMA = "event_id long, event_time_ms long, lateness_ms long"

ON_TIME_SQL = """
SELECT event_id, event_time_ms FROM {view}
WHERE prior_max IS NULL OR event_time_ms >= prior_max - {delay_ms}
"""


def late_events(delay_ms: int):
    def pick(stamped: DataFrame) -> DataFrame:
        late = stamped.where(F.col("event_time_ms") < F.col("prior_max") - F.lit(delay_ms))
        return late.select("event_id", "event_time_ms",
                           (F.col("prior_max") - F.col("event_time_ms")).alias("lateness_ms"))
    return pick


class EventSortStream:
    """Sorts a folder of event files, run as two streams."""

    def __init__(self, spark: SparkSession, folder: str, delay_ms: int = 1000,
                 view: str = "disordered_event_stream"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.delay_ms = delay_ms
        self.view = view
        self.landing = ArrivalLanding(
            spark, f"{self.folder}/stage1", "event_id", "event_time_ms", ["event_id", "event_time"],
            side_outputs={"late_rows": late_events(delay_ms)},
            prepare=lambda df: df.withColumn("event_time_ms", time_to_millis("event_time")))

    def _progress(self, batch_id: int) -> Row | None:
        """What the micro-batches before ``batch_id`` left behind; None before the first."""
        path = f"{self.folder}/progress"
        earlier = [n for n in (int(name.partition("=")[2]) for name in child_dirs(self.spark, path)) if n < batch_id]
        if not earlier:
            return None
        return self.spark.read.schema(PROGRESS_SCHEMA).parquet(f"{path}/batch_id={max(earlier)}").first()

    def _emit(self, on_time: DataFrame, batch_id: int) -> None:
        if exists(self.spark, f"{self.folder}/progress/batch_id={batch_id}"):
            return  # a replayed batch: everything it writes is committed
        before = self._progress(batch_id)
        rows = on_time.select("event_id", "event_time_ms")
        if before is not None:
            waiting = F.col("event_time_ms") > F.lit(before.high - self.delay_ms)
            held = self.spark.read.schema(HELD_SCHEMA).parquet(f"{self.folder}/held/batch_id={before.batch}")
            rows = rows.where(waiting | (F.col("event_id") > F.lit(before.last_id))).unionByName(held.where(waiting))
        write_once(rows, f"{self.folder}/held/batch_id={batch_id}")
        held = self.spark.read.schema(HELD_SCHEMA).parquet(f"{self.folder}/held/batch_id={batch_id}")
        high, last_id = held.agg(F.max("event_time_ms"), F.max("event_id")).first()
        if high is None and before is None:
            return
        released = 0
        if before is not None:
            released = before.released
            high = before.high if high is None else max(high, before.high)
            last_id = before.last_id if last_id is None else max(last_id, before.last_id)
        ready = held.where(F.col("event_time_ms") <= F.lit(high - self.delay_ms))
        numbered = with_global_position(ready, ["event_time_ms", "event_id"], "_p")
        path = f"{self.folder}/released/batch_id={batch_id}"
        write_once(numbered.select((F.col("_p") + F.lit(released)).alias("position"), "event_id", "event_time_ms"), path)
        released += self.spark.read.schema(RELEASED_SCHEMA).parquet(path).count()
        write_once(self.spark.createDataFrame([(batch_id, released, high, last_id)], PROGRESS_SCHEMA),
                   f"{self.folder}/progress/batch_id={batch_id}")

    def release_stream(self) -> DataFrame:
        landed = self.landing.landed_stream(LANDED_SCHEMA).withWatermark(
            "event_time", f"{self.delay_ms} milliseconds")
        landed.createOrReplaceTempView(self.view)
        return self.spark.sql(ON_TIME_SQL.format(view=self.view, delay_ms=self.delay_ms))

    def run(self, source: DataFrame) -> None:
        self.landing.run(source)
        writer = (self.release_stream().writeStream.outputMode("append").foreachBatch(self._emit)
                  .option("checkpointLocation", f"{self.folder}/_checkpoint/release"))
        run_to_completion(writer)

    def released(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/released", RELEASED_SCHEMA).select(
            "position", "event_id", "event_time_ms")

    def late_rows(self) -> DataFrame:
        return self.landing.side("late_rows", LATE_SCHEMA).select("event_id", "event_time_ms", "lateness_ms")


def projected_view_stream(spark: SparkSession, source: DataFrame, folder: str,
                          view: str = "event_stream", delay: str = "1 second") -> DataFrame:
    """Register ``source`` as a view with an event-time watermark, run
    ``SELECT event_time FROM view`` as an append stream into a Parquet table,
    and return that table's rows (``event_time_ms``)."""
    source.withWatermark("event_time", delay).createOrReplaceTempView(view)
    projected = spark.sql(f"SELECT event_time FROM {view}")
    writer = (projected.writeStream.outputMode("append").format("parquet")
              .option("path", f"{folder}/rows").option("checkpointLocation", f"{folder}/_checkpoint"))
    run_to_completion(writer)
    rows = read_or_empty(spark, f"{folder}/rows", "event_time timestamp")
    return rows.select(time_to_millis("event_time").alias("event_time_ms"))
