"""Landing a stream in arrival order, stamped with its arrival watermark.

Files arrive in a folder; those of a later micro-batch hold later arrival
positions than the ones already landed, in any order among themselves.  Each
micro-batch is written to ``incoming`` as it came and landed from there:

* rows missing a required column go to ``quarantine``;
* every other row gets ``prior_max``: the largest event time of all rows that
  arrived before it -- the carried maximum of earlier batches (kept in the
  small ``high_water`` table, one row per batch) combined with the prefix
  maximum inside the batch (``operators.lateness``);
* a copy of a row that an earlier batch landed gets that row's ``prior_max``, and
  in ``closed_until`` the event time up to which windows may have been emitted
  before it came (NULL in all other rows), so that side outputs can report it;
  any other row behind the landed positions would make earlier results wrong,
  so the batch fails with an error instead of losing it;
* rows are written to ``landed/batch_id=<n>``, optional side outputs to
  ``<name>/batch_id=<n>``, and the batch's high water last.

Every output of a batch is committed once under its batch id
(``sinks.commit.write_once``); a micro-batch replayed after a failure finds
its outputs committed and writes nothing, so landing is exactly-once.
Downstream jobs read ``landed`` as a file stream; ``prior_max`` lets them
apply the zero-delay lateness rule row by row instead of per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyrank.operators.lateness import with_prior_max
from tallyrank.sinks.commit import write_once
from tallyrank.streaming.runner import path_exists, read_or_empty, run_to_completion

SideOutput = Callable[[DataFrame], DataFrame]


class ArrivalLanding:
    """Lands a streaming DataFrame under ``folder`` (see the module notes)."""

    def __init__(self, spark: SparkSession, folder: str, order_col: str, time_col: str,
                 required: Sequence[str], side_outputs: dict[str, SideOutput] | None = None,
                 prepare: Callable[[DataFrame], DataFrame] | None = None, set_aside_only: Sequence[str] = ()):
        """``prepare`` adds columns, which ``required`` may name, to every batch.  The
        columns ``set_aside_only`` are kept in the quarantine and not landed."""
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.order_col = order_col
        self.time_col = time_col
        self.required = list(required)
        self.side_outputs = dict(side_outputs or {})
        self.prepare = prepare
        self.set_aside_only = list(set_aside_only)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _carried(self, batch_id: int) -> tuple:
        """The largest event time and arrival position of earlier batches."""
        hw = self.path("high_water")
        if not path_exists(self.spark, hw):
            return None, None
        return tuple(self.spark.read.parquet(hw).where(F.col("batch_id") < F.lit(batch_id))
                     .agg(F.max("high_water"), F.max("last_position")).first())

    def _copies(self, behind: DataFrame, batch_id: int) -> DataFrame:
        """Rows at positions that are already landed, with the landed rows' ``prior_max``.

        Only landed rows between the smallest and the largest of these positions are read.
        """
        first, last = behind.agg(F.min(self.order_col), F.max(self.order_col)).first()
        landed = (self.spark.read.parquet(self.path("landed"))
                  .where((F.col("batch_id") < F.lit(batch_id)) & F.col(self.order_col).between(first, last))
                  .join(behind.select(self.order_col).distinct(), self.order_col, "left_semi")
                  .groupBy(self.order_col).agg(F.first("prior_max").alias("prior_max")))
        lost = behind.join(landed, self.order_col, "left_anti").select(self.order_col).first()
        if lost is not None:
            raise ValueError(f"{self.order_col} {lost[0]} arrived after later positions were landed")
        return behind.join(landed, self.order_col).select(*behind.columns, "prior_max")

    def land_batch(self, batch: DataFrame, batch_id: int) -> None:
        incoming = f"{self.path('incoming')}/batch_id={batch_id}"
        write_once(batch, incoming)
        batch = self.spark.read.schema(batch.schema).parquet(incoming)
        ok = F.lit(True)
        for c in self.required:
            ok = ok & F.col(c).isNotNull()
        prepared = batch if self.prepare is None else self.prepare(batch)
        write_once(prepared.where(~ok).select(*batch.columns), f"{self.path('quarantine')}/batch_id={batch_id}")
        good = prepared.where(ok).drop(*self.set_aside_only)
        time_type = good.schema[self.time_col].dataType
        carried, last = self._carried(batch_id)
        high, position = good.agg(F.max(self.time_col), F.max(self.order_col)).first()
        landed_path = f"{self.path('landed')}/batch_id={batch_id}"
        if not path_exists(self.spark, landed_path):
            fresh = good if last is None else good.where(F.col(self.order_col) > F.lit(last))
            stamped = with_prior_max(fresh, self.order_col, self.time_col, "prior_max")
            if carried is not None:
                stamped = stamped.withColumn(
                    "prior_max", F.greatest(F.col("prior_max"), F.lit(carried).cast(time_type)))
            stamped = stamped.withColumn("closed_until", F.lit(None).cast(time_type))
            behind = None if last is None else good.where(F.col(self.order_col) <= F.lit(last))
            if behind is not None and not behind.isEmpty():
                copies = self._copies(behind, batch_id)
                stamped = stamped.unionByName(copies.withColumn("closed_until", F.lit(carried).cast(time_type)))
            write_once(stamped, landed_path)
        # side outputs and the high water read the landed files back
        landed = self.spark.read.parquet(landed_path)
        for name, fn in self.side_outputs.items():
            write_once(fn(landed), f"{self.path(name)}/batch_id={batch_id}")
        top = max((x for x in (high, carried) if x is not None), default=None)
        furthest = max((x for x in (position, last) if x is not None), default=None)
        write_once(self.spark.createDataFrame(
            [(batch_id, top, furthest)],
            f"batch_id long, high_water {time_type.simpleString()}, last_position long"),
            f"{self.path('high_water')}/batch_id={batch_id}")

    def writer(self, source: DataFrame) -> DataStreamWriter:
        """The stream that lands ``source`` (a streaming DataFrame), not started yet."""
        return source.writeStream.foreachBatch(self.land_batch).option(
            "checkpointLocation", self.path("_checkpoint/landing"))

    def run(self, source: DataFrame) -> None:
        """Land everything available in ``source`` (a streaming DataFrame), then stop."""
        run_to_completion(self.writer(source))

    def landed(self, schema: str | None = None) -> DataFrame:
        return read_or_empty(self.spark, self.path("landed"), schema)

    def quarantine(self, schema: str | None = None) -> DataFrame:
        return read_or_empty(self.spark, self.path("quarantine"), schema)

    def side(self, name: str, schema: str | None = None) -> DataFrame:
        return read_or_empty(self.spark, self.path(name), schema)

    def landed_stream(self, schema) -> DataFrame:
        """The landed rows as a file stream (``schema`` must include ``prior_max``), which
        may start before anything is landed."""
        return self.spark.readStream.schema(schema).parquet(self.path("landed/batch_id=*"))
