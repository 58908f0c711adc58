"""The hot-items job as a stream.

Stage 1 lands the behaviour log in arrival (``log_offset``) order with each
row's arrival watermark ``prior_max`` (``streaming.landing``); rows without
an event time are quarantined, and page views that miss at least one window
are written to a ``late_rows`` side output instead of vanishing.

Stage 2 reads the landed rows as a file stream.  Each micro-batch counts its page
views per item and pane, the stretch between two window bounds, and adds the panes
that earlier micro-batches left open.  The latest event time of all rows, views or
not, closes windows without delay: the panes expand into the windows that closed
with this micro-batch, and a view is left out of those that ended at or before its
``prior_max`` (the zero-delay lateness rule, applied per row).  Panes of windows
still open are committed under ``open`` for the next micro-batch, so what is kept
grows with the views of the last window and not with the log, and no view is ever
kept once for each of its windows.

The counts of closed windows and their top-N are committed once under the batch
id, and ``progress`` last, so a replayed micro-batch never duplicates them.  These
tables and the checkpoints of both stages let a stopped job resume where it left off.

With a ``store`` the job also keeps scored boards: every micro-batch publishes
the committed rankings of the windows it closed.  Windows close in order of
time and a replayed micro-batch publishes the same rows again, so the store
ends up with the write of the latest window however the input was split.

``run`` takes in what is there and stops; ``start`` keeps both stages running
at an interval until the caller stops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyrank.functions.time import duration_seconds, seconds_to_time
from tallyrank.operators.ranking import top_n
from tallyrank.operators.windows import expand_panes, pane_counts, pane_seconds, task_count, with_pane
from tallyrank.plans.hot_items import item_board_writes, page_views
from tallyrank.sinks.boards import ScoredStore
from tallyrank.sinks.commit import exists, remove_own, write_once
from tallyrank.sources.csv import parse_lines
from tallyrank.streaming.landing import ArrivalLanding
from tallyrank.streaming.runner import (PROGRESS_SCHEMA, RunningJob, last_progress, read_or_empty, run_to_completion,
                                        start_live)

LANDED_SCHEMA = ("log_offset long, user_id long, item_id long, category_id int, behavior string, "
                 "ts long, event_time timestamp, prior_max long")
COUNTS_SCHEMA = "window_end_ms long, item_id long, view_count long"
RANKS_SCHEMA = "window_end_ms long, rank long, item_id long, view_count long"
OPEN_SCHEMA = "item_id long, pane long, reached long, n long"
LATE_SCHEMA = "log_offset long, item_id long, ts long, lateness_s long, dropped_windows int"
QUARANTINE_SCHEMA = "log_offset long, user_id long, item_id long, category_id int, behavior string, ts long"
REJECTED_LINES_SCHEMA = "line_no long, line string, reason string"


def late_views(size: str, slide: str) -> callable:
    """Side output: page views that miss at least one of their windows.

    A copy that comes in a later micro-batch than its original also misses the
    windows that may have been emitted before it came.
    """
    size_s, slide_s = duration_seconds(size), duration_seconds(slide)
    n_windows = size_s // slide_s

    def pick(stamped: DataFrame) -> DataFrame:
        first_end = (F.floor(F.col("ts") / F.lit(slide_s)) + F.lit(1)) * F.lit(slide_s)
        closed = F.greatest("prior_max", "closed_until")
        missed = F.floor((closed - first_end) / F.lit(slide_s)) + F.lit(1)
        dropped = F.least(F.greatest(missed, F.lit(0)), F.lit(n_windows)).cast("int")
        views = stamped.where((F.col("behavior") == F.lit("pv")) & closed.isNotNull())
        return (views.withColumn("dropped_windows", dropped).where(F.col("dropped_windows") > 0)
                .select("log_offset", "item_id", "ts",
                        (closed - F.col("ts")).alias("lateness_s"), "dropped_windows"))

    return pick


class HotItemsStream:
    """Hot items over a folder of behaviour-log files, run as two streams."""

    def __init__(self, spark: SparkSession, folder: str, size: str = "30 minutes",
                 slide: str = "5 minutes", n: int = 10, key: str = "item_id", store: ScoredStore | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.size, self.slide, self.n = size, slide, n
        self.key = key
        self.store = store
        self.landing = self._landing()

    def _landing(self) -> ArrivalLanding:
        return ArrivalLanding(
            self.spark, f"{self.folder}/stage1", "log_offset", "ts", ["event_time", "user_id", "item_id"],
            side_outputs={"late_rows": late_views(self.size, self.slide)},
            prepare=lambda df: df.withColumn("event_time", seconds_to_time("ts")))

    def _panes(self, landed: DataFrame) -> DataFrame:
        """Views per key and pane, told apart by the windows of the pane that they came too late for."""
        pane = pane_seconds(self.size, self.slide)
        views = with_pane(page_views(landed).where(F.col(self.key).isNotNull()), "ts", self.size, self.slide)
        closed = F.col("prior_max") - F.pmod("prior_max", F.lit(pane))
        rows = views.select(self.key, "pane", F.when(closed > F.col("pane"), closed).alias("reached"))
        return pane_counts(rows, [self.key], task_count(rows), ["reached"])

    def _emit(self, landed: DataFrame, batch_id: int) -> None:
        if exists(self.spark, f"{self.folder}/progress/batch_id={batch_id}"):
            return  # a replayed batch: everything it writes is committed
        before = last_progress(self.spark, f"{self.folder}/progress", batch_id)
        latest = landed.agg(F.max("ts")).first()[0]
        if latest is None:
            return
        panes = self._panes(landed)
        closed_until = latest
        if before is not None:
            closed_until = max(latest, before.closed_until)
            panes = panes.unionByName(self.spark.read.schema(self._keyed(OPEN_SCHEMA)).parquet(
                f"{self.folder}/open/batch_id={before.batch}"))
        still_open = F.col("pane") + duration_seconds(self.size) > F.lit(closed_until)
        write_once(panes.where(still_open), f"{self.folder}/open/batch_id={batch_id}")

        end = F.expr("window_end_ms div 1000")
        closing = (end <= F.lit(closed_until)) & (F.col("reached").isNull() | (end > F.col("reached")))
        if before is not None:
            closing = closing & (end > F.lit(before.closed_until))
        windows = expand_panes(panes, [self.key], self.size, self.slide, task_count(panes)).where(closing)
        counts = windows.groupBy(self.key, "window_end_ms").agg(F.sum("n").alias("view_count"))
        write_once(counts.select("window_end_ms", self.key, "view_count"), f"{self.folder}/counts/batch_id={batch_id}")
        counts = self.spark.read.schema(self._keyed(COUNTS_SCHEMA)).parquet(f"{self.folder}/counts/batch_id={batch_id}")
        ranked = top_n(counts, ["window_end_ms"], "view_count", self.key, self.n)
        write_once(ranked.select("window_end_ms", "rank", self.key, "view_count"),
                   f"{self.folder}/rankings/batch_id={batch_id}")
        if self.store is not None:
            committed = self.spark.read.schema(RANKS_SCHEMA).parquet(f"{self.folder}/rankings/batch_id={batch_id}")
            self.store.publish(item_board_writes(committed), ["window_end_ms", "rank"])
        write_once(self.spark.createDataFrame([(batch_id, closed_until)], PROGRESS_SCHEMA),
                   f"{self.folder}/progress/batch_id={batch_id}")
        if before is not None:
            remove_own(self.spark, f"{self.folder}/open/batch_id={before.batch}")

    def run(self, source: DataFrame) -> None:
        """Process every file available in ``source`` through both stages."""
        self.landing.run(source)
        run_to_completion(self._writer())

    def start(self, source: DataFrame, interval: str) -> RunningJob:
        """Take in what arrives in ``source`` every ``interval`` ('1 minute') until stopped."""
        return start_live([self.landing.writer(source), self._writer()], interval)

    def _writer(self) -> DataStreamWriter:
        landed = self.landing.landed_stream(LANDED_SCHEMA)
        return (landed.select(self.key, "behavior", "ts", "prior_max").writeStream.foreachBatch(self._emit)
                .option("checkpointLocation", f"{self.folder}/_checkpoint/counting"))

    def _keyed(self, schema: str) -> str:
        """``schema`` with the key that is counted in the place of the item."""
        return schema.replace("item_id long", f"{self.key} {'int' if self.key == 'category_id' else 'long'}")

    def rankings(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/rankings", self._keyed(RANKS_SCHEMA)).select(
            "window_end_ms", "rank", self.key, "view_count")

    def counts(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/counts", self._keyed(COUNTS_SCHEMA)).select(
            "window_end_ms", self.key, "view_count")

    def late_rows(self) -> DataFrame:
        return self.landing.side("late_rows", LATE_SCHEMA).select(
            "log_offset", "item_id", "ts", "lateness_s", "dropped_windows")

    def landed(self) -> DataFrame:
        return self.landing.landed(LANDED_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self.landing.quarantine(QUARANTINE_SCHEMA)


class HotItemsLinesStream(HotItemsStream):
    """Hot items over a growing folder of raw CSV lines (``line_no, line``).

    Lines arrive in ``line_no`` order.  Malformed ones are set aside with their
    number and reason; valid ones whose time no timestamp can hold fall into no
    window and advance no time.
    """

    def _landing(self) -> ArrivalLanding:
        return ArrivalLanding(
            self.spark, f"{self.folder}/stage1", "log_offset", "ts", ["event_time"],
            side_outputs={"late_rows": late_views(self.size, self.slide)},
            prepare=lambda df: df.withColumn(
                "event_time", F.when(F.col("reason").isNull(), seconds_to_time("ts"))),
            set_aside_only=["line", "reason"])

    @staticmethod
    def _parsed(lines: DataFrame) -> DataFrame:
        return parse_lines(lines).drop("event_time").withColumnRenamed("line_no", "log_offset")

    def run(self, source: DataFrame) -> None:
        super().run(self._parsed(source))

    def start(self, source: DataFrame, interval: str) -> RunningJob:
        return super().start(self._parsed(source), interval)

    def rejected_lines(self) -> DataFrame:
        """``line_no, line, reason`` of the malformed lines."""
        set_aside = self.landing.quarantine("log_offset long, line string, reason string")
        return set_aside.where("reason is not null").select(
            F.col("log_offset").alias("line_no"), "line", "reason")
