"""Word counts over a stream of text lines.

``WordCountStream`` counts tokens in sliding windows of each line's arrival
time.  The latest arrival closes windows without delay.  Each micro-batch adds its
tokens to the counts of windows that earlier ones left open, and commits the windows
that closed once under its id, so a replay does not duplicate them.  Counts of windows
still open are committed under ``open`` for the next micro-batch, and ``progress`` last.
What is kept grows with the lines of the last window and not with the feed.

``ClockWordCounts`` counts on the processing clock, as a socket job without
event time does: each micro-batch stamps its lines with the current time and
updates the windows that hold it (update mode).  A watermark on that time lets
Spark forget the windows that are over.  The latest count of every (window,
word) is the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.render import word_count_line
from tallyrank.functions.text import tokenize
from tallyrank.functions.time import duration_seconds, event_window, window_end_ms, window_start_ms
from tallyrank.sinks.commit import exists, remove_own, write_once
from tallyrank.streaming.runner import PROGRESS_SCHEMA, last_progress, read_or_empty, run_to_completion

COUNTS_SCHEMA = "window_start_ms long, window_end_ms long, word string, word_count long"


def _window_tokens(lines: DataFrame, time_col: str, size: str, slide: str) -> DataFrame:
    tokens = lines.select(time_col, F.explode(tokenize("value")).alias("word"))
    return tokens.select(event_window(time_col, size, slide).alias("window"), "word")


def _flat(counts: DataFrame) -> DataFrame:
    return counts.select(window_start_ms("window").alias("window_start_ms"),
                         window_end_ms("window").alias("window_end_ms"), "word", "word_count")


class WordCountStream:
    """Sliding-window token counts on arrival time, closed windows only."""

    def __init__(self, spark: SparkSession, folder: str, size: str = "10 seconds", slide: str = "5 seconds",
                 text_lines: bool = False):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.size, self.slide = size, slide
        self.text_lines = text_lines

    def _emit(self, lines: DataFrame, batch_id: int) -> None:
        if exists(self.spark, f"{self.folder}/progress/batch_id={batch_id}"):
            return  # a replayed batch: everything it writes is committed
        latest = lines.agg(F.unix_seconds(F.max("arrival_ts"))).first()[0]
        if latest is None:
            return
        before = last_progress(self.spark, f"{self.folder}/progress", batch_id)
        closed_until = latest if before is None else max(latest, before.closed_until)
        counts = f"{self.folder}/counts/batch_id={batch_id}"
        over = F.col("window_end_ms") <= F.lit(closed_until * 1000)
        write_once(self._counted(lines, before, over), counts)
        if self.text_lines:
            closed = self.spark.read.schema(COUNTS_SCHEMA).parquet(counts)
            write_once(closed.select(word_count_line("word", "word_count").alias("value")),
                       f"{self.folder}/text/batch_id={batch_id}", fmt="text")
        recent = lines.where(F.unix_seconds("arrival_ts") >= closed_until - duration_seconds(self.size))
        write_once(self._counted(recent, before, ~over), f"{self.folder}/open/batch_id={batch_id}")
        write_once(self.spark.createDataFrame([(batch_id, closed_until)], PROGRESS_SCHEMA),
                   f"{self.folder}/progress/batch_id={batch_id}")
        if before is not None:
            remove_own(self.spark, f"{self.folder}/open/batch_id={before.batch}")

    def _counted(self, lines: DataFrame, before: Row | None, wanted: Column) -> DataFrame:
        """The counts of the ``wanted`` windows, with what earlier micro-batches counted in them."""
        tokens = _flat(_window_tokens(lines, "arrival_ts", self.size, self.slide).withColumn(
            "word_count", F.lit(1).cast("long")))
        if before is not None:
            tokens = tokens.where(F.col("window_end_ms") > before.closed_until * 1000).unionByName(
                self.spark.read.schema(COUNTS_SCHEMA).parquet(f"{self.folder}/open/batch_id={before.batch}"))
        return tokens.where(wanted).groupBy("window_start_ms", "window_end_ms", "word").agg(
            F.sum("word_count").alias("word_count"))

    def run(self, lines: DataFrame) -> None:
        writer = (lines.select("arrival_ts", "value").writeStream.foreachBatch(self._emit)
                  .option("checkpointLocation", f"{self.folder}/_checkpoint/counting"))
        run_to_completion(writer)

    def counts(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/counts", COUNTS_SCHEMA).select(
            "window_start_ms", "window_end_ms", "word", "word_count")

    def lines(self) -> DataFrame:
        """``window_end_ms, word, word_count, line`` of every emitted count;
        with ``text_lines`` each micro-batch also commits its lines under
        ``<folder>/text`` as plain text."""
        return self.counts().select("window_end_ms", "word", "word_count",
                                    word_count_line("word", "word_count").alias("line"))

    def text_folder(self) -> str:
        return f"{self.folder}/text"


class ClockWordCounts:
    """Sliding-window token counts on the processing clock (update mode)."""

    def __init__(self, spark: SparkSession, folder: str, size: str = "10 seconds", slide: str = "5 seconds"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.size, self.slide = size, slide

    def _emit(self, updated: DataFrame, batch_id: int) -> None:
        write_once(_flat(updated), f"{self.folder}/updates/batch_id={batch_id}")

    def run(self, lines: DataFrame) -> None:
        stamped = lines.withColumn("processing_time", F.current_timestamp()).withWatermark(
            "processing_time", "0 seconds")
        counts = _window_tokens(stamped, "processing_time", self.size, self.slide).groupBy("window", "word").agg(
            F.count(F.lit(1)).alias("word_count"))
        writer = (counts.writeStream.outputMode("update").foreachBatch(self._emit)
                  .option("checkpointLocation", f"{self.folder}/_checkpoint/counts"))
        run_to_completion(writer)

    def counts(self) -> DataFrame:
        """The latest count of every (window, word)."""
        updates = read_or_empty(self.spark, f"{self.folder}/updates", COUNTS_SCHEMA + ", batch_id long")
        return updates.groupBy("window_start_ms", "window_end_ms", "word").agg(
            F.max_by("word_count", "batch_id").alias("word_count"))
