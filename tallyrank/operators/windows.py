"""Keyed event-time window aggregates.

``windowed_counts`` groups by the event's window(s) and a key.  Spark runs a
partial aggregate before the shuffle, so a hot key costs one row per map task
rather than one per event.  It suits keys that repeat a lot, like words.

``sliding_counts`` is the counting step of the item leaderboards, whose keys are
so many that a partial aggregate would hold nearly every row once for each of
its windows.  Rows are counted per pane first, the stretch between two window
bounds.  Only then do a key's panes meet in one task and expand into windows, so
no more than one row for each pane of a key is ever shuffled, and the number of
tasks follows the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.time import MAX_SECONDS, duration_seconds, event_window, window_end_ms, window_start_ms

#: Rows that one task expands into sliding windows.
TASK_ROWS = 250_000


def windowed_aggregate(df: DataFrame, time_col: Column | str, keys: Sequence[str | Column],
                       aggs: Sequence[Column], size: str, slide: str | None = None) -> DataFrame:
    """Group rows by their time window(s) and ``keys`` and apply ``aggs``.

    The result has a ``window`` struct column, the keys and the aggregates.
    Rows whose time is NULL fall into no window.
    """
    return df.groupBy(event_window(time_col, size, slide).alias("window"), *keys).agg(*aggs)


def windowed_counts(df: DataFrame, time_col: Column | str, keys: Sequence[str | Column],
                    size: str, slide: str | None = None, count_name: str = "n",
                    predicate: Column | None = None) -> DataFrame:
    """Count rows per window and key; with ``predicate``, count only matching rows.

    Groups with no counted row give no output row.
    """
    agg = F.count(F.lit(1)) if predicate is None else F.count_if(predicate)
    out = windowed_aggregate(df, time_col, keys, [agg.alias(count_name)], size, slide)
    if predicate is not None:
        out = out.where(F.col(count_name) > 0)
    return out


def with_window_bounds(df: DataFrame, start: str | None = "window_start_ms",
                       end: str | None = "window_end_ms", drop: bool = True) -> DataFrame:
    """Replace the ``window`` struct by its bounds in epoch milliseconds."""
    if start:
        df = df.withColumn(start, window_start_ms("window"))
    if end:
        df = df.withColumn(end, window_end_ms("window"))
    return df.drop("window") if drop else df


def pane_seconds(size: str, slide: str) -> int:
    """The length of the panes that windows of ``size`` sliding by ``slide`` consist of."""
    return math.gcd(duration_seconds(size), duration_seconds(slide))


def with_pane(df: DataFrame, seconds: str, size: str, slide: str) -> DataFrame:
    """Add ``pane``, the start in epoch seconds of the pane that a row falls in.

    Rows without a time, or with one that no timestamp can hold, are left out.
    """
    pane = F.col(seconds) - F.pmod(seconds, F.lit(pane_seconds(size, slide)))
    return df.where(F.col(seconds).between(-MAX_SECONDS, MAX_SECONDS)).withColumn("pane", pane)


def task_count(df: DataFrame, task_rows: int = TASK_ROWS) -> int:
    """How many tasks the rows of ``df`` need if each expands ``task_rows`` of them."""
    return max(-(-df.count() // task_rows), df.sparkSession.sparkContext.defaultParallelism)


def pane_counts(rows: DataFrame, keys: Sequence[str], tasks: int, within: Sequence[str] = ()) -> DataFrame:
    """``*keys, pane, *within, n``: how many ``rows`` each pane of ``keys`` has, told apart by ``within``."""
    return (rows.repartition(tasks, "pane", *keys).groupBy(*keys, "pane", *within)
            .agg(F.count(F.lit(1)).alias("n")))


def expand_panes(panes: DataFrame, keys: Sequence[str], size: str, slide: str, tasks: int) -> DataFrame:
    """The rows of ``panes`` once for each window that holds them, as ``window_end_ms``.

    All rows of the same ``keys`` are in one task, so grouping by them and the
    window needs no further shuffle.
    """
    length, step = duration_seconds(size), duration_seconds(slide)
    last_start = F.col("pane") - F.pmod("pane", F.lit(step))
    ends = F.array(*[last_start + (length - i * step) for i in range(-(-length // step))])
    return (panes.repartition(tasks, *keys).withColumn("_end", F.explode(ends)).where(F.col("_end") > F.col("pane"))
            .withColumn("window_end_ms", F.col("_end") * 1000).drop("_end"))


def sliding_counts(df: DataFrame, seconds: str, keys: Sequence[str], size: str, slide: str,
                   count_name: str = "n", task_rows: int = TASK_ROWS) -> DataFrame:
    """``*keys, window_end_ms, <count_name>`` for every key and window with a row.

    ``seconds`` names the event time in epoch seconds.
    """
    rows = with_pane(df, seconds, size, slide).select(*keys, "pane")
    tasks = task_count(rows, task_rows)
    return expand_panes(pane_counts(rows, keys, tasks), keys, size, slide, tasks).groupBy(*keys, "window_end_ms").agg(
        F.sum("n").alias(count_name))
