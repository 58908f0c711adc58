"""How long the hot-items stream should wait for late rows.

A stream that waits longer drops fewer views but shows its boards later.  For
each delay of the watermark, the boards that such a stream would show are
compared with those that count every view.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators.lateness import with_prior_max
from tallyrank.operators.ranking import top_n
from tallyrank.operators.windows import expand_panes, pane_seconds, task_count, with_pane
from tallyrank.plans.hot_items import TOP_N, WINDOW_SIZE, WINDOW_SLIDE, page_views
from tallyrank.sources.tables import read_table

#: None, 5 and 30 minutes, 2 hours, 1 and 3 days.
DELAYS_S = (0, 300, 1800, 7200, 86_400, 259_200)


def delay_effects(log: DataFrame, delays_s: Sequence[int] = DELAYS_S, size: str = WINDOW_SIZE,
                  slide: str = WINDOW_SLIDE, n: int = TOP_N) -> DataFrame:
    """``delay_s, dropped_views, places, right_places`` for every delay.

    Views are counted per window and item once, with one counter for each delay,
    so more delays cost no more passes over the log.  Only windows that end by
    the latest time of the log are compared; a log without rows gives zeros.
    """
    latest = log.agg(F.max("ts")).first()[0]
    rows = with_prior_max(log.select("log_offset", "item_id", "behavior", "ts"), "log_offset", "ts")
    views = page_views(rows).where(F.col("item_id").isNotNull())
    timed = with_pane(views, "ts", size, slide)
    # the time already reached matters only where it closes a window of the pane
    reached = F.when(F.col("prior_max") >= F.col("pane") + pane_seconds(size, slide), F.col("prior_max"))
    panes = timed.groupBy("item_id", "pane", reached.alias("reached")).agg(F.count(F.lit(1)).alias("n"))
    end_s = F.expr("window_end_ms div 1000")
    shown = expand_panes(panes, ["item_id"], size, slide, task_count(timed)).where(end_s <= F.lit(latest).cast("long"))
    counts = shown.groupBy("item_id", "window_end_ms").agg(
        F.sum("n").alias("views"),
        *[F.sum(F.when(F.col("reached").isNull() | (end_s > F.col("reached") - d), F.col("n")).otherwise(0))
          .alias(f"within_{d}") for d in delays_s])

    every_view = F.struct(F.lit(None).cast("long").alias("delay_s"), F.col("views").alias("n"))
    boards = counts.select("window_end_ms", "item_id", F.inline(F.array(every_view, *[
        F.struct(F.lit(d).cast("long").alias("delay_s"), F.col(f"within_{d}").alias("n")) for d in delays_s])))
    ranked = top_n(boards.where("n > 0"), ["delay_s", "window_end_ms"], "n", "item_id", n)
    places = ranked.groupBy("window_end_ms", "rank", "item_id").agg(
        F.count_if(F.col("delay_s").isNull()).alias("true"),
        *[F.count_if(F.col("delay_s") == d).alias(f"at_{d}") for d in delays_s])

    none = F.lit(0).cast("long")
    dropped = _per_delay(counts, delays_s, lambda d: {
        "dropped_views": F.sum(F.col("views") - F.col(f"within_{d}")), "places": none, "right_places": none})
    compared = _per_delay(places, delays_s, lambda d: {
        "dropped_views": none, "places": F.sum("true"), "right_places": F.sum(F.col("true") * F.col(f"at_{d}"))})
    return dropped.unionByName(compared).groupBy("delay_s").agg(
        *[F.sum(c).alias(c) for c in ("dropped_views", "places", "right_places")])


def _per_delay(rows: DataFrame, delays_s: Sequence[int], totals: Callable[[int], dict[str, Column]]) -> DataFrame:
    """One row for each delay with its ``totals`` over ``rows``, 0 where there are none."""
    sums = rows.agg(*[F.struct(F.lit(d).cast("long").alias("delay_s"), *[
        F.coalesce(total, F.lit(0)).alias(name) for name, total in totals(d).items()]).alias(f"d{d}") for d in delays_s])
    return sums.select(F.inline(F.array(*sums.columns)))


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many views the live boards miss, and how many places they get right, for each delay."""
    return delay_effects(read_table(spark, data_dir, "behavior_log"))


# -- reference SQL (DuckDB, tables registered as views) ------------------------
# m is the largest ts of rows with a smaller log_offset; the delay NULL stands for boards that count every view.

DELAY_EFFECTS_SQL = """
WITH b AS (SELECT *, max(ts) OVER (ORDER BY log_offset RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM behavior_log),
w AS (SELECT item_id, (ts // 300 - i) * 300 + 1800 AS we, m FROM b, range(0, 6) r(i)
      WHERE behavior = 'pv' AND ts IS NOT NULL AND we <= (SELECT max(ts) FROM behavior_log)),
d AS (SELECT unnest([NULL, 0, 300, 1800, 7200, 86400, 259200]) AS delay_s),
c AS (SELECT delay_s, we, item_id, count(*) AS n FROM w, d
      WHERE delay_s IS NULL OR m IS NULL OR we > m - delay_s GROUP BY ALL),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY delay_s, we ORDER BY n DESC, item_id) AS rank FROM c)
      WHERE rank <= 10)
SELECT delay_s::BIGINT AS delay_s,
  (SELECT count(*) FROM w WHERE we <= m - delay_s)::BIGINT AS dropped_views,
  (SELECT count(*) FROM r WHERE r.delay_s IS NULL)::BIGINT AS places,
  (SELECT count(*) FROM r t JOIN r s USING (we, rank, item_id)
   WHERE t.delay_s IS NULL AND s.delay_s = d.delay_s)::BIGINT AS right_places
FROM d WHERE delay_s IS NOT NULL
"""
