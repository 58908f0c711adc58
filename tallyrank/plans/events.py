"""Disordered event streams: event-time sort, late events and a disorder profile.

Events arrive in ``event_id`` order with up to about a second of disorder in
``event_time``.  The batch sort runs as SQL over a registered view and
carries the order as a ``position`` column.  The late-event side output and
the profile measure disorder against M(r), the largest event time that
arrived earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.time import time_to_millis
from tallyrank.operators.lateness import with_prior_max
from tallyrank.operators.ordering import with_global_position
from tallyrank.sources.tables import read_table

BOUND_MS = 1000

EVENT_ORDER_SQL = """
SELECT event_id, unix_millis(event_time) AS event_time_ms
FROM {view}
ORDER BY event_time, event_id
"""


def sorted_by_sql(spark: SparkSession, events: DataFrame, view: str = "disordered_events") -> DataFrame:
    """``position, event_id, event_time_ms``: the events in event-time order
    (ties by id) as a SQL query over ``view``."""
    events.createOrReplaceTempView(view)
    ordered = spark.sql(EVENT_ORDER_SQL.format(view=view))
    return with_global_position(ordered, presorted=True).select("position", "event_id", "event_time_ms")


def sql_event_time_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events in event-time order through SQL, with their position."""
    return sorted_by_sql(spark, read_table(spark, data_dir, "disordered_events"))


def with_arrival_max(events: DataFrame) -> DataFrame:
    """Add ``prior_max_ms``: the largest event time (ms) of earlier arrivals."""
    ms = events.select("event_id", time_to_millis("event_time").alias("event_time_ms"))
    return with_prior_max(ms, "event_id", "event_time_ms", "prior_max_ms")


def late_event_rows(spark: SparkSession, data_dir: str, bound_ms: int = BOUND_MS) -> DataFrame:
    """Events more than ``bound_ms`` older than an earlier arrival: the rows a
    watermark of that delay drops."""
    marked = with_arrival_max(read_table(spark, data_dir, "disordered_events"))
    late = marked.where(F.col("event_time_ms") < F.col("prior_max_ms") - F.lit(bound_ms))
    return late.select("event_id", "event_time_ms",
                       (F.col("prior_max_ms") - F.col("event_time_ms")).alias("lateness_ms"))


def event_disorder_profile(spark: SparkSession, data_dir: str, bound_ms: int = BOUND_MS) -> DataFrame:
    """One row measuring disorder: rows, out-of-order rows, rows beyond the
    bound, the largest lateness, distinct times and rows sharing a time."""
    marked = with_arrival_max(read_table(spark, data_dir, "disordered_events"))
    lateness = F.greatest(F.coalesce(F.col("prior_max_ms"), F.lit(0)) - F.col("event_time_ms"), F.lit(0))
    per_time = (marked.select("event_time_ms", lateness.alias("lateness"))
                .groupBy("event_time_ms")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("lateness") > 0).alias("ooo"),
                     F.count_if(F.col("lateness") > bound_ms).alias("beyond"),
                     F.max("lateness").alias("max_late")))
    totals = {"total_rows": F.sum("n"), "out_of_order_rows": F.sum("ooo"), "beyond_bound_rows": F.sum("beyond"),
              "max_lateness_ms": F.max("max_late"), "distinct_times": F.count(F.lit(1)),
              "tied_rows": F.sum(F.when(F.col("n") > 1, F.col("n")))}
    return per_time.agg(*[F.coalesce(total, F.lit(0)).cast("long").alias(name) for name, total in totals.items()])


# -- reference SQL (DuckDB, tables registered as views) ------------------------

EVENTS_IN_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY event_time, event_id) - 1 AS position, event_id,
  epoch_us(event_time) // 1000 AS event_time_ms
FROM disordered_events
"""

_ARRIVAL_MAX_SQL = """
SELECT event_id, epoch_us(event_time) // 1000 AS t,
  max(epoch_us(event_time) // 1000) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
FROM disordered_events
"""

LATE_EVENTS_SQL = f"""
SELECT event_id, t AS event_time_ms, m - t AS lateness_ms FROM ({_ARRIVAL_MAX_SQL}) WHERE t < m - 1000
"""

DISORDER_PROFILE_SQL = f"""
WITH a AS (SELECT t, greatest(coalesce(m, 0) - t, 0) AS late FROM ({_ARRIVAL_MAX_SQL})),
c AS (SELECT t, count(*) AS n FROM a GROUP BY t)
SELECT count(*) AS total_rows, count(*) FILTER (WHERE late > 0) AS out_of_order_rows,
  count(*) FILTER (WHERE late > 1000) AS beyond_bound_rows, max(late) AS max_lateness_ms,
  (SELECT count(*) FROM c) AS distinct_times, (SELECT coalesce(sum(n), 0) FROM c WHERE n > 1) AS tied_rows
FROM a
"""
