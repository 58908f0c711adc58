"""Leaderboard jobs that keep running and publish to a store of scored boards.

Each named job starts its streams at an interval, lets them take in all input
that is there, and stops them.  A service calls ``start`` of the stream classes
instead and stops the job when it is told to; started again on the same
folder, a job goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyrank.plans.behavior_csv import CHECKED_LINES_SQL
from tallyrank.plans.streams import STREAM_WEEK_BOARD_SQL, machine_source
from tallyrank.session import run_folder
from tallyrank.sinks.boards import BoardStore, ScoredStore
from tallyrank.sources.ingest import MachineIngest
from tallyrank.sources.tables import stream_table
from tallyrank.streaming.hot_items import HotItemsLinesStream
from tallyrank.streaming.runner import RunningJob
from tallyrank.streaming.weekly import WeeklyGrowthStream

INTERVAL = "1 second"


def start_hot_items(spark: SparkSession, data_dir: str, folder: str, store: ScoredStore,
                    interval: str = INTERVAL) -> RunningJob:
    """Rank CSV behaviour lines as they arrive and keep the item boards of ``store`` up to date."""
    lines = stream_table(spark, data_dir, "behavior_lines")
    return HotItemsLinesStream(spark, folder, store=store).start(lines, interval)


def start_weekly_growth(spark: SparkSession, data_dir: str, folder: str, store: ScoredStore,
                        interval: str = INTERVAL) -> RunningJob:
    """Ingest new machines as they are registered and keep the weekly boards of ``store`` up to date."""
    ingest = MachineIngest(spark, f"{folder}/ingest", machine_source(spark, data_dir))
    return WeeklyGrowthStream(spark, f"{folder}/weekly", ingest, boards=store).start(interval)


def live_hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item boards kept by the live job over the CSV lines, late views dropped."""
    root = run_folder(spark, "live-hot-items")
    store = BoardStore(spark, f"{root}/boards")
    job = start_hot_items(spark, data_dir, f"{root}/job", store)
    try:
        job.drain()
    finally:
        job.stop()
    return store.members()


def leaderboard_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item and weekly boards kept in one store by both live jobs, each set in order of score."""
    root = run_folder(spark, "leaderboard-store")
    store = BoardStore(spark, f"{root}/boards")
    jobs: list[RunningJob] = []
    try:
        jobs.append(start_hot_items(spark, data_dir, f"{root}/hot-items", store))
        jobs.append(start_weekly_growth(spark, data_dir, f"{root}/weekly", store))
        for job in jobs:
            job.drain()
    finally:
        for job in jobs:
            job.stop()
    return store.read_sets()


# -- reference SQL (DuckDB, tables registered as views) ------------------------
# m is the largest time of the valid lines before a line; times that no timestamp can hold do not count.

LIVE_BOARD_SQL = f"""
WITH b AS (SELECT line_no, item_id, behavior, ts,
    max(ts) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM ({CHECKED_LINES_SQL}) WHERE reason IS NULL AND ts BETWEEN -9223372036854 AND 9223372036854),
w AS (SELECT item_id, (ts - (ts % 300 + 300) % 300) + 300 * i AS we, m FROM b, range(1, 7) r(i) WHERE behavior = 'pv'),
c AS (SELECT we, item_id, count(*) AS n FROM w
      WHERE (m IS NULL OR we > m) AND we <= (SELECT max(ts) FROM b) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY n DESC, item_id) - 1 AS rank FROM c)
SELECT 'topN:' || item_id AS set_key, n::DOUBLE AS score,
  arg_max('{{"itemId":' || item_id || ',"key":' || item_id || ',"rank":' || rank || ',"scored":' || n
          || '.0,"viewCount":' || n || '}}', we * 100 + rank) AS member
FROM r WHERE rank < 10 GROUP BY item_id, n
"""

SHARED_STORE_SQL = f"""
SELECT set_key, row_number() OVER (PARTITION BY set_key ORDER BY score) - 1 AS position, score, member
FROM (SELECT * FROM ({LIVE_BOARD_SQL}) UNION ALL SELECT * FROM ({STREAM_WEEK_BOARD_SQL}))
"""
