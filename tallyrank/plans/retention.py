"""Keeps the leaderboard store and the results tables from growing for ever."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.time import MS_PER_DAY
from tallyrank.plans.hot_items import ITEM_PAYLOADS_SQL, hot_item_payloads
from tallyrank.plans.weekly import BOARD_PREFIX as WEEK_PREFIX
from tallyrank.plans.weekly import WEEK_PAYLOADS_SQL, weekly_payloads
from tallyrank.session import run_folder
from tallyrank.sinks.boards import BoardStore
from tallyrank.sinks.commit import PartitionVersions
from tallyrank.sinks.tables import VersionedTable

KEEP_DAYS = 28


def entry_window_end() -> Column:
    """When the window of a board entry ended: item boards order their writes by
    the window's end, weekly boards by its start."""
    weekly = F.col("set_key").startswith(f"{WEEK_PREFIX}:")
    return F.col("write_order.by0") + F.when(weekly, 7 * MS_PER_DAY).otherwise(0)


def expire_boards(store: BoardStore, keep_days: int = KEEP_DAYS,
                  tables: Iterable[PartitionVersions | VersionedTable] = ()) -> None:
    """Remove the members whose window ended ``keep_days`` or more before the newest
    one, and what newer versions of the store and of the results ``tables`` have replaced.

    Running it again removes nothing more.  Only versions written by this
    process are removed, so run it beside the jobs that publish.
    """
    entries = store.entries()
    if entries is not None:
        newest = entries.agg(F.max(entry_window_end())).first()[0]
        store.remove(entry_window_end() <= newest - keep_days * MS_PER_DAY)
    for kept in (store, *tables):
        kept.remove_replaced()


def board_retention_job(spark: SparkSession, data_dir: str, keep_days: int = KEEP_DAYS,
                        store_path: str | None = None) -> DataFrame:
    """Publish the item and weekly boards to one store, then keep only the last weeks of them."""
    store = BoardStore(spark, store_path or f"{run_folder(spark, 'kept-boards')}/store")
    store.publish(hot_item_payloads(spark, data_dir), ["window_end_ms", "rank"])
    store.publish(weekly_payloads(spark, data_dir), ["window_start_ms", "rank"])
    expire_boards(store, keep_days)
    entries = store.entries()
    if entries is None:
        return store.members().withColumn("window_end_ms", F.lit(None).cast("long"))
    return entries.select("set_key", "score", "member", entry_window_end().alias("window_end_ms"))


# -- reference SQL (DuckDB, tables registered as views) ------------------------

KEPT_BOARDS_SQL = f"""
WITH w AS (
  SELECT set_key, score, member, rank, window_end_ms AS e FROM ({ITEM_PAYLOADS_SQL}) UNION ALL
  SELECT set_key, score, member, rank, window_start_ms + 604800000 FROM ({WEEK_PAYLOADS_SQL})),
b AS (SELECT set_key, score, arg_max(member, e * 100 + rank) AS member, max(e) AS window_end_ms
      FROM w GROUP BY set_key, score)
SELECT * FROM b WHERE window_end_ms > (SELECT max(window_end_ms) FROM b) - 2419200000
"""
