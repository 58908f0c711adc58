"""Boards over time: the members that survive an at-least-once write log or held
a place earlier, what changes on the hot-items board, and what it sells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.functions.time import duration_seconds, utc_day
from tallyrank.operators.runs import with_runs
from tallyrank.operators.upsert import last_write_wins
from tallyrank.plans.hot_items import TOP_ITEMS_SQL, WINDOW_SLIDE, top_items
from tallyrank.session import run_folder
from tallyrank.sinks.boards import BoardStore
from tallyrank.sources.tables import read_table

WRITE_ORDER = ["batch_id", "write_seq"]


def scored_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member of the last write of every (set_key, score)."""
    return last_write_wins(read_table(spark, data_dir, "board_writes"), WRITE_ORDER)


def sorted_set_publish(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Publish the write log to a board store and read every set back by score."""
    store = BoardStore(spark, store_path or f"{run_folder(spark, 'boards')}/store")
    store.publish(read_table(spark, data_dir, "board_writes"), WRITE_ORDER)
    return store.read_sets()


def member_versions(writes: DataFrame) -> DataFrame:
    """Every member that each (set key, score) has held, from which write to which.

    Successive writes of one member are one version; the first write of the next
    version ends it.  Copies (equal batch and sequence) count once, wherever they
    stand in the log.  An entry with very many writes is split over tasks.
    """
    entry = ["set_key", "score"]
    once = writes.select(*entry, *WRITE_ORDER, "member").dropDuplicates(WRITE_ORDER)
    runs = with_runs(once, entry, WRITE_ORDER, ["member"], lambda before: before["member"] != F.col("member"))
    first = F.min(F.struct(*WRITE_ORDER))
    versions = runs.groupBy("run", *entry).agg(first.alias("start"), F.first("member").alias("member"))
    # runs are numbered without gaps, so the next version has the next number
    following = versions.select((F.col("run") - 1).alias("run"), *entry, F.col("start").alias("end"))
    oldest = versions.groupBy(*entry).agg(F.min("run").alias("oldest"))
    return versions.join(following, ["run", *entry], "left").join(oldest, entry).select(
        *entry, (F.col("run") - F.col("oldest")).alias("version"), "member",
        F.col("start.batch_id").alias("from_batch_id"), F.col("start.write_seq").alias("from_write_seq"),
        F.col("end.batch_id").alias("until_batch_id"), F.col("end.write_seq").alias("until_write_seq"))


def board_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions of every board entry, so that boards can be restored as of any batch."""
    return member_versions(read_table(spark, data_dir, "board_writes"))


def board_changes(ranked: DataFrame, slide: str = WINDOW_SLIDE) -> DataFrame:
    """What differs between the board of each window and that of the window before.

    Every ranked row stands for itself on its own board and for the board before
    on the next one, so one grouping compares all boards, emptied ones included, and
    the ranking is computed once.
    """
    none, end = F.lit(None).cast("long"), F.col("window_end_ms")
    now = F.struct(end.alias("window_end_ms"), "item_id", "rank", none.alias("previous_rank"))
    next_board = F.struct((end + duration_seconds(slide) * 1000).alias("window_end_ms"), "item_id",
                          none.alias("rank"), F.col("rank").alias("previous_rank"))
    both = ranked.select(F.inline(F.array(now, next_board))).groupBy("window_end_ms", "item_id").agg(
        F.max("previous_rank").alias("previous_rank"), F.max("rank").alias("rank"))
    change = (F.when(F.col("previous_rank").isNull(), "entered").when(F.col("rank").isNull(), "left")
              .when(F.col("rank") < F.col("previous_rank"), "up").when(F.col("rank") > F.col("previous_rank"), "down"))
    return both.withColumn("change", change).where("change is not null")


def leaderboard_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changes of the hot-items board every 5 minutes, for clients that hold the board before."""
    return board_changes(top_items(read_table(spark, data_dir, "behavior_log")))


def sales_by_rank(log: DataFrame, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Purchases of each UTC day on each rank of the board showing at their moment.

    The board showing is the one of the last window that had ended.  Purchases are
    counted per item and board before they meet the ranks, so an item bought very
    often costs one row a board.
    """
    step = F.lit(duration_seconds(slide)).cast("long")
    bought = (log.where((F.col("behavior") == "buy") & F.col("ts").isNotNull()).dropDuplicates(["log_offset"])
              .groupBy(((F.col("ts") - F.pmod("ts", step)) * 1000).alias("window_end_ms"), "item_id")
              .agg(F.count(F.lit(1)).alias("n")))
    placed = bought.join(top_items(log).select("window_end_ms", "item_id", "rank"), ["window_end_ms", "item_id"], "left")
    per_rank = placed.groupBy(utc_day("window_end_ms").alias("day"), "rank").agg(F.sum("n").alias("purchases"))
    total = F.sum("purchases").over(Window.partitionBy("day"))  # at most eleven rows a day
    return per_rank.withColumn("day_purchases", total).where("rank is not null")


def board_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many purchases fall on each place of the hot-items board, to see whether it sells."""
    return sales_by_rank(read_table(spark, data_dir, "behavior_log"))


# -- reference SQL (DuckDB, tables registered as views) ------------------------

LAST_WRITES_SQL = """
SELECT set_key, score, arg_max(member, batch_id * 1000000 + write_seq) AS member
FROM board_writes GROUP BY set_key, score
"""

SETS_IN_ORDER_SQL = f"""
SELECT set_key, row_number() OVER (PARTITION BY set_key ORDER BY score, member) - 1 AS position, score, member
FROM ({LAST_WRITES_SQL})
"""

MEMBER_VERSIONS_SQL = """
WITH w AS (SELECT DISTINCT ON (batch_id, write_seq) * FROM board_writes),
s AS (SELECT *, lag(member) OVER e IS DISTINCT FROM member AS starts FROM w
      WINDOW e AS (PARTITION BY set_key, score ORDER BY batch_id, write_seq))
SELECT set_key, score, row_number() OVER e - 1 AS version, member, batch_id AS from_batch_id,
  write_seq AS from_write_seq, lead(batch_id) OVER e AS until_batch_id, lead(write_seq) OVER e AS until_write_seq
FROM s WHERE starts WINDOW e AS (PARTITION BY set_key, score ORDER BY batch_id, write_seq)
"""

BOARD_CHANGES_SQL = f"""
WITH r AS ({TOP_ITEMS_SQL})
SELECT window_end_ms, item_id, previous_rank, rank,
  CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
       WHEN rank < previous_rank THEN 'up' ELSE 'down' END AS change
FROM (SELECT coalesce(n.window_end_ms, p.due) AS window_end_ms, coalesce(n.item_id, p.item_id) AS item_id,
        p.rank AS previous_rank, n.rank AS rank
      FROM r n FULL JOIN (SELECT *, window_end_ms + 300000 AS due FROM r) p
      ON n.window_end_ms = p.due AND n.item_id = p.item_id)
WHERE rank IS DISTINCT FROM previous_rank
"""

SALES_BY_RANK_SQL = f"""
WITH b AS (SELECT DISTINCT ON (log_offset) item_id, ts FROM behavior_log WHERE behavior = 'buy' AND ts IS NOT NULL),
p AS (SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m-%d') AS day, r.rank
      FROM b LEFT JOIN ({TOP_ITEMS_SQL}) r ON r.item_id = b.item_id AND r.window_end_ms = ts // 300 * 300000),
d AS (SELECT day, count(*) AS day_purchases FROM p GROUP BY day)
SELECT day, rank, count(*) AS purchases, any_value(day_purchases) AS day_purchases
FROM p JOIN d USING (day) WHERE rank IS NOT NULL GROUP BY day, rank
"""
