"""Hot items: the most-viewed items of every sliding event-time window.

The job reads the landed behaviour log, keeps page views (behaviour exactly
``'pv'``), counts views per item in 30-minute windows that slide by 5
minutes, and ranks each window by count (ties by item id), keeping the top 10.
Rankings are then turned into scored board writes and reduced to the final
board state.

Plan shape (batch): Parquet scan with the ``pv`` filter pushed down -> shuffle
on (5-minute pane, item) -> count -> shuffle on item -> window expansion and
sum -> partial top-N per window -> shuffle on window -> top-N.  An item meets
itself as one row per pane and a window as N rows per task, so neither a hot
item nor a busy window concentrates raw events in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.functions.render import item_rank_member, rank_line, set_key
from tallyrank.functions.time import duration_seconds, event_window, seconds_to_time, utc_day
from tallyrank.operators.heavy import heavy_hitters
from tallyrank.operators.ranking import rank_within, top_n
from tallyrank.operators.windows import expand_panes, sliding_counts, task_count, with_pane, with_window_bounds
from tallyrank.session import run_folder
from tallyrank.sinks.boards import BoardStore
from tallyrank.sinks.tables import (VersionedTable, day_of_seconds, day_start_seconds, day_table,
                                    days_between, merge_windows, write_day_partitions, write_table)
from tallyrank.sinks.text import write_lines
from tallyrank.sources.tables import read_table

PAGE_VIEW = "pv"
BEHAVIORS = ("pv", "cart", "fav", "buy")
WINDOW_SIZE = "30 minutes"
WINDOW_SLIDE = "5 minutes"
TOP_N = 10
BOARD_PREFIX = "topN"


def is_page_view(behavior: Column | str = "behavior") -> Column:
    """Exactly ``'pv'``: case and white space matter, NULL is not a view."""
    c = F.col(behavior) if isinstance(behavior, str) else behavior
    return c == F.lit(PAGE_VIEW)


def page_views(log: DataFrame) -> DataFrame:
    return log.where(is_page_view())


def item_view_counts(log: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
                     key: str = "item_id") -> DataFrame:
    """``<key>, window_end_ms, view_count`` for every window and key with a view."""
    return sliding_counts(page_views(log).where(F.col(key).isNotNull()), "ts", [key], size, slide, "view_count")


def rank_item_counts(counts: DataFrame, n: int | None = TOP_N, key: str = "item_id",
                     score: str = "view_count") -> DataFrame:
    """``window_end_ms, rank, <key>, <score>`` ranked per window."""
    ranked = top_n(counts, ["window_end_ms"], score, key, n)
    return ranked.select("window_end_ms", "rank", key, score)


def top_items(log: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
              n: int = TOP_N, key: str = "item_id") -> DataFrame:
    return rank_item_counts(item_view_counts(log, size, slide, key), n, key)


# -- named jobs ---------------------------------------------------------------

def hot_items(spark: SparkSession, data_dir: str, size: str = WINDOW_SIZE,
              slide: str = WINDOW_SLIDE, n: int = TOP_N, output: str | None = None) -> DataFrame:
    """The ten most-viewed items in every 30-minute window sliding by 5 minutes,
    written as a ranking table (at ``output``, or a fresh folder of the run)."""
    ranked = top_items(read_table(spark, data_dir, "behavior_log"), size, slide, n)
    return write_table(ranked, output or f"{run_folder(spark, 'hot-items')}/rankings")


def hot_items_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten items per 6-hour window sliding by 1 hour."""
    return top_items(read_table(spark, data_dir, "behavior_log"), "6 hours", "1 hour", TOP_N)


def page_view_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the page-view rows of the behaviour log, copies kept."""
    return page_views(read_table(spark, data_dir, "behavior_log"))


def sliding_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per item and 30-minute/5-minute window."""
    counts = item_view_counts(read_table(spark, data_dir, "behavior_log"))
    start = F.col("window_end_ms") - duration_seconds(WINDOW_SIZE) * 1000
    return counts.select(start.alias("window_start_ms"), "window_end_ms", "item_id", "view_count")


def item_rank_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based rank of every viewed item in each window, without a cut."""
    counts = item_view_counts(read_table(spark, data_dir, "behavior_log"))
    return rank_item_counts(counts, n=None)


def hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-viewed categories per 30-minute/5-minute window."""
    log = read_table(spark, data_dir, "behavior_log")
    return top_items(log, key="category_id")


def hot_items_by_behavior(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Top ten items per window for each behaviour (views, carts, favourites, purchases)."""
    log = read_table(spark, data_dir, "behavior_log")
    events = log.where(F.col("behavior").isin(*BEHAVIORS) & F.col("item_id").isNotNull())
    counts = sliding_counts(events, "ts", ["behavior", "item_id"], WINDOW_SIZE, WINDOW_SLIDE, "event_count")
    ranked = rank_within(counts, ["behavior", "window_end_ms"],
                         [F.col("event_count").desc(), F.col("item_id").asc()], n)
    return ranked.select("behavior", "window_end_ms", "rank", "item_id", "event_count")


def hot_items_per_category(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most-viewed items of every category in every 30-minute window
    sliding by 5 minutes (ties by item id): a leaderboard per shelf.

    A category has few items in a window, so hardly any row can be cut before
    all items of a category meet; the tasks that rank them follow the number of
    views, as those that count them do.
    """
    log = read_table(spark, data_dir, "behavior_log")
    views = page_views(log).where(F.col("item_id").isNotNull() & F.col("category_id").isNotNull())
    counts = sliding_counts(views, "ts", ["category_id", "item_id"], WINDOW_SIZE, WINDOW_SLIDE, "view_count")
    shelves = counts.repartition(task_count(views), "window_end_ms", "category_id")
    ranked = rank_within(shelves, ["window_end_ms", "category_id"],
                         [F.col("view_count").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end_ms", "category_id", "rank", "item_id", "view_count")


def unique_viewer_hot_items(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The ten items with the most distinct viewing users in every 30-minute
    window sliding by 5 minutes (ties by item id).

    Repeated views by one user count once, so a single user reloading a page
    cannot lift an item: a user counts in a window for the last of their panes
    in it.  Users who look at an item in the same pane and don't soon return are
    added up before the panes expand into windows.
    """
    log = read_table(spark, data_dir, "behavior_log")
    views = page_views(log).where(F.col("item_id").isNotNull() & F.col("user_id").isNotNull())
    seen = with_pane(views, "ts", WINDOW_SIZE, WINDOW_SLIDE).select("item_id", "user_id", "pane")
    tasks = task_count(seen)
    later = F.lead("pane").over(Window.partitionBy("item_id", "user_id").orderBy("pane"))
    visits = seen.repartition(tasks, "item_id", "user_id").distinct().withColumn("later", later)
    back = F.when(F.col("later") < F.col("pane") + duration_seconds(WINDOW_SIZE), F.col("later"))
    panes = visits.groupBy("item_id", "pane", back.alias("back")).agg(F.count(F.lit(1)).alias("viewers"))
    last_seen = F.col("back").isNull() | (F.col("window_end_ms") <= F.col("back") * 1000)
    counts = (expand_panes(panes, ["item_id"], WINDOW_SIZE, WINDOW_SLIDE, tasks).where(last_seen)
              .groupBy("item_id", "window_end_ms").agg(F.sum("viewers").alias("viewer_count")))
    ranked = top_n(counts, ["window_end_ms"], "viewer_count", "item_id", n)
    return ranked.select("window_end_ms", "rank", "item_id", "viewer_count")


def ranking_text_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Each ranking row as the text line ``rank itemId viewCount``, written to a
    text folder; returns the rows with their window and rank."""
    ranked = top_items(read_table(spark, data_dir, "behavior_log"))
    rows = ranked.select("window_end_ms", "rank", rank_line("rank", "item_id", "view_count").alias("line"))
    rows = write_table(rows, f"{run_folder(spark, 'ranking-lines')}/rows")
    write_lines(rows, output or f"{run_folder(spark, 'ranking-lines')}/text")
    return rows


def item_board_writes(ranked: DataFrame) -> DataFrame:
    """Ranking rows -> scored writes ``topN:<item>`` with the JSON member.

    ``(window_end_ms, rank)`` is the write order.
    """
    return ranked.select(
        "window_end_ms", "rank",
        set_key(BOARD_PREFIX, "item_id").alias("set_key"),
        F.col("view_count").cast("double").alias("score"),
        item_rank_member("item_id", "rank", "view_count").alias("member"),
    )


def hot_item_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ranking row as a scored board write."""
    return item_board_writes(top_items(read_table(spark, data_dir, "behavior_log")))


def hot_items_publish(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Final board state after upserting every hot-items write into the board
    store (last write wins per set key and score)."""
    store = BoardStore(spark, store_path or f"{run_folder(spark, 'hot-item-boards')}/store")
    store.publish(hot_item_payloads(spark, data_dir), ["window_end_ms", "rank"])
    return store.members()


def approx_hot_items(spark: SparkSession, data_dir: str, support: float = 0.01,
                     error: float = 0.002) -> DataFrame:
    """Heavy-hitter items of every 30-minute/5-minute window with a bounded error.

    Every item with at least ``support`` of the window's views is listed, with
    a count at most ``error`` times the window's views below the truth; the
    window's view total is exact.  Each task ships at most 1/error counters
    per window, however many distinct items the window holds.
    """
    log = read_table(spark, data_dir, "behavior_log")
    views = page_views(log).where(F.col("ts").isNotNull() & F.col("item_id").isNotNull())
    windows = views.select(event_window(seconds_to_time("ts"), WINDOW_SIZE, WINDOW_SLIDE).alias("window"),
                           "item_id")
    keyed = with_window_bounds(windows, start=None)
    hits = heavy_hitters(keyed, ["window_end_ms"], "item_id", support, error)
    return hits.select("window_end_ms", "item_id", "est_count", F.col("group_total").alias("window_views"))


def hot_items_for_days(log: DataFrame, first_day: str | None = None, last_day: str | None = None,
                       size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE, n: int = TOP_N) -> DataFrame:
    """Hot items tagged with ``day``, the UTC date of the window's last
    millisecond; limited to ``[first_day, last_day]`` when given.

    Only the rows that can fall in those days' windows are read (a range
    filter on ``ts`` that reaches the scan).
    """
    if first_day is not None:
        lo = day_start_seconds(first_day) - duration_seconds(size)
        hi = day_start_seconds(last_day) + 86_400
        log = log.where((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))
    ranked = top_items(log, size, slide, n).withColumn("day", utc_day(F.col("window_end_ms") - F.lit(1)))
    if first_day is not None:
        ranked = ranked.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    return ranked.select("day", "window_end_ms", "rank", "item_id", "view_count")


def backfill_days(spark: SparkSession, log: DataFrame, table_path: str,
                  first_day: str | None = None, last_day: str | None = None) -> None:
    """Recompute hot items for ``[first_day, last_day]`` (all days when not
    given) and replace exactly those day partitions of the results table; a
    day that has no ranking any more becomes empty."""
    days = None if first_day is None else days_between(first_day, last_day)
    write_day_partitions(hot_items_for_days(log, first_day, last_day), table_path, RESULTS_SCHEMA, days)


def hot_items_backfill(spark: SparkSession, data_dir: str, table_path: str | None = None,
                       rerun: tuple[str, str] | None = None) -> DataFrame:
    """Build the day-partitioned hot-items table over the whole log, then
    backfill a range of days again (by default the middle third of the days
    the log covers); the table ends up holding every ranking row once."""
    log = read_table(spark, data_dir, "behavior_log")
    path = table_path or f"{run_folder(spark, 'hot-items-by-day')}/table"
    backfill_days(spark, log, path)
    if rerun is None:
        span = log.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
        if span["lo"] is not None:
            lo, hi = int(span["lo"]), int(span["hi"])
            third = (hi - lo) // 3
            rerun = (day_of_seconds(lo + third), day_of_seconds(hi - third))
    if rerun is not None:
        backfill_days(spark, log, path, *rerun)
    by_day = day_table(spark, path, RESULTS_SCHEMA).read()
    return by_day.select("day", "window_end_ms", "rank", "item_id", "view_count")


RESULTS_SCHEMA = "window_end_ms long, rank long, item_id long, view_count long"


def affected_windows(new_rows: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """``window_end_ms`` of every window that gains a page view from ``new_rows``."""
    views = page_views(new_rows).where(F.col("item_id").isNotNull())
    panes = with_pane(views, "ts", size, slide).select("pane").distinct()  # windows consist of whole panes
    windows = panes.select(event_window(seconds_to_time("pane"), size, slide).alias("window"))
    return with_window_bounds(windows, start=None).select("window_end_ms").distinct()


def rows_near_windows(log: DataFrame, windows: DataFrame, size: str = WINDOW_SIZE,
                      slide: str = WINDOW_SLIDE) -> DataFrame:
    """The rows of ``log`` in slides that any of ``windows(window_end_ms)`` touches.

    A range filter on ``ts`` reaches the scan; a semi-join on the slide keeps
    the rows between far-apart windows out of what follows.
    """
    length, step = duration_seconds(size), duration_seconds(slide)
    first, last = windows.agg(F.min("window_end_ms"), F.max("window_end_ms")).first()
    if first is None:
        return log.where(F.lit(False))
    end = F.floor(F.col("window_end_ms") / 1000)
    slides = windows.select(F.explode(F.sequence(end - length, end - 1, F.lit(step).cast("long"))).alias("_slide"))
    near = log.where((F.col("ts") >= first // 1000 - length) & (F.col("ts") < last // 1000))
    return (near.withColumn("_slide", F.col("ts") - F.pmod("ts", F.lit(step)))
            .join(slides.distinct(), "_slide", "left_semi").select(*log.columns))


def merge_late_rows(table: VersionedTable, all_rows: DataFrame, new_rows: DataFrame,
                    size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE, n: int = TOP_N) -> int:
    """Recompute the windows that ``new_rows`` touch over ``all_rows`` and
    merge them into ``table`` by window; returns the new snapshot version.

    The touched windows are written once, so every step that needs them reads
    one short row for each window instead of ``new_rows``.
    """
    affected = write_table(affected_windows(new_rows, size, slide),
                           f"{run_folder(new_rows.sparkSession, 'late-rows')}/windows")
    near = rows_near_windows(all_rows, affected, size, slide)
    counts = item_view_counts(near, size, slide)
    # windows beside the affected ones have only some of their rows here
    touched = counts.join(affected, "window_end_ms", "left_semi")
    recomputed = top_n(touched, ["window_end_ms"], "view_count", "item_id", n).select(
        "window_end_ms", "rank", "item_id", "view_count")
    return merge_windows(table, recomputed, affected)


# -- reference SQL (DuckDB, tables registered as views) ------------------------

PAGE_VIEWS_SQL = """
SELECT log_offset, user_id, item_id, category_id, behavior, ts
FROM behavior_log WHERE behavior = 'pv'
"""

_WINDOW_VIEWS_SQL = """
WITH v AS (
  SELECT {key} AS k, ts * 1000 AS t FROM behavior_log
  WHERE behavior = {behavior} AND ts IS NOT NULL AND {key} IS NOT NULL
), w AS (
  SELECT k, (t // {slide} - i) * {slide} AS ws
  FROM v, range(0, {size} // {slide}) r(i)
)
SELECT ws AS window_start_ms, ws + {size} AS window_end_ms, k, count(*) AS n FROM w
GROUP BY ALL
"""


def _window_counts_sql(key: str, size_ms: int, slide_ms: int, behavior: str = "'pv'") -> str:
    return _WINDOW_VIEWS_SQL.format(key=key, size=size_ms, slide=slide_ms, behavior=behavior)


ITEM_VIEW_COUNTS_SQL = f"""
SELECT window_start_ms, window_end_ms, k AS item_id, n AS view_count
FROM ({_window_counts_sql('item_id', 1_800_000, 300_000)})
"""


def _top_sql(key: str, size_ms: int, slide_ms: int, n: int | None, key_type: str = "BIGINT") -> str:
    cut = f"WHERE rn < {n}" if n is not None else ""
    return f"""
SELECT window_end_ms, rn AS rank, k::{key_type} AS {key}, n AS view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY n DESC, k) - 1 AS rn
  FROM ({_window_counts_sql(key, size_ms, slide_ms)})
) {cut}
"""


TOP_ITEMS_SQL = _top_sql("item_id", 1_800_000, 300_000, 10)
TOP_ITEMS_WIDE_SQL = _top_sql("item_id", 21_600_000, 3_600_000, 10)
ITEM_RANKS_SQL = _top_sql("item_id", 1_800_000, 300_000, None)
TOP_CATEGORIES_SQL = _top_sql("category_id", 1_800_000, 300_000, 10, "INTEGER")

TOP_ITEMS_BY_BEHAVIOR_SQL = """
WITH v AS (
  SELECT behavior, item_id AS k, ts * 1000 AS t FROM behavior_log
  WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND ts IS NOT NULL AND item_id IS NOT NULL
), w AS (
  SELECT behavior, k, (t // 300000 - i) * 300000 + 1800000 AS we
  FROM v, range(0, 6) r(i)
), c AS (SELECT behavior, we, k, count(*) AS n FROM w GROUP BY ALL)
SELECT behavior, we AS window_end_ms, rn AS rank, k AS item_id, n AS event_count FROM (
  SELECT *, row_number() OVER (PARTITION BY behavior, we ORDER BY n DESC, k) - 1 AS rn FROM c
) WHERE rn < 10
"""

RANKING_LINES_SQL = f"""
SELECT window_end_ms, rank, concat(rank, ' ', item_id, ' ', view_count) AS line
FROM ({TOP_ITEMS_SQL})
"""

ITEM_PAYLOADS_SQL = f"""
SELECT window_end_ms, rank, 'topN:' || item_id AS set_key, view_count::DOUBLE AS score,
  '{{"itemId":' || item_id || ',"key":' || item_id || ',"rank":' || rank || ',"scored":'
  || view_count || '.0,"viewCount":' || view_count || '}}' AS member
FROM ({TOP_ITEMS_SQL})
"""

ITEM_BOARD_SQL = f"""
SELECT set_key, score, arg_max(member, window_end_ms * 100 + rank) AS member
FROM ({ITEM_PAYLOADS_SQL}) GROUP BY set_key, score
"""

TOP_ITEMS_BY_DAY_SQL = f"""
SELECT strftime(make_timestamp((window_end_ms - 1) * 1000), '%Y-%m-%d') AS day, window_end_ms, rank, item_id,
  view_count
FROM ({TOP_ITEMS_SQL})
"""

TOP_ITEMS_PER_CATEGORY_SQL = """
WITH v AS (SELECT category_id, item_id, ts * 1000 AS t FROM behavior_log
           WHERE behavior = 'pv' AND ts IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL),
w AS (SELECT category_id, item_id, (t // 300000 - i) * 300000 + 1800000 AS we FROM v, range(0, 6) r(i)),
c AS (SELECT we, category_id, item_id, count(*) AS n FROM w GROUP BY ALL)
SELECT we AS window_end_ms, category_id, rank, item_id, n AS view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY we, category_id ORDER BY n DESC, item_id) - 1 AS rank FROM c
) WHERE rank < 3
"""

TOP_ITEMS_BY_VIEWERS_SQL = """
WITH v AS (SELECT item_id, user_id, ts * 1000 AS t FROM behavior_log
           WHERE behavior = 'pv' AND ts IS NOT NULL AND item_id IS NOT NULL AND user_id IS NOT NULL),
w AS (SELECT DISTINCT item_id, user_id, (t // 300000 - i) * 300000 + 1800000 AS we FROM v, range(0, 6) r(i)),
c AS (SELECT we, item_id, count(*) AS n FROM w GROUP BY ALL)
SELECT we AS window_end_ms, rank, item_id, n AS viewer_count FROM (
  SELECT *, row_number() OVER (PARTITION BY we ORDER BY n DESC, item_id) - 1 AS rank FROM c
) WHERE rank < 10
"""
