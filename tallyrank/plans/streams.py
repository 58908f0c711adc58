"""The streaming jobs over the data folder's tables.

Each job streams a table (a folder of files, or one file) through its
streaming form, into a fresh folder under the shared checkpoint root, and
returns the batch view of what the stream wrote.  Run again on the same
folder, a job resumes from its checkpoints and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyrank.plans.words import SLIDING_WORD_COUNTS_SQL

from tallyrank.session import run_folder
from tallyrank.sinks.boards import BoardStore
from tallyrank.sources.ingest import MachineIngest, TableMachineSource
from tallyrank.sources.machines import ENRICHED_COLUMNS
from tallyrank.sources.tables import read_table, stream_table
from tallyrank.streaming.event_sort import EventSortStream, projected_view_stream
from tallyrank.streaming.hot_items import HotItemsStream
from tallyrank.streaming.weekly import WeeklyGrowthStream, late_machines
from tallyrank.streaming.words import ClockWordCounts, WordCountStream


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All files present form one micro-batch, so the order in which they were
    written does not matter."""
    return stream_table(spark, data_dir, name)


def run_hot_items_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> HotItemsStream:
    job = HotItemsStream(spark, folder or run_folder(spark, "hot-items-stream"))
    job.run(_stream(spark, data_dir, "behavior_log"))
    return job


def hot_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot items of the behaviour log read as a stream, late rows dropped."""
    return run_hot_items_stream(spark, data_dir).rankings()


def hot_categories_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-viewed categories per 30-minute/5-minute window, computed
    by the stream with the same per-row lateness rule as its hot items."""
    job = HotItemsStream(spark, run_folder(spark, "hot-categories-stream"), key="category_id")
    job.run(_stream(spark, data_dir, "behavior_log"))
    return job.rankings()


def item_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item view counts of the closed windows, as the stream emits them."""
    return run_hot_items_stream(spark, data_dir).counts()


def late_behavior_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views the zero-delay stream drops from at least one window, from
    the side output the landing stage writes."""
    job = HotItemsStream(spark, run_folder(spark, "behavior-landing"))
    job.landing.run(_stream(spark, data_dir, "behavior_log"))
    return job.late_rows()


def behavior_log_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The behaviour log landed from a file stream with event time; rows
    without a time are quarantined."""
    job = HotItemsStream(spark, run_folder(spark, "behavior-landing"))
    job.landing.run(_stream(spark, data_dir, "behavior_log"))
    return job.landed().select("log_offset", "user_id", "item_id", "category_id", "behavior", "ts",
                               "event_time")


def run_event_sort_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> EventSortStream:
    job = EventSortStream(spark, folder or run_folder(spark, "event-sort-stream"))
    job.run(_stream(spark, data_dir, "disordered_events"))
    return job


def stream_event_time_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The disordered events released in event-time order by a one-second
    watermark, with their position; later rows are dropped."""
    return run_event_sort_stream(spark, data_dir).released()


def late_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events the one-second watermark drops, from the side output table
    the landing stage of the sort stream writes."""
    job = EventSortStream(spark, run_folder(spark, "event-landing"))
    job.landing.run(_stream(spark, data_dir, "disordered_events"))
    return job.late_rows()


def sql_stream_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SELECT event_time`` over the event stream registered as a SQL view."""
    return projected_view_stream(spark, _stream(spark, data_dir, "disordered_events"),
                                 run_folder(spark, "stream-view"))


def run_word_count_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> WordCountStream:
    job = WordCountStream(spark, folder or run_folder(spark, "word-count-stream"))
    job.run(_stream(spark, data_dir, "text_lines"))
    return job


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per 10 s / 5 s arrival-time window, each window emitted once it closes."""
    return run_word_count_stream(spark, data_dir).counts()


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-count job: text lines in, ``(word,count)`` lines out, each
    micro-batch committing its lines to a text folder."""
    job = WordCountStream(spark, run_folder(spark, "word-count-job"), text_lines=True)
    job.run(_stream(spark, data_dir, "text_lines"))
    return job.lines()


def clock_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts in 10 s / 5 s windows of the processing clock."""
    job = ClockWordCounts(spark, run_folder(spark, "clock-word-counts"))
    job.run(_stream(spark, data_dir, "text_lines"))
    return job.counts()


def machine_source(spark: SparkSession, data_dir: str) -> TableMachineSource:
    return TableMachineSource(read_table(spark, data_dir, "machine"), read_table(spark, data_dir, "tenant"))


def machine_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines landed by the incremental ingest from cursor 0, enriched."""
    ingest = MachineIngest(spark, run_folder(spark, "machine-ingest"), machine_source(spark, data_dir))
    ingest.run()
    return ingest.landed().select(*ENRICHED_COLUMNS)


def run_weekly_stream(spark: SparkSession, data_dir: str, folder: str | None = None,
                      publish: bool = False, ranking: str = "bottom_distinct") -> WeeklyGrowthStream:
    root = folder or run_folder(spark, "weekly-growth")
    ingest = MachineIngest(spark, f"{root}/ingest", machine_source(spark, data_dir))
    ingest.run()
    boards = BoardStore(spark, f"{root}/boards") if publish else None
    job = WeeklyGrowthStream(spark, f"{root}/weekly", ingest, boards=boards, ranking=ranking)
    job.run()
    return job


def weekly_growth_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly bottom-ten rankings of closed weeks, computed as a stream over
    the landed machines with late machines dropped."""
    return run_weekly_stream(spark, data_dir).rankings()


def weekly_top_tenants_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten tenants with the most new machines per closed week, computed
    by the weekly stream with late machines dropped."""
    return run_weekly_stream(spark, data_dir, ranking="top").rankings()


def weekly_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly machine counts per tenant of closed weeks, as the stream emits them."""
    return run_weekly_stream(spark, data_dir).counts().select(
        "window_start_ms", "tenant_id", "tenant_name", "machine_count")


def late_machine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines the weekly stream drops because their week had already closed."""
    ingest = MachineIngest(spark, run_folder(spark, "machine-ingest"), machine_source(spark, data_dir))
    ingest.run()
    return late_machines(ingest.landed())


def weekly_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly job end to end: ingest, weekly stream, bottom-ten boards."""
    job = run_weekly_stream(spark, data_dir, publish=True)
    return job.boards.members()


# -- reference SQL (DuckDB, tables registered as views) ------------------------
# m is the largest ts of rows with a smaller log_offset: the arrival watermark.

_ARRIVAL_WATERMARK_SQL = """
WITH b AS (SELECT *, max(ts) OVER (ORDER BY log_offset RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM behavior_log)
"""

_STREAM_COUNTS_SQL = _ARRIVAL_WATERMARK_SQL + """,
v AS (SELECT item_id AS k, ts, m FROM b WHERE behavior = 'pv' AND ts IS NOT NULL),
w AS (SELECT k, (ts // 300 - i) * 300 + 1800 AS we, m FROM v, range(0, 6) r(i)),
c AS (SELECT we * 1000 AS window_end_ms, k AS item_id, count(*) AS view_count FROM w
      WHERE (m IS NULL OR we > m) AND we <= (SELECT max(ts) FROM behavior_log) GROUP BY ALL)
"""

STREAM_ITEM_COUNTS_SQL = _STREAM_COUNTS_SQL + "SELECT * FROM c"

STREAM_TOP_ITEMS_SQL = _STREAM_COUNTS_SQL + """
SELECT window_end_ms, rank, item_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) - 1 AS rank FROM c
) WHERE rank < 10
"""

LATE_VIEWS_SQL = _ARRIVAL_WATERMARK_SQL + """,
v AS (SELECT *, ts // 300 * 300 + 300 AS fe FROM b
      WHERE behavior = 'pv' AND ts IS NOT NULL AND m IS NOT NULL)
SELECT log_offset, item_id, ts, m - ts AS lateness_s,
  least(greatest((m - fe) // 300 + 1, 0), 6)::INTEGER AS dropped_windows
FROM v WHERE fe <= m
"""

LANDED_BEHAVIOR_SQL = """
SELECT log_offset, user_id, item_id, category_id, behavior, ts, to_timestamp(ts) AS event_time
FROM behavior_log WHERE ts IS NOT NULL AND user_id IS NOT NULL AND item_id IS NOT NULL
"""

_EVENT_WATERMARK_SQL = """
WITH e AS (SELECT event_id, epoch_us(event_time) // 1000 AS t,
  max(epoch_us(event_time) // 1000) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM disordered_events)
"""

RELEASED_EVENTS_SQL = _EVENT_WATERMARK_SQL + """
SELECT row_number() OVER (ORDER BY t, event_id) - 1 AS position, event_id, t AS event_time_ms
FROM e WHERE (m IS NULL OR t >= m - 1000) AND t <= (SELECT max(t) FROM e) - 1000
"""

STREAM_LATE_EVENTS_SQL = _EVENT_WATERMARK_SQL + """
SELECT event_id, t AS event_time_ms, m - t AS lateness_ms FROM e WHERE t < m - 1000
"""

EVENT_TIMES_SQL = "SELECT epoch_us(event_time) // 1000 AS event_time_ms FROM disordered_events"

CLOSED_WORD_COUNTS_SQL = f"""
SELECT * FROM ({SLIDING_WORD_COUNTS_SQL})
WHERE window_end_ms <= (SELECT epoch_us(max(arrival_ts)) // 1000 FROM text_lines)
"""

WORD_COUNT_LINES_SQL = f"""
SELECT window_end_ms, word, word_count, '(' || word || ',' || word_count || ')' AS line
FROM ({CLOSED_WORD_COUNTS_SQL})
"""

ENRICHED_IN_ID_ORDER_SQL = """
WITH e AS (
  SELECT m.id, coalesce(m.tenant_id, 0) AS tenant_id, t.name AS tenant_name, epoch_us(m.created_at) AS us,
    max(epoch_us(m.created_at)) OVER (ORDER BY m.id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM machine m LEFT JOIN tenant t ON m.tenant_id = t.id
  WHERE m.id > 0 AND m.created_at IS NOT NULL)
"""

STREAM_WEEK_COUNTS_SQL = ENRICHED_IN_ID_ORDER_SQL + """,
c AS (SELECT us // 604800000000 * 604800000 AS ws, tenant_id, arg_max_null(tenant_name, id) AS tenant_name,
        count(*) AS machine_count
      FROM e WHERE mx IS NULL OR (us // 604800000000 + 1) * 604800000000 > mx
      GROUP BY 1, 2
      HAVING (ws + 604800000) * 1000 <= (SELECT max(us) FROM e))
SELECT ws AS window_start_ms, tenant_id, tenant_name, machine_count FROM c
"""

STREAM_WEEK_BOTTOM_SQL = f"""
WITH c AS ({STREAM_WEEK_COUNTS_SQL}),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY window_start_ms, machine_count ORDER BY tenant_id) AS k
                     FROM c) WHERE k = 1)
SELECT window_start_ms, window_start_ms + 604800000 AS window_end_ms, rank, tenant_id, tenant_name, machine_count
FROM (SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY machine_count) - 1 AS rank FROM d)
WHERE rank < 10
"""

LATE_MACHINES_SQL = ENRICHED_IN_ID_ORDER_SQL + """
SELECT id, tenant_id, us // 1000 AS created_at_ms, (mx - us) // 1000 AS lateness_ms
FROM e WHERE (us // 604800000000 + 1) * 604800000000 <= mx
"""

STREAM_WEEK_BOARD_SQL = f"""
WITH r AS ({STREAM_WEEK_BOTTOM_SQL})
SELECT 'machineIncrease:' || window_start_ms AS set_key, machine_count::DOUBLE AS score,
  arg_max('{{"endTime":' || window_start_ms || ',"key":' || window_start_ms || ',"machineCount":' || machine_count
  || ',"scored":' || machine_count || '.0,"startTime":' || window_end_ms
  || coalesce(',"tenantName":' || to_json(tenant_name), '') || '}}', window_start_ms * 100 + rank) AS member
FROM r GROUP BY 1, 2
"""

STREAM_TOP_CATEGORIES_SQL = _ARRIVAL_WATERMARK_SQL + """,
v AS (SELECT category_id AS k, ts, m FROM b WHERE behavior = 'pv' AND ts IS NOT NULL AND category_id IS NOT NULL),
w AS (SELECT k, (ts // 300 - i) * 300 + 1800 AS we, m FROM v, range(0, 6) r(i)),
c AS (SELECT we * 1000 AS window_end_ms, k AS category_id, count(*) AS view_count FROM w
      WHERE (m IS NULL OR we > m) AND we <= (SELECT max(ts) FROM behavior_log) GROUP BY ALL)
SELECT window_end_ms, rank, category_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, category_id) - 1 AS rank FROM c
) WHERE rank < 10
"""

STREAM_WEEK_TOP_SQL = f"""
WITH c AS ({STREAM_WEEK_COUNTS_SQL})
SELECT window_start_ms, window_start_ms + 604800000 AS window_end_ms, rank, tenant_id, tenant_name, machine_count
FROM (SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY machine_count DESC, tenant_id) - 1 AS rank
      FROM c)
WHERE rank < 10
"""
