"""Streaming jobs: results do not depend on how arrivals are split into
micro-batches or runs, restarts neither skip nor repeat, and the small
stream cases behave as specified.  Inputs are made up or staged by the test."""

import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from result_tables import assert_same_rows, duck
from tallyrank.plans.hot_items import RESULTS_SCHEMA, TOP_ITEMS_SQL, backfill_days, merge_late_rows, top_items
from tallyrank.plans.streams import STREAM_TOP_ITEMS_SQL, RELEASED_EVENTS_SQL
from tallyrank.sinks.tables import VersionedTable, day_table
from tallyrank.sources.ingest import MachineIngest, TableMachineSource
from tallyrank.sources.schemas import BEHAVIOR_LOG, DISORDERED_EVENTS
from tallyrank.sources.tables import read_table
from tallyrank.streaming.event_sort import EventSortStream
from tallyrank.streaming.hot_items import HotItemsStream

LOG = "log_offset long, user_id long, item_id long, category_id int, behavior string, ts long"


def scratch():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_hot_items_stream_is_independent_of_runs(spark, sf0001):
    log = read_table(spark, sf0001, "behavior_log")
    root = scratch()
    cuts = [0, 300, 700, 10 ** 12]
    for i in range(3):
        part = log.where((F.col("log_offset") > cuts[i]) & (F.col("log_offset") <= cuts[i + 1]))
        part.write.parquet(f"{root}/source/part-{i}")
        job = HotItemsStream(spark, f"{root}/job")
        job.run(spark.readStream.schema(BEHAVIOR_LOG).parquet(f"{root}/source/*"))
    assert_same_rows(job.rankings(), duck(STREAM_TOP_ITEMS_SQL, sf0001))


def test_closing_edge_late_rows_and_filtered_rows(spark):
    root = scratch()

    def arrive(i, rows):
        spark.createDataFrame(rows, LOG).write.parquet(f"{root}/source/part-{i}")
        job = HotItemsStream(spark, f"{root}/job", size="10 seconds", slide="10 seconds")
        job.run(spark.readStream.schema(BEHAVIOR_LOG).parquet(f"{root}/source/*"))
        return job

    arrive(0, [(1, 1, 7, 1, "pv", 1), (2, 1, 7, 1, "pv", 25)])
    arrive(1, [(3, 1, 7, 1, "pv", 2)])  # window [0,10) closed by ts 25: late
    job = arrive(2, [(4, 1, 7, 1, "buy", 100)])  # not a view, still moves time
    got = {(r.window_end_ms, r.view_count) for r in job.rankings().collect()}
    assert got == {(10_000, 1), (30_000, 1)}
    late = [(r.log_offset, r.lateness_s, r.dropped_windows) for r in job.late_rows().collect()]
    assert late == [(3, 23, 1)]


@pytest.mark.parametrize("size,slide", [("30 seconds", "5 seconds"), ("30 seconds", "20 seconds")])
def test_stream_keeps_a_view_once_and_only_while_its_windows_are_open(spark, size, slide):
    length, step = int(size.split()[0]), int(slide.split()[0])
    root, dice, rows, latest = scratch(), random.Random(3), [], None
    expected = Counter()
    for i in range(300):  # made-up views, some of them late
        ts = 2 * i + dice.randrange(-40, 3)
        rows.append((i, 1, dice.randrange(4), 1, "pv", ts))
        for start in range(ts // step * step, ts - length, -step):
            if latest is None or start + length > latest:
                expected[start + length, rows[-1][2]] += 1
        latest = ts if latest is None else max(latest, ts)
    for i, part in enumerate([rows[:90], rows[90:210], rows[210:]]):
        spark.createDataFrame(part, LOG).write.parquet(f"{root}/source/part-{i}")
        job = HotItemsStream(spark, f"{root}/job", size=size, slide=slide)
        job.run(spark.readStream.schema(BEHAVIOR_LOG).parquet(f"{root}/source/*"))
    found = [((r.window_end_ms // 1000, r.item_id), r.view_count) for r in job.counts().collect()]
    assert sorted(found) == sorted((k, n) for k, n in expected.items() if k[0] <= latest)
    kept = spark.read.parquet(f"{root}/job/open")
    assert kept.agg(F.min("pane")).first()[0] > latest - length
    assert 0 < kept.agg(F.sum("n")).first()[0] <= sum(r[5] > latest - length - step for r in rows)


def test_event_sort_releases_in_order_across_runs(spark, sf0001):
    events = read_table(spark, sf0001, "disordered_events")
    root = scratch()
    for i, (lo, hi) in enumerate([(0, 300), (300, 10 ** 12)]):
        events.where((F.col("event_id") > lo) & (F.col("event_id") <= hi)).write.parquet(f"{root}/source/part-{i}")
        job = EventSortStream(spark, f"{root}/job")
        job.run(spark.readStream.schema(DISORDERED_EVENTS).parquet(f"{root}/source/*"))
    assert_same_rows(job.released(), duck(RELEASED_EVENTS_SQL, sf0001))


def test_event_at_the_watermark_of_an_earlier_run_is_released(spark):
    root = scratch()
    # made-up arrivals (id, ms); the event at 9,000 comes again after its release
    for i, rows in enumerate([[(1, 10_000), (2, 9_500)], [(3, 9_000)], [(3, 9_000), (4, 8_000)], [(5, 30_000)]]):
        (spark.createDataFrame(rows, "event_id long, ms long")
         .select("event_id", F.timestamp_millis("ms").alias("event_time")).write.parquet(f"{root}/source/part-{i}"))
        job = EventSortStream(spark, f"{root}/job")
        job.run(spark.readStream.schema("event_id long, event_time timestamp").parquet(f"{root}/source/*"))
    released = [tuple(r) for r in job.released().orderBy("position").collect()]
    assert released == [(0, 3, 9_000), (1, 2, 9_500), (2, 1, 10_000)]
    assert [r.event_id for r in job.late_rows().collect()] == [4]


def test_machine_ingest_resumes_without_duplicates(spark, sf0001):
    machines = read_table(spark, sf0001, "machine")
    tenants = read_table(spark, sf0001, "tenant")
    folder = scratch()
    first = MachineIngest(spark, folder, TableMachineSource(machines.where("id <= 120"), tenants))
    assert first.run() == 120
    assert first.run() == 120  # nothing new: no range landed twice
    resumed = MachineIngest(spark, folder, TableMachineSource(machines, tenants))
    top = machines.agg(F.max("id")).first()[0]
    assert resumed.cursor() == 120
    assert resumed.run() == top
    landed = resumed.landed().groupBy("id").count()
    assert landed.where("count <> 1").count() == 0
    expected = machines.where("id > 0 AND created_at IS NOT NULL").count()
    assert landed.count() == expected
    rejected = resumed.rejects().count()
    assert rejected == machines.where("id > 0 AND created_at IS NULL").count()


def test_late_merge_matches_full_recompute_and_is_idempotent(spark, sf0001):
    log = read_table(spark, sf0001, "behavior_log")
    table = VersionedTable(spark, scratch() + "/table", RESULTS_SCHEMA)
    table.commit(top_items(log.where("log_offset <= 500")))
    merge_late_rows(table, log, log.where("log_offset > 500"))
    once = table.current()
    assert_same_rows(once, duck(TOP_ITEMS_SQL, sf0001))
    merge_late_rows(table, log, log.where("log_offset > 500"))
    assert_same_rows(table.current(), duck(TOP_ITEMS_SQL, sf0001))


def test_backfill_empties_a_day_without_views(spark):
    # made-up views: one on each of three days
    log = spark.createDataFrame([(i, 1, 7, 1, "pv", i * 86_400 + 3_600) for i in range(3)], LOG)
    path = scratch() + "/table"
    backfill_days(spark, log, path)
    backfill_days(spark, log.where("log_offset <> 1"), path, "1970-01-02", "1970-01-02")
    days = {r.day for r in day_table(spark, path, RESULTS_SCHEMA).read().collect()}
    assert days == {"1970-01-01", "1970-01-03"}
    backfill_days(spark, log.where("log_offset = 0"), path)
    assert {r.day for r in day_table(spark, path, RESULTS_SCHEMA).read().collect()} == {"1970-01-01"}


def test_word_count_stream_over_text_files(spark, tmp_path):
    from tallyrank.sources.text import text_file_lines
    from tallyrank.streaming.words import WordCountStream

    folder = tmp_path / "feed"
    folder.mkdir()
    # made-up text feed in two files
    (folder / "a.txt").write_text("Hello, world!\n a b\n\n")
    (folder / "b.txt").write_text("hello again\n!!!\n")
    job = WordCountStream(spark, str(tmp_path / "job"), size="10 seconds", slide="5 seconds")
    job.run(text_file_lines(spark, str(folder), streaming=True))
    lines = text_file_lines(spark, str(folder)).collect()
    assert len(lines) == 5
    # no later arrival closes the files' windows, so nothing is emitted yet
    assert job.counts().count() == 0
    (folder / "c.txt").write_text("later\n")
    import os, time
    later = time.time() + 3600
    os.utime(folder / "c.txt", (later, later))
    job.run(text_file_lines(spark, str(folder), streaming=True))
    totals = {r.word: r.n for r in job.counts().groupBy("word").agg({"word_count": "sum"})
              .withColumnRenamed("sum(word_count)", "n").collect()}
    assert totals == {"hello": 4, "world": 2, "again": 2, "": 4, "a": 2, "b": 2}


def test_word_counts_keep_only_open_windows(spark, tmp_path):
    from tallyrank.streaming.words import WordCountStream

    # seconds of arrival and made-up lines
    parts = [[(1, "a b"), (8, "a"), (12, "a c")], [(3, "late"), (14, "a"), (31, "d")]]
    for i, part in enumerate(parts):
        lines = spark.createDataFrame(part, "s long, value string").select(
            F.timestamp_seconds("s").alias("arrival_ts"), "value")
        lines.write.parquet(f"{tmp_path}/feed/part={i}")
        job = WordCountStream(spark, f"{tmp_path}/job", text_lines=True)
        job.run(spark.readStream.schema(lines.schema).parquet(f"{tmp_path}/feed/part=*"))
    found = sorted((r.window_end_ms // 1000, r.word, r.word_count) for r in job.counts().collect())
    assert found == [(5, "a", 1), (5, "b", 1), (10, "a", 2), (10, "b", 1),
                     (15, "a", 3), (15, "c", 1), (20, "a", 2), (20, "c", 1)]
    kept = spark.read.parquet(f"{tmp_path}/job/open").collect()
    assert sorted((r.window_end_ms // 1000, r.word, r.word_count) for r in kept) == [(35, "d", 1), (40, "d", 1)]


def test_word_count_job_writes_text_lines(spark, sf0001):
    from tallyrank.sources.tables import stream_table
    from tallyrank.streaming.words import WordCountStream

    job = WordCountStream(spark, scratch() + "/job", text_lines=True)
    job.run(stream_table(spark, sf0001, "text_lines"))
    written = sorted(r.value for r in spark.read.text(job.text_folder()).collect())
    assert written == sorted(r.line for r in job.lines().collect())
    assert written


def test_one_file_per_micro_batch_matches_the_per_row_rule(spark, sf0001):
    log = read_table(spark, sf0001, "behavior_log")
    root = scratch()
    cuts = [0, 250, 500, 800, 10 ** 12]
    for i in range(4):  # written one after another, so file times follow arrival order
        part = log.where((F.col("log_offset") > cuts[i]) & (F.col("log_offset") <= cuts[i + 1]))
        part.coalesce(1).write.parquet(f"{root}/source/part-{i}")
    job = HotItemsStream(spark, f"{root}/job")
    job.run(spark.readStream.schema(BEHAVIOR_LOG).option("maxFilesPerTrigger", 1).parquet(f"{root}/source/*"))
    batches = spark.read.parquet(f"{root}/job/stage1/high_water").count()
    assert batches >= 4
    assert_same_rows(job.rankings(), duck(STREAM_TOP_ITEMS_SQL, sf0001))
