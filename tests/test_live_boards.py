"""Leaderboard jobs that run until stopped and publish through a client: a stop
in the middle, lines and machines that arrive while a job runs, malformed lines
and replayed micro-batches leave the boards that one run over everything gives."""

import os

import duckdb
from pyspark.sql import functions as F

from file_boards import FileBoardClient, read_boards
from result_tables import duck
from tallyrank.plans.live import LIVE_BOARD_SQL
from tallyrank.plans.streams import STREAM_WEEK_BOARD_SQL
from tallyrank.sinks.boards import BoardStore, ClientStore
from tallyrank.sources.ingest import MachineIngest, TableMachineSource
from tallyrank.sources.schemas import BEHAVIOR_LINES
from tallyrank.sources.tables import read_table
from tallyrank.streaming.hot_items import HotItemsLinesStream
from tallyrank.streaming.weekly import WeeklyGrowthStream

LONG_MIN = -9223372036854775808
# made up for the test: malformed lines, and valid ones whose time no timestamp can hold
ODD_LINES = ["1,2,3,pv", "x,2,3,pv,5", "1,2,3,,5", f"1,2,3,pv,{LONG_MIN}", "1,2,3,pv,9223372036855"]


def _boards(sql, data_dir):
    return {(r.set_key, r.score): r.member for r in duck(sql, data_dir).itertuples(index=False)}


def _store(folder):
    os.makedirs(folder)
    return ClientStore(lambda: FileBoardClient(folder), partitions=4)


def _lines(spark, data_dir):
    """The given lines with the odd ones among them, numbered anew."""
    given = [r.line for r in read_table(spark, data_dir, "behavior_lines").orderBy("line_no").collect()]
    for place, line in zip(range(40, 400, 70), ODD_LINES):
        given.insert(place, line)
    return list(enumerate(given, 1))


def test_a_stopped_live_job_goes_on_where_it_was(spark, sf0001, tmp_path):
    lines = _lines(spark, sf0001)
    store = _store(f"{tmp_path}/store")

    def arrive(part, first, last):
        spark.createDataFrame(lines[first:last], BEHAVIOR_LINES).coalesce(1).write.parquet(f"{tmp_path}/in/part={part}")

    def start():
        source = spark.readStream.schema(BEHAVIOR_LINES).parquet(f"{tmp_path}/in/part=*")
        job = HotItemsLinesStream(spark, f"{tmp_path}/job", store=store)
        return job, job.start(source, "100 milliseconds")

    arrive(0, 0, 150)
    _, running = start()
    running.drain()
    arrive(1, 150, 230)  # while the job runs; it is stopped without waiting for these lines
    running.stop()
    arrive(2, 230, 300)
    job, running = start()
    running.drain()
    arrive(3, 300, len(lines))
    running.drain()
    assert not running.wait(0.1)
    running.stop()

    spark.createDataFrame(lines, BEHAVIOR_LINES).coalesce(1).write.parquet(f"{tmp_path}/all/rows")
    whole = duckdb.connect()
    whole.execute(f"CREATE VIEW behavior_lines AS SELECT * FROM read_parquet('{tmp_path}/all/rows/*.parquet')")
    expected = {(k, s): m for k, s, m in whole.execute(LIVE_BOARD_SQL).fetchall()}
    assert read_boards(f"{tmp_path}/store") == expected
    reasons = {r.line: r.reason for r in job.rejected_lines().collect()}
    assert [reasons.get(line) for line in ODD_LINES] == ["field_count", "bad_number", "empty_behavior", None, None]


def test_a_replayed_batch_publishes_the_same_boards(spark, sf0001, tmp_path):
    store = _store(f"{tmp_path}/store")
    job = HotItemsLinesStream(spark, f"{tmp_path}/job", store=store)
    job.run(spark.readStream.schema(BEHAVIOR_LINES).parquet(f"{sf0001}/behavior_lines.parquet*"))
    before = read_boards(f"{tmp_path}/store")
    assert before
    batches = {r.batch_id for r in spark.read.parquet(f"{tmp_path}/job/rankings").select("batch_id").distinct().collect()}
    closed = spark.createDataFrame([], "window struct<start: timestamp, end: timestamp>, item_id long, view_count long")
    job._emit(closed, max(batches))  # the stream hands over the last batch again
    assert read_boards(f"{tmp_path}/store") == before


def test_two_jobs_share_a_store_in_either_order(spark, sf0001, tmp_path):
    expected = _boards(LIVE_BOARD_SQL, sf0001) | _boards(STREAM_WEEK_BOARD_SQL, sf0001)
    machines, tenants = (read_table(spark, sf0001, name) for name in ("machine", "tenant"))
    half = machines.agg(F.percentile("id", F.lit(0.5))).first()[0]
    for order in ("items first", "weeks first"):
        root = tmp_path / order.replace(" ", "-")
        store = BoardStore(spark, f"{root}/boards")
        items = HotItemsLinesStream(spark, f"{root}/items", store=store)
        ingest = MachineIngest(spark, f"{root}/machines", TableMachineSource(machines, tenants))
        weeks = WeeklyGrowthStream(spark, f"{root}/weeks", ingest, boards=store)
        source = spark.readStream.schema(BEHAVIOR_LINES).parquet(f"{sf0001}/behavior_lines.parquet*")
        if order == "items first":
            items.run(source)
            ingest.run(upper=int(half))
            weeks.run()
            running = weeks.start("1 second")  # takes in the other half
            running.drain()
            running.stop()
        else:
            running = weeks.start("1 second")
            items_running = items.start(source, "1 second")
            items_running.drain()
            items_running.stop()
            running.drain()
            running.stop()
        assert {(r.set_key, r.score): r.member for r in store.members().collect()} == expected
