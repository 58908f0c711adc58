"""What is kept follows the data: buckets of a board store grow with its
members, and word counts on the clock forget windows that are over."""

import time

from pyspark.sql import functions as F
from tallyrank.sinks import boards
from tallyrank.sinks.boards import BoardStore
from tallyrank.streaming.words import ClockWordCounts


def _writes(spark, n, batch):
    return spark.range(n).select(F.concat(F.lit("set:"), F.col("id") % 50).alias("set_key"),
                                 F.col("id").cast("double").alias("score"), F.lit(f"m{batch}").alias("member"),
                                 F.lit(batch).alias("batch_id"))


def test_a_store_is_laid_out_anew_as_it_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(boards, "BUCKET_MEMBERS", 10)
    store = BoardStore(spark, f"{tmp_path}/store")
    store.publish(_writes(spark, 100, 1), ["batch_id"])
    small = store._current_buckets()
    store.publish(_writes(spark, 1500, 2), ["batch_id"])
    store.publish(_writes(spark, 60, 3), ["batch_id"])
    store.publish(_writes(spark, 90, 1), ["batch_id"])  # an old batch again
    assert store._current_buckets() > small == boards.MIN_BUCKETS
    found = {r.score: r.member for r in store.members().collect()}
    assert found == {float(i): "m3" if i < 60 else "m2" for i in range(1500)}


def test_clock_windows_that_are_over_leave_the_state(spark, tmp_path):
    for part, word in enumerate(["early", "late"]):
        spark.createDataFrame([(word,)], "value string").write.parquet(f"{tmp_path}/in/part={part}")
        job = ClockWordCounts(spark, f"{tmp_path}/job", size="2 seconds", slide="1 second")
        job.run(spark.readStream.schema("value string").parquet(f"{tmp_path}/in/part=*"))
        time.sleep(2.1)
    state = spark.read.format("statestore").load(f"{tmp_path}/job/_checkpoint/counts")
    assert {r.word for r in state.select("key.word").collect()} == {"late"}
    assert {(r.word, r.word_count) for r in job.counts().collect()} == {("early", 1), ("late", 1)}
