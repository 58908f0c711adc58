"""Landing over several micro-batches."""

import pytest

from tallyrank.streaming.hot_items import HotItemsStream
from tallyrank.streaming.landing import ArrivalLanding

SCHEMA = "o long, t long"


def _land(spark, folder, *batches):
    landing = ArrivalLanding(spark, str(folder), "o", "t", ["o", "t"])
    for number, rows in enumerate(batches):
        landing.land_batch(spark.createDataFrame(rows, SCHEMA), number)
    return sorted((r.o, r.t, r.prior_max) for r in landing.landed().collect())


def test_files_of_one_batch_may_come_in_any_order(spark, tmp_path):
    for name, rows in (("c", [(5, 50), (6, 10)]), ("a", [(1, 10), (2, 30)]), ("b", [(3, 20), (4, 40)])):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    landing = ArrivalLanding(spark, f"{tmp_path}/out", "o", "t", ["o", "t"])
    landing.run(spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/in"))
    assert sorted((r.o, r.prior_max) for r in landing.landed().collect()) == [
        (1, None), (2, 10), (3, 30), (4, 30), (5, 40), (6, 50)]


def test_a_copy_in_a_later_batch_keeps_the_stamp_of_its_original(spark, tmp_path):
    assert _land(spark, tmp_path, [(1, 10), (2, 30), (3, 20)], [(2, 30), (4, 5)]) == [
        (1, 10, None), (2, 30, 10), (2, 30, 10), (3, 20, 30), (4, 5, 30)]


def test_a_new_row_behind_landed_ones_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="o 2 arrived after"):
        _land(spark, tmp_path, [(1, 10), (3, 20)], [(2, 15)])


def test_a_copy_that_comes_after_its_windows_closed_is_reported(spark, tmp_path):
    schema = "log_offset long, user_id long, item_id long, category_id int, behavior string, ts long"
    # made-up views of 10-second windows; the view at 12 comes again after its window was emitted
    for part, rows in enumerate([[(1, 1, 7, 1, "pv", 12), (2, 1, 7, 1, "pv", 35)], [(1, 1, 7, 1, "pv", 12)],
                                 [(3, 1, 7, 1, "buy", 90)]]):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/in/part-{part}")
        job = HotItemsStream(spark, f"{tmp_path}/job", size="10 seconds", slide="10 seconds")
        job.run(spark.readStream.schema(schema).parquet(f"{tmp_path}/in/*"))
    counted = {(r.window_end_ms, r.view_count) for r in job.counts().collect()}
    assert counted == {(20_000, 1), (40_000, 1)}
    assert [tuple(r) for r in job.late_rows().collect()] == [(1, 7, 12, 23, 1)]


def test_a_time_that_no_timestamp_holds_is_set_aside(spark, tmp_path):
    schema = "log_offset long, user_id long, item_id long, category_id int, behavior string, ts long"
    rows = [(1, 1, 7, 1, "pv", -2**63), (2, 1, 7, 1, "pv", 2**63 - 1), (3, 1, 7, 1, "pv", 5)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/in/part-0")
    job = HotItemsStream(spark, f"{tmp_path}/job")
    job.run(spark.readStream.schema(schema).parquet(f"{tmp_path}/in/*"))
    assert [r.log_offset for r in job.landed().collect()] == [3]
    assert sorted(r.log_offset for r in job.quarantine().collect()) == [1, 2]
