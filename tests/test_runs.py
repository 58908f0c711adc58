"""Neighbours and runs of rows, visits and board versions on small made-up logs."""

import random

import pytest
from pyspark.sql import functions as F
from tallyrank.plans.boards import board_changes, member_versions, sales_by_rank
from tallyrank.sources.schemas import BEHAVIOR_LOG, BOARD_WRITES


@pytest.fixture
def many_ranges(spark):
    """Rows spread over many partitions, so that groups span several of them."""
    settings = {"spark.sql.shuffle.partitions": "23", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def _log(spark, *rows):
    """A log of ``(user, item, behavior, ts)``; the position is the offset."""
    return spark.createDataFrame([(i, u, item, 1, b, ts) for i, (u, item, b, ts) in enumerate(rows)], BEHAVIOR_LOG)


def test_a_member_that_returns_is_a_new_version(spark, many_ranges):
    writes = [(1, 1, "topN:7", 2.0, "a"), (1, 2, "topN:7", 2.0, "a"), (2, 1, "topN:7", 2.0, "b"),
              (3, 1, "topN:7", 2.0, "a"), (1, 1, "topN:7", 2.0, "a"), (3, 2, "topN:7", 3.0, "a")]
    found = member_versions(spark.createDataFrame(writes, BOARD_WRITES)).orderBy("score", "version")
    assert [tuple(r)[1:] for r in found.collect()] == [
        (2.0, 0, "a", 1, 1, 2, 1), (2.0, 1, "b", 2, 1, 3, 1), (2.0, 2, "a", 3, 1, None, None),
        (3.0, 0, "a", 3, 2, None, None)]


def test_changes_replay_to_every_board(spark):
    ranked = [(300_000, 0, 7), (300_000, 1, 8), (600_000, 0, 8), (600_000, 1, 9), (1_500_000, 0, 9)]
    boards = spark.createDataFrame(ranked, "window_end_ms long, rank long, item_id long")
    changes = {}
    for r in board_changes(boards).collect():
        changes.setdefault(r.window_end_ms, []).append(r)
    board, shown = {}, {}
    for end in range(300_000, 2_100_000, 300_000):
        for r in changes.get(end, []):
            assert board.pop(r.item_id, None) == r.previous_rank
            if r.rank is not None:
                board[r.item_id] = r.rank
        shown[end] = {(end, rank, item) for item, rank in board.items()}
    assert set().union(*shown.values()) == set(ranked)
    assert shown[900_000] == shown[1_800_000] == set()


def test_purchases_on_no_rank_count_in_the_day(spark):
    log = _log(spark, (1, 7, "pv", 10), (1, 7, "buy", 299), (1, 7, "buy", 300), (1, 8, "buy", 300), (1, 7, "buy", 2100))
    assert [tuple(r) for r in sales_by_rank(log).collect()] == [("1970-01-01", 0, 1, 4)]
