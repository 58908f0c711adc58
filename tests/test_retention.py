"""Old members and replaced versions leave storage, and a mirrored table follows its source."""

import pytest

from tallyrank.plans.retention import board_retention_job, expire_boards
from tallyrank.sinks.boards import BoardStore
from tallyrank.sinks.commit import PartitionVersions, child_dirs
from tallyrank.sinks.mirror import MirrorTable
from tallyrank.sinks.tables import VersionedTable

DAY = 86_400_000


def _publish(store, *writes):
    rows = store.spark.createDataFrame(writes, "set_key string, score double, member string, at long, rank long")
    store.publish(rows, ["at", "rank"])


def test_old_members_and_replaced_versions_go(spark, tmp_path):
    store = BoardStore(spark, f"{tmp_path}/store")
    expire_boards(store)  # nothing published yet
    _publish(store, ("topN:1", 1.0, "old", 2 * DAY, 0), ("topN:2", 1.0, "edge", 12 * DAY, 0))
    _publish(store, ("topN:1", 2.0, "new", 40 * DAY, 0), ("machineIncrease:x", 1.0, "week", 6 * DAY, 0))
    expire_boards(store, 28)
    kept = {r.member for r in store.members().collect()}
    assert kept == {"new", "week"}  # the week ended on day 13, the edge is exactly 28 days old
    folder = store._table(store._current_buckets())
    versions = folder.versions()
    expire_boards(store, 28)
    assert folder.versions() == versions and {r.member for r in store.members().collect()} == kept
    parts = [name for v in versions for name in child_dirs(spark, f"{folder.path}/v={v:010d}")]
    assert len(parts) == len(set(parts))
    _publish(store, ("topN:1", 2.0, "newer", 41 * DAY, 0))
    assert {r.member for r in store.members().collect()} == {"newer", "week"}


def test_a_long_period_keeps_every_board(spark, sf0001):
    few, every = (board_retention_job(spark, sf0001, days).count() for days in (1, 100_000))
    assert 0 < few < every


def test_versions_of_other_processes_stay(spark, tmp_path, monkeypatch):
    days = PartitionVersions(spark, f"{tmp_path}/days", "day", "n long")
    snapshots = VersionedTable(spark, f"{tmp_path}/windows", "n long")
    for n in range(3):
        days.write(spark.createDataFrame([(n, "a"), (n, "b")][:2 - n % 2], "n long, day string"))
        snapshots.commit(spark.createDataFrame([(n,)], "n long"))
    with monkeypatch.context() as patch:
        patch.setattr("tallyrank.sinks.commit._committed", set())
        assert days.remove_replaced() == snapshots.remove_replaced() == 0
    assert days.remove_replaced() == snapshots.remove_replaced() == 2
    assert {(r.n, r.day) for r in days.read().collect()} == {(2, "a"), (2, "b")}
    assert [r.n for r in snapshots.current().collect()] == [2]


def test_a_mirror_stopped_before_its_commit_applies_each_change_once(spark, tmp_path, monkeypatch):
    def source(*rows):
        return spark.createDataFrame(rows, "id long, name string, `a b` int")

    table = MirrorTable(spark, f"{tmp_path}/mirror", source((1, "a", 1)).schema, block_keys=10)
    table.sync(source((1, "a", 1), (2, None, 2), (15, "c", 3), (-4, "d", None)))
    now = source((1, "A", 1), (2, None, 2), (31, "e", 5), (-4, None, 4))
    with monkeypatch.context() as patch:
        patch.setattr(PartitionVersions, "write", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.sync(now)
    assert table.rows().count() == 4
    changes = {(r.id, r.change, tuple(r.changed_columns or ())) for r in table.sync(now).collect()}
    assert changes == {(1, "updated", ("name",)), (15, "deleted", ()), (31, "inserted", ()),
                       (-4, "updated", ("name", "a b"))}
    assert sorted(map(tuple, table.rows().collect())) == sorted(map(tuple, now.collect()))
    assert table.sync(now).count() == 0 and table.sync(source()).count() == 4 and table.rows().count() == 0
