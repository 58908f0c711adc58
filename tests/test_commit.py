"""Commits by rename: leftovers, replays and rival writers."""

import pytest

from tallyrank.sinks import commit
from tallyrank.sinks.commit import PartitionVersions, write_once


def test_a_leftover_staging_folder_stays_invisible(spark, tmp_path):
    root = f"{tmp_path}/rows"
    assert write_once(spark.range(3), f"{root}/batch_id=0")
    spark.range(5).write.parquet(f"{root}/_staging-left-by-a-crash")
    assert not write_once(spark.range(9), f"{root}/batch_id=0")
    assert spark.read.parquet(root).count() == 3


def test_a_rival_writer_is_reported(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/rows/v=1"
    spark.range(1).write.parquet(path)
    monkeypatch.setattr(commit, "exists", lambda spark, path: False)
    with pytest.raises(FileExistsError):
        write_once(spark.range(2), path)
    assert spark.read.parquet(path).count() == 1


def test_two_writers_of_one_version(spark, tmp_path, monkeypatch):
    table = PartitionVersions(spark, f"{tmp_path}/days", "day", "n long")
    rows = spark.createDataFrame([(1, "2024-03-04")], "n long, day string")
    assert table.write(rows) == 1
    monkeypatch.setattr(table, "versions", lambda: [])
    with pytest.raises(FileExistsError):
        table.write(rows)
