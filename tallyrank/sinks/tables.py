"""Result tables that are rewritten in parts.

``write_day_partitions`` replaces only the days it is given, by committing
their rows as a new version of those days, so a
backfill of some days leaves every other day as it was and a rerun never
duplicates rows.

``VersionedTable`` keeps immutable snapshots ``v=<n>``; a snapshot is
committed by renaming its staged folder into place, and readers take the
newest committed one.  ``merge_windows`` builds the next snapshot of a per-window
results table from the current one and a set of recomputed windows: rows of
recomputed windows are replaced as a whole (changed ranks updated, new ones
inserted, vanished ones deleted) and every other window is kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyrank.sinks.commit import PartitionVersions, remove_own, write_once
from tallyrank.streaming.runner import path_exists


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return the written table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def day_table(spark: SparkSession, path: str, schema: str, day_col: str = "day") -> PartitionVersions:
    """A results table partitioned by day whose days are replaced by new versions."""
    return PartitionVersions(spark, path, day_col, schema)


def write_day_partitions(df: DataFrame, path: str, schema: str, days: Sequence[str] | None = None,
                         day_col: str = "day") -> None:
    """Replace ``days`` of the table at ``path`` (every day when not given) by the rows of ``df``."""
    table = day_table(df.sparkSession, path, schema, day_col)
    table.write(df.repartition(day_col), table.values() if days is None else days)


class VersionedTable:
    """A table of immutable snapshots under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        if not path_exists(self.spark, self.path):
            return []
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if name.startswith("v=") and fs.exists(done):
                found.append(int(name[2:]))
        return sorted(found)

    def current(self) -> DataFrame:
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={versions[-1]:010d}")

    def commit(self, df: DataFrame) -> int:
        versions = self.versions()
        version = (versions[-1] + 1) if versions else 1
        if not write_once(df, f"{self.path}/v={version:010d}"):
            raise FileExistsError(f"version {version} of {self.path} was committed by another writer")
        return version

    def remove_replaced(self) -> int:
        """Remove the snapshots before the current one that this process committed; returns how many."""
        return sum(remove_own(self.spark, f"{self.path}/v={v:010d}") for v in self.versions()[:-1])


def merge_windows(table: VersionedTable, recomputed: DataFrame, affected: DataFrame,
                  window_col: str = "window_end_ms") -> int:
    """Commit the current rows of windows outside ``affected`` plus ``recomputed``."""
    kept = table.current().join(affected.select(window_col).distinct(), window_col, "left_anti")
    return table.commit(kept.unionByName(recomputed.select(*kept.columns)))


def day_start_seconds(day: str) -> int:
    """Epoch seconds of 00:00 UTC on ``day`` ('YYYY-MM-DD')."""
    return (date.fromisoformat(day) - date(1970, 1, 1)).days * 86_400


def days_between(first_day: str, last_day: str) -> list[str]:
    """Every day from ``first_day`` to ``last_day``, both included."""
    return [day_of_seconds(s) for s in range(day_start_seconds(first_day), day_start_seconds(last_day) + 1, 86_400)]


def day_of_seconds(seconds: int) -> str:
    return (date(1970, 1, 1) + timedelta(days=seconds // 86_400)).isoformat()
