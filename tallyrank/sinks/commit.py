"""Committing outputs without overwriting anything.

``write_once`` writes a DataFrame to a hidden staging folder beside its
target and renames it into place: the rename is the commit (atomic on HDFS
and local file systems), readers never see a half-written folder, and a
replayed micro-batch whose output is already committed writes nothing.

``PartitionVersions`` keeps a table whose partitions are replaced by writing
new versions: each write commits ``v=<n>/<key>=<value>`` folders, and a
reader takes, for every partition value, the newest version holding it.
Older versions stay on disk for their readers until ``remove_replaced`` is called.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Folders that this process has committed; ``remove_own`` touches no others.
_committed: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    _, hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-folders of ``path`` (none if it does not exist)."""
    _, hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                  if s.isDirectory() and not s.getPath().getName().startswith(("_", ".")))


class CommitConflict(FileExistsError):
    """Another writer committed at the same place first."""


def rename_into_place(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` to ``target``; False when ``target`` already exists.

    If another writer creates ``target`` at the same moment, file systems may
    move ``source`` into it; its name starts with ``_``, so readers skip it.
    """
    jvm, src, fs = _fs(spark, source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(dst):
        return False
    fs.mkdirs(dst.getParent())
    return bool(fs.rename(src, dst)) and not fs.exists(jvm.org.apache.hadoop.fs.Path(dst, src.getName()))


def write_once(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
               folders: Iterable[str] = ()) -> bool:
    """Commit ``df`` at ``path`` unless something is committed there already.

    ``folders`` are sub-folders to commit with it even if no row falls in them.
    Returns True when this call committed the output and False when it found
    an earlier one.  If another writer commits there meanwhile, or the rename
    fails, the output is not visible and an error is raised.
    """
    spark = df.sparkSession
    if exists(spark, path):
        return False
    parent = path.rstrip("/").rpartition("/")[0]
    # no "=" in the name: readers would take the folder for a partition
    staging = f"{parent}/_staging-{uuid.uuid4().hex}"
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    jvm, _, fs = _fs(spark, staging)
    for name in folders:
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(staging, name))
    if not rename_into_place(spark, staging, path):
        raise CommitConflict(f"{path} was not committed: another writer was first, or the rename failed")
    _committed.add(path.rstrip("/"))
    return True


def remove_own(spark: SparkSession, path: str) -> bool:
    """Remove ``path`` if this process committed it or the folder it lies in; False if it didn't."""
    if path not in _committed and path.rpartition("/")[0] not in _committed:
        return False
    _, hpath, fs = _fs(spark, path)
    removed = bool(fs.delete(hpath, True))
    if removed:
        _committed.discard(path)
    return removed


class PartitionVersions:
    """A table partitioned by ``key`` whose partitions are replaced by new versions."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.schema = schema

    def versions(self) -> list[int]:
        return sorted(int(name[2:]) for name in child_dirs(self.spark, self.path) if name.startswith("v="))

    def latest_paths(self) -> list[str]:
        """For every partition value, the folder of its newest version."""
        newest: dict[str, str] = {}
        for version in self.versions():
            folder = f"{self.path}/v={version:010d}"
            for name in child_dirs(self.spark, folder):
                if name.startswith(f"{self.key}="):
                    newest[name] = f"{folder}/{name}"
        return [newest[name] for name in sorted(newest)]

    def read(self) -> DataFrame:
        """The current rows, with the partition column (as a string)."""
        paths = self.latest_paths()
        if not paths:
            return self.spark.createDataFrame([], f"{self.schema}, {self.key} string")
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        value = F.regexp_extract(F.col("_metadata.file_path"), f"/{self.key}=([^/]+)/", 1)
        return rows.withColumn(self.key, value)

    def values(self) -> list[str]:
        """The partition values that the table has."""
        return [path.rpartition("=")[2] for path in self.latest_paths()]

    def write(self, df: DataFrame, replaced: Iterable[str] = ()) -> int:
        """Commit the partitions present in ``df`` as a new version; those of
        the values ``replaced`` without a row in ``df`` become empty."""
        versions = self.versions()
        version = (versions[-1] + 1) if versions else 1
        if not write_once(df, f"{self.path}/v={version:010d}", partition_by=[self.key],
                          folders=[f"{self.key}={value}" for value in replaced]):
            raise CommitConflict(f"version {version} of {self.path} was committed by another writer")
        return version

    def remove_replaced(self) -> int:
        """Remove what newer versions have replaced, as far as this process wrote it;
        returns how many folders went.

        Call it when nobody reads the table as it was before the last write.
        """
        current, gone = set(self.latest_paths()), []
        for version in self.versions()[:-1]:
            folder = f"{self.path}/v={version:010d}"
            parts = [f"{folder}/{name}" for name in child_dirs(self.spark, folder)]
            gone += [part for part in parts if part not in current] if current.intersection(parts) else [folder]
        return sum(remove_own(self.spark, folder) for folder in gone)
