"""Scored boards: sets of members, each at a score, under a set key.

A store takes writes through ``publish`` and keeps, for every (set key, score),
the member of the last write by the order columns given with them.  Publishing
the same writes again changes nothing.

``BoardStore`` keeps the boards as a Parquet table bucketed by a hash of the
set key.  A publish merges the writes with the members of the buckets they
touch and commits those buckets as a new version
(``sinks.commit.PartitionVersions``); nothing is overwritten.  Several jobs may
publish to one store: one that finds a newer version merges with it again.

``ClientStore`` sends the writes to an external store through a client that the
caller provides, one client per partition, with every set key in exactly one
partition.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators.ordering import with_group_position
from tallyrank.sinks.commit import CommitConflict, PartitionVersions, child_dirs, remove_own

#: Buckets of a small store, and members in a bucket when a store is laid out.
MIN_BUCKETS = 16
BUCKET_MEMBERS = 1_000_000
#: A store gets more buckets once they hold this many times ``BUCKET_MEMBERS``.
GROWTH = 4
#: How often a publish merges again because another job published meanwhile.
ATTEMPTS = 20


class ScoredStore(Protocol):
    """Anything that boards can be published to."""

    def publish(self, writes: DataFrame, order_by: Sequence[str]) -> None: ...


def reduce_writes(writes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """``set_key, score, member, write_order``: the last write per (set_key, score)."""
    order = F.struct(*[F.col(c).alias(f"by{i}") for i, c in enumerate(order_by)])
    ordered = writes.withColumn("write_order", order)
    return ordered.groupBy("set_key", "score").agg(
        F.max_by("member", "write_order").alias("member"), F.max("write_order").alias("write_order"))


class BoardStore:
    """Boards kept as a Parquet table under ``path``, bucketed by set key.

    The number of buckets follows the data: it is chosen at the first publish
    and raised when the buckets have grown large, unless ``buckets`` fixes it.
    Jobs that share a store order their writes by the same number of columns.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets
        self._turn = threading.Lock()  # streams of one session publish one after another

    def _table(self, buckets: int, order_type: str | None = None) -> PartitionVersions:
        schema = "set_key string, score double, member string"
        if order_type:
            schema += f", write_order {order_type}"
        return PartitionVersions(self.spark, f"{self.path}/buckets={buckets:07d}", "bucket", schema)

    def _layouts(self) -> list[int]:
        """The numbers of buckets that the store has been laid out in, the newest layout first."""
        return sorted((int(name.partition("=")[2]) for name in child_dirs(self.spark, self.path)
                       if name.startswith("buckets=")), reverse=True)

    def _current_buckets(self) -> int | None:
        """The number of buckets of the newest layout that is committed."""
        return next((n for n in self._layouts() if self._table(n).versions()), None)

    def _buckets_for(self, members: int) -> int:
        return self.buckets or max(MIN_BUCKETS, -(-members // BUCKET_MEMBERS))

    def publish(self, writes: DataFrame, order_by: Sequence[str]) -> None:
        """Upsert ``writes`` (``set_key, score, member`` and the order columns).

        Buckets without a write keep their current version.
        """
        self._commit(writes, order_by, keep=True)

    def rebuild(self, writes: DataFrame, order_by: Sequence[str]) -> None:
        """Replace all boards by those of ``writes``."""
        self._commit(writes, order_by, keep=False)

    def _commit(self, writes: DataFrame, order_by: Sequence[str], keep: bool) -> None:
        batch = reduce_writes(writes, order_by).persist()
        try:
            self._retry(lambda: self._merge(batch, keep))
        finally:
            batch.unpersist()

    def _retry(self, change: Callable[[], None]) -> None:
        """Make a change again while other jobs get ahead of it."""
        with self._turn:
            for attempt in range(ATTEMPTS):
                try:
                    return change()
                except CommitConflict:
                    if attempt == ATTEMPTS - 1:
                        raise

    def _merge(self, batch: DataFrame, keep: bool) -> None:
        members = batch.count()
        buckets = self._current_buckets()
        if not members and (keep or buckets is None):
            return
        buckets = buckets or self._buckets_for(members)
        table = self._table(buckets, batch.schema["write_order"].dataType.simpleString())
        merged = self._placed(batch, buckets)  # already one row per (set_key, score)
        if keep and table.versions():
            touched = merged.select("bucket").distinct()
            current = table.read().join(F.broadcast(touched), "bucket", "left_semi")
            merged = (merged.unionByName(current).groupBy("bucket", "set_key", "score")
                      .agg(F.max_by("member", "write_order").alias("member"),
                           F.max("write_order").alias("write_order")))
        version = table.write(merged.repartition("bucket"), () if keep else table.values())
        if self._current_buckets() != buckets:
            raise CommitConflict(f"{self.path} was laid out anew by another job")
        self._grow(table, version, buckets)

    @staticmethod
    def _placed(members: DataFrame, buckets: int) -> DataFrame:
        return members.withColumn("bucket", F.pmod(F.xxhash64("set_key"), F.lit(buckets)).cast("string"))

    def _grow(self, table: PartitionVersions, version: int, buckets: int) -> None:
        """Lay the store out in more buckets if those just written are too large."""
        folder = f"{table.path}/v={version:010d}"
        written = len([name for name in child_dirs(self.spark, folder) if name.startswith("bucket=")])
        if self.buckets or self.spark.read.schema(table.schema).parquet(folder).count() <= (
                GROWTH * BUCKET_MEMBERS * written):
            return
        members = table.read().drop("bucket")
        more = max(GROWTH * buckets, self._buckets_for(members.count()))
        PartitionVersions(self.spark, self._table(more).path, "bucket", table.schema).write(
            self._placed(members, more).repartition(more, "bucket"))

    def entries(self) -> DataFrame | None:
        """The members with ``write_order``, the order columns of the write that
        placed each as ``by0``, ``by1`` and so on; None for a store without members."""
        if self.members().isEmpty():
            return None
        paths = self._table(self._current_buckets()).latest_paths()
        order_type = self.spark.read.parquet(*paths).schema["write_order"].dataType.simpleString()
        return self._table(self._current_buckets(), order_type).read()

    def remove(self, expired: Column) -> None:
        """Remove the entries for which ``expired`` is true; buckets without one keep their version.

        A write that is published again later puts its member back.
        """
        self._retry(lambda: self._remove(F.coalesce(expired, F.lit(False))))

    def _remove(self, expired: Column) -> None:
        buckets, entries = self._current_buckets(), self.entries()
        if entries is None:
            return
        touched = [row["bucket"] for row in entries.where(expired).select("bucket").distinct().collect()]
        if not touched:
            return
        kept = entries.where(F.col("bucket").isin(touched) & ~expired)
        self._table(buckets).write(kept.repartition("bucket"), touched)
        if self._current_buckets() != buckets:
            raise CommitConflict(f"{self.path} was laid out anew by another job")

    def remove_replaced(self) -> int:
        """Remove replaced versions and layouts of the boards that this process wrote.

        Call it when nobody reads the boards as they were before the last write.
        """
        with self._turn:
            current = self._current_buckets()
            if current is None:
                return 0
            older = [f"{self._table(n).path}/v={version:010d}" for n in self._layouts() if n < current
                     for version in self._table(n).versions()]
            return self._table(current).remove_replaced() + sum(remove_own(self.spark, path) for path in older)

    def members(self) -> DataFrame:
        """``set_key, score, member`` of every board."""
        table = self._table(self._current_buckets() or MIN_BUCKETS)
        return table.read().select("set_key", "score", "member")

    def read_sets(self) -> DataFrame:
        """``set_key, position, score, member``: each set in ascending score order."""
        return with_set_position(self.members())


def with_set_position(members: DataFrame) -> DataFrame:
    """Zero-based position of each member in its set by ascending score.

    Uses the global order of (set_key, score) and subtracts the position of
    each set's first member, so a set with very many members is still
    numbered by many tasks.
    """
    ranked = with_group_position(members, ["set_key"], ["score", "member"], "position")
    return ranked.select("set_key", "position", "score", "member")


def publish_to_clients(writes: DataFrame, order_by: Sequence[str],
                       client_factory: Callable[[], object], partitions: int | None = None) -> None:
    """Send the reduced writes to an external scored-set store.

    The client made by ``client_factory`` needs ``replace(set_key, score,
    member)`` (remove members at that score, then add) and ``close()``.
    Each set key goes to exactly one partition, so one writer handles it.
    Partitions without a write make no client.
    """
    reduced = reduce_writes(writes, order_by)
    n = partitions or int(writes.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    routed = reduced.repartition(n, "set_key").sortWithinPartitions("set_key", "write_order")

    def send(rows):
        client = None
        try:
            for row in rows:
                client = client or client_factory()
                client.replace(row["set_key"], row["score"], row["member"])
        finally:
            if client is not None:
                client.close()

    routed.select("set_key", "score", "member", "write_order").foreachPartition(send)


class ClientStore:
    """An external scored-set store behind clients made by ``client_factory``.

    Writes of one publish replace those of earlier ones at the same score, so
    the jobs that share the store need set keys of their own.
    """

    def __init__(self, client_factory: Callable[[], object], partitions: int | None = None):
        self.client_factory = client_factory
        self.partitions = partitions

    def publish(self, writes: DataFrame, order_by: Sequence[str]) -> None:
        publish_to_clients(writes, order_by, self.client_factory, self.partitions)
