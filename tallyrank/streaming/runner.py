"""Running streaming queries, over what is available or until stopped, and reading their outputs."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyrank.sinks.commit import child_dirs

PROGRESS_SCHEMA = "batch long, closed_until long"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
#: Seconds between two looks at whether the queries of a job still run.
POLL_S = 1.0
ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
DISK_BACKED_STATE = {
    STATE_STORE_CONF: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # commit a change log per batch instead of uploading a full snapshot
    f"{ROCKSDB}.changelogCheckpointing.enabled": "true",
    # skip the read before every write that only keeps a row count metric
    f"{ROCKSDB}.trackTotalNumberOfRows": "false",
}


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Start queries whose state lives in RocksDB (local disk, bounded memory)
    rather than on the JVM heap, unless the session already chose a provider.

    A window's state is held until the watermark closes it; a large backlog
    arriving in one micro-batch would otherwise have to fit in memory.  The
    session's own settings are restored afterwards.
    """
    current = spark.conf.get(STATE_STORE_CONF, None)
    chosen = current and not current.endswith("HDFSBackedStateStoreProvider")
    before = {} if chosen else {key: spark.conf.get(key, None) for key in DISK_BACKED_STATE}
    for key in before:
        spark.conf.set(key, DISK_BACKED_STATE[key])
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_to_completion(writer: DataStreamWriter, timeout_s: float | None = None) -> None:
    """Start ``writer`` with an available-now trigger and wait until it stops.

    Every available file is processed, and a final micro-batch without data
    advances the watermark so that windows it closes are emitted.  The query
    resumes from its checkpoint on the next run.
    """
    with disk_backed_state(SparkSession.getActiveSession()):
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination(timeout_s)
        finally:
            if query.isActive:
                query.stop()
    if query.exception() is not None:
        raise query.exception()


class RunningJob:
    """The streaming queries of one job, which run until they are stopped.

    A query later in the list reads what the earlier ones wrote.
    """

    def __init__(self, queries: Sequence[StreamingQuery], refresh: Callable[[], object] | None = None,
                 background: Sequence[StreamingQuery] = ()):
        """``background`` queries run on a clock and never have all their input;
        ``refresh`` does at once what they do at their next tick."""
        self.draining = list(queries)
        self.queries = [*queries, *background]
        self.refresh = refresh

    def drain(self) -> None:
        """Wait until all input present now has passed through every query."""
        if self.refresh is not None:
            self.refresh()
        for query in self.draining:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries.  A micro-batch that this interrupts is done again after the next start."""
        for query in self.queries:
            query.stop()

    def wait(self, timeout_s: float | None = None) -> bool:
        """Wait for a query to stop or fail, and raise its error if it failed.

        Returns False if all queries still run after ``timeout_s`` seconds.
        """
        deadline = None if timeout_s is None else time.monotonic() + timeout_s
        while all(query.isActive for query in self.queries):
            left = POLL_S if deadline is None else min(POLL_S, deadline - time.monotonic())
            if left <= 0:
                return False
            self.queries[0].awaitTermination(left)
        for query in self.queries:
            if query.exception() is not None:
                raise query.exception()
        return True


def start_live(writers: Sequence[DataStreamWriter], interval: str) -> RunningJob:
    """Start ``writers`` with a micro-batch every ``interval`` ('1 minute'), until stopped."""
    started: list[StreamingQuery] = []
    with disk_backed_state(SparkSession.getActiveSession()):
        try:
            for writer in writers:
                started.append(writer.trigger(processingTime=interval).start())
        except Exception:
            for query in started:
                query.stop()
            raise
    return RunningJob(started)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Batch read of a Parquet folder written by a stream; empty when nothing was written yet."""
    if path_exists(spark, path):
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    if schema is None:
        raise FileNotFoundError(path)
    return spark.createDataFrame([], schema)


def last_progress(spark: SparkSession, path: str, batch_id: int) -> Row | None:
    """The last micro-batch before ``batch_id`` that is committed under ``path``, and the
    event time up to which it closed windows."""
    earlier = [n for n in (int(name.partition("=")[2]) for name in child_dirs(spark, path)) if n < batch_id]
    if not earlier:
        return None
    return spark.read.schema(PROGRESS_SCHEMA).parquet(f"{path}/batch_id={max(earlier)}").first()
