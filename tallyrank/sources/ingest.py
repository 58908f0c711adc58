"""Incremental ingest of machines past a persisted id cursor.

Each run asks the source for its largest id ``hi``, reads the id range
``(cursor, hi]`` in parallel, enriches it with tenant names, and lands it as
one unit: the enriched rows, the rows rejected for a missing creation time,
and the range's high water (largest creation time) are written to a staging
folder, which is then renamed to ``ranges/range_hi=<hi>``.  The rename is
the commit: the cursor is the largest committed ``range_hi``, so a range and
its cursor are landed together or not at all, and a run that stops before
the rename leaves nothing behind that a later run would duplicate.  Rows
are only inserted at the source; as with any id cursor, a row committed
with an id below one already read is not seen.

Every landed row carries ``prior_max_us``: the largest creation time
(epoch microseconds, beside the row's own ``created_at_us``) of the machines
with a smaller id, combining the high water of the earlier
ranges with a prefix maximum inside the range.  A stream over the landed
rows can then apply a zero-delay lateness rule row by row.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyrank.operators.lateness import with_prior_max
from tallyrank.session import run_folder
from tallyrank.sinks.tables import write_table
from tallyrank.sources import machines as M

LANDED_SCHEMA = ("id long, tenant_id long, tenant_name string, machine_name string, category_id int, "
                 "brand_id int, model_id int, factory_company string, machine_age long, "
                 "origin_worth double, created_at_ms long, created_at_us long, prior_max_us long")
REJECT_SCHEMA = "id long, reason string"


class TableMachineSource:
    """A machine source backed by a DataFrame (a table, a Parquet folder)."""

    def __init__(self, machines: DataFrame, tenants: DataFrame):
        self.machines = machines
        self.tenants = tenants

    def max_id(self) -> int | None:
        row = self.machines.agg(F.max("id").alias("m")).first()
        return None if row["m"] is None else int(row["m"])

    def read_range(self, lo: int, hi: int) -> DataFrame:
        return M.past_cursor(self.machines, lo, hi)


class JdbcMachineSource:
    """A machine source read over JDBC in parallel id ranges.

    ``lowerBound``/``upperBound`` only split the scan into ``partitions``
    queries; the range predicate itself is pushed to the database.
    """

    def __init__(self, spark: SparkSession, url: str, machine_table: str, tenant_table: str,
                 properties: dict[str, str], partitions: int = 8):
        self.spark = spark
        self.url = url
        self.machine_table = machine_table
        self.tenant_table = tenant_table
        self.properties = properties
        self.partitions = partitions
        self.tenants = spark.read.jdbc(url, tenant_table, properties=properties)

    def max_id(self) -> int | None:
        query = f"(SELECT max(id) AS m FROM {self.machine_table}) top_id"
        row = self.spark.read.jdbc(self.url, query, properties=self.properties).first()
        return None if row is None or row[0] is None else int(row[0])

    def read_range(self, lo: int, hi: int) -> DataFrame:
        table = self.spark.read.jdbc(self.url, self.machine_table, column="id", lowerBound=lo + 1,
                                     upperBound=hi + 1, numPartitions=self.partitions,
                                     properties=self.properties)
        return M.past_cursor(table, lo, hi)


class MachineIngest:
    """Lands machines from ``source`` under ``folder`` (see the module notes)."""

    def __init__(self, spark: SparkSession, folder: str, source):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.source = source
        self._turn = threading.Lock()  # a poll on a clock and one by the caller follow each other

    # -- committed state ------------------------------------------------------

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.folder)
        return jvm, root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def committed_ranges(self) -> list[int]:
        jvm, fs = self._fs()
        ranges = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/ranges")
        if not fs.exists(ranges):
            return []
        his = []
        for status in fs.listStatus(ranges):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("range_hi="):
                his.append(int(name.split("=", 1)[1]))
        return sorted(his)

    def cursor(self) -> int:
        """The largest committed id: ingest resumes after it (0 before any run)."""
        his = self.committed_ranges()
        return his[-1] if his else 0

    def _high_water(self) -> int | None:
        if not self.committed_ranges():
            return None
        row = (self.spark.read.parquet(f"{self.folder}/ranges/*/high_water")
               .agg(F.max("high_water").alias("m")).first())
        return None if row is None else row["m"]

    # -- one run ----------------------------------------------------------------

    def run(self, upper: int | None = None) -> int:
        """Land ``(cursor, min(upper, source max id)]``; return the new cursor."""
        with self._turn:
            return self._land(upper)

    def polling(self) -> DataStreamWriter:
        """A stream that lands new machines at every tick of Spark's own clock."""
        ticks = self.spark.readStream.format("rate").load()
        return ticks.writeStream.foreachBatch(lambda tick, batch_id: self.run()).option(
            "checkpointLocation", f"{self.folder}/_checkpoint/polling")

    def _land(self, upper: int | None) -> int:
        lo = self.cursor()
        hi = self.source.max_id()
        if upper is not None and hi is not None:
            hi = min(hi, upper)
        if hi is None or hi <= lo:
            return lo
        # the source is read once, so rows and rejects are of the same moment
        raw = write_table(self.source.read_range(lo, hi), run_folder(self.spark, "machine-range"))
        enriched = M.enrich(raw, self.source.tenants, lo, hi, with_micros=True)
        stamped = with_prior_max(enriched, "id", "created_at_us", "prior_max_us")
        carried = self._high_water()
        if carried is not None:
            stamped = stamped.withColumn(
                "prior_max_us", F.greatest("prior_max_us", F.lit(carried).cast("long")))
        staging = f"{self.folder}/_staging/{uuid.uuid4().hex}"
        stamped.write.parquet(f"{staging}/rows")
        M.rejects(raw, lo, hi).write.parquet(f"{staging}/rejects")
        top = (self.spark.read.schema(LANDED_SCHEMA).parquet(f"{staging}/rows")
               .agg(F.max("created_at_us").alias("m")).first()["m"])
        high = top if carried is None else (carried if top is None else max(top, carried))
        (self.spark.createDataFrame([(lo, hi, high)], "range_lo long, range_hi long, high_water long")
         .write.parquet(f"{staging}/high_water"))
        self._commit(staging, hi)
        return hi

    def _commit(self, staging: str, hi: int) -> None:
        jvm, fs = self._fs()
        Path = jvm.org.apache.hadoop.fs.Path
        target = Path(f"{self.folder}/ranges/range_hi={hi:020d}")
        fs.mkdirs(target.getParent())
        if not fs.rename(Path(staging), target):
            raise RuntimeError(f"could not commit machine range ending at {hi}")

    # -- landed data ------------------------------------------------------------

    def landed(self) -> DataFrame:
        if not self.committed_ranges():
            return self.spark.createDataFrame([], LANDED_SCHEMA)
        return self.spark.read.schema(LANDED_SCHEMA).parquet(f"{self.folder}/ranges/*/rows")

    def rejects(self) -> DataFrame:
        if not self.committed_ranges():
            return self.spark.createDataFrame([], REJECT_SCHEMA)
        return self.spark.read.schema(REJECT_SCHEMA).parquet(f"{self.folder}/ranges/*/rejects")

    def landed_stream(self) -> DataFrame:
        """The landed rows as a file stream (committed ranges only)."""
        return self.spark.readStream.schema(LANDED_SCHEMA).parquet(f"{self.folder}/ranges/*/rows")
