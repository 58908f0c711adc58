"""A landed copy of a table whose rows are also changed and deleted at the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyrank.operators.changes import table_changes
from tallyrank.sinks.commit import PartitionVersions, write_once

#: Consecutive keys that are stored, and rewritten, together.
BLOCK_KEYS = 1_000_000


class MirrorTable:
    """Keeps the table under ``path`` equal to a source with unique whole-number keys.

    Rows lie in blocks of consecutive keys.  ``sync`` reads the source once,
    writes down what differs, and replaces the blocks with a difference in one
    commit.  A run that stops before its commit leaves the table as it was; the
    next one applies the differences that are written down, so each is recorded
    and applied once, and what changed at the source since then is found by the
    run after it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str = "id",
                 block_keys: int = BLOCK_KEYS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.block_keys = block_keys
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        self._table = PartitionVersions(spark, f"{self.path}/rows", "block", columns)

    def _block(self) -> Column:
        return F.floor(F.col(self.key) / self.block_keys).cast("string")

    def rows(self) -> DataFrame:
        return self._table.read().select(*self.schema.fieldNames())

    def sync(self, source: DataFrame) -> DataFrame:
        """Bring the table to the state of ``source``; returns the differences
        that were applied (see ``table_changes``)."""
        version = max(self._table.versions(), default=0) + 1
        found = table_changes(self.rows(), source.select(*self.schema.fieldNames()), self.key)
        log = f"{self.path}/changes/v={version:010d}"
        write_once(found, log)
        changes = self.spark.read.schema(found.schema).parquet(log)
        blocks = [row["block"] for row in changes.select(self._block().alias("block")).distinct().collect()]
        unchanged = (self._table.read().where(F.col("block").isin(blocks))
                     .join(changes.select(self.key), self.key, "left_anti").select(*self.schema.fieldNames()))
        changed = changes.where("change <> 'deleted'").select("row.*")
        rows = unchanged.unionByName(changed).withColumn("block", self._block())
        self._table.write(rows.repartition("block"), blocks)
        return changes
