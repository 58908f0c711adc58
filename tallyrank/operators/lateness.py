"""Arrival-order lateness.

An event stream arrives in an order (a log offset, an id) and carries an
event time.  A zero-delay watermark at row r is M(r), the largest event time
among rows that arrived before r; an event is late for every window that
ends at or before M(r).

M(r) is a prefix maximum over the arrival order.  A window over the whole
table would put every row in one task, so it is computed in blocks of
consecutive arrival positions:

1. the rows are range-partitioned by arrival position, so blocks hold similar
   numbers of rows however the positions are spaced, and written once with
   their block's number;
2. each block's maximum is aggregated, and a running maximum over the blocks
   gives the maximum of all earlier ones -- a table with one row for each
   range partition, broadcast back;
3. inside each block a window ordered by arrival gives the maximum of the
   earlier rows of the same block.

Rows that share an arrival position (landed copies) share M(r).  NULL event
times are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.session import run_folder


def with_prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str = "prior_max") -> DataFrame:
    """Add ``out_col``: max of ``value_col`` over rows with a smaller ``order_col``
    (NULL when there is none)."""
    spark = df.sparkSession
    ranged = df.repartitionByRange(order_col).withColumn("_blk", F.spark_partition_id())
    path = run_folder(spark, "arrival-blocks")
    ranged.write.parquet(path)
    tagged = spark.read.schema(ranged.schema).parquet(path)

    per_block = tagged.groupBy("_blk").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    before_block = per_block.select("_blk", F.max("_bmax").over(earlier).alias("_before"))
    same_block = (Window.partitionBy("_blk").orderBy(F.col(order_col))
                  .rangeBetween(Window.unboundedPreceding, -1))
    within = tagged.withColumn("_within", F.max(value_col).over(same_block))
    joined = within.join(F.broadcast(before_block), "_blk", "left")
    return joined.withColumn(out_col, F.greatest("_before", "_within")).drop("_blk", "_before", "_within")
