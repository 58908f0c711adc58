"""Global order carried as data.

A table has no row order, so an ordered result carries its order in a
``position`` column.  A global ``row_number()`` would move every row into
one task; instead:

1. range-partition the rows on the sort key and sort each partition (the
   partitions are disjoint, consecutive key ranges);
2. number the rows inside each partition (``monotonically_increasing_id``
   holds the partition id in its upper bits and the row's index in the
   lower 33 bits);
3. count rows per partition -- one row per partition, so the table is bounded
   by the partition count and is broadcast -- and add the running total of
   the earlier partitions to each index.

The numbered rows are checkpointed (written once to the shared checkpoint
folder) before the counts are taken, so both uses see one numbering, however
adaptive execution splits or coalesces partitions.  The order key should be
a total order (add a unique tie-break) for the result to be reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.session import shared_root

_INDEX_BITS = 33


def with_global_position(df: DataFrame, order_by: Sequence[Column | str] = (), name: str = "position",
                         partitions: int | None = None, presorted: bool = False) -> DataFrame:
    """Add ``name``: the zero-based place of each row in ``order_by`` order.

    With ``presorted=True`` the input is already globally sorted (the result
    of ``orderBy`` or a SQL ``ORDER BY``), whose partitions are consecutive
    sorted ranges, and is numbered as it is.
    """
    if presorted:
        ranged = df
    else:
        cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
        n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    shared_root(df.sparkSession)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), _INDEX_BITS)
    sizes = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    out = tagged.join(F.broadcast(offsets), pid == F.col("_pid"), "inner")
    return out.withColumn(name, (F.col("_off") + local).cast("long")).drop("_mid", "_pid", "_off")


def with_group_position(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str],
                        name: str = "position") -> DataFrame:
    """Add ``name``: the zero-based place of each row inside its group.

    A window function would sort each group in one task; here the rows are
    numbered in the global order of (group, order) and each group's first
    number is subtracted, so a group holding a large share of all rows is
    still numbered by many tasks.  The per-group minimum is a partial
    aggregate, and joining it back lets adaptive execution split a hot group.
    """
    ordered = with_global_position(df, [*group_by, *order_by], "_g")
    first = ordered.groupBy(*group_by).agg(F.min("_g").alias("_first"))
    out = ordered.join(first, list(group_by))
    return out.withColumn(name, (F.col("_g") - F.col("_first")).cast("long")).drop("_g", "_first")
