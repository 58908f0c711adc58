"""Rankings inside each window.

``rank_within`` numbers rows of a partition by a total order and can cut to
the first N.  The cut is written as ``row_number() <= n`` so that Spark plans
a partial ``WindowGroupLimit`` before the shuffle: each map task ships at most
N rows per window, however many keys the window holds.  Ranks are zero-based
and made so only after the cut.

``one_per_score`` keeps one row per (partition, score) value, the building
block of the distinct-score ranking.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.operators.ordering import with_group_position
from tallyrank.operators.windows import TASK_ROWS
from tallyrank.session import shared_root


def rank_within(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                n: int | None = None, rank_name: str = "rank") -> DataFrame:
    """Zero-based position of each row in its partition; keep ranks < ``n``.

    ``order_by`` must be a total order (add the key as a tie-break) so that
    equal scores get different, reproducible ranks.  Without a cut every row
    whose partition has no NULL key is ranked (``_rank_all``).
    """
    if n is None:
        return _rank_all(df, partition_by, order_by, rank_name)
    spec = Window.partitionBy(*partition_by).orderBy(*order_by)
    out = df.withColumn("_rn", F.row_number().over(spec)).where(F.col("_rn") <= F.lit(n))
    return out.withColumn(rank_name, (F.col("_rn") - F.lit(1)).cast("long")).drop("_rn")


def _rank_all(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], rank_name: str) -> DataFrame:
    """Zero-based position of each row in its partition, without a cut.

    A partition of up to ``TASK_ROWS`` rows is sorted in one task, so its rows
    are shuffled once.  Larger ones are ranked by many tasks, in the global order
    (``with_group_position``).  The rows are written once, to be counted and
    then ranked.
    """
    shared_root(df.sparkSession)
    rows = df.where(reduce(Column.__and__, [F.col(c).isNotNull() for c in partition_by])).checkpoint()
    sizes = rows.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("_size")).checkpoint()
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    tasks = max(-(-total // TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism)
    # at most one partition for every TASK_ROWS rows
    large = F.broadcast(sizes.where(F.col("_size") > TASK_ROWS).drop("_size"))
    keys = list(partition_by)
    in_order = Window.partitionBy(*keys).orderBy(*order_by)
    small = rows.join(large, keys, "left_anti").repartition(tasks, *keys).withColumn(
        rank_name, (F.row_number().over(in_order) - F.lit(1)).cast("long"))
    return small.unionByName(with_group_position(rows.join(large, keys, "left_semi"), keys, order_by, rank_name))


def top_n(df: DataFrame, partition_by: Sequence[str], score: str, key: str,
          n: int | None = 10, descending: bool = True, rank_name: str = "rank") -> DataFrame:
    """Top (or bottom) ``n`` rows by ``score`` per partition, ties by ascending ``key``."""
    order = F.col(score).desc() if descending else F.col(score).asc()
    return rank_within(df, partition_by, [order, F.col(key).asc()], n, rank_name)


def one_per_score(df: DataFrame, partition_by: Sequence[str], score: str, key: str,
                  carry: Sequence[str] = ()) -> DataFrame:
    """Keep, for every (partition, score) value, the row with the smallest ``key``.

    An aggregate of ``min(struct(key, *carry))``: Spark combines it partially
    before the shuffle, so a score shared by many keys stays cheap.
    """
    packed = F.min(F.struct(F.col(key).alias(key), *[F.col(c).alias(c) for c in carry]))
    out = df.groupBy(*partition_by, score).agg(packed.alias("_win"))
    return out.select(*partition_by, score, "_win.*")


def distinct_score_rank(df: DataFrame, partition_by: Sequence[str], score: str, key: str,
                        carry: Sequence[str] = (), n: int | None = 10,
                        descending: bool = False, rank_name: str = "rank") -> DataFrame:
    """Rank distinct score values: one row per value (smallest key wins), then
    the first ``n`` values in ascending (default) or descending order."""
    distinct = one_per_score(df, partition_by, score, key, carry)
    order = F.col(score).desc() if descending else F.col(score).asc()
    return rank_within(distinct, partition_by, [order], n, rank_name)
