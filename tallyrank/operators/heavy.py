"""Heavy hitters with a bounded count error.

For inputs with too many distinct keys to count each, Spark's ``approx_top_k``
keeps a frequent-items sketch of fixed size per group in every task and merges
the sketches, so a group ships one sketch per task however many keys it holds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, groups: Sequence[str], key: str, support: float, error: float) -> DataFrame:
    """``*groups, key, est_count, group_total`` for every key whose share of
    its group may be at least ``support``.

    Counts are off by at most ``error`` times the group's rows; a sketch of n
    items errs by at most 3.5 / n of them.  Group totals are exact.  Null keys
    are not counted.
    """
    items = math.ceil(3.5 / error)
    most = math.ceil(1 / (support - error))
    tops = df.where(F.col(key).isNotNull()).groupBy(*groups).agg(
        F.expr(f"approx_top_k(`{key}`, {most}, {max(items, most)})").alias("top"), F.count(F.lit(1)).alias("group_total"))
    listed = tops.select(*groups, "group_total", F.inline("top").alias(key, "est_count"))
    return listed.where(F.col("est_count") >= F.lit(support - error) * F.col("group_total")).select(
        *groups, key, "est_count", "group_total")
