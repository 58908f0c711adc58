"""Last-write-wins reduction of scored-set writes.

A scored-set store that deletes any member at the same score before adding
the new one ends up holding, for every (set key, score), the member of the
last write.  That state is a pure function of the write log, so it is
computed as an aggregate: ``max_by(member, write_order)`` per (set_key,
score).  Replaying a batch adds exact copies, which cannot change a maximum,
so the reduction is idempotent.  The aggregate is combined partially before
the shuffle, so a hot set key costs one row per map task per score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_write_wins(writes: DataFrame, order_by: Sequence[str],
                    keys: Sequence[str] = ("set_key", "score"),
                    value: str = "member") -> DataFrame:
    """One row per ``keys``: the ``value`` of the write with the largest ``order_by``."""
    order = F.struct(*[F.col(c) for c in order_by])
    return writes.groupBy(*keys).agg(F.max_by(F.col(value), order).alias(value))
