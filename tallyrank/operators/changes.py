"""Differences between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row for each ``key`` whose row differs: ``key, change, changed_columns, row``.

    ``change`` is 'inserted', 'deleted' or 'updated'; ``changed_columns`` names the
    differing columns of an update in the order of ``after``; ``row`` is the row
    now, NULL for a deleted one.  NULL equals NULL.  Keys are unique on both sides.
    """
    columns = [c for c in after.columns if c != key]
    old = before.select(key, F.struct(*columns).alias("old"))
    new = after.select(key, F.struct(*after.columns).alias("row"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col("old")[c].eqNullSafe(F.col("row")[c]), F.lit(c)) for c in columns]))
    change = (F.when(F.col("old").isNull(), "inserted").when(F.col("row").isNull(), "deleted")
              .when(F.size(differing) > 0, "updated"))
    return (old.join(new, key, "full_outer").withColumn("change", change).where("change is not null")
            .select(key, "change", F.when(F.col("change") == "updated", differing).alias("changed_columns"), "row"))
