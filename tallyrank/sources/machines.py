"""Machines: cursor predicate, tenant enrichment and typed projection.

A machine is read only when its id is past the cursor (ids <= 0 are never
read).  It is left-joined to its tenant for the name, and only after the
join do NULL numbers become 0 -- doing it before would match a NULL tenant
id to a real tenant 0.  A machine without ``created_at`` has no event time
and is set aside with a reason instead of being silently dropped by a
window.

The tenant table is a dimension but it grows with the data, so the join is
not forced to broadcast: Spark's adaptive planner broadcasts it when its
runtime size is under the broadcast threshold and otherwise sort-merges,
splitting the partition of a hot tenant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.time import time_to_millis

ENRICHED_COLUMNS = ["id", "tenant_id", "tenant_name", "machine_name", "category_id", "brand_id",
                    "model_id", "factory_company", "machine_age", "origin_worth", "created_at_ms"]

NULL_CREATED_AT = "null_created_at"


def past_cursor(machines: DataFrame, cursor: int = 0, upper: int | None = None) -> DataFrame:
    """Machines with ``cursor < id`` (and ``id <= upper``); pushed to the scan."""
    cond = F.col("id") > F.lit(cursor)
    if upper is not None:
        cond = cond & (F.col("id") <= F.lit(upper))
    return machines.where(cond)


def join_tenants(machines: DataFrame, tenants: DataFrame) -> DataFrame:
    """Left join on ``tenant_id = tenant.id``; adds ``tenant_name`` (NULL if none)."""
    names = tenants.select(F.col("id").alias("_tenant_key"), F.col("name").alias("tenant_name"))
    return machines.join(names, machines["tenant_id"] == names["_tenant_key"], "left").drop("_tenant_key")


def typed_projection(joined: DataFrame, with_micros: bool = False) -> DataFrame:
    """NULL numbers -> 0 (0.0 for money), strings kept, time in epoch ms
    (and in epoch microseconds as ``created_at_us`` when ``with_micros``)."""
    def zero(name: str, dtype: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0).cast(dtype)).cast(dtype).alias(name)

    return joined.select(
        F.col("id").cast("long").alias("id"),
        zero("tenant_id", "long"),
        F.col("tenant_name"),
        F.col("machine_name"),
        zero("category_id", "int"),
        zero("brand_id", "int"),
        zero("model_id", "int"),
        F.col("factory_company"),
        zero("machine_age", "long"),
        zero("origin_worth", "double"),
        time_to_millis("created_at").alias("created_at_ms"),
        *([F.unix_micros("created_at").alias("created_at_us")] if with_micros else []),
    )


def enrich(machines: DataFrame, tenants: DataFrame, cursor: int = 0,
           upper: int | None = None, with_micros: bool = False) -> DataFrame:
    """Enriched machine rows for ids in ``(cursor, upper]`` with a creation time."""
    read = past_cursor(machines, cursor, upper).where(F.col("created_at").isNotNull())
    return typed_projection(join_tenants(read, tenants), with_micros)


def rejects(machines: DataFrame, cursor: int = 0, upper: int | None = None) -> DataFrame:
    """``id, reason`` of every read machine that has no creation time."""
    read = past_cursor(machines, cursor, upper)
    return read.where(F.col("created_at").isNull()).select(
        "id", F.lit(NULL_CREATED_AT).alias("reason"))


def next_page_ids(machines: DataFrame, cursor: int = 0, page_size: int = 100) -> DataFrame:
    """The ``page_size`` smallest ids past ``cursor`` (a bounded top-k, no global sort)."""
    return past_cursor(machines, cursor).select("id").orderBy("id").limit(page_size)
